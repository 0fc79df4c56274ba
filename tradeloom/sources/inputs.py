"""Reads input tables from ``<folder>/<table>.parquet``, which may be a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources.files import Folder
from tradeloom.sources.schemas import TABLE_SCHEMAS, to_ddl

# Cap the micro-batch size so that little work is lost if a query stops while processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


class SchemaMismatch(ValueError):
    """Raised when a table's files do not match its declared schema."""


class Inputs:
    """The read-only input tables in one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Folder(spark, data_dir)
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Return the table as a DataFrame. Files are listed once, so every step of a job sees the same snapshot."""
        if table not in self._tables:
            self._tables[table] = self.spark.read.schema(
                to_ddl(TABLE_SCHEMAS[table])
            ).parquet(self._path(table))
        return self._tables[table]

    def with_tables(self, **overrides: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the named tables overridden by the given DataFrames."""
        new_inputs = Inputs(self.spark, self._folder.path)
        new_inputs._tables = self._tables | overrides
        return new_inputs

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return f"{table}.parquet" in self._folder.names()

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        if files_per_batch is None:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark ignores files over a week older than the newest, which would drop late-arriving data.
        reader = reader.option("maxFileAge", "36500d")
        if self._folder.has_file(f"{table}.parquet"):
            # The file source requires a folder or a glob, so match a single file with a glob.
            return reader.parquet((self._folder / f"{{{table}}}.parquet").path)
        return reader.parquet(self._path(table))

    def check(self, *tables: str) -> None:
        """Raise :class:`SchemaMismatch` unless each table exactly matches its declared schema, ignoring column order.

        Without this check, reads would silently return nulls for a renamed column and ignore a new one.
        """
        for table in tables:
            expected = TABLE_SCHEMAS[table]
            actual = dict(
                self.spark.read.option("mergeSchema", True)
                .parquet(self._path(table))
                .dtypes
            )
            mismatches = [
                f"{column} is {actual.get(column, 'missing')}, expected {expected.get(column, 'no such column')}"
                for column in {**expected, **actual}
                if actual.get(column) != expected.get(column)
            ]
            if mismatches:
                raise SchemaMismatch(
                    f"{table} does not fit its declared schema: {'; '.join(mismatches)}"
                )

    def _path(self, table: str) -> str:
        return (self._folder / f"{table}.parquet").path
