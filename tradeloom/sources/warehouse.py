"""Output tables stored as plain Parquet folders with atomic commits."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tradeloom.operators.joins import Step, join, semi_join, union_all
from tradeloom.sources.files import Folder
from tradeloom.sources.scratch import new_scratch_folder, materialize

log = logging.getLogger(__name__)

COMMIT_FILE = "commit.json"
# If the last column has this name, the output is partitioned by it to enable partition pruning.
BUCKET_COLUMN = "key_bucket"

# An upsert is compacted with the previous write once it exceeds this fraction of that write's size.
MERGE_SHARE = 0.5


def _list_numbered_folders(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.isdigit()]


def _next_numbered_folder(folder: Folder) -> Folder:
    return (
        folder / f"{max(map(int, _list_numbered_folders(folder)), default=0) + 1:08d}"
    )


def _write_parquet(rows: DataFrame, folder: Folder) -> None:
    rows.write.parquet(
        folder.path,
        partitionBy=BUCKET_COLUMN if rows.columns[-1] == BUCKET_COLUMN else None,
    )


@dataclass(frozen=True)
class _Write:
    """A versioned folder containing the new ``rows`` of one write. ``keys`` is empty for a full snapshot.

    Additional ``parts`` may include the ``replaced`` keys of an upsert. A compacted write supersedes the writes
    from version ``first`` onward, and also stores their live rows (``kept``) and replaced keys (``all_replaced``).
    """

    folder: Folder
    schema: dict
    keys: Sequence[str] = ()
    parts: Sequence[str] = ()
    since: str | None = None
    first: str | None = None

    @classmethod
    def begin(cls, table_folder: Folder, rows: DataFrame, **fields) -> "_Write":
        folder = _next_numbered_folder(table_folder)
        _write_parquet(rows, folder / "rows")
        return cls(folder, rows.schema.jsonValue(), **fields)

    def with_part(self, name: str, rows: DataFrame) -> "_Write":
        _write_parquet(rows, self.folder / name)
        return replace(self, parts=[*self.parts, name])

    def commit(self) -> DataFrame:
        self.folder.create_text(
            COMMIT_FILE,
            json.dumps({k: v for k, v in vars(self).items() if k != "folder"}),
        )
        log.info("Wrote %s", self.folder.path)
        return self.read("rows")

    def rows(self) -> DataFrame:
        return (
            self.read("rows").union(self.read("kept"))
            if "kept" in self.parts
            else self.read("rows")
        )

    def replaced_keys(self) -> DataFrame:
        part = next(
            (part for part in ("all_replaced", "replaced") if part in self.parts),
            "rows",
        )
        return self.read(part).select(*filter(None, [*self.keys, self.since]))

    def read(self, part: str) -> DataFrame:
        return self.folder.spark.read.schema(StructType.fromJson(self.schema)).parquet(
            (self.folder / part).path
        )


def _since(writes: Sequence[_Write]) -> str | None:
    return next((write.since for write in writes if write.since), None)


def _get_unreplaced_rows(writes: Sequence[_Write]) -> DataFrame:
    """Return the rows from every write except the last, excluding rows replaced by a later write."""
    indexed = list(enumerate(writes))
    rows = union_all(
        write.rows().withColumn("_write", lit(index)) for index, write in indexed[:-1]
    )
    deletes = union_all(
        write.replaced_keys().withColumn("_later", lit(index))
        for index, write in indexed[1:]
    )
    condition = "_write < _later"
    if since := _since(writes[1:]):
        deletes = deletes.withColumnRenamed(since, "_since")
        condition += f" AND (_since IS NULL OR {since} >= _since)"
    return join(
        rows,
        deletes.distinct(),
        writes[-1].keys,
        "left_anti",
        where=condition,
        null_safe=True,
    ).drop("_write")


def _compact_writes(writes: Sequence[_Write]) -> _Write:
    """Compact ``writes`` into the last one, so that it supersedes the others."""
    first = writes[0]
    last = writes[-1].with_part("kept", _get_unreplaced_rows(writes))
    last = replace(
        last,
        keys=first.keys,
        since=_since(writes),
        first=first.first or first.folder.name,
    )
    if not first.keys:
        return last
    return last.with_part(
        "all_replaced", union_all(write.replaced_keys() for write in writes).distinct()
    )


class Table:
    """A versioned table that supports one writer at a time.

    Each write goes to a new versioned folder and becomes visible once its commit file exists. Files are never
    overwritten or deleted, so a job can rebuild a table from its own rows, an interrupted write leaves the
    previous version intact, and in-flight readers keep a consistent snapshot.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def version(self) -> int:
        """Return the latest committed version, which increases with each commit, or 0 if there is none."""
        return max(
            (int(write.folder.name) for write in self._writes_in_force()), default=0
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def written_rows(self) -> int:
        """Count the rows in the active data files, including replaced rows, without reading any columns."""
        return sum(write.rows().count() for write in self._writes_in_force())

    def read(self, default: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or ``default`` if the table has never been written."""
        writes = self._writes_in_force()
        if not writes:
            if default is None:
                raise FileNotFoundError(
                    f"No table has been written at {self.folder.path}"
                )
            return default
        return (
            writes[0].rows()
            if len(writes) == 1
            else _get_unreplaced_rows(writes).unionByName(writes[-1].rows())
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows``, and return them read back from storage."""
        return _Write.begin(self.folder, rows).commit()

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        replaced: DataFrame | None = None,
        since: str | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by ``keys``, and return them read back from storage.

        ``replaced`` holds the keys to replace and defaults to those in ``rows``. It must include every key in
        ``rows``; any extra keys are deleted. If ``since`` names an additional column alongside those keys,
        only existing rows at or above its value are replaced.

        Only the delta is written, and it is merged on read. Writes of similar size are compacted, so sizes
        double from newest to oldest, which keeps both read and write amplification low.
        """
        writes = self._writes_in_force()
        if not writes:
            return self.replace(rows)
        if writes[-1].keys not in ([], list(keys)):
            raise ValueError(
                f"{self.folder.path} is keyed by {writes[-1].keys}, not by {list(keys)}"
            )
        write = _Write.begin(self.folder, rows, keys=keys, since=since)
        if replaced is not None:
            write = write.with_part(
                "replaced", replaced.select(*filter(None, [*keys, since]))
            )
        to_compact = [write]
        total_bytes = write.folder.size()
        while writes and total_bytes > MERGE_SHARE * writes[-1].folder.size():
            to_compact.insert(0, writes.pop())
            total_bytes += to_compact[0].folder.size()
        return (write if len(to_compact) == 1 else _compact_writes(to_compact)).commit()

    def revise(
        self, affected_keys: DataFrame, transform: Step, *, initial: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``transform``, which may only modify rows matching ``affected_keys``; return the rows before and after.

        If the table does not exist yet, it is written in full from ``initial``. Otherwise only the rows
        with affected keys are transformed and written, and both results contain only those rows.
        """
        if not self.exists():
            return initial, self.replace(transform(initial))
        affected_keys = materialize(affected_keys.distinct())
        before_df = materialize(
            semi_join(self.read(), affected_keys, affected_keys.columns, null_safe=True)
        )
        return before_df, self.upsert(
            transform(before_df), affected_keys.columns, replaced=affected_keys
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for an external retention job to delete."""
        active = [write.folder.name for write in self._writes_in_force()]
        inactive = set(_list_numbered_folders(self.folder)) - set(active)
        return [
            (self.folder / name).path
            for name in sorted(inactive)
            if active and name < active[-1]
        ]

    def _writes_in_force(self) -> list[_Write]:
        """Return the latest full snapshot and any later upserts not superseded by compaction, oldest first."""
        writes: list[_Write] = []
        for name in reversed(_list_numbered_folders(self.folder)):
            folder = self.folder / name
            is_superseded = writes and writes[0].first and name >= writes[0].first
            if not is_superseded and folder.has_file(COMMIT_FILE):
                writes.insert(
                    0, _Write(folder, **json.loads(folder.read_text(COMMIT_FILE)))
                )
                if not writes[0].keys:
                    break
        return writes


class Warehouse:
    """The output folder for a job's tables and reports.

    If ``out_dir`` is omitted, a new folder under ``spark.checkpoint.dir`` is used, which is useful for trial runs.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = (
            Folder(spark, out_dir) if out_dir else new_scratch_folder(spark, "output")
        )

    def __getitem__(self, name: str) -> Table:
        return Table(self.folder / name)

    def replace_several(
        self,
        rows: DataFrame,
        target_table: Column,
        columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Replace the tables listed in ``columns`` in one pass over ``rows``, routing each row by ``target_table``."""
        temp_folder = _next_numbered_folder(self.folder / "drafts")
        rows.withColumn("table", target_table).write.partitionBy("table").parquet(
            temp_folder.path
        )
        for name, table_columns in columns.items():
            write = _Write(
                _next_numbered_folder(self.folder / name),
                rows.select(*table_columns).schema.jsonValue(),
            )
            (temp_folder / f"table={name}").move_to(write.folder / "rows")
            write.commit()

    def new_export(self, name: str) -> str:
        """Return the path of a new versioned folder for non-table output files."""
        return _next_numbered_folder(self.folder / name).path

    def report(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log a run's metrics and save them as JSON alongside its tables."""
        payload = json.dumps(metrics)
        log.info("%s: %s", name, payload)
        _next_numbered_folder(self.folder / "reports" / name).create_text(
            "report.json", payload
        )

    def reports(self, name: str) -> list[dict]:
        """Return the metrics of every run reported under ``name``, oldest first."""
        folder = self.folder / "reports" / name
        runs = [folder / number for number in _list_numbered_folders(folder)]
        return [
            json.loads(run.read_text("report.json"))
            for run in runs
            if run.has_file("report.json")
        ]
