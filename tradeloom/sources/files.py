"""Helpers for folder listings, sizes and small marker files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A folder on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = resolve_hadoop_path(self.spark, self.path)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = resolve_hadoop_path(self.spark, self.path)
        return fs.getContentSummary(path).getLength()

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder and is a file."""
        fs, path = self._locate(name)
        return fs.isFile(path)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        fs, path = self._locate(name)
        _, temp_path = self._locate(f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def move_to(self, target: "Folder") -> None:
        """Move the folder to ``target``, which must not exist. A missing source produces an empty target."""
        (fs, path), (_, new_path) = resolve_hadoop_path(
            self.spark, self.path
        ), resolve_hadoop_path(self.spark, target.path)
        fs.mkdirs(path)
        fs.mkdirs(new_path.getParent())
        if fs.exists(new_path) or not fs.rename(path, new_path):
            raise FileExistsError(f"{target.path} was created by another writer")

    def _locate(self, name: str):
        return resolve_hadoop_path(self.spark, f"{self.path}/{name}")
