"""Minimal file utilities built on the Hadoop FileSystem API."""

from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._text = spark, path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths under this folder that match a glob pattern such as ``day=*/part-*``."""
        segment_pattern, _, remaining_pattern = pattern.partition("/")
        matches = [name for name in self.names() if fnmatchcase(name, segment_pattern)]
        if not remaining_pattern:
            return matches
        children = {
            name: Location(self._spark, f"{self._text}/{name}") for name in matches
        }
        return [
            f"{name}/{path}"
            for name, folder in children.items()
            for path in folder.matching(remaining_pattern)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._path).isDirectory()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not already exist."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Move this file or folder to ``path``, raising ``FileExistsError`` if it exists or the rename fails."""
        target = Location(self._spark, path)._path
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._path, target
        ):
            raise FileExistsError(path)


def partition_value(folder: str) -> str:
    """Parse the partition value from the last segment of a path such as ``.../day=2025-09-01``."""
    return unquote(folder.rpartition("/")[2].partition("=")[2])
