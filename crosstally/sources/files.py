"""Minimal file operations for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, using the same path syntax as ``spark.read``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, which resolves identically on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this folder matches a glob pattern."""
        return bool(self._fs.globStatus((self / pattern)._path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in matches)

    def stamp(self) -> str:
        """Return a fingerprint based on file count, total size and modification time."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed {modified_at}"

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A new, uniquely named folder. This is the only location type that can be moved or deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def move_to(self, target: Location) -> None:
        """Move the folder to ``target`` with a single rename."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.path}: something else is there"
            )
        self._moved_to = target

    def withdraw(self) -> None:
        """Delete the folder from its ``move_to`` destination."""
        self._fs.delete(self._moved_to._path, True)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
