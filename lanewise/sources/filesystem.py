"""Minimal file operations for tables, on any Hadoop-compatible file system."""

import copy

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path, child._location = f"{self.path}/{name}", self._child(name)
        return child

    def elsewhere(self, path: str) -> "Folder":
        """Return a ``Folder`` for another path, using the same Spark session."""
        return Folder(self._spark, path)

    def address(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def is_local(self) -> bool:
        """Return whether this path is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._files.exists(self._child(name))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._files.createNewFile(self._child(name))

    def write(self, name: str, content: bytes) -> None:
        """Atomically write a new small file to the directory."""
        temp_path = self._child(f"_draft-{name}")
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, self._child(name))

    def read(self, name: str) -> bytes:
        """Return the contents of a small file in the directory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``year=*/month=*``."""
        statuses = self._files.globStatus(self._child(pattern)) or ()
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to ``target``, which must not exist."""
        self._rename(self._location, target._location)

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths the caller wrote during the same run."""
        self._files.delete(self._location, True)

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")

    def _rename(self, source, target) -> None:
        parent = target.getParent()
        if not self._files.exists(parent):
            self._files.mkdirs(parent)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
