"""Lightweight file operations on the session's configured storage (HDFS, object stores, local disk)."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the session's Hadoop file systems. Intended for metadata, not data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def url(self) -> str:
        """Return the fully qualified URL, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified_ms(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def count_entries(self, pattern: str = "*") -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(self._fs.globStatus((self / pattern)._path) or [])

    def entry_names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path is missing. Meant for small directories."""
        return (
            sorted(
                entry.getPath().getName() for entry in self._fs.listStatus(self._path)
            )
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise (FileExistsError if target.exists() else OSError)(
                f"cannot move {self} to {target}"
            )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory; raise ``FileExistsError`` if it already exists."""
        temp_path = self / f"_draft-{uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self / name)


class ScratchFolder(SharedPath):
    """A newly created temporary directory with a random name, and the only path type that supports deletion.

    It is deleted on application exit unless removed earlier.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
