"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# Paths this run created via `new_name`. `remove_if_own` never deletes anything outside them.
_created_temp_folders: set[str] = set()


class Folder:
    """A folder on HDFS, an object store or local disk. All names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString()

    @property
    def uri(self) -> str:
        """The location as a percent-encoded URI."""
        return self._path("").toUri().toASCIIString()

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(name))
        )

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register its path as owned by this run, so it can be deleted later."""
        name = f"{prefix}{uuid4().hex}"
        _created_temp_folders.add(f"{self.location}/{name}")
        return name

    def remove_if_own(self, name: str) -> bool:
        """Delete an entry if this run created it or its parent via `new_name`. Return whether it was deleted."""
        path = f"{self.location}/{name}"
        if is_owned := not _created_temp_folders.isdisjoint(
            (path, path.rpartition("/")[0])
        ):
            self._fs.delete(self._path(name), True)
            _created_temp_folders.discard(path)
        return is_owned

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name, which must not already exist."""
        if self.exists(name) or not self._fs.rename(
            self._path(staging_name), self._path(name)
        ):
            raise FileExistsError(
                f"{self.location}/{name} was published by another writer"
            )
        if f"{self.location}/{staging_name}" in _created_temp_folders:
            _created_temp_folders.remove(f"{self.location}/{staging_name}")
            _created_temp_folders.add(f"{self.location}/{name}")


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/cardvigil-{uuid4().hex}")
        self.make()
        self._fs.deleteOnExit(self._path(""))

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._fs.cancelDeleteOnExit(self._path(""))
        self._fs.delete(self._path(""), True)
