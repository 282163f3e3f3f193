"""Access folders on any file system supported by the session's Hadoop configuration."""

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class Folder:
    """Lists a folder and reads and writes small files in it. It never deletes anything it did not create."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        path = self._hadoop_path(location)
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()
        self.uri: str = self._path.toUri().toASCIIString()
        # The equivalent URI for pyarrow, which executors use for file access.
        self.arrow_uri = self.uri.replace("s3a://", "s3://", 1)

    @property
    def mounted(self) -> Path | None:
        """The folder's local file system path, or None if it is in a store accessed through Hadoop."""
        return (
            Path(self._path.toUri().getPath()) if self.uri.startswith("file:") else None
        )

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    def holds(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_temporary_folder(self) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        temp_dir = self._child(f"scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def add_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file using :meth:`add_bytes`."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically. The file must not already exist."""
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.location}/{name} was written by another job")
