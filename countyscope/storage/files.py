"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.location = location

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or ``None`` if the location is a directory."""
        status = self._fs.getFileStatus(self._path)
        return status.getLen() if status.isFile() else None

    def file_count(self) -> int:
        """Count files recursively, excluding Spark's top-level ``_SUCCESS`` marker."""
        return self._fs.getContentSummary(self._path).getFileCount() - self.has(
            "_SUCCESS"
        )

    def uri(self) -> str:
        """Return the fully qualified URI of the location."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def signature(self) -> str:
        """Return a fingerprint that changes on a rewrite or when files are added or removed."""
        summary = self._fs.getContentSummary(self._path)
        return f"{self.uri()}:{summary.getFileCount()}:{summary.getLength()}:{self.modified()}"

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def new_scratch(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.location.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if ``new_name`` already exists."""
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(
                f"{self.location}/{new_name} was written by another job"
            )

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. An existing file is never overwritten."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
