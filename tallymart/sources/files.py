"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)

    @property
    def location(self) -> str:
        """The fully qualified path, including the URI scheme."""
        return self._path.toString()

    @property
    def depth(self) -> int:
        """The number of path segments from the file system root."""
        return self._path.depth()

    @property
    def size(self) -> int:
        """The total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        matches = self._system.globStatus(self._child(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.location}/{name}")

    def _child(self, name: str):
        return self._new_path(self._path, name)
