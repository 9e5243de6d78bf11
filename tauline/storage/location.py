"""Path abstraction for any file system the session can access: local disk, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path, accessed through the same Hadoop FileSystem API that Spark uses."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        ]

    def read_bytes(self) -> bytes:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, content: bytes) -> None:
        """Create a small file with ``content``. Fails if the file already exists."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(content)

    def discard_at_exit(self) -> None:
        """Mark this path for deletion on application exit. Use only for paths the application created."""
        self._file_system.deleteOnExit(self._hadoop_path)
