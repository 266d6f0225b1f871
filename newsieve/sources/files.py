"""File system utilities for markers, manifests and renames on any file system the session can access."""

from __future__ import annotations

from contextlib import closing
from copy import copy
from os import PathLike
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

Location = str | PathLike


class SharedPath:
    """A file or folder on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: Location):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(location))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> SharedPath:
        return self._at(self._new_path(self._path, name))

    def _at(self, path: JavaObject) -> SharedPath:
        clone = copy(self)
        clone._path = path
        return clone

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def glob(self, pattern: str) -> list[SharedPath]:
        """Return the paths under this folder that match a glob pattern."""
        return [
            self._at(status.getPath())
            for status in self._fs.globStatus((self / pattern)._path) or ()
        ]

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(bytearray(text.encode()))

    def decoded_size(self) -> int:
        """Estimate the in-memory size of a Parquet file in bytes from its footer statistics."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        total_bytes = 0
        for row_group in (
            reader.readFooter(self._fs.getConf(), self._path).getBlocks().toArray()
        ):
            for column in row_group.getColumns().toArray():
                stats = column.getSizeStatistics()
                data_bytes = (
                    stats.getUnencodedByteArrayDataBytes().orElse(0)
                    if stats
                    else column.getTotalUncompressedSize()
                )
                total_bytes += 8 * column.getValueCount() + data_bytes
        return total_bytes

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename a file or folder, overwriting any existing file at ``target``."""
        if self._fs.rename(self._path, target._path):
            return
        # HDFS and object stores reject a rename onto an existing file but allow overwriting it, so fall back to a copy.
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        if not file_util.copy(
            self._fs,
            self._path,
            target._fs,
            target._path,
            False,
            True,
            self._fs.getConf(),
        ):
            raise OSError(f"could not move {self} to {target}")


class ManagedFolder:
    """A uniquely named temporary folder. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: Location, prefix: str):
        self.path = SharedPath(spark, parent) / f"{prefix}-{uuid4().hex}"
        self.uri = str(self.path)

    def remove(self) -> None:
        self.path._fs.delete(self.path._path, True)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()
