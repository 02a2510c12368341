"""Folder operations on any Hadoop-compatible file system that Spark is configured for."""

import json
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. Renames must be atomic, as for streaming checkpoints."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves the same way on every node."""
        return self._system.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size of this folder in bytes, including subfolders."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a unique child path with the given prefix."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._system.setTimes((self / name)._hadoop_path, epoch_millis, -1)

    def read_json(self, name: str) -> Any:
        stream = self._system.open((self / name)._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> "OwnFolder":
        """Write a small JSON file atomically."""
        temp_file = self.new_child("_draft")
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)
        return OwnFolder(self.spark, (self / name).path)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Folder):
    """A folder or file created by this process. Only these paths can be moved or deleted."""

    def __truediv__(self, name: str) -> "OwnFolder":
        return OwnFolder(self.spark, super().__truediv__(name).path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def move_to(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._hadoop_path.getParent())
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)
