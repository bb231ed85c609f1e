"""Lightweight metadata operations on any Hadoop-compatible file system."""

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or directory identified by a plain path or URI, resolved the same way as in Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has_match(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches anything."""
        return bool(self._fs.globStatus(self._path))

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a new file atomically by writing to a temporary file and renaming it."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = Location(
            self.spark, f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def create_json(self, document: Any) -> None:
        self.create(json.dumps(document).encode())
