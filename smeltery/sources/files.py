"""Read and write small metadata files on any Hadoop-compatible file system. This module never deletes files."""

import json
import uuid
from bisect import bisect_left
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _root(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._root.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the scheme, so it is independent of the working directory."""
        return self._file_system.makeQualified(self._root).toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._root):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name) or not self._file_system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"Cannot rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._file_system.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)


class Journal:
    """A versioned JSON record stored as numbered files. The highest number is the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen = 0

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}.json"

    def _lacks(self, version: int) -> bool:
        return not self._folder.has(self._name(version))

    def version(self) -> int:
        """Return the current version, or 0 if none has been written.

        Versions are contiguous, so an exponential search finds the latest without a directory listing.
        """
        last_seen, offset = self._last_seen, 1
        while not self._lacks(last_seen + offset):
            offset *= 2
        self._last_seen = (
            bisect_left(
                range(last_seen + offset),
                True,
                lo=last_seen + offset // 2 + 1,
                key=self._lacks,
            )
            - 1
        )
        return self._last_seen

    def read(self, version: int) -> dict:
        if version < 1:
            raise FileNotFoundError(
                f"Nothing has been published at {self._folder.path}"
            )
        return json.loads(self._folder.read_text(self._name(version)))

    def write(self, version: int, record: dict) -> None:
        """Commit the next version. Fails if a concurrent writer has already committed that version."""
        self._folder.add_text(self._name(version), json.dumps(record))
