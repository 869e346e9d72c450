"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import re
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Location:
    """A file or directory path supporting metadata operations that the DataFrame API lacks."""

    _file_system: JavaObject
    _path: JavaObject

    @classmethod
    def of(cls, spark: SparkSession, uri: str) -> Location:
        """Resolve a path or URI as the session's readers and writers would."""
        path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(file_system, file_system.makeQualified(path))

    def __truediv__(self, name: str) -> Location:
        return Location(self._file_system, self._path.suffix(f"/{name}"))

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._path)
        return sorted(status.getPath().getName() for status in statuses)

    def data_names(self) -> list[str]:
        """Return the names visible to Spark's readers, excluding marker and hidden files."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._file_system.createNewFile(self._path)

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete recursively. Use only on temporary directories created by the current run."""
        self._file_system.delete(self._path, True)
