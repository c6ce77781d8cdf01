"""Hadoop file system operations that Spark's readers and writers do not provide."""

import os
import uuid
from collections.abc import Iterable
from itertools import combinations, product

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def matches(self) -> list["Location"]:
        """Expand this path as a glob and return the matching paths."""
        statuses = self._fs.globStatus(self._path) or []
        return [
            Location(self._spark, status.getPath().toString()) for status in statuses
        ]

    def canonical(self) -> str:
        """Return the fully qualified URI with one trailing slash, resolving local symlinks."""
        uri = self._fs.makeQualified(self._path).toUri()
        path = (
            os.path.realpath(uri.getPath())
            if uri.getScheme() == "file"
            else uri.getPath()
        )
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{path.rstrip('/')}/"

    def holds(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or a descendant of it."""
        return other.canonical().startswith(self.canonical())

    def make_folder(self) -> None:
        """Create this directory and its parents."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path. An existing target is never overwritten."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class UniqueFolder(Location):
    """A directory with a new, unique name. This is the only Location that supports deletion."""

    def __init__(
        self, spark: SparkSession, parent: str | Location, prefix: str
    ) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Recursively delete this directory."""
        self._fs.delete(self._path, True)

    def remove_child(self, name: str) -> None:
        """Recursively delete the named subdirectory."""
        self._fs.delete((self / name)._path, True)


def check_paths_disjoint(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str | None]
) -> None:
    """Raise ValueError if an output equals, contains or is nested in an input or another output.

    Outputs are overwritten, so an overlap would cause data loss. Inputs may be globs, and outputs
    that are None are ignored.
    """
    patterns = [Location(spark, path) for path in inputs]
    input_uris = {
        location.canonical()
        for pattern in patterns
        for location in (pattern, *pattern.matches())
    }
    output_uris = [
        Location(spark, path).canonical() for path in outputs if path is not None
    ]
    for output, other in (
        *product(output_uris, input_uris),
        *combinations(output_uris, 2),
    ):
        if output.startswith(other) or other.startswith(output):
            raise ValueError(f"output {output} overlaps {other}")
