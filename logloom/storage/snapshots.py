"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a job that fails midway leaves no table. Here
new rows are written to a new directory and published by renaming a small commit file into place.
Each table supports a single writer and any number of concurrent readers.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from logloom.storage.paths import UniqueFolder, Location

# Retain the previous version for readers that started before the latest commit.
_RETAINED_VERSIONS = 2


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


class CommitLog:
    """Sequential JSON commit files in ``<path>/_commits``. The latest defines the table's state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Location(spark, path) / "_commits"

    def latest(self) -> dict[str, Any]:
        """Return the latest commit, or an empty dict if there is none."""
        count = self._count()
        return json.loads(self._note(count - 1).read_text()) if count else {}

    def add(self, commit: dict[str, Any]) -> None:
        """Atomically append ``commit`` to the log."""
        self._note(self._count()).write_text(json.dumps(commit))

    def _note(self, version: int) -> Location:
        return self._folder / f"{version:012d}.json"

    def _count(self) -> int:
        """Count commits by exponential search to avoid a large listing. Versions have no gaps."""

        def is_missing(version: int) -> bool:
            return not self._note(version).exists()

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return bisect_left(range(bound - 1), True, lo=bound // 2, key=is_missing)


class SnapshotTable:
    """A table whose full contents and metadata are replaced atomically."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._notes = CommitLog(spark, path)
        self._written: list[UniqueFolder] = []

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first ``replace``."""
        commit = self._notes.latest()
        if not commit:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            f"{self._path}/{commit['folder']}"
        )

    def facts(self) -> dict[str, Any]:
        """Return the metadata committed with the current snapshot."""
        return self._notes.latest().get("facts", {})

    def replace(self, rows: DataFrame, **facts: Any) -> None:
        """Commit a new snapshot with ``facts`` as metadata. ``rows`` may be derived from ``read``.

        Expired versions written by this instance are deleted. Versions from earlier runs are kept.
        """
        version_dir = UniqueFolder(self._spark, self._path, "version-")
        rows.to(StructType.fromDDL(self._schema)).write.parquet(str(version_dir))
        self._notes.add({"folder": version_dir.name, "facts": facts})
        self._written.append(version_dir)
        if len(self._written) > _RETAINED_VERSIONS:
            self._written.pop(0).remove()


class BatchTable:
    """A table with one ``batch=<id>`` partition per micro-batch.

    Writes are idempotent: a batch retried after a restart overwrites its own partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, split_by: str | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, batch BIGINT"
        self._split_by = split_by
        self._notes = CommitLog(spark, path)

    def write(self, rows: DataFrame, batch_id: int, **facts: Any) -> None:
        """Write a batch, then commit it with ``facts`` as metadata."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(f"{self._path}/batch={batch_id}", partitionBy=self._split_by)
        self._notes.add({"batch": batch_id, "facts": facts})

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._notes.latest().get("batch", -1)

    def facts(self) -> dict[str, Any]:
        """Return the metadata committed with the last batch."""
        return self._notes.latest().get("facts", {})

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch. An ID of -1 returns an empty DataFrame."""
        return self.read_batches([batch_id])

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing any other partitions."""
        return self._read(
            [f"{self._path}/batch={batch}" for batch in batch_ids if batch >= 0]
        )

    def read_through(self, batch_id: int) -> DataFrame:
        """Read all batches up to and including ``batch_id``, with their ``batch`` column."""
        return self._read([self._path] if batch_id >= 0 else []).filter(
            col("batch") <= batch_id
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths)
