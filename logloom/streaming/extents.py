"""A min/max index of the keys in each micro-batch, so lookups can skip irrelevant batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from logloom.storage.snapshots import BatchTable


class BatchExtents:
    """Key ranges per batch and group, stored as (group columns, low, high, source).

    Partitions are laid out like a Fenwick tree: the n-th holds the extents of the last k batches,
    where k is the value of n's lowest set bit. Any prefix of the history can therefore be read
    from O(log n) partitions.
    """

    def __init__(self, spark: SparkSession, path: str, group_schema: str) -> None:
        self._group = StructType.fromDDL(group_schema).names
        schema = f"{group_schema}, low BIGINT, high BIGINT, source BIGINT"
        self._table = BatchTable(spark, path, schema)

    def add(self, df: DataFrame, key_col: str, batch_id: int) -> None:
        """Record the minimum and maximum of ``key_col`` for each group in a batch."""
        batch_extents = df.groupBy(*self._group).agg(
            F.min(key_col).alias("low"),
            F.max(key_col).alias("high"),
            lit(batch_id).cast("bigint").alias("source"),
        )
        first_covered_id = (batch_id + 1) & batch_id
        child_ids = [
            i for i in _get_covering_folder_indices(batch_id) if i >= first_covered_id
        ]
        self._table.write(batch_extents.unionByName(self._read(child_ids)), batch_id)

    def of(self, batch_id: int) -> DataFrame:
        """Return the extents of a single batch."""
        return self._read([batch_id]).filter(col("source") == batch_id)

    def before(self, batch_id: int) -> DataFrame:
        """Return the extents of all batches before ``batch_id``."""
        return self._read(_get_covering_folder_indices(batch_id))

    def overlapped_by(self, batch_id: int) -> DataFrame:
        """Return the earlier extents that overlap this batch's key range in the same group."""
        same_group = [
            col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in self._group
        ]
        ranges_overlap = expr("old.low <= new.high AND new.low <= old.high")
        previous = self.before(batch_id).alias("old")
        current = self.of(batch_id).alias("new")
        return previous.join(current, [*same_group, ranges_overlap], "semi")

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._table.read_batches(batch_ids).drop("batch")


def get_source_batch_ids(extents: DataFrame) -> list[int]:
    """Collect the distinct IDs of the batches that these extents belong to."""
    return [batch_id for (batch_id,) in extents.select("source").distinct().collect()]


def _get_covering_folder_indices(count: int) -> list[int]:
    return [
        (count >> bit << bit) - 1
        for bit in range(count.bit_length())
        if count >> bit & 1
    ]
