"""Skew-resistant sorting and running aggregates.

A plain window processes each key in one task, and a single file, host or thread can account for a
third of all rows. Each key's rows are therefore split into contiguous blocks, identified by the
``block`` column. Windows run within blocks, and one summary row per block propagates the
aggregates across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from logloom.functions.draws import hash_to_fraction
from logloom.operators.groups import drop_null_keys
from logloom.session import shuffle_partitions
from logloom.storage.workspace import checkpoint, materialize

BLOCK_BYTES = 1 << 20

_BLOCKS_PER_PARTITION = 16
_MAX_BLOCKS = 1 << 16
# Part file numbers have five digits. With more partitions, file names would not sort in row order.
_MAX_SORTED_PARTITIONS = 100_000


def with_offset_blocks(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split every file into blocks by byte_offset. A block has at most ``block_bytes`` lines."""
    offset = col("byte_offset")
    return lines.withColumn(
        "block", zeroifnull(offset - pmod(offset, lit(block_bytes)))
    )


def with_sampled_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split each key's ordered rows into blocks of similar row counts. Runs two narrow scans.

    Fixed time ranges would put a whole burst in one block. Boundaries instead come from a bounded
    sample of the rows, so they follow the data density and most small keys are not split.

    Materialize in-memory input first, or Spark will re-parse the boundaries for every row.
    """
    sort_key = struct(xxhash64(*keys).alias("key_hash"), *order)
    sort_keys = df.select(sort_key.alias("place"))
    target_blocks = min(
        _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession), _MAX_BLOCKS
    )
    sample = sort_keys.filter(
        hash_to_fraction(col("place")) < target_blocks / max(df.count(), 1)
    )
    sampled_keys = sort_array(collect_set("place"))
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    bounds_json, n_bounds = sample.agg(
        to_json(sampled_keys, json_options), F.size(sampled_keys)
    ).first()
    bounds = from_json(
        lit(bounds_json), ArrayType(sort_keys.schema["place"].dataType), json_options
    )
    return df.withColumn("block", zeroifnull(_count_up_to(bounds, n_bounds, sort_key)))


def deduplicate_with_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate rows and assign sampled blocks, materializing so the source is scanned once."""
    return with_sampled_blocks(materialize(df.distinct()), keys, order)


def _count_up_to(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(max(size, 1).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            probe = index + step
            return when(try_element_at(sorted_array, probe) <= target, probe).otherwise(
                index
            )

        return F.aggregate(steps, lit(0), advance)

    # Wrap the value in an array so it is evaluated once rather than once per step.
    return transform(array(value), binary_search)[0]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value`` from the start or end of a sequence to each row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    from_end: bool = False
    with_own_row: bool = True

    def inside_block(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the running aggregate within the current row's block."""
        frame = self._frame([*keys, "block"], order, self.with_own_row)
        return self.aggregate(self.value).over(frame)

    def from_other_blocks(self, block_total: Column, keys: Sequence[str]) -> Column:
        """Aggregate the totals of all preceding blocks, or all following blocks if ``from_end``."""
        return self.aggregate(block_total).over(
            self._frame(keys, ["block"], with_own_row=False)
        )

    def _frame(
        self, keys: Sequence[str], order: Sequence[str], with_own_row: bool
    ) -> WindowSpec:
        direction = desc if self.from_end else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, 0 if with_own_row else -1)


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum of ``value``, which must be non-null, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda block_sum, offset: block_sum + zeroifnull(offset)
    )


def running_count(condition: Column) -> RunningAggregate:
    """Build a running count of rows that match ``condition``, including the current row."""
    return running_sum(when(condition, 1).otherwise(0))


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value``, including the current row and ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def exclusive_running_max(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value``, excluding the current row and ignoring nulls."""
    return RunningAggregate(value, F.max, greatest, with_own_row=False)


def reverse_running_min(value: Column) -> RunningAggregate:
    """Build a running minimum of ``value`` over the current and following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least, from_end=True)


def with_running(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates across all blocks of each key. Rows with a null key are dropped."""
    block_keys = [*keys, "block"]
    blocks = drop_null_keys(blocks, keys)
    block_totals = blocks.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    carry_cols, running_cols = [], {}
    for name, agg in columns.items():
        carry_cols.append(agg.from_other_blocks(col(name), keys).alias(name))
        running_cols[name] = agg.combine(
            agg.inside_block(keys, order), col("carried")[name]
        )
    carryover = (
        block_totals.select(*block_keys, *carry_cols)
        .dropna(how="all", subset=list(columns))
        .select(*block_keys, struct(*columns).alias("carried"))
    )
    return (
        blocks.join(carryover, block_keys, "left")
        .withColumns(running_cols)
        .drop("carried")
    )


def sort_with_tiebreaker(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows that come directly from a file scan and may have many duplicate sort keys.

    Rows with equal keys would all go to one task, so ties are broken by scan position.
    """
    numbered = df.withColumn("scan_no", monotonically_increasing_id())
    return numbered.orderBy(*order, "scan_no").drop("scan_no")


def sort_for_write(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows, capping the partition count so that output file names follow the sort order."""
    if shuffle_partitions(df.sparkSession) <= _MAX_SORTED_PARTITIONS:
        return df.orderBy(*order)
    return df.repartitionByRange(_MAX_SORTED_PARTITIONS, *order).sortWithinPartitions(
        *order
    )


class SortedRows:
    """A sorted DataFrame, checkpointed so that it can be both written and numbered in order."""

    def __init__(self, sorted_df: DataFrame) -> None:
        self._columns = sorted_df.columns
        position_cols = {
            "part": spark_partition_id(),
            "slot": monotonically_increasing_id(),
        }
        self._parts = checkpoint(sorted_df.withColumns(position_cols))

    def rows(self) -> DataFrame:
        """Return the rows in their sorted partitions."""
        return self._parts.select(*self._columns)

    def with_position(self, *keys: str) -> DataFrame:
        """Prepend a 1-based ``position`` column that restarts for each group of ``keys``.

        ``keys`` must be a prefix of the sort order. Each partition numbers its own rows, and only
        the per-partition row counts are shuffled to a single task.
        """
        join_key = struct(*keys, "part").alias("stretch")
        sizes = self._parts.groupBy(*keys, "part").agg(
            count("*").alias("size"), F.max("slot").alias("last_slot")
        )
        last_position = F.sum("size").over(Window.partitionBy(*keys).orderBy("part"))
        offsets = sizes.select(
            join_key, (last_position - col("last_slot")).alias("shift")
        )
        if not keys:
            offsets = broadcast(offsets)  # One row per partition.
        joined = self._parts.select("*", join_key).join(offsets, "stretch")
        return joined.select(
            (col("slot") + col("shift")).alias("position"), *self._columns
        )
