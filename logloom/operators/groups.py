"""Join group aggregates back to their rows, using salting to handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    log2,
    sequence,
    when,
    xxhash64,
)

from logloom.functions.draws import hash_to_index
from logloom.session import shuffle_partitions

AggregateSpec = tuple[Callable[[Column], Column], Column]
# Key hash -> number of salts for that key
HotKeys = dict[int, int]

# Salt buckets hash to random partitions, so they must be much smaller than a partition to balance.
_SALTS_PER_PARTITION = 8


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null key before joining them to their own aggregates.

    Otherwise the join adds this filter to one side only, and the sides cannot reuse their input.
    """
    for key in keys:
        rows = rows.filter(col(key).isNotNull())
    return rows


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **totals: AggregateSpec,
) -> DataFrame:
    """Add aggregates over all rows with equal, non-null ``keys``, like an unordered window.

    Each total is a pair such as ``(F.sum, value)``, whose function must also merge partial results:
    sum, min or max. Groups are salted by a hash of the ``spread_by`` columns, so the final merge
    processes only one partial aggregate per group and salt.
    """
    salt = hash_to_index(shuffle_partitions(rows.sparkSession), *map(col, spread_by))
    salted = drop_null_keys(rows, keys).withColumn("salt", salt)
    partial_totals = salted.groupBy(*keys, "salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    window = Window.partitionBy(*keys)
    merged = {
        name: agg_func(col(name)).over(window) for name, (agg_func, _) in totals.items()
    }
    return salted.join(partial_totals.withColumns(merged), [*keys, "salt"]).drop("salt")


def join_group_table(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size_col: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a ``salted_join`` to ``groups``, detecting hot keys from ``size_col``.

    ``groups`` should be materialized and have one row per group.
    """
    return salted_join(
        rows, groups, [key], find_hot_keys(groups, key, size_col), spread_by, how
    )


def find_hot_keys(groups: DataFrame, key: str, size_col: str = "count") -> HotKeys:
    """Find keys larger than the average partition and assign salt counts proportional to size.

    There are fewer hot keys than partitions, and the total number of salts is at most a small
    multiple of the partition count.
    """
    avg_partition_size = groups.agg(
        F.sum(size_col) / shuffle_partitions(groups.sparkSession)
    ).scalar()
    skew_factor = F.pow(lit(2), ceil(log2(col(size_col) / avg_partition_size))).cast(
        "int"
    )
    hot_groups = groups.filter(col(size_col) > avg_partition_size)
    return dict(
        hot_groups.select(xxhash64(key), skew_factor * _SALTS_PER_PARTITION).collect()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the rows whose first join key is in ``hot_keys``.

    These rows are salted by the ``spread_by`` columns, and the matching ``lookup`` rows are
    replicated for each salt. Other keys are not split. The first join key must have the same type
    on both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, got {how!r}")
    num_salts = lit(1)
    for salt_count in set(hot_keys.values()):
        hashes = [key_hash for key_hash in hot_keys if hot_keys[key_hash] == salt_count]
        num_salts = when(xxhash64(keys[0]).isin(hashes), salt_count).otherwise(
            num_salts
        )
    salted = rows.withColumn("salt", hash_to_index(num_salts, *map(col, spread_by)))
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
