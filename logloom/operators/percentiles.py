"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when, zeroifnull

# A bin has at most 2^20 distinct values. For microseconds it spans about a second.
_BIN_BITS = 20


def contains_percentile(
    percent: int | Column, size: Column, end_rank: Column, total: Column
) -> Column:
    """Return whether the ``size`` values ending at ``end_rank`` contain the nearest-rank percentile."""
    target = percent * total
    return (100 * (end_rank - size) < target) & (target <= 100 * end_rank)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    unit: str,
    **conditions: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles of the non-null integer column ``value`` for each key.

    Returns (keys, n, p<percent>_<unit> for each percent, max_<unit>), followed by the number of
    values that match each of ``conditions``. A coarse histogram locates the bin that contains each
    percentile, and only the distinct values in those bins are sorted.
    """
    if not percents or not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"percents must be above 0 and at most 100, got {percents}")
    value, count, size, n = map(col, ("value", "count", "size", "n"))
    bin_id = zeroifnull(shiftright(value, _BIN_BITS)).alias("bin")
    value_counts = df.groupBy(*keys, bin_id, value).count()

    key_window = Window.partitionBy(*keys)
    max_col = f"max_{unit}"
    histogram = value_counts.groupBy(*keys, "bin").agg(
        F.sum(count).alias("size"),
        F.max(value).alias(max_col),
        *(
            F.sum(when(cond, count).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
    )
    target_bins = histogram.withColumns(
        {
            "bin_end": F.sum(size).over(key_window.orderBy("bin")),
            "n": F.sum(size).over(key_window),
            max_col: F.max(max_col).over(key_window),
            **{name: F.sum(name).over(key_window) for name in conditions},
        }
    ).filter(
        reduce(or_, (contains_percentile(p, size, col("bin_end"), n) for p in percents))
    )

    rank_in_bin = F.sum(count).over(Window.partitionBy(*keys, "bin").orderBy(value))
    ranked = value_counts.join(target_bins, [*keys, "bin"]).withColumn(
        "rank", col("bin_end") - size + rank_in_bin
    )

    def get_percentile(percent: int) -> Column:
        is_percentile = contains_percentile(percent, count, col("rank"), n)
        return F.max(when(is_percentile, value)).alias(f"p{percent}_{unit}")

    totals = [F.max(name).alias(name) for name in (max_col, *conditions)]
    return ranked.groupBy(*keys).agg(
        F.max(n).alias("n"), *map(get_percentile, percents), *totals
    )
