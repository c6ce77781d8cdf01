"""Approximate log summaries using sketches and weighted sampling."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from logloom.functions.draws import hash_to_index
from logloom.functions.tokens import whitespace_tokens
from logloom.operators.records import deduplicate_records
from logloom.settings import ERROR, LEVELS, WARN

SAMPLE_WEIGHTS = {ERROR: 1, WARN: 4}

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
_HLL_BITS = 14
# The error of a frequent-items sketch tracking k items is at most this factor times total / k.
_FREQUENT_ITEMS_ERROR = 3.5
_TASKS_PER_MERGE = 1024


def build_daily_message_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of messages per day and level: (log_date, level, sketch)."""
    valid_records = records.filter(
        col("message").isNotNull() & col("level").isin(*LEVELS)
    )
    # Hash messages first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("message"), _HLL_BITS)
    return valid_records.groupBy(col("ts").cast("date").alias("log_date"), "level").agg(
        sketch.alias("sketch")
    )


def estimate_distinct_messages(sketches: DataFrame) -> DataFrame:
    """Estimate distinct messages per day and over a trailing 7-day window.

    Returns (log_date, level, distinct_day, distinct_week).
    """
    age = col("age")
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    estimates = exploded.groupBy(
        date_add("log_date", age).alias("log_date"), "level"
    ).agg(
        F.max(when(age == 0, hll_sketch_estimate("sketch"))).alias("distinct_day"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_week"),
    )
    return estimates.filter(col("distinct_day").isNotNull())


def find_frequent_tokens(
    lines: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Find tokens that make up at least ``min_share`` of all tokens: (token, n_estimate, total).

    The estimation error is at most ``max_error`` times the total, so tokens with a share as low as
    ``min_share - 2 * max_error`` may also be returned. Each task builds one fixed-size
    frequent-items sketch, and sketches are merged in two stages, so the long tail of tokens that
    occur only once is never shuffled.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be positive and less than half of min_share")
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = min(math.ceil(1 / (min_share - 2 * max_error)), max_tracked)
    merge_group = floor(spark_partition_id() / _TASKS_PER_MERGE).alias("merge_group")
    sketches = (
        lines.select(merge_group, "line")
        .select("merge_group", explode(whitespace_tokens(col("line"))).alias("token"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(token, {max_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    top = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    # Combining zero sketches raises an error. Group by a constant so empty input yields no rows.
    merged = sketches.groupBy(lit("all")).agg(
        top.alias("top"), F.sum("total").alias("total")
    )
    estimates = merged.select(inline("top").alias("token", "n_estimate"), "total")
    return estimates.filter(col("n_estimate") >= (min_share - max_error) * col("total"))


def level_weighted_sample(
    records: DataFrame,
    weights: Mapping[str, int] = SAMPLE_WEIGHTS,
    default_weight: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample deduplicated records at a rate of 1 / ``weight``, stratified by level.

    Returns (record_id, ts, host_id, level, message, weight). Sum the weights to estimate a count.
    Sampling uses a hash of record_id, so reruns, duplicates and new records never change whether
    a record is selected.
    """
    weight = lit(default_weight)
    for level, level_weight in weights.items():
        weight = when(col("level") == level, level_weight).otherwise(weight)
    sampled = records.filter(hash_to_index(weight, lit(seed), col("record_id")) == 0)
    return deduplicate_records(
        sampled, "ts", "host_id", "level", "message", weight.alias("weight")
    )
