"""Time series of log level counts for charts and dashboards."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from logloom.functions.clock import (
    SECONDS_PER_DAY,
    seconds_to_bucket,
    file_date,
    interval_start_time,
    time_bucket,
)
from logloom.functions.patterns import longest_match_length
from logloom.functions.tokens import last_token
from logloom.operators.hits import extract_distinct_hits, extract_level_hits
from logloom.operators.reports import bucket_counts
from logloom.settings import INTERVAL_S, LEVELS, MARKER_PATTERN, check_interval

ALL_LEVELS = "ALL"
ROLLUP_WIDTHS_S = (INTERVAL_S, 60, 3600, SECONDS_PER_DAY)


def dated_level_counts(
    lines: DataFrame, interval: int = INTERVAL_S, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Count level hits per date and time interval: (window_start, level, n, n_hosts).

    The date is parsed from the file name. Resent lines are deduplicated, and lines with no valid
    date or time are dropped.
    """
    start = interval_start_time(file_date(col("file_name")), col("line"), interval)
    hits = extract_distinct_hits(
        lines, "host_id", start.alias("window_start"), levels=levels
    )
    counts = hits.groupBy("window_start", "level").agg(
        count("window_start").alias("n"), count_distinct("host_id").alias("n_hosts")
    )
    return counts.filter("n > 0")


def level_counts_rollup(
    lines: DataFrame,
    widths: Sequence[int] = ROLLUP_WIDTHS_S,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Roll up level counts at several bucket widths: (width_s, bucket, level, n, share).

    Level ``ALL`` holds the bucket total. All widths are derived from a single aggregation at their
    greatest common divisor.
    """
    check_interval(min(widths))
    base_width = math.gcd(*widths)
    rebucketed = (
        bucket_counts(lines, base_width, levels)
        .withColumn("width_s", explode(lit(sorted(set(widths)))))
        .withColumn(
            "bucket", seconds_to_bucket(col("bucket") * base_width, col("width_s"))
        )
    )
    keys = ["width_s", "bucket"]
    counts = rebucketed.groupingSets([[*keys, "level"], keys], *keys, "level").agg(
        F.sum("n").alias("n")
    )
    total = F.max("n").over(Window.partitionBy(*keys))
    return counts.fillna({"level": ALL_LEVELS}).withColumn("share", col("n") / total)


def dense_level_timeline(lines: DataFrame, interval: int = INTERVAL_S) -> DataFrame:
    """Return zero-filled counts per interval of the day, with rolling and cumulative error totals.

    Returns (bucket, n_error, n_warn, n_info, n_debug, errors_last_minute, errors_so_far). The
    window functions run in a single partition of at most 86,400 rows.
    """
    counts = bucket_counts(lines, interval)
    n_buckets = math.ceil(SECONDS_PER_DAY / interval)
    all_buckets = lines.sparkSession.range(n_buckets, numPartitions=1).toDF("bucket")
    level_aggs = [
        F.sum(when(col("level") == level, col("n")).otherwise(0)).alias(
            f"n_{level.lower()}"
        )
        for level in LEVELS
    ]
    timeline = (
        counts.unionByName(all_buckets, allowMissingColumns=True)
        .repartition(1)
        .groupBy("bucket")
        .agg(*level_aggs, bool_or(col("level").isNull()).alias("within_day"))
        .filter("within_day")
        .drop("within_day")
    )
    cumulative_window = Window.orderBy("bucket")
    last_minute_window = cumulative_window.rowsBetween(1 - math.ceil(60 / interval), 0)
    return timeline.withColumns(
        {
            "errors_last_minute": F.sum("n_error").over(last_minute_window),
            "errors_so_far": F.sum("n_error").over(cumulative_window),
        }
    )


def pattern_counts_by_interval(
    lines: DataFrame,
    pattern: str = MARKER_PATTERN,
    interval: int = INTERVAL_S,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Count level hits per interval on lines whose last token matches ``pattern``.

    Returns (bucket, level, n_marked, n, max_len), where n_marked counts hits on matching lines and
    n counts all hits for that bucket and level.
    """
    line = col("line")
    hits = extract_level_hits(lines, levels).select(
        time_bucket(line, interval).alias("bucket"),
        "level",
        longest_match_length(last_token(line), pattern).alias("match_len"),
    )
    counts = hits.groupBy("bucket", "level").agg(
        count("match_len").alias("n_marked"),
        count("bucket").alias("n"),
        F.max("match_len").alias("max_len"),
    )
    return counts.filter("n > 0 AND n_marked > 0")
