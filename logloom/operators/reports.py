"""Log level reports over raw lines. They need only the ``line`` column and accept streaming input.

Each report is one scan and one aggregation. Map-side partial aggregation limits the shuffle to at
most one row per task, bucket and level, regardless of bucket skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    row_number,
    when,
)

from logloom.functions.clock import bucket_label, time_bucket
from logloom.functions.patterns import longest_match_length
from logloom.functions.tokens import last_token, last_token_length, whitespace_tokens
from logloom.operators.hits import extract_whitespace_hits, extract_level_hits
from logloom.settings import ERROR, INTERVAL_S, LEVELS, MARKER_PATTERN


def bucket_counts(
    lines: DataFrame, interval: int = INTERVAL_S, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Count hits per time-of-day bucket and level, skipping lines without a timestamp.

    Returns (bucket, level, n).
    """
    hits = extract_level_hits(lines, levels).withColumn(
        "bucket", time_bucket(col("line"), interval)
    )
    # Filter on the count so that the optimized plan does not parse every timestamp twice.
    return (
        hits.groupBy("bucket", "level").agg(count("bucket").alias("n")).filter("n > 0")
    )


def label_intervals(counts: DataFrame, interval: int = INTERVAL_S) -> DataFrame:
    """Add a formatted start time to bucket counts, returning (bucket, interval_start, level, n)."""
    label = bucket_label(col("bucket"), interval)
    return counts.select("bucket", label.alias("interval_start"), "level", "n")


def rank_intervals(counts: DataFrame, interval: int = INTERVAL_S) -> DataFrame:
    """Rank each level's buckets by descending hit count.

    Returns (position, n, bucket, interval_start, level).
    """
    window = Window.partitionBy("level").orderBy(desc("n"), "bucket")
    position = row_number().over(window).cast("bigint")
    labelled = label_intervals(counts, interval)
    return labelled.select(
        position.alias("position"), "n", "bucket", "interval_start", "level"
    )


def level_counts_by_interval(
    lines: DataFrame, interval: int = INTERVAL_S, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Count hits per level and time-of-day interval, aggregated across all days."""
    return label_intervals(bucket_counts(lines, interval, levels), interval)


def error_intervals_ranked(
    lines: DataFrame, interval: int = INTERVAL_S, level: str = ERROR
) -> DataFrame:
    """Rank time-of-day intervals that have errors by descending count, earliest first on ties."""
    return rank_intervals(bucket_counts(lines, interval, [level]), interval)


def level_counts(lines: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Count hits per level, returning (level, n). Tabs and form feeds also delimit tokens here."""
    return (
        extract_level_hits(lines, levels, whitespace_tokens)
        .groupBy("level")
        .agg(count("*").alias("n"))
    )


def max_last_token_length(
    lines: DataFrame, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Return the maximum UTF-16 length of a line's last token per level, as (level, max_len)."""
    max_length = F.max(last_token_length(col("line")))
    return (
        extract_level_hits(lines, levels)
        .groupBy("level")
        .agg(max_length.alias("max_len"))
    )


def max_pattern_match_length(
    lines: DataFrame, pattern: str = MARKER_PATTERN, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Return the maximum match length in a line's last token per level, as (level, max_len).

    Levels without a match are omitted.
    """
    token = last_token(col("line"))
    hits = extract_level_hits(lines.filter(token.rlike(pattern)), levels)
    max_length = F.max(longest_match_length(token, pattern))
    lengths = hits.groupBy("level").agg(max_length.alias("max_len"))
    return lengths.filter(col("max_len").isNotNull())


def level_totals(lines: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Compute ``level_counts`` and ``max_last_token_length`` in one pass as (level, n, max_len)."""
    length = when(col("spaced"), last_token_length(col("line")))
    return (
        extract_whitespace_hits(lines, levels)
        .groupBy("level")
        .agg(count("*").alias("n"), F.max(length).alias("max_len"))
    )


def tally_hits(
    lines: DataFrame,
    interval: int = INTERVAL_S,
    levels: Sequence[str] = LEVELS,
    if_clockless: Column | None = None,
) -> DataFrame:
    """Compute the shared aggregate for all four reports, so that the logs are scanned only once.

    Returns (bucket, clockless, level, n, n_any, max_len). n counts space-delimited hits and n_any
    counts whitespace-delimited hits. Lines without a timestamp share the null bucket, so the number
    of time buckets bounds the output size. If given, ``if_clockless`` is evaluated for their hits
    and used as an additional grouping key.
    """
    line = col("line")
    is_space_delimited = col("spaced")
    hits = extract_whitespace_hits(lines, levels).withColumn(
        "bucket", time_bucket(line, interval)
    )
    fallback_key = when(is_space_delimited & col("bucket").isNull(), if_clockless).cast(
        "string"
    )
    return hits.groupBy("bucket", fallback_key.alias("clockless"), "level").agg(
        count_if(is_space_delimited).alias("n"),
        count("*").alias("n_any"),
        F.max(when(is_space_delimited, last_token_length(line))).alias("max_len"),
    )


def sum_by_bucket_and_level(hit_counts: DataFrame) -> DataFrame:
    """Roll up hit counts to one row per bucket and level, across all ``clockless`` values."""
    return hit_counts.groupBy("bucket", "level").agg(
        F.sum("n").alias("n"),
        F.sum("n_any").alias("n_any"),
        F.max("max_len").alias("max_len"),
    )


def format_interval_key() -> Column:
    """Format a labelled count's key as ``<H:M:S>  <level>``.

    Keys sort lexicographically, so 10:0:0 comes before 9:5:3.
    """
    return concat_ws("  ", "interval_start", "level")


def format_interval_line() -> Column:
    """Format a labelled count as a line of the interval report."""
    return concat_ws(",", format_interval_key(), "n")


def format_ranking_line() -> Column:
    """Format a labelled count as a line of the error ranking."""
    return concat_ws(",", "n", format_interval_key())
