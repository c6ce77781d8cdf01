"""Drill down from report aggregates to the underlying hosts, lines and matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    length,
    lit,
    posexplode_outer,
    row_number,
)

from logloom.functions.clock import file_date, time_bucket
from logloom.functions.patterns import matches
from logloom.functions.tokens import last_token, last_token_length
from logloom.operators.groups import with_group_totals
from logloom.operators.hits import extract_distinct_hits, extract_level_hits
from logloom.operators.reports import error_intervals_ranked
from logloom.settings import ERROR, INTERVAL_S, LEVELS, MARKER_PATTERN
from logloom.sources.tables import LINE_KEY


def top_error_intervals_per_host(
    lines: DataFrame, top: int = 3, interval: int = INTERVAL_S
) -> DataFrame:
    """Return the ``top`` intervals by error count for each host and day.

    Rows are (host_id, log_date, position, bucket, n, share), where share is the interval's fraction
    of the host's errors that day. Resent lines are deduplicated. Ranking runs on aggregated counts,
    so a window partition holds one day's buckets regardless of log volume.
    """
    hits = extract_distinct_hits(
        lines,
        "host_id",
        file_date(col("file_name")).alias("log_date"),
        time_bucket(col("line"), interval).alias("bucket"),
        levels=[ERROR],
    )
    counts = (
        hits.dropna()
        .groupBy("host_id", "log_date", "bucket")
        .agg(count("*").alias("n"))
    )
    host_day_window = Window.partitionBy("host_id", "log_date")
    ranked = counts.select(
        "host_id",
        "log_date",
        row_number()
        .over(host_day_window.orderBy(desc("n"), "bucket"))
        .alias("position"),
        "bucket",
        "n",
        (col("n") / F.sum("n").over(host_day_window)).alias("share"),
    )
    return ranked.filter(col("position") <= top)


def worst_interval_lines(
    lines: DataFrame, top: int = 10, interval: int = INTERVAL_S
) -> DataFrame:
    """Return all lines, of any level, in the ``top`` time-of-day intervals by error count.

    Rows are (position, bucket, n_errors, file_id, byte_offset, host_id, line). The ``top``
    intervals are broadcast, so the lines are filtered without a shuffle.
    """
    top_intervals = (
        error_intervals_ranked(lines, interval)
        .filter(col("position") <= top)
        .select(col("position").cast("int"), "bucket", col("n").alias("n_errors"))
    )
    bucketed = lines.withColumn("bucket", time_bucket(col("line"), interval))
    return bucketed.join(broadcast(top_intervals), "bucket").select(
        "position", "bucket", "n_errors", *LINE_KEY, "host_id", "line"
    )


def longest_token_lines(
    lines: DataFrame, top: int = 10, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Return the ``top`` distinct lines by last-token length for each level.

    Rows are (level, position, file_id, byte_offset, token_len, last_token). A first scan finds
    each level's ``top`` largest distinct lengths. Only lines with those lengths can be in the
    result, so only they are shuffled for deduplication.
    """
    line = col("line")
    hits = extract_level_hits(lines, levels).select(
        "level",
        *LINE_KEY,
        last_token_length(line).alias("token_len"),
        last_token(line).alias("last_token"),
    )

    def get_top_per_level(df: DataFrame, *tiebreakers: str) -> DataFrame:
        level_window = Window.partitionBy("level").orderBy(
            desc("token_len"), *tiebreakers
        )
        ranked = df.withColumn("position", row_number().over(level_window))
        return ranked.filter(col("position") <= top)

    top_lengths = get_top_per_level(hits.select("level", "token_len").distinct())
    candidates = hits.join(
        broadcast(top_lengths), ["level", "token_len"], "semi"
    ).distinct()
    return get_top_per_level(candidates, *LINE_KEY).select(
        "level", "position", *LINE_KEY, "token_len", "last_token"
    )


def extract_pattern_matches(
    lines: DataFrame, pattern: str = MARKER_PATTERN
) -> DataFrame:
    """Extract all matches from each distinct line, with the total count of each matched text.

    Rows are (file_id, byte_offset, match_no, match_text, match_len, n_same).
    """
    # posexplode_outer stops the optimizer from inferring a filter that evaluates the regex again.
    exploded_matches = posexplode_outer(matches(col("line"), pattern)).alias(
        "index", "match_text"
    )
    match_rows = (
        lines.select(*LINE_KEY, exploded_matches)
        .filter(col("index").isNotNull())
        .distinct()
    )
    counted = with_group_totals(
        match_rows, ["match_text"], LINE_KEY, n_same=(F.sum, lit(1))
    )
    return counted.select(
        *LINE_KEY,
        (col("index") + 1).alias("match_no"),
        "match_text",
        length("match_text").alias("match_len"),
        "n_same",
    )
