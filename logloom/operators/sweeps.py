"""Compute reports for multiple stored settings in a single scan of the logs.

``settings`` has the schema of the report_settings table. It is joined rather than collected, and
Spark broadcasts it only if its file size is below the session's broadcast threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    size,
    when,
)

from logloom.functions.clock import bucket_label, seconds_to_bucket, second_of_day
from logloom.functions.patterns import is_valid_pattern, max_text_length, matches
from logloom.functions.tokens import last_token, space_tokens

_PRECOMPILED_PATTERNS = 64


def validate_interval_settings(settings: DataFrame) -> DataFrame:
    """Validate interval report settings, adding a rejection ``reason`` (null if valid)."""
    interval = col("interval_s")
    reason = when(interval.isNull(), "no_interval").when(
        interval < 1, "interval_below_1"
    )
    return _with_rejection_reason(settings, reason)


def validate_pattern_settings(settings: DataFrame) -> DataFrame:
    """Validate pattern search settings, adding a rejection ``reason`` (null if valid)."""
    pattern = col("match_pattern")
    reason = when(pattern.isNull(), "no_pattern").when(
        ~is_valid_pattern(pattern), "bad_pattern"
    )
    return _with_rejection_reason(settings, reason)


def get_rejected_settings(validated: DataFrame) -> DataFrame:
    """Return the settings that failed validation: (setting_id, setting_name, reason)."""
    return validated.filter("reason IS NOT NULL").select(
        "setting_id", "setting_name", "reason"
    )


def interval_counts_by_settings(lines: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute the interval report for each valid setting.

    Returns (setting_id, bucket, interval_start, level, n). Level tokens are pre-aggregated per
    second, so only the aggregated rows fan out in the join with the settings.
    """
    tokens = lines.select("line", explode(space_tokens(col("line"))).alias("level"))
    per_second = (
        tokens.join(explode_interval_settings(settings), "level", "semi")
        .withColumn("second", second_of_day(col("line")))
        .groupBy("level", "second")
        .agg(count("second").alias("n"))
        .filter("n > 0")
    )
    return roll_up_seconds(per_second, settings)


def explode_interval_settings(settings: DataFrame) -> DataFrame:
    """Explode each valid setting into one row per level: (setting_id, interval_s, level)."""
    return _explode_levels(validate_interval_settings(settings), "interval_s")


def roll_up_seconds(per_second: DataFrame, settings: DataFrame) -> DataFrame:
    """Roll up per-second counts (level, second, n) into each valid setting's interval report."""
    interval = col("interval_s")
    counts = (
        per_second.join(explode_interval_settings(settings), "level")
        .withColumn("bucket", seconds_to_bucket(col("second"), interval))
        .groupBy("setting_id", "interval_s", "bucket", "level")
        .agg(F.sum("n").alias("n"))
    )
    label = bucket_label(col("bucket"), interval).alias("interval_start")
    return counts.select("setting_id", "bucket", label, "level", "n")


def pattern_lengths_by_settings(lines: DataFrame, settings: DataFrame) -> DataFrame:
    """Aggregate pattern matches in each line's last token, per valid setting and level.

    Returns (setting_id, level, n_lines, n_matches, max_len). Each distinct (level, pattern) pair
    is evaluated once, even if several settings use it.
    """
    setting_levels = _explode_levels(
        validate_pattern_settings(settings), "match_pattern"
    )
    searches = setting_levels.select("level", "match_pattern").distinct()
    line = col("line")
    tokens = lines.select(
        "line", explode(array_distinct(space_tokens(line))).alias("level")
    )
    line_matches = tokens.join(searches, "level").withColumn(
        "found", _extract_matches(last_token(line), searches)
    )
    totals = line_matches.groupBy("level", "match_pattern").agg(
        count_if(size("found") > 0).alias("n_lines"),
        F.sum(size("found")).alias("n_matches"),
        F.max(max_text_length(col("found"))).alias("max_len"),
    )
    return (
        totals.filter("n_lines > 0")
        .join(setting_levels, ["level", "match_pattern"])
        .select("setting_id", "level", "n_lines", "n_matches", "max_len")
    )


def _extract_matches(text: Column, searches: DataFrame) -> Column:
    """Extract all matches of each row's match_pattern from ``text``.

    Spark recompiles a regex column whenever its value changes between rows. To avoid this, up to
    ``_PRECOMPILED_PATTERNS`` patterns each get a branch with a literal regex. Any others fall back
    to the slower column-based match.
    """
    pattern = col("match_pattern")
    pattern_rows = searches.select(pattern).distinct().take(_PRECOMPILED_PATTERNS)
    branches = [
        when(pattern == literal, matches(text, literal)) for (literal,) in pattern_rows
    ]
    return coalesce(*branches, matches(text, pattern))


def _level_words() -> Column:
    return array_distinct(array_remove(array_compact("levels"), ""))


def _with_rejection_reason(settings: DataFrame, reason: Column) -> DataFrame:
    has_no_levels = col("levels").isNull() | (size(_level_words()) == 0)
    return settings.withColumn("reason", reason.when(has_no_levels, "no_level_words"))


def _explode_levels(validated: DataFrame, option_col: str) -> DataFrame:
    valid_settings = validated.filter(col("reason").isNull())
    return valid_settings.select(
        "setting_id", option_col, explode(_level_words()).alias("level")
    )
