"""Report jobs that aggregate a directory of text logs into sorted ``key,value`` text files.

Each output is a single-file directory that overwrites any existing data at its path. Jobs fail
fast and are idempotent.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, format_string, raise_error

from logloom.operators import reports
from logloom.settings import DEFAULT_SETTINGS, ReportSettings
from logloom.sources.text import read_lines
from logloom.storage.paths import check_paths_disjoint
from logloom.storage.text import write_report
from logloom.storage.workspace import checkpoint

_log = logging.getLogger(__name__)


class MissingTimestampError(ValueError):
    """Raised in strict mode when a line contains a counted level but has no leading timestamp."""


class ReportPaths(NamedTuple):
    """The six output paths of a full run, in write order."""

    interval_counts: str
    interval_report: str
    error_counts: str
    error_ranking: str
    level_totals: str
    longest_tokens: str


def run_all_reports(
    spark: SparkSession,
    logs: str,
    outputs: ReportPaths,
    settings: ReportSettings = DEFAULT_SETTINGS,
    set_aside: str | None = None,
) -> None:
    """Write all six outputs from a single scan of ``logs``.

    Lines with a level hit but no timestamp are excluded from the four interval outputs. They are
    quarantined in the Parquet table ``set_aside`` as (line, level, n_hits), or else counted in a
    warning. With ``settings.strict`` they raise MissingTimestampError before any output is modified.
    """
    check_paths_disjoint(spark, [logs], [*outputs, set_aside])
    hit_counts = _aggregate_logs(
        spark, logs, [*settings.levels, settings.error_level], settings, set_aside
    )
    _write_intervals(
        hit_counts, outputs.interval_counts, outputs.interval_report, settings
    )
    _write_ranking(hit_counts, outputs.error_counts, outputs.error_ranking, settings)
    by_level = hit_counts.filter(col("level").isin(*settings.levels)).groupBy("level")
    _write_per_level(by_level.agg(F.sum("n_any").alias("n")), outputs.level_totals, "n")
    max_lengths = by_level.agg(F.max("max_len").alias("max_len")).dropna()
    _write_per_level(max_lengths, outputs.longest_tokens, "max_len")


def run_interval_report(
    spark: SparkSession,
    logs: str,
    counts_path: str,
    report_path: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    set_aside: str | None = None,
) -> None:
    """Write hits per interval as ``<bucket> <level>,<n>`` and as ``<H:M:S>  <level>,<n>`` lines."""
    check_paths_disjoint(spark, [logs], [counts_path, report_path, set_aside])
    hit_counts = _aggregate_logs(spark, logs, settings.levels, settings, set_aside)
    _write_intervals(hit_counts, counts_path, report_path, settings)


def run_error_ranking(
    spark: SparkSession,
    logs: str,
    counts_path: str,
    report_path: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    set_aside: str | None = None,
) -> None:
    """Write errors per interval as ``<bucket> ERROR,<n>`` and, ranked, as ``<n>,<H:M:S>  ERROR``.

    Only lines with an error hit require a timestamp.
    """
    check_paths_disjoint(spark, [logs], [counts_path, report_path, set_aside])
    hit_counts = _aggregate_logs(
        spark, logs, [settings.error_level], settings, set_aside
    )
    _write_ranking(hit_counts, counts_path, report_path, settings)


def run_level_totals(
    spark: SparkSession,
    logs: str,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> None:
    """Write the hit count for each level as ``<level>,<n>`` lines."""
    check_paths_disjoint(spark, [logs], [output])
    _write_per_level(
        reports.level_counts(read_lines(spark, logs), settings.levels), output, "n"
    )


def run_longest_tokens(
    spark: SparkSession,
    logs: str,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> None:
    """Write the length of each level's longest last token as ``<level>,<length>`` lines."""
    check_paths_disjoint(spark, [logs], [output])
    max_lengths = reports.max_last_token_length(
        read_lines(spark, logs), settings.levels
    )
    _write_per_level(max_lengths, output, "max_len")


def run_longest_matches(
    spark: SparkSession,
    logs: str,
    output: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> None:
    """Write the length of each level's longest pattern match as ``<level>,<length>`` lines."""
    check_paths_disjoint(spark, [logs], [output])
    lines = read_lines(spark, logs)
    max_lengths = reports.max_pattern_match_length(
        lines, settings.pattern, settings.levels
    )
    _write_per_level(max_lengths, output, "max_len")


def _aggregate_logs(
    spark: SparkSession,
    logs: str,
    levels: Sequence[str],
    settings: ReportSettings,
    set_aside: str | None,
) -> DataFrame:
    """Aggregate hits by time bucket and level in one scan, handling lines without a timestamp.

    The number of rows per level is bounded by the number of time buckets, not by the input size.
    """
    count_hits = partial(
        reports.tally_hits, read_lines(spark, logs), settings.interval, levels
    )
    if settings.strict:
        hit_counts = _aggregate_strict(count_hits)
        if set_aside:
            _quarantine_missing_timestamps(hit_counts, set_aside)
        return hit_counts
    if set_aside:
        counts_with_lines = count_hits(col("line")).persist()
        try:
            _quarantine_missing_timestamps(counts_with_lines, set_aside)
            return checkpoint(reports.sum_by_bucket_and_level(counts_with_lines))
        finally:
            counts_with_lines.unpersist()
    hit_counts = checkpoint(count_hits())
    if (
        n_skipped := hit_counts.filter(col("bucket").isNull())
        .agg(F.sum("n"))
        .first()[0]
    ):
        _log.warning(
            "%d hits are in no interval because their lines have no clock", n_skipped
        )
    return hit_counts


def _aggregate_strict(count_hits: Callable[[Column], DataFrame]) -> DataFrame:
    """Aggregate hits, failing on the first line that has a hit but no timestamp."""
    error_message = format_string("a line holds %s but no clock: %s", "level", "line")
    try:
        return checkpoint(count_hits(raise_error(error_message)))
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise MissingTimestampError(
            error.getMessageParameters()["errorMessage"]
        ) from error


def _quarantine_missing_timestamps(hit_counts: DataFrame, path: str) -> None:
    lines = hit_counts.select(
        col("clockless").alias("line"), "level", col("n").alias("n_hits")
    )
    lines.filter(col("line").isNotNull()).write.mode("overwrite").parquet(path)


def _write_intervals(
    hit_counts: DataFrame, counts_path: str, report_path: str, settings: ReportSettings
) -> None:
    counts = _labelled_counts(hit_counts, settings.levels, settings.interval)
    _write_pairs(counts, counts_path, concat_ws(" ", "bucket", "level"), "n")
    write_report(
        counts,
        report_path,
        reports.format_interval_line(),
        reports.format_interval_key(),
    )


def _write_ranking(
    hit_counts: DataFrame, counts_path: str, report_path: str, settings: ReportSettings
) -> None:
    counts = _labelled_counts(hit_counts, [settings.error_level], settings.interval)
    _write_pairs(counts, counts_path, concat_ws(" ", "bucket", "level"), "n")
    write_report(
        counts, report_path, reports.format_ranking_line(), desc("n"), "bucket"
    )


def _labelled_counts(
    hit_counts: DataFrame, levels: Sequence[str], interval: int
) -> DataFrame:
    is_reportable = (
        col("bucket").isNotNull() & (col("n") > 0) & col("level").isin(*levels)
    )
    return reports.label_intervals(hit_counts.filter(is_reportable), interval)


def _write_per_level(rows: DataFrame, path: str, value_column: str) -> None:
    _write_pairs(rows, path, col("level"), value_column)


def _write_pairs(rows: DataFrame, path: str, key: Column, value_column: str) -> None:
    write_report(rows, path, concat_ws(",", key, value_column), key)
