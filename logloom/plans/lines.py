"""Analyses and audits of raw log lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from logloom.jobs import intake
from logloom.operators import (
    audits,
    drilldown,
    file_order,
    fleet,
    history,
    sketches,
    sweeps,
    timelines,
)
from logloom.sources.tables import read_table
from logloom.storage.tables import store_table
from logloom.storage.workspace import work_folder

_log = logging.getLogger(__name__)


def dated_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each level per date and 3-second interval."""
    return timelines.dated_level_counts(_read_log_lines(spark, data_dir))


def level_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each level per 3 seconds, minute, hour and day, with totals and shares."""
    return timelines.level_counts_rollup(_read_log_lines(spark, data_dir))


def dense_level_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled 3-second timeline with rolling and cumulative error totals."""
    return timelines.dense_level_timeline(_read_log_lines(spark, data_dir))


def pattern_counts_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits on lines matching the marker pattern, by interval and level."""
    return timelines.pattern_counts_by_interval(_read_log_lines(spark, data_dir))


def compare_with_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each interval's error rate with that of previous runs."""
    saved_counts = read_table(spark, data_dir, "saved_counts").filter("kind = 'all'")
    return history.compare_with_history(_read_log_lines(spark, data_dir), saved_counts)


def interval_counts_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the interval report for each stored setting and record rejected settings."""
    settings = read_table(spark, data_dir, "report_settings")
    _record_rejected_settings(sweeps.validate_interval_settings(settings))
    return sweeps.interval_counts_by_settings(
        _read_log_lines(spark, data_dir), settings
    )


def pattern_lengths_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pattern search for each stored setting and record rejected settings."""
    settings = read_table(spark, data_dir, "report_settings")
    _record_rejected_settings(sweeps.validate_pattern_settings(settings))
    return sweeps.pattern_lengths_by_settings(
        _read_log_lines(spark, data_dir), settings
    )


def top_error_intervals_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three intervals by error count per host and day."""
    return drilldown.top_error_intervals_per_host(_read_log_lines(spark, data_dir))


def worst_interval_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines in the ten intervals with the most errors."""
    return drilldown.worst_interval_lines(_read_log_lines(spark, data_dir))


def longest_token_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lines with the longest last token per level."""
    return drilldown.longest_token_lines(_read_log_lines(spark, data_dir))


def extract_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each marker pattern match with its position and occurrence count."""
    return drilldown.extract_pattern_matches(_read_log_lines(spark, data_dir))


def fleet_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate level counts by service and site."""
    hosts = read_table(spark, data_dir, "log_hosts")
    return fleet.fleet_level_summary(_read_log_lines(spark, data_dir), hosts)


def level_mix_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that deviate from the expected log level distribution."""
    return fleet.level_mix_conformance(_read_log_lines(spark, data_dir))


def approx_last_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of last-token length by service and level."""
    hosts = read_table(spark, data_dir, "log_hosts")
    return fleet.last_token_quantiles(_read_log_lines(spark, data_dir), hosts)


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that make up at least 0.2% of all tokens."""
    return sketches.find_frequent_tokens(_read_log_lines(spark, data_dir))


def level_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reports' token counts with the actual record count per level."""
    return audits.level_hit_audit(_read_log_lines(spark, data_dir))


def validate_line_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines without a valid time and report which files would fail in strict mode."""
    return intake.validate_times(
        _read_log_lines(spark, data_dir), work_folder(spark, "quarantine")
    )


def file_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure backward jumps and gaps between consecutive timestamps in each file."""
    return audits.file_clock_audit(_read_log_lines(spark, data_dir))


def saved_counts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each previous run's two count files are complete and their error counts match."""
    return history.saved_counts_audit(read_table(spark, data_dir, "saved_counts"))


def file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file manifest with the lines received."""
    manifest = read_table(spark, data_dir, "log_files")
    return audits.file_delivery_audit(_read_log_lines(spark, data_dir), manifest)


def missing_byte_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing byte ranges that must be resent for each file."""
    manifest = read_table(spark, data_dir, "log_files")
    return audits.missing_byte_ranges(_read_log_lines(spark, data_dir), manifest)


def error_context_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each error line with the three lines before and after it."""
    return file_order.error_context_lines(_read_log_lines(spark, data_dir))


def assemble_multiline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each stack trace and its parent log line into one multiline event."""
    return file_order.assemble_events(_read_log_lines(spark, data_dir))


def exception_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stack traces by thrown exception and root cause."""
    return file_order.exception_root_causes(_read_log_lines(spark, data_dir))


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def _record_rejected_settings(validated: DataFrame) -> None:
    path = work_folder(validated.sparkSession, "rejected-settings")
    for setting in store_table(
        sweeps.get_rejected_settings(validated), path
    ).toLocalIterator():
        _log.warning("setting %d (%s) is rejected: %s", *setting)
