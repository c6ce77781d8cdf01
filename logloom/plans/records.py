"""Analyses of structured log records."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import (
    activity,
    cofailure,
    families,
    incidents,
    latency,
    messages,
    parsing,
    reliability,
    sketches,
)
from logloom.sources.tables import read_table
from logloom.storage.tables import store_table
from logloom.storage.workspace import work_folder

RELEASED_AT = dt.datetime(2025, 3, 10)


def render_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each record in both log line formats."""
    return parsing.render_records(_read_log_records(spark, data_dir))


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and errors by message template."""
    return messages.message_templates(_read_log_records(spark, data_dir))


def new_templates_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the templates that each service first logged after the release."""
    hosts = read_table(spark, data_dir, "log_hosts")
    return messages.new_templates_by_service(
        _read_log_records(spark, data_dir), hosts, RELEASED_AT
    )


def template_share_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List templates whose relative frequency changed substantially after the release."""
    return messages.template_share_changes(
        _read_log_records(spark, data_dir), RELEASED_AT
    )


def template_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster templates that differ only in variable tokens."""
    return families.template_families(_read_log_records(spark, data_dir))


def logger_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up log volume and error counts through the logger hierarchy."""
    return messages.logger_tree_rollup(_read_log_records(spark, data_dir))


def collapse_repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive identical messages in a thread into one record with a repeat count."""
    return activity.collapse_repeated_messages(_read_log_records(spark, data_dir))


def thread_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each thread's records, splitting on gaps of more than five minutes."""
    return activity.thread_sessions(_read_log_records(spark, data_dir))


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each logged task and identify unfinished tasks."""
    return activity.task_durations(_read_log_records(spark, data_dir))


def task_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's peak task concurrency and when it occurred."""
    return activity.task_concurrency(_read_log_records(spark, data_dir))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each host's consecutive 3-second error intervals into bursts."""
    return incidents.error_bursts(_read_log_records(spark, data_dir))


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes in which a host's error count spikes relative to the preceding hour."""
    return incidents.error_spikes(_read_log_records(spark, data_dir))


def last_warning_before_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each error to the latest warning on the same host in the preceding ten minutes."""
    return incidents.last_warning_before_error(_read_log_records(spark, data_dir))


def warning_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each warning type is followed by an error within a minute."""
    return incidents.warning_precursors(_read_log_records(spark, data_dir))


def unticketed_error_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect error storms with no matching outage ticket."""
    outages = read_table(spark, data_dir, "outages")
    return incidents.unticketed_error_storms(
        _read_log_records(spark, data_dir), outages
    )


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records logged by the affected host during each outage."""
    outages = read_table(spark, data_dir, "outages")
    return incidents.outage_impact(_read_log_records(spark, data_dir), outages)


def outage_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the message templates that hosts log during outages."""
    outages = read_table(spark, data_dir, "outages")
    return reliability.outage_templates(_read_log_records(spark, data_dir), outages)


def service_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute downtime and time to repair per service, merging overlapping tickets."""
    hosts = read_table(spark, data_dir, "log_hosts")
    return reliability.service_downtime(read_table(spark, data_dir, "outages"), hosts)


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes in which a service's error budget burn rate is at least 6x."""
    hosts = read_table(spark, data_dir, "log_hosts")
    return reliability.error_budget_burn(_read_log_records(spark, data_dir), hosts)


def hosts_failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host pairs whose errors co-occur in at least three distinct minutes."""
    return cofailure.hosts_failing_together(_read_log_records(spark, data_dir))


def host_failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into connected components of the co-failure graph."""
    return cofailure.host_failure_groups(_read_log_records(spark, data_dir))


def shipping_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of log shipping delay per host."""
    return latency.shipping_delay_percentiles(_read_log_records(spark, data_dir))


def logged_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of durations (ms) parsed from messages, per template."""
    return latency.logged_duration_percentiles(_read_log_records(spark, data_dir))


def approx_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct messages per day and week."""
    daily_sketches = sketches.build_daily_message_sketches(
        _read_log_records(spark, data_dir)
    )
    return sketches.estimate_distinct_messages(
        store_table(daily_sketches, work_folder(spark, "sketches"))
    )


def level_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all errors and a weighted sample of the other records."""
    sample = sketches.level_weighted_sample(_read_log_records(spark, data_dir))
    return store_table(sample, work_folder(spark, "sample"))


def _read_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_records")
