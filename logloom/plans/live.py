"""Replay stored tables through the streaming jobs, restarting each job between batches."""

from pyspark.sql import DataFrame, SparkSession

from logloom.sources.tables import read_table
from logloom.storage.workspace import scratch_folder, work_folder
from logloom.streaming.escalations import LiveEscalations
from logloom.streaming.following import FileTailReports
from logloom.streaming.ingest import LiveIngest
from logloom.streaming.job import LiveJob
from logloom.streaming.monitors import LiveErrorAlerts, LiveMinuteCounts
from logloom.streaming.replay import replay, replay_file_appends
from logloom.streaming.reports import (
    LiveErrorBoard,
    LiveIntervalReport,
    LiveLevelTotals,
)
from logloom.streaming.silences import LiveHostGaps

_ROWS_PER_PARTITION = 20_000_000


def stream_level_counts_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the interval report as text logs arrive."""
    return _replay_table(spark, data_dir, "log_lines", LiveIntervalReport, as_text=True)


def stream_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each level's total count and maximum last-token length as text logs arrive."""
    return _replay_table(spark, data_dir, "log_lines", LiveLevelTotals, as_text=True)


def stream_error_intervals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 100 intervals by error count, deduplicating resent lines."""
    return _replay_table(spark, data_dir, "log_lines", LiveErrorBoard)


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming lines into a table exactly once and quarantine invalid lines."""
    return _replay_table(spark, data_dir, "log_lines", LiveIngest)


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish level counts per service and minute, routing late records to a separate output."""
    hosts = read_table(spark, data_dir, "log_hosts")
    return _replay_table(spark, data_dir, "log_records", LiveMinuteCounts, hosts=hosts)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a host logs ten or more errors within five minutes."""
    return _replay_table(spark, data_dir, "log_records", LiveErrorAlerts)


def stream_host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than 30 minutes in each host's logs."""
    return _replay_table(spark, data_dir, "log_records", LiveHostGaps)


def stream_warning_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match warnings with the errors that follow in the same thread within a minute."""
    return _replay_table(spark, data_dir, "log_records", LiveEscalations)


def stream_growing_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail active log files and incrementally update the report for each stored setting."""
    settings = read_table(spark, data_dir, "report_settings")
    with scratch_folder(spark, "growing") as log_dir:
        job = FileTailReports(spark, log_dir, work_folder(spark, "followed"), settings)
        return replay_file_appends(read_table(spark, data_dir, "raw_blocks"), job).drop(
            "interval_start"
        )


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_type: type[LiveJob],
    as_text: bool = False,
    **options: DataFrame,
) -> DataFrame:
    source_df = read_table(spark, data_dir, table)
    num_partitions = None
    if not job_type.sizes_own_shuffles:
        # AQE does not size streaming state partitions, so derive their count from the table size.
        n_rows = source_df.count()
        parallelism = spark.sparkContext.defaultParallelism
        num_partitions = max(parallelism, n_rows // _ROWS_PER_PARTITION)
    with scratch_folder(spark, "inbox") as input_dir:
        job = job_type(
            spark,
            input_dir,
            work_folder(spark, "live"),
            partitions=num_partitions,
            **options,
        )
        return replay(source_df, job, as_text=as_text)
