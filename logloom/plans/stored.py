"""Queries that write, maintain and search stored logs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from logloom.jobs import intake, look_alike, search
from logloom.jobs.importing import import_shipped_files
from logloom.jobs.incremental import CumulativeCounts, DailyReport
from logloom.operators.records import deduplicate_records
from logloom.sources.synthetic import LoadProfile, generate_logs
from logloom.sources.tables import read_table
from logloom.sources.text import read_daily_logs
from logloom.storage import text
from logloom.storage.day_store import DayPartitionedTable
from logloom.storage.workspace import checkpoint, materialize, work_folder

IMPORT_SPLIT_BYTES = 1 << 20
MAINTENANCE_DATE = dt.date(2025, 3, 15)
SEARCH_START = dt.datetime(2025, 3, 4, 9, 0, 3)
SEARCH_END = dt.datetime(2025, 3, 11, 16, 5, 6)
WORD_SEARCHES = ("timeout replica", "request failed status", "lease shard")
# Shortly before midnight, so that even a small load test spans two daily logs.
LOAD_TEST_START = dt.datetime(2025, 3, 1, 23, 59, 50)


def import_text_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble shipped files and store their lines with exact byte offsets."""
    files, blocks = (
        read_table(spark, data_dir, name) for name in ("raw_files", "raw_blocks")
    )
    return import_shipped_files(
        files, blocks, work_folder(spark, "imported"), IMPORT_SPLIT_BYTES
    )


def repair_damaged_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite logs with repaired timestamps, quarantining lines that would fail in strict mode."""
    work_dir = work_folder(spark, "repaired")
    lines = read_table(spark, data_dir, "log_lines")
    return intake.repair_to_text(lines, f"{work_dir}/logs", f"{work_dir}/quarantine")


def parse_logs_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all lines into a structured table partitioned by day."""
    lines = read_table(spark, data_dir, "log_lines")
    return intake.parse_to_table(lines, work_folder(spark, "parsed")).drop("raw_line")


def write_daily_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated records to daily text logs and read them back."""
    records = read_table(spark, data_dir, "log_records")
    path = work_folder(spark, "daily-logs")
    text.write_daily_logs(
        deduplicate_records(records, "ts", "thread", "level", "message"), path
    )
    return read_daily_logs(spark, path)


def synthetic_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one load-test record per input line and write the records to daily text logs."""
    n_rows = read_table(spark, data_dir, "log_lines").count()
    records = checkpoint(
        generate_logs(spark, n_rows, LoadProfile(start=LOAD_TEST_START))
    )
    text.write_daily_logs(records, work_folder(spark, "load-test"), presorted=True)
    return records.drop("logger")


def fit_load_test_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each service's logs and write synthetic logs with the same profile and line count."""
    work_dir = work_folder(spark, "look-alike")
    lines, hosts = (
        read_table(spark, data_dir, name) for name in ("log_lines", "log_hosts")
    )
    look_alike.profile_services(lines, hosts, f"{work_dir}/measurements")
    synthetic_logs = materialize(
        look_alike.generate_synthetic_logs(spark, f"{work_dir}/measurements")
    )
    look_alike.write_service_logs(synthetic_logs, f"{work_dir}/logs")
    return synthetic_logs


def merge_logs_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all hosts' files into one time-ordered text log."""
    lines = read_table(spark, data_dir, "log_lines")
    return intake.merge_to_text(lines, work_folder(spark, "merged"))


def merge_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a cumulative table from the saved counts, then upsert the current lines."""
    work_dir = work_folder(spark, "cumulative")
    saved_counts = read_table(spark, data_dir, "saved_counts").filter("kind = 'all'")
    counts = CumulativeCounts(spark, f"{work_dir}/counts")
    counts.start_from_history(saved_counts, f"{work_dir}/set_aside")
    counts.add_batch(read_table(spark, data_dir, "log_lines"), batch=data_dir)
    return counts.read()


def incremental_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report in two incremental runs: the first half of the loads, then the rest."""
    lines = read_table(spark, data_dir, "log_lines")
    report = DailyReport(spark, work_folder(spark, "daily-report"))
    pending_loads = report.waiting_loads(lines)
    report.apply(lines, pending_loads[: len(pending_loads) // 2])
    report.apply(lines, pending_loads)
    return report.read()


def expire_and_compact_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store lines by day and count each day's rows before and after retention and compaction."""
    store = _build_day_store(spark, data_dir)
    counts_before = materialize(
        store.read().groupBy("log_day").agg(count("*").alias("n_before"))
    )
    expired_days = store.upkeep(MAINTENANCE_DATE)
    counts_after = store.read().groupBy("log_day").agg(count("*").alias("n_after"))
    daily_counts = counts_before.join(counts_after, "log_day", "left").fillna(
        {"n_after": 0}
    )
    return daily_counts.withColumn("expired", col("log_day").isin(expired_days))


def search_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all lines partitioned by day and search a range of about a week for markers."""
    return search.search_time_range(
        _build_day_store(spark, data_dir), SEARCH_START, SEARCH_END
    )


def token_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted word index over all lines and run three AND queries against it."""
    index_path = work_folder(spark, "word-index")
    search.build_word_index(read_table(spark, data_dir, "log_lines"), index_path)
    return search.search_word_index(spark, index_path, WORD_SEARCHES)


def _build_day_store(spark: SparkSession, data_dir: str) -> DayPartitionedTable:
    store = DayPartitionedTable(spark, work_folder(spark, "day-store"))
    store.append(read_table(spark, data_dir, "log_lines"))
    return store
