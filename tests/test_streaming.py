"""Tests for streaming jobs across micro-batches and restarts. All log lines are synthetic.

Each run creates a new job instance, so only state persisted in the job directory carries over.
"""

import datetime as dt
import os
import re
import time
from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id

from logloom.cli import main
from logloom.plans import live
from logloom.session import settings_applied
from logloom.storage.snapshots import CommitLog
from logloom.streaming.escalations import LiveEscalations, find_new_escalations
from logloom.streaming.extents import BatchExtents, get_source_batch_ids
from logloom.streaming.ingest import LiveIngest
from logloom.streaming.monitors import LiveErrorAlerts, LiveMinuteCounts
from logloom.streaming.reports import (
    LiveErrorBoard,
    LiveIntervalReport,
    LiveLevelTotals,
)
from logloom.streaming.silences import LiveHostGaps
from tests.support import (
    create_arrow_table,
    at,
    before_each_write,
    make_log_lines,
    frame,
    get_physical_plan,
    make_log_record,
    collect_sorted_tuples,
    write_tables,
)


class JobWorkspace:
    """Input and working directories for a streaming job under test."""

    def __init__(self, spark, root: Path) -> None:
        self.spark = spark
        self.inbox = root / "inbox"
        self.folder = root / "job"
        self.inbox.mkdir()

    def job(self, job_class, **options):
        return job_class(self.spark, str(self.inbox), str(self.folder), **options)

    def deliver(self, table_name: str, rows: list[tuple]) -> None:
        pq.write_table(create_arrow_table(table_name, rows), self._next_file())

    def deliver_text(self, text: str) -> None:
        temp_file = self.inbox / ".draft"
        temp_file.write_text(text)
        temp_file.rename(self._next_file())

    def forget_last_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between write and commit."""
        for commits_dir in self.folder.glob("progress/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda file: int(file.name)
            )
            last_commit.unlink()
            (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    def _next_file(self) -> Path:
        return self.inbox / f"file-{len(list(self.inbox.glob('file-*')))}"


@pytest.fixture
def site(spark, tmp_path):
    return JobWorkspace(spark, tmp_path)


def test_interval_report_updates_after_each_batch(site):
    site.deliver_text("00:00:04.000 INFO\n")
    assert main(["live", "intervals", str(site.inbox), str(site.folder)]) == 0
    assert collect_sorted_tuples(site.job(LiveIntervalReport).read()) == [
        (1, "0:0:3", "INFO", 1)
    ]

    site.forget_last_batch()
    site.deliver_text("00:00:05.000 INFO WARN\n")
    site.job(LiveIntervalReport).run()
    assert collect_sorted_tuples(site.job(LiveIntervalReport).read()) == [
        (1, "0:0:3", "INFO", 2),
        (1, "0:0:3", "WARN", 1),
    ]


def test_running_job_processes_new_files_and_preserves_session_config(spark, site):
    job = site.job(LiveLevelTotals, partitions=2)
    query = job.start(every=dt.timedelta(milliseconds=100))
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        site.deliver_text("INFO abc\na\tWARN\n")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.read()) == [("INFO", 1, 3), ("WARN", 1, None)]


def test_file_with_old_modification_time_is_processed(site):
    site.deliver_text("INFO new\n")
    site.job(LiveLevelTotals).run()
    site.deliver_text("INFO old\n")
    old_mtime = time.time() - dt.timedelta(days=110).total_seconds()
    os.utime(site.inbox / "file-1", (old_mtime, old_mtime))
    job = site.job(LiveLevelTotals)
    job.run()
    assert collect_sorted_tuples(job.read()) == [("INFO", 2, 3)]


def test_cli_accepts_report_options_and_rejects_options_for_other_jobs(site):
    site.deliver_text("00:01:05 up INFO\n")
    command = ["live", "intervals", str(site.inbox), str(site.folder)]
    assert main([*command, "--disorder=5"]) == 1
    assert main([*command, "--interval=60", "--levels=up,down"]) == 0
    assert collect_sorted_tuples(site.job(LiveIntervalReport).read()) == [
        (1, "0:1:0", "up", 1)
    ]


def test_failed_batch_raises_and_stops_query(spark, site):
    site.deliver_text("not a Parquet file")
    with pytest.raises(StreamingQueryException):
        site.job(LiveIngest).run()
    assert not spark.streams.active


def test_error_board_deduplicates_lines_and_keeps_state_for_buckets_outside_top_n(site):
    first_file_rows = make_log_lines(1, ["00:00:00.000 ERROR"])
    site.deliver(
        "log_lines", first_file_rows + make_log_lines(2, ["00:00:03.000 ERROR ERROR"])
    )
    site.job(LiveErrorBoard, size=1).run()
    assert collect_sorted_tuples(site.job(LiveErrorBoard).read()) == [
        (1, 2, 1, "0:0:3")
    ]

    site.deliver(
        "log_lines", first_file_rows + make_log_lines(3, ["00:00:01.000 ERROR"] * 2)
    )
    site.job(LiveErrorBoard, size=1).run()
    assert collect_sorted_tuples(site.job(LiveErrorBoard).read()) == [
        (1, 3, 0, "0:0:0")
    ]


def test_ingest_writes_each_line_exactly_once_to_table_or_quarantine(site):
    texts = ["12:00:00.000 [t] INFO  - a", "cut", "25:00:00.000 [t] INFO  - b"]
    dated_rows = make_log_lines(1, [*texts, "12:00:01.000 [t] WARN  x.Y - c"])
    undated_rows = make_log_lines(2, texts[:1], file_name="app.log")
    for batch in (dated_rows[:2] + undated_rows, dated_rows + undated_rows):
        site.deliver("log_lines", batch)
        site.job(LiveIngest).run()
    site.forget_last_batch()
    job = site.job(LiveIngest)
    job.run()

    assert collect_sorted_tuples(job.read().select("ts", "logger", "message")) == [
        (at(0), None, "a"),
        (at(1), "x.Y", "c"),
    ]
    assert collect_sorted_tuples(job.quarantine().select("reason", "line")) == [
        ("impossible_time", texts[2]),
        ("undated_file", texts[0]),
        ("unknown_layout", texts[1]),
    ]


def test_ingest_scans_only_batches_that_may_contain_duplicates(site):
    first_row, second_row = make_log_lines(1, ["12:00:00.000 [t] INFO  - a"] * 2)
    other_file_rows = make_log_lines(2, ["12:00:00.000 [t] INFO  - b"])
    site.deliver("log_lines", [first_row])
    site.job(LiveIngest).run()
    (first_batch_file,) = site.folder.glob("lines/*/*/batch=0/*.parquet")
    original_bytes = first_batch_file.read_bytes()
    first_batch_file.write_bytes(b"made unreadable for the test")
    for batch in (other_file_rows, [second_row]):
        site.deliver("log_lines", batch)
    site.job(LiveIngest, files_per_batch=1).run()

    first_batch_file.write_bytes(original_bytes)
    site.deliver("log_lines", [first_row])
    site.job(LiveIngest).run()
    keys_df = site.job(LiveIngest).read().select("file_id", "byte_offset")
    assert collect_sorted_tuples(keys_df) == [first_row[:2], second_row[:2], (2, 0)]


@pytest.mark.parametrize(
    ("query", "n_counts"), [(live.stream_ingest_logs, 0), (live.stream_level_totals, 1)]
)
def test_input_is_counted_for_state_sizing_but_not_for_ingest(
    spark, tmp_path, query, n_counts
):
    tables_dir = write_tables(
        tmp_path, {"log_lines": make_log_lines(1, ["12:00:00.000 [t] INFO  - a"])}
    )
    with mock.patch.object(type(spark.range(0)), "count", return_value=1) as mock_count:
        assert len(collect_sorted_tuples(query(spark, tables_dir))) == 1
    assert mock_count.call_count == n_counts


@pytest.mark.parametrize("partitions", [None, 3])
def test_ingest_scales_shuffle_partitions_with_batch_size_unless_overridden(
    spark, site, partitions
):
    def get_shuffle_partition_counts(df):
        return re.findall(r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(df))

    n_files = spark.sparkContext.defaultParallelism + 3
    for file_id in range(n_files):
        site.deliver("log_lines", make_log_lines(file_id, ["cut"]))
    partition_per_file_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with settings_applied(spark, partition_per_file_conf), before_each_write(
        get_shuffle_partition_counts
    ) as writes:
        site.job(LiveIngest, partitions=partitions).run()
    assert writes[-1] == [str(partitions or n_files)] * 2


def test_ingest_handles_empty_batches_nulls_and_duplicate_keys(site):
    (valid_row,) = make_log_lines(1, ["12:00:00.000 [t] INFO  - a"])
    redelivered_row = (*valid_row[:-1], at(days=1))
    null_rows = [
        (None, None, None, None, None, None),
        (2, 0, 1, valid_row[3], None, None),
    ]
    for batch in (
        [],
        [valid_row, redelivered_row, *null_rows, *null_rows],
        [redelivered_row],
    ):
        site.deliver("log_lines", batch)
        site.job(LiveIngest).run()
    job = site.job(LiveIngest)
    assert collect_sorted_tuples(job.read().select("file_id", "message")) == [(1, "a")]
    assert collect_sorted_tuples(job.quarantine()) == [
        (None, None, None, "undated_file", None),
        (2, 0, 1, "unknown_layout", None),
    ]


def test_batch_extents_are_compacted_across_batches(spark, tmp_path):
    extents = BatchExtents(spark, str(tmp_path), "file INT")
    for batch_id, (min_id, max_id) in enumerate([*((n, n) for n in range(7)), (2, 6)]):
        batch_df = spark.range(min_id, max_id + 1, numPartitions=1).withColumn(
            "file", lit(1)
        )
        extents.add(batch_df, "id", batch_id)
    assert sorted(get_source_batch_ids(extents.overlapped_by(7))) == [2, 3, 4, 5, 6]
    assert extents.before(8).count() == 8
    assert len({Path(file).parent for file in extents.before(8).inputFiles()}) == 1


def test_minute_counts_are_emitted_after_ship_time_watermark_passes(spark, site):
    def make_job():
        return site.job(
            LiveMinuteCounts, hosts=frame(spark, "log_hosts", [(1, "h", "web", None)])
        )

    clock_skewed = make_log_record(3, at(days=1), delay_s=-85_800)
    late = make_log_record(4, at(minutes=-1), delay_s=660)
    earliest = make_log_record(1, at(minutes=-5))
    site.deliver(
        "log_records", [earliest, make_log_record(2, at()), clock_skewed, late]
    )
    make_job().run()
    assert collect_sorted_tuples(make_job().read()) == [
        (at(minutes=-5), "web", "INFO", 1)
    ]

    site.forget_last_batch()
    site.deliver(
        "log_records", [make_log_record(5, at(), delay_s=600), clock_skewed, late]
    )
    make_job().finish()
    assert collect_sorted_tuples(make_job().read().select("minute_start", "n")) == [
        (at(minutes=-5), 1),
        (at(), 2),
        (at(days=1), 1),
    ]
    assert collect_sorted_tuples(make_job().set_aside()) == [(*late, "late")]


def test_out_of_order_records_are_counted_or_quarantined_exactly_once(spark, site):
    def make_job():
        return site.job(LiveMinuteCounts, hosts=frame(spark, "log_hosts", []))

    on_time = make_log_record(1, at())
    late = make_log_record(2, at(), delay_s=1200)
    site.deliver("log_records", [on_time, late, make_log_record(3, at(minutes=20))])
    make_job().run()
    in_closed_window = make_log_record(4, at(minutes=5))
    late_in_closed_window = make_log_record(5, at(), delay_s=1195)
    in_open_window = make_log_record(6, at(minutes=9))
    for _ in range(2):
        site.deliver(
            "log_records",
            [on_time, in_closed_window, late_in_closed_window, in_open_window],
        )
        make_job().run()
        site.forget_last_batch()
    make_job().finish()
    minute_counts = collect_sorted_tuples(make_job().read().select("minute_start", "n"))
    assert minute_counts == [(at(minutes=minute), 1) for minute in (0, 9, 20)]
    assert collect_sorted_tuples(make_job().set_aside()) == [
        (*late, "late"),
        (*in_closed_window, "overtaken"),
        (*late_in_closed_window, "late"),
    ]


def test_out_of_order_backlog_is_fully_counted_despite_batch_limit(site):
    site.deliver("log_records", [make_log_record(9, at(days=1))])
    for i in range(2):
        site.deliver(
            "log_records", [make_log_record(i, at(minutes=3 * i), "ERROR")] * 2
        )
    job = site.job(LiveErrorAlerts, files_per_batch=1, min_errors=2)
    assert collect_sorted_tuples(job.read()) == []
    job.run()
    assert collect_sorted_tuples(job.read()) == [
        (1, at(minutes=-1), 2, 2),
        (1, at(), 2, 2),
    ]
    assert job.set_aside().isEmpty()


def test_cli_disorder_option_keeps_windows_open_for_out_of_order_files(site):
    command = ["live", "alerts", str(site.inbox), str(site.folder), "--disorder=3600"]
    site.deliver("log_records", [make_log_record(99, at(minutes=60))])
    assert main(command) == 0
    site.deliver("log_records", [make_log_record(i, at(), "ERROR") for i in range(10)])
    assert main([*command, "--finish"]) == 0
    assert site.job(LiveErrorAlerts).read().count() == 5


def test_running_job_closes_windows_after_each_batch(site):
    site.deliver(
        "log_records",
        [make_log_record(1, at(), "ERROR"), make_log_record(2, at(minutes=14))],
    )
    job = site.job(LiveErrorAlerts, min_errors=1)
    query = job.start(every=dt.timedelta(milliseconds=100))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.read()) == [
        (1, at(minutes=-4), 1, 1),
        (1, at(minutes=-3), 1, 1),
    ]


@pytest.mark.parametrize("commits_before_the_stop", range(5))
def test_crash_between_commits_causes_no_data_loss_or_duplicates(
    site, commits_before_the_stop
):
    site.deliver(
        "log_records",
        [make_log_record(1, at(), "ERROR"), make_log_record(2, at(minutes=14))],
    )
    original_add = CommitLog.add
    remaining_commits = iter(range(commits_before_the_stop))

    def add_or_fail(commit_log, entry):
        if next(remaining_commits, None) is None:
            raise OSError("stop")
        original_add(commit_log, entry)

    with mock.patch.object(CommitLog, "add", add_or_fail):
        with pytest.raises((OSError, StreamingQueryException)):
            site.job(LiveErrorAlerts, min_errors=1).finish()
    job = site.job(LiveErrorAlerts, min_errors=1)
    job.finish()
    assert collect_sorted_tuples(job.read()) == [
        (1, at(minutes=minute), 1, 1) for minute in range(-4, 1)
    ]


def test_escalation_is_detected_regardless_of_file_arrival_order(site):
    warning = make_log_record(1, at(59), "WARN")
    error = make_log_record(2, at(64), "ERROR")
    next_day = make_log_record(3, at(days=1), "WARN")
    late = make_log_record(4, at(60), "ERROR", delay_s=601)
    for batch in ([error, next_day], [warning, late], [warning, error, late]):
        site.deliver("log_records", batch)
        site.job(LiveEscalations).run()
    site.forget_last_batch()
    job = site.job(LiveEscalations)
    job.run()
    assert collect_sorted_tuples(job.read()) == [(1, 2, 1, "main", 5_000_000)]
    assert collect_sorted_tuples(job.set_aside()) == [(*late, "late")]


def test_escalation_join_spreads_skewed_thread_across_tasks_without_aqe(
    spark, tmp_path
):
    skewed_records = [
        make_log_record(n, at(), ("WARN", "ERROR")[n % 2]) for n in range(6000)
    ]
    events_df = frame(spark, "log_records", skewed_records).withColumn(
        "is_new", lit(True)
    )
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        pairs_df = find_new_escalations(
            events_df, dt.timedelta(minutes=1), str(tmp_path)
        )
        pairs_per_task = Counter(
            dict(pairs_df.groupBy(spark_partition_id()).count().collect())
        )
    assert pairs_per_task.total() == 3000**2
    assert max(pairs_per_task.values()) < pairs_per_task.total() / 3


def test_out_of_order_record_retracts_false_host_gap(site):
    def ingest_and_get_gaps(*minutes):
        site.deliver(
            "log_records",
            [make_log_record(minute, at(minutes=minute)) for minute in minutes],
        )
        site.job(LiveHostGaps).run()
        gaps = collect_sorted_tuples(site.job(LiveHostGaps).read())
        return [tuple((ts - at()).seconds // 60 for ts in row[1:]) for row in gaps]

    assert ingest_and_get_gaps(0, 40, 200, 400) == [(0, 40), (40, 200), (200, 400)]
    assert ingest_and_get_gaps(20) == [(40, 200), (200, 400)]
    site.forget_last_batch()
    assert ingest_and_get_gaps(100, 500) == [
        (40, 100),
        (100, 200),
        (200, 400),
        (400, 500),
    ]


def test_escalation_is_detected_when_error_arrives_before_warning(site):
    error = make_log_record(1, at(60), "ERROR", delay_s=540)
    site.deliver("log_records", [error, make_log_record(2, at(60.000001), "ERROR")])
    site.job(LiveEscalations).run()
    site.deliver("log_records", [error, make_log_record(3, at(0), "WARN", delay_s=600)])
    job = site.job(LiveEscalations)
    job.run()
    assert collect_sorted_tuples(job.read()) == [(3, 1, 1, "main", 60_000_000)]


def test_open_host_gap_is_stored_and_updated_when_host_resumes(site):
    def ingest_and_get_gaps(*rows):
        site.deliver("log_records", list(rows))
        site.job(LiveHostGaps).run()
        return collect_sorted_tuples(
            site.job(LiveHostGaps).read().filter("host_id = 1")
        )

    assert ingest_and_get_gaps(
        make_log_record(1, at()), make_log_record(2, at(minutes=31), host_id=2)
    ) == [(1, at(), None)]
    assert ingest_and_get_gaps(make_log_record(3, at(minutes=45))) == [
        (1, at(), at(minutes=45))
    ]
    site.forget_last_batch()
    closed_gap = (1, at(), at(minutes=40))
    assert ingest_and_get_gaps(
        make_log_record(4, at(minutes=40), delay_s=600),
        make_log_record(5, at(minutes=70)),
    ) == [closed_gap]
    expected_gaps = [closed_gap, (1, at(minutes=70), None)]
    assert (
        ingest_and_get_gaps(make_log_record(6, at(minutes=101), host_id=2))
        == expected_gaps
    )
    late_duplicate = make_log_record(1, at())
    assert ingest_and_get_gaps(late_duplicate) == expected_gaps
