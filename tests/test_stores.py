"""Tests for table storage layout, idempotency and crash recovery. All log lines are synthetic."""

import datetime as dt
import re
import shutil
from collections import Counter
from contextlib import contextmanager
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from logloom.jobs import intake, search
from logloom.jobs.incremental import CumulativeCounts, DailyReport
from logloom.operators.search import find_lines_with_all_words, build_word_postings
from logloom.session import settings_applied
from logloom.sources.tables import read_table
from logloom.sources.text import read_daily_logs
from logloom.storage.day_store import DayPartitionedTable
from logloom.storage.snapshots import CommitLog, SnapshotTable
from logloom.storage.text import write_daily_logs
from logloom.storage.workspace import (
    checkpoint,
    materialize,
    scratch_folder,
    shared_folder,
)
from tests.support import (
    at,
    before_each_write,
    make_log_lines,
    frame,
    get_physical_plan,
    make_log_record,
    text_of,
    collect_sorted_tuples,
)

TODAY = dt.date(2025, 3, 15)
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def stopped_before_commit():
    """Simulate a crash after a job writes its data files but before it commits."""
    with mock.patch.object(
        CommitLog, "add", side_effect=OSError("stop")
    ), pytest.raises(OSError):
        yield


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def shuffled_columns(rows: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(rows), re.MULTILINE
    )
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]


def rows_per_task(rows: DataFrame) -> list[int]:
    rows_with_task_id = rows.withColumn("task_id", spark_partition_id()).collect()
    return list(Counter(row.task_id for row in rows_with_task_id).values())


def test_intermediate_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    with scratch_folder(spark, "trial") as scratch_dir:
        spark.range(3).write.parquet(scratch_dir)
        assert Path(scratch_dir).parent == Path(checkpoint_dir)
    assert not Path(scratch_dir).exists()


def test_checkpoint_uses_dir_configured_after_session_start(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings_applied(spark, settings):
        with settings_applied(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert checkpoint(spark.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*"))


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir():
    context = mock.Mock(master="local[2]")
    context.getCheckpointDir.side_effect = [None, "as set"]
    assert shared_folder(SimpleNamespace(conf={}, sparkContext=context)) == "as set"
    assert Path(
        context.setCheckpointDir.call_args.args[0].removeprefix("file://")
    ).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_commit_log_returns_latest_entry_after_each_commit(spark, tmp_path):
    for commit_number in range(18):
        CommitLog(spark, str(tmp_path)).add({"number": commit_number})
        assert CommitLog(spark, str(tmp_path)).latest() == {"number": commit_number}


def test_snapshot_table_deletes_only_stale_versions_it_wrote(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id BIGINT").replace(spark.range(1))
    previous_run_files = list_files(tmp_path)
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    for _ in range(3):
        table.replace(table.read().select((col("id") + 1).alias("id")))
    assert collect_sorted_tuples(table.read()) == [(3,)]
    assert len(list(tmp_path.glob("version-*"))) == 3
    assert previous_run_files <= list_files(tmp_path)


def test_cumulative_counts_apply_each_batch_exactly_once(spark, tmp_path):
    texts = ["0 INFO,2147483647", "1 WARN,5", "1 WARN,-5", "cut"]
    history_df = frame(
        spark, "saved_counts", [(1, "all", text, None) for text in texts]
    )
    lines_df = frame(spark, "log_lines", make_log_lines(1, ["00:00:01 INFO ERROR"]))
    counts_path = str(tmp_path / "counts")
    quarantine_path = str(tmp_path / "aside")
    assert CumulativeCounts(spark, counts_path).start_from_history(
        history_df, quarantine_path
    )
    assert collect_sorted_tuples(spark.read.parquet(quarantine_path)) == [
        (1, "1 WARN,-5", "negative_count"),
        (1, "cut", "malformed"),
    ]

    with stopped_before_commit():
        CumulativeCounts(spark, counts_path).add_batch(lines_df, "monday")
    counts = CumulativeCounts(spark, counts_path)
    assert collect_sorted_tuples(counts.read()) == [
        (0, "INFO", 2**31 - 1, "kept"),
        (1, "WARN", 5, "kept"),
    ]

    assert counts.add_batch(lines_df, "monday")
    assert not counts.add_batch(lines_df, "monday")
    assert not counts.start_from_history(history_df, quarantine_path)
    assert collect_sorted_tuples(counts.read()) == [
        (0, "ERROR", 1, "inserted"),
        (0, "INFO", 2**31, "updated"),
        (1, "WARN", 5, "kept"),
    ]
    with pytest.raises(ValueError, match="3 seconds"):
        CumulativeCounts(spark, counts_path, interval=60)


def test_daily_report_applies_each_load_once_and_merges_late_data(
    spark, tmp_path, caplog
):
    on_time_rows = make_log_lines(1, ["INFO abc"], shipped_at=at())
    late_rows = make_log_lines(2, ["INFO abcdef"], shipped_at=at(days=4))
    manual_rows = make_log_lines(3, ["INFO a"], shipped_at=None)
    lines_df = frame(spark, "log_lines", on_time_rows * 2 + late_rows + manual_rows)

    report = DailyReport(spark, str(tmp_path))
    report.apply(lines_df, ["2025-03-05"])
    with stopped_before_commit():
        report.apply(lines_df, report.waiting_loads(lines_df))
    assert collect_sorted_tuples(report.read()) == [(at().date(), "INFO", 1, 3, 1)]

    restarted_report = DailyReport(spark, str(tmp_path))
    pending_loads = restarted_report.waiting_loads(lines_df)
    assert pending_loads == ["2025-03-09", "manual"]
    assert (
        restarted_report.apply(lines_df, ["2025-03-05", *pending_loads])
        == pending_loads
    )
    assert restarted_report.waiting_loads(lines_df) == []
    assert collect_sorted_tuples(restarted_report.read()) == [
        (at().date(), "INFO", 3, 6, 3)
    ]

    assert "by hand" not in caplog.text
    later_upload_df = frame(
        spark, "log_lines", make_log_lines(4, ["INFO a"], shipped_at=None)
    )
    assert restarted_report.waiting_loads(lines_df.union(later_upload_df)) == []
    assert "uploads by hand have changed" in caplog.text


@pytest.fixture
def days(spark):
    """Return two log lines for each of four files; the first file is past the retention period."""
    file_names = ["a.2024-12-04.log", "a.2024-12-05.log", "a.2025-03-05.log", "a.log"]
    texts = ["00:00:00.000 first", "23:59:59.999 last"]
    return [
        row
        for file_id, name in enumerate(file_names)
        for row in make_log_lines(file_id, texts, file_name=name)
    ]


def test_maintenance_expires_and_compacts_partitions_idempotently(
    spark, tmp_path, days
):
    table = DayPartitionedTable(spark, str(tmp_path))
    table.append(frame(spark, "log_lines", days).repartition(3))
    table.append(frame(spark, "log_lines", days))
    assert table.upkeep(TODAY) == ["2024-12-04"]
    assert collect_sorted_tuples(table.read().drop("log_day")) == days[2:]
    assert len(list(tmp_path.rglob("*.parquet"))) == 3

    files_before = list_files(tmp_path)
    assert table.upkeep(TODAY) == []
    assert list_files(tmp_path) == files_before

    table.append(frame(spark, "log_lines", days[-1:]))
    table.upkeep(TODAY)
    assert collect_sorted_tuples(table.read().drop("log_day")) == days[2:]
    assert {file.parent.name for file in files_before - list_files(tmp_path)} == {
        "log_day=undated"
    }


def test_maintenance_shuffles_once_after_map_side_deduplication(spark, tmp_path, days):
    table = DayPartitionedTable(spark, str(tmp_path))
    table.append(frame(spark, "log_lines", days * 2))
    with before_each_write(lambda rows: rows) as written_dfs:
        table.upkeep(TODAY)
    assert {len(shuffled_columns(df)) for df in written_dfs} == {1}
    assert all(
        re.search(r"Exchange \(\d+\)\s+\+- HashAggregate", get_physical_plan(df))
        for df in written_dfs
    )


def test_maintenance_splits_large_partitions_and_compacts_small_ones(
    spark, tmp_path, days
):
    large_partition_rows = make_log_lines(
        9, map(str, range(20_000)), file_name="a.2025-03-06.log"
    )
    table = DayPartitionedTable(spark, str(tmp_path))
    table.append(frame(spark, "log_lines", days + large_partition_rows))
    settings = {
        ADVISORY_PARTITION_SIZE_KEY: "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings_applied(spark, settings):
        table.upkeep(TODAY)
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
    files_per_partition = Counter(
        file.parent.name for file in tmp_path.rglob("*.parquet")
    )
    assert files_per_partition.pop("log_day=2025-03-06") > 1
    assert list(files_per_partition.values()) == [1, 1, 1]


def test_maintenance_removes_only_exact_duplicates_including_rows_with_nulls(
    spark, tmp_path
):
    table = DayPartitionedTable(spark, str(tmp_path))
    table.append(frame(spark, "log_lines", []))
    assert table.upkeep(TODAY) == []
    file_name = "a.2025-03-05.log"
    rows = [
        (None, None, None, None, None, None),
        (None, None, 1, file_name, "", None),
        (1, 0, 1, file_name, None, at()),
        (1, 0, 1, file_name, "a", None),
        (1, 0, 1, file_name, "a", at()),
    ]
    table.append(frame(spark, "log_lines", rows * 2))
    table.upkeep(TODAY)
    assert collect_sorted_tuples(table.read().drop("log_day")) == rows


def test_maintenance_leaves_table_unchanged_when_partition_rewrite_fails(
    spark, tmp_path, days
):
    def fail_on_undated(rows):
        if any("undated" in file for file in rows.inputFiles()):
            raise OSError("stop")

    table = DayPartitionedTable(spark, str(tmp_path))
    table.append(frame(spark, "log_lines", days * 2))
    with before_each_write(fail_on_undated), pytest.raises(OSError):
        table.upkeep(TODAY)
    assert collect_sorted_tuples(table.read().drop("log_day")) == sorted(days * 2)


def test_maintenance_recovers_from_crash_and_lists_old_files_without_deleting(
    spark, tmp_path, days
):
    table = DayPartitionedTable(spark, str(tmp_path))
    table.append(frame(spark, "log_lines", days))
    with stopped_before_commit():
        table.upkeep(TODAY)
    previous_run_files = list_files(tmp_path)

    reopened_table = DayPartitionedTable(spark, str(tmp_path))
    assert collect_sorted_tuples(reopened_table.read().drop("log_day")) == days
    reopened_table.upkeep(TODAY)
    assert collect_sorted_tuples(reopened_table.read().drop("log_day")) == days[2:]
    assert previous_run_files <= list_files(tmp_path)
    assert len(reopened_table.retired_folders()) == 4


def test_reopened_table_lists_exactly_the_deletable_dirs(spark, tmp_path, days):
    def open_table():
        return DayPartitionedTable(spark, str(tmp_path))

    open_table().append(frame(spark, "log_lines", days).repartition(3))
    initial_dirs = set(tmp_path.glob("write=*/log_day=*"))
    assert len(list(tmp_path.rglob("*.parquet"))) == len(initial_dirs)
    (tmp_path / "write=foreign" / "log_day=2020-01-01").mkdir(parents=True)
    open_table().upkeep(TODAY)
    open_table().append(frame(spark, "log_lines", days[-1:]))
    assert set(map(Path, open_table().retired_folders())) == initial_dirs
    for directory in initial_dirs:
        shutil.rmtree(directory)
    assert open_table().retired_folders() == []
    assert (
        collect_sorted_tuples(open_table().read().drop("log_day"))
        == days[2:] + days[-1:]
    )


def test_time_range_search_prunes_partitions(spark, tmp_path, days):
    table = DayPartitionedTable(spark, str(tmp_path))
    table.append(frame(spark, "log_lines", days))
    start = dt.datetime(2024, 12, 4)
    end = dt.datetime(2024, 12, 5)
    matches_df = search.search_time_range(table, start, end, "st$")
    assert [row[:2] for row in collect_sorted_tuples(matches_df)] == [
        row[:2] for row in days[:2]
    ]
    assert {Path(file).parent.name for file in matches_df.inputFiles()} == {
        "log_day=2024-12-04"
    }


def test_word_search_pushes_filters_down_to_index_scan(spark, tmp_path):
    lines_df = frame(spark, "log_lines", make_log_lines(1, ["Ok2GO ok", "okgo", "go"]))
    search.build_word_index(lines_df, str(tmp_path))
    matches_df = search.search_word_index(spark, str(tmp_path), ["GO ok go"])
    assert collect_sorted_tuples(matches_df) == [("GO ok go", 1, 0, 3)]
    assert "In(word, [go,ok])" in get_physical_plan(matches_df)
    assert re.search(
        r"PartitionFilters: \[shard#\d+ IN \(\d+,\d+\)\]", get_physical_plan(matches_df)
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)).filter("word = 'ok'").select("n")
    ) == [(2,)]
    with pytest.raises(ValueError):
        search.search_word_index(spark, str(tmp_path), ["404"])


def test_postings_count_words_per_line_without_hash_aggregate(spark):
    many_words = " ".join(map("".join, product("abcdefghijklM", repeat=4)))
    texts = [
        "",
        "404",
        "a",
        "b A2a b-a",
        "\u212aelvin \u0130s k",
        f"{many_words} {many_words.upper()} end",
    ]
    rows = make_log_lines(1, texts)
    postings_df = build_word_postings(
        frame(spark, "log_lines", [*rows, *rows, (2, 0, 1, "a", None, None)])
    )
    assert "HashAggregate" not in get_physical_plan(postings_df)
    assert get_physical_plan(postings_df).count("regexp_extract_all") == 1
    assert collect_sorted_tuples(postings_df) == sorted(
        (word, file_id, offset, n)
        for file_id, offset, _, _, text, _ in rows
        for word, n in Counter(map(str.lower, re.findall("[A-Za-z]+", text))).items()
    )


def test_index_and_search_parallelism_scales_with_input_size(spark):
    lines_df = frame(spark, "log_lines", make_log_lines(1, ["ok go".ljust(64)] * 100))
    single_shuffle_partition = settings_applied(
        spark, {"spark.sql.shuffle.partitions": "1"}
    )
    with single_shuffle_partition, mock.patch("logloom.session._ROWS_PER_TASK", 20):
        postings_df = build_word_postings(lines_df)
        matches_df = find_lines_with_all_words(postings_df, ["go ok"])
        assert (
            postings_df.rdd.getNumPartitions()
            == matches_df.rdd.getNumPartitions()
            == 10
        )
        assert matches_df.count() == 100


def test_index_build_shuffles_lines_once_and_never_shuffles_postings(spark, tmp_path):
    lines_df = frame(spark, "log_lines", make_log_lines(1, ["12:00 ok go"]))
    with before_each_write(shuffled_columns) as writes:
        search.build_word_index(lines_df, str(tmp_path))
    assert writes == [[["file_id", "byte_offset", "line"]]]


def test_index_build_balances_skewed_input_using_advisory_partition_size(
    spark, tmp_path
):
    lines_df = frame(spark, "log_lines", make_log_lines(1, ["ok".ljust(1024)] * 8192))
    with settings_applied(
        spark, {ADVISORY_PARTITION_SIZE_KEY: "2m"}
    ), before_each_write(rows_per_task) as writes:
        search.build_word_index(lines_df, str(tmp_path))
    (task_row_counts,) = writes
    assert (len(task_row_counts), sum(task_row_counts)) == (20, 8192)
    assert max(task_row_counts) < 2 * 8192 / 20


def test_index_handles_nulls_lines_without_words_and_empty_input(spark, tmp_path):
    def index_and_search(keys_and_texts):
        rows = [
            (file_id, offset, 1, None, text, None)
            for file_id, offset, text in keys_and_texts
        ]
        search.build_word_index(frame(spark, "log_lines", rows), str(tmp_path))
        return collect_sorted_tuples(
            search.search_word_index(spark, str(tmp_path), ["ok"]).drop("search")
        )

    edge_case_keys = [
        (None, None, "ok"),
        (None, 0, "ok OK"),
        (1, None, " ok "),
        (1, -(2**63), "ok"),
    ]
    no_words = [(2, 0, None), (2, 1, ""), (2, 2, " 404 ")]
    duplicate_keys = [(3, 0, "ok"), (3, 0, "OK!")]
    assert index_and_search(
        [*edge_case_keys, *edge_case_keys, *no_words, *duplicate_keys]
    ) == [(1, -(2**63), 1), (3, 0, 1)]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)).drop("shard")) == [
        ("ok", None, None, 1),
        ("ok", None, 0, 2),
        ("ok", 1, None, 1),
        ("ok", 1, -(2**63), 1),
        ("ok", 3, 0, 1),
    ]
    assert index_and_search([]) == []


def test_write_daily_logs_overwrites_only_affected_partitions(spark, tmp_path):
    first_batch = [
        make_log_record(1, at(), message="old"),
        make_log_record(2, at(days=1), message="kept"),
    ]
    second_batch = [
        make_log_record(4, at(1), None, "b\r\nc"),
        make_log_record(3, at(), "WARNING", "new", logger=None),
    ]
    write_daily_logs(frame(spark, "log_records", first_batch), str(tmp_path))
    write_daily_logs(
        frame(spark, "log_records", second_batch), str(tmp_path), with_logger=True
    )
    assert text_of(tmp_path / "log_date=2025-03-05") == (
        "12:00:00.000 [main] WARNING null - new\n12:00:01.000 [main] null  a.B - b\r\nc\n"
    )
    next_day_df = read_daily_logs(spark, str(tmp_path)).filter(
        "log_date = DATE '2025-03-06'"
    )
    assert collect_sorted_tuples(next_day_df.select("line")) == [
        ("12:00:00.000 [main] INFO  - kept",)
    ]
    assert "PartitionFilters: [isnotnull(log_date" in get_physical_plan(next_day_df)


def test_parsed_table_keeps_unparsed_lines_and_is_overwritten_on_rerun(
    spark, tmp_path, days
):
    repartitioned_df = frame(spark, "log_lines", days).repartition(3)
    intake.parse_to_table(repartitioned_df, str(tmp_path))
    assert len(list(tmp_path.rglob("*.parquet"))) == 4
    rows = make_log_lines(1, ["09:00:00.000 [t] INFO  - ok"]) + make_log_lines(
        2, ["\tat"], file_name="a.log"
    )
    parsed_df = intake.parse_to_table(frame(spark, "log_lines", rows), str(tmp_path))
    assert collect_sorted_tuples(
        parsed_df.select("log_date", "message", "raw_line")
    ) == [
        (None, None, "\tat"),
        (at().date(), "ok", None),
    ]
    assert len(list(tmp_path.glob("log_date=*"))) == 2


def test_lines_without_valid_timestamp_are_quarantined_with_reason(spark, tmp_path):
    texts = ["09:00:00.000 INFO", "24:00:00.000 INFO", "x INFO", "x"]
    counts_df = intake.validate_times(
        frame(spark, "log_lines", make_log_lines(7, texts)), str(tmp_path)
    )
    assert collect_sorted_tuples(counts_df) == [(7, 4, 1, 1, 2, 1)]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path))) == [
        (7, 18, "loose_clock", texts[1]),
        (7, 36, "level_without_clock", texts[2]),
        (7, 43, "no_clock", texts[3]),
    ]


def test_merged_part_files_preserve_line_order_when_sorted_by_name(
    spark, awkward_dir, tmp_path
):
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        merged_df = intake.merge_to_text(
            read_table(spark, awkward_dir, "log_lines"), str(tmp_path)
        )
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert text_of(tmp_path) == "".join(
        row[-1] + "\n" for row in collect_sorted_tuples(merged_df)
    )
