"""Tests for importing, tailing and repairing raw logs. All logs, including malformed ones, are synthetic."""

import gzip
import random
import re
from collections import Counter, defaultdict
from unittest import mock

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.cli import main
from logloom.jobs import intake
from logloom.jobs.importing import import_text_logs
from logloom.operators.parsing import validate_lines
from logloom.operators.repair import repair_timestamps
from logloom.plans.catalog import QUERIES
from logloom.session import settings_applied
from logloom.sources import byte_ranges
from logloom.storage import blocks
from logloom.storage.snapshots import CommitLog
from logloom.storage.text import write_daily_logs
from logloom.streaming.following import FileTailReports
from logloom.streaming.replay import replay_file_appends
from tests.support import (
    at,
    make_log_lines,
    frame,
    make_log_record,
    text_of,
    collect_sorted_tuples,
)

UTF8_BOM = b"\xef\xbb\xbf"
BYTE_FRAGMENTS = [
    b"\n",
    b"\r",
    b"\r\n",
    b"ab",
    UTF8_BOM,
    b"\xc3",
    b"\xa9",
    b"\xe2\x80",
    b"\xf0\x9f\x98",
    b"\0",
]
BYTE_FRAGMENTS += [
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    b"\xf4\x90",
    b"\xe0\x80",
    b"\xff",
    b"\x1c\x85\x0b",
]


def split_byte_lines(data: bytes) -> list[tuple[int, bytes, bool]]:
    """Return (byte offset, content, whether it is terminated) for each line."""
    matches = re.compile(rb"([^\r\n]*)(\r\n|\r|\n|\Z)").finditer(
        data, 3 * data.startswith(UTF8_BOM)
    )
    return [(match.start(), match[1], bool(match[2])) for match in matches if match[0]]


def read_parquet_rows(directory: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{directory}/{table}.parquet").to_pylist()
    ]


def read_file_contents(directory: str) -> dict[int, bytes]:
    files = defaultdict(bytes)
    for file_id, _, data in sorted(set(read_parquet_rows(directory, "raw_blocks"))):
        files[file_id] += data
    return files


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    pieces=st.lists(st.sampled_from(BYTE_FRAGMENTS[:6]), max_size=12),
    split=st.integers(1, 9),
)
def test_every_line_belongs_to_one_split(tmp_path_factory, pieces, split):
    data = b"".join(pieces)
    log_file = tmp_path_factory.getbasetemp() / "split.log"
    log_file.write_bytes(data)
    actual = [
        (row["byte_offset"], row["line"], row["next_offset"] is not None)
        for start in range(0, len(data), split)
        for batch in byte_ranges._read_split(
            f"file:{log_file}", start, start + split, len(data)
        )
        for row in batch.to_pylist()
        if row["line"] is not None
    ]
    assert actual == split_byte_lines(data)


def test_import_preserves_offsets_across_line_endings_invalid_utf8_and_gzip(
    spark, tmp_path
):
    data = UTF8_BOM + b"".join(random.Random(1).choices(BYTE_FRAGMENTS, k=5000))
    host_dir = tmp_path / "logs" / "host-42"
    host_dir.mkdir(parents=True)
    (host_dir / "a b%20.log").write_bytes(data)
    (host_dir / "c.log.gz").write_bytes(gzip.compress(data))
    for _ in range(2):
        imported_df = import_text_logs(
            spark, f"{tmp_path}/logs", f"{tmp_path}/t", r"host-(\d+)", 500
        )
    assert (
        imported_df.schema.simpleString()
        == frame(spark, "log_lines", []).schema.simpleString()
    )
    assert collect_sorted_tuples(imported_df.drop("file_id", "shipped_at")) == [
        (offset, 42, name, line.decode(errors="replace"))
        for offset, line, _ in split_byte_lines(data)
        for name in ("a b%20.log", "c.log.gz")
    ]


def test_daily_log_round_trip_preserves_dates(spark, tmp_path):
    records_df = frame(
        spark, "log_records", [make_log_record(1, at()), make_log_record(2, at(days=1))]
    )
    write_daily_logs(records_df, f"{tmp_path}/logs")
    lines_df = import_text_logs(spark, f"{tmp_path}/logs", f"{tmp_path}/table")
    assert collect_sorted_tuples(validate_lines(lines_df).select("ts")) == [
        (at(),),
        (at(days=1),),
    ]


def test_shipped_files_are_imported_byte_for_byte(spark, data_dir):
    files = read_file_contents(data_dir)
    assert collect_sorted_tuples(
        QUERIES["import_text_logs"](spark, data_dir)
    ) == sorted(
        (file_id, offset, host_id, name, line.decode(errors="replace"), shipped_at)
        for file_id, host_id, name, shipped_at in read_parquet_rows(
            data_dir, "raw_files"
        )
        for offset, line, _ in split_byte_lines(files[file_id])
    )


def test_large_file_blocks_are_distributed_across_partitions(spark, tmp_path):
    rows = [(1, 2 * n, b"%d," % n * (n % 3)) for n in range(3000)]
    blocks_df = frame(spark, "raw_blocks", rows[::-1] + rows[:100])
    partition_sizes = []

    def record_partition_sizes(df, *args, original=type(blocks_df).mapInArrow):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original(df, *args)

    with (
        settings_applied(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
        mock.patch.object(type(blocks_df), "mapInArrow", record_partition_sizes),
    ):
        blocks.write_files_from_blocks(blocks_df, str(tmp_path))
    assert (tmp_path / "1.log").read_bytes() == b"".join(row[2] for row in rows)
    assert max(partition_sizes) < len(rows) / 3


def test_stream_writer_assembles_file_without_random_access(spark, tmp_path):
    blocks_df = frame(spark, "raw_blocks", [(1, 7, b"c"), (1, 0, b"ab"), (1, 7, b"c")])
    blocks._write_streams(blocks_df, f"file:{tmp_path}")
    assert (tmp_path / "1.log").read_bytes() == b"abc"


def test_replay_appends_without_overwriting_existing_bytes(spark, tmp_path):
    log_file, snapshots = tmp_path / "1.log", []

    def run():
        snapshots.append(log_file.read_bytes())
        log_file.write_bytes(snapshots[-1].upper())

    rows = [(1, n, bytes([letter])) for n, letter in enumerate(b"abcdef")]
    replay_file_appends(
        frame(spark, "raw_blocks", rows), mock.Mock(logs=str(tmp_path), run=run)
    )
    assert snapshots == [b"ab", b"ABcd", b"ABCDef"]


def test_tailing_counts_only_terminated_lines(spark, data_dir):
    lines = (
        line
        for data in read_file_contents(data_dir).values()
        for line in split_byte_lines(data)
    )
    texts = [
        line.decode(errors="replace")
        for _, line, is_terminated in lines
        if is_terminated
    ]
    expected = Counter(
        (
            setting_id,
            (3600 * int(time_match[1]) + 60 * int(time_match[2]) + int(time_match[3]))
            // interval,
            token,
        )
        for setting_id, _, interval, levels, _ in read_parquet_rows(
            data_dir, "report_settings"
        )
        if (interval or 0) >= 1 and levels
        for text in texts
        if (time_match := re.match("([0-9]{2})[^ ]([0-9]{2})[^ ]([0-9]{2})", text))
        for token in text.split(" ")
        if token and token in levels
    )
    actual = collect_sorted_tuples(QUERIES["stream_growing_logs"](spark, data_dir))
    assert actual and actual == sorted((*key, n) for key, n in expected.items())


def test_tailing_resumes_after_failure_without_rereading(spark, tmp_path, caplog):
    log_dir = tmp_path / "logs"
    job_dir = str(tmp_path / "job")
    log_dir.mkdir()
    settings_df = frame(
        spark, "report_settings", [(1, "a", 60, ["é"], None), (2, "b", 0, ["é"], None)]
    )

    def write_log_and_run(data: bytes) -> FileTailReports:
        (log_dir / "a.log").write_bytes(data)
        job = FileTailReports(
            spark, str(log_dir), job_dir, settings_df, error_level="é"
        )
        job.run()
        return job

    truncated_utf8 = "00:00:01 é\r00:01:00 é".encode()[:-1]
    assert collect_sorted_tuples(write_log_and_run(truncated_utf8).read()) == [
        (1, 0, "0:0:0", "é", 1)
    ]
    assert "setting 2 (b) is rejected: interval_below_1" in caplog.text
    extended_log = "09:09:09 é\r00:01:00 é é\r".encode()
    with mock.patch.object(CommitLog, "add", side_effect=OSError), pytest.raises(
        OSError
    ):
        write_log_and_run(extended_log)
    write_log_and_run(extended_log)
    assert collect_sorted_tuples(
        write_log_and_run(extended_log + "\n00:02:00 é".encode()).error_rankings()
    ) == [
        (1, 1, 2, 1, "0:1:0"),
        (1, 2, 1, 0, "0:0:0"),
    ]


def test_follow_command_accepts_report_settings(spark, tmp_path):
    (tmp_path / "a.log").write_text("00:00:15 up FATAL\n")
    paths = str(tmp_path / "a.log"), str(tmp_path / "job")
    assert (
        main(["follow", *paths, "--interval=10", "--levels=up", "--error-level=FATAL"])
        == 0
    )
    job = FileTailReports(spark, *paths, frame(spark, "report_settings", []))
    assert collect_sorted_tuples(job.read()) == [(0, 1, "0:0:10", "up", 1)]
    assert collect_sorted_tuples(job.error_rankings()) == [(0, 1, 1, 1, "0:0:10")]


REPAIR_CASES = [
    ("09:05:03.120 INFO ０", "valid", None),
    ("  2025-03-04 09-05-03,120\tWARN ０", "repaired", "09:05:03.120 WARN ０"),
    ("０９:05:03  x", "repaired", "09:05:03.000  x"),
    ("09:05:03 ", "repaired", "09:05:03.000 "),
    ("24:00:00.000 ERROR", "set_aside", None),
    ("09:05:03.12 ERROR", "set_aside", None),
    ("09:05:03", "other", None),
    ("", "other", None),
]


def test_repair_is_idempotent_and_output_passes_strict_mode(spark, tmp_path):
    rows = make_log_lines(1, [text for text, _, _ in REPAIR_CASES])
    log_dir = str(tmp_path / "logs")
    quarantine_dir = str(tmp_path / "quarantine")
    repaired_df = intake.repair_to_text(
        frame(spark, "log_lines", rows[::-1] * 2), log_dir, quarantine_dir
    )
    expected = [
        (status, repaired_text or text) for text, status, repaired_text in REPAIR_CASES
    ]
    assert [row[2:] for row in collect_sorted_tuples(repaired_df)] == expected
    assert text_of(log_dir) == "".join(
        f"{line}\n" for status, line in expected if status != "set_aside"
    )
    assert collect_sorted_tuples(spark.read.parquet(quarantine_dir)) == [
        (*row[:2], row[4]) for row in rows[4:6]
    ]
    assert (
        main(["intervals", log_dir, f"{tmp_path}/1", f"{tmp_path}/2", "--strict"]) == 0
    )
    assert collect_sorted_tuples(
        repair_timestamps(repaired_df).drop("status")
    ) == collect_sorted_tuples(repaired_df.drop("status"))


def test_commands_accept_custom_time_pattern_and_reject_invalid_regex(spark, tmp_path):
    input_dir, log_dir, quarantine_dir = (
        str(tmp_path / name) for name in ("lines", "logs", "bad")
    )
    texts = ["09:05:03 INFO", "10:05:03.000 INFO"]
    frame(spark, "log_lines", make_log_lines(1, texts)).write.parquet(input_dir)
    for command in (
        ["repair", input_dir, log_dir, quarantine_dir],
        ["validate", input_dir, quarantine_dir],
    ):
        assert main([*command, r"--time-pattern=\d\d:\d\d:\d\d"]) == 0
        assert main([*command, "--time-pattern=a)(b"]) == 1
        assert collect_sorted_tuples(
            spark.read.parquet(quarantine_dir).select("line")
        ) == [(texts[1],)]
    assert text_of(log_dir) == f"{texts[0]}\n"
    assert main(["repair", input_dir, log_dir, input_dir]) == 1
