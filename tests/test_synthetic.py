"""Tests for the synthetic log generator used in load testing."""

import datetime as dt
import math
import re
from collections import Counter

import pytest

from logloom.cli import main
from logloom.operators.reports import level_counts
from logloom.plans import stored
from logloom.settings import LEVEL_MIX_PCT, MARKER_PATTERN
from logloom.sources.synthetic import LoadProfile, generate_logs
from logloom.sources.tables import read_table
from logloom.sources.text import read_lines
from tests.support import text_of, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark, fleet_dir):
    return stored.synthetic_log_table(spark, fleet_dir).orderBy("id").collect()


def split_message(row) -> tuple[str, str, str]:
    padding_len = (len(row.message) - row.injected_len) // 2
    return (
        row.message[:padding_len],
        row.message[padding_len:-padding_len],
        row.message[-padding_len:],
    )


def assert_proportion(count: int, total: int, expected: float) -> None:
    assert abs(count / total - expected) <= 4 * math.sqrt(
        expected * (1 - expected) / total
    )


def test_generates_one_record_per_input_line_at_fixed_intervals(spark, fleet_dir, rows):
    line_count = read_table(spark, fleet_dir, "log_lines").count()
    assert [row.id for row in rows] == list(range(line_count))
    for row in rows:
        assert row.ts == stored.LOAD_TEST_START + dt.timedelta(milliseconds=10 * row.id)
        assert row.log_date == row.ts.date()


def test_messages_have_equal_length_padding_around_optional_marker(rows):
    parts = list(map(split_message, rows))
    assert {len(prefix) for prefix, _, _ in parts} == set(range(6, 31))
    assert {row.injected_len for row in rows} == {0, *range(15, 46, 3)}
    assert [len(marker) for _, marker, _ in parts] == [row.injected_len for row in rows]
    assert all(re.fullmatch(MARKER_PATTERN, marker) for _, marker, _ in parts if marker)
    assert len({row.message for row in rows}) == len(rows)


def test_generated_distributions_match_profile(rows):
    for level, count in Counter(row.level for row in rows).items():
        assert_proportion(count, len(rows), LEVEL_MIX_PCT[level] / 100)
    rows_with_marker = [row for row in rows if row.injected_len]
    assert_proportion(len(rows_with_marker), len(rows), 0.07)
    assert_proportion(
        sum(row.level == "INFO" for row in rows_with_marker), len(rows_with_marker), 0.7
    )
    padding = "".join(prefix + suffix for prefix, _, suffix in map(split_message, rows))
    assert abs(len(padding) / 2 / len(rows) - 18) <= 4 * math.sqrt(52 / len(rows))
    char_counts = Counter(padding)
    assert sorted(map(ord, char_counts)) == list(range(33, 127))
    for count in char_counts.values():
        assert_proportion(count, len(padding), 1 / 94)


def test_output_depends_on_seed_but_not_partition_count(spark):
    single_partition_rows = collect_sorted_tuples(
        generate_logs(spark, 500, partitions=1)
    )
    assert single_partition_rows == collect_sorted_tuples(
        generate_logs(spark, 500, partitions=7)
    )
    assert not set(single_partition_rows) & set(
        collect_sorted_tuples(generate_logs(spark, 500, LoadProfile(seed=1)))
    )


def test_custom_profile(spark):
    profile = LoadProfile(
        min_length=1,
        length_span=1,
        frequency=1,
        pattern="(x[0-1]|[a-bz]){2,3}",
        level_ranges={"WARN": (0.2, 0.6), "FATAL": (0.4, 0.0)},
    )
    rows = generate_logs(spark, 3000, profile).collect()
    assert {len(split_message(row)[0]) for row in rows} == {6}
    assert all(re.fullmatch(profile.pattern, split_message(row)[1]) for row in rows)
    counts_by_level = Counter(row.level for row in rows)
    for level, proportion in {"FATAL": 0.4, "WARN": 0.2, "INFO": 0.4}.items():
        assert_proportion(counts_by_level[level], len(rows), proportion)


@pytest.mark.parametrize(
    "bad",
    [
        {"period_ms": -1},
        {"length_span": 0},
        {"frequency": 1.5},
        {"level_ranges": {"INFO": (0, 1), "WARN": (0.2, 0.3)}},
        {"level_ranges": {"INFO": (0, 0.5), "WARN": (0, 0.5)}},
        {"pattern": "a+"},
        {"pattern": "(a){3,2}"},
        {"pattern": "([z-a]){1,2}"},
    ],
)
def test_invalid_profiles_are_rejected(bad):
    with pytest.raises(ValueError):
        LoadProfile(**bad)


def test_generate_command_writes_daily_logs_readable_by_reports(spark, tmp_path):
    options = ["--minutes=2", "--period-ms=1000", "--start=2025-03-08T23:59:00"]
    assert main(["generate", str(tmp_path), *options, "--level-ranges=WARN=0:1"]) == 0
    next_day_lines = text_of(tmp_path / "log_date=2025-03-09").splitlines()
    assert [line[:28] for line in next_day_lines] == [
        f"00:00:{second:02}.000 [main] WARN  - " for second in range(60)
    ]
    assert collect_sorted_tuples(level_counts(read_lines(spark, str(tmp_path)))) == [
        ("WARN", 120)
    ]
