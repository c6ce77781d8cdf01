"""Tests for column expressions: edge cases and property-based checks against plain Python."""

import datetime as dt
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, explode, lit

from logloom.functions import clock, layout, patterns, tokens, walltime
from logloom.operators.hits import extract_whitespace_hits
from logloom.operators.parsing import parse_lines, render_records
from logloom.session import settings_applied
from logloom.settings import LEVELS, MARKER_PATTERN
from tests.support import frame, make_log_record


def evaluate(spark, column_fn, texts):
    lines_df = spark.createDataFrame(pa.table({"line": list(texts)}))
    return [value for (value,) in lines_df.select(column_fn(col("line"))).collect()]


def assert_outputs_equal(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_second_of_day_parses_fixed_positions(spark, ansi):
    cases = {
        "09:05:03.000 [t] INFO  - x": 32703,
        "99x99y99 DEBUG": 362439,
        "09😀05😀03": 32703,
        " 09:05:03.000": None,
        "09:05:3 [t]": None,
        "09 05 03": None,
        "-9:05:03": None,
        "０９:05:03": None,
        "2024-01-01 09:05:03": None,
        "": None,
    }
    with settings_applied(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_outputs_equal(spark, clock.second_of_day, cases)


def test_bucket_labels_are_unpadded_and_aligned_to_midnight(spark):
    cases = {
        "09:05:03": "9:4:57",
        "00:00:06": "0:0:0",
        "23:59:59": "23:59:54",
        "99:99:99": "100:40:39",
    }
    assert_outputs_equal(
        spark, lambda line: clock.bucket_label(clock.time_bucket(line, 7), 7), cases
    )


def test_is_valid_time_accepts_every_hour_of_day(spark):
    cases = {f"{hour:02}:59:59.999": hour < 24 for hour in range(26)}
    invalid = ["09:60:00.000", "09:05:03x000", "09:05:03.0000", "09:05:03.000\n"]
    assert_outputs_equal(
        spark, clock.is_valid_time, cases | dict.fromkeys(invalid, False)
    )


def test_file_date_requires_valid_date_in_filename(spark):
    cases = dict.fromkeys(
        ["a.2025-02-29.log", "a.2025-3-7.log", "a.2025-03-07.log.1", "a.log"]
    )
    assert_outputs_equal(
        spark, clock.file_date, cases | {"a.2024-02-29.log": dt.date(2024, 2, 29)}
    )


def test_last_token_is_measured_in_utf16_units(spark):
    cases = {"a - abc   ": 3, "INFO  - ": 1, "a a😀": 3, "a b\tc": 3, "alone": 5}
    assert_outputs_equal(spark, tokens.last_token_length, cases)


def test_regex_matches_are_complete_greedy_and_non_overlapping(spark):
    cases = {"ae1" * 22: ["ae1" * 15, "ae1" * 7], "ae1" * 4: [], "AE1" * 5: []}
    assert_outputs_equal(
        spark, lambda text: patterns.matches(text, MARKER_PATTERN), cases
    )


def test_logger_names_are_abbreviated_left_to_right_only_as_needed(spark):
    cases = {
        "org.app.Main": "org.app.Main",
        "org.apps.Main": "o.apps.Main",
        "org.example.Main": "o.e.Main",
        "org..AVeryLongClassName": "o..AVeryLongClassName",
        "AVeryLongClassName": "AVeryLongClassName",
    }
    assert_outputs_equal(spark, lambda name: layout.abbreviate_logger(name, 12), cases)


def test_render_and_parse_round_trip(spark):
    new_york_dst_gap_ts = dt.datetime(2025, 3, 9, 2, 30, 0, 999_999)
    row = make_log_record(
        1, new_york_dst_gap_ts, "WARN", "a - b ", thread="f[1] x", logger="a.B$"
    )
    rendered_df = render_records(frame(spark, "log_records", [row]))
    lines_df = rendered_df.select(explode(array("line_a", "line_b")).alias("line"))
    assert list(map(tuple, parse_lines(lines_df).drop("line").collect())) == [
        ("02:30:00.999", "f[1] x", "WARN", None, "a - b "),
        ("02:30:00.999", "f[1] x", "WARN", "a.B$", "a - b "),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize(
    "text", ["2025-03-09T02:30:59.000001", "1969-12-31T23:59:59.5"]
)
def test_wall_time_helpers_ignore_session_time_zone(spark, zone, text):
    timestamp = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f")
    ts = col("ts")
    with settings_applied(spark, {"spark.sql.session.timeZone": zone}):
        timestamps_df = spark.range(1).select(
            walltime.timestamp_ntz_literal(timestamp).alias("ts")
        )
        row = timestamps_df.select(
            walltime.to_utc_timestamp_ntz(lit(f"{text}Z").cast("timestamp")),
            walltime.floor_time(ts, walltime.HOUR),
            walltime.minute_start(walltime.epoch_minute(ts)),
        ).first()
    minute = timestamp.replace(second=0, microsecond=0)
    assert tuple(row) == (timestamp, minute.replace(minute=0), minute)


TEXT_FRAGMENTS = [
    *LEVELS,
    " ",
    " ",
    " ",
    "\t",
    "\f",
    "\v",
    "\n",
    "\r",
    " ",
    "7",
    "x",
    "😀",
]
ARBITRARY_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=40,
    unique=True,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=ARBITRARY_TEXTS)
def test_single_pass_matches_whitespace_and_space_tokenization(spark, texts):
    hits = extract_whitespace_hits(
        spark.createDataFrame(pa.table({"line": texts}))
    ).collect()
    for text in texts:
        line_hits = [hit for hit in hits if hit.line == text]
        whitespace_delimited_levels = [
            token for token in re.split("[ \t\n\r\f]", text) if token in LEVELS
        ]
        space_delimited_levels = [token for token in text.split(" ") if token in LEVELS]
        assert [hit.level for hit in line_hits] == whitespace_delimited_levels
        assert [hit.level for hit in line_hits if hit.spaced] == space_delimited_levels


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=ARBITRARY_TEXTS)
def test_templates_match_python_reference(spark, texts):
    def build_template(text):
        words = re.split("[\n\r]", text)[0].split(" ")
        return " ".join("<*>" if "7" in word else word for word in words if word)

    assert evaluate(spark, patterns.message_template, texts) == list(
        map(build_template, texts)
    )
    assert evaluate(spark, patterns.has_template, texts) == [
        bool(build_template(t)) for t in texts
    ]
