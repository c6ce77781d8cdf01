"""Tests for report parameter sweeps: settings validation and Java regex syntax."""

from logloom.operators import sweeps
from logloom.sources.tables import read_table
from tests.support import make_log_lines, frame, collect_sorted_tuples


def test_invalid_settings_are_rejected_with_reason(spark, awkward_dir):
    settings_df = read_table(spark, awkward_dir, "report_settings")
    assert collect_sorted_tuples(
        sweeps.get_rejected_settings(sweeps.validate_interval_settings(settings_df))
    ) == [
        (4, "zero", "interval_below_1"),
        (5, "unset", "no_interval"),
        (6, "no words", "no_level_words"),
        (7, "no list", "no_level_words"),
        (8, "negative", "interval_below_1"),
    ]
    assert collect_sorted_tuples(
        sweeps.get_rejected_settings(sweeps.validate_pattern_settings(settings_df))
    ) == [
        (5, "unset", "bad_pattern"),
        (6, "no words", "no_level_words"),
        (7, "no list", "no_level_words"),
        (8, "negative", "no_pattern"),
    ]


def search(spark, text, patterns):
    settings = [
        (setting_id, "s", None, ["INFO"], pattern)
        for setting_id, pattern in enumerate(patterns)
    ]
    match_stats_df = sweeps.pattern_lengths_by_settings(
        frame(spark, "log_lines", make_log_lines(1, [f"INFO {text}"])),
        frame(spark, "report_settings", settings),
    )
    return collect_sorted_tuples(
        match_stats_df.select("setting_id", "n_matches", "max_len")
    )


def test_patterns_use_java_regex_syntax_not_python(spark):
    patterns = [r"(?<word>\p{Lower}+)", "(?P<word>[a-z]+)", "[a-z&&[^b]]"]
    assert search(spark, "abc", patterns) == [(0, 1, 3), (2, 2, 1)]


def test_sweep_handles_many_patterns(spark):
    lengths = range(1, 81)
    match_stats = search(spark, "x" * 100, [f"x{{{length}}}" for length in lengths])
    assert match_stats == [(length - 1, 100 // length, length) for length in lengths]
