"""Edge-case tests for queries over raw log lines, with hand-computed expected results.

All lines, including the malformed ones, are synthetic.
"""

from math import sqrt

from pytest import approx

from tests.support import at, make_log_lines

HOSTS = [(1, "h1", "web", "north")]
HEADER = "12:00:00.000 [t] ERROR - x"


def make_lines_with_duplicate(*texts: str, **file_kwargs) -> list[tuple]:
    """Build the log line rows of one file, with the first row duplicated."""
    rows = make_log_lines(1, texts, **file_kwargs)
    return rows + rows[:1]


def test_dated_counts_require_valid_date_and_time(answer):
    rows = make_lines_with_duplicate(
        "12:00:02.999 INFO INFO", "12:00:03 INFO", "24:00:00.000 INFO"
    )
    rows += make_log_lines(2, ["12:00:00.000 INFO"], host_id=2)
    rows += make_log_lines(3, ["12:00:00.000 INFO"], file_name="a.2025-02-29.log")
    assert answer("dated_level_counts", log_lines=rows) == [
        (at(0), "INFO", 3, 2),
        (at(3), "INFO", 1, 1),
    ]


def test_rollup_computes_shares_for_every_interval_width(answer):
    rows = answer(
        "level_counts_rollup",
        log_lines=make_lines_with_duplicate("00:00:59 INFO", "00:01:00 WARN"),
    )
    fine_grained_rows = [
        (width, second // width, level, n, 1.0)
        for width in (3, 60)
        for second, line_level, n in ((59, "INFO", 2), (60, "WARN", 1))
        for level in ("ALL", line_level)
    ]
    shares = [("ALL", 3, 1.0), ("INFO", 2, 2 / 3), ("WARN", 1, 1 / 3)]
    assert rows == fine_grained_rows + [
        (width, 0, *share) for width in (3600, 86400) for share in shares
    ]


def test_timeline_rolling_minute_spans_twenty_intervals_and_does_not_wrap(answer):
    lines = make_lines_with_duplicate(
        "00:00:00 ERROR DEBUG", "23:59:59 ERROR", "24:00:00 ERROR"
    )
    rows = answer("dense_level_timeline", log_lines=lines)
    assert [rows[bucket] for bucket in (0, 19, 20, -1)] == [
        (0, 2, 0, 0, 2, 2, 2),
        (19, 0, 0, 0, 0, 2, 2),
        (20, 0, 0, 0, 0, 0, 2),
        (28_799, 1, 0, 0, 0, 1, 3),
    ]


def test_marker_pattern_requires_five_repeats_in_last_token(answer):
    texts = ["ae1" * 5, "ae1" * 4, "ae1" * 9 + " end", "x" + "A5f" * 6 + " "]
    lines = make_lines_with_duplicate(
        *(f"00:00:04 INFO {text}" for text in texts), "00:00:04 WARN x"
    )
    assert answer("pattern_counts_by_interval", log_lines=lines) == [
        (1, "INFO", 3, 5, 18)
    ]


def test_saved_counts_are_deduplicated_per_run(answer):
    run_lines = [(1, "0 ERROR,1"), (1, "0 ERROR,1"), (2, "0 ERROR,1"), (2, "0 INFO,6 ")]
    run_lines += [(2, "7 WARN,0"), (2, "0 WARN,-1")]
    saved_counts = [(run_id, "all", text, None) for run_id, text in run_lines]
    lines = make_lines_with_duplicate(
        "00:00:00 INFO", "00:00:02 ERROR", "00:00:03 ERROR"
    )
    assert answer(
        "compare_with_saved_counts", log_lines=lines, saved_counts=saved_counts
    ) == [
        (0, 3, 1, 1 / 3, 8, 2, 0.25),
        (1, 1, 1, 1.0, 0, 0, None),
        (7, 0, 0, None, 0, 0, None),
    ]


def test_each_valid_setting_uses_its_own_interval_and_keywords(answer):
    settings = [(1, "a", 7, ["up", "up", None], None), (2, "b", 1, ["UP"], None)]
    settings += [(3, "c", 0, ["up"], None), (4, "d", 5, [""], None)]
    lines = make_lines_with_duplicate("00:01:02  up", "00:01:03 up UP")
    assert answer(
        "interval_counts_by_settings", log_lines=lines, report_settings=settings
    ) == [
        (1, 8, "0:0:56", "up", 2),
        (1, 9, "0:1:3", "up", 1),
        (2, 63, "0:1:3", "UP", 1),
    ]


def test_top_three_intervals_report_share_of_total_host_errors(answer):
    lines = make_lines_with_duplicate(
        "00:00:09 ERROR", "00:00:12 ERROR ERROR", "00:00:06 ERROR", "00:00:03 ERROR"
    )
    assert answer("top_error_intervals_per_host", log_lines=lines) == [
        (1, at().date(), 1, 4, 2, 0.4),
        (1, at().date(), 2, 1, 1, 0.2),
        (1, at().date(), 3, 2, 1, 0.2),
    ]


def test_worst_intervals_are_limited_to_top_ten(answer):
    lines = make_lines_with_duplicate(
        *(f"00:{minute:02}:00 ERROR" for minute in range(10, -1, -1)), "00:10:02 calm"
    )
    rows = answer("worst_interval_lines", log_lines=lines)
    top_rows = [(1, 200, 2, 1, 0, 1, "00:10:00 ERROR")] * 2 + [
        (1, 200, 2, 1, 165, 1, "00:10:02 calm")
    ]
    assert rows[:3] == top_rows
    assert [row[:3] for row in rows[3:]] == [
        (2 + minute, 20 * minute, 1) for minute in range(9)
    ]


def test_longest_tokens_use_utf16_length_and_are_limited_to_top_ten(answer):
    lines = make_lines_with_duplicate("WARN WARN 😀😀 ", *["WARN abc"] * 10)
    assert answer("longest_token_lines", log_lines=lines) == [
        ("WARN", 1, 1, 0, 4, "😀😀"),
        *(("WARN", 2 + n, 1, 20 + 9 * n, 3, "abc") for n in range(9)),
    ]


def test_22_repeats_split_into_matches_of_45_and_21_characters(answer):
    lines = make_lines_with_duplicate("ae1" * 22, "ae1" * 19)
    assert answer("extract_pattern_matches", log_lines=lines) == [
        (1, 0, 1, "ae1" * 15, 45, 2),
        (1, 0, 2, "ae1" * 7, 21, 1),
        (1, 67, 1, "ae1" * 15, 45, 2),
    ]


def test_fleet_summary_includes_unknown_hosts(answer):
    lines = make_lines_with_duplicate("INFO INFO ab") + make_log_lines(
        2, ["INFO abc"], host_id=9
    )
    assert answer("fleet_level_summary", log_lines=lines, log_hosts=HOSTS) == [
        ("both", "(unknown)", "(unknown)", "INFO", 1, 1, 3),
        ("both", "web", "north", "INFO", 2, 1, 2),
        ("fleet", "(all)", "(all)", "INFO", 3, 2, 3),
        ("service", "(unknown)", "(all)", "INFO", 1, 1, 3),
        ("service", "web", "(all)", "INFO", 2, 1, 2),
        ("site", "(all)", "(unknown)", "INFO", 1, 1, 3),
        ("site", "(all)", "north", "INFO", 2, 1, 2),
    ]


def test_level_distribution_is_flagged_only_beyond_four_standard_deviations(answer):
    lines = make_lines_with_duplicate(*["ERROR"] * 5, *["DEBUG"] * 22, *["INFO"] * 73)
    assert answer("level_mix_conformance", log_lines=lines) == [
        (1, "DEBUG", 22, 100, 10, 4.0, False),
        (1, "ERROR", 5, 100, 1, approx(400 / sqrt(9900)), True),
        (1, "INFO", 73, 100, 70, approx(300 / sqrt(210_000)), False),
        (1, "WARN", 0, 100, 19, approx(-1900 / sqrt(153_900)), True),
    ]


def test_token_length_quantiles_are_not_interpolated(answer):
    lines = make_lines_with_duplicate(
        *(f"INFO {'x' * length}" for length in range(1, 15))
    )
    assert answer("approx_last_token_quantiles", log_lines=lines, log_hosts=HOSTS) == [
        ("web", "INFO", 50, 15, 7),
        ("web", "INFO", 90, 15, 13),
        ("web", "INFO", 99, 15, 14),
    ]


def test_level_hit_audit_distinguishes_records_lines_and_tokens(answer):
    lines = make_lines_with_duplicate(
        "12:00:00.000 [t] INFO  - ERROR ERROR\tWARN\vDEBUG ERROR", "INFO"
    )
    assert answer("level_hit_audit", log_lines=lines) == [
        ("DEBUG", 0, 0, 0, 0),
        ("ERROR", 0, 2, 4, 6),
        ("INFO", 2, 3, 3, 3),
        ("WARN", 0, 0, 0, 0),
    ]


def test_file_deliveries_are_reconciled_with_latest_listing(answer):
    base_lines = [
        row for file_id in (1, 2, 3, 4) for row in make_log_lines(file_id, ["é", "ab"])
    ]
    lines = base_lines + base_lines[:1] + make_log_lines(5, ["a", "b", "c", "d"])[1::2]
    file_sizes = {1: 6, 2: 5, 3: None, 5: 10, 6: 1}
    listings = [(file_id, 1, "f", size, at()) for file_id, size in file_sizes.items()]
    tables = {"log_lines": lines, "log_files": [*listings, (1, 1, "f", 3, at(-1))]}
    assert answer("file_delivery_audit", **tables) == [
        (1, 2, 1, 6, 0, 6, "complete"),
        (2, 2, 0, 6, 0, 5, "excess"),
        (3, 2, 0, 6, 0, None, "size_unknown"),
        (4, 2, 0, 6, 0, None, "unlisted"),
        (5, 2, 0, 4, 2, 10, "incomplete"),
        (6, 0, 0, 0, 0, 1, "incomplete"),
    ]
    assert answer("missing_byte_ranges", **tables) == [
        (5, 0, 2),
        (5, 4, 2),
        (5, 8, 2),
        (6, 0, 1),
    ]


def test_root_cause_is_last_exception_before_next_header(answer):
    trace = [
        "a.BException: why",
        "Caused by: c.DError",
        "Caused by: e.FError",
        "g.HError x",
    ]
    lines = make_lines_with_duplicate(
        "x.YError", HEADER, *trace, HEADER, trace[0], trace[2], HEADER
    )
    assert answer("exception_root_causes", log_lines=lines) == [
        ("a.BException", "e.FError", 2, 1, 3),
        ("x.YError", "x.YError", 1, 1, 1),
    ]


def test_multiline_events_preserve_blank_lines_and_allow_missing_header(answer):
    assert answer(
        "assemble_multiline_events",
        log_lines=make_lines_with_duplicate("a", HEADER, "", "b", HEADER),
    ) == [
        (1, 0, False, 1, "a"),
        (1, 2, True, 3, f"{HEADER}\n\nb"),
        (1, 32, True, 1, HEADER),
    ]


def test_error_context_extends_three_lines_within_same_file(answer):
    lines = make_lines_with_duplicate(
        "a", "b", "c", "d", "ERROR", "e"
    ) + make_log_lines(2, ["f", "ERROR:"])
    assert answer("error_context_lines", log_lines=lines) == [
        (1, 2, 3, "b"),
        (1, 4, 2, "c"),
        (1, 6, 1, "d"),
        (1, 8, 0, "ERROR"),
        (1, 14, 1, "e"),
    ]


def test_byte_order_mark_is_preserved_in_text_file_round_trip(answer):
    lines = make_lines_with_duplicate("\ufeff00:00:00.000 INFO", "00:00:03.000 INFO")
    for name in ("level_counts_by_interval", "stream_level_counts_by_interval"):
        assert answer(name, log_lines=lines) == [(1, "0:0:3", "INFO", 1)]
