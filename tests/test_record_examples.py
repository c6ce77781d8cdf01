"""Boundary tests for log record queries, with hand-computed expected results. All rows are synthetic."""

from collections import Counter
from math import log, sqrt

from pytest import approx

from tests.support import at, make_log_record

HOSTS = [(1, "h1", "web", None), (2, "h2", "db", None)]
# The release timestamp and the exclusive cutoff for model training data.
RELEASE, CUTOFF = at(days=4.5), at(days=6.5)
MICROSECOND = 1e-6


def records(*rows: tuple) -> list[tuple]:
    """Build records from ``make_log_record`` arguments, assigning IDs from 0 and duplicating the first."""
    log_records = [
        make_log_record(record_id, *row) for record_id, row in enumerate(rows)
    ]
    return log_records + log_records[:1]


def make_info_records(*messages: str | None) -> list[tuple]:
    return records(*((at(), "INFO", message) for message in messages))


def test_error_bursts_merge_only_adjacent_intervals(answer):
    errors = [
        (at(second), "ERROR") for second in (0, 3 - MICROSECOND, 6 - MICROSECOND, 9)
    ]
    assert answer("error_bursts", log_records=records(*errors, (at(6), "WARN"))) == [
        (1, at(0), at(6), 3, 2),
        (1, at(9), at(12), 1, 1),
    ]


def test_error_spikes_require_three_errors_and_use_sixty_minute_lookback(answer):
    counts = {
        (1, 0): 60,
        (1, 60): 3,
        (2, 0): 60,
        (2, 61): 3,
        (3, 0): 2,
        (4, 0): 60,
        (4, 1): 25,
    }
    rows = [
        (at(minutes=m), "ERROR", "x", host) for host, m in Counter(counts).elements()
    ]
    assert answer("error_spikes", log_records=records(*rows)) == [
        (1, at(), 60, 0, 0),
        (2, at(), 60, 0, 0),
        (2, at(minutes=61), 3, 0, 0),
        (4, at(), 60, 0, 0),
        (4, at(minutes=1), 25, 1, approx(sqrt(59))),
    ]


def test_task_durations_ignore_finish_before_start(answer):
    events = [(5, "1 started"), (4, "1 finished"), (7, "1 finished"), (6, "1 started")]
    events += [
        (1, "01 finished"),
        (2, "2 started"),
        (2, "2 finished"),
        (3, "3 started"),
    ]
    rows = [
        (at(second), "INFO", f"task {event}")
        for second, event in [*events, (9, "3 finished ")]
    ]
    assert answer("task_durations", log_records=records(*rows)) == [
        (1, "01", 0, None, at(1), None, "no_start"),
        (1, "1", 2, at(5), at(7), 2_000_000, "done"),
        (1, "2", 1, at(2), at(2), 0, "done"),
        (1, "3", 1, at(3), None, None, "open"),
    ]


def test_templates_with_three_or_more_tokens_cluster_transitively_by_one_token_difference(
    answer,
):
    rows = make_info_records("a b c", "a b d", "a x d", "q r d", "a b", "a c")
    assert answer("template_families", log_records=rows) == [
        ("a b", 1, "a b", 1, "a b"),
        ("a b c", 1, "a b c", 3, "a <*> <*>"),
        ("a b d", 1, "a b c", 3, "a <*> <*>"),
        ("a c", 1, "a c", 1, "a c"),
        ("a x d", 1, "a b c", 3, "a <*> <*>"),
        ("q r d", 1, "q r d", 1, "q r d"),
    ]


def test_message_templates_mask_whole_tokens_in_first_line(answer):
    rows = records(
        (at(9), "ERROR", " got  v2x\nmore"),
        (at(1), "error", "got 7", 2),
        (at(1), "INFO", "got 8\r"),
        (at(2), "INFO", "Got ２"),
        (at(3), "INFO", " \nsecond"),
        (at(3), "INFO", None),
    )
    assert answer("message_templates", log_records=rows) == [
        ("Got ２", 1, 0, 1, at(2), at(2), 3),
        ("got <*>", 3, 1, 2, at(1), at(9), 1),
    ]


def test_template_first_seen_at_release_time_is_new(answer):
    rows = records(
        (RELEASE, "ERROR", "lost 1", 1),
        (at(-MICROSECOND, days=4.5), "INFO", "lost 2", 2),
        (RELEASE, "INFO", "lost 3", 2),
        (RELEASE, "INFO", "hello", 9),
    )
    assert answer("new_templates_by_service", log_records=rows, log_hosts=HOSTS) == [
        ("(unknown)", "hello", RELEASE, 1, 0, 1),
        ("web", "lost <*>", RELEASE, 1, 1, 1),
    ]


def test_template_share_change_must_be_significant_and_at_least_25_percent(answer):
    counts = {"up": (1000, 1250), "little": (8999, 8746), "unsure": (1, 4)}
    rows = [
        (timestamp, "INFO", message)
        for message, period_counts in counts.items()
        for timestamp, count in zip((at(), RELEASE), period_counts)
        for _ in range(count)
    ]
    z_score = 0.025 / sqrt(0.1125 * 0.8875 * 2 / 10_000)
    assert answer("template_share_changes", log_records=records(*rows)) == [
        ("up", 1000, 1250, 0.1, 0.125, approx(z_score))
    ]


def test_logger_tree_rollup_counts_every_non_empty_prefix(answer):
    entries = [
        ("ERROR", "é", "a.b"),
        ("DEBUG", None, "a"),
        ("INFO", "x", ".a"),
        ("INFO", "x", ""),
    ]
    rows = [
        (at(), level, message, 1, "main", logger) for level, message, logger in entries
    ]
    assert answer("logger_tree_rollup", log_records=records(*rows)) == [
        (".a", 2, 1, 1, 0, 0, 1),
        ("a", 1, 2, 1, 1, 1, 2),
        ("a.b", 2, 1, 1, 1, 0, 2),
    ]


def test_level_sequence_scores_use_smoothed_transitions_before_cutoff(answer):
    training_rows = [
        (at(-3 + n, days=6.5), level)
        for n, level in enumerate(["INFO", "INFO", "WARN"])
    ]
    scoring_rows = [(CUTOFF, level) for level in ["INFO", "TRACE", "WARN", "ERROR"]]
    assert answer(
        "score_level_sequences", log_records=records(*training_rows, *scoring_rows)
    ) == [(1, "main", CUTOFF.date(), 2, approx((log(3) + log(4)) / 2), approx(log(4)))]


def test_warning_precursors_match_errors_zero_to_sixty_seconds_later(answer):
    warnings = [
        (at(-lead), "WARN", f"slow {lead}") for lead in (0, 60, 60 + MICROSECOND, -1)
    ]
    rows = records(*warnings, (at(), "ERROR"), (at(), "WARN", "elsewhere", 2))
    assert answer("warning_precursors", log_records=rows) == [
        ("elsewhere", 1, 0, 0, None),
        ("slow <*>", 4, 2, 0.5, 30),
    ]


def test_unticketed_error_storms_require_ten_errors_with_max_two_minute_gap(answer):
    regular_offsets = [120 * n for n in range(10)]
    offsets_by_host = {
        1: regular_offsets,
        2: regular_offsets[:9],
        3: [*regular_offsets[:9], 1080 + MICROSECOND],
        4: regular_offsets,
    }
    rows = [
        (at(second), "ERROR", "x", host)
        for host in offsets_by_host
        for second in offsets_by_host[host]
    ]
    tickets = [(1, 1, at(-60), at(), None), (2, 4, at(1139), None, None)]
    assert answer(
        "unticketed_error_storms", log_records=records(*rows), outages=tickets
    ) == [(1, at(), at(1080), 10)]


def test_logged_duration_percentiles_use_first_value_without_interpolation(answer):
    rows = make_info_records(
        *(f"took {n} ms of 999 ms" for n in range(1, 21)), "took 5 msec"
    )
    assert answer("logged_duration_percentiles", log_records=rows) == [
        (at().date(), "took <*> ms of <*> ms", 20, 10, 19, 20, 20)
    ]


def test_collapse_merges_only_consecutive_messages_and_distinguishes_null_from_empty(
    answer,
):
    messages = ["a", "a", None, None, "", "a"]
    rows = records(
        *((at(days=n), "INFO", message) for n, message in enumerate(messages))
    )
    assert answer("collapse_repeated_messages", log_records=rows) == [
        (0, 1, "INFO", "a", at(), at(days=1), 2),
        (2, 1, "INFO", None, at(days=2), at(days=3), 2),
        (4, 1, "INFO", "", at(days=4), at(days=4), 1),
        (5, 1, "INFO", "a", at(days=5), at(days=5), 1),
    ]


def test_gap_of_exactly_five_minutes_continues_session(answer):
    rows = records(
        (at(), "ERROR"), (at(300), "INFO"), (at(300), None), (at(600 + MICROSECOND),)
    )
    assert answer("thread_sessions", log_records=rows) == [
        (1, "main", at(), at(300), 3, 1, None),
        (1, "main", at(600 + MICROSECOND), at(600 + MICROSECOND), 1, 0, "INFO"),
    ]


def test_last_warning_ten_minute_lookback_includes_both_bounds(answer):
    errors = [(at(second), "ERROR") for second in (0, 600, 600 + MICROSECOND)]
    rows = records(*errors, (at(), "WARN", "first"), (at(), "WARN", "second"))
    assert answer("last_warning_before_error", log_records=rows) == [
        (0, 1, at(), 4, "second", 0),
        (1, 1, at(600), 4, "second", 600_000_000),
        (2, 1, at(600 + MICROSECOND), None, None, None),
    ]


def test_outage_interval_includes_start_and_excludes_end(answer):
    rows = records((at(0), "WARN"), (at(1), None), (at(5), "ERROR"))
    tickets = [
        (1, 1, at(0), at(5), None),
        (2, 1, at(1), None, None),
        (3, 1, at(5), at(0), None),
    ]
    assert answer("outage_impact", log_records=rows, outages=tickets) == [
        (1, 1, 2, 0, 1, None),
        (2, 1, 2, 1, 0, at(5)),
        (3, 1, 0, 0, 0, None),
    ]


def test_record_is_late_only_when_shipping_delay_exceeds_ten_minutes(answer):
    rows = [
        make_log_record(n, at(), delay_s=delay)
        for n, delay in enumerate([-1, 0, 600, 601])
    ]
    max_delay_us = 601_000_000
    assert answer("shipping_delay_percentiles", log_records=rows * 2) == [
        (1, 4, 0, max_delay_us, max_delay_us, max_delay_us, 1, 1)
    ]


def test_correlated_host_failures_require_three_shared_error_minutes(answer):
    offsets_by_host = {1: [0, 60, 120, 180], 2: [59, 119, 179, 179], 3: [0, 60, 240]}
    rows = [
        (at(second), "ERROR", "x", host)
        for host in offsets_by_host
        for second in offsets_by_host[host]
    ]
    assert answer("hosts_failing_together", log_records=records(*rows)) == [
        (1, 2, 3, 4, 3, 0.75)
    ]


def test_recurring_sequences_require_three_occurrences_and_allow_overlap(answer):
    retry_rows = [(at(300 * n), "INFO", f"try {n}") for n in range(4)]
    gap_exceeded_rows = [
        (at((300 + MICROSECOND) * n), "INFO", "poll", 2) for n in range(9)
    ]
    other_host_rows = [
        (at(), "INFO", message, 3)
        for message in ("try 1", None, "try 2", "try 3", "done")
    ]
    assert answer(
        "recurring_message_sequences",
        log_records=records(*retry_rows, *gap_exceeded_rows, *other_host_rows),
    ) == [
        ("try <*>\ntry <*>", 2, 5, 2),
        ("try <*>\ntry <*>\ntry <*>", 3, 3, 2),
    ]


def test_similar_past_outage_must_end_by_current_start_and_share_template(answer):
    rows = records(
        (at(0), "ERROR", "disk 1", 1),
        (at(1), "WARN", "slow", 1),
        (at(10), "ERROR", "net", 1),
        (at(10), "ERROR", "disk 2", 2),
        (at(days=3), "ERROR", "net", 2),
        (at(11), "INFO", "slow", 2),
    )
    tickets = [
        (1, 1, at(0), at(10), "Disk"),
        (2, 2, at(10), None, ""),
        (3, 1, at(0), at(11), ""),
    ]
    assert answer("similar_past_outages", log_records=rows, outages=tickets) == [
        (2, 1, 1, 1 / 3, "Disk")
    ]
