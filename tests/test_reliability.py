"""Tests for downtime, load and consistency reports, with hand-computed expected results.

All rows, including the malformed lines, are synthetic.
"""

import pytest

from logloom.operators import activity, audits, history, reliability
from tests.support import (
    at,
    make_log_lines,
    frame,
    make_log_record,
    collect_sorted_tuples,
)


@pytest.fixture
def hosts(spark):
    return frame(spark, "log_hosts", [(1, "h1", "web", None)])


def create_outages_df(spark, *intervals):
    rows = [
        (outage_id, 1, at(start), None if end is None else at(end), None)
        for outage_id, (start, end) in enumerate(intervals)
    ]
    return frame(spark, "outages", rows)


def test_downtime_merges_nested_and_adjacent_outages(spark, hosts):
    outages_df = create_outages_df(
        spark, (0, 60), (10, 20), (60, 90), (200, 210), (300, 250), (400, None)
    )
    assert collect_sorted_tuples(reliability.service_downtime(outages_df, hosts)) == [
        ("web", 1, 4, 2, 100.0, 50.0)
    ]


def test_downtime_merges_nested_outages_across_blocks(spark, hosts):
    outages_df = create_outages_df(
        spark, (0, 9000), *((3 * n, 3 * n + 1) for n in range(3000))
    )
    downtime_df = reliability.service_downtime(outages_df, hosts)
    assert collect_sorted_tuples(downtime_df) == [("web", 1, 3001, 1, 9000.0, 9000.0)]


def test_outage_templates_count_each_record_once_in_half_open_intervals(spark):
    rows = [
        make_log_record(second, at(second), message=f"disk {second}")
        for second in (-1, 0, 15, 60)
    ]
    outages_df = create_outages_df(spark, (0, 60), (10, 20))
    templates_df = reliability.outage_templates(
        frame(spark, "log_records", rows * 2), outages_df
    )
    assert collect_sorted_tuples(templates_df) == [("disk <*>", 4, 2, 0.5)]


def test_burn_rate_alert_clears_when_short_window_has_no_errors(spark, hosts):
    error_rows = [make_log_record(n, at(n), "ERROR") for n in range(9)]
    non_error_rows = [
        make_log_record(100 + minute, at(minutes=minute)) for minute in (4, 5)
    ]
    alerts_df = reliability.error_budget_burn(
        frame(spark, "log_records", error_rows * 2 + non_error_rows), hosts
    )
    assert collect_sorted_tuples(alerts_df) == [
        ("web", at(), 9, 100.0, 100.0),
        ("web", at(minutes=4), 9, 90.0, 90.0),
    ]


@pytest.mark.parametrize(
    "bad", [{"budget_pct": 0}, {"short_minutes": 0}, {"long_minutes": 4}]
)
def test_invalid_burn_rate_settings_are_rejected(spark, hosts, bad):
    with pytest.raises(ValueError):
        reliability.error_budget_burn(frame(spark, "log_records", []), hosts, **bad)


def test_task_ending_as_another_starts_is_not_concurrent(spark):
    """One task starts every second, and each completed task runs for 40 seconds."""
    start_rows = [
        make_log_record(n, at(n), message=f"task {n} started") for n in range(1000)
    ]
    finish_rows = [
        make_log_record(-1 - n, at(n + 40), message=f"task {n} finished")
        for n in range(999)
    ]
    concurrency_df = activity.task_concurrency(
        frame(spark, "log_records", start_rows + finish_rows)
    )
    assert collect_sorted_tuples(concurrency_df) == [(1, 999, 40, at(39))]


def test_timestamp_audit_flags_midnight_rollover_but_tolerates_minor_reordering(spark):
    texts = [
        "23:59:58.000 a",
        "23:59:57.000 b",
        "\tat a.B.c",
        "23:59:59.500 c",
        "00:00:00.500 d",
    ]
    audit_df = audits.file_clock_audit(
        frame(spark, "log_lines", make_log_lines(1, texts) * 2)
    )
    assert collect_sorted_tuples(audit_df) == [(1, 4, 1, 86_399_000, 2500)]


def test_saved_counts_audit_detects_mismatches_despite_equal_totals(spark):
    files = {
        "all": [
            "1 ERROR,2",
            "1 ERROR,2",
            "1 INFO,9",
            "2 ERROR,3",
            "4 INFO,-7",
            "5 ERR",
        ],
        "error": ["1 ERROR,2", "3 ERROR,3"],
    }
    rows = [(8, kind, line, None) for kind, lines in files.items() for line in lines]
    audit_df = history.saved_counts_audit(frame(spark, "saved_counts", rows))
    assert collect_sorted_tuples(audit_df) == [(8, 8, 1, 1, 1, 5, 5, 2)]
