"""Tests for physical plan properties that affect performance at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col

from logloom.operators import file_order, reports
from logloom.plans import learned, lines, records
from logloom.plans.catalog import QUERIES
from logloom.session import settings_applied
from logloom.sources.tables import read_table
from tests.support import get_physical_plan

ANALYSES = [name for name in QUERIES if hasattr(lines, name) or hasattr(records, name)]
# These queries broadcast a top-k list or a fixed table regardless of autoBroadcastJoinThreshold.
BOUNDED_BROADCASTS = {"worst_interval_lines", "longest_token_lines"}


def parse_plan_nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "report",
    [
        reports.level_counts_by_interval,
        reports.level_counts,
        reports.max_last_token_length,
        reports.max_pattern_match_length,
        reports.tally_hits,
    ],
)
def test_report_uses_one_pruned_scan_and_one_preaggregated_shuffle(
    spark, fleet_dir, report
):
    plan = get_physical_plan(report(read_table(spark, fleet_dir, "log_lines")))
    nodes = parse_plan_nodes(plan)
    assert nodes.count("Scan") == nodes.count("Exchange") == 1
    assert nodes[nodes.index("Exchange") - 1] == "HashAggregate"
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize("name", ["error_bursts", "error_spikes"])
def test_level_filters_are_pushed_down(spark, fleet_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, fleet_dir))
    assert "EqualTo(level,ERROR)" in plan
    assert "message" not in plan


@pytest.mark.parametrize("name", ["file_clock_audit", "saved_counts_audit"])
def test_audit_scans_table_once(spark, fleet_dir, name):
    assert (
        parse_plan_nodes(get_physical_plan(QUERIES[name](spark, fleet_dir))).count(
            "Scan"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("module", "name"),
    [
        (records, "last_warning_before_error"),
        (records, "warning_precursors"),
        (records, "outage_templates"),
        (records, "outage_impact"),
        (records, "collapse_repeated_messages"),
        (learned, "score_level_sequences"),
    ],
)
def test_query_scans_records_once_including_eager_actions(
    spark, fleet_dir, module, name
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_table_spy(session, tables_dir, table_name):
        df = read_table(session, tables_dir, table_name)
        return (
            df.mapInArrow(count_rows, df.schema) if table_name == "log_records" else df
        )

    with mock.patch.object(module, "read_table", read_table_spy):
        QUERIES[name](spark, fleet_dir).collect()
    assert rows_read.value == read_table(spark, fleet_dir, "log_records").count()


def test_merge_shuffles_text_of_timestamped_lines_twice(spark, fleet_dir):
    """Text is shuffled to deduplicate and sort. The window keeps only untimestamped lines' text."""
    merged_df = file_order.merge_in_time_order(
        read_table(spark, fleet_dir, "log_lines")
    )
    nodes = parse_plan_nodes(get_physical_plan(merged_df))
    timestamped_branch = nodes[: nodes.index("Scan", 1)]
    after_union = nodes[nodes.index("Union") :]
    assert timestamped_branch.count("Exchange") == after_union.count("Exchange") == 1
    with mock.patch.object(
        file_order, "with_running", wraps=file_order.with_running
    ) as with_running_spy:
        file_order.merge_in_time_order(read_table(spark, fleet_dir, "log_lines"))
    assert (
        with_running_spy.call_args.args[0]
        .where(col("ts").isNotNull())
        .dropna()
        .isEmpty()
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_has_no_python_udfs_cross_joins_or_unbounded_broadcasts(
    spark, empty_dir, name
):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nodes = " ".join(
            parse_plan_nodes(get_physical_plan(QUERIES[name](spark, empty_dir)))
        )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", nodes)
    assert ("Broadcast" in nodes) == (name in BOUNDED_BROADCASTS)
