"""Tests that skew-handling operators match plain windows and spread hot keys across partitions."""

import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
)

from logloom.learning import precedents
from logloom.operators import audits, cofailure, components, file_order, ordering
from logloom.operators.components import connected_components
from logloom.operators.groups import join_group_table, salted_join, with_group_totals
from logloom.plans.catalog import QUERIES, get_reference_sql
from logloom.session import settings_applied, shuffle_partitions, shuffles_sized_for
from logloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    query_duckdb,
    make_log_lines,
    frame,
    make_log_record,
    collect_sorted_tuples,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have the same key and time."""
    is_hot = col("id") % 3 == 0
    return spark.range(9000, numPartitions=4).select(
        "id",
        when(is_hot, 0).otherwise(col("id") % 50).alias("key"),
        when(is_hot, 5).otherwise(col("id") % 11).alias("time"),
        when(col("id") % 97 == 0, F.hash("id")).alias("rare"),
    )


def test_sampled_blocks_split_rows_with_same_key_and_time(skewed):
    blocks_df = ordering.with_sampled_blocks(skewed, ["key"], ["time", "id"])
    assert (
        max(row["count"] for row in blocks_df.groupBy("block").count().collect()) < 600
    )


def test_shuffle_partitions_scale_with_row_count_and_are_restored(spark, skewed):
    original_partitions = shuffle_partitions(spark)
    with shuffles_sized_for(spark, 20_000_000):
        assert skewed.groupBy("key").count().rdd.getNumPartitions() == 40
    assert shuffle_partitions(spark) == original_partitions


def test_running_aggregates_match_plain_windows(skewed):
    rare, order_cols = col("rare"), ["time", "id"]
    actual_df = ordering.with_running(
        ordering.with_sampled_blocks(skewed, ["key"], order_cols),
        ["key"],
        order_cols,
        seen=ordering.running_count(rare > 0),
        highest=ordering.running_max(rare),
        lowest=ordering.reverse_running_min(rare),
    )
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id",
        count_if(rare > 0).over(window.orderBy(*order_cols)),
        F.max(rare).over(window.orderBy(*order_cols)),
        F.min(rare).over(window.orderBy(*map(desc, order_cols))),
    )
    assert collect_sorted_tuples(
        actual_df.select("id", "seen", "highest", "lowest")
    ) == collect_sorted_tuples(expected_df)


def test_group_totals_match_plain_windows(skewed):
    actual_df = with_group_totals(
        skewed, ["key"], ["id"], n=(F.sum, lit(1)), top=(F.max, col("rare"))
    )
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id", count("*").over(window), F.max("rare").over(window)
    )
    assert collect_sorted_tuples(
        actual_df.select("id", "n", "top")
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_group_join_spreads_hot_key_across_partitions_without_aqe(spark, skewed, how):
    counts_df = skewed.filter("key != 7").groupBy("key").count()
    with settings_applied(spark, STATIC_PLAN_CONF):
        actual_df = join_group_table(skewed, counts_df, "key", "count", ["id"], how)
        partition_sizes = Counter(
            pid for (pid,) in actual_df.select(spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 2500
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        skewed.join(counts_df, "key", how)
    )


def test_tied_rows_are_spread_across_partitions_and_numbered_without_gaps(
    spark, skewed
):
    with settings_applied(spark, NO_COALESCE_CONF):
        sorted_rows = ordering.SortedRows(
            ordering.sort_with_tiebreaker(skewed, "key", "time")
        )
    partition_sizes = sorted_rows.rows().groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 2000
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("time"))
    numbered_df = sorted_rows.with_position("key").select("key", "time", "position")
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(
        skewed.select("key", "time", row_number)
    )


@pytest.mark.parametrize("block_bytes", [1, 200])
def test_file_operators_are_independent_of_block_size(spark, awkward_dir, block_bytes):
    lines_df, files_df = (
        read_table(spark, awkward_dir, name) for name in ("log_lines", "log_files")
    )
    results = {
        "assemble_multiline_events": file_order.assemble_events(lines_df, block_bytes),
        "exception_root_causes": file_order.exception_root_causes(
            lines_df, block_bytes
        ),
        "error_context_lines": file_order.error_context_lines(
            lines_df, block_bytes=block_bytes
        ),
        "file_clock_audit": audits.file_clock_audit(lines_df, block_bytes=block_bytes),
        "file_delivery_audit": audits.file_delivery_audit(
            lines_df, files_df, block_bytes
        ),
    }
    for name, df in results.items():
        assert_same_rows(
            df.toArrow(), query_duckdb(awkward_dir, get_reference_sql(name))
        )


@pytest.mark.parametrize(
    "name",
    [
        "collapse_repeated_messages",
        "score_level_sequences",
        "last_warning_before_error",
    ],
)
def test_single_thread_with_long_runs_across_blocks_matches_sql(spark, tmp_path, name):
    rng = random.Random(3)
    runs = [
        [rng.choice(["WARN", "ERROR"])] * rng.choice([1, 1, 2, 3, 90])
        for _ in range(120)
    ]
    levels = [level for run in runs for level in run]
    rows = [
        make_log_record(n, at(days=5 + n // 700), level)
        for n, level in enumerate(levels)
    ]
    tables_dir = write_tables(tmp_path, {"log_records": rows})
    assert_same_rows(
        QUERIES[name](spark, tables_dir).toArrow(),
        query_duckdb(tables_dir, get_reference_sql(name)),
    )


SKEWED_TEXTS = [f"text {n}" if n % 3 == 0 else "the same" for n in range(6000)]


def test_level_prediction_spreads_hot_message_across_partitions_without_aqe(
    spark, tmp_path
):
    rows = [
        make_log_record(n, at(days=n % 10), "INFO", text)
        for n, text in enumerate(SKEWED_TEXTS)
    ]
    tables_dir = write_tables(tmp_path, {"log_records": rows})
    with settings_applied(spark, STATIC_PLAN_CONF):
        result_df = QUERIES["predict_missing_levels"](spark, tables_dir)
        partition_sizes = Counter(
            pid for (pid,) in result_df.select(spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_template_learning_spreads_hot_message_across_partitions(spark, tmp_path):
    rows = make_log_lines(
        1, [f"12:00:00.000 [t] INFO  - {text}" for text in SKEWED_TEXTS]
    )
    tables_dir = write_tables(tmp_path, {"log_lines": rows})
    with settings_applied(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"} | NO_COALESCE_CONF
    ):
        result_df = QUERIES["learn_message_templates"](spark, tables_dir)
        result_rows = result_df.select(
            spark_partition_id().alias("task"), "template"
        ).collect()
    assert len(result_rows) == len(rows)
    assert max(Counter(row.task for row in result_rows).values()) < len(rows) / 2


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (5000, 5000)], "a BIGINT, b BIGINT"
    )
    by_component = connected_components(edges_df).groupBy("component")
    stats_df = by_component.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )
    assert collect_sorted_tuples(stats_df) == [(0, 300, 301), (1000, 1099, 100)]


@contextmanager
def busiest_tasks(spark, module):
    """Record the row count of the largest partition of each salted join the module runs."""
    max_partition_sizes = []

    def salted_join_spy(*args):
        joined_df = salted_join(*args)
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
        max_partition_sizes.append(
            max((size for _, size in partition_sizes), default=0)
        )
        return joined_df

    with settings_applied(spark, STATIC_PLAN_CONF), mock.patch.object(
        module, "salted_join", salted_join_spy
    ):
        yield max_partition_sizes


def test_connected_components_spreads_hub_edges_across_partitions_without_aqe(spark):
    star_df = spark.range(1, 8001).select(lit(0).alias("a"), col("id").alias("b"))
    with busiest_tasks(spark, components) as max_partition_sizes:
        component_sizes_df = connected_components(star_df).groupBy("component").count()
    assert collect_sorted_tuples(component_sizes_df.select("count")) == [(8001,)]
    assert max(max_partition_sizes) < 2000


def test_outage_join_spreads_error_burst_across_partitions_without_aqe(spark):
    errors = [
        make_log_record(n, at(seconds=n / 10), "ERROR", "disk full")
        for n in range(8000)
    ]
    outages = [(n, 1, at(minutes=5 * n), at(minutes=5 * n + 1), "disk") for n in (0, 1)]
    tables = frame(spark, "log_records", errors), frame(spark, "outages", outages)
    with busiest_tasks(spark, precedents) as max_partition_sizes:
        matches_df = precedents.similar_past_outages(*tables)
    assert collect_sorted_tuples(matches_df) == [(1, 0, 1, 1.0, "disk")]
    assert max(max_partition_sizes) < 4000


@pytest.mark.parametrize("ends", [("host_a", "host_b"), ("host_b", "host_a")])
def test_shared_minutes_join_spreads_hot_host_across_partitions_without_aqe(
    spark, ends
):
    pairs_df = spark.range(1, 8001).select(lit(0).cast("long"), "id").toDF(*ends)
    minutes_df = spark.range(8001).select("id", lit(7)).toDF("host_id", "minute")
    with busiest_tasks(spark, cofailure) as max_partition_sizes:
        assert cofailure.find_shared_minutes(pairs_df, minutes_df).count() == 8000
    assert max(max_partition_sizes) < 2000


def create_error_records_df(spark, minutes_by_host):
    host_minutes = [
        (host, minute)
        for host, minutes in minutes_by_host.items()
        for minute in minutes
    ]
    rows = [
        make_log_record(n, at(minutes=m), "ERROR", host_id=host)
        for n, (host, m) in enumerate(host_minutes)
    ]
    return frame(spark, "log_records", rows)


@pytest.mark.parametrize("min_shared", [1, 3, 4])
def test_shared_minutes_match_brute_force_with_skewed_minutes(spark, min_shared):
    rng = random.Random(5)
    minutes_by_host = {
        host: {*rng.sample([0, 1, 2, 50], 3), *rng.sample(range(40), rng.randint(0, 6))}
        for host in range(400)
    }
    pairs_df = cofailure.hosts_failing_together(
        create_error_records_df(spark, minutes_by_host), min_shared
    )
    assert collect_sorted_tuples(pairs_df.select("host_a", "host_b", "n_shared")) == [
        (a, b, n_shared)
        for a, b in combinations(minutes_by_host, 2)
        if (n_shared := len(minutes_by_host[a] & minutes_by_host[b])) >= min_shared
    ]


def test_fleet_wide_failure_is_not_expanded_into_pairs(spark):
    """Enumerating every pair of these hosts would produce billions of rows."""
    hosts = range(40_000)
    two_shared_minutes_df = create_error_records_df(
        spark, {host: [0, 7, 10 + host] for host in hosts}
    )
    assert cofailure.hosts_failing_together(two_shared_minutes_df).isEmpty()
    groups_df = cofailure.host_failure_groups(
        create_error_records_df(spark, dict.fromkeys(hosts, range(3)))
    )
    assert collect_sorted_tuples(groups_df.drop("host_id").distinct()) == [
        (0, len(hosts))
    ]


def test_hosts_with_similar_minutes_are_grouped_without_enumerating_pairs(spark):
    """Every host has a distinct set of error minutes, and all 450 million pairs are edges."""
    hosts = range(30_000)
    records_df = create_error_records_df(
        spark, {host: [*range(5), 10 + host] for host in hosts}
    )
    groups_df = cofailure.host_failure_groups(records_df)
    assert collect_sorted_tuples(groups_df.drop("host_id").distinct()) == [
        (0, len(hosts))
    ]


def test_long_fleet_wide_failure_generates_one_candidate_per_edge(spark):
    """30,000 hosts share 20 minutes. All but host 0 have 100 more, so only its pairs qualify."""
    host = floor(col("id") / 120)
    offset = col("id") % 120
    minute = when(offset < 20, offset).otherwise(col("id"))
    minutes_df = spark.range(30_000 * 120).filter((offset < 20) | (host > 0))
    thresholds = cofailure.MIN_SHARED_MINUTES, cofailure.MIN_OVERLAP
    ranked_df = cofailure.rank_minutes(
        minutes_df.select(host, minute).toDF("host_id", "minute"), *thresholds
    )
    candidates_df = cofailure.generate_candidate_pairs(ranked_df, *thresholds)
    assert collect_sorted_tuples(candidates_df.groupBy("host_a").count()) == [
        (0, 29_999)
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_failure_groups_match_brute_force_with_overlapping_failures(spark, seed):
    rng = random.Random(seed)
    failure_windows = [range(8), range(6, 14)]
    minutes_by_host = {
        host: {
            *rng.sample(failure_windows[host % 2], rng.choice([2, 3, 4, 8, 8])),
            *rng.sample(range(20, 3000), rng.choice([0, 1, 2, 25, 60])),
        }
        for host in range(1200)
    }
    groups = {host: {host} for host in minutes_by_host}
    for a, b in combinations(minutes_by_host, 2):
        n_shared = len(minutes_by_host[a] & minutes_by_host[b])
        if (
            b not in groups[a]
            and n_shared >= 3
            and 10 * n_shared >= len(minutes_by_host[a] | minutes_by_host[b])
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    expected = [(host, min(group), len(group)) for host, group in groups.items()]
    assert (
        collect_sorted_tuples(
            cofailure.host_failure_groups(
                create_error_records_df(spark, minutes_by_host)
            )
        )
        == expected
    )


@pytest.mark.parametrize(("n_shared", "group_size"), [(5, 3), (4, 1)])
def test_edge_is_found_when_prefix_filter_keeps_one_shared_minute(
    spark, n_shared, group_size
):
    """Host 1 has only the shared minutes. Five give a Jaccard similarity of exactly 0.1."""
    shared_minutes = list(range(n_shared))
    other_hosts = {
        host: shared_minutes + list(range(100 * host + n_shared, 100 * host + 50))
        for host in (2, 3)
    }
    groups_df = cofailure.host_failure_groups(
        create_error_records_df(spark, {1: shared_minutes} | other_hosts)
    )
    assert collect_sorted_tuples(groups_df.select("group_size")) == [(group_size,)] * 3
