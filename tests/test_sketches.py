"""Tests comparing sketch estimates and samples with exact counts."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from logloom.operators import sketches
from logloom.plans import lines, records
from logloom.sources.tables import read_table
from tests.support import query_duckdb, query_duckdb_tuples, collect_sorted_tuples


def test_distinct_message_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = query_duckdb_tuples(
        data_dir,
        """
        WITH m AS (
            SELECT DISTINCT ts::DATE AS d, level, message FROM log_records
            WHERE message IS NOT NULL AND level IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
        )
        SELECT k.d, k.level, count(*) FILTER (m.d = k.d), count(DISTINCT message)
        FROM (SELECT DISTINCT d, level FROM m) k
        JOIN m ON k.level = m.level AND m.d BETWEEN k.d - 6 AND k.d
        GROUP BY ALL
        """,
    )
    estimated_rows = collect_sorted_tuples(
        records.approx_distinct_messages(spark, data_dir)
    )
    assert [row[:2] for row in estimated_rows] == [row[:2] for row in exact_rows]
    for estimated_row, exact_row in zip(estimated_rows, exact_rows):
        for estimate, count in zip(estimated_row[2:], exact_row[2:]):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_sketch_size_is_bounded(spark):
    records_df = spark.range(300_000).select(
        lit("2025-03-01").cast("timestamp_ntz").alias("ts"),
        lit("INFO").alias("level"),
        col("id").cast("string").alias("message"),
    )
    daily_sketches_df = sketches.build_daily_message_sketches(records_df)
    assert len(daily_sketches_df.first().sketch) < 17_000
    assert sketches.estimate_distinct_messages(
        daily_sketches_df
    ).first().distinct_week == pytest.approx(300_000, rel=0.03)


def assert_frequent_tokens(estimated_rows, exact_counts):
    total = sum(exact_counts.values())
    assert {row.total for row in estimated_rows} == {total}
    estimates = {row.token: row.n_estimate for row in estimated_rows}
    assert len(estimates) == len(estimated_rows)
    assert {
        token for token, n in exact_counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    for token, estimate in estimates.items():
        assert exact_counts[token] >= 0.001 * total
        assert abs(estimate - exact_counts[token]) <= 0.0005 * total


def test_frequent_token_estimates_are_within_error_bounds(spark, data_dir):
    exact_rows = query_duckdb_tuples(
        data_dir,
        r"""
        SELECT token, count(*)
        FROM (SELECT unnest(string_split_regex(line, '[ \t\n\r\f]')) AS token FROM log_lines)
        WHERE token <> '' GROUP BY ALL
        """,
    )
    assert_frequent_tokens(
        lines.approx_frequent_tokens(spark, data_dir).collect(), dict(exact_rows)
    )


def test_early_frequent_token_is_not_evicted_by_later_rare_tokens(spark):
    num_rows = 200_000
    line_col = when(col("id") < num_rows // 500, "early").otherwise(
        col("id").cast("string")
    )
    tokens_df = sketches.find_frequent_tokens(
        spark.range(num_rows, numPartitions=2).select(line_col.alias("line"))
    )
    assert_frequent_tokens(
        tokens_df.collect(), {"early": 400, **dict.fromkeys(range(400, num_rows), 1)}
    )


def test_blank_lines_have_no_frequent_tokens(spark):
    blank_lines_df = spark.createDataFrame([("",), (" ",)], "line STRING")
    assert sketches.find_frequent_tokens(blank_lines_df).collect() == []


def test_sample_returns_unmodified_records_at_per_level_rates(spark, data_dir):
    population = query_duckdb(
        data_dir,
        """
        SELECT DISTINCT record_id, ts, host_id, level, message,
            CASE level WHEN 'ERROR' THEN 1 WHEN 'WARN' THEN 4 ELSE 20 END AS weight
        FROM log_records
        """,
    ).to_pylist()
    sample = collect_sorted_tuples(records.level_weighted_sample(spark, data_dir))
    assert len(sample) == len(set(sample))
    assert set(sample) <= {tuple(row.values()) for row in population}
    for weight in (1, 4, 20):
        stratum_size = sum(row["weight"] == weight for row in population)
        sampled_count = sum(row[-1] == weight for row in sample)
        assert abs(sampled_count - stratum_size / weight) <= 4 * math.sqrt(
            stratum_size / weight * (1 - 1 / weight)
        )


def test_sampling_is_independent_of_row_order_and_other_records(spark, fleet_dir):
    records_df = read_table(spark, fleet_dir, "log_records")
    is_before_cutoff = col("ts") < lit("2025-03-07").cast("timestamp_ntz")
    subset_sample_df = sketches.level_weighted_sample(
        records_df.filter(is_before_cutoff).repartition(5)
    )
    assert collect_sorted_tuples(subset_sample_df) == collect_sorted_tuples(
        sketches.level_weighted_sample(records_df).filter(is_before_cutoff)
    )
