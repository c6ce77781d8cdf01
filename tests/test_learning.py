"""Tests that compare models with simple baselines on held-out days and check for data leakage."""

import datetime as dt
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql.functions import col, lit

from logloom.learning import day_types, forecast, outages, severity
from logloom.plans import learned
from logloom.plans.learned import TRAINING_CUTOFF
from logloom.settings import LEVELS
from logloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    query_duckdb,
    query_duckdb_tuples,
    frame,
    make_log_record,
    collect_sorted_tuples,
)

KNOWN_LEVEL_RECORDS_SQL = (
    f"(SELECT DISTINCT * FROM log_records WHERE level IN {LEVELS})"
)


def get_most_common_level(counts: Counter) -> str:
    return min(counts, key=lambda level: (-counts[level], level))


def test_level_accuracy_is_within_tolerance_of_first_word_baseline(spark, data_dir):
    rows = query_duckdb_tuples(
        data_dir,
        "SELECT DISTINCT record_id, ts::DATE, level, message FROM log_records "
        "WHERE message IS NOT NULL",
    )
    counts_by_word = defaultdict(Counter)
    overall_counts = Counter()
    held_out = {}
    for record_id, day, level, message in rows:
        if level in LEVELS and day < TRAINING_CUTOFF:
            counts_by_word[message.split(" ")[0]][level] += 1
            overall_counts[level] += 1
        else:
            held_out[record_id] = (level if level in LEVELS else None, message)

    predictions = collect_sorted_tuples(learned.predict_missing_levels(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        (key, held_out[key][0]) for key in sorted(held_out)
    ]
    prediction_by_message = {}
    model_correct = []
    baseline_correct = []
    for record_id, label, level, confidence in predictions:
        message = held_out[record_id][1]
        assert level in LEVELS and 0 <= confidence <= 1
        assert prediction_by_message.setdefault(message, (level, confidence)) == (
            level,
            confidence,
        )
        if label:
            model_correct.append(level == label)
            baseline_correct.append(
                get_most_common_level(
                    counts_by_word.get(message.split(" ")[0], overall_counts)
                )
                == label
            )
    assert np.mean(model_correct) >= np.mean(baseline_correct) - 0.05


def test_level_model_distinguishes_messages_with_same_first_word(spark):
    rows = [make_log_record(n, at(), "INFO", f"request {n} served") for n in range(50)]
    rows += [
        make_log_record(n, at(), "ERROR", f"request {n} failed") for n in range(50, 60)
    ]
    rows += [
        make_log_record(n, at(), "WARN", f"{n} retries left") for n in range(60, 70)
    ]
    rows += [make_log_record(100, at(), None, "request 999 failed")]
    rows += [make_log_record(101, at(), "x", "7 retries left")]
    predictions_df = severity.predict_missing_levels(
        frame(spark, "log_records", rows), TRAINING_CUTOFF
    )
    assert [row[:3] for row in collect_sorted_tuples(predictions_df)] == [
        (100, None, "ERROR"),
        (101, None, "WARN"),
    ]


def test_level_model_defaults_to_info_without_training_data(spark):
    held_out_df = frame(
        spark, "log_records", [make_log_record(1, at(days=9), "ERROR", "boom")]
    )
    assert (
        severity.predict_missing_levels(held_out_df, TRAINING_CUTOFF)
        .first()
        .predicted_level
        == "INFO"
    )


def assert_good_clustering(host_days: pd.DataFrame) -> None:
    host_days = host_days.sort_values(["info_share", "host_id", "log_date"])
    points = host_days[list(day_types.SHARE_COLUMNS)].to_numpy()
    clusters = host_days.cluster.to_numpy()
    centroids = {
        cluster: points[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    distances = np.linalg.norm(
        points - np.array([centroids[cluster] for cluster in clusters]), axis=1
    )
    assert np.allclose(distances, host_days.distance, atol=1e-9)
    for centroid in centroids.values():
        assert (distances - np.linalg.norm(points - centroid, axis=1)).max() <= 0.01
    assert set(centroids) <= {0, 1, 2, 3}
    assert len(centroids) >= min(4, len(np.unique(points, axis=0)))
    quartiles = [part for part in np.array_split(points, 4) if len(part)]
    baseline_inertia = sum(
        ((part - part.mean(axis=0)) ** 2).sum() for part in quartiles
    )
    assert (distances**2).sum() <= baseline_inertia + 1e-12


def test_host_day_clustering_converges_to_local_optimum(spark, data_dir):
    shares_sql = ", ".join(
        f"avg((level = '{name}')::INT) AS {name.lower()}_share" for name in LEVELS
    )
    expected = query_duckdb(
        data_dir,
        f"SELECT host_id, ts::DATE AS log_date, count(*) AS n, {shares_sql} FROM {KNOWN_LEVEL_RECORDS_SQL} "
        "GROUP BY ALL HAVING n >= 10",
    )
    host_days = learned.cluster_host_days(spark, data_dir).toArrow()
    assert_same_rows(host_days.drop_columns(["cluster", "distance"]), expected)
    assert_good_clustering(host_days.to_pandas())


def cluster_error_counts(spark, errors_per_host: list[int]) -> pd.DataFrame:
    rows = [
        make_log_record(
            host * 10 + n, at(), "ERROR" if n < n_errors else "INFO", host_id=host
        )
        for host, n_errors in enumerate(errors_per_host)
        for n in range(10)
    ]
    return day_types.cluster_host_days(frame(spark, "log_records", rows)).toPandas()


@pytest.mark.parametrize("errors_per_host", [[0] * 20 + [1, 5, 10], [0] * 6 + [3], [2]])
def test_clustering_with_few_distinct_level_distributions(spark, errors_per_host):
    assert_good_clustering(cluster_error_counts(spark, errors_per_host))


def test_clustering_recovers_from_empty_kmeans_clusters(spark):
    with mock.patch.object(KMeansModel, "clusterCenters", return_value=[np.zeros(4)]):
        assert_good_clustering(cluster_error_counts(spark, [0] * 20 + [1, 5, 10]))


def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        f"""
        WITH r AS (
            SELECT coalesce(service, '(unknown)') AS service, level, date_trunc('hour', ts) AS h,
                ts >= '2025-03-01' AND ts < '2025-03-12' AS is_example
            FROM {KNOWN_LEVEL_RECORDS_SQL} LEFT JOIN log_hosts USING (host_id)
        ), grid AS (
            SELECT *, TIMESTAMP '2025-03-12' + to_hours(unnest(range(72))) AS hour_start
            FROM (SELECT DISTINCT service, level FROM r WHERE is_example)
        )
        SELECT service, level, hour_start, count(*) FILTER (h = hour_start) AS actual,
            count(*) FILTER (is_example AND hour(h) = hour(hour_start)) / 11 AS baseline
        FROM grid JOIN r USING (service, level) GROUP BY ALL
        """,
    )
    result = learned.forecast_hourly_counts(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("forecast"), expected.drop_columns("baseline"))
    forecast_pdf = result.to_pandas()
    baseline_pdf = expected.to_pandas()
    assert (
        np.isfinite(forecast_pdf.forecast).all() and (forecast_pdf.forecast >= 0).all()
    )
    forecast_error = np.linalg.norm(forecast_pdf.forecast - forecast_pdf.actual)
    assert forecast_error <= 1.05 * np.linalg.norm(
        baseline_pdf.baseline - baseline_pdf.actual
    )
    assert forecast_pdf.forecast.sum() == pytest.approx(
        baseline_pdf.baseline.sum(), rel=0.3
    )


def test_forecast_does_not_leak_held_out_days(spark, fleet_dir):
    records_df = read_table(spark, fleet_dir, "log_records")
    hosts_df = read_table(spark, fleet_dir, "log_hosts")
    train_df = records_df.where(col("ts").cast("date") < lit(TRAINING_CUTOFF))
    full_forecast_df = forecast.forecast_hourly_counts(
        records_df, hosts_df, TRAINING_CUTOFF
    )
    train_only_forecast_df = forecast.forecast_hourly_counts(
        train_df, hosts_df, TRAINING_CUTOFF
    )
    assert_same_rows(
        full_forecast_df.drop("actual").toArrow(),
        train_only_forecast_df.drop("actual").toArrow(),
    )


def test_forecast_scales_up_steady_weekday_volume_but_not_one_off_spike(spark):
    timestamps = [at(days=day) for day in range(-4, 7)]
    timestamps += [ts for ts in timestamps if ts.weekday() < 5] + [
        at(minutes=180)
    ] * 110
    rows = [make_log_record(record_id, ts) for record_id, ts in enumerate(timestamps)]
    forecast_df = forecast.forecast_hourly_counts(
        frame(spark, "log_records", rows),
        frame(spark, "log_hosts", []),
        TRAINING_CUTOFF,
    )
    forecast_by_hour = {row.hour_start: row.forecast for row in forecast_df.collect()}
    assert forecast_by_hour[at(days=7)] == pytest.approx(2, abs=0.1)
    assert forecast_by_hour[at(days=7, minutes=180)] == pytest.approx(110 / 11)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_outage_auc_is_within_tolerance_of_error_count_baseline(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """
        SELECT *, EXISTS (
            FROM outages o WHERE o.host_id = m.host_id AND ended_at > started_at
                AND started_at < minute_start + INTERVAL 1 MINUTE AND ended_at > minute_start
        ) AS in_outage
        FROM (
            SELECT host_id, date_trunc('minute', ts) AS minute_start, count(*) AS n,
                count(*) FILTER (level = 'ERROR') AS n_errors
            FROM (SELECT DISTINCT * FROM log_records) WHERE ts >= '2025-03-12' GROUP BY ALL
        ) m
        """,
    )
    result = learned.detect_outage_minutes(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("score"), expected)
    minutes_pdf = result.to_pandas()
    assert minutes_pdf.score.between(0, 1).all()
    baseline_auc = compute_roc_auc(minutes_pdf.n_errors, minutes_pdf.in_outage)
    assert (
        compute_roc_auc(minutes_pdf.score, minutes_pdf.in_outage) >= baseline_auc - 0.05
    )


def test_outage_scores_do_not_leak_future_records_or_outages(spark, fleet_dir):
    records_df = read_table(spark, fleet_dir, "log_records")
    outages_df = read_table(spark, fleet_dir, "outages")
    next_day = lit(TRAINING_CUTOFF + dt.timedelta(days=1))
    full_scores_df = outages.detect_outage_minutes(
        records_df, outages_df, TRAINING_CUTOFF
    )
    truncated_scores_df = outages.detect_outage_minutes(
        records_df.where(col("ts").cast("date") < next_day),
        outages_df.where(col("started_at").cast("date") < lit(TRAINING_CUTOFF)),
        TRAINING_CUTOFF,
    )
    first_day_df = full_scores_df.where(col("minute_start").cast("date") < next_day)
    assert_same_rows(
        first_day_df.drop("in_outage").toArrow(),
        truncated_scores_df.drop("in_outage").toArrow(),
    )
