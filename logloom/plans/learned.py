"""Queries that train and apply a model."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from logloom.learning import (
    anomalies,
    day_types,
    forecast,
    outages,
    precedents,
    sequences,
    severity,
    templates,
    workflows,
)
from logloom.sources.tables import read_table

# Models are trained on data before this date and applied to data from this date onward.
TRAINING_CUTOFF = dt.date(2025, 3, 12)


def predict_missing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on message text and predict levels for post-cutoff or unlabelled records."""
    return severity.predict_missing_levels(
        read_table(spark, data_dir, "log_records"), TRAINING_CUTOFF
    )


def cluster_host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host-days into four clusters by log level distribution."""
    return day_types.cluster_host_days(read_table(spark, data_dir, "log_records"))


def forecast_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly counts per service and level three days ahead."""
    records = read_table(spark, data_dir, "log_records")
    hosts = read_table(spark, data_dir, "log_hosts")
    return forecast.forecast_hourly_counts(records, hosts, TRAINING_CUTOFF)


def detect_outage_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past tickets and score outage likelihood per host and minute after the cutoff."""
    records = read_table(spark, data_dir, "log_records")
    return outages.detect_outage_minutes(
        records, read_table(spark, data_dir, "outages"), TRAINING_CUTOFF
    )


def score_level_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn level transition probabilities and score post-cutoff thread-days by surprisal."""
    return sequences.score_level_sequences(
        read_table(spark, data_dir, "log_records"), TRAINING_CUTOFF
    )


def learn_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each line's message template and return its variables as a space-separated string."""
    line_templates = templates.learn_message_templates(
        read_table(spark, data_dir, "log_lines")
    )
    return line_templates.withColumn("variables", array_join("variables", " "))


def flag_unusual_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a service's message distribution is anomalous for that time of day."""
    lines = read_table(spark, data_dir, "log_lines")
    return anomalies.flag_unusual_intervals(
        lines, read_table(spark, data_dir, "log_hosts")
    )


def recurring_message_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of message templates within threads."""
    return workflows.find_frequent_sequences(read_table(spark, data_dir, "log_records"))


def similar_past_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each outage, find the three most similar earlier outages and their causes."""
    records, tickets = (
        read_table(spark, data_dir, name) for name in ("log_records", "outages")
    )
    return precedents.similar_past_outages(records, tickets)
