"""Shared helpers for operators over structured records."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

THREAD_KEY = ("host_id", "thread")
TIME_ORDER = ("ts", "record_id")


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select record_id and ``columns``, dropping duplicate deliveries of each record.

    Tasks deduplicate locally before the shuffle, and only the selected columns are shuffled.
    """
    return records.select("record_id", *columns).distinct()


def has_level(level: str) -> Column:
    """Return whether a record's level is exactly ``level``. The result is never null."""
    return col("level").eqNullSafe(level)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: dt.timedelta, **totals: Column
) -> DataFrame:
    """Merge (start, end) spans that are at most ``max_gap`` apart into (keys, start, end, totals).

    Each key is processed by one task. Callers therefore pre-aggregate to one span per time bucket,
    so that the row count per key depends on the time range rather than on log volume.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    aggregates = {"start": F.min("start"), "end": F.max("end"), **totals}
    return (
        spans.withColumn("opens", col("start") > prev_max_end + lit(max_gap))
        .withColumn("stretch_no", count_if("opens").over(window))
        .groupBy(*keys, "stretch_no")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .drop("stretch_no")
    )
