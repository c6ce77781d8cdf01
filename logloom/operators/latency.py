"""Latency metrics for log shipping and logged operation durations. Records are deduplicated."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

from logloom.functions.walltime import micros_between
from logloom.operators.messages import templated_records
from logloom.operators.percentiles import exact_percentiles
from logloom.operators.records import deduplicate_records

MAX_DELAY = dt.timedelta(minutes=10)
DEFAULT_PERCENTILES = (50, 95, 99)

_DURATION_MS_PATTERN = r"(?:\A| )([0-9]{1,12}) ms(?:\z|\s)"


def is_late(max_delay: dt.timedelta = MAX_DELAY) -> Column:
    """Return whether a record was shipped more than ``max_delay`` after its event time."""
    return col("shipped_at") > col("ts") + lit(max_delay)


def shipping_delay_percentiles(
    records: DataFrame,
    percents: Sequence[int] = DEFAULT_PERCENTILES,
    max_delay: dt.timedelta = MAX_DELAY,
) -> DataFrame:
    """Compute exact shipping delay percentiles and late and early record counts per host.

    Returns (host_id, n, p50_us, p95_us, p99_us, max_us, n_late, n_early).
    """
    delay = micros_between(col("ts"), col("shipped_at")).alias("value")
    return exact_percentiles(
        deduplicate_records(records, "host_id", delay),
        ["host_id"],
        percents,
        unit="us",
        n_late=col("value") > max_delay // dt.timedelta(microseconds=1),
        n_early=col("value") < 0,
    )


def logged_duration_percentiles(
    records: DataFrame, percents: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute exact daily percentiles per template of the first ``<number> ms`` in each message.

    Returns (log_date, template, n, p50_ms, p95_ms, p99_ms, max_ms).
    """
    message = col("message")
    durations = templated_records(
        records.filter(message.contains(" ms") & message.rlike(_DURATION_MS_PATTERN)),
        col("ts").cast("date").alias("log_date"),
        regexp_extract(message, _DURATION_MS_PATTERN, 1)
        .try_cast("bigint")
        .alias("value"),
    )
    return exact_percentiles(durations, ["log_date", "template"], percents, unit="ms")
