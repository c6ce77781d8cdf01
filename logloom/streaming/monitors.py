"""Streaming event-time counts and alerts over deduplicated records. Each row is emitted once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from logloom.functions.walltime import minute_start
from logloom.operators.inventory import with_inventory
from logloom.operators.latency import is_late
from logloom.operators.records import has_level
from logloom.settings import ERROR, LEVELS
from logloom.streaming.event_time import WindowedJob


@dataclass(kw_only=True)
class LiveMinuteCounts(WindowedJob):
    """Counts records per minute, service and level: (minute_start, service, level, n)."""

    hosts: DataFrame

    _count_schema = "minute BIGINT, service STRING, level STRING, n BIGINT"
    _window_schema = (
        "minute_start TIMESTAMP_NTZ, service STRING, level STRING, n BIGINT"
    )

    def _concerning(self, records: DataFrame) -> DataFrame:
        return records.filter(col("level").isin(*LEVELS) | is_late(self.max_delay))

    def _added(self, counts: DataFrame, records: DataFrame) -> DataFrame:
        per_host = records.groupBy("minute", "host_id", "level").agg(
            count("*").alias("n")
        )
        merged = (
            with_inventory(per_host, self.hosts, "service")
            .drop("host_id")
            .unionByName(counts)
        )
        return merged.groupBy("minute", "service", "level").agg(F.sum("n").alias("n"))

    def _windows_starting(
        self, counts: DataFrame, min_start: int, max_start: int
    ) -> DataFrame:
        window_start = minute_start(col("minute")).alias("minute_start")
        closed = counts.filter(col("minute").between(min_start, max_start))
        return closed.select(window_start, "service", "level", "n")


@dataclass(kw_only=True)
class LiveErrorAlerts(WindowedJob):
    """Emits an alert for each sliding window in which a host logs at least ``min_errors`` errors.

    Output columns are (host_id, window_start, n_errors, n).
    """

    min_errors: int = 10
    width_minutes: int = 5
    step_minutes: int = 1

    _count_schema = "minute BIGINT, host_id BIGINT, n_errors BIGINT, n BIGINT"
    _window_schema = (
        "host_id BIGINT, window_start TIMESTAMP_NTZ, n_errors BIGINT, n BIGINT"
    )

    def __post_init__(self) -> None:
        if not 1 <= self.step_minutes <= self.width_minutes:
            raise ValueError("step_minutes must be from 1 to width_minutes")
        super().__post_init__()

    def _window_minutes(self) -> int:
        return self.width_minutes

    def _concerning(self, records: DataFrame) -> DataFrame:
        return records

    def _added(self, counts: DataFrame, records: DataFrame) -> DataFrame:
        increments = records.select(
            "minute", "host_id", has_level(ERROR).cast("bigint"), lit(1)
        )
        return _sum_by_minute_and_host(counts.union(increments))

    def _windows_starting(
        self, counts: DataFrame, min_start: int, max_start: int
    ) -> DataFrame:
        minute = col("minute")
        starts = explode(sequence(minute - (self.width_minutes - 1), minute))
        is_valid_start = minute.between(min_start, max_start) & (
            minute % self.step_minutes == 0
        )
        windows = _sum_by_minute_and_host(
            counts.withColumn("minute", starts).filter(is_valid_start)
        )
        alerts = windows.filter(col("n_errors") >= self.min_errors)
        return alerts.select(
            "host_id", minute_start(minute).alias("window_start"), "n_errors", "n"
        )


def _sum_by_minute_and_host(counts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("n_errors", "n"))
    return counts.groupBy("minute", "host_id").agg(*totals)
