"""Forecasts of hourly log volume for every service and level, all fitted at once."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    hour,
    least,
    lit,
    sequence,
    sqrt,
    timestamp_add,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from logloom.functions.walltime import HOUR, floor_time, timestamp_ntz_literal
from logloom.operators.inventory import with_inventory
from logloom.operators.records import deduplicate_records
from logloom.settings import LEVELS
from logloom.storage.workspace import materialize

_SERIES_KEY = ("service", "level")
_SATURDAY = 5


def hourly_counts(records: DataFrame, hosts: DataFrame) -> DataFrame:
    """Count distinct records with a standard level per hour: (service, level, hour_start, n)."""
    valid_records = records.filter(col("level").isin(*LEVELS))
    per_host = (
        deduplicate_records(valid_records, "host_id", "level", "ts")
        .groupBy("host_id", "level", floor_time(col("ts"), HOUR).alias("hour_start"))
        .count()
    )
    per_service = with_inventory(per_host, hosts, "service").groupBy(
        *_SERIES_KEY, "hour_start"
    )
    return per_service.agg(F.sum("count").alias("n"))


def forecast_hourly_counts(
    records: DataFrame,
    hosts: DataFrame,
    cutoff: dt.date,
    training_days: int = 11,
    horizon_days: int = 3,
    max_adjustment: float = 0.25,
) -> DataFrame:
    """Forecast hourly counts starting at ``cutoff``, using the preceding ``training_days``.

    Rows are (service, level, hour_start, actual, forecast), for each series with a training record.
    A forecast is the series' daily seasonal profile, with its stable component scaled for weekdays
    or weekends. A short history has few weekends, so the scaling is capped at ``max_adjustment``.
    """
    if training_days < 2:
        raise ValueError(f"training_days must be at least 2, got {training_days}")
    start = dt.datetime.combine(cutoff, dt.time.min)
    training_dates = [
        start - dt.timedelta(days=offset) for offset in range(training_days, 0, -1)
    ]
    end = start + dt.timedelta(days=horizon_days)
    ts = col("ts")
    records_in_range = records.filter(
        (ts >= timestamp_ntz_literal(training_dates[0]))
        & (ts < timestamp_ntz_literal(end))
    )
    counts = materialize(hourly_counts(records_in_range, hosts))

    hours_ahead = col("day") * 24 + col("hour")
    future = (
        _fit_daily_seasonality(
            counts.filter(col("hour_start") < timestamp_ntz_literal(start)),
            training_days,
        )
        .withColumn("day", explode(lit(list(range(horizon_days)))))
        .withColumn(
            "hour_start",
            timestamp_add("HOUR", hours_ahead, timestamp_ntz_literal(start)),
        )
    )
    adjustment = greatest(
        least(_day_type_factor(training_dates) - 1, lit(max_adjustment)),
        lit(-max_adjustment),
    )
    return future.join(counts, [*_SERIES_KEY, "hour_start"], "left").select(
        *_SERIES_KEY,
        "hour_start",
        zeroifnull("n").alias("actual"),
        (col("usual") + adjustment * col("steady")).alias("forecast"),
    )


def _day_type_factor(training_dates: list[dt.datetime]) -> Column:
    """Return weekday or weekend volume, per ``hour_start``, relative to the training average."""
    day_share = lit(
        sum(day.weekday() >= _SATURDAY for day in training_dates) / len(training_dates)
    )
    record_share = col("weekend_share")
    weekend_factor = try_divide(record_share, day_share)
    weekday_factor = try_divide(1 - record_share, 1 - day_share)
    return coalesce(
        when(_is_weekend(), weekend_factor).otherwise(weekday_factor), lit(1.0)
    )


def _is_weekend() -> Column:
    return weekday("hour_start") >= _SATURDAY


def _fit_daily_seasonality(counts: DataFrame, n_days: int) -> DataFrame:
    """Estimate each series' ``usual`` count for all 24 hours, and its level's ``weekend_share``.

    The hourly means of a low-volume series are mostly noise. They are shrunk towards the
    fleet-wide profile by the fraction of their deviation from it that noise explains (James-Stein).
    ``steady`` is the ``usual`` count minus its standard error, which cancels out a one-off spike.
    """
    n, hour_start = col("n"), col("hour_start")
    hour_grid = counts.select(*_SERIES_KEY).distinct().withColumn("n", lit(0))
    hour_grid = hour_grid.withColumn("hour", explode(sequence(lit(0), lit(23))))
    mean = F.sum(n) / n_days
    hourly_stats = (
        counts.withColumn("hour", hour(hour_start))
        .unionByName(hour_grid, allowMissingColumns=True)
        .groupBy(*_SERIES_KEY, "hour")
        .agg(
            mean.alias("own"),
            ((F.sum(F.pow(n, 2)) / n_days - mean * mean) / (n_days - 1)).alias("noise"),
            (F.sum(when(_is_weekend(), n)) / n_days).alias("on_weekends"),
        )
    )
    series_window = Window.partitionBy(*_SERIES_KEY)
    level_window = Window.partitionBy("level")
    series_mean = col("own")
    pooled_mean = col("pooled")
    fleet_profile = F.sum(series_mean).over(
        Window.partitionBy("level", "hour")
    ) / F.sum(series_mean).over(level_window)
    weekend_share = zeroifnull(F.sum("on_weekends").over(level_window)) / F.sum(
        series_mean
    ).over(level_window)
    pooled_stats = hourly_stats.withColumns(
        {
            "weekend_share": weekend_share,
            "pooled": fleet_profile * F.sum(series_mean).over(series_window),
        }
    )
    noise_ratio = try_divide(
        F.sum("noise").over(series_window),
        F.sum((series_mean - pooled_mean) ** 2).over(series_window),
    )
    shrinkage = least(F.abs(noise_ratio), lit(1.0))
    stable_count = greatest(col("usual") - sqrt(F.abs("noise")), lit(0.0))
    return pooled_stats.withColumn(
        "usual", shrinkage * pooled_mean + (1 - shrinkage) * series_mean
    ).withColumn("steady", stable_count)
