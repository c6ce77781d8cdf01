"""Detect host incidents and analyze their precursors and impact. Records are deduplicated."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from logloom.functions.patterns import has_template, message_template
from logloom.functions.walltime import (
    MINUTE,
    epoch_minute,
    floor_time,
    micros_between,
    minute_start,
    timestamp_ntz_literal,
)
from logloom.operators.ordering import (
    running_count,
    deduplicate_with_blocks,
    running_max,
    reverse_running_min,
    with_running,
)
from logloom.operators.records import deduplicate_records, has_level, merge_spans
from logloom.settings import ERROR, INTERVAL_S, WARN, check_interval

WARNING_LOOKBACK = dt.timedelta(minutes=10)

_WARNINGS_FIRST_ORDER = ("ts", "is_error", "record_id")


def error_bursts(records: DataFrame, interval: int = INTERVAL_S) -> DataFrame:
    """Find each host's runs of consecutive intervals that all contain an error.

    Returns (host_id, burst_start, burst_end, n_errors, peak), where peak is the highest error
    count in a single interval.
    """
    check_interval(interval)
    width = dt.timedelta(seconds=interval)
    intervals = (
        _get_distinct_errors(records)
        .groupBy("host_id", floor_time(col("ts"), width).alias("start"))
        .agg(count("*").alias("n"))
        .withColumn("end", col("start") + lit(width))
    )
    no_gap = dt.timedelta(0)
    bursts = merge_spans(
        intervals, ["host_id"], no_gap, n_errors=F.sum("n"), peak=F.max("n")
    )
    return bursts.withColumnsRenamed({"start": "burst_start", "end": "burst_end"})


def error_spikes(
    records: DataFrame,
    baseline_minutes: int = 60,
    z_threshold: int = 3,
    min_errors: int = 3,
) -> DataFrame:
    """Find minutes in which the rolling z-score of a host's error count exceeds ``z_threshold``.

    Returns (host_id, minute_start, n, baseline_mean, baseline_sd). Minutes without errors count
    as 0 in the baseline. The test uses integer arithmetic, so rounding cannot affect a borderline
    minute.
    """
    counts = (
        _get_distinct_errors(records)
        .groupBy("host_id", epoch_minute(col("ts")).alias("minute"))
        .count()
    )
    n = col("count").cast("decimal(15,0)")
    window = (
        Window.partitionBy("host_id")
        .orderBy("minute")
        .rangeBetween(-baseline_minutes, -1)
    )
    sums = counts.withColumns(
        {"total": F.sum(n).over(window), "squares": F.sum(n * n).over(window)}
    )
    total = zeroifnull("total")
    sum_squares = zeroifnull("squares")
    # The deviation from the mean is scaled by baseline_minutes, and the variance by its square.
    scaled_dev = baseline_minutes * n - total
    scaled_var = baseline_minutes * sum_squares - total * total
    is_spike = (scaled_dev > 0) & (
        scaled_dev * scaled_dev > z_threshold**2 * scaled_var
    )
    return sums.filter(is_spike & (n >= min_errors)).select(
        "host_id",
        minute_start(col("minute")).alias("minute_start"),
        col("count").alias("n"),
        (total.cast("double") / baseline_minutes).alias("baseline_mean"),
        (sqrt(scaled_var) / baseline_minutes).alias("baseline_sd"),
    )


def last_warning_before_error(
    records: DataFrame, lookback: dt.timedelta = WARNING_LOOKBACK
) -> DataFrame:
    """Match every error to its host's latest preceding warning within ``lookback``, if any.

    Returns (record_id, host_id, ts, warning_id, warning_message, lead_us). Warnings and errors
    are sorted together and the latest warning is forward-filled, which avoids a range join.
    """
    is_error, ts = has_level(ERROR), col("ts")
    events = records.filter(col("level").isin(WARN, ERROR)).select(
        "host_id",
        ts,
        is_error.alias("is_error"),
        "record_id",
        when(~is_error, col("message")).alias("message"),
    )
    blocks = deduplicate_with_blocks(events, ["host_id"], _WARNINGS_FIRST_ORDER)
    latest = running_max(when(~col("is_error"), struct(ts, "record_id", "message")))
    errors = with_running(
        blocks, ["host_id"], _WARNINGS_FIRST_ORDER, latest=latest
    ).filter("is_error")
    warning = when(col("latest.ts") >= ts - lit(lookback), col("latest"))
    return errors.select(
        "record_id",
        "host_id",
        ts,
        warning["record_id"].alias("warning_id"),
        warning["message"].alias("warning_message"),
        micros_between(warning["ts"], ts).alias("lead_us"),
    )


def warning_precursors(
    records: DataFrame, lookahead: dt.timedelta = MINUTE
) -> DataFrame:
    """Compute how often a host logs an error within ``lookahead`` after each warning template.

    Returns (template, n, n_followed, followed_share, mean_lead_s). Templates with a high
    followed_share are good candidates for alerts.
    """
    is_error = col("is_error")
    ts = col("ts")
    message = col("message")
    events = records.filter(
        has_level(ERROR) | (has_level(WARN) & has_template(message))
    ).select(
        "host_id",
        ts,
        has_level(ERROR).alias("is_error"),
        "record_id",
        when(has_level(WARN), message_template(message)).alias("template"),
    )
    blocks = deduplicate_with_blocks(events, ["host_id"], _WARNINGS_FIRST_ORDER)
    next_error = reverse_running_min(when(is_error, ts))
    warnings = with_running(
        blocks, ["host_id"], _WARNINGS_FIRST_ORDER, next_error=next_error
    )
    matched_error_ts = when(col("next_error") <= ts + lit(lookahead), col("next_error"))
    return (
        warnings.filter(~is_error)
        .groupBy("template")
        .agg(
            count("*").alias("n"),
            count(matched_error_ts).alias("n_followed"),
            (count(matched_error_ts) / count("*")).alias("followed_share"),
            (avg(micros_between(ts, matched_error_ts)) / 1e6).alias("mean_lead_s"),
        )
    )


def unticketed_error_storms(
    records: DataFrame,
    outages: DataFrame,
    min_errors: int = 10,
    max_gap: dt.timedelta = 2 * MINUTE,
) -> DataFrame:
    """Find error storms that overlap no outage ticket for their host, at minute granularity.

    Returns (host_id, first_error_ts, last_error_ts, n_errors). A storm has at least
    ``min_errors`` errors, with consecutive errors at most ``max_gap`` apart.
    """
    buckets = (
        _get_distinct_errors(records)
        .groupBy("host_id", floor_time(col("ts"), max_gap).alias("slot"))
        .agg(
            F.min("ts").alias("start"), F.max("ts").alias("end"), count("*").alias("n")
        )
    )
    storms = merge_spans(buckets, ["host_id"], max_gap, n_errors=F.sum("n")).filter(
        col("n_errors") >= min_errors
    )
    tickets = (
        outages.filter(_ticket_end() > col("started_at"))
        .groupBy("host_id", epoch_minute(col("started_at")).alias("minute"))
        .agg(F.max(_ticket_end()).alias("ticket_end"))
    )
    # Among the tickets opened by a storm's last minute, only the one that ends last matters.
    events = storms.withColumn("minute", epoch_minute(col("end"))).unionByName(
        tickets, allowMissingColumns=True
    )
    covered_until = F.max("ticket_end").over(
        Window.partitionBy("host_id").orderBy("minute")
    )
    has_ticket = covered_until > minute_start(epoch_minute(col("start")))
    return (
        events.withColumn("has_ticket", has_ticket)
        .filter("n_errors IS NOT NULL AND has_ticket IS NOT TRUE")
        .select("host_id", "start", "end", "n_errors")
        .withColumnsRenamed({"start": "first_error_ts", "end": "last_error_ts"})
    )


def outage_impact(records: DataFrame, outages: DataFrame) -> DataFrame:
    """Summarize the host's records in [started_at, ended_at) for each outage, unbounded if open.

    Returns (outage_id, host_id, n, n_errors, n_warnings, first_error_ts). Outage boundaries are
    sorted together with the records, and each count is the difference between the running counts
    at the two boundaries. Long and overlapping outages therefore cost no more than short ones.
    """
    end = greatest("started_at", _ticket_end())
    boundaries = outages.select(
        "host_id",
        "outage_id",
        posexplode(array("started_at", end)).alias("bound", "ts"),
    )
    events = records.select("host_id", "ts", "record_id", "level").unionByName(
        boundaries, allowMissingColumns=True
    )
    # A boundary has a null record_id, so it sorts before records with the same timestamp.
    order = ["ts", "record_id", "outage_id"]
    running_totals = with_running(
        deduplicate_with_blocks(events, ["host_id"], order),
        ["host_id"],
        order,
        n=running_count(col("record_id").isNotNull()),
        n_errors=running_count(has_level(ERROR)),
        n_warnings=running_count(has_level(WARN)),
        next_error=reverse_running_min(when(has_level(ERROR), col("ts"))),
    )

    def compute_delta(name: str) -> Column:
        return (F.max(name) - F.min(name)).alias(name)

    first_error = when(F.min("next_error") < F.max("ts"), F.min("next_error"))
    return (
        running_totals.filter(col("bound").isNotNull())
        .groupBy("outage_id", "host_id")
        .agg(
            *map(compute_delta, ("n", "n_errors", "n_warnings")),
            first_error.alias("first_error_ts")
        )
    )


def _ticket_end() -> Column:
    """Return ended_at, or a sentinel timestamp later than any record if the ticket is open."""
    return coalesce("ended_at", timestamp_ntz_literal(dt.datetime.max) + lit(MINUTE))


def _get_distinct_errors(records: DataFrame) -> DataFrame:
    return deduplicate_records(records.filter(col("level") == ERROR), "host_id", "ts")
