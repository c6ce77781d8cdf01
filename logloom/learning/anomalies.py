"""Unsupervised detection of intervals in which a service's message distribution is anomalous."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_add,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    median,
    nullif,
    regexp_extract,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_add,
    when,
    zeroifnull,
)

from logloom.functions.clock import SECONDS_PER_DAY, file_date, interval_start_time
from logloom.functions.patterns import WILDCARD
from logloom.operators.inventory import with_inventory
from logloom.operators.parsing import parse_lines
from logloom.sources.tables import LINE_KEY
from logloom.storage.workspace import materialize

_LEADING_WORD_PATTERN = r"\A *(\p{L}+)(?: |\z)"
# Prior weight, in lines, of the service's all-day distribution in each time-of-day baseline.
_ALL_DAY_WEIGHT = 50
# A deviation is normal for a kind if it occurs in this fraction of the service's intervals.
_ORDINARY_SHARE = 0.1

SILENCE = "(silence)"

_INTERVAL_KEY = ["service", "interval_start"]
_FINDING_COLUMNS = ["score", "kind", "n_observed", "n_expected"]


def count_message_kinds(lines: DataFrame, hosts: DataFrame, interval: int) -> DataFrame:
    """Count distinct parsed, dated lines per interval and kind: (service, interval_start, kind, n).

    A kind is the level plus the first word of the message, such as ``WARN retry``.
    """
    leading_word = nullif(regexp_extract("message", _LEADING_WORD_PATTERN, 1), lit(""))
    start = interval_start_time(file_date(col("file_name")), col("time"), interval)
    kinds = parse_lines(lines).select(
        *LINE_KEY,
        "host_id",
        start.alias("interval_start"),
        concat_ws(" ", "level", coalesce(leading_word, lit(WILDCARD))).alias("kind"),
    )
    per_host = kinds.distinct().groupBy("host_id", "interval_start", "kind")
    host_counts = per_host.agg(count("interval_start").alias("n")).filter("n > 0")
    return _sum_counts(
        with_inventory(host_counts, hosts, "service"), *_INTERVAL_KEY, "kind"
    )


def flag_unusual_intervals(
    lines: DataFrame, hosts: DataFrame, interval: int = 3600, **thresholds: float
) -> DataFrame:
    """Aggregate ``lines`` with ``count_message_kinds`` and score them with ``score_intervals``."""
    counts = materialize(count_message_kinds(lines, hosts, interval))
    return score_intervals(counts, interval, **thresholds)


def score_intervals(
    counts: DataFrame,
    interval: int = 3600,
    false_alarm_rate: float = 1e-5,
    min_factor: float = 1.25,
    min_lines: int = 5,
) -> DataFrame:
    """Score each interval of a service against the same time of day on its other days.

    Rows are (service, interval_start, n_lines, score, is_unusual, kind, n_observed, n_expected),
    where ``kind`` is the most anomalous message kind: too frequent, too rare or absent. An
    interval with no lines has the kind ``(silence)``.

    All lines count as evidence. Only the part of a deviation beyond ``min_factor`` in the kind's
    odds is scored, and it is flagged only if it amounts to at least ``min_lines`` lines. For a
    steady kind the score is a Chernoff bound: a score of s occurs by chance at most once in e^s
    intervals. For a bursty kind, the score is scaled down by that kind's typical deviation.

    Windows run over aggregated counts and hold at most one row per calendar interval.
    """
    if min_factor < 1:
        raise ValueError(f"min_factor must be at least 1, got {min_factor}")
    totals = materialize(_sum_counts(counts, *_INTERVAL_KEY))
    scored = _with_score(_with_baseline(counts, totals), min_factor).withColumns(
        {"n_observed": col("n"), "n_expected": col("n_lines") * col("share")}
    )
    columns = [*_INTERVAL_KEY, "n_lines", *_FINDING_COLUMNS]
    findings = scored.select(columns).union(
        _find_silent_intervals(totals, interval, min_factor).select(columns)
    )
    meets_min_lines = F.abs(col("n_observed") - col("n_expected")) >= min_lines
    is_unusual = (meets_min_lines & (col("score") > -math.log(false_alarm_rate))).alias(
        "is_unusual"
    )
    top_finding = F.max(struct(is_unusual, *_FINDING_COLUMNS)).alias("worst")
    fields = (
        col("worst")[name].alias(name)
        for name in ("score", "is_unusual", *_FINDING_COLUMNS[1:])
    )
    return (
        findings.groupBy(*_INTERVAL_KEY, "n_lines")
        .agg(top_finding)
        .select(*_INTERVAL_KEY, "n_lines", *fields)
    )


def _time_of_day() -> Column:
    start = col("interval_start")
    return start - start.cast("date").cast("timestamp_ntz")


def _with_baseline(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each interval's totals and each kind's baseline ``share`` and ``median_share``.

    ``share`` is a leave-one-out estimate, so an incident cannot contaminate its own baseline.
    A kind can be reported absent only if its median is above 0, meaning it occurred on at least
    half of the days. It is zero-filled on the other days, which at most doubles the row count.
    """
    n = col("n")

    def leave_one_out_sum(*keys: str) -> Column:
        return F.sum(n).over(Window.partitionBy("service", *keys)) - n

    counts, totals = (df.withColumn("time", _time_of_day()) for df in (counts, totals))
    n_days = count("*").over(Window.partitionBy("service", "time"))
    intervals = totals.select(
        *_INTERVAL_KEY,
        "time",
        n.alias("n_lines"),
        n_days.alias("n_days"),
        count("*").over(Window.partitionBy("service")).alias("n_intervals"),
        leave_one_out_sum().alias("all_day"),
        leave_one_out_sum("time").alias("same_time"),
    )
    recurring_kinds = (
        counts.groupBy("service", "time", "kind")
        .count()
        .join(
            intervals.select("service", "time", "n_days").distinct(),
            ["service", "time"],
        )
        .filter("2 * count >= n_days")
    )
    zero_counts = totals.join(recurring_kinds, ["service", "time"]).select(
        *_INTERVAL_KEY, "kind", lit(0)
    )
    filled_counts = _sum_counts(
        counts.select(*_INTERVAL_KEY, "kind", n).union(zero_counts),
        *_INTERVAL_KEY,
        "kind",
    )

    all_day_share = (leave_one_out_sum("kind") + 1) / (col("all_day") + 2)
    prior_weight = least(col("all_day") + 2, lit(_ALL_DAY_WEIGHT))
    share = (leave_one_out_sum("kind", "time") + prior_weight * all_day_share) / (
        col("same_time") + prior_weight
    )
    time_window = Window.partitionBy("service", "kind", "time")
    is_recurring = count("*").over(time_window) == col("n_days")
    median_share = when(
        is_recurring, median(n / col("n_lines")).over(time_window)
    ).otherwise(0.0)
    baseline_columns = {"share": share, "median_share": median_share}
    return filled_counts.join(intervals, _INTERVAL_KEY).withColumns(baseline_columns)


def _with_score(counts: DataFrame, min_factor: float) -> DataFrame:
    """Add ``score``: a share's divergence from its normal range, weighted by sample size."""
    n_lines = col("n_lines")
    share = col("share")
    deviation = col("straying")
    observed_share = col("n") / n_lines

    def divergence_beyond(factor: float) -> Column:
        # A one-day spike inflates the mean. It must not make the kind look too rare on other days.
        lower_bound = _scale_odds(least(share, "median_share"), 1 / factor)
        clamped_share = least(
            greatest(observed_share, lower_bound), _scale_odds(share, factor)
        )
        return _kl_divergence(observed_share, clamped_share)

    kind_window = Window.partitionBy("service", "kind")
    ranked = counts.withColumn("straying", divergence_beyond(1)).withColumn(
        "rank",
        row_number().over(kind_window.orderBy(deviation.desc(), "interval_start")),
    )
    is_typical = col("rank") > 1 + _ORDINARY_SHARE * col("n_intervals")
    typical_deviation = zeroifnull(F.max(when(is_typical, deviation)).over(kind_window))
    sampling_noise = 1 / n_lines + 1 / (col("all_day") + 1)
    score = divergence_beyond(min_factor) / greatest(sampling_noise, typical_deviation)
    return ranked.withColumn("score", score)


def _find_silent_intervals(
    totals: DataFrame, interval: int, min_factor: float
) -> DataFrame:
    """Return findings for empty intervals between a service's first interval and the fleet's last.

    Only days on which the service logged, and the day after each, are covered. The expected count
    is a low quantile of its volume at that time of day, so a time when it is often idle scores 0.
    """
    start = col("interval_start")
    n = col("n")
    day = col("day")
    service_window = Window.partitionBy("service")
    days = (
        totals.withColumn("first", F.min(start).over(service_window))
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            "service", "first", date_add(start.cast("date"), col("ahead")).alias("day")
        )
        .agg((F.min("ahead") == 0).alias("has_lines"))
    )
    offset_seconds = explode(sequence(lit(0), lit(SECONDS_PER_DAY - 1), lit(interval)))
    interval_ts = timestamp_add("SECOND", col("second"), day.cast("timestamp_ntz"))
    calendar = (
        days.withColumn("second", offset_seconds)
        .withColumn("interval_start", interval_ts)
        .filter(start.between(col("first"), totals.agg(F.max(start)).scalar()))
        .join(totals, _INTERVAL_KEY, "left")
    )
    volumes = collect_list(when(col("has_lines"), zeroifnull(n)))
    sorted_volumes = sort_array(volumes.over(Window.partitionBy("service", "second")))
    low_quantile = zeroifnull(
        get("usual", (1 + _ORDINARY_SHARE * size("usual")).cast("int"))
    )
    return (
        calendar.withColumn("usual", sorted_volumes)
        .filter(n.isNull())
        .withColumns(
            {
                "n_lines": lit(0),
                "score": low_quantile / min_factor,
                "kind": lit(SILENCE),
                "n_observed": lit(0),
                "n_expected": low_quantile,
            }
        )
    )


def _scale_odds(share: Column, factor: float) -> Column:
    return share * factor / (1 + share * (factor - 1))


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def _kl_divergence(observed: Column, expected: Column) -> Column:
    """Return the Bernoulli Kullback-Leibler divergence of ``observed`` from ``expected``."""

    def term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log(p / q)).otherwise(0.0)

    return term(observed, expected) + term(1 - observed, 1 - expected)
