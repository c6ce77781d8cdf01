"""Service reliability metrics from outage tickets and logs. Records are deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from logloom.functions.patterns import has_template, message_template
from logloom.functions.walltime import epoch_minute, micros_between, minute_start
from logloom.operators.inventory import with_inventory
from logloom.operators.ordering import (
    deduplicate_with_blocks,
    exclusive_running_max,
    running_max,
    with_running,
    with_sampled_blocks,
)
from logloom.operators.records import deduplicate_records, has_level
from logloom.settings import ERROR, LEVEL_MIX_PCT
from logloom.storage.workspace import materialize


def service_downtime(outages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Compute total host downtime per service from closed tickets.

    Returns (service, n_hosts, n_tickets, n_outages, downtime_s, mean_repair_s). Overlapping or
    adjacent tickets for a host count as one outage. Each ticket adds only the time not covered by
    earlier tickets, which avoids a self-join.
    """
    start, end, prev_max_end = map(col, ("started_at", "ended_at", "reached"))
    order = ["started_at", "outage_id"]
    blocks = with_sampled_blocks(
        materialize(_get_closed_tickets(outages)), ["host_id"], order
    )
    added_downtime = micros_between(
        greatest(start, prev_max_end), greatest(end, prev_max_end)
    )
    per_host = (
        with_running(blocks, ["host_id"], order, reached=exclusive_running_max(end))
        .groupBy("host_id")
        .agg(
            count("*").alias("n_tickets"),
            count_if(prev_max_end.isNull() | (start > prev_max_end)).alias("n_outages"),
            (F.sum(added_downtime) / 1e6).alias("downtime_s"),
        )
    )
    sums = (
        F.sum(name).alias(name) for name in ("n_tickets", "n_outages", "downtime_s")
    )
    return (
        with_inventory(per_host, hosts, "service")
        .groupBy("service")
        .agg(count("*").alias("n_hosts"), *sums)
        .withColumn("mean_repair_s", col("downtime_s") / col("n_outages"))
    )


def outage_templates(records: DataFrame, outages: DataFrame) -> DataFrame:
    """Find message templates that hosts log during outages, as candidates for alerts.

    Returns (template, n, n_in_outage, outage_share) for templates that occur within a closed
    ticket's [started_at, ended_at) range. Tickets are sorted together with their host's records and
    the latest end time is forward-filled, so overlapping tickets do not double-count a record.
    """
    message = col("message")
    tickets = _get_closed_tickets(outages).withColumnRenamed("started_at", "ts")
    events = (
        records.filter(has_template(message))
        .select(
            "host_id", "ts", "record_id", message_template(message).alias("template")
        )
        .unionByName(tickets, allowMissingColumns=True)
    )
    # A ticket has a null record_id, so it sorts before records with the same timestamp.
    order = ["ts", "record_id", "outage_id"]
    blocks = deduplicate_with_blocks(events, ["host_id"], order)
    in_outage = col("ts") < col("down_until")
    return (
        with_running(
            blocks, ["host_id"], order, down_until=running_max(col("ended_at"))
        )
        .filter(col("record_id").isNotNull())
        .groupBy("template")
        .agg(count("*").alias("n"), count_if(in_outage).alias("n_in_outage"))
        .filter(col("n_in_outage") > 0)
        .withColumn("outage_share", col("n_in_outage") / col("n"))
    )


def error_budget_burn(
    records: DataFrame,
    hosts: DataFrame,
    budget_pct: float = LEVEL_MIX_PCT[ERROR],
    min_burn: float = 6,
    min_errors: int = 5,
    short_minutes: int = 5,
    long_minutes: int = 60,
) -> DataFrame:
    """Find minutes in which a service's error budget burn rate is at least ``min_burn``.

    The burn rate is the error percentage in the trailing window that ends with each minute, divided
    by ``budget_pct``. The long window confirms that the problem is significant and must contain at
    least ``min_errors`` errors. The short window confirms that it is ongoing. Only minutes with a
    record are evaluated.

    Returns (service, minute_start, n_errors, short_burn, long_burn), where n_errors is counted over
    the long window.
    """
    if budget_pct <= 0 or not 1 <= short_minutes <= long_minutes:
        raise ValueError(
            "budget_pct must be positive, and 1 <= short_minutes <= long_minutes"
        )

    def rolling_sum(name: str, minutes: int) -> Column:
        window = Window.partitionBy("service").orderBy("minute")
        return F.sum(name).over(window.rangeBetween(1 - minutes, 0))

    def burn_rate(minutes: int) -> Column:
        return (
            100
            * rolling_sum("errors", minutes)
            / (budget_pct * rolling_sum("n", minutes))
        )

    minute = epoch_minute(col("ts")).alias("minute")
    is_error = has_level(ERROR).alias("is_error")
    per_host = (
        deduplicate_records(records, "host_id", minute, is_error)
        .groupBy("host_id", "minute")
        .agg(count("*").alias("n"), count_if("is_error").alias("errors"))
    )
    # The windows contain one row per minute, regardless of a service's log volume.
    rates = (
        with_inventory(per_host, hosts, "service")
        .groupBy("service", "minute")
        .agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"))
        .select(
            "service",
            minute_start(col("minute")).alias("minute_start"),
            rolling_sum("errors", long_minutes).alias("n_errors"),
            burn_rate(short_minutes).alias("short_burn"),
            burn_rate(long_minutes).alias("long_burn"),
        )
    )
    meets_burn_threshold = least("short_burn", "long_burn") >= min_burn
    return rates.filter(meets_burn_threshold & (col("n_errors") >= min_errors))


def _get_closed_tickets(outages: DataFrame) -> DataFrame:
    closed = outages.filter(col("ended_at") > col("started_at"))
    return closed.select("host_id", "outage_id", "started_at", "ended_at")
