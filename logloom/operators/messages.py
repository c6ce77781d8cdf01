"""Log volume by message template and logger package. Records are deduplicated."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from logloom.functions.patterns import has_template, message_template
from logloom.functions.walltime import timestamp_ntz_literal
from logloom.operators.inventory import with_inventory
from logloom.operators.records import TIME_ORDER, deduplicate_records, has_level
from logloom.settings import DEBUG, ERROR
from logloom.storage.workspace import materialize


def templated_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return record_id, template and ``columns`` for each distinct record that has a template."""
    message = col("message")
    template = message_template(message).alias("template")
    return deduplicate_records(
        records.filter(has_template(message)), template, *columns
    )


def message_templates(records: DataFrame) -> DataFrame:
    """Aggregate records by template.

    Returns (template, n, n_errors, n_hosts, first_ts, last_ts, example_id), where example_id
    identifies the earliest record.
    """
    earliest = F.min("earliest")
    return (
        _aggregate_by_template_and_host(records)
        .groupBy("template")
        .agg(
            *_volume_aggregates(),
            earliest["ts"].alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            earliest["record_id"].alias("example_id"),
        )
    )


def new_templates_by_service(
    records: DataFrame, hosts: DataFrame, released_at: dt.datetime
) -> DataFrame:
    """Find templates that a service first logged at or after a release.

    Returns (service, template, first_ts, n, n_errors, n_hosts).
    """
    return (
        with_inventory(_aggregate_by_template_and_host(records), hosts, "service")
        .groupBy("service", "template")
        .agg(F.min("first_ts").alias("first_ts"), *_volume_aggregates())
        .filter(col("first_ts") >= timestamp_ntz_literal(released_at))
    )


def template_share_changes(
    records: DataFrame,
    released_at: dt.datetime,
    min_z: float = 4.0,
    min_factor: float = 1.25,
) -> DataFrame:
    """Find templates whose share of all records changed after a release.

    Returns (template, n_before, n_after, share_before, share_after, z). A change must be
    significant in a two-proportion z-test and also reach ``min_factor``, since even tiny changes
    are significant at high volume.
    """
    is_after, n_before, n_after = map(col, ("is_after", "n_before", "n_after"))
    counts = materialize(
        templated_records(
            records, (col("ts") >= timestamp_ntz_literal(released_at)).alias("is_after")
        )
        .groupBy("template")
        .agg(count_if(~is_after).alias("n_before"), count_if(is_after).alias("n_after"))
    )
    totals = counts.agg(F.sum(n_before), F.sum(n_after)).first()
    total_before, total_after = (lit(total or None).cast("double") for total in totals)
    p_before = n_before / total_before
    p_after = n_after / total_after
    p_pooled = (n_before + n_after) / (total_before + total_after)
    standard_error = sqrt(
        p_pooled * (1 - p_pooled) * (1 / total_before + 1 / total_after)
    )
    z = try_divide(p_after - p_before, standard_error)
    is_large_change = greatest(p_before, p_after) >= min_factor * least(
        p_before, p_after
    )
    changed = counts.filter((F.abs(z) > min_z) & is_large_change)
    return changed.withColumns(
        {"share_before": p_before, "share_after": p_after, "z": z}
    )


def logger_tree_rollup(records: DataFrame) -> DataFrame:
    """Roll up totals for every logger and all of its parent packages.

    Returns (node, depth, n, n_own, n_errors, n_debug, message_bytes). Records are pre-aggregated
    per logger before the hierarchy is exploded, so the root package does not become a hot key.
    """
    logger = col("logger")
    per_logger = (
        deduplicate_records(
            records.filter(logger != ""),
            logger,
            "level",
            octet_length("message").alias("bytes"),
        )
        .groupBy(logger)
        .agg(
            count("*").alias("n"),
            count_if(has_level(ERROR)).alias("n_errors"),
            count_if(has_level(DEBUG)).alias("n_debug"),
            zeroifnull(F.sum("bytes")).alias("message_bytes"),
        )
    )
    depths = sequence(lit(1), size(split(logger, r"\.")))
    nodes = (
        per_logger.withColumn("depth", explode(depths))
        .withColumn("node", expr("substring_index(logger, '.', depth)"))
        .filter(col("node") != "")
    )
    return nodes.groupBy("node", "depth").agg(
        F.sum("n").alias("n"),
        F.sum(when(col("node") == logger, col("n")).otherwise(0)).alias("n_own"),
        *(F.sum(name).alias(name) for name in ("n_errors", "n_debug", "message_bytes")),
    )


def _aggregate_by_template_and_host(records: DataFrame) -> DataFrame:
    templated = templated_records(
        records, "host_id", "ts", has_level(ERROR).alias("is_error")
    )
    return templated.groupBy("template", "host_id").agg(
        count("*").alias("n"),
        count_if("is_error").alias("n_errors"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(struct(*TIME_ORDER)).alias("earliest"),
    )


def _volume_aggregates() -> list[Column]:
    return [
        F.sum("n").alias("n"),
        F.sum("n_errors").alias("n_errors"),
        count("*").alias("n_hosts"),
    ]
