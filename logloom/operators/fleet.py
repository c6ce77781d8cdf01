"""Log level statistics by host, service and site."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from logloom.functions.tokens import last_token_length
from logloom.operators.hits import extract_distinct_hits, extract_level_hits
from logloom.operators.inventory import with_inventory
from logloom.operators.percentiles import contains_percentile
from logloom.settings import LEVEL_MIX_PCT, LEVELS

ROLLUP_LABEL = "(all)"


def fleet_level_summary(
    lines: DataFrame, hosts: DataFrame, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Aggregate hit counts and maximum last-token length by service and site, with subtotals.

    Rows are (scope, service, site, level, n, n_hosts, max_len). scope is ``both``, ``service``,
    ``site`` or ``fleet``, and rolled-up columns show ``(all)``. Resent lines are deduplicated.
    """
    length = last_token_length(col("line")).alias("length")
    per_host = (
        extract_distinct_hits(lines, "host_id", length, levels=levels)
        .groupBy("host_id", "level")
        .agg(count("*").alias("n"), F.max("length").alias("max_len"))
    )
    grouping_sets = [
        ["service", "site", "level"],
        ["service", "level"],
        ["site", "level"],
        ["level"],
    ]
    summary = (
        with_inventory(per_host, hosts, "service", "site")
        .groupingSets(grouping_sets, "service", "site", "level")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_hosts"),
            F.max("max_len").alias("max_len"),
        )
    )
    by_service = col("service").isNotNull()
    by_site = col("site").isNotNull()
    scope = (
        when(by_service & by_site, "both")
        .when(by_service, "service")
        .when(by_site, "site")
        .otherwise("fleet")
    )
    return summary.select(scope.alias("scope"), "*").fillna(
        ROLLUP_LABEL, ["service", "site"]
    )


def level_mix_conformance(
    lines: DataFrame,
    expected_pct: Mapping[str, int] = LEVEL_MIX_PCT,
    max_z: float = 4.0,
) -> DataFrame:
    """Compute the z-score of each host's share of each level against the expected share.

    Rows are (host_id, level, n, total, expected_pct, z, off_profile). Resent lines are
    deduplicated.
    """
    if not all(0 < pct < 100 for pct in expected_pct.values()):
        raise ValueError("expected shares must lie strictly between 0 and 100 percent")
    level_stats = [
        struct(
            lit(level).alias("level"),
            count_if(col("level") == level).alias("n"),
            count("*").alias("total"),
            lit(pct).alias("expected_pct"),
        )
        for level, pct in expected_pct.items()
    ]
    hits = extract_distinct_hits(lines, "host_id", levels=list(expected_pct))
    per_host = hits.groupBy("host_id").agg(array(*level_stats).alias("levels"))
    n = col("n")
    total = col("total")
    pct = col("expected_pct")
    return (
        per_host.select("host_id", inline("levels"))
        .withColumn("z", (100 * n - pct * total) / sqrt(pct * (100 - pct) * total))
        .withColumn("off_profile", F.abs("z") > max_z)
    )


def last_token_quantiles(
    lines: DataFrame,
    hosts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Compute quantiles of last-token length over hits: (service, level, pct, n, token_len).

    Lengths have low cardinality, so a histogram is as compact as a quantile sketch and gives exact
    results.
    """
    length = last_token_length(col("line")).alias("token_len")
    per_host = (
        extract_level_hits(lines, levels).groupBy("host_id", "level", length).count()
    )
    histogram = (
        with_inventory(per_host, hosts, "service")
        .groupBy("service", "level", "token_len")
        .agg(F.sum("count").alias("count"))
    )
    window = Window.partitionBy("service", "level")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy("token_len")),
            "n": F.sum("count").over(window),
        }
    )
    return (
        cumulative.withColumn("pct", explode(lit(list(percentiles))))
        .filter(contains_percentile(col("pct"), col("count"), col("up_to"), col("n")))
        .select("service", "level", "pct", "n", "token_len")
    )
