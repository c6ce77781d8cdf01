"""Enrich rows with host inventory attributes."""

from pyspark.sql import DataFrame

UNKNOWN = "(unknown)"


def with_inventory(df: DataFrame, hosts: DataFrame, *columns: str) -> DataFrame:
    """Left join inventory columns on host_id, using ``(unknown)`` for nulls and unmatched hosts.

    There is no broadcast hint: Spark broadcasts the inventory if its files are below the session's
    threshold and shuffles otherwise. Batch callers aggregate by host first, so either is cheap.
    """
    joined = df.join(hosts.select("host_id", *columns), "host_id", "left")
    return joined.fillna(UNKNOWN, list(columns))
