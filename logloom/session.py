"""Spark session helpers for the CLI and local development."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs run many short queries. These three settings speed up planning and reuse compiled code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# This many narrow rows use tens of megabytes in a sort or a hash table.
_ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with adaptive query execution (AQE) enabled and the Spark UI disabled.

    Leave ``master`` unset under ``spark-submit``. The library also works in any other session:
    results do not depend on the session time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("logloom").config(
        map={**_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also sets how many ways hot keys are split."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the partition size in bytes that AQE targets for a large shuffle."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    conf_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    return max(
        parse_bytes(spark.conf.get(f"spark.sql.adaptive.{key}")) for key in conf_keys
    )


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that keeps the cores busy and caps the narrow rows per task."""
    min_tasks = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return max(min_tasks, math.ceil(n_rows / _ROWS_PER_TASK))


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffles_sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Pin the shuffle partition count to ``estimate_num_tasks`` inside a ``with`` block.

    AQE coalescing only reduces the partition count, and is based on compressed size. Rows of IDs
    compress so well that it would assign many millions of them to a single task.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(estimate_num_tasks(spark, n_rows)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_applied(spark, settings):
        yield
