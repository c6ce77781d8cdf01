"""Synthetic load-test logs that match each service's statistics but contain no real messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_add,
    when,
    xxhash64,
)

from logloom.functions.clock import SECONDS_PER_DAY
from logloom.functions.draws import hash_to_fraction, hash_to_index
from logloom.functions.layout import layout_pattern, render_line
from logloom.functions.walltime import timestamp_ntz_literal
from logloom.operators.groups import join_group_table
from logloom.operators.inventory import with_inventory
from logloom.operators.ordering import SortedRows
from logloom.operators.parsing import parse_lines
from logloom.session import shuffle_partitions
from logloom.settings import LEVELS
from logloom.sources.synthetic import LoadProfile, with_messages
from logloom.sources.tables import LINE_KEY
from logloom.storage.tables import store_table
from logloom.storage.workspace import materialize, scratch_folder

LAYOUTS = ("measured", "without-logger", "with-logger")

_ROWS_PER_CHUNK = 10_000


def profile_services(
    lines: DataFrame,
    hosts: DataFrame,
    stats_dir: str,
    profile: LoadProfile = LoadProfile(),
) -> None:
    """Profile each service's distinct, well-formed lines and write two tables to ``stats_dir``.

    ``services`` holds line counts (total, per level, matching the profile's pattern and with a
    logger) and the number of distinct loggers. ``loggers`` numbers each service's loggers from 1.
    """
    parsed = parse_lines(lines, layout_pattern("|".join(LEVELS)))
    has_marker = col("message").rlike(profile.pattern).alias("has_marker")
    line_attributes = parsed.select(
        *LINE_KEY, "host_id", "level", "logger", has_marker
    ).distinct()
    per_host = line_attributes.groupBy("host_id", "level", "logger", "has_marker").agg(
        F.count("level").alias("n")
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    with scratch_folder(lines.sparkSession, "traits") as scratch_dir:
        counts = materialize(
            with_inventory(per_host.filter("n > 0"), hosts, "service"), scratch_dir
        )
        services = counts.groupBy("service").agg(
            F.sum("n").alias("n_lines"),
            *(
                count_lines_where(col("level") == level).alias(f"n_{level.lower()}")
                for level in LEVELS
            ),
            count_lines_where(col("has_marker")).alias("n_with_marker"),
            count_lines_where(col("logger").isNotNull()).alias("n_with_logger"),
            count_distinct("logger").alias("n_loggers"),
        )
        store_table(services, f"{stats_dir}/services")
        loggers = counts.select("service", "logger").dropna().distinct()
        numbered_loggers = SortedRows(
            loggers.orderBy("service", "logger")
        ).with_position("service")
        store_table(numbered_loggers, f"{stats_dir}/loggers")


def generate_synthetic_logs(
    spark: SparkSession,
    stats_dir: str,
    profile: LoadProfile = LoadProfile(),
    layout: str = "measured",
) -> DataFrame:
    """Generate (service, id, line) rows using only the tables written by ``profile_services``.

    The profile sets the seed, log rate and message format. Every random draw is a hash of seed,
    service and id, so the output does not depend on partitioning.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")
    services, loggers = (
        spark.read.parquet(f"{stats_dir}/{name}") for name in ("services", "loggers")
    )
    chunk_start = col("first")
    last_id = col("n_lines") - 1
    key = col("key")
    chunk_starts = sequence(lit(0), last_id, lit(_ROWS_PER_CHUNK))
    ids = sequence(chunk_start, least(chunk_start + _ROWS_PER_CHUNK - 1, last_id))
    rows = (
        services.withColumn("first", explode(chunk_starts))
        .repartition(shuffle_partitions(spark))
        .withColumn("id", explode(ids))
        .withColumn("key", xxhash64(lit(profile.seed).cast("bigint"), "service", "id"))
    )

    def is_sampled(count: Column, salt: str) -> Column:
        return hash_to_fraction(key, lit(salt)) < count / col("n_lines")

    level_counts = [col(f"n_{level.lower()}") for level in LEVELS]
    level_cases = (
        when(is_sampled(sum(level_counts[: i + 1]), "level"), name)
        for i, name in enumerate(LEVELS)
    )
    sampled_has_logger = is_sampled(col("n_with_logger"), "layout")
    has_logger = (
        sampled_has_logger if layout == "measured" else lit(layout == "with-logger")
    )
    logger_position = 1 + hash_to_index(
        greatest("n_loggers", lit(1)), key, lit("logger")
    )
    sampled = rows.select(
        "service",
        "id",
        key,
        coalesce(*level_cases).alias("level"),
        is_sampled(col("n_with_marker"), "marker").alias("has_marker"),
        has_logger.alias("has_logger"),
        xxhash64("service", logger_position.cast("bigint")).alias("logger_key"),
    )
    logger_lookup = loggers.join(services, "service").select(
        xxhash64("service", "position").alias("logger_key"),
        "logger",
        (col("n_lines") / col("n_loggers")).alias("size"),
    )
    joined = join_group_table(
        sampled, materialize(logger_lookup), "logger_key", "size", ["id"], "left"
    )
    offset_ms = col("id") * profile.period_ms % (SECONDS_PER_DAY * 1000)
    records = with_messages(joined, profile, col("has_marker")).withColumns(
        {
            "ts": timestamp_add(
                "MILLISECOND", offset_ms, timestamp_ntz_literal(profile.start)
            ),
            "thread": lit(profile.thread),
            "logger": coalesce("logger", lit(profile.logger)),
        }
    )
    line = when(col("has_logger"), render_line(with_logger=True, logger_width=None))
    return records.select("service", "id", line.otherwise(render_line()).alias("line"))


def write_service_logs(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with text logs partitioned into ``service=<name>`` directories."""
    writer = (
        rows.sortWithinPartitions("service", "id").drop("id").write.mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "static").partitionBy("service").text(path)
