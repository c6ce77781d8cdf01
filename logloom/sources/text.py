"""Read text logs and report files as DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, regexp_extract, split


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob on any Hadoop file system into a single ``line`` column.

    Lines end at LF, CR or CRLF. Directories are read recursively, and compression is inferred from
    the file extension. Names that start with a dot or an underscore are skipped.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        col("value").alias("line")
    )


def read_daily_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read daily text logs as (log_date, line) rows. Filtering on log_date prunes partitions."""
    logs = spark.read.text(path)
    log_date = col("log_date") if "log_date" in logs.columns else lit(None)
    return logs.select(
        log_date.cast("date").alias("log_date"), col("value").alias("line")
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-file report as (line_no, text) rows, numbered from 1 in file order.

    The whole file is loaded at once, so use this only for reports, whose size is bounded by the
    number of time-of-day buckets.
    """
    exploded_lines = posexplode(split("value", "\n")).alias("index", "text")
    lines = (
        spark.read.text(path, wholetext=True)
        .select(exploded_lines)
        .filter(col("text") != "")
    )
    return lines.select((col("index") + 1).cast("bigint").alias("line_no"), "text")


def read_level_report(
    spark: SparkSession, path: str, value_col: str, data_type: str
) -> DataFrame:
    """Read a report of ``<level>,<number>`` lines as (level, ``value_col``) rows."""
    level, value = (
        regexp_extract("line", "^(.*),([0-9]+)$", group) for group in (1, 2)
    )
    return read_lines(spark, path).select(
        level.alias("level"), value.cast(data_type).alias(value_col)
    )
