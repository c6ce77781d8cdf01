"""Readers for bucket counts saved by earlier report runs as ``<bucket> <level>,<n>`` lines.

The input is either a single run's output directory, or a multi-run archive in which every line is
prefixed with its run ID and a tab. An archive avoids keeping one small file per run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    when,
)

from logloom.sources.text import read_lines

_COUNT_LINE_PATTERN = r"\A[0-9]{1,9} [^ ,]+,-?[0-9]{1,%d} *\z"
_RUN_PREFIX_PATTERN = r"\A(-?[0-9]{1,19})\t"

# Counts saved by 32-bit tools have at most ten digits, so more digits indicate a corrupt line.
# This library's reports use 64-bit counts.
INT_COUNT_DIGITS = 10
LONG_COUNT_DIGITS = 18


def with_count_fields(
    lines: DataFrame, count_digits: int = INT_COUNT_DIGITS
) -> DataFrame:
    """Add bucket, level and n, parsed from ``line``. All three are null for a malformed line."""
    line = col("line")
    pattern = _COUNT_LINE_PATTERN % count_digits

    def null_if_malformed(value: Column) -> Column:
        return when(line.rlike(pattern), value)

    key = substring_index(line, ",", 1)
    count = substring_index(line, ",", -1)
    return lines.withColumns(
        {
            "bucket": null_if_malformed(substring_index(key, " ", 1)).cast("bigint"),
            "level": null_if_malformed(substring_index(key, " ", -1)),
            "n": null_if_malformed(rtrim(count)).cast("bigint"),
        }
    )


def read_bucket_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the bucket counts written by one report job as (bucket, level, n) rows."""
    counts = with_count_fields(read_lines(spark, path), LONG_COUNT_DIGITS)
    return counts.filter(col("n").isNotNull()).select("bucket", "level", "n")


def read_run_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as (run_id, line) rows. run_id is null for lines without a run prefix.

    This also supports a single run's output, which is read as one run with a null ID.
    """
    return read_lines(spark, path).select(
        regexp_extract("line", _RUN_PREFIX_PATTERN, 1)
        .try_cast("bigint")
        .alias("run_id"),
        regexp_replace("line", _RUN_PREFIX_PATTERN, "").alias("line"),
    )
