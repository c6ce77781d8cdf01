"""Text writers for reports, logs and archives. Values are not quoted or escaped.

Each writer overwrites existing output at its path. Jobs call ``check_paths_disjoint`` first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from logloom.functions.layout import render_line

BYTE_ORDER_MARK = "\ufeff"

# monotonically_increasing_id starts each partition's IDs at a multiple of this value.
_IDS_PER_PARTITION = 1 << 33


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to one file per partition, preserving row order.

    Readers strip a file's leading byte order mark (BOM), so a first line that starts with one is
    prefixed with an extra BOM.
    """
    line = col("line")
    is_first_line = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    with_bom = concat(lit(BYTE_ORDER_MARK), line)
    output_line = when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), with_bom
    ).otherwise(line)
    lines.select(output_line).write.mode("overwrite").text(path)


def write_report(
    df: DataFrame, path: str, line: Column, *sort_cols: Column | str
) -> None:
    """Write ``line`` for every row to a single sorted file in the directory ``path``.

    Runs in a single task, so it is intended for per-bucket and per-level aggregates, whose size is
    bounded by the number of time buckets.
    """
    write_lines(
        df.repartition(1).sortWithinPartitions(*sort_cols).select(line.alias("line")),
        path,
    )


def write_run_archive(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write tab-separated run_id and ``line_col`` for ``read_run_archive``, preserving order."""
    write_lines(df.select(concat_ws("\t", "run_id", line_col).alias("line")), path)


def write_daily_logs(
    records: DataFrame, path: str, with_logger: bool = False, presorted: bool = False
) -> None:
    """Write records as log lines partitioned by ``log_date``, leaving other dates untouched.

    Records are globally sorted by timestamp unless ``presorted`` says they already are. Each task
    then writes a contiguous time range, so a high-volume day is spread across many tasks and a
    low-volume day does not produce many small files.
    """
    lines = records.select(
        col("ts").cast("date").alias("log_date"),
        "ts",
        xxhash64("*").alias("tie"),
        render_line(with_logger).alias("line"),
    )
    sort_fn = lines.sortWithinPartitions if presorted else lines.orderBy
    (
        sort_fn("log_date", "ts", "tie")
        .drop("ts", "tie")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date")
        .text(path)
    )
