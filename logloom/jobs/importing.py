"""Import text files into a table with the log_lines schema. Reruns overwrite the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    xxhash64,
)

from logloom.functions.walltime import to_utc_timestamp_ntz
from logloom.sources.byte_ranges import SPLIT_BYTES, list_files, read_lines_with_offsets
from logloom.sources.tables import LINE_KEY
from logloom.storage.blocks import extract_file_id, write_files_from_blocks
from logloom.storage.paths import check_paths_disjoint
from logloom.storage.tables import store_table
from logloom.storage.workspace import scratch_folder


def import_text_logs(
    spark: SparkSession,
    logs: str,
    table: str,
    host_pattern: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Import the text files under ``logs``, deriving their metadata from the file listing.

    file_id is a hash of the path, and shipped_at is the modification time in UTC. host_id is the
    number that ``host_pattern`` captures from the path, falling back to a hash of the parent
    directory. Files in a ``log_date=<day>`` partition have that date appended to their file_name.
    """
    check_paths_disjoint(spark, [logs], [table])
    path = col("path")
    host_id = xxhash64(regexp_extract(path, ".*/", 0))
    if host_pattern:
        host_id = coalesce(
            regexp_extract(path, host_pattern, 1).try_cast("bigint"), host_id
        )
    log_date = nullif(regexp_extract(path, "/log_date=([0-9-]+)/", 1), lit(""))
    file_name = concat_ws(
        ".", substring_index(path, "/", -1), concat(log_date, lit(".log"))
    )
    files = list_files(spark, logs).select(
        path,
        "size",
        xxhash64(path).alias("file_id"),
        host_id.alias("host_id"),
        file_name.alias("file_name"),
        to_utc_timestamp_ntz(col("changed_at")).alias("shipped_at"),
    )
    return _import_files(files, table, split_bytes)


def import_shipped_files(
    raw_files: DataFrame,
    raw_blocks: DataFrame,
    table: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Reconstruct the files listed in ``raw_files`` from ``raw_blocks`` and import them."""
    spark = raw_files.sparkSession
    with scratch_folder(spark, "files") as scratch_dir:
        write_files_from_blocks(
            raw_blocks.join(raw_files, "file_id", "semi"), scratch_dir
        )
        staged_files = list_files(spark, scratch_dir).withColumn(
            "file_id", extract_file_id(col("path"))
        )
        return _import_files(
            staged_files.drop("changed_at").join(raw_files, "file_id"),
            table,
            split_bytes,
        )


def _import_files(files: DataFrame, table: str, split_bytes: int) -> DataFrame:
    lines = read_lines_with_offsets(files, split_bytes)
    return store_table(
        lines.select(*LINE_KEY, "host_id", "file_name", "line", "shipped_at"), table
    )
