"""The Parquet input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Deduplication key. Log shippers resend data, and rows that share this key are exact duplicates.
LINE_KEY = ("file_id", "byte_offset")

SCHEMAS = {
    "log_lines": (
        "file_id BIGINT, byte_offset BIGINT, host_id BIGINT, file_name STRING, line STRING, "
        "shipped_at TIMESTAMP_NTZ"
    ),
    "log_files": (
        "file_id BIGINT, host_id BIGINT, file_path STRING, size_bytes BIGINT, "
        "listed_at TIMESTAMP_NTZ"
    ),
    "log_records": (
        "record_id BIGINT, ts TIMESTAMP_NTZ, host_id BIGINT, thread STRING, level STRING, "
        "logger STRING, message STRING, shipped_at TIMESTAMP_NTZ"
    ),
    "saved_counts": "run_id BIGINT, kind STRING, line STRING, saved_at TIMESTAMP_NTZ",
    "outages": (
        "outage_id BIGINT, host_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
        "cause STRING"
    ),
    "log_hosts": "host_id BIGINT, host_name STRING, service STRING, site STRING",
    "report_settings": (
        "setting_id BIGINT, setting_name STRING, interval_s INT, levels ARRAY<STRING>, "
        "match_pattern STRING"
    ),
    "raw_files": "file_id BIGINT, host_id BIGINT, file_name STRING, shipped_at TIMESTAMP_NTZ",
    "raw_blocks": "file_id BIGINT, block_no BIGINT, data BINARY",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
