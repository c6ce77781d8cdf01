"""Parse raw lines into fields, and render records back into lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, nullif, size, when

from logloom.functions.clock import file_date, line_timestamp
from logloom.functions.layout import FIELDS, layout_pattern, render_line, split_fields


def parse_lines(lines: DataFrame, layout: str = layout_pattern()) -> DataFrame:
    """Add time, thread, level, logger and message columns, extracted verbatim from the line.

    All five are null if the line matches neither layout, and logger is null if the line has none.
    """
    parts = col("parts")
    is_match = size(parts) == len(FIELDS)
    fields = {
        name: when(is_match, get(parts, index)) for index, name in enumerate(FIELDS)
    }
    fields["logger"] = nullif(fields["logger"], lit(""))
    split_lines = lines.withColumn("parts", split_fields(col("line"), layout))
    return split_lines.withColumns(fields).drop("parts")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` and add log_date, ts and a rejection reason for invalid lines."""
    with_date = parse_lines(lines).withColumn("log_date", file_date(col("file_name")))
    reason = (
        when(col("log_date").isNull(), "undated_file")
        .when(col("time").isNull(), "unknown_layout")
        .when(col("ts").isNull(), "impossible_time")
    )
    with_ts = with_date.withColumn("ts", line_timestamp(col("log_date"), col("time")))
    return with_ts.withColumn("reason", reason)


def render_records(records: DataFrame) -> DataFrame:
    """Render each distinct record without and with its logger, as (record_id, line_a, line_b)."""
    deduped = records.select(
        "record_id", "ts", "thread", "level", "logger", "message"
    ).distinct()
    return deduped.select(
        "record_id",
        render_line().alias("line_a"),
        render_line(with_logger=True).alias("line_b"),
    )
