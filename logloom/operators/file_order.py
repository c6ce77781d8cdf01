"""Operators that depend on line order within each file. Resent lines are deduplicated.

Files are processed in blocks of ``block_bytes``, so a very large file is spread across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from logloom.functions.clock import file_date, line_timestamp
from logloom.functions.layout import is_header
from logloom.functions.patterns import extract_exception_class
from logloom.functions.tokens import has_token, concat_ordered
from logloom.operators.ordering import (
    BLOCK_BYTES,
    running_max,
    sort_for_write,
    with_offset_blocks,
    with_running,
)
from logloom.settings import ERROR
from logloom.sources.tables import LINE_KEY


def merge_in_time_order(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Merge the lines of all dated files into one sorted log: (ts, file_id, byte_offset, line).

    Missing or invalid timestamps are forward-filled within each file, defaulting to midnight, so a
    stack trace stays after its header. The fill shuffles only the offsets and timestamps of
    timestamped lines. Their text goes directly from deduplication to the sort.
    """
    day = col("day")
    line = col("line")
    has_timestamp = col("ts").isNotNull()
    dated = lines.select(*LINE_KEY, file_date(col("file_name")).alias("day"), line)
    parsed = dated.filter(day.isNotNull()).withColumn("ts", line_timestamp(day, line))
    timestamped = parsed.filter(has_timestamp).select("ts", *LINE_KEY, line).distinct()
    fill_input = parsed.withColumn("line", when(~has_timestamp, line)).distinct()
    filled = _forward_fill(
        fill_input, when(has_timestamp, struct("byte_offset", "ts")), block_bytes
    )
    filled_ts = coalesce(col("latest.ts"), day.cast("timestamp_ntz"))
    imputed = filled.filter(~has_timestamp).select(
        filled_ts.alias("ts"), *LINE_KEY, line
    )
    return sort_for_write(timestamped.union(imputed), "ts", *LINE_KEY)


def assemble_events(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Combine each header and its continuation lines, such as a stack trace, into one event.

    Rows are (file_id, byte_offset, has_header, n_lines, text). Lines before a file's first header
    form a headerless event. Most events are a single line and skip aggregation. Multiline events
    are first concatenated within each block, so even a very large event reaches the final
    aggregation as one row per block.
    """
    deduplicated = lines.select(*LINE_KEY, col("line").alias("text")).distinct()
    block_window = Window.partitionBy("file_id", "block").orderBy("byte_offset")
    is_single_line = col("is_header") & lead("is_header", default=False).over(
        block_window
    )
    annotated = _with_header_offset(
        deduplicated.withColumn("is_header", is_header(col("text"))), block_bytes
    ).withColumns({"is_alone": is_single_line, "n_lines": lit(1)})
    partial_events = _concat_texts(
        annotated.filter("NOT is_alone"), "file_id", "block", "header_offset"
    )
    events = _concat_texts(partial_events, "file_id", "header_offset")
    has_header = col("header_offset").isNotNull().alias("has_header")
    columns = [*LINE_KEY, has_header, "n_lines", "text"]
    return events.select(*columns).union(annotated.filter("is_alone").select(*columns))


def _concat_texts(pieces: DataFrame, *keys: str) -> DataFrame:
    return pieces.groupBy(*keys).agg(
        F.min("byte_offset").alias("byte_offset"),
        F.sum("n_lines").alias("n_lines"),
        concat_ordered("text", "byte_offset", "\n").alias("text"),
    )


def exception_root_causes(
    lines: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Aggregate stack traces by their first and last exception class.

    Rows are (thrown_class, root_class, n_events, n_files, max_depth). Only header offsets and class
    names are shuffled, never the line text.
    """
    line = col("line")
    parsed = lines.select(
        *LINE_KEY,
        is_header(line).alias("is_header"),
        extract_exception_class(line).alias("class")
    )
    relevant = parsed.filter(col("is_header") | col("class").isNotNull()).distinct()
    traces = (
        _with_header_offset(relevant, block_bytes)
        .filter(col("class").isNotNull())
        .groupBy("file_id", "header_offset")
        .agg(
            min_by("class", "byte_offset").alias("thrown_class"),
            max_by("class", "byte_offset").alias("root_class"),
            count("*").alias("depth"),
        )
    )
    return traces.groupBy("thrown_class", "root_class").agg(
        count("*").alias("n_events"),
        count_distinct("file_id").alias("n_files"),
        F.max("depth").cast("int").alias("max_depth"),
    )


def error_context_lines(
    lines: DataFrame,
    max_distance: int = 3,
    level: str = ERROR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the lines within ``max_distance`` lines of an error hit in the same file.

    Rows are (file_id, byte_offset, distance, line). Distances are computed from offsets alone, so
    the text is shuffled only once, for the final join.
    """
    error_flags = lines.select(
        *LINE_KEY, has_token(col("line"), level).alias("is_error")
    ).distinct()
    context_offsets = _distance_to_error(
        with_offset_blocks(error_flags, block_bytes)
    ).filter(col("distance") <= max_distance)
    texts = lines.select(*LINE_KEY, "line").dropDuplicates(list(LINE_KEY))
    return context_offsets.join(texts, list(LINE_KEY)).select(
        *LINE_KEY, col("distance").cast("int"), "line"
    )


def _distance_to_error(blocks: DataFrame) -> DataFrame:
    """Compute the distance in lines to the nearest error in the file, across block boundaries."""
    block_window = Window.partitionBy("file_id", "block")
    numbered = blocks.withColumn(
        "place", row_number().over(block_window.orderBy("byte_offset"))
    )
    position = col("place")
    error_position = when(col("is_error"), position)

    file_window = Window.partitionBy("file_id")
    preceding_blocks = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_blocks = file_window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = col("start")
    cross_block_errors = (
        numbered.groupBy("file_id", "block")
        .agg(
            F.max(position).alias("size"),
            F.min(error_position).alias("first"),
            F.max(error_position).alias("last"),
        )
        .withColumn("start", zeroifnull(F.sum("size").over(preceding_blocks)))
        .select(
            "file_id",
            "block",
            (F.max(start + col("last")).over(preceding_blocks) - start).alias("before"),
            (F.min(start + col("first")).over(following_blocks) - start).alias("after"),
        )
    )
    prev_error = coalesce(
        F.max(error_position).over(block_window.orderBy("byte_offset")), "before"
    )
    next_error = coalesce(
        F.min(error_position).over(block_window.orderBy(desc("byte_offset"))), "after"
    )
    distance = least(position - prev_error, next_error - position)
    return numbered.join(cross_block_errors, ["file_id", "block"]).select(
        *LINE_KEY, distance.alias("distance")
    )


def _with_header_offset(lines: DataFrame, block_bytes: int) -> DataFrame:
    """Add the offset of each line's header, or null for lines before the file's first header."""
    filled = _forward_fill(
        lines, when(col("is_header"), col("byte_offset")), block_bytes
    )
    return filled.withColumnRenamed("latest", "header_offset")


def _forward_fill(lines: DataFrame, value: Column, block_bytes: int) -> DataFrame:
    """Forward-fill ``value`` into ``latest`` per file. Values must increase with the offset."""
    blocks = with_offset_blocks(lines, block_bytes)
    return with_running(blocks, ["file_id"], ["byte_offset"], latest=running_max(value))
