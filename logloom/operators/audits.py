"""Data quality checks for assessing the reliability of the input and the reports built on it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    arrays_overlap,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    size,
    struct,
    when,
    zeroifnull,
)

from logloom.functions.clock import (
    VALID_TIME_PATTERN,
    has_time_prefix,
    is_valid_time,
    millis_of_day,
)
from logloom.functions.tokens import (
    first_token,
    has_other_whitespace,
    space_tokens,
    whitespace_tokens,
)
from logloom.operators.ordering import (
    BLOCK_BYTES,
    exclusive_running_max,
    with_offset_blocks,
    with_running,
)
from logloom.operators.parsing import parse_lines
from logloom.settings import LEVELS
from logloom.sources.tables import LINE_KEY

LOOSE_CLOCK = "loose_clock"
NO_CLOCK = "no_clock"
LEVEL_WITHOUT_CLOCK = "level_without_clock"


def find_invalid_time_lines(
    lines: DataFrame,
    levels: Sequence[str] = LEVELS,
    time_pattern: str = VALID_TIME_PATTERN,
) -> DataFrame:
    """Return (file_id, byte_offset, reason, line) for lines whose first token is not a valid time.

    Interval reports still accept ``loose_clock`` lines and skip ``no_clock`` lines.
    A ``level_without_clock`` line fails the run in strict mode.
    """
    line = col("line")
    reason = (
        when(has_time_prefix(line), LOOSE_CLOCK)
        .when(
            arrays_overlap(space_tokens(line), lit(list(levels))), LEVEL_WITHOUT_CLOCK
        )
        .otherwise(NO_CLOCK)
    )
    invalid_lines = lines.filter(~is_valid_time(first_token(line), time_pattern))
    return invalid_lines.select(*LINE_KEY, reason.alias("reason"), "line")


def time_validity_by_file(lines: DataFrame, invalid_lines: DataFrame) -> DataFrame:
    """Count each file's lines by timestamp validity, using ``find_invalid_time_lines`` output.

    Returns (file_id, n_lines, n_valid, n_loose, n_no_clock, n_fatal) without rescanning the text.
    """
    reason = col("reason")
    combined = lines.select("file_id").unionByName(
        invalid_lines.select("file_id", "reason"), allowMissingColumns=True
    )
    n_lines = count_if(reason.isNull())
    return combined.groupBy("file_id").agg(
        n_lines.alias("n_lines"),
        (n_lines - count(reason)).alias("n_valid"),
        count_if(reason == LOOSE_CLOCK).alias("n_loose"),
        count_if(reason != LOOSE_CLOCK).alias("n_no_clock"),
        count_if(reason == LEVEL_WITHOUT_CLOCK).alias("n_fatal"),
    )


def file_clock_audit(
    lines: DataFrame, tolerance_ms: int = 1000, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Summarize deltas between consecutive valid timestamps per file, ignoring duplicate lines.

    Returns (file_id, n_timed, n_setbacks, max_setback_ms, max_pause_ms). Concurrent threads log
    slightly out of order, so n_setbacks counts only backward jumps larger than ``tolerance_ms``.
    These indicate a clock reset or midnight rollover, after which lines may have the wrong date.
    """
    line_times = lines.select(*LINE_KEY, millis_of_day(col("line")).alias("first_ms"))
    zero_metrics = dict.fromkeys(
        ("n_setbacks", "max_setback_ms", "max_pause_ms"), lit(0)
    )
    line_stats = (
        line_times.filter(col("first_ms").isNotNull())
        .distinct()
        .withColumns({"last_ms": col("first_ms"), "n_timed": lit(1), **zero_metrics})
    )
    blocks = _aggregate_time_deltas(
        with_offset_blocks(line_stats, block_bytes), tolerance_ms, "file_id", "block"
    )
    return _aggregate_time_deltas(blocks, tolerance_ms, "file_id").drop(
        "byte_offset", "first_ms", "last_ms"
    )


def _aggregate_time_deltas(
    spans: DataFrame, tolerance_ms: int, *keys: str
) -> DataFrame:
    """Aggregate lines into blocks or blocks into files, including the time deltas between them."""
    previous_ms = lag("last_ms").over(Window.partitionBy(*keys).orderBy("byte_offset"))
    with_deltas = spans.withColumn("step", col("first_ms") - previous_ms)
    delta = col("step")
    return with_deltas.groupBy(*keys).agg(
        F.min("byte_offset").alias("byte_offset"),
        min_by("first_ms", "byte_offset").alias("first_ms"),
        max_by("last_ms", "byte_offset").alias("last_ms"),
        F.sum("n_timed").alias("n_timed"),
        (F.sum("n_setbacks") + count_if(delta < -tolerance_ms)).alias("n_setbacks"),
        F.max(greatest("max_setback_ms", -delta)).alias("max_setback_ms"),
        F.max(greatest("max_pause_ms", delta)).alias("max_pause_ms"),
    )


def level_hit_audit(lines: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Count each log level in four ways, from strictest to loosest, in a single pass.

    Returns (level, n_records, n_lines, n_space_hits, n_white_hits): lines logged at the level,
    lines containing it as a token, space-delimited matches and whitespace-delimited matches.
    """

    def count_occurrences(tokens_col: str, level: str) -> Column:
        return zeroifnull(
            F.sum(size(tokens_col) - size(array_remove(tokens_col, level)))
        )

    def build_counts(level: str) -> Column:
        return struct(
            lit(level).alias("level"),
            count_if(col("level") == level).alias("n_records"),
            count_if(array_contains("spaced", level)).alias("n_lines"),
            count_occurrences("spaced", level).alias("n_space_hits"),
            count_occurrences("white", level).alias("n_white_hits"),
        )

    line = col("line")
    tokens = when(has_other_whitespace(line), whitespace_tokens(line)).otherwise(
        col("spaced")
    )
    tokenized = (
        parse_lines(lines)
        .withColumn("spaced", space_tokens(line))
        .withColumn("white", tokens)
    )
    return tokenized.agg(array(*map(build_counts, levels)).alias("levels")).select(
        inline("levels")
    )


def file_delivery_audit(
    lines: DataFrame, listings: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Reconcile each file's lines with its latest listing to detect missing and redelivered data.

    Returns (file_id, n_lines, n_resent, received_bytes, n_gaps, listed_bytes, status), where
    status is ``unlisted``, ``size_unknown``, ``excess``, ``incomplete`` or ``complete``.
    """
    latest_listings = _get_latest_listings(listings)
    received = col("received_bytes")
    expected = col("listed_bytes")
    status = (
        when(col("listed_at").isNull(), "unlisted")
        .when(expected.isNull(), "size_unknown")
        .when(received > expected, "excess")
        .when((received < expected) | (col("n_gaps") > 0), "incomplete")
        .otherwise("complete")
    )
    metrics = ["n_lines", "n_resent", "received_bytes", "n_gaps"]
    files = (
        _summarize_received_lines(lines, block_bytes)
        .join(latest_listings, "file_id", "full")
        .fillna(0, metrics)
    )
    return files.select("file_id", *metrics, "listed_bytes", status.alias("status"))


def missing_byte_ranges(
    lines: DataFrame, listings: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each file's missing byte ranges as (file_id, first_byte, n_bytes).

    These are the ranges the log shipper needs to resend. A truncated or entirely missing file is
    detected only if its latest listing includes a size.
    """
    offset = col("byte_offset")
    spans = lines.select(*LINE_KEY, (offset + octet_length("line") + 1).alias("end"))
    eof_markers = (
        _get_latest_listings(listings)
        .dropna()
        .select("file_id", "listed_bytes", "listed_bytes")
    )
    blocks = with_offset_blocks(spans.union(eof_markers).distinct(), block_bytes)
    with_max_end = with_running(
        blocks, ["file_id"], ["byte_offset"], reached=exclusive_running_max(col("end"))
    )
    first_byte = zeroifnull("reached")
    return with_max_end.filter(offset > first_byte).select(
        "file_id",
        first_byte.alias("first_byte"),
        (offset - first_byte).alias("n_bytes"),
    )


def _get_latest_listings(listings: DataFrame) -> DataFrame:
    return listings.groupBy("file_id").agg(
        max_by("size_bytes", "listed_at").alias("listed_bytes"),
        F.max("listed_at").alias("listed_at"),
    )


def _summarize_received_lines(lines: DataFrame, block_bytes: int) -> DataFrame:
    """Aggregate delivery metrics by block and then by file, counting gaps at both levels."""
    line_bytes = F.max(octet_length("line")).cast("bigint") + 1
    spans = lines.groupBy(*LINE_KEY).agg(
        (col("byte_offset") + line_bytes).alias("end"),
        lit(1).alias("n_lines"),
        (count("*") - 1).alias("n_resent"),
        line_bytes.alias("received_bytes"),
        lit(0).alias("n_gaps"),
    )
    blocks = _merge_byte_ranges(
        with_offset_blocks(spans, block_bytes), "file_id", "block"
    )
    leading_gap = (col("byte_offset") > 0).cast("int")
    return _merge_byte_ranges(blocks, "file_id").withColumn(
        "n_gaps", col("n_gaps") + leading_gap
    )


def _merge_byte_ranges(spans: DataFrame, *keys: str) -> DataFrame:
    previous_end = lag("end").over(Window.partitionBy(*keys).orderBy("byte_offset"))
    flagged = spans.withColumn("after_gap", col("byte_offset") > previous_end)
    return flagged.groupBy(*keys).agg(
        F.min("byte_offset").alias("byte_offset"),
        max_by("end", "byte_offset").alias("end"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_resent").alias("n_resent"),
        F.sum("received_bytes").alias("received_bytes"),
        (F.sum("n_gaps") + count_if("after_gap")).alias("n_gaps"),
    )
