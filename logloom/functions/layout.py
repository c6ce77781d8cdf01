"""Parse and format the two supported log line layouts.

09:05:03.120 [main] INFO  - message                 without a logger
09:05:03.120 [main] INFO  some.Logger - message     with a logger
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    repeat,
    size,
    split,
    struct,
    substring,
    substring_index,
    when,
)

from logloom.functions.walltime import format_time_of_day
from logloom.settings import LOGGER_WIDTH

FIELDS = ("time", "thread", "level", "logger", "message")

_HEADER_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} \["
_LEVEL_WIDTH = 5


def is_header(line: Column) -> Column:
    """Check whether the line starts a log event rather than continuing one (e.g. a stack trace)."""
    return line.rlike(_HEADER_PATTERN)


def layout_pattern(level: str = r"\S+") -> str:
    """Build a regex capturing time, thread, level and logger. The message follows the match."""
    return rf"(?s)\A(\d\d:\d\d:\d\d\.\d{{3}}) \[(.*?)\] ({level}) +(?:([^\s-]\S*) )?- "


def split_fields(line: Column, pattern: str = layout_pattern()) -> Column:
    """Split a line into an array of the five ``FIELDS``, or of one element if no layout matches.

    The pattern is matched once and its groups are delimited by LF, which cannot occur in a line.
    This is three times faster than extracting each group separately.
    """
    return split(regexp_replace(line, pattern, "$1\n$2\n$3\n$4\n"), "\n", len(FIELDS))


def render_line(
    with_logger: bool = False, logger_width: int | None = LOGGER_WIDTH
) -> Column:
    """Format a log line from the ts, thread, level, message and (optionally) logger columns.

    Null fields render as ``null``. The level is padded to five characters and never truncated.
    """
    level = _null_to_string(col("level"))
    logger_name = (
        abbreviate_logger(col("logger"), logger_width)
        if logger_width
        else col("logger")
    )
    logger_cols = [_null_to_string(logger_name)] if with_logger else []
    return concat_ws(
        " ",
        format_time_of_day(col("ts")),
        concat(lit("["), _null_to_string(col("thread")), lit("]")),
        concat(level, repeat(lit(" "), _LEVEL_WIDTH - length(level))),
        *logger_cols,
        lit("-"),
        _null_to_string(col("message")),
    )


def abbreviate_logger(logger: Column, width: int = LOGGER_WIDTH) -> Column:
    """Abbreviate package names to their initials, left to right, until the name fits ``width``.

    The last segment is never abbreviated, so the result can still exceed ``width``.
    """

    def append_segment(acc: Column, package: Column) -> Column:
        segment = when(acc["excess"] > 0, substring(package, 1, 1)).otherwise(package)
        return struct(
            concat(acc["text"], segment, lit(".")).alias("text"),
            (acc["excess"] - length(package) + length(segment)).alias("excess"),
        )

    segments = split(logger, r"\.")
    packages = F.slice(segments, 1, size(segments) - 1)
    initial_value = struct(
        lit("").alias("text"), (length(logger) - width).alias("excess")
    )
    abbreviated = concat(
        aggregate(packages, initial_value, append_segment)["text"],
        substring_index(logger, ".", -1),
    )
    return when(length(logger) > width, abbreviated).otherwise(logger)


def _null_to_string(field: Column) -> Column:
    return coalesce(field, lit("null"))
