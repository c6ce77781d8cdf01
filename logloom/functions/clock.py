"""Parse the time of day from log line prefixes and the date from file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    floor,
    regexp_extract,
    substring,
    timestamp_add,
    when,
)

from logloom.settings import INTERVAL_S, check_interval

SECONDS_PER_DAY = 86_400

# The interval reports accept any three pairs of digits as a time, so values can reach 99:99:99.
# This limits every per-bucket table to 362,440 rows per level.
LOOSE_TIME_PATTERN = "[0-9]{2}[^ ][0-9]{2}[^ ][0-9]{2}"
VALID_SECOND_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
VALID_TIME_PATTERN = VALID_SECOND_PATTERN + r"\.[0-9]{3}"


def has_time_prefix(line: Column) -> Column:
    """Check whether the line starts with a time in the loose format used by interval reports."""
    return line.rlike("^" + LOOSE_TIME_PATTERN)


def is_valid_time(token: Column, pattern: str = VALID_TIME_PATTERN) -> Column:
    """Check whether ``token`` fully matches ``pattern``, by default a valid ``HH:mm:ss.SSS``."""
    return token.rlike(rf"\A(?:{pattern})\z")


def second_of_day(line: Column) -> Column:
    """Parse the time prefix as seconds since midnight, without range checks; null if absent."""
    return when(has_time_prefix(line), _parse_seconds_of_day(line))


def seconds_to_bucket(seconds: Column, interval: int | Column) -> Column:
    """Return the index of the half-open interval containing ``seconds``, counted from midnight."""
    if isinstance(interval, int):
        check_interval(interval)
    return floor(seconds / interval)


def time_bucket(line: Column, interval: int = INTERVAL_S) -> Column:
    """Return the line's time-of-day bucket, regardless of date; null without a time prefix."""
    return seconds_to_bucket(second_of_day(line), interval)


def bucket_label(bucket: Column, interval: int | Column = INTERVAL_S) -> Column:
    """Format a bucket's start as unpadded ``H:M:S``, such as ``9:5:3``. Hours may exceed 23."""
    seconds = bucket * interval
    parts = (floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60)
    return concat_ws(":", *(part.cast("string") for part in parts))


def file_date(file_name: Column) -> Column:
    """Extract the date from a ``.yyyy-MM-dd.log`` file name suffix; null if absent or invalid."""
    return regexp_extract(
        file_name, r"\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.log\z", 1
    ).try_cast("date")


def millis_of_day(line: Column) -> Column:
    """Parse a leading ``HH:mm:ss.SSS`` as milliseconds since midnight; null if absent or invalid."""
    return when(
        line.rlike("^" + VALID_TIME_PATTERN),
        _parse_seconds_of_day(line) * 1000 + _parse_digits(line, 10, 3),
    )


def line_timestamp(day: Column, line: Column) -> Column:
    """Combine ``day`` and the line's time prefix into a TIMESTAMP_NTZ.

    Return null unless the line starts with a valid ``HH:mm:ss.SSS``.
    """
    return timestamp_add("MILLISECOND", millis_of_day(line), day.cast("timestamp_ntz"))


def interval_start_time(
    day: Column, line: Column, interval: int = INTERVAL_S
) -> Column:
    """Return the start of the line's interval on ``day``; null without a valid HH:mm:ss prefix."""
    seconds = seconds_to_bucket(_parse_seconds_of_day(line), interval) * interval
    start_ts = timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))
    return when(line.rlike("^" + VALID_SECOND_PATTERN), start_ts)


def _parse_seconds_of_day(line: Column) -> Column:
    return (
        _parse_digits(line, 1, 2) * 3600
        + _parse_digits(line, 4, 2) * 60
        + _parse_digits(line, 7, 2)
    )


def _parse_digits(line: Column, start: int, length: int) -> Column:
    return substring(line, start, length).try_cast("int")
