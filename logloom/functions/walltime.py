"""Arithmetic on TIMESTAMP_NTZ values that never passes through the session's time zone.

``date_trunc``, ``date_format`` and ``timestamp_diff`` first cast to a zoned timestamp, which moves
wall times that fall near a daylight saving change. These helpers do not.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    hour,
    lit,
    rpad,
    substring,
    substring_index,
    timestamp_add,
    unix_date,
    unix_micros,
    window,
)

MINUTE = dt.timedelta(minutes=1)
HOUR = dt.timedelta(hours=1)

_EPOCH = dt.datetime(1970, 1, 1)


def timestamp_ntz_literal(moment: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def format_duration(span: dt.timedelta) -> str:
    """``span`` in the form that windows and triggers take."""
    return f"{span // dt.timedelta(milliseconds=1)} milliseconds"


def floor_time(ts: Column, width: dt.timedelta) -> Column:
    """Start of the slot of this width that holds ``ts``. Rows where ``ts`` is null are dropped."""
    return window(ts, format_duration(width))["start"]


def micros_between(start: Column, end: Column) -> Column:
    """``end`` minus ``start`` in microseconds."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_minute(ts: Column) -> Column:
    """Number of the calendar minute that holds ``ts``, counted from 1970."""
    return (
        unix_date(ts.cast("date")).cast("bigint") * 1440 + hour(ts) * 60 + F.minute(ts)
    )


def minute_start(minute: Column) -> Column:
    """The wall time at which an ``epoch_minute`` begins."""
    return timestamp_add("MINUTE", minute, timestamp_ntz_literal(_EPOCH))


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """The wall time of an instant in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )


def format_time_of_day(ts: Column) -> Column:
    """The time of day as ``HH:mm:ss.SSS``, cut to milliseconds."""
    time = substring_index(ts.cast("string"), " ", -1)
    return concat(substring(time, 1, 8), lit("."), rpad(substring(time, 10, 3), 3, "0"))
