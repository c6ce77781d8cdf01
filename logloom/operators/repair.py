"""Repair malformed timestamps in log lines so that reports pass in strict mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    substr,
    translate,
    when,
)

from logloom.functions.clock import VALID_TIME_PATTERN, is_valid_time
from logloom.functions.tokens import first_token, space_tokens
from logloom.settings import LEVELS
from logloom.sources.tables import LINE_KEY

VALID = "valid"
REPAIRED = "repaired"
SET_ASIDE = "set_aside"
OTHER = "other"

_WIDE_DIGITS = "０１２３４５６７８９"
_DIGITS = "0123456789"
# Allows leading spaces, a date prefix, dashes instead of colons, and missing milliseconds.
_MALFORMED_TIME_PATTERN = (
    r"\A *+(?:\d{4}-\d\d-\d\d )?(\d\d)[:-](\d\d)[:-](\d\d)(?:[.,](\d{3}))?[ \t]"
)


def repair_timestamps(
    lines: DataFrame,
    time_pattern: str = VALID_TIME_PATTERN,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Deduplicate lines and repair their timestamps, returning (file_id, byte_offset, status, line).

    A line is ``valid`` if its first token matches ``time_pattern``, and ``repaired`` if its prefix
    can be normalized to a matching ``HH:mm:ss.SSS``. Only repaired lines are modified. A line that
    cannot be repaired is ``set_aside`` if it contains a log level token, and ``other`` if not.
    """
    line = col("line")
    prefix = col("start")
    normalized_time = col("clock")
    prefix_pattern = _MALFORMED_TIME_PATTERN.replace(
        r"\d", f"[{_DIGITS}{_WIDE_DIGITS}]"
    )
    ascii_prefix = translate(
        regexp_extract(line, prefix_pattern, 0), _WIDE_DIGITS, _DIGITS
    )
    padded_time = rpad(
        regexp_replace(prefix, _MALFORMED_TIME_PATTERN, "$1:$2:$3.$4"), 12, "0"
    )
    is_repairable = (prefix != "") & is_valid_time(normalized_time, time_pattern)
    status = (
        when(prefix.isNull(), VALID)
        .when(is_repairable, REPAIRED)
        .when(arrays_overlap(space_tokens(line), lit(list(levels))), SET_ASIDE)
        .otherwise(OTHER)
    )
    repaired = when(
        is_repairable, concat_ws(" ", normalized_time, substr(line, length(prefix) + 1))
    )
    return (
        lines.select(*LINE_KEY, line)
        .distinct()
        .withColumn(
            "start", when(~is_valid_time(first_token(line), time_pattern), ascii_prefix)
        )
        .withColumn("clock", padded_time)
        .select(
            *LINE_KEY, status.alias("status"), repaired.otherwise(line).alias("line")
        )
    )
