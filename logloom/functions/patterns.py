"""Extract regex matches, exception classes and message templates from text."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_remove,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    try_reflect,
    when,
)

from logloom.functions.tokens import normalize_spaces

WILDCARD = "<*>"

_EXCEPTION_LINE_PATTERN = (
    r"\A(?:Caused by: )?([A-Za-z0-9_.$]+(?:Exception|Error))(?::|\z)"
)
# Possessive quantifiers and anchoring at the token start keep matching linear on very long tokens.
_TOKEN_WITH_DIGIT_PATTERN = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


def matches(text: Column, pattern: str | Column) -> Column:
    """Return all non-empty, non-overlapping matches (group 0) of a Java regex, left to right."""
    return array_remove(regexp_extract_all(text, lit(pattern), 0), "")


def max_text_length(texts: Column) -> Column:
    """Return the maximum string length in an array, in code points; null if the array is empty."""
    return array_max(transform(texts, length))


def longest_match_length(text: Column, pattern: str) -> Column:
    """Return the length of the longest non-empty match, or null if there is none."""
    return max_text_length(matches(text, pattern))


def is_valid_pattern(pattern: Column) -> Column:
    """Check whether the regex compiles on the JVM, where it will be evaluated."""
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    ).isNotNull()


def check_pattern(spark: SparkSession, pattern: str) -> None:
    """Raise ValueError unless ``pattern`` is a valid Java regular expression."""
    if not spark.range(1).select(is_valid_pattern(lit(pattern))).first()[0]:
        raise ValueError(f"not a valid regular expression: {pattern!r}")


def extract_exception_class(line: Column) -> Column:
    """The class named by a line such as ``Caused by: a.BException: why``; else null."""
    return when(
        line.rlike(_EXCEPTION_LINE_PATTERN),
        regexp_extract(line, _EXCEPTION_LINE_PATTERN, 1),
    )


def message_template(message: Column) -> Column:
    """Return the first line with spaces normalized and tokens with digits masked as ``<*>``."""
    first_line = substring_index(substring_index(message, "\n", 1), "\r", 1)
    return normalize_spaces(
        regexp_replace(first_line, _TOKEN_WITH_DIGIT_PATTERN, WILDCARD)
    )


def has_template(message: Column) -> Column:
    """Check whether ``message_template`` is non-empty, without the cost of computing it."""
    return message.rlike(r"\A *+[^\n\r]")
