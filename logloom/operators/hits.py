"""Extract level hits, the unit counted by the text reports.

A hit is a token that equals a log level name, at any position in the line. For example, ``INFO -
retry after ERROR`` has one hit for each level, and a level that appears twice counts as two hits.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, posexplode, when

from logloom.functions.tokens import (
    has_other_whitespace,
    space_tokens,
    whitespace_tokens,
)
from logloom.settings import LEVELS
from logloom.sources.tables import LINE_KEY


def extract_level_hits(
    lines: DataFrame,
    levels: Sequence[str] = LEVELS,
    tokenize: Callable[[Column], Column] = space_tokens,
) -> DataFrame:
    """Return one row per hit, with the input columns, token index ``token_no`` and ``level``."""
    tokens = posexplode(tokenize(col("line"))).alias("token_no", "level")
    return (
        _prefilter_by_level(lines, levels)
        .select("*", tokens)
        .filter(col("level").isin(*levels))
    )


def extract_distinct_hits(
    lines: DataFrame, *columns: Column | str, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Return ``level`` and the line-derived ``columns`` for each hit, deduplicating resent lines.

    The line text is dropped before deduplication, so only narrow rows are shuffled.
    """
    hits = extract_level_hits(lines, levels).select(
        *LINE_KEY, "token_no", "level", *columns
    )
    return hits.distinct().drop(*LINE_KEY, "token_no")


def extract_whitespace_hits(
    lines: DataFrame, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Return whitespace-delimited hits, with ``spaced`` flagging the space-delimited ones.

    This covers both tokenizations in one pass. Only the rare lines that contain a tab or a form
    feed are split a second time.
    """
    token = col("token")
    has_mixed_whitespace = col("mixed")
    tokens = (
        _prefilter_by_level(lines, levels)
        .withColumn("mixed", has_other_whitespace(col("line")))
        .withColumn("token", explode(space_tokens(col("line"))))
        .filter(has_mixed_whitespace | token.isin(*levels))
    )
    subtokens = when(has_mixed_whitespace, whitespace_tokens(token)).otherwise(
        array(token)
    )
    return (
        tokens.withColumn("level", explode(subtokens))
        .filter(col("level").isin(*levels))
        .withColumn("spaced", col("level") == token)
        .drop("mixed", "token")
    )


def _prefilter_by_level(lines: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Prefilter for a single level: most lines lack it, and ``contains`` is cheaper than split."""
    return lines.filter(col("line").contains(levels[0])) if len(levels) == 1 else lines
