"""Search log lines by pattern and time range, or by keyword. Resent lines are deduplicated."""

import datetime as dt
import math
import re
from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    inline,
    lit,
    lower,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from logloom.functions.clock import file_date, line_timestamp
from logloom.functions.tokens import ASCII_WORD_PATTERN, ascii_words
from logloom.functions.walltime import timestamp_ntz_literal
from logloom.session import advisory_partition_bytes, estimate_num_tasks
from logloom.settings import MARKER_PATTERN
from logloom.sources.tables import LINE_KEY

POSTING_SCHEMA = "word STRING, file_id BIGINT, byte_offset BIGINT, n BIGINT"

# When sizing partitions, this many bytes of text count as one additional narrow row.
_BYTES_PER_ROW = 64
# A word averages about six bytes of text, and its posting adds three 8-byte integers.
_POSTING_BYTES_PER_TEXT_BYTE = 5


def search_lines_in_time_range(
    lines: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    pattern: str = MARKER_PATTERN,
) -> DataFrame:
    """Return lines matching ``pattern`` from ``start`` (inclusive) to ``end`` (exclusive).

    Returns (file_id, byte_offset, host_id, ts, line). Lines with no valid date or time are dropped.
    """
    ts = line_timestamp(file_date(col("file_name")), col("line")).alias("ts")
    matching = lines.filter(col("line").rlike(pattern)).select(
        *LINE_KEY, "host_id", ts, "line"
    )
    in_range = (col("ts") >= timestamp_ntz_literal(start)) & (
        col("ts") < timestamp_ntz_literal(end)
    )
    return matching.filter(in_range).distinct()


def build_word_postings(lines: DataFrame) -> DataFrame:
    """Build inverted index postings with per-line word counts: (word, file_id, byte_offset, n).

    Words are lowercased runs of ASCII letters. An initial scan measures the input to bound the
    partition size of the deduplication shuffle. Words are then counted within each line, and each
    partition's postings are small enough to sort and write without another shuffle.
    """
    spark, line = lines.sparkSession, col("line")
    n_lines, n_bytes = lines.agg(
        F.count("*"), zeroifnull(F.sum(octet_length(line)))
    ).first()
    num_partitions = max(
        estimate_num_tasks(spark, n_lines + n_bytes // _BYTES_PER_ROW),
        math.ceil(
            n_bytes * _POSTING_BYTES_PER_TEXT_BYTE / advisory_partition_bytes(spark)
        ),
    )
    repartitioned = lines.select(*LINE_KEY, line).repartition(num_partitions, *LINE_KEY)
    words = sort_array(transform(ascii_words(line), lower)).alias("words")
    deduplicated = repartitioned.dropDuplicates(list(LINE_KEY)).select(*LINE_KEY, words)
    postings = deduplicated.select(*LINE_KEY, inline(_count_sorted_words(col("words"))))
    return postings.select("word", *LINE_KEY, "n")


def _count_sorted_words(words: Column) -> Column:
    """Run-length encode a sorted array of words as (word, n) structs."""
    boundaries = transform(
        words, lambda word, i: when(~word.eqNullSafe(get(words, i + 1)), i)
    )

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, run_index: Column) -> Column:
            n = end - coalesce(get(run_ends, run_index - 1), lit(-1))
            return struct(get(words, end).alias("word"), n.cast("bigint").alias("n"))

        return transform(run_ends, encode_run)

    # Wrap the run ends in an array so they are evaluated once rather than once per run.
    return transform(array(array_compact(boundaries)), encode_runs)[0]


def tokenize_query(query: str) -> list[str]:
    """Return the distinct words of a query, normalized to match the postings."""
    return sorted({word.lower() for word in re.findall(ASCII_WORD_PATTERN, query)})


def find_lines_with_all_words(postings: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Find lines with every word of a query: (search, file_id, byte_offset, n_occurrences)."""
    query_words = {query: tokenize_query(query) for query in queries}
    if not query_words or not all(query_words.values()):
        raise ValueError("every search needs at least one word of ASCII letters")

    def build_result(query: str) -> Column:
        counts = [
            F.sum(when(col("word") == word, col("n"))) for word in query_words[query]
        ]
        has_all_words = reduce(and_, (count > 0 for count in counts))
        occurrences = when(has_all_words, reduce(add, counts).cast("int"))
        return struct(lit(query).alias("search"), occurrences.alias("n_occurrences"))

    candidates = postings.filter(
        col("word").isin(*sorted(set().union(*query_words.values())))
    )
    # Repartition first: a line's postings span files, so map-side aggregation only wastes memory.
    candidates = candidates.repartition(
        estimate_num_tasks(postings.sparkSession, candidates.count()), *LINE_KEY
    )
    per_line = candidates.groupBy(*LINE_KEY).agg(
        array(*map(build_result, query_words)).alias("outcomes")
    )
    matching = per_line.select(*LINE_KEY, inline("outcomes")).dropna()
    return matching.select("search", *LINE_KEY, "n_occurrences")
