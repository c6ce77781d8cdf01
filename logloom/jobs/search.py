"""Search jobs that use partition pruning and an inverted index to avoid full scans."""

import datetime as dt
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from logloom.operators.search import (
    POSTING_SCHEMA,
    search_lines_in_time_range,
    find_lines_with_all_words,
    tokenize_query,
    build_word_postings,
)
from logloom.settings import MARKER_PATTERN
from logloom.storage.day_store import DayPartitionedTable

_WORD_SHARDS = 32
# Keep Parquet pages small, since a search reads at least one page from every file it opens.
_PAGE_SIZE_BYTES = 1 << 13


def search_time_range(
    table: DayPartitionedTable,
    start: dt.datetime,
    end: dt.datetime,
    pattern: str = MARKER_PATTERN,
) -> DataFrame:
    """Return lines matching ``pattern`` in ``[start, end)``, reading only those days' partitions."""
    last_day = (end - dt.timedelta(microseconds=1)).date()
    return search_lines_in_time_range(
        table.read(start.date(), last_day), start, end, pattern
    )


def build_word_index(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with an inverted index of every word in ``lines``.

    Postings are partitioned by word hash, so a search reads only the shards for its words. Files
    are sorted by word, so Parquet statistics let a search skip all but the few pages it needs.

    Postings are several times larger than their source lines, so they are not shuffled: each task
    writes its own file to every shard, and very common words stay spread across all tasks.
    """
    shard = crc32(col("word").cast("binary")) % _WORD_SHARDS
    postings = (
        build_word_postings(lines)
        .withColumn("shard", shard)
        .sortWithinPartitions("shard", "word")
    )
    writer = postings.write.mode("overwrite").option(
        "parquet.page.size", _PAGE_SIZE_BYTES
    )
    writer.option("partitionOverwriteMode", "static").parquet(path, partitionBy="shard")


def search_word_index(
    spark: SparkSession, path: str, queries: Sequence[str]
) -> DataFrame:
    """Find the lines that contain all the words of each query, using only the index."""
    words = {word for query in queries for word in tokenize_query(query)}
    shards = sorted({zlib.crc32(word.encode()) % _WORD_SHARDS for word in words})
    postings = spark.read.schema(f"{POSTING_SCHEMA}, shard INT").parquet(path)
    return find_lines_with_all_words(
        postings.filter(col("shard").isin(shards)), queries
    )
