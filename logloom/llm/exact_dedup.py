"""Exact deduplication with deterministic block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id.
Pairs of adjacent ids are assigned ids in the same way, level by level, until each document has a
single content id (Karp, Miller and Rosenberg, 1972). Hashes are used only for partitioning.
Equality is decided by comparing the blocks themselves, so content ids cannot collide.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    substring,
    when,
)

from logloom.functions.draws import hash_to_index
from logloom.llm.corpus import ascii_lower, select_id_and_text, deduplicate_by_doc_id
from logloom.operators.groups import with_group_totals
from logloom.session import shuffle_partitions
from logloom.storage.workspace import materialize, scratch_folder

# A content id packs a rank (31 bits), its sort bucket (20 bits) and the level (5 bits).
_NUM_BUCKETS = 1 << 20
_MAX_LEVELS = 32
# Sample one in N documents to detect hot blocks. This affects only partition balance.
_HOT_KEY_SAMPLING_FACTOR = 16


def exact_duplicates(
    docs: DataFrame, ignore_case: bool = True, block_bytes: int = 1024
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept), marking each text's largest doc_id as kept.

    ``ignore_case`` applies to A-Z only. Null and empty texts are treated as equal, and texts of any
    length are compared in full. Rows with a null doc_id are dropped, and duplicate doc_ids keep
    the text that sorts last. Other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    if ignore_case:
        texts = texts.withColumn("text", ascii_lower(col("text")))
    groups = with_group_totals(
        assign_content_ids(texts, block_bytes),
        ["identity"],
        spread_by=["doc_id"],
        keep_id=(F.max, col("doc_id")),
        group_size=(F.sum, lit(1)),
    )
    is_kept = col("doc_id") == col("keep_id")
    return groups.select("doc_id", "keep_id", "group_size", is_kept.alias("kept"))


def assign_content_ids(texts: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return (doc_id, identity) for each text. Requires non-null texts and unique doc_ids.

    Within one call, two content ids are equal if and only if the texts are equal.
    """
    if block_bytes < 1:
        raise ValueError(f"block_bytes must be at least 1, got {block_bytes}")
    with scratch_folder(texts.sparkSession, "names") as scratch:
        blocks, finished = _split_into_blocks(texts, block_bytes), []
        for level in count():
            block_ids = materialize(_assign_block_ids(blocks), scratch)
            content_id = (col("name") * _MAX_LEVELS + level).alias("identity")
            finished.append(
                block_ids.filter(col("last_place") == 0).select("doc_id", content_id)
            )
            unfinished = block_ids.filter(col("last_place") > 0)
            if unfinished.isEmpty():
                break
            blocks = _pair_adjacent_ids(unfinished)
        return materialize(reduce(DataFrame.union, finished))


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return (doc_id, place, last_place, piece) per block. An empty text has one empty block."""
    last_index = floor(greatest(length("data") - 1, lit(0)) / block_bytes).cast("int")
    binary_texts = texts.select("doc_id", col("text").cast("binary").alias("data"))
    return binary_texts.withColumn(
        "place", explode(sequence(lit(0), last_index))
    ).select(
        "doc_id",
        "place",
        last_index.alias("last_place"),
        substring("data", col("place") * block_bytes + 1, block_bytes).alias("piece"),
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's blocks. A leftover last id is paired with null."""
    is_left = col("place") % 2 == 0
    pair = struct(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
    )
    parent_indices = (
        shiftright(column, 1).alias(column) for column in ("place", "last_place")
    )
    return block_ids.groupBy("doc_id", *parent_indices).agg(pair.alias("piece"))


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Replace each block with an id built from its bucket and rank, shuffling it only once.

    Hot blocks would skew their buckets, so they get negative ids from a small broadcast table
    instead, and their rows are distributed evenly.
    """
    is_cold = col("hot_name").isNull()
    content_bucket = when(is_cold, hash_to_index(_NUM_BUCKETS, col("piece")))
    salted_bucket = hash_to_index(_NUM_BUCKETS, col("doc_id"), col("place"))
    bucketed = blocks.join(
        broadcast(_assign_hot_block_ids(blocks)), "piece", "left"
    ).withColumns(
        {
            "bucket": content_bucket.otherwise(salted_bucket),
            "piece": when(is_cold, col("piece")),
        }
    )
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("piece")).cast("long")
    block_id = coalesce("hot_name", rank * _NUM_BUCKETS + col("bucket"))
    return bucketed.select("doc_id", "place", "last_place", block_id.alias("name"))


def _assign_hot_block_ids(blocks: DataFrame) -> DataFrame:
    """Assign negative ids to the most frequent blocks, at most two per shuffle partition.

    Any other block fills less than half a partition.
    """
    sampled = blocks.filter(hash_to_index(_HOT_KEY_SAMPLING_FACTOR, col("doc_id")) == 0)
    repeated = sampled.groupBy("piece").count().filter(col("count") > 1)
    max_hot_blocks = 2 * shuffle_partitions(blocks.sparkSession)
    hot_blocks = repeated.orderBy(desc("count"), "piece").limit(max_hot_blocks)
    return hot_blocks.select(
        "piece", (-1 - monotonically_increasing_id()).alias("hot_name")
    )
