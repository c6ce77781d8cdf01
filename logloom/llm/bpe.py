"""Byte-level BPE encoding and decoding, with merges applied at the corpus level.

Merges are never applied per document. Spark finds the corpus's distinct words and encodes the
recurring ones once, producing a size-bounded word cache. Texts are then encoded by cache lookup
without being shuffled. Rare words that miss the cache are encoded together in each batch.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, make_valid_utf8, octet_length

from logloom.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    iter_chunks,
    flatten_bytes,
    list_array,
)
from logloom.llm.corpus import BROADCAST_BYTES, select_id_and_text
from logloom.llm.merge_replay import Ranks, build_merge_table, apply_merges
from logloom.llm.pretokens import SPLIT_PATTERN, Splitter, make_splitter
from logloom.storage.workspace import materialize, scratch_folder

_CHUNK_BYTES = 1 << 21


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    decoded: bool = False,
    lexicon_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Tokenize documents into (doc_id, token_ids), encoding each ``pattern`` match separately.

    The ids are an array, or little-endian unsigned 32-bit integers if ``packed`` is set. There are
    no special tokens, and tied merges are applied leftmost first. ``lexicon_bytes`` caps the word
    cache size and affects only performance. ``decoded`` adds the same column as ``decode`` without
    starting a second Python process per task.

    Each input row produces one output row, including duplicates and rows with a null doc_id. Null
    and empty texts have no tokens, long texts and words are not truncated, and invalid UTF-8 is
    replaced with U+FFFD. Other columns are ignored, and empty input returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    split = make_splitter(pattern)
    vocabulary = sc.broadcast((ranks, build_merge_table(ranks)))
    word_cache = sc.broadcast(
        _build_word_cache(texts, split, vocabulary, lexicon_bytes)
    )

    def encode_batches(batches: Batches) -> Batches:
        cached_words, cached_ids = word_cache.value
        for batch in iter_chunks(batches, size=_CHUNK_BYTES):
            occurrences, word_offsets = split(batch["text"])
            words = occurrences.dictionary_encode()
            dictionary_ids = _encode_words(
                words.dictionary, cached_words, cached_ids, vocabulary
            )
            encoded = dictionary_ids.take(words.indices)
            offsets = encoded.offsets.to_numpy()[word_offsets]
            ids = (binary_array if packed else list_array)(
                encoded.values.to_numpy(), offsets
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})

    schema = f"doc_id long, token_ids {'binary' if packed else 'array<int>'}"
    if not decoded:
        return texts.mapInArrow(encode_batches, schema)
    tokens = sc.broadcast(_tokens_by_id(ranks))
    return texts.mapInArrow(
        lambda batches: _decode(encode_batches(batches), tokens),
        f"{schema}, decoded binary",
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` to bytes, adding or replacing ``decoded``.

    Null ids decode to empty bytes, and an out-of-vocabulary id fails the job.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(_tokens_by_id(ranks))
    df = encoded.drop("decoded")
    schema = f"{df.schema.toDDL()}, decoded binary"
    return df.mapInArrow(partial(_decode, tokens=tokens), schema)


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    by_id = {rank: token for token, rank in ranks.items()}
    return pa.array([by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary())


def _build_word_cache(
    texts: DataFrame, split: Splitter, vocabulary: Broadcast, max_bytes: int
) -> tuple[pa.Array, pa.Array]:
    """Return the words that occur in the most batches and their token ids, up to ``max_bytes``."""

    def extract_distinct_words(batches: Batches) -> Batches:
        for batch in iter_chunks(batches, size=_CHUNK_BYTES):
            yield pa.record_batch({"word": split(batch["text"])[0].unique()})

    def add_token_ids(batches: Batches) -> Batches:
        for batch in iter_chunks(batches, "word"):
            yield batch.append_column(
                "ids", _apply_bpe_merges(batch["word"], vocabulary)
            )

    counts = (
        texts.select("text")
        .mapInArrow(extract_distinct_words, "word binary")
        .groupBy("word")
        .count()
    )
    tier = floor(4 * log2("count")).alias("tier")
    with scratch_folder(texts.sparkSession, "words") as scratch:
        recurring = materialize(
            counts.filter(col("count") > 1).select("word", tier), scratch
        )
        # Each cache entry stores the word's bytes, at most one id per byte, and two offsets.
        tier_sizes = recurring.groupBy("tier").agg(
            F.sum(5 * octet_length("word").cast("long") + 8)
        )
        selected_tiers, total_bytes = [], 0
        for tier_id, tier_bytes in sorted(tier_sizes.collect(), reverse=True):
            total_bytes += tier_bytes
            if total_bytes <= max_bytes:
                selected_tiers.append(tier_id)
        selected_words = recurring.filter(col("tier").isin(selected_tiers)).select(
            "word"
        )
        table = selected_words.mapInArrow(
            add_token_ids, "word binary, ids array<int>"
        ).toArrow()
    return table["word"].combine_chunks(), table["ids"].combine_chunks().cast(
        pa.list_(pa.int32())
    )


def _encode_words(
    words: pa.Array, cached_words: pa.Array, cached_ids: pa.Array, vocabulary: Broadcast
) -> pa.Array:
    """Look up token ids for distinct words, applying BPE merges on cache misses."""
    indices = pc.index_in(cached_words, words)
    hits = indices.drop_null().to_numpy()
    misses = np.delete(np.arange(len(words)), hits)
    ids = [
        cached_ids.filter(indices.is_valid()),
        _apply_bpe_merges(words.take(misses), vocabulary),
    ]
    return pa.concat_arrays(ids).take(np.argsort(np.concatenate([hits, misses])))


def _apply_bpe_merges(words: pa.Array, vocabulary: Broadcast) -> pa.Array:
    return list_array(
        *apply_merges(words.cast(pa.binary()).to_pylist(), *vocabulary.value)
    )


def _decode(batches: Batches, tokens: Broadcast) -> Batches:
    for batch in iter_chunks(batches, "token_ids"):
        column = batch["token_ids"]
        if pa.types.is_list(column.type):
            ids = column.flatten()
            offsets = lengths_to_offsets(column.value_lengths().fill_null(0))
        else:
            data, byte_offsets = flatten_bytes(column)
            ids, offsets = data.view("<u4"), byte_offsets // 4
        token_bytes = tokens.value.take(ids)
        if token_bytes.null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, token_offsets = flatten_bytes(token_bytes)
        yield batch.append_column("decoded", binary_array(data, token_offsets[offsets]))
