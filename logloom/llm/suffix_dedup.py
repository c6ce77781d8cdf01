"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts its suffixes into front-coded runs, one per bucket, which Spark then shuffles. Loser
trees merge each bucket's runs into one partition of a sparse suffix array, along with the longest
common prefix lengths used to detect repeats. Suffixes are bucketed by a hash of their leading
bytes, so suffixes of identical substrings always land in the same bucket.

Suffixes are deduplicated before the shuffle and between merges. To limit skew, prefixes shared by
many distinct suffixes, such as those at boilerplate boundaries, are partitioned by longer keys.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    octet_length,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
)

from logloom.llm.arrays import Batches, as_bytes, iter_chunks
from logloom.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_doc_id,
)
from logloom.llm.sorted_runs import (
    MAX_SUFFIX_LENGTH,
    Suffix,
    encode_run,
    merge_runs,
    train_run_dictionary,
)
from logloom.llm.spans import merge_spans
from logloom.llm.sparse_suffixes import (
    Span,
    extract_anchored_suffixes,
    key_lengths,
    assign_suffix_keys,
    iter_repeated_spans,
    deduplicate_suffixes,
)
from logloom.session import shuffle_partitions
from logloom.storage.workspace import materialize

# Fraction of documents sampled to detect hot keys. Affects only partition balance.
_KEY_SAMPLE_FRACTION = 1 / 16
# Training samples for the compression dictionary, at most 2.6 MB. They affect only run size.
_NUM_SAMPLE_SUFFIXES = 10_000
_SAMPLE_SUFFIX_BYTES = 256


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, **tuning_options: int
) -> DataFrame:
    """Remove the spans found by ``find_repeats``, returning (doc_id, n_bytes, removed, kept).

    ``kept`` is binary because a span boundary may split a multi-byte character. Null text is
    treated as empty, and texts shorter than ``min_bytes`` are unchanged. Every occurrence is
    removed, so no tie-breaking is needed. Rows with a null doc_id are dropped, and rows sharing a
    doc_id are deduplicated by keeping the maximum text. Other columns are ignored, and empty input
    produces no rows.
    """
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    spans = sort_array(collect_list(struct("start", "end"))).alias("removed")
    spans_by_doc = materialize(
        find_repeats(texts, min_bytes, **tuning_options).groupBy("doc_id").agg(spans)
    )
    texts_with_spans = texts.join(
        broadcast_if_small(spans_by_doc, 48 + 32 * size("removed")), "doc_id", "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts_with_spans.mapInArrow(_remove_spans_from_batches, schema)


def find_repeats(
    texts: DataFrame,
    min_bytes: int = 200,
    suffixes_at_once: int = 100_000,
    fan_in: int = 256,
) -> DataFrame:
    """Return maximal spans (doc_id, start, end) covered by repeats of at least ``min_bytes``.

    Texts of any length are read in full as UTF-8, and their IDs must be unique. Repeats may overlap
    or occur within one document, but never cross document boundaries. Each task holds about
    ``suffixes_at_once`` suffixes in memory and merges ``fan_in`` runs at a time. Neither setting
    affects the result.
    """
    if not 1 <= min_bytes <= MAX_SUFFIX_LENGTH:
        raise ValueError(
            f"min_bytes must be from 1 to {MAX_SUFFIX_LENGTH}, got {min_bytes}"
        )
    if suffixes_at_once < 1 or fan_in < 2:
        raise ValueError("suffixes_at_once must be at least 1, and fan_in at least 2")
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_texts, total_bytes = texts.agg(F.count("*"), F.sum(octet_length("text"))).first()
    dictionary = train_run_dictionary(_sample_suffixes(texts, n_texts))
    expected_suffixes = (
        2 * (total_bytes or 1) / (min_bytes - key_lengths(min_bytes)[0] + 2)
    )
    build_runs = partial(
        _build_sorted_runs,
        window=min_bytes,
        at_once=suffixes_at_once,
        crowded=_find_hot_keys(texts, min_bytes, suffixes_at_once),
        buckets=n_partitions
        * math.ceil(expected_suffixes / suffixes_at_once / n_partitions),
        dictionary=dictionary,
    )
    runs = texts.mapInArrow(build_runs, "bucket long, run binary, repeats binary")
    partitioned_runs = runs.repartitionById(
        n_partitions, (col("bucket") % n_partitions).cast("int")
    )
    merge = partial(
        _merge_buckets, window=min_bytes, fan_in=fan_in, dictionary=dictionary
    )
    schema = "doc_id long, start long, end long"
    return merge_spans(
        partitioned_runs.sortWithinPartitions("bucket").mapInArrow(merge, schema)
    )


def _sample_suffixes(texts: DataFrame, n_texts: int) -> list[Suffix]:
    """Sample texts across the corpus and return a truncated suffix from the midpoint of each."""
    midpoint = shiftright(octet_length("text"), 1)
    excerpt = substring(col("text").cast("binary"), midpoint + 1, _SAMPLE_SUFFIX_BYTES)
    sampled = texts.sample(
        _NUM_SAMPLE_SUFFIXES / max(n_texts, _NUM_SAMPLE_SUFFIXES), seed=0
    ).filter(midpoint > 0)
    rows = sampled.select(excerpt, "doc_id", midpoint).take(_NUM_SAMPLE_SUFFIXES)
    return [
        (bytes(suffix_bytes), b"", doc_id, position)
        for suffix_bytes, doc_id, position in rows
    ]


def _find_hot_keys(texts: DataFrame, window: int, at_once: int) -> list[set[int]]:
    """Return each level's keys estimated to fill a quarter of a bucket (at most four per bucket)."""
    hot_keys: list[set[int]] = []

    def hash_suffixes(batches: Batches) -> Batches:
        for suffixes, _ in _iter_deduplicated_chunks(batches, window, at_once):
            rows = [
                (key_hash, zlib.crc32(suffix[1] + suffix[0]))
                for level, key_hash, suffix in assign_suffix_keys(
                    suffixes, window, hot_keys
                )
                if level == len(hot_keys)
            ]
            yield _to_int64_batch(rows, "key_hash", "content")

    for _ in key_lengths(window)[1:]:
        sampled_keys = texts.sample(_KEY_SAMPLE_FRACTION, seed=0).mapInArrow(
            hash_suffixes, "key_hash long, content long"
        )
        distinct_counts = sampled_keys.distinct().groupBy("key_hash").count()
        hot_key_rows = distinct_counts.filter(
            col("count") > max(at_once / 4 * _KEY_SAMPLE_FRACTION, 1)
        ).collect()
        if not hot_key_rows:
            break
        hot_keys.append({row.key_hash for row in hot_key_rows})
    return hot_keys


def _iter_deduplicated_chunks(
    batches: Batches, window: int, at_once: int
) -> Iterator[tuple[list[Suffix], list[Span]]]:
    """Yield a task's suffixes in bounded, deduplicated chunks, each with its duplicate spans."""
    suffixes = chain.from_iterable(
        extract_anchored_suffixes(doc_id, text, window)
        for batch in iter_chunks(batches)
        for doc_id, text in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"]))
    )
    for first in suffixes:
        repeats: list[Span] = []
        chunk = deduplicate_suffixes(
            chain([first], islice(suffixes, at_once - 1)), repeats
        )
        yield chunk, repeats
        chunk.clear()


def _build_sorted_runs(
    batches: Batches,
    window: int,
    at_once: int,
    crowded: list[set[int]],
    buckets: int,
    dictionary: bytes,
) -> Batches:
    """Yield (bucket, run, repeats) batches, spreading known repeated spans evenly across rows."""
    for suffixes, repeats in _iter_deduplicated_chunks(batches, window, at_once):
        keyed_suffixes = assign_suffix_keys(suffixes, window, crowded)
        for first in keyed_suffixes:
            by_bucket = defaultdict(list)
            for _, key_hash, suffix in chain(
                [first], islice(keyed_suffixes, 2 * at_once)
            ):
                by_bucket[key_hash % buckets].append(suffix)
            spans, bucket_ids = np.array(repeats, "<i8"), list(by_bucket)
            repeats.clear()
            runs = [
                encode_run(sorted(by_bucket.pop(bucket)), dictionary)
                for bucket in bucket_ids
            ]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "run": runs,
                    "repeats": [
                        part.tobytes()
                        for part in np.array_split(spans, len(bucket_ids))
                    ],
                }
            )


def _merge_buckets(
    batches: Batches, window: int, fan_in: int, dictionary: bytes
) -> Batches:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in iter_chunks(batches, "run")
    )
    for _, bucket_rows in groupby(rows, key=itemgetter("bucket")):
        tiers, repeats = defaultdict(list), []
        for row in bucket_rows:
            repeats += np.frombuffer(row["repeats"], "<i8").reshape(-1, 3).tolist()
            tiers[0].append(row["run"])
            for tier in count():
                if len(tiers[tier]) < fan_in:
                    break
                merged = (
                    suffix for _, suffix in merge_runs(tiers.pop(tier), dictionary)
                )
                tiers[tier + 1].append(
                    encode_run(deduplicate_suffixes(merged, repeats), dictionary)
                )
                yield _to_int64_batch(repeats, "doc_id", "start", "end")
                repeats = []
        repeats += iter_repeated_spans(
            merge_runs(list(chain(*tiers.values())), dictionary), window
        )
        yield _to_int64_batch(repeats, "doc_id", "start", "end")


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in iter_chunks(batches):
        texts, removed = as_bytes(batch["text"]), batch["removed"].fill_null([])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "removed": removed,
                "kept": list(map(_remove_spans, texts, removed.to_pylist())),
            }
        )


def _remove_spans(text: bytes, spans: Iterable[dict]) -> bytes:
    offsets = [
        0,
        *chain.from_iterable((span["start"], span["end"]) for span in spans),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(offsets[0::2], offsets[1::2]))


def _to_int64_batch(rows: list[tuple], *column_names: str) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return pa.record_batch(dict(zip(column_names, columns)))
