"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A
document span that contains enough of them must contain one of the first few, so only that prefix
is joined. Length and position filters leave a few candidate spans, which are verified word by word.

Texts are read once and never shuffled. A size-bounded Bloom filter locates likely benchmark
shingles, and the join runs on those occurrences and their surrounding words.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
)

from logloom.llm.arrays import Batches, iter_chunks
from logloom.llm.corpus import (
    ascii_lower,
    select_id_and_text,
    is_broadcastable,
    cast_to_schema,
    deduplicate_by_doc_id,
)
from logloom.llm.shingle_sets import build_shingle_sets
from logloom.llm.sieve import (
    create_bloom_filter,
    compute_slot_masks,
    probe_bloom_filter,
)
from logloom.llm.spans import merge_spans
from logloom.llm.words import (
    NOT_ALPHANUMERIC,
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    split_words,
)
from logloom.operators.groups import join_group_table
from logloom.storage.workspace import materialize, scratch_folder


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
    max_shift: int = 0,
) -> DataFrame:
    """Find word spans that match benchmark items and return (doc_id, n_words, spans, item_ids).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A span of
    that length matches if it contains at least a ``containment`` fraction of the window's shingles,
    each within ``max_shift`` words of its expected position. The defaults require a word-for-word
    copy. All matches count, including overlaps and ties. Spans use zero-based word offsets, and
    item ids are sorted as strings.

    Null texts have no words, and long texts are not truncated. Duplicate items count once, and an
    item with a null id can match but is not listed. Rows with a null doc_id are dropped, and
    duplicate doc_ids keep the text that sorts last. Other columns are ignored. An empty corpus
    returns no rows, and an empty benchmark produces no matches.
    """
    if (
        min(window_words, shingle_words) < 1
        or max_shift < 0
        or not 0 < containment <= 1
    ):
        raise ValueError(
            "lengths must be positive, and containment above 0 and at most 1"
        )
    width = min(shingle_words, window_words)
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    items = cast_to_schema(items, "benchmark").withColumn(
        "words", _split_words(ascii_lower(col("text")))
    )
    items = items.filter(F.size("words") > 0)
    with scratch_folder(docs.sparkSession, "occurrences") as scratch:
        windows = materialize(_windows(items, window_words), scratch)
        scanned = materialize(
            _scan_shingles(texts, items, width, window_words), scratch
        )
        occurrences = _with_shingles(scanned.filter(col("context").isNotNull()))
        threshold = Fraction(containment).limit_denominator(10**6)
        prefixes = materialize(
            _select_prefix_shingles(windows, occurrences, width, threshold), scratch
        )
        candidates = _join_prefixes(occurrences, prefixes)
        matches = materialize(
            _verify_candidates(_stretches(candidates, max_shift), max_shift), scratch
        )

        spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        matched_items = matches.select("doc_id", explode("item_ids").alias("item_id"))
        result = (
            scanned.filter(col("context").isNull())
            .select("doc_id", "n_words")
            .join(merge_spans(matches).groupBy("doc_id").agg(spans), "doc_id", "left")
            .join(matched_items.groupBy("doc_id").agg(item_ids), "doc_id", "left")
        )
        filled_columns = {
            name: coalesce(name, array()) for name in ("spans", "item_ids")
        }
        return materialize(result.withColumns(filled_columns))


def _windows(items: DataFrame, length: int) -> DataFrame:
    """Return (window, item_ids) for each distinct sliding window of space-joined words."""
    windows = items.select(
        "item_id", explode(_word_ngrams("words", length)).alias("window")
    )
    return windows.groupBy("window").agg(collect_set("item_id").alias("item_ids"))


def _scan_shingles(
    texts: DataFrame, items: DataFrame, width: int, window: int
) -> DataFrame:
    """Emit one row per likely benchmark shingle, plus one row with null context per text.

    ``context`` holds the words a window around the shingle could cover, starting at word ``first``.
    """
    item_lengths = F.size("words")
    widths, total_words = items.agg(
        collect_set(least(item_lengths, lit(width))), F.sum(item_lengths)
    ).first()
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_shingle_bloom_filter(items, width, total_words or 0)
    )

    def scan_batches(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            words = split_words(batch["text"], ALPHANUMERIC_TABLE)
            counts = pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": np.diff(words.bounds)}
            )
            zeros = np.zeros(len(batch), np.int64)
            yield _build_scan_batch(counts, zeros, zeros, zeros, [None] * len(batch))
            for size in widths:
                radius = window - size if size == width else 0
                yield _find_candidate_occurrences(
                    counts, words, bloom_filter.value, size, radius
                )

    schema = "doc_id long, n_words long, position long, width long, first long, context binary"
    return texts.mapInArrow(scan_batches, schema)


def _build_shingle_bloom_filter(
    items: DataFrame, width: int, num_shingles: int
) -> np.ndarray:
    bloom_filter = create_bloom_filter(num_shingles)
    num_slots = len(bloom_filter)

    def compute_masks(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            hashes = np.concatenate(
                build_shingle_sets(batch["text"], width, ALPHANUMERIC_TABLE)
            )
            slots, bits = compute_slot_masks(hashes, num_slots)
            yield pa.record_batch({"slot": slots, "bits": bits.view(np.int64)})

    masks = items.select("text").mapInArrow(compute_masks, "slot long, bits long")
    merged_masks = masks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter[merged_masks["slot"].to_numpy()] = (
        merged_masks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _find_candidate_occurrences(
    counts: pa.RecordBatch,
    words: TokenizedTexts,
    bloom_filter: np.ndarray,
    width: int,
    radius: int,
) -> pa.RecordBatch:
    hashes, offsets = words.grams(*range(width))
    hits = probe_bloom_filter(bloom_filter, hashes)
    rows = np.searchsorted(offsets, hits, side="right") - 1
    positions = hits - offsets[rows]
    base = words.bounds[rows]
    first_indices = np.maximum(positions - radius, 0)
    last_indices = (
        np.minimum(base + positions + width + radius, words.bounds[rows + 1]) - 1
    )
    contexts = [
        words.data[start:end]
        for start, end in zip(
            words.starts[base + first_indices], words.ends[last_indices]
        )
    ]
    return _build_scan_batch(
        counts.take(rows), positions, np.full(len(rows), width), first_indices, contexts
    )


def _build_scan_batch(
    counts: pa.RecordBatch,
    positions: np.ndarray,
    widths: np.ndarray,
    first_indices: np.ndarray,
    contexts: list[bytes | None],
) -> pa.RecordBatch:
    columns = [
        *counts.columns,
        positions,
        widths,
        first_indices,
        pa.array(contexts, pa.binary()),
    ]
    return pa.record_batch(
        columns, [*counts.column_names, "position", "width", "first", "context"]
    )


def _with_shingles(occurrences: DataFrame) -> DataFrame:
    tokenized = occurrences.withColumn(
        "context", _split_words(col("context").cast("string"))
    )
    return tokenized.withColumn(
        "shingle", array_join(_context_words("position", "width"), " ")
    )


def _select_prefix_shingles(
    windows: DataFrame, occurrences: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where a match may miss at most k."""
    tokenized = windows.withColumn("words", split("window", " "))
    exploded = posexplode(_word_ngrams("words", width)).alias("offset", "shingle")
    shingles = tokenized.select("window", exploded)
    frequencies = shingles.join(
        occurrences.groupBy("shingle").count(), "shingle", "left"
    )
    window_spec = Window.partitionBy("window")
    size = count("*").over(window_spec)
    ranked = frequencies.withColumns(
        {
            "rank": row_number().over(
                window_spec.orderBy(asc_nulls_first("count"), "offset")
            ),
            "size": size,
            "needed": ceil(size * threshold.numerator / threshold.denominator),
        }
    )
    in_prefix = col("rank") <= col("size") - col("needed") + 1
    prefixes = ranked.filter(in_prefix & col("count").isNotNull())
    return prefixes.drop("rank", "size").join(windows, "window")


def _join_prefixes(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on shingle, broadcasting the prefixes if they are small and salting hot keys if not."""
    text = concat("window", "shingle", array_join("item_ids", ""))
    if is_broadcastable(prefixes, 96 + octet_length(text) + 16 * F.size("item_ids")):
        return occurrences.join(broadcast(prefixes), "shingle")
    return join_group_table(
        occurrences, prefixes, "shingle", "count", ["doc_id", "position"]
    )


def _stretches(candidates: DataFrame, max_shift: int) -> DataFrame:
    """Generate spans that fit in the text and put the shingle within ``max_shift`` of its offset."""
    position = col("position")
    length = col("length")
    aligned_start = position - col("offset")
    min_start = greatest(
        aligned_start - max_shift, position + col("width") - length, lit(0)
    )
    max_start = least(aligned_start + max_shift, position, col("n_words") - length)
    return (
        candidates.withColumn("wanted", split("window", " "))
        .withColumn("length", F.size("wanted"))
        .filter(min_start <= max_start)
        .withColumn("start", explode(sequence(min_start, max_start)))
        .withColumn("stretch", _context_words("start", "length"))
    )


def _verify_candidates(spans: DataFrame, max_shift: int) -> DataFrame:
    """Return (doc_id, start, end, item_ids) for spans that meet the containment threshold."""
    width = col("width").cast("int")
    num_shingles = col("length") - width + 1

    def has_match(position: Column) -> Column:
        nearby = sequence(
            greatest(position - max_shift, lit(1)),
            least(position + max_shift, num_shingles),
        )
        shingle = F.slice("wanted", position, width)
        return exists(nearby, lambda start: F.slice("stretch", start, width) == shingle)

    num_matches = F.size(F.filter(sequence(lit(1), num_shingles), has_match))
    end = (col("start") + col("length")).alias("end")
    return spans.filter(num_matches >= col("needed")).select(
        "doc_id", "start", end, "item_ids"
    )


def _split_words(lowercase_text: Column) -> Column:
    return array_remove(split(lowercase_text, f"{NOT_ALPHANUMERIC}+"), "")


def _word_ngrams(words_col: str, length: int) -> Column:
    """Build space-joined n-grams of ``length`` words. Shorter inputs produce a single n-gram."""
    starts = sequence(lit(1), greatest(F.size(words_col) - length + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, length), " ")
    )


def _context_words(start_col: str, length_col: str) -> Column:
    position = col(start_col) - col("first") + 1
    return F.slice("context", position.cast("int"), col(length_col).cast("int"))
