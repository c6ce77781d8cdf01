"""Language identification with a mixture model, based on Lui, Lau and Baldwin (2014).

Each language is a distribution over hashed byte n-grams, counted over all training texts. A text
is split into short segments, each assumed to be in one language. Expectation-maximisation estimates
the language proportions, and a penalty for each additional language determines which are selected.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit

from logloom.llm.arrays import (
    Batches,
    as_bytes,
    lengths_to_offsets,
    iter_chunks,
    list_array,
    ranges,
    sliding_longs,
)
from logloom.llm.corpus import select_id_and_text, cast_to_schema
from logloom.llm.words import GOLDEN_RATIO, build_translation_table

UNDETERMINED = "und"

_LETTERS = build_translation_table(r"[\x00-\x60\x7B-\x7F]")
_NGRAM_ORDERS = (1, 2, 3, 4)
_HASH_BITS = 18
_SEGMENT_BYTES = 32
_SMOOTHING = 0.01
_EM_STEPS = 15
_LANGUAGE_BATCH_SIZE = 32


@dataclass(frozen=True)
class LanguageModel:
    """Language log-priors and a log-weight matrix of hashed n-grams (rows) by language (columns)."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def fit_languages(docs: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit a language identification model from the n-gram counts of (text, lang) rows.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. The
    model uses 1 MB per language. Raises ValueError if there are more than ``max_languages``.
    """
    labelled = cast_to_schema(docs, "documents", "text", "lang").dropna()
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(totals["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((1 << _HASH_BITS, len(languages)), np.float32)
    counts[totals["gram"].to_numpy(), lang_indices] = totals["n"].to_numpy()

    lang_totals = counts.sum(axis=0, dtype=np.float64)
    seen = counts.any(axis=1)
    frequencies = counts[seen] / lang_totals.astype(np.float32)
    # Smooth towards the mean over languages to avoid bias, even if one has little training text.
    background = frequencies.sum(axis=1, keepdims=True) / max(len(languages), 1)
    counts[seen] = np.log(frequencies / background + _SMOOTHING)
    return LanguageModel(languages, np.log(lang_totals / lang_totals.sum()), counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Predict each document's languages and return (doc_id, lang_pred, score, languages).

    ``languages`` lists (lang, share) by descending share. Each additional language must improve
    the log-likelihood by ``penalty`` times the log of the segment count. ``score`` is the top
    language's share, or its posterior probability if it is the only one. Ties are broken by
    language name. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    the model is empty. Long texts are not truncated, and a text may contain every model language.

    Each input row produces one output row, including duplicates and rows with a null doc_id. Other
    columns are ignored, and empty input returns no rows.
    """
    names = pa.array(model.languages, pa.string())
    priors = model.priors
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def predict_batches(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            shares = np.zeros((len(batch), len(names)))
            scores = np.zeros(len(batch))
            rows = np.flatnonzero(pc.match_substring_regex(batch["text"], r"\pL"))
            if len(rows) and len(names):
                log_likelihoods, offsets = _segment_log_likelihoods(
                    batch["text"].take(rows), weights.value
                )
                mixtures, scores[rows] = _select_languages(
                    log_likelihoods, offsets, priors, penalty
                )
                shares[rows] = mixtures.T
            languages = _build_language_lists(shares, names)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "found": languages}
            )

    schema = (
        "doc_id long, score double, found array<struct<lang: string, share: double>>"
    )
    top_language = coalesce(get("found", 0)["lang"], lit(UNDETERMINED)).alias(
        "lang_pred"
    )
    predictions = select_id_and_text(docs).mapInArrow(predict_batches, schema)
    return predictions.select(
        "doc_id", top_language, "score", col("found").alias("languages")
    )


def _segment_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return each text's space-separated words padded to whole segments, plus segment offsets."""
    padded = []
    for text in as_bytes(texts):
        words = b" ".join(
            [b"", *text.translate(_LETTERS).split(), b" " * max(_NGRAM_ORDERS)]
        )
        padded.append(words + b" " * (-len(words) % _SEGMENT_BYTES))
    offsets = lengths_to_offsets([len(text) // _SEGMENT_BYTES for text in padded])
    return b"".join([b" " * 7, *padded]), offsets


def _hash_ngrams(data: bytes) -> Iterator[np.ndarray]:
    """For each order, yield the hashes of the n-grams ending at each byte after the first seven."""
    longs = sliding_longs(data).copy()
    for order in _NGRAM_ORDERS:
        hashes = (longs >> 64 - 8 * order | np.uint64(order << 56)) * GOLDEN_RATIO
        yield (hashes >> 64 - _HASH_BITS).view(np.int64)


def _count_ngrams(batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(1 << _HASH_BITS, np.int64))
    padding_hashes = np.concatenate(list(_hash_ngrams(b" " * 8)))

    def flush() -> Batches:
        while counts:
            lang, totals = counts.popitem()
            totals[padding_hashes] = 0
            ngrams = np.flatnonzero(totals)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams,
                    "n": totals[ngrams],
                }
            )

    for batch in iter_chunks(batches):
        for lang in batch["lang"].unique().to_pylist():
            data, _ = _segment_texts(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            for ngrams in _hash_ngrams(data):
                np.add.at(counts[lang], ngrams, 1)
            if len(counts) > _LANGUAGE_BATCH_SIZE:
                yield from flush()
    yield from flush()


def _segment_log_likelihoods(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods by language and segment, and each text's segment offsets."""
    data, offsets = _segment_texts(texts)
    total = np.zeros((offsets[-1], weights.shape[1]), np.float32)
    for ngrams in _hash_ngrams(data):
        for position in range(_SEGMENT_BYTES):
            total += weights.take(ngrams[position::_SEGMENT_BYTES], axis=0)
    # Normalise because overlapping n-grams count each byte sum(_NGRAM_ORDERS) times.
    return np.ascontiguousarray(total.T, np.float64) / sum(_NGRAM_ORDERS), offsets


def _select_languages(
    log_likelihoods: np.ndarray, offsets: np.ndarray, priors: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select languages by penalised likelihood and return shares by language and text, and scores.

    The candidates are the best single language and the top k languages (k >= 2) of the full
    mixture. The full mixture's likelihood is an upper bound on theirs, so most texts are pruned
    without fitting the smaller mixtures.
    """
    log_likelihoods = log_likelihoods - log_likelihoods.max(axis=0)
    likelihoods = np.exp(log_likelihoods)
    lengths = np.diff(offsets)
    single_loglik = np.add.reduceat(log_likelihoods, offsets[:-1], axis=1)
    logits = single_loglik + priors[:, None]
    shares = np.eye(len(priors))[:, logits.argmax(axis=0)]
    best_loglik = single_loglik.max(axis=0)
    scores = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)

    full_mixture, upper_bound = _fit_mixture(
        likelihoods, offsets, np.ones(single_loglik.shape, bool)
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    for k in range(2, len(priors) + 1):
        cost = penalty * (k - 1) * np.log1p(lengths)
        active = np.flatnonzero(upper_bound - cost > best_loglik)
        if not len(active):
            break
        active_likelihoods = likelihoods[:, ranges(offsets[active], lengths[active])]
        mixture, loglik = _fit_mixture(
            active_likelihoods,
            lengths_to_offsets(lengths[active]),
            ranks[:, active] < k,
        )
        is_better = loglik - cost[active] > best_loglik[active]
        improved = active[is_better]
        shares[:, improved], best_loglik[improved] = (
            mixture[:, is_better],
            loglik[is_better] - cost[improved],
        )
        scores[improved] = mixture[:, is_better].max(axis=0)
    return shares, scores


def _fit_mixture(
    likelihoods: np.ndarray, offsets: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return its shares and log-likelihood."""
    shares = allowed / allowed.sum(axis=0)
    lengths = np.diff(offsets)
    for _ in range(_EM_STEPS):
        joint = np.repeat(shares, lengths, axis=1) * likelihoods
        marginal = joint.sum(axis=0)
        shares = np.add.reduceat(joint / marginal, offsets[:-1], axis=1) / lengths
    return shares, np.add.reduceat(np.log(marginal), offsets[:-1])


def _build_language_lists(shares: np.ndarray, names: pa.Array) -> pa.Array:
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    present = sorted_shares > 0
    fields = [names.take(order[present]), pa.array(sorted_shares[present])]
    return list_array(
        pa.StructArray.from_arrays(fields, ["lang", "share"]),
        lengths_to_offsets(present.sum(axis=1)),
    )
