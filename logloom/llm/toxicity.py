"""Toxicity classification with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are binary indicators of hashed word n-grams and skip-grams, so an insult has the same
weight regardless of text length. Word stems are also included, so the model generalizes to rare
forms of an insult. Each feature is scaled by its log-count ratio between the two labels (Wang and
Manning, 2012). Learning rates are per coordinate, and L1 regularization keeps the model sparse.
Only non-zero weights are broadcast.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from logloom.llm.arrays import (
    Batches,
    iter_chunks,
    distinct,
    list_array,
    run_offsets,
    sigmoid,
)
from logloom.llm.corpus import select_id_and_text
from logloom.llm.sieve import (
    create_bloom_filter,
    compute_slot_masks,
    probe_bloom_filter,
)
from logloom.llm.training import (
    TrainingSample,
    draw_stratified_sample,
    fit_with_parameter_averaging,
)
from logloom.llm.words import ALPHANUMERIC_TABLE, split_words
from logloom.storage.arrays import StoredArray, store_array
from logloom.storage.paths import Location
from logloom.storage.workspace import scratch_folder

# Word offsets for each feature type: unigrams, bigrams and 1-skip bigrams.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Prefix lengths for language-independent stemming by truncation.
_STEM_BYTES = (4, 6, 8)
_MIN_DOC_FREQUENCY = 2
_DEFAULT_LOG_ODDS = -10.0


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-proximal hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    ``l1`` and ``l2`` are the regularization strengths for one pass over the whole sample.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    rounds: int = 5
    passes: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted 64-bit feature hashes, their non-zero weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 10_000,
    settings: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_per_label`` texts per label.

    ``labels`` has columns (doc_id, label). Every feature that occurs in more than one sampled text
    gets its own coordinate, and L1 regularization selects among them. Null labels are ignored. If
    there are no toxic examples, the model scores every text close to 0.
    """
    with scratch_folder(docs.sparkSession, "toxicity") as scratch:
        sample = draw_stratified_sample(docs, labels, max_per_label, scratch)
        if not sample.drawn[1]:
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), _DEFAULT_LOG_ODDS)
        features, scales = _select_frequent_features(sample)
        uri = Location(docs.sparkSession, scratch).canonical()
        stored_features = store_array(features, uri)

        def encode(batches: Batches) -> Batches:
            matcher = _FeatureMatcher(stored_features.read())
            for batch in iter_chunks(batches):
                rows, feature_indices = matcher.find(batch["text"])
                coords = list_array(
                    feature_indices, np.searchsorted(rows, np.arange(len(batch) + 1))
                )
                yield batch.drop_columns("text").append_column("coordinates", coords)

        examples = sample.rows.mapInArrow(
            encode, "draw long, label int, coordinates array<long>"
        )
        # The last coordinate is the bias, which is active in every example and not regularized.
        values = np.append(scales, 1.0)
        reg_scale = np.append(np.full(len(scales), 1 / sample.shards), 0.0)
        terms = store_array(np.stack([values, reg_scale]), uri)
        train_fn = partial(
            _train_shard, terms=terms, prior=sample.log_odds, settings=settings
        )
        initial_state = np.zeros((2, len(values)))
        state = fit_with_parameter_averaging(
            examples,
            sample.shards,
            initial_state,
            train_fn,
            settings.rounds,
            through_files=True,
        )
    weights = values * _compute_ftrl_weights(
        *state, reg_scale * settings.rounds * settings.passes, settings
    )
    nonzero = np.flatnonzero(weights[:-1])
    bias = float(weights[-1]) + sample.log_odds + sample.correction
    return ToxicityModel(features[nonzero], weights[nonzero], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score), where score is the toxicity probability based on the full text.

    A null or empty text scores the same as one with no model features, and identical texts get
    identical scores. Each input row produces one output row, including duplicates and rows with a
    null doc_id. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.bias)
    )

    def score(batches: Batches) -> Batches:
        features, weights, bias = broadcast_model.value
        matcher = _FeatureMatcher(features)
        for batch in iter_chunks(batches):
            rows, feature_indices = matcher.find(batch["text"])
            log_odds = bias + np.bincount(rows, weights[feature_indices], len(batch))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": sigmoid(log_odds)}
            )

    return select_id_and_text(docs).mapInArrow(score, "doc_id long, score double")


class _FeatureMatcher:
    """Matches texts against sorted feature hashes, prefiltering with a Bloom filter."""

    def __init__(self, features: np.ndarray) -> None:
        self._features = features
        self._sieve = create_bloom_filter(8 * len(features))
        np.bitwise_or.at(self._sieve, *compute_slot_masks(features, len(self._sieve)))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and feature indices of all matches, sorted and deduplicated."""
        matches, size = [], max(len(self._features), 1)
        for hashes, bounds in _extract_features(texts):
            candidates = probe_bloom_filter(self._sieve, hashes)
            indices = np.searchsorted(self._features, hashes[candidates]) % size
            rows = np.searchsorted(bounds, candidates, side="right") - 1
            matches.append(
                (rows * size + indices)[self._features[indices] == hashes[candidates]]
            )
        return np.divmod(distinct(np.concatenate(matches)), size)


def _extract_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    words = split_words(texts, ALPHANUMERIC_TABLE)
    return [
        *(words.grams(*offsets) for offsets in _NGRAM_OFFSETS),
        *map(words.stems, _STEM_BYTES),
    ]


def _count_features(batches: Batches) -> Batches:
    """Yield each feature's document frequency per label, as partial counts for each chunk."""
    for batch in iter_chunks(batches, size=1 << 21):
        feature_groups, labels = (
            _extract_features(batch["text"]),
            batch["label"].to_numpy(),
        )
        for label in set(labels.tolist()):
            feature_sets = [
                distinct(hashes[bounds[row] : bounds[row + 1]])
                for row in np.flatnonzero(labels == label)
                for hashes, bounds in feature_groups
            ]
            sorted_hashes = np.sort(np.concatenate(feature_sets))
            run_bounds = run_offsets(sorted_hashes)
            features = sorted_hashes[run_bounds[:-1]].view(np.int64)
            counts = np.diff(run_bounds)
            yield pa.record_batch(
                {
                    "feature": features,
                    "clean": counts * (1 - label),
                    "toxic": counts * label,
                }
            )


def _select_frequent_features(sample: TrainingSample) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and log-count ratios of features found in multiple sampled texts."""
    clean, toxic = col("clean"), col("toxic")
    partial_counts = sample.rows.mapInArrow(
        _count_features, "feature long, clean long, toxic long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum(clean).alias("clean"), F.sum(toxic).alias("toxic")
    )
    toxic_fraction = float(sigmoid(sample.log_odds))
    ratio = log(
        (toxic / toxic_fraction + 1) / (clean / (1 - toxic_fraction) + 1)
    ).alias("ratio")
    frequent_features = counts.filter(clean + toxic >= _MIN_DOC_FREQUENCY).select(
        "feature", ratio
    )
    features, ratios = (
        column.to_numpy() for column in frequent_features.toArrow().columns
    )
    order = np.argsort(features.view(np.uint64))
    return features.view(np.uint64)[order], ratios[order]


def _compute_ftrl_weights(
    z: np.ndarray, grad_sq_sum: np.ndarray, reg_scale: np.ndarray, settings: FtrlParams
) -> np.ndarray:
    """Compute the closed-form FTRL-proximal weights.

    ``z`` is the linear accumulator, and ``reg_scale`` is the cumulative multiplier for the L1 and
    L2 penalties.
    """
    thresholded = np.maximum(np.abs(z) - settings.l1 * reg_scale, 0)
    denominator = (
        settings.beta + np.sqrt(grad_sq_sum)
    ) / settings.alpha + settings.l2 * reg_scale
    return -np.sign(z) * thresholded / denominator


def _train_shard(
    shard: pa.RecordBatch,
    state: np.ndarray,
    round_number: int,
    terms: StoredArray,
    prior: float,
    settings: FtrlParams,
) -> np.ndarray:
    """Update the FTRL accumulators in place, one example at a time."""
    (z, grad_sq_sum), (values, reg_scale) = state, terms.read()
    coord_lists = shard["coordinates"]
    labels = shard["label"].to_pylist()
    examples = [
        np.append(indices.values.to_numpy(), len(values) - 1) for indices in coord_lists
    ]
    for epoch in range(
        round_number * settings.passes, (round_number + 1) * settings.passes
    ):
        cumulative_reg = reg_scale * (epoch + 1)
        for row in np.random.default_rng(epoch).permutation(len(labels)):
            coords = examples[row]
            old_sum = grad_sq_sum[coords]
            weights = _compute_ftrl_weights(
                z[coords], old_sum, cumulative_reg[coords], settings
            )
            gradient = (
                sigmoid(prior + weights @ values[coords]) - labels[row]
            ) * values[coords]
            grad_sq_sum[coords] = new_sum = old_sum + gradient**2
            z[coords] += (
                gradient
                - (np.sqrt(new_sum) - np.sqrt(old_sum)) / settings.alpha * weights
            )
    return state
