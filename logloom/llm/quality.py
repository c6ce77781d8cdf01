"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only documents have labels. Every passage is encoded, a gated
attention layer learns which passages decide, and their weighted encoding is scored.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logloom.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    iter_chunks,
    flatten_bytes,
    list_array,
    ranges,
)
from logloom.llm.attention import AttentionPass, init_parameters
from logloom.llm.corpus import select_id_and_text
from logloom.llm.passages import PASSAGE_FEATURES, extract_passage_features
from logloom.llm.training import draw_stratified_sample, fit_with_parameter_averaging
from logloom.storage.workspace import scratch_folder


@dataclass(frozen=True)
class OptimizerSettings:
    """Each shard takes ``steps`` steps of Adam in a round. The rate falls to 0 over all rounds."""

    rate: float = 0.02
    weight_decay: float = 1e-4
    bags_per_step: int = 32
    steps: int = 200
    rounds: int = 5


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 10_000,
    settings: OptimizerSettings = OptimizerSettings(),
) -> np.ndarray:
    """The network's parameters, from at most ``max_per_label`` whole texts of each label.

    ``labels`` has rows (doc_id, label). Null labels teach nothing, and without any example every
    text scores one half.
    """
    with scratch_folder(docs.sparkSession, "quality") as scratch:
        sample = draw_stratified_sample(docs, labels, max_per_label, scratch)
        bags = sample.rows.mapInArrow(
            _build_passage_bags, "draw long, label int, passages binary"
        )
        start = init_parameters(PASSAGE_FEATURES, sample.log_odds)
        descend = partial(_train_shard, settings=settings)
        parameters = fit_with_parameter_averaging(
            bags, sample.shards, start, descend, settings.rounds
        )
    return np.append(parameters[:-1], parameters[-1] + sample.correction)


def score_quality(docs: DataFrame, parameters: np.ndarray) -> DataFrame:
    """Rows (doc_id, score, attention): the probability of label 1, and each passage's weight.

    All passages of a text count, however long it is. A null or empty text is one empty passage,
    and equal texts score equally, up to rounding. Every row gives one row, also if it is repeated
    or has no doc_id. Other columns are ignored, and an empty table gives no rows.
    """

    def score(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            passages, bounds = extract_passage_features(batch["text"])
            attended = AttentionPass(parameters, passages, bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": attended.scores,
                    "attention": list_array(
                        attended.weights.astype(np.float32), bounds
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        score, "doc_id long, score double, attention array<float>"
    )


def _build_passage_bags(batches: Batches) -> Batches:
    for batch in iter_chunks(batches):
        passages, bounds = extract_passage_features(batch["text"])
        packed = binary_array(
            passages.astype(np.float16).ravel(), bounds * PASSAGE_FEATURES
        )
        yield batch.drop_columns("text").append_column("passages", packed)


def _train_shard(
    shard: pa.RecordBatch,
    parameters: np.ndarray,
    round_number: int,
    settings: OptimizerSettings,
) -> np.ndarray:
    packed, byte_bounds = flatten_bytes(shard["passages"])
    passages = packed.view(np.float16).reshape(-1, PASSAGE_FEATURES)
    bounds = byte_bounds // passages[0].nbytes
    labels = shard["label"].to_numpy()
    sizes = np.diff(bounds)
    random = np.random.default_rng(round_number)
    mean = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    for step in range(1, settings.steps + 1):
        bags = random.integers(len(labels), size=settings.bags_per_step)
        instances = passages[ranges(bounds[bags], sizes[bags])].astype(np.float64)
        gradient = AttentionPass(
            parameters, instances, lengths_to_offsets(sizes[bags])
        ).gradient(labels[bags])
        gradient += settings.weight_decay * parameters
        mean += 0.1 * (gradient - mean)
        variance += 0.01 * (gradient**2 - variance)
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        progress = (round_number + step / settings.steps) / settings.rounds
        parameters -= settings.rate * math.cos(progress * math.pi / 2) ** 2 * direction
    return parameters
