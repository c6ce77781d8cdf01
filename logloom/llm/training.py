"""Distributed classifier training: bounded stratified sampling and iterative parameter mixing."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, pmod, xxhash64

from logloom.llm.arrays import Batches
from logloom.llm.corpus import select_id_and_text, deduplicate_by_doc_id
from logloom.storage.arrays import store_array
from logloom.storage.paths import Location
from logloom.storage.workspace import materialize, scratch_folder

_SHARD_ROWS = 2500

# (shard examples, global parameters, round number) -> the shard's updated parameters
LocalFit = Callable[[pa.RecordBatch, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class TrainingSample:
    """A materialized sample with columns (draw, label, text).

    ``drawn`` and ``offered`` hold the sampled and available row counts for labels 0 and 1.
    """

    rows: DataFrame
    drawn: tuple[int, int]
    offered: tuple[int, int]

    @property
    def shards(self) -> int:
        """The number of training partitions, independent of cluster size."""
        return max(math.ceil(sum(self.drawn) / _SHARD_ROWS), 1)

    @property
    def log_odds(self) -> float:
        """The smoothed log-odds of label 1 in the sample."""
        return _log_odds(self.drawn)

    @property
    def correction(self) -> float:
        """The offset to add to learned log-odds to correct for the sample's class balancing."""
        return _log_odds(self.offered) - self.log_odds


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, max_per_label: int, scratch: str
) -> TrainingSample:
    """Sample at most ``max_per_label`` full texts per label, selected by a hash of doc_id.

    ``labels`` has columns (doc_id, label). Labels other than 0 and 1, and labels with no matching
    document, are ignored. A document with both labels is assigned label 1.
    """
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    valid_labels = labels.select("doc_id", "label").filter(col("label").isin(0, 1))
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    candidates = resolved_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    candidates = materialize(candidates.withColumn("draw", xxhash64("doc_id")), scratch)
    counts = tuple(
        candidates.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )
    negative, positive = (
        candidates.filter(col("label") == label).orderBy("draw").limit(max_per_label)
        for label in (0, 1)
    )
    sampled = texts.join(broadcast(negative.union(positive)), "doc_id")
    rows = materialize(
        sampled.select(xxhash64("draw").alias("draw"), "label", "text"), scratch
    )
    return TrainingSample(
        rows, tuple(min(count, max_per_label) for count in counts), counts
    )


def fit_with_parameter_averaging(
    examples: DataFrame,
    num_shards: int,
    initial_parameters: np.ndarray,
    fit: LocalFit,
    num_rounds: int,
    through_files: bool = False,
) -> np.ndarray:
    """Train on each shard independently and average the parameters after every round.

    Examples are partitioned and sorted by ``draw``, so the result is the same on any cluster and
    a lost partition is recomputed deterministically. For millions of parameters, set
    ``through_files`` to exchange them via shared storage and read shard results one at a time.
    """
    run_round = (
        _run_averaging_round_via_files if through_files else _run_averaging_round
    )
    partitioned = examples.repartitionById(
        num_shards, pmod("draw", lit(num_shards)).cast("int")
    )
    sorted_examples = partitioned.sortWithinPartitions("draw").persist()
    try:
        parameters = initial_parameters
        for round_number in range(num_rounds):
            parameters = run_round(sorted_examples, parameters, fit, round_number)
        return parameters
    finally:
        sorted_examples.unpersist()


def _run_averaging_round(
    examples: DataFrame, parameters: np.ndarray, fit: LocalFit, number: int
) -> np.ndarray:
    def fit_partition(batches: Batches) -> Batches:
        if shard := list(batches):
            updated = fit(pa.concat_batches(shard), parameters.copy(), number)
            yield pa.record_batch({"parameters": [updated.tobytes()]})

    results = examples.mapInArrow(fit_partition, "parameters binary").collect()
    shard_params = [np.frombuffer(row.parameters, parameters.dtype) for row in results]
    return (
        np.mean(shard_params, axis=0).reshape(parameters.shape)
        if shard_params
        else parameters
    )


def _run_averaging_round_via_files(
    examples: DataFrame, parameters: np.ndarray, fit: LocalFit, number: int
) -> np.ndarray:
    with scratch_folder(examples.sparkSession, "mixing") as scratch:
        folder = Location(examples.sparkSession, scratch)
        folder.make_folder()
        uri = folder.canonical()
        stored_params = store_array(parameters, uri)

        def fit_partition(batches: Batches) -> Batches:
            if shard := list(batches):
                global_params = stored_params.read()
                delta = (
                    fit(pa.concat_batches(shard), global_params.copy(), number)
                    - global_params
                )
                yield pa.record_batch({"uri": [store_array(delta, uri).uri]})

        results = examples.mapInArrow(fit_partition, "uri string").collect()
        deltas = (replace(stored_params, uri=row.uri).read() for row in results)
        return parameters + sum(deltas) / max(len(results), 1)


def _log_odds(counts: tuple[int, int]) -> float:
    return math.log((counts[1] + 0.5) / (counts[0] + 0.5))
