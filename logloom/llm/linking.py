"""Group linked documents into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logloom.llm.arrays import Batches
from logloom.operators.components import connected_components
from logloom.operators.groups import with_group_totals
from logloom.storage.workspace import materialize


def find_connected_components(edges: DataFrame, scratch: str) -> DataFrame:
    """Return (doc_id, component_id) for the documents in a two-column edge list.

    Each partition contracts its edges into star graphs, which are then merged in distributed passes.
    """
    star_edges = materialize(edges.toDF("a", "b"), scratch).mapInArrow(
        _contract_edges, "a long, b long"
    )
    components = with_group_totals(
        connected_components(star_edges),
        ["component"],
        spread_by=["node"],
        component_id=(F.min, col("node")),
    ).select(col("node").alias("doc_id"), "component_id")
    return materialize(components, scratch)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along (left, right) edges. Each label is its component's smallest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _contract_edges(batches: Batches) -> Batches:
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        ids, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        labels = merge_labels(np.arange(len(ids)), endpoints[0::2], endpoints[1::2])
        yield pa.record_batch({"a": ids, "b": ids[labels]})
