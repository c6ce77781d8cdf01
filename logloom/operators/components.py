"""Connected components of a graph represented as an edge list."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from logloom.operators.groups import HotKeys, find_hot_keys, salted_join
from logloom.storage.workspace import materialize, scratch_folder

# Star graphs contract fastest with fixed ranks, and long chains when the ranks are reseeded.
_PASSES_PER_SEED = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node linked to another node by an edge (a, b).

    ``component`` is one of the component's nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020): nodes are ranked by hash, and each
    merges into its lowest-ranked neighbour. The graph shrinks geometrically, so the expected
    number of passes is logarithmic even for a chain. Each pass is materialized to the shared
    folder, and joins on high-degree nodes are salted to spread their edges across tasks.
    """
    with scratch_folder(edges.sparkSession, "passes") as scratch:
        merges: list[DataFrame] = []
        remaining = materialize(_deduplicate_edges(edges), scratch)
        while not remaining.isEmpty():
            seed = len(merges) // _PASSES_PER_SEED
            min_neighbours = materialize(
                _find_min_rank_neighbours(remaining, seed), scratch
            )
            hot_keys = find_hot_keys(min_neighbours, "node", "degree")
            # One pointer-jumping step costs a join on nodes but reduces the number of passes.
            mapping = _remap_nodes(
                min_neighbours.drop("degree"), "component", min_neighbours, hot_keys
            )
            merges.append(materialize(mapping, scratch))
            remaining = materialize(
                _contract_edges(remaining, merges[-1], hot_keys), scratch
            )
        return materialize(
            _compose_merges(merges) if merges else remaining.toDF("node", "component")
        )


def node_rank(node_col: str, seed: int = 0) -> Column:
    """Hash a node to a rank. A star centred on its lowest-ranked node contracts in one pass."""
    return xxhash64(node_col, lit(seed))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Find the lowest-ranked among each node and its neighbours: (node, component, degree)."""
    rank_a = node_rank("a", seed)
    rank_b = node_rank("b", seed)
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("offer"),
        least(rank_a, rank_b).alias("rank"),
    )
    min_rank_node = min_by("offer", "rank").alias("component")
    return candidates.groupBy("node").agg(min_rank_node, count("*").alias("degree"))


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return distinct edges between merged nodes, salting duplicates by original endpoints."""
    with_origin = edges.withColumn("origin", xxhash64("a", "b"))
    return _deduplicate_edges(
        _remap_nodes(
            _remap_nodes(with_origin, "a", mapping, hot_keys), "b", mapping, hot_keys
        )
    )


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose the mappings from all passes to get each original node's final component."""
    *earlier_merges, components = merges
    if earlier_merges:
        component_sizes = (
            reduce(DataFrame.unionByName, earlier_merges).groupBy("component").count()
        )
        hot_keys = find_hot_keys(component_sizes, "component")
        for mapping in reversed(earlier_merges):
            components = _remap_nodes(mapping, "component", components, hot_keys)
    return components.select("node", "component")


def _remap_nodes(
    rows: DataFrame, column: str, mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("target")
    )
    joined = salted_join(rows, targets, [column], hot_keys, rows.columns, "left")
    return joined.withColumn(column, coalesce("target", column)).drop("target")
