"""Near-duplicate detection with a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples MinHash functions and partitions its documents by the corresponding signature
tokens. Similar documents tend to land in the same node, and small nodes are compared by brute
force. Forests of independent trees are built until the target recall is reached.

A cluster of near duplicates never splits, so a large node is first compared with a pivot member.
Once only a few members remain outside its largest component, they are compared with all other
members in blocks. No step materializes all pairs in a group, and every edge is verified against
the full shingle sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    log2,
    mode,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from logloom.functions.draws import hash_to_index
from logloom.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_doc_id,
)
from logloom.llm.linking import find_connected_components
from logloom.llm.shingle_sets import (
    compare_leaves,
    confirm_links,
    compute_minhash_signatures,
)
from logloom.operators.groups import join_group_table
from logloom.storage.workspace import materialize, scratch_folder

_BRANCHING_FACTOR = 2
_BLOCK_SIZE = 256
_BLOCKS_PER_BATCH = 1024
# Probability that the signature filter rejects a pair whose similarity equals the threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class ForestShape:
    """Branching parameters of a forest and the recall they imply."""

    threshold: Fraction
    trees: int
    leaf_size: int

    @property
    def block_size(self) -> int:
        """Comparison block size. Larger nodes may hold a duplicate cluster and are split into blocks."""
        return min(self.leaf_size, _BLOCK_SIZE)

    @property
    def root_tokens(self) -> int:
        """Tokens per root split. A pair at the threshold collides in about a third of the trees."""
        return max(round(math.log(1 / 3, self.threshold)), 1)

    @property
    def branch_tokens(self) -> int:
        """Tokens per non-root split. A pair at the threshold collides in one branch on average."""
        return max(round(math.log(1 / _BRANCHING_FACTOR, self.threshold)), 1)

    @property
    def tokens(self) -> int:
        """Signature length. Each tree uses a disjoint slice for its root split."""
        return self.trees * self.root_tokens

    @property
    def least_shared_tokens(self) -> int:
        """Minimum number of matching tokens for a pair to become a verification candidate."""
        n, p = self.tokens, self.threshold
        pmf = (float(math.comb(n, k) * p**k * (1 - p) ** (n - k)) for k in range(n + 1))
        return next(
            k
            for k, cdf in enumerate(accumulate(pmf))
            if cdf > _SIGNATURE_FALSE_NEGATIVE_RATE
        )

    def miss_chance(self, depth: int) -> float:
        """Return the false negative rate at the threshold, assuming all leaves are at ``depth``.

        All trees share one signature, so they are only conditionally independent given the number
        of matching tokens. This marginalizes over that number and the number of root collisions.
        """
        p = float(self.threshold)
        n = self.root_tokens
        miss_prob = _SIGNATURE_FALSE_NEGATIVE_RATE
        split_probs = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        # Probability that all other trees split the pair at the root, indexed by matching token count.
        other_split_probs = np.ones(1)
        for root_collisions in range(self.trees, -1, -1):
            matching_tokens = root_collisions * n + np.arange(len(other_split_probs))
            branch_prob = (matching_tokens / self.tokens) ** self.branch_tokens
            survival_prob = 1.0
            for _ in range(depth):
                survival_prob = (
                    1 - (1 - branch_prob * survival_prob) ** _BRANCHING_FACTOR
                )
            joint_probs = (
                math.comb(self.trees, root_collisions)
                * p ** (root_collisions * n)
                * other_split_probs
            )
            miss_prob += float(
                (joint_probs * (1 - survival_prob) ** root_collisions).sum()
            )
            other_split_probs = np.convolve(other_split_probs, split_probs)
        return miss_prob


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    trees: int = 32,
    leaf_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id, kept) rows.

    The smallest doc_id in each connected component is marked as kept. Text is tokenized on ASCII
    whitespace, with A to Z lowercased. Documents are linked if the Jaccard similarity of their
    shingle sets is at least ``threshold``, including exact ties. A pair at the threshold is found
    with probability ``recall``, and more similar pairs with higher probability. Each forest has
    ``trees`` trees, and a node is split while more than ``leaf_size`` members remain unlinked.

    A text shorter than ``shingle_words`` words forms a single shingle. Null texts and texts without
    words are never linked, and long texts are not truncated. Rows with a null doc_id are dropped,
    and duplicate doc_ids are deduplicated by taking the maximum text. Other columns are ignored,
    and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    if min(shingle_words, trees, leaf_size) < 1:
        raise ValueError("shingle_words, trees and leaf_size must be at least 1")
    shape = ForestShape(Fraction(threshold).limit_denominator(10**6), trees, leaf_size)
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    with scratch_folder(docs.sparkSession, "forests") as scratch_dir:
        search, miss_prob = _ForestSearch(texts, shingle_words, shape, scratch_dir), 1.0
        for forest_index in count():
            signatures = compute_minhash_signatures(
                texts, shingle_words, shape.tokens, (seed, forest_index)
            )
            signatures = materialize(signatures, scratch_dir)
            distinct_sets = materialize(_deduplicate_sets(signatures), scratch_dir)
            miss_prob *= shape.miss_chance(search.grow_forest(distinct_sets))
            if miss_prob <= 1 - recall:
                break
        set_components = search.labelled(
            distinct_sets.select("doc_id", "set_key", "copies")
        ).drop("doc_id")
        members = signatures.filter(col("n_shingles") > 0).drop("signature")
        members = join_group_table(
            members,
            materialize(set_components, scratch_dir),
            "set_key",
            "copies",
            ["doc_id"],
        )
        empty_docs = signatures.filter(col("n_shingles") == 0)
        empty_docs = empty_docs.withColumn("component_id", col("doc_id"))
        columns = "doc_id", "n_shingles", "component_id"
        result = materialize(
            members.select(*columns).union(empty_docs.select(*columns))
        )
    return result.withColumn("kept", col("doc_id") == col("component_id"))


class _ForestSearch:
    """Builds forests and tracks the connected components of the edges verified so far."""

    def __init__(
        self, texts: DataFrame, shingle_words: int, shape: ForestShape, scratch_dir: str
    ) -> None:
        self._texts = texts
        self._width = shingle_words
        self._shape = shape
        self._least_shared = shape.least_shared_tokens
        self._scratch = scratch_dir
        self._components = texts.select(
            "doc_id", col("doc_id").alias("component_id")
        ).limit(0)

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Add each document's component_id."""
        joined = rows.join(self._components, "doc_id", "left")
        return joined.withColumn("component_id", coalesce("component_id", "doc_id"))

    def grow_forest(self, distinct_sets: DataFrame) -> int:
        """Build one forest, link the similar sets it finds, and return its maximum depth."""
        shape, leaves = self._shape, []
        signatures = distinct_sets.select("doc_id", "n_shingles", "signature")
        assignments = _assign_initial_nodes(signatures, shape)
        labelled_signatures = self.labelled(signatures)
        for depth in count():
            members = self._shared_nodes(assignments, depth)
            is_small = col("size") <= shape.block_size
            leaves.append(_assign_leaves(members.filter(is_small), lit(0)))
            large_nodes = members.filter(~is_small)
            if large_nodes.isEmpty():
                break
            self._link(
                _build_pivot_leaves(large_nodes, shape.block_size), labelled_signatures
            )
            labelled_signatures = self._stored(self.labelled(signatures))
            large_nodes = self._with_outsiders(large_nodes, labelled_signatures)
            is_leaf = col("outsiders") <= shape.leaf_size
            leaves.append(
                _assign_leaves(
                    large_nodes.filter(is_leaf), _blocks_to_compare(shape.block_size)
                )
            )
            if large_nodes.filter(~is_leaf).isEmpty():
                break
            assignments = _next_step(
                large_nodes.filter(~is_leaf).join(signatures, "doc_id"), shape
            )
        self._link(reduce(DataFrame.union, leaves), labelled_signatures)
        return depth

    def _shared_nodes(self, assignments: DataFrame, depth: int) -> DataFrame:
        """Return (node, doc_id, size, pivot) rows for nodes with more than one member.

        The pivot is the first member in a global pseudorandom ordering that changes at each depth.
        """
        mask = xxhash64(lit(depth))
        pivot = F.min(col("doc_id").bitwiseXOR(mask)).bitwiseXOR(mask)
        node_stats = assignments.groupBy("node").agg(
            F.count("*").alias("size"), pivot.alias("pivot")
        )
        return self._stored(
            self._with_node_facts(assignments, node_stats.filter(col("size") > 1))
        )

    def _with_outsiders(
        self, large_nodes: DataFrame, labelled_signatures: DataFrame
    ) -> DataFrame:
        """Add each node's largest component and outsider count, dropping single-component nodes."""
        members = self._stored(
            large_nodes.join(
                labelled_signatures.select("doc_id", "component_id"), "doc_id"
            )
        )
        component_sizes = members.groupBy("node", "size", "component_id").count()
        node_stats = component_sizes.groupBy("node", "size").agg(
            F.max(struct("count", "component_id"))["component_id"].alias("largest"),
            (col("size") - F.max("count")).alias("outsiders"),
        )
        return self._with_node_facts(
            members.drop("size"), node_stats.filter(col("outsiders") > 0)
        )

    def _link(self, leaves: DataFrame, labelled_signatures: DataFrame) -> None:
        """Find candidates by signature in each leaf, verify their texts, and update the components.

        To avoid skew, replication of a text needed by many blocks is spread across tasks.
        """
        leaf_signatures = leaves.join(labelled_signatures, "doc_id")
        candidates = compare_leaves(
            leaf_signatures, self._shape.threshold, self._least_shared
        )
        groups = collect_set(xxhash64("anchor", "block")).alias("groups")
        batch_id = floor(col("block") / _BLOCKS_PER_BATCH).alias("helping")
        doc_groups = self._stored(
            candidates.groupBy("doc_id", "component_id", batch_id).agg(groups)
        )
        if not doc_groups.isEmpty():
            group_lookup = broadcast_if_small(doc_groups, 48 + 8 * size("groups"))
            candidate_texts = self._texts.join(group_lookup, "doc_id").repartition(
                "doc_id", "helping"
            )
            texts = candidate_texts.withColumn("group", explode("groups")).drop(
                "groups", "helping"
            )
            edges = confirm_links(texts, self._width, self._shape.threshold)
            self._components = find_connected_components(
                self._components.union(edges), self._scratch
            )

    def _with_node_facts(self, members: DataFrame, node_stats: DataFrame) -> DataFrame:
        return join_group_table(
            members, self._stored(node_stats), "node", "size", ["doc_id"]
        )

    def _stored(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, self._scratch)


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per non-empty shingle set, with its smallest doc_id and document count."""
    return (
        signatures.filter(col("n_shingles") > 0)
        .groupBy("set_key", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )


def _assign_initial_nodes(signatures: DataFrame, shape: ForestShape) -> DataFrame:
    per_tree = signatures.withColumn(
        "tree", explode(sequence(lit(0), lit(shape.trees - 1)))
    )
    tokens = substring(
        "signature", col("tree") * shape.root_tokens + 1, shape.root_tokens
    )
    return per_tree.select(xxhash64("tree", tokens).alias("node"), "doc_id")


def _next_step(members: DataFrame, shape: ForestShape) -> DataFrame:
    """Assign each member to one child node per branch by hashing that branch's sampled tokens."""

    def hash_child_node(branch: int) -> Column:
        positions = (
            hash_to_index(shape.tokens, col("node"), lit(branch), lit(i)).cast("int")
            for i in range(shape.branch_tokens)
        )
        tokens = (substring("signature", position + 1, 1) for position in positions)
        return xxhash64("node", lit(branch), *tokens)

    children = array(*map(hash_child_node, range(_BRANCHING_FACTOR)))
    return members.select(explode(children).alias("node"), "doc_id")


def _assign_leaves(members: DataFrame, block: Column) -> DataFrame:
    leaf = xxhash64("node", "block").alias("leaf")
    return members.withColumn("block", block).select(
        leaf, col("block").cast("long"), "doc_id"
    )


def _build_pivot_leaves(large_nodes: DataFrame, block_size: int) -> DataFrame:
    """Build leaves that group each document with the most frequent pivot among its nodes."""
    doc_pivots = large_nodes.groupBy("doc_id").agg(
        mode("pivot", deterministic=True).alias("node"), F.max("size").alias("size")
    )
    with_blocks = doc_pivots.withColumn(
        "block", _assign_block(_block_count(col("size") / block_size))
    )
    with_pivots = with_blocks.withColumn("doc_id", explode(array("doc_id", "node")))
    return _assign_leaves(with_pivots, col("block")).distinct()


def _blocks_to_compare(block_size: int) -> Column:
    """Assign each member of the largest component to one block, and replicate the rest to all.

    Block size grows with the number of outsiders, so the replicated row count stays proportional
    to the node size.
    """
    n_outsiders = col("outsiders")
    n_blocks = _block_count(
        (col("size") - n_outsiders) / greatest(n_outsiders, lit(block_size))
    )
    assigned_block = when(
        col("component_id") == col("largest"), array(_assign_block(n_blocks))
    )
    return explode(assigned_block.otherwise(sequence(n_blocks, 2 * n_blocks - 1)))


def _block_count(needed: Column) -> Column:
    """Round up to a power of two so that most trees partition a duplicate cluster identically."""
    return F.pow(lit(2), greatest(ceil(log2(needed)), lit(0))).cast("long")


def _assign_block(n_blocks: Column) -> Column:
    """Hash doc_id to a block ID, offset by ``n_blocks`` so different block counts never collide."""
    return n_blocks + hash_to_index(n_blocks, col("doc_id"))
