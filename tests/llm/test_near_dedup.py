"""Tests for near-duplicate detection with chosen-path forests."""

import random
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest

from logloom.llm import linking, near_dedup
from logloom.llm.near_dedup import ForestShape, near_duplicates
from logloom.llm.shingle_sets import compute_minhash_signatures
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    perturb_text,
)


def make_numbered_words(prefix: str, first: int, last: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(first, last + 1))


@pytest.mark.parametrize("width", [2, 5])
def test_handles_edge_case_rows(spark, width):
    actual = collect_by_id(near_duplicates(create_edge_case_documents_df(spark), width))
    assert actual == brute_force.near_duplicates(EDGE_CASE_TEXTS, width)
    assert [actual[n] for n in (-1, 0, 1)] == [(0, n, True) for n in (-1, 0, 1)]
    assert (actual[6][1], actual[9]) == (5, (1, 8, False))


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    texts = {}
    for pair in range(200):
        texts[2 * pair] = make_numbered_words(f"p{pair}-", 1, 100)
        texts[2 * pair + 1] = make_numbered_words(f"p{pair}-", 1, 80 - pair % 2)
    actual = collect_by_id(
        near_duplicates(create_documents_df(spark, texts), shingle_words=1)
    )
    assert [doc_id for doc_id in texts if not actual[doc_id][2]] == list(
        range(1, 400, 4)
    )


def test_transitive_matches_form_one_connected_component(spark):
    texts = {
        -step: make_numbered_words("w", 10 * step, 10 * step + 99) for step in range(40)
    }
    assert {
        row[1]
        for row in collect_by_id(
            near_duplicates(create_documents_df(spark, texts))
        ).values()
    } == {-39}


def test_deep_trees_match_brute_force_on_clusters_near_threshold(spark):
    rng = random.Random(3)
    cluster_specs = [(generate_text(rng, 100), n_edits) for n_edits in (1, 3, 5)]
    texts = [perturb_text(rng, *spec) for spec in cluster_specs for _ in range(50)]
    texts += [perturb_text(rng, cluster_specs[0][0], 5) for _ in range(5)]
    texts = dict(enumerate(rng.sample(texts, len(texts)) + texts[:20]))
    with mock.patch.object(
        near_dedup, "_next_step", wraps=near_dedup._next_step
    ) as next_step_spy:
        actual = collect_by_id(
            near_duplicates(
                create_documents_df(spark, texts), shingle_words=2, leaf_size=20
            )
        )
    assert next_step_spy.called
    assert actual == brute_force.near_duplicates(texts, 2)


def test_verification_cost_is_linear_for_large_near_duplicate_cluster(spark):
    """All texts are distinct, but all 18 million pairs are near duplicates."""
    rng = random.Random(4)
    base_text = generate_text(rng, 200)
    group_sizes = []
    texts = {n: perturb_text(rng, base_text, 1) for n in range(6000)}

    def record_group_sizes(groups_df, *args, original=near_dedup.confirm_links):
        group_sizes.extend(
            row["count"] for row in groups_df.groupBy("group").count().collect()
        )
        return original(groups_df, *args)

    with mock.patch.object(near_dedup, "confirm_links", record_group_sizes):
        actual = collect_by_id(near_duplicates(create_documents_df(spark, texts)))
    assert {row[1] for row in actual.values()} == {0}
    assert sum(group_sizes) < 2 * len(texts)
    assert max(group_sizes) < 600


def test_root_collision_rate_matches_recall_bound_assumption(spark):
    shape = ForestShape(Fraction(4, 5), trees=32, leaf_size=256)
    texts = {
        n: make_numbered_words(f"p{n // 2}-", 1, 100 - 20 * (n % 2))
        for n in range(1000)
    }
    signatures = collect_by_id(
        compute_minhash_signatures(
            create_documents_df(spark, texts), 1, shape.tokens, (0, 0)
        )
    )
    tokens = np.array([list(signatures[n][2]) for n in texts]).reshape(
        500, 2, shape.trees, -1
    )
    collisions = (tokens[:, 0] == tokens[:, 1]).all(axis=2)
    assert collisions.mean() == pytest.approx(0.8**shape.root_tokens, abs=0.015)
    assert shape.miss_chance(0) < 1e-5 < shape.miss_chance(1) < shape.miss_chance(9)


@pytest.mark.parametrize("depth", [1, 2, 5])
def test_recall_bound_accounts_for_trees_sharing_one_signature(depth):
    shape = ForestShape(Fraction(4, 5), trees=32, leaf_size=256)
    match_counts = np.random.default_rng(6).binomial(
        shape.root_tokens, 0.8, (400_000, shape.trees)
    )
    collision_prob = (match_counts.sum(axis=1) / shape.tokens) ** shape.branch_tokens
    survival_prob = 1.0
    for _ in range(depth):
        survival_prob = 1 - (1 - collision_prob * survival_prob) ** 2
    miss_prob = (1 - survival_prob) ** (match_counts == shape.root_tokens).sum(axis=1)
    assert shape.miss_chance(depth) == pytest.approx(miss_prob.mean(), rel=0.1)


@pytest.mark.parametrize("partitions", [1, 4])
def test_connected_components_are_partition_independent_and_preserve_parallelism(
    spark, tmp_path, partitions
):
    chain = random.Random(5).sample(range(-20, 20), 40)
    links_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (99, 98)], "a long, b long"
    )
    partition_counts = []

    def record_partition_count(edges_df, *args, original=type(links_df).mapInArrow):
        partition_counts.append(edges_df.rdd.getNumPartitions())
        return original(edges_df, *args)

    with mock.patch.object(type(links_df), "mapInArrow", record_partition_count):
        actual = collect_by_id(
            linking.find_connected_components(
                links_df.repartition(partitions), str(tmp_path)
            )
        )
    assert actual == dict.fromkeys(chain, (-20,)) | {98: (98,), 99: (98,)}
    assert (min(partition_counts) > 1) == (partitions > 1)


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert near_duplicates(create_documents_df(spark, {})).isEmpty()
    for invalid_kwargs in ({"threshold": 1}, {"recall": 1}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            near_duplicates(create_documents_df(spark, {}), **invalid_kwargs)
