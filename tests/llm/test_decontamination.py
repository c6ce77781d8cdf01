"""Tests for benchmark contamination detection using a prefix-filtered set similarity join."""

import random
from fractions import Fraction

import pytest

from logloom.llm import corpus, decontamination, sieve
from logloom.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(2)
    )


def collect_matches(df) -> dict:
    return {
        doc_id: (
            n_words,
            {position for span in spans for position in range(*span)},
            item_ids,
        )
        for doc_id, (n_words, spans, item_ids) in collect_by_id(df).items()
    }


def test_edge_case_documents_and_items_match_brute_force(spark):
    items = [
        (10, "WITH a"),
        (9, "Capital"),
        (9, "Capital"),
        (None, "one"),
        (3, None),
        (4, "..."),
    ]
    items += [(5, EDGE_CASE_TEXTS[5][-90:]), (6, "école école İi")]
    result = collect_matches(
        find_contamination(
            create_edge_case_documents_df(spark), create_benchmark_df(spark, items)
        )
    )
    assert result == brute_force.contamination(EDGE_CASE_TEXTS, items)
    assert (result[2], result[8]) == ((5, {2, 3, 4}, ["10", "9"]), (1, {0}, []))
    assert (result[3][2], result[4][2], result[5][2]) == ([], ["6"], ["5"])


def test_match_requires_ten_consecutive_words_in_one_document(spark):
    words = TWELVE_WORDS.split()
    texts = [
        words[:9],
        ["x", *words[1:11], "y"],
        words[:6],
        words[6:],
        words[5:] + words[:5],
    ]
    docs = create_documents_df(spark, enumerate(map(", ".join, texts)))
    result = collect_by_id(
        find_contamination(
            docs, create_benchmark_df(spark, [(1, TWELVE_WORDS.upper())])
        )
    )
    assert {doc_id: row[1] for doc_id, row in result.items() if row[1]} == {
        1: [(1, 11)]
    }


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_many_overlaps_match_brute_force_for_any_benchmark_size(
    spark, monkeypatch, as_if_huge
):
    if as_if_huge:
        monkeypatch.setattr(sieve, "_MOST_SLOTS", 2)
        monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    rng = random.Random(1)
    items = [
        (n, generate_text(rng, rng.randint(3, 16), vocabulary=4)) for n in range(40)
    ]
    texts = {
        n: generate_text(rng, rng.randint(0, 60), vocabulary=4) for n in range(200)
    }
    result = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    assert collect_matches(result) == brute_force.contamination(texts, items)


def test_lower_containment_and_max_shift_detect_edited_copies(spark):
    texts = [
        TWELVE_WORDS.replace("six", "6"),
        TWELVE_WORDS.replace("six", "six and"),
        TWELVE_WORDS[:30] + " x" * 9,
    ]
    docs = create_documents_df(spark, enumerate(texts))
    items = create_benchmark_df(spark, [(1, TWELVE_WORDS)])

    def find_contaminated_ids(**settings) -> list[int]:
        result = collect_by_id(find_contamination(docs, items, 12, 2, **settings))
        return sorted(doc_id for doc_id, row in result.items() if row[1])

    assert find_contaminated_ids(containment=0.82) == []
    assert find_contaminated_ids(containment=9 / 11) == [0]
    assert find_contaminated_ids(containment=9 / 11, max_shift=1) == [0, 1]


def test_prefix_filter_selects_only_rarest_shingles(spark):
    windows = spark.createDataFrame([("a b c d",), ("a b c absent",)], "window string")
    occurrences = spark.createDataFrame(list(zip("aaaabbbcdd")), "shingle string")

    def collect_prefixes(containment: Fraction) -> list[tuple]:
        prefixes = decontamination._select_prefix_shingles(
            windows, occurrences, 1, containment
        )
        return collect_sorted_tuples(prefixes.select("window", "shingle"))

    assert collect_prefixes(Fraction(1)) == [("a b c d", "c")]
    assert collect_prefixes(Fraction(3, 4)) == [
        ("a b c absent", "c"),
        ("a b c d", "c"),
        ("a b c d", "d"),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        create_documents_df(spark, {}), create_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    result = find_contamination(
        create_documents_df(spark, {1: "a b"}), create_benchmark_df(spark, [])
    )
    assert collect_by_id(result) == {1: (2, [], [])}
