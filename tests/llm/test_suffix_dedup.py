"""Tests for substring deduplication by merging sorted suffix runs."""

import os
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm import sorted_runs, suffix_dedup
from logloom.llm.sorted_runs import encode_run, merge_runs, train_run_dictionary
from logloom.llm.sparse_suffixes import (
    extract_anchored_suffixes,
    assign_suffix_keys,
    iter_repeated_spans,
    deduplicate_suffixes,
)
from logloom.llm.suffix_dedup import remove_repeats
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)

SMALL_ALPHABET_TEXT = st.text("ab\0", max_size=60)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def run_of(keys: list[bytes]) -> bytes:
    return encode_run([(key, b"", 0, 0) for key in sorted(keys)])


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(SMALL_ALPHABET_TEXT.map(str.encode), min_size=1), max_size=9))
def test_merge_returns_sorted_keys_with_common_prefix_lengths(runs):
    sorted_keys = sorted(key for run in runs for key in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_keys], sorted_keys)
    ]
    merged = merge_runs(list(map(run_of, runs)))
    assert [(length, suffix[0]) for length, suffix in merged] == list(
        zip(prefix_lengths, sorted_keys)
    )


def test_common_prefix_is_not_serialized_or_compared_repeatedly():
    prefix = random.Random(1).randbytes(500)
    runs = [
        run_of([prefix + b"%04d" % n for n in range(start, 4000, 8)])
        for start in range(8)
    ]
    with mock.patch.object(
        sorted_runs, "common_prefix", wraps=sorted_runs.common_prefix
    ) as spy:
        assert len(list(merge_runs(runs))) == 4000
    assert sum(min(map(len, call.args)) > 4 for call in spy.call_args_list) < len(runs)
    assert len(sorted_runs.zstandard.decompress(runs[0])) < 25 * 500


def test_dictionary_compresses_single_suffix_runs_losslessly():
    suffixes = list(
        extract_anchored_suffixes(
            1, generate_text(random.Random(3), 60_000).encode(), 200
        )
    )
    dictionary = train_run_dictionary(suffixes[500:])
    held_out_suffixes = suffixes[:400]
    dictionary_runs = [encode_run([suffix], dictionary) for suffix in held_out_suffixes]
    baseline_runs = [encode_run([suffix]) for suffix in held_out_suffixes]
    assert sum(map(len, dictionary_runs)) < 0.8 * sum(map(len, baseline_runs))
    assert list(merge_runs(dictionary_runs, dictionary)) == list(
        merge_runs(baseline_runs)
    )


@pytest.mark.parametrize("examples", [[], [b"a"], [b"a"] * 500, [bytes(256)] * 500])
def test_runs_round_trip_with_dictionary_trained_on_few_or_identical_samples(examples):
    dictionary = train_run_dictionary([(example, b"", 0, 0) for example in examples])
    suffix = (bytes(range(256)), b"before", -1, 6)
    assert list(merge_runs([encode_run([suffix], dictionary)], dictionary)) == [
        (0, suffix)
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(SMALL_ALPHABET_TEXT, max_size=6),
    st.integers(1, 24),
    st.sampled_from([0, 2**31, 2**32]),
)
def test_sparse_suffixes_find_all_repeats_regardless_of_hot_keys(
    fragments, window, hot_hash_limit
):
    texts = dict(enumerate([*fragments, "".join(fragments), "b".join(fragments[::-1])]))
    spans = []
    buckets = defaultdict(list)
    covered_offsets = defaultdict(set)
    suffixes = (
        s
        for n, text in texts.items()
        for s in extract_anchored_suffixes(n, text.encode(), window)
    )
    for _, key_hash, suffix in assign_suffix_keys(
        deduplicate_suffixes(suffixes, spans), window, [range(hot_hash_limit)] * 2
    ):
        buckets[key_hash].append(suffix)
    for bucket in buckets.values():
        spans += iter_repeated_spans(merge_runs([encode_run(sorted(bucket))]), window)
    for doc_id, start, end in spans:
        covered_offsets[doc_id].update(range(start, end))
    for doc_id, (_, expected_spans, _) in brute_force.remove_repeated_substrings(
        texts, window
    ).items():
        assert covered_offsets[doc_id] == {
            offset for span in expected_spans for offset in range(*span)
        }


def test_handles_edge_case_rows(spark):
    actual = collect_by_id(remove_repeats(create_edge_case_documents_df(spark)))
    assert actual == brute_force.remove_repeated_substrings(EDGE_CASE_TEXTS, 200)
    assert (actual[-1], actual[6][2], actual[7]) == (
        (0, [], b""),
        b"!",
        (30_000, [(0, 30_000)], b""),
    )


def test_repeat_requires_at_least_200_bytes_within_one_document(spark):
    long_text, short_text, split_text = (
        random.Random(seed).randbytes(100).hex() for seed in range(3)
    )
    texts = [
        f"<{long_text}>",
        f"({long_text})",
        f"<{short_text[1:]}>",
        f"({short_text[1:]})",
    ]
    texts += [
        split_text[:100],
        split_text[100:],
        split_text,
        f"é{long_text}è{long_text}",
    ]
    actual = collect_by_id(remove_repeats(create_documents_df(spark, enumerate(texts))))
    removed_spans = {doc_id: row[1] for doc_id, row in actual.items() if row[1]}
    assert removed_spans == {0: [(1, 201)], 1: [(1, 201)], 7: [(2, 202), (204, 404)]}


def test_boilerplate_and_duplicates_match_brute_force_with_bounded_buckets(spark):
    rng = random.Random(2)
    boilerplate = generate_text(rng, 60)
    duplicate_text = generate_text(rng, 90)
    texts = {
        n: (
            duplicate_text
            if n % 3 == 0
            else f"{generate_text(rng, 40)} {boilerplate[n % 9 :]} {generate_text(rng, 40)}"
        )
        for n in range(1800)
    }
    docs_df = create_documents_df(spark, texts)
    result_df = remove_repeats(docs_df, suffixes_at_once=600, fan_in=3)
    assert collect_by_id(result_df) == brute_force.remove_repeated_substrings(
        texts, 200
    )

    def get_max_group_size(hot_keys: list[set[int]]) -> int:
        suffixes = (
            s
            for n, text in texts.items()
            for s in extract_anchored_suffixes(n, text.encode(), 200)
        )
        keyed_suffixes = assign_suffix_keys(
            deduplicate_suffixes(suffixes, []), 200, hot_keys
        )
        return max(
            Counter(
                key for key, _ in {(key, s[:2]) for _, key, s in keyed_suffixes}
            ).values()
        )

    assert (
        get_max_group_size(suffix_dedup._find_hot_keys(docs_df, 200, 600))
        < 600
        < get_max_group_size([])
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert remove_repeats(create_documents_df(spark, {})).isEmpty()
    with pytest.raises(ValueError):
        remove_repeats(create_documents_df(spark, {}), min_bytes=0)
