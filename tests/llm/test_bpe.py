"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random
import struct
import sys
from itertools import compress

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from logloom.llm import bpe
from logloom.llm.merge_replay import build_merge_table, apply_merges
from logloom.llm.pretokens import SPLIT_PATTERN, make_splitter
from logloom.llm.queries import load_default_ranks
from tests.llm.brute_force import build_reference_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    NULL_AND_DUPLICATE_ID_ROWS,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import collect_sorted_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    "it",
    "'s",
    "'LL",
    "'",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "12",
    "٣",
    "½",
    "é",
    "e\u0301",
]
TEXT_FRAGMENTS += [
    "日本",
    "😀",
    "\x1c",
    "\x85",
    "\xa0",
    "\u200b",
    "\ufeff",
    "\0",
    "<|endoftext|>",
    "aaa",
]


@pytest.fixture(scope="module")
def ranks():
    return load_default_ranks()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), min_size=4, unique=True),
    st.lists(st.text("ab", min_size=1, max_size=30)),
)
def test_merges_match_tiktoken_even_if_token_outranks_its_parts(tokens, words):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    ids, offsets = apply_merges(map(str.encode, words), ranks, build_merge_table(ranks))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(build_reference_encoder(ranks), words))


@pytest.fixture(scope="module")
def splitters():
    return make_splitter(), make_splitter(f"(?:{SPLIT_PATTERN})")


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, *"'''stmdrevll"])).map("".join)
        | st.text()
    )
)
def test_vectorized_splitter_matches_regex_splitter(splitters, texts):
    actual, expected = (split(pa.array(texts, pa.string())) for split in splitters)
    assert [part.tolist() for part in actual] == [part.tolist() for part in expected]


@pytest.mark.parametrize(
    ("neighbour", "kind"), [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_unicode_character_classes_match_tiktoken(splitters, neighbour, kind):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    matcher = tiktoken.Encoding(
        "kind", pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    _, offsets = splitters[0](
        pa.array([neighbour + character for character in characters])
    )
    same_class = "".join(compress(characters, offsets[1:] - offsets[:-1] == 1))
    assert set(same_class) == set(
        matcher.decode(matcher.encode_ordinary("".join(characters)))
    )


def test_letter_unknown_to_tiktoken_groups_with_contraction_apostrophe(splitters):
    ideograph = "\U000323b0"
    for split in splitters:
        words, _ = split(pa.array([f"a{ideograph}'s"]))
        assert words.cast(pa.string()).to_pylist() == ["a", f"{ideograph}'", "s"]


def test_edge_case_documents_round_trip(spark, ranks):
    encode = build_reference_encoder(ranks)
    encoded = bpe.encode(create_edge_case_documents_df(spark), ranks)
    decoded = bpe.decode(encoded.withColumn("decoded", encoded.doc_id), ranks)
    input_rows = [
        (doc_id, text or "")
        for doc_id, text in [*EDGE_CASE_TEXTS.items(), *NULL_AND_DUPLICATE_ID_ROWS]
    ]
    expected = [(doc_id, encode(text), text.encode()) for doc_id, text in input_rows]
    actual = map(tuple, decoded.select("doc_id", "token_ids", "decoded").collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("lexicon_bytes", [0, 5000, 1 << 20])
def test_packed_ids_are_independent_of_lexicon_size(spark, ranks, lexicon_bytes):
    rng = random.Random(1)
    encode = build_reference_encoder(ranks)
    texts = {
        n: "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))
        for n in range(1500)
    }
    encoded = bpe.encode(
        create_documents_df(spark, texts),
        ranks,
        packed=True,
        lexicon_bytes=lexicon_bytes,
    )
    assert collect_by_id(bpe.decode(encoded, ranks)) == {
        n: (struct.pack(f"<{len(encode(text))}I", *encode(text)), text.encode())
        for n, text in texts.items()
    }


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    ranks = BYTE_RANKS | {b"ab": 300}
    df = spark.createDataFrame(
        [(None,), ([300, 99],), ([299],)], "token_ids array<int>"
    )
    valid_df = df.filter("token_ids IS NULL OR token_ids[0] = 300")
    assert collect_sorted_tuples(bpe.decode(valid_df, ranks).select("decoded")) == [
        (b"",),
        (b"abc",),
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(df, ranks).collect()


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert bpe.decode(
        bpe.encode(create_documents_df(spark, {}), BYTE_RANKS), BYTE_RANKS
    ).isEmpty()
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(create_documents_df(spark, {}), {b"a": 0})
