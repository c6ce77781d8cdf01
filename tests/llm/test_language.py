"""Tests for mixed-language identification, using synthetic languages built from syllables."""

import random

import pytest

from logloom.llm.language import fit_languages, identify_languages
from tests.llm.support import (
    assert_one_row_per_input,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ta ne su ri an".split(),
    "bb": "sch ung ber ei ne an ü keit".split(),
    "cc": "да не ко ст ов ри".split(),
}


def generate_language_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = rng.choices(list(SYLLABLES), [10, 3, 1], k=200)
    rows = [
        (n, generate_language_text(rng, lang, 50), lang) for n, lang in enumerate(langs)
    ]
    rows += [
        (None, None, "aa"),
        (1, "unnamed", None),
        (2, "12 34", "no letters"),
        *rows[:3],
    ]
    return fit_languages(with_conflicting_columns(create_documents_df(spark, rows)))


def test_identifies_single_language_in_short_unseen_texts(spark, model):
    rng = random.Random(2)
    langs = rng.choices(list(SYLLABLES), k=300)
    texts = {
        n: generate_language_text(rng, lang, rng.choice([3, 200]))
        for n, lang in enumerate(langs)
    }
    predictions = collect_by_id(
        identify_languages(create_documents_df(spark, texts), model)
    )
    assert model.languages == list(SYLLABLES)
    assert [predictions[n][2] for n in texts] == [[(lang, 1.0)] for lang in langs]


def test_estimates_language_proportions_and_ignores_isolated_foreign_word(spark, model):
    rng = random.Random(3)
    segments = {
        lang: generate_language_text(rng, lang, n)
        for lang, n in [("aa", 60), ("cc", 80), ("bb", 300)]
    }
    mixed_text = " ".join(segments.values())
    docs_df = create_documents_df(
        spark, {1: mixed_text, 2: f"{segments['bb']} kalomi {segments['bb']}"}
    )
    predictions = collect_by_id(identify_languages(docs_df, model))
    proportions = {
        lang: len(segment.encode()) / len(mixed_text.encode())
        for lang, segment in segments.items()
    }
    assert dict(predictions[1][2]) == pytest.approx(proportions, abs=0.02)
    assert (
        predictions[1][:2]
        == predictions[1][2][0]
        == ("bb", pytest.approx(proportions["bb"], abs=0.02))
    )
    assert predictions[2] == ("bb", 1.0, [("bb", 1.0)])
    assert collect_by_id(identify_languages(docs_df, model, penalty=1e6))[1][2] == [
        ("bb", 1.0)
    ]


def test_detects_all_trained_languages_in_one_text(spark):
    rng = random.Random(4)
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu"]

    def generate_words(letters: str, n_words: int) -> str:
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n_words))

    training_rows = [
        (n, generate_words(letters, 500), letters)
        for n, letters in enumerate(alphabets)
    ]
    lengths = {letters: 100 + 20 * n for n, letters in enumerate(alphabets)}
    mixed_df = create_documents_df(
        spark, {1: " ".join(generate_words(*spec) for spec in lengths.items())}
    )
    predictions = collect_by_id(
        identify_languages(
            mixed_df, fit_languages(create_documents_df(spark, training_rows))
        )
    )
    proportions = {
        letters: length / sum(lengths.values()) for letters, length in lengths.items()
    }
    assert dict(predictions[1][2]) == pytest.approx(proportions, abs=0.01)
    assert predictions[1][:2] == ("stu", pytest.approx(proportions["stu"], abs=0.01))


def test_handles_edge_case_rows(spark, model):
    predictions_df = identify_languages(create_edge_case_documents_df(spark), model)
    assert_one_row_per_input(predictions_df)
    rows = predictions_df.collect()
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (doc_id, 0.0) for doc_id in (-1, 0, 1, 10)
    }
    assert all(0 <= row.score <= 1 for row in rows)


def test_breaks_ties_alphabetically_by_language(spark):
    duplicates_df = create_documents_df(spark, [(1, "same", "yy"), (2, "same", "xx")])
    assert collect_by_id(
        identify_languages(duplicates_df, fit_languages(duplicates_df))
    )[1][:2] == ("xx", 0.5)
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(duplicates_df, max_languages=1)


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_df = create_documents_df(spark, {})
    assert identify_languages(empty_df, model).isEmpty()
    predictions_df = identify_languages(
        create_documents_df(spark, {1: "text"}), fit_languages(empty_df)
    )
    assert collect_by_id(predictions_df) == {1: ("und", 0.0, [])}
