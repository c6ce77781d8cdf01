"""Tests for PII detection and redaction. All addresses, card and phone numbers are synthetic."""

import random
import re

import pytest

from logloom.llm.pii import SpanModel, _calibrate_thresholds, find_personal_data, redact
from logloom.llm.pii_candidates import generate_candidate_spans
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_tuples

SPAN_COLUMNS = ("doc_id", "kind", "start", "end")
TEXT_FRAGMENTS = [
    "a",
    "Zz",
    "_",
    "@",
    "@b.c",
    ".",
    ".",
    "-",
    " ",
    " ",
    "+",
    "+1",
    "(",
    ")",
    "😀",
    "é",
]
TEXT_FRAGMENTS += [
    "\n",
    "0",
    "25",
    "255",
    "256",
    "007",
    "1.2.3",
    "4111 1111",
    "11111111",
    "555-0100",
]

# In these templates, # is a placeholder for a digit and braces delimit the PII span.
PII_TEMPLATES = [
    ("call me on {(###) ###-####}", "phone"),
    ("{+1 (###) 555-####}", "phone"),
    ("write to {ann## [at] example [dot] org}", "email"),
    ("client {2001:db8::####}", "ip"),
    ("card {#### #### #### ####}", "card"),
]
NON_PII_TEMPLATES = [
    "on 2021-0#-1#",
    "order ################",
    "at 1#:3#:4#",
    "version 3##.4##.#.#",
]


def generate_labeled_text(
    rng: random.Random, doc_id: int, template: str, kind: str | None
) -> tuple[str, tuple]:
    rendered = re.sub("#", lambda _: rng.choice("0123456789"), template)
    text = f"{generate_text(rng, 12)} {rendered} {generate_text(rng, 12)}"
    bounds = (text.index("{"), text.index("}") - 1) if kind else (None, None)
    return re.sub("[{}]", "", text), (doc_id, kind, *bounds)


def create_labeled_corpus(spark, templates: list[tuple]):
    rng = random.Random(1)
    texts, spans = zip(
        *(
            generate_labeled_text(rng, n, *template)
            for n, template in enumerate(templates)
        )
    )
    return create_documents_df(spark, enumerate(texts)), list(spans)


def test_verified_spans_match_reference_patterns(spark):
    rng = random.Random(2)
    texts = {
        n: "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40)))
        for n in range(4000)
    }
    texts[-1] = (
        "😀a@b.c_d@e.f 0000255.0.0.1.2.3.4.5 +4111 1111 1111 1111 4111111111111111@x.y"
    )
    candidates_df = generate_candidate_spans(create_documents_df(spark, texts))
    expected = [
        (n, *span) for n in texts for span in brute_force.find_verified_spans(texts[n])
    ]
    assert {span[1] for span in expected} == set(brute_force.BASE_PATTERNS)
    assert collect_sorted_tuples(
        candidates_df.where("is_verified").select(*SPAN_COLUMNS)
    ) == sorted(expected)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(candidates_df))


def test_long_character_runs_avoid_overflow_and_quadratic_time(spark):
    runs = ["a" * 400_000, "7" * 400_000, "1 " * 200_000, "+1" + " " * 400_000]
    texts = [f"{run}, x@y.z" for run in runs] + ["x@y" + ".z" * 200_000]
    pii_df = find_personal_data(
        create_documents_df(spark, enumerate(texts)), model=SpanModel()
    )
    assert collect_sorted_tuples(pii_df.select("doc_id", "kind", "end")) == [
        (n, "email", len(text)) for n, text in enumerate(texts)
    ]


def test_model_trained_on_rule_labels_generalizes_to_unlabeled_spans(spark):
    no_context_templates = [
        ("{(###) ###-####}", "phone"),
        ("{bob (at) example.com}", "email"),
    ]
    negative_templates = [(template, None) for template in NON_PII_TEMPLATES]
    docs_df, spans = create_labeled_corpus(
        spark, (PII_TEMPLATES + negative_templates) * 40 + no_context_templates * 10
    )
    pii_df = find_personal_data(docs_df)
    verified_spans = set(
        collect_sorted_tuples(pii_df.where("is_verified").select(*SPAN_COLUMNS))
    )
    assert (
        set(collect_sorted_tuples(pii_df.select(*SPAN_COLUMNS)))
        == {span for span in spans if span[1]} | verified_spans
    )


def test_annotations_override_rule_labels(spark):
    templates = [("order {###-###-####}", "phone"), ("call ###-###-####", None)]
    docs_df, spans = create_labeled_corpus(spark, templates * 60)
    annotations_df = spark.createDataFrame(
        spans[:80], "doc_id long, kind string, start int, end int"
    )
    assert (
        collect_sorted_tuples(
            find_personal_data(docs_df, annotations_df).select(*SPAN_COLUMNS)
        )
        == spans[::2]
    )


@pytest.mark.parametrize(("min_probability", "threshold"), [(0.5, 0.31), (0.8, 0.71)])
def test_calibrates_thresholds_to_min_probability(spark, min_probability, threshold):
    positives_by_score = {0.1: 1, 0.5: 6, 0.9: 10}
    rows = [
        ("ip", score, int(n < n_positive))
        for score, n_positive in positives_by_score.items()
        for n in range(10)
    ]
    scored_df = spark.createDataFrame(
        [*rows, ("card", 0.9, 0)], ["kind", "score", "label"]
    )
    assert _calibrate_thresholds(scored_df, min_probability) == {"ip": threshold}


def test_overlapping_spans_are_redacted_once(spark):
    docs_df = create_documents_df(
        spark, {1: "é😀 a@10.0.0.1, +1 (202) 555-0100", 2: "b@c.d", 3: "clean"}
    )
    redacted_df = redact(docs_df, find_personal_data(docs_df, model=SpanModel()))
    assert collect_by_id(redacted_df) == {
        1: ("é😀 [EMAIL], [PHONE]",),
        2: ("[EMAIL]",),
        3: ("clean",),
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    emails_df = create_documents_df(
        spark, [(50, "a@b.c"), (50, "a@b.c"), (50, None), (None, "d@e.f")]
    )
    docs_df = create_edge_case_documents_df(spark).unionByName(
        emails_df, allowMissingColumns=True
    )
    pii_df = find_personal_data(docs_df)
    assert collect_sorted_tuples(pii_df.select(*SPAN_COLUMNS)) == [(50, "email", 0, 5)]
    assert collect_by_id(redact(docs_df, pii_df)) == {
        doc_id: (text or "",)
        for doc_id, text in (EDGE_CASE_TEXTS | {50: "[EMAIL]"}).items()
    }
    assert find_personal_data(create_documents_df(spark, {})).isEmpty()
