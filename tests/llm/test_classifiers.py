"""Tests for the toxicity and quality classifiers. All toxic and low-quality text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm.attention import AttentionPass, init_parameters
from logloom.llm.passages import PASSAGE_WORDS, extract_passage_features
from logloom.llm.quality import fit_quality, score_quality
from logloom.llm.toxicity import fit_toxicity, score_toxicity
from logloom.llm.training import draw_stratified_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_one_row_per_input,
    collect_by_id,
    create_documents_df,
    create_labels_df,
    create_edge_case_documents_df,
    generate_text,
)

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


def generate_comment(rng: random.Random, is_toxic: bool) -> str:
    """Generate text with a toxic unigram, bigram or skip-gram. Clean text reverses the pairs."""
    filler = f"f{rng.randrange(10**6)}"
    toxic_phrases = ["grobnik", "go away", f"you {filler} turnip"]
    clean_phrases = ["kind", "away go", f"turnip {filler} you"]
    return " ".join(
        [
            generate_text(rng, 30),
            rng.choice(toxic_phrases if is_toxic else clean_phrases),
            generate_text(rng, 30),
        ]
    )


def generate_page(
    rng: random.Random, noisy_index: int | None, passages: int = 8
) -> str:
    parts = [generate_text(rng, PASSAGE_WORDS) for _ in range(passages)]
    if noisy_index is not None:
        parts[noisy_index] = parts[noisy_index].replace(" ", "$$ ")
    return " ".join(parts)


def test_sharded_toxicity_training_yields_sparse_deterministic_model(spark):
    rng = random.Random(1)
    labels = {n: int(n % 8 == 0) for n in range(6000)}
    texts = {n: generate_comment(rng, label) for n, label in labels.items()}
    texts[-1], labels[-1] = generate_text(rng, 50_000) + " GROBNIK!", 1
    texts[-2], labels[-2] = generate_text(rng, 50_000), 0
    docs = create_documents_df(spark, texts)
    train_labels = [(n, labels[n]) for n in range(5200)]
    model = fit_toxicity(docs, create_labels_df(spark, train_labels))
    scores = collect_by_id(score_toxicity(docs, model))
    assert {n: int(score >= 0.3) for n, (score,) in scores.items()} == labels
    assert len(model.weights) < 100

    refit_model = fit_toxicity(
        docs.repartition(5), create_labels_df(spark, train_labels[::-1])
    )
    assert np.array_equal(model.weights, refit_model.weights)


def test_detects_unseen_toxic_word_forms_by_stem(spark):
    """Each text uses a unique suffix, and the clean word shares a prefix with the toxic word."""
    rng = random.Random(4)
    labels = {n: int(n % 5 == 0) for n in range(1000)}
    texts = {
        n: f"{generate_text(rng, 20)} {'grobnik' if label else 'grobble'}{n} {generate_text(rng, 20)}"
        for n, label in labels.items()
    }
    docs = create_documents_df(spark, texts)
    model = fit_toxicity(
        docs, create_labels_df(spark, [(n, labels[n]) for n in range(800)])
    )
    scores = collect_by_id(score_toxicity(docs, model))
    assert {n: int(score >= 0.3) for n, (score,) in scores.items()} == labels


def test_learns_rare_toxic_word_among_many_frequent_features(spark):
    """The long text has over 75,000 features, each in more toxic documents than the rare word."""
    rng = random.Random(5)
    long_text = " ".join(f"r{n}" for n in range(25_000))
    toxic = [long_text] * 12 + [
        f"{generate_text(rng, 10)} grobnik {generate_text(rng, 10)}" for _ in range(10)
    ]
    texts = dict(enumerate(toxic + [generate_text(rng, 20) for _ in range(200)]))
    train_labels = create_labels_df(spark, [(n, int(n < len(toxic))) for n in texts])
    model = fit_toxicity(create_documents_df(spark, texts), train_labels)
    holdout_docs = create_documents_df(
        spark, {1: f"{generate_text(rng, 20)} grobnik", 2: generate_text(rng, 20)}
    )
    scores = collect_by_id(score_toxicity(holdout_docs, model))
    assert scores[2][0] < 0.3 <= scores[1][0]


def test_attention_locates_noisy_passage_from_document_labels(spark):
    rng = random.Random(2)
    noisy_indices = {n: rng.randrange(8) if n % 4 == 0 else None for n in range(600)}
    texts = {n: generate_page(rng, index) for n, index in noisy_indices.items()}
    texts[600], noisy_indices[600] = generate_page(rng, 59, passages=60), 59
    docs = create_documents_df(spark, texts)
    parameters = fit_quality(
        docs,
        create_labels_df(
            spark, [(n, int(noisy_indices[n] is None)) for n in range(400)]
        ),
    )
    holdout_scores = collect_by_id(
        score_quality(docs.filter("doc_id >= 400"), parameters)
    )
    for n, (score, attention) in holdout_scores.items():
        assert (score >= 0.3) == (noisy_indices[n] is None)
        assert noisy_indices[n] in (None, np.argmax(attention))
        assert sum(attention) == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    parameters = rng.normal(0, 0.5, len(init_parameters(3, 0)))
    instances = rng.normal(size=(9, 3))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def loss(perturbed: np.ndarray) -> float:
        scores = AttentionPass(perturbed, instances, offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    steps = 1e-6 * np.eye(len(parameters))
    numeric_grad = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    assert np.allclose(
        AttentionPass(parameters, instances, offsets).gradient(labels),
        numeric_grad,
        atol=1e-7,
    )


def test_passage_features_are_independent_of_batching():
    texts = [text and text[:2000] for text in EDGE_CASE_TEXTS.values()]
    batched, _ = extract_passage_features(pa.array(texts))
    unbatched = [
        extract_passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(batched, np.vstack(unbatched))


def test_stratified_sample_is_capped_and_reports_prior_correction(spark, tmp_path):
    rows = [(n, int(n < 5)) for n in range(110)] + [
        (0, 0),
        (7, None),
        (8, 2),
        (None, 1),
    ]
    docs = create_documents_df(spark, dict.fromkeys(range(100), "text"))
    sample = draw_stratified_sample(
        docs, create_labels_df(spark, rows), 10, str(tmp_path)
    )
    assert (sample.offered, sample.drawn, sample.rows.count()) == ((95, 5), (10, 5), 15)
    assert sample.correction == pytest.approx(np.log(10.5 / 95.5))


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
@pytest.mark.parametrize("kinds", [[0, 1, None], [1], [0], [None]])
def test_fits_and_scores_edge_case_documents(spark, fit, score, kinds):
    train_labels = create_labels_df(
        spark, [(n, kinds[n % len(kinds)]) for n in EDGE_CASE_TEXTS if n not in (5, 6)]
    )
    model = fit(create_edge_case_documents_df(spark), train_labels)
    scored = score(create_edge_case_documents_df(spark), model)
    assert_one_row_per_input(scored)
    scores = {row.doc_id: row.score for row in scored.collect()}
    assert all(0 <= value <= 1 for value in scores.values())
    assert scores[-1] == pytest.approx(scores[0])
    assert scores[-(2**63)] == pytest.approx(scores[2**63 - 1])


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_empty_input(spark, fit, score):
    empty_df = create_documents_df(spark, {})
    assert score(empty_df, fit(empty_df, create_labels_df(spark, []))).isEmpty()
