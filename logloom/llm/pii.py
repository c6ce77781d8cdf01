"""Detect and redact PII by scoring candidates with gradient-boosted trees, without Python UDFs.

High-recall regexes generate overlapping candidate spans. The trees score each span from its format
and context, and per-kind thresholds calibrated on held-out documents select the spans to redact.
Spans that pass strict validation for their kind are always selected. The trees are trained with
MLlib and compiled into a single SQL expression.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    exp,
    expr,
    floor,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    substring,
    upper,
    xxhash64,
    zip_with,
)

from logloom.functions.draws import hash_to_index
from logloom.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_doc_id,
)
from logloom.llm.pii_candidates import generate_candidate_spans
from logloom.llm.spans import merge_spans
from logloom.storage.workspace import materialize, scratch_folder

_SPAN_COLUMNS = ["doc_id", "kind", "start", "end"]
_CALIBRATION_FOLDS = 3
_SCORE_STEPS = 100


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: a SQL expression for the log-odds and a minimum score per PII kind."""

    log_odds: str = "0"
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the sigmoid of the log-odds, in [0, 1]."""
        return 1 / (1 + exp(-expr(self.log_odds)))

    def accepts(self, score: Column) -> Column:
        """Check whether the score meets its kind's threshold. Kinds without one are rejected."""
        accepted = lit(False)
        for kind, threshold in self.thresholds.items():
            accepted |= (col("kind") == kind) & (score >= threshold)
        return accepted


def find_personal_data(
    docs: DataFrame,
    annotations: DataFrame | None = None,
    model: SpanModel | None = None,
    min_probability: float = 0.8,
) -> DataFrame:
    """Return PII spans as (doc_id, kind, start, end, is_verified, score) rows.

    Offsets are in code points, and ``end`` is exclusive. If ``model`` is omitted, one is trained on
    ``annotations`` (doc_id, kind, start, end), falling back to rule-based labels if there are none.
    Annotations must list all PII in the documents they reference. Unverified spans that are fully
    contained in a verified span are dropped.

    Null and empty texts have no spans, and long texts are not truncated. Spans with the same
    offsets and kind are deduplicated. Rows with a null doc_id are dropped, and duplicate doc_ids
    are deduplicated by taking the maximum text. Other columns are ignored, and empty input returns
    no rows.
    """
    with scratch_folder(docs.sparkSession, "candidates") as scratch_dir:
        candidates = materialize(
            generate_candidate_spans(deduplicate_by_doc_id(select_id_and_text(docs))),
            scratch_dir,
        )
        if model is None:
            model = fit_span_model(
                label_candidates(candidates, annotations), min_probability
            )
        scored = candidates.withColumn("score", model.score())
        accepted = scored.filter(col("is_verified") | model.accepts(col("score")))
        non_redundant = accepted.filter(col("is_verified") | ~col("is_covered"))
        max_aggs = (F.max(name).alias(name) for name in ("is_verified", "score"))
        return materialize(non_redundant.groupBy(*_SPAN_COLUMNS).agg(*max_aggs))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return (doc_id, text) rows with each merged span replaced by its first kind, e.g. [EMAIL]."""
    first_kind = min_by("kind", struct("start", -col("end"), "kind")).alias("kind")
    sorted_spans = sort_array(collect_list(struct("start", "end", "kind"))).alias(
        "runs"
    )
    spans_by_doc = materialize(
        merge_spans(spans, first_kind).groupBy("doc_id").agg(sorted_spans)
    )
    docs_with_spans = deduplicate_by_doc_id(select_id_and_text(docs)).join(
        broadcast_if_small(spans_by_doc, 48 + 48 * size("runs")), "doc_id", "left"
    )

    def redact_segment(prev_end: Column, span: Column) -> Column:
        length = coalesce(span["start"], F.length("text")) - prev_end
        gap = substring("text", (prev_end + 1).cast("int"), length.cast("int"))
        return concat_ws("", gap, concat(lit("["), upper(span["kind"]), lit("]")))

    segments = zip_with(array_prepend(col("runs.end"), 0), "runs", redact_segment)
    return docs_with_spans.select(
        "doc_id", coalesce(array_join(segments, ""), "text").alias("text")
    )


def label_candidates(
    candidates: DataFrame, annotations: DataFrame | None = None
) -> DataFrame:
    """Add ``label``: 1 if an annotated span of the same kind contains the candidate, otherwise 0.

    An annotation with null offsets marks a document as PII-free. Without annotations, rule-based
    labels are used. Candidates with an unknown label are dropped.
    """
    if annotations is None:
        return candidates.withColumn("label", col("rule_label")).dropna(subset="label")

    def contains_candidate(span: Column) -> Column:
        is_contained = (span["start"] <= col("start")) & (col("end") <= span["end"])
        return (is_contained & (span["kind"] == col("kind"))).eqNullSafe(True)

    spans_by_doc = annotations.groupBy("doc_id").agg(
        collect_set(struct(*_SPAN_COLUMNS)).alias("marked")
    )
    joined = candidates.join(spans_by_doc, "doc_id")
    return joined.withColumn(
        "label", exists("marked", contains_candidate).cast("int")
    ).drop("marked")


def fit_span_model(
    labelled: DataFrame,
    min_probability: float = 0.8,
    max_examples: int = 50_000,
    n_trees: int = 20,
    max_depth: int = 4,
) -> SpanModel:
    """Train a GBT classifier on at most ``max_examples`` candidates from two thirds of the documents.

    All candidates from the held-out third are used to calibrate the thresholds, which are set where
    the fraction of positive spans exceeds ``min_probability``. If the training sample lacks either
    class, the returned model rejects every candidate.
    """
    is_held_out = hash_to_index(_CALIBRATION_FOLDS, col("doc_id")) == 0
    sort_key = xxhash64(*_SPAN_COLUMNS, "features.generator")
    sample = labelled.filter(~is_held_out).orderBy(sort_key).limit(max_examples)
    feature_names = labelled.schema["features"].dataType.names
    with scratch_folder(labelled.sparkSession, "examples") as scratch_dir:
        examples = materialize(sample.select("label", "features.*"), scratch_dir)
        if examples.select("label").distinct().count() < 2:
            return SpanModel()
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(examples)
        gbt_model = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=0.2, seed=0
        ).fit(vectors)
    # MLlib's margin is half the log-odds.
    log_odds = " + ".join(
        f"{2 * weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    scored = labelled.filter(is_held_out).withColumn(
        "score", SpanModel(log_odds).score()
    )
    return SpanModel(log_odds, _calibrate_thresholds(scored, min_probability))


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the lines of an MLlib tree's debug string into nested SQL IF expressions."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"IF(features.{feature_names[int(feature)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"


def _calibrate_thresholds(
    scored: DataFrame, min_probability: float
) -> dict[str, float]:
    """Return, per kind, the score at which an isotonic fit of the labels crosses ``min_probability``.

    This is the cutoff that maximizes the sum of ``label - min_probability`` over the candidates at
    or above it. Ties are broken by taking the median cutoff.
    """
    score_bin = floor(col("score") * _SCORE_STEPS).alias("step")
    bin_counts = (
        scored.groupBy("kind", score_bin).agg(F.sum("label"), count("*")).collect()
    )
    thresholds = {}
    for kind in sorted({row.kind for row in bin_counts}):
        bin_gains = sorted(
            (bin_id, n_pos - n * min_probability)
            for bin_kind, bin_id, n_pos, n in bin_counts
            if bin_kind == kind
        )
        cutoff_gains = [
            sum(gain for bin_id, gain in bin_gains if bin_id >= cutoff)
            for cutoff in range(_SCORE_STEPS + 1)
        ]
        if max(cutoff_gains) > 0:
            best_cutoffs = [
                cutoff
                for cutoff, gain in enumerate(cutoff_gains)
                if gain == max(cutoff_gains)
            ]
            thresholds[kind] = best_cutoffs[len(best_cutoffs) // 2] / _SCORE_STEPS
    return thresholds
