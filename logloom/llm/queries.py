"""Named queries that run each corpus operator on a table directory, one result row per document."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    length,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from logloom.llm import bpe, exact_dedup, near_dedup, warc
from logloom.llm.corpus import (
    ascii_lower,
    select_id_and_text,
    in_fold,
    read_corpus_table,
    deduplicate_by_doc_id,
)
from logloom.llm.decontamination import find_contamination
from logloom.llm.language import fit_languages, identify_languages
from logloom.llm.merge_replay import Ranks, load_ranks
from logloom.llm.pii import find_personal_data
from logloom.llm.pii_candidates import KINDS
from logloom.llm.quality import fit_quality, score_quality
from logloom.llm.suffix_dedup import remove_repeats
from logloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from logloom.storage.workspace import work_folder

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3

# The fold held out from training for each model, as (fold index, number of folds).
TOXICITY_HELD_OUT = (2, 4)
QUALITY_HELD_OUT = (0, 5)
LANGUAGE_HELD_OUT = (1, 3)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents transitively by word-bigram Jaccard similarity of at least 0.8."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return near_dedup.near_duplicates(docs, shingle_words=2, threshold=0.8)


def web_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read the records back."""
    folder = work_folder(spark, "archive")
    warc.write_archive(read_corpus_table(spark, sf_dir, "pages"), folder)
    records = warc.read_archive(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return _select_predictions(
        score_toxicity(docs, fit_default_toxicity_model(spark, sf_dir)),
        TOXICITY_HELD_OUT,
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group identical documents, ignoring ASCII case, and keep the last of each group."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    digest = sha2(ascii_lower(col("text")), 256).alias("text_sha256")
    digests = deduplicate_by_doc_id(select_id_and_text(docs)).select("doc_id", digest)
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_id")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    parameters = fit_quality(
        docs, _read_training_labels(spark, sf_dir, "quality", QUALITY_HELD_OUT)
    )
    return _select_predictions(score_quality(docs, parameters), QUALITY_HELD_OUT)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans. Per-kind counts and the digest cover verified spans only."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    kind = col("kind")
    is_verified = col("is_verified")

    def serialize_spans(condition: Column) -> Column:
        entry = concat_ws(":", kind, "start", "end").alias("entry")
        sortable_entry = struct(
            "start", array_position(lit(list(KINDS)), kind), "end", entry
        )
        return array_join(
            sort_array(collect_list(when(condition, sortable_entry)))["entry"], ","
        )

    doc_ids = docs.select("doc_id").dropna().distinct()
    return (
        doc_ids.join(find_personal_data(docs), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *(
                count_if(is_verified & (kind == name)).alias(f"n_{name}")
                for name in KINDS
            ),
            sha2(serialize_spans(is_verified), 256).alias("base_sha256"),
            serialize_spans(kind.isNotNull()).alias("spans"),
            count_if(~is_verified).alias("n_added"),
        )
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every substring of at least 200 bytes that occurs more than once in the corpus."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, sf_dir, "documents"), min_bytes=200
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and then decode every document with the multilingual vocabulary."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return bpe.encode(docs, load_default_ranks(), packed=True, decoded=True).select(
        "doc_id",
        shiftright(length("token_ids"), 2).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language, training on two thirds of the documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(*LANGUAGE_HELD_OUT)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def get_reference_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over the corpus views, or None if it has none."""
    file = files(__package__) / "sql" / f"{name}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def fit_default_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus in ``sf_dir``, excluding the held-out fold."""
    labels = _read_training_labels(spark, sf_dir, "toxic", TOXICITY_HELD_OUT)
    return fit_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)


def load_default_ranks(folder: str | None = None) -> Ranks:
    """Load the multilingual vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return load_ranks(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _read_training_labels(
    spark: SparkSession, sf_dir: str, column: str, held_out: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(*held_out))
    return labels.select("doc_id", col(column).alias("label"))


def _select_predictions(scored: DataFrame, held_out: tuple[int, int]) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(*held_out).alias("held_out"), "score", predicted
    )


def _total_length(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )
