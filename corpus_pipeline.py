"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage consumes the full output of the previous one. All but the last return the ``documents``
columns unchanged, including nulls, and drop any other column. Every stage drops rows with a null
doc_id and deduplicates by doc_id, keeping the maximum text value. Null text is treated as empty,
long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from logloom.llm import bpe
from logloom.llm.corpus import (
    broadcast_if_small,
    read_corpus_table,
    cast_to_schema,
    deduplicate_by_doc_id,
)
from logloom.llm.decontamination import find_contamination
from logloom.llm.exact_dedup import exact_duplicates
from logloom.llm.near_dedup import near_duplicates
from logloom.llm.queries import (
    DECISION_THRESHOLD,
    load_default_ranks,
    fit_default_toxicity_model,
)
from logloom.llm.toxicity import score_toxicity
from logloom.storage.workspace import materialize, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on ``sf_dir`` and drop documents scoring at or above the threshold."""
    docs = _prepare_documents(docs)
    scores = score_toxicity(docs, fit_default_toxicity_model(spark, sf_dir))
    return _exclude_documents(docs, scores.filter(col("score") >= DECISION_THRESHOLD))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest doc_id."""
    docs = _prepare_documents(docs)
    return _exclude_documents(docs, exact_duplicates(docs).filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts sharing 80% of their 5-word shingles; keep each cluster's smallest doc_id."""
    docs = _prepare_documents(docs)
    return _exclude_documents(docs, near_duplicates(docs).filter(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    docs = _prepare_documents(docs)
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, contamination.filter(size("spans") > 0))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as (doc_id, n_tokens, token_ids, text), with text decoded from the IDs."""
    return bpe.encode(
        _prepare_documents(docs), load_default_ranks(), decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "stages") as scratch_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_doc_id(cast_to_schema(docs, "documents"))


def _exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(
        materialize(rejected_docs.select("doc_id")), row_bytes=32
    )
    return docs.join(rejected_ids, "doc_id", "left_anti")
