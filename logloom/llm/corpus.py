"""Corpus table schemas and helpers shared by all corpus operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
)

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "benchmark": {"item_id": "string", "text": "string"},
}

BROADCAST_BYTES = 32 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, one of the tables in ``TABLE_SCHEMAS``."""
    return cast_to_schema(spark.read.parquet(f"{folder}/{name}.parquet"), name)


def cast_to_schema(rows: DataFrame, table_name: str, *columns: str) -> DataFrame:
    """Select ``columns`` (default: all schema columns) and cast them to their declared types."""
    schema = TABLE_SCHEMAS[table_name]
    return rows.select(
        *(col(name).cast(schema[name]).alias(name) for name in columns or schema)
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only (doc_id, text) to avoid column name collisions. Null text becomes empty."""
    return cast_to_schema(docs, "documents", "doc_id", "text").fillna({"text": ""})


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per doc_id, for operators that use it as a unique key.

    Rows with a null doc_id are dropped. Among duplicates, the row whose text sorts last is kept.
    Texts are shuffled only if there are duplicate ids.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_docs
    sort_key = struct("text", *(name for name in docs.columns if name != "text"))
    deduplicated = valid_docs.groupBy("doc_id").agg(F.max(sort_key).alias("row"))
    return deduplicated.select("row.*").select(*docs.columns)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the doc_id string's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def is_broadcastable(df: DataFrame, row_bytes: int | Column) -> bool:
    """Sum ``row_bytes`` to check whether a materialized table fits in ``BROADCAST_BYTES``."""
    (total_bytes,) = df.agg(F.sum(lit(row_bytes))).first()
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Hint a broadcast join if a materialized table ``is_broadcastable``, else a sort-merge join.

    Broadcasting a small table avoids shuffling the texts it is joined to.
    """
    return df.hint("broadcast" if is_broadcastable(df, row_bytes) else "merge")
