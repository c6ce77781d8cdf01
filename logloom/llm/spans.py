"""Utilities for DataFrames of document spans (doc_id, start, end). End offsets are exclusive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans, computing ``aggregates`` for each merged span."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens_run", (col("start") > prev_max_end).eqNullSafe(True).cast("int")
    )
    runs = flagged.withColumn("run", F.sum("opens_run").over(doc_window)).groupBy(
        "doc_id", "run"
    )
    merged = runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *aggregates
    )
    return merged.drop("run")
