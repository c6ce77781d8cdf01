"""Tests for exact deduplication based on block ids."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from logloom.llm import exact_dedup
from logloom.llm.exact_dedup import exact_duplicates
from logloom.session import settings_applied
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import get_physical_plan


def test_edge_case_documents_match_brute_force(spark):
    result = collect_by_id(
        exact_duplicates(create_edge_case_documents_df(spark), block_bytes=1 << 15)
    )
    assert result == brute_force.exact_duplicates(EDGE_CASE_TEXTS)
    assert result[-1] == (0, 2, False)
    assert result[2] == (2**63 - 1, 3, False)
    assert result[3][1] == result[5][1] == 1


def test_texts_differing_in_one_block_or_length_are_not_duplicates(spark):
    rng = random.Random(1)
    texts = {
        n: "".join(rng.choices("aAé", [5, 1, 1], k=rng.randint(0, 14)))
        for n in range(3000)
    }
    result = collect_by_id(
        exact_duplicates(create_documents_df(spark, texts), block_bytes=3)
    )
    assert result == brute_force.exact_duplicates(texts)


def test_case_sensitive_matching(spark):
    result = exact_duplicates(
        create_documents_df(spark, {1: "a", 2: "A", 3: "a"}), ignore_case=False
    )
    assert collect_by_id(result) == {1: (3, 2, False), 2: (2, 1, True), 3: (3, 2, True)}


def test_skewed_block_gets_one_id_across_partitions_without_python_udfs(spark):
    text = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    docs = spark.range(9000).select(col("id").alias("doc_id"), text.alias("text"))
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        block_ids = exact_dedup._assign_block_ids(
            exact_dedup._split_into_blocks(docs, 8)
        )
        rows = block_ids.withColumn("task", spark_partition_id()).collect()
    assert len({row.name for row in rows}) == 6001
    assert max(Counter(row.task for row in rows).values()) < 1400
    assert "Python" not in get_physical_plan(
        block_ids
    ) and "Arrow" not in get_physical_plan(block_ids)


def test_handles_empty_input_and_rejects_invalid_block_size(spark):
    assert exact_duplicates(create_documents_df(spark, {})).isEmpty()
    with pytest.raises(ValueError):
        exact_duplicates(create_documents_df(spark, {}), block_bytes=0)
