"""Tests for the named corpus queries and the pipeline, run on the sample tables."""

import shutil
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logloom.llm import queries
from logloom.llm.corpus import TABLE_SCHEMAS
from tests.llm import brute_force
from tests.llm.brute_force import build_reference_encoder, sha256
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def folder() -> str:
    return get_sample_data_dir("sf0.01")


def column(folder: str, table_name: str, column_name: str) -> dict:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(
        zip(arrow_table.column(0).to_pylist(), arrow_table[column_name].to_pylist())
    )


@pytest.fixture(scope="module")
def texts(folder) -> dict:
    return column(folder, "documents", "text")


def is_held_out(doc_id: int, fold: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.mark.parametrize(
    "name", ["near_duplicates", "exact_duplicates", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(queries.get_reference_sql(name)))
    assert_same_rows(getattr(queries, name)(spark, folder).toArrow(), expected)


def test_web_archive(spark, folder):
    expected = brute_force.build_archive_records(column(folder, "pages", "html"))
    assert collect_by_id(queries.web_archive(spark, folder)) == expected


def test_repeated_passages(spark, folder, texts):
    assert collect_by_id(queries.repeated_passages(spark, folder)) == {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes),
        )
        for doc_id, (
            size,
            removed_spans,
            retained_bytes,
        ) in brute_force.remove_repeated_substrings(texts, 200).items()
    }


def test_token_round_trip(spark, folder, texts):
    token_ids = dict(
        zip(
            texts,
            map(build_reference_encoder(queries.load_default_ranks()), texts.values()),
        )
    )
    assert collect_by_id(queries.token_round_trip(spark, folder)) == {
        n: (
            len(token_ids[n]),
            sha256(struct.pack(f"<{len(token_ids[n])}I", *token_ids[n])),
            sha256(text),
        )
        for n, text in texts.items()
    }


def test_personal_data(spark, folder, texts):
    actual = collect_by_id(queries.personal_data(spark, folder))
    assert actual.keys() == texts.keys()
    for doc_id, (*counts, digest, spans, n_added) in actual.items():
        verified_spans = brute_force.find_verified_spans(texts[doc_id])
        entries = [":".join(map(str, span)) for span in verified_spans]
        kinds = [span[0] for span in verified_spans]
        assert counts == list(map(kinds.count, brute_force.BASE_PATTERNS))
        assert digest == sha256(",".join(entries))
        added_spans = [
            entry.split(":")
            for entry in spans.split(",")
            if entry and entry not in entries
        ]
        assert set(entries) <= set(spans.split(",")) and len(added_spans) == n_added
        assert all(
            texts[doc_id][int(start) : int(end)].isdigit()
            for _, start, end in added_spans
        )


@pytest.mark.parametrize(
    ("query", "table", "target", "held_out", "least_accuracy"),
    [
        (queries.toxicity_scores, "labels", "toxic", (2, 4), 0.92),
        (queries.quality_scores, "labels", "quality", (0, 5), 0.95),
        (queries.document_languages, "documents", "lang", (1, 3), 0.99),
    ],
)
def test_models_meet_holdout_accuracy_without_label_leakage(
    spark, folder, texts, tmp_path, query, table, target, held_out, least_accuracy
):
    result_df = query(spark, folder)
    labels = column(folder, table, target)
    prediction_col = "lang_pred" if target == "lang" else "predicted"
    predictions = collect_by_id(
        result_df.select("doc_id", "held_out", prediction_col, "score")
    )
    assert {n: row[0] for n, row in predictions.items()} == {
        n: is_held_out(n, *held_out) for n in texts
    }
    is_correct = [
        predictions[n][1] == label for n, label in labels.items() if predictions[n][0]
    ]
    assert sum(is_correct) >= least_accuracy * len(is_correct)

    for name in ("documents", "labels"):
        shutil.copyfile(f"{folder}/{name}.parquet", tmp_path / f"{name}.parquet")
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    altered_labels = [
        max(labels.values()) if predictions[n][0] else label
        for n, label in labels.items()
    ]
    arrow_table = arrow_table.drop_columns(target).append_column(
        target, pa.array(altered_labels)
    )
    pq.write_table(arrow_table, tmp_path / f"{table}.parquet")
    assert collect_by_id(query(spark, str(tmp_path))) == collect_by_id(result_df)


def test_each_pipeline_stage_consumes_previous_stage_output(spark, folder, texts):
    scores = collect_by_id(queries.toxicity_scores(spark, folder))
    benchmark_items = list(column(folder, "benchmark", "text").items())
    stage_filters = [
        lambda docs: {n: not scores[n][2] for n in docs},
        lambda docs: {
            n: row[2] for n, row in brute_force.exact_duplicates(docs).items()
        },
        lambda docs: {
            n: row[2] for n, row in brute_force.near_duplicates(docs, 5).items()
        },
        lambda docs: {
            n: not row[1]
            for n, row in brute_force.contamination(docs, benchmark_items).items()
        },
    ]
    for stage_filter in stage_filters:
        keep_mask = stage_filter(texts)
        assert not all(keep_mask.values())
        texts = {n: text for n, text in texts.items() if keep_mask[n]}
    encode = build_reference_encoder(queries.load_default_ranks())
    expected = {n: (len(encode(text)), encode(text), text) for n, text in texts.items()}
    assert collect_by_id(corpus_pipeline.run(spark, folder)) == expected


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("exact_dedup", [-(2**63), -1, 2, 8]),
        ("near_dedup", [2, 6, 9, 2**63 - 1]),
        ("decontamination", []),
        ("tokenize", []),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, create_edge_case_documents_df(spark), folder)
    texts = {n: text for n, text in EDGE_CASE_TEXTS.items() if n not in dropped}
    if name == "tokenize":
        texts[-1] = ""
    else:
        assert result_df.columns == list(TABLE_SCHEMAS["documents"])
    assert collect_by_id(result_df.select("doc_id", "text")) == {
        n: (text,) for n, text in texts.items()
    }
    assert stage(spark, create_documents_df(spark, {}), folder).isEmpty()
