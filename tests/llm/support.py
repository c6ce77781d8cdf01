"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.brute_force import Texts

# Column names that collide with the ones the operators create.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "kept",
        "count",
        "label",
        "size",
        "start",
        "end",
        "name",
        "piece",
        "row",
        "salt",
    ),
    *(
        "component_id",
        "keep_id",
        "token_ids",
        "decoded",
        "spans",
        "kind",
        "content",
        "window",
    ),
)


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate alphabetic words with a skewed frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        f"w{n}".translate(str.maketrans("0123456789", "aebicodufy")) for n in word_ids
    )


def perturb_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


_LONG_TEXT = generate_text(random.Random(0), 130_000)

EDGE_CASE_TEXTS: Texts = {
    -(2**63): "Twin text, with a Capital",
    -1: None,
    0: "",
    1: " \t\n\x0b\x0c\r",
    2: "twin TEXT, with a capital",
    3: "École ÉCOLE İi Kk 😀 日本語 \x00 \x1c",
    4: "école école İi Kk 😀 日本語 \x00 \x1c",
    5: _LONG_TEXT,
    6: _LONG_TEXT[:-1] + "!",
    7: "a" * 30_000,
    8: "one",
    9: "ONE",
    10: "12 ... 345",
    2**63 - 1: "Twin text, with a Capital",
}
# A null id, an exact duplicate row, and a duplicate id whose text sorts first.
NULL_AND_DUPLICATE_ID_ROWS = [(None, "one"), (8, "one"), (2, "another text")]


def create_documents_df(
    spark: SparkSession, rows: Texts | Iterable[tuple]
) -> DataFrame:
    """Build documents from (doc_id, text) or (doc_id, text, lang) rows; other columns are null."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    types = {
        "doc_id": "int64",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "int64",
    }
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).coalesce(4)


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Combine ``EDGE_CASE_TEXTS`` and ``NULL_AND_DUPLICATE_ID_ROWS``, with conflicting columns."""
    return with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS.items(), *NULL_AND_DUPLICATE_ID_ROWS]
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int").coalesce(1)


def collect_by_id(df: DataFrame) -> dict:
    """Collect a dict mapping the first column, which must be unique, to the remaining values."""
    rows = df.collect()
    result = {row[0]: tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def assert_one_row_per_input(result: DataFrame) -> None:
    """Assert that the result has one row per row of ``create_edge_case_documents_df``."""
    expected = [*EDGE_CASE_TEXTS, *(row[0] for row in NULL_AND_DUPLICATE_ID_ROWS)]
    assert sorted(map(str, expected)) == sorted(
        str(row.doc_id) for row in result.collect()
    )
