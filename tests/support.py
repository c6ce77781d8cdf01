"""Test helpers for building small input tables and comparing results against DuckDB."""

import datetime as dt
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.sources.tables import SCHEMAS

NOON = dt.datetime(2025, 3, 5, 12)


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def at(seconds: float = 0, minutes: float = 0, days: float = 0) -> dt.datetime:
    """Return a timestamp at the given offset from ``NOON``."""
    return NOON + dt.timedelta(days=days, minutes=minutes, seconds=seconds)


def make_log_lines(
    file_id: int,
    texts: Iterable[str],
    host_id: int = 1,
    file_name: str = "app.2025-03-05.log",
    shipped_at: dt.datetime | None = NOON,
) -> list[tuple]:
    """Build log_lines rows for consecutive lines of one file."""
    rows, offset = [], 0
    for text in texts:
        rows.append((file_id, offset, host_id, file_name, text, shipped_at))
        offset += len(text.encode()) + 1
    return rows


def make_log_record(
    record_id: int,
    ts: dt.datetime,
    level: str | None = "INFO",
    message: str | None = "ok",
    host_id: int = 1,
    thread: str | None = "main",
    logger: str | None = "a.B",
    delay_s: float = 1,
) -> tuple:
    """Build a single log_records row."""
    shipped_at = ts + dt.timedelta(seconds=delay_s)
    return (record_id, ts, host_id, thread, level, logger, message, shipped_at)


def create_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Create an Arrow table with an input table's schema. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, tables: dict[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples."""
    return _sort_nulls_first(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def before_each_write(measure: Callable[[DataFrame], object]) -> Iterator[list]:
    """Record the result of ``measure`` for each DataFrame before it is written as Parquet."""
    measurements = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        measurements.append(measure(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield measurements


def text_of(folder: Path | str) -> str:
    """Read and concatenate the part files of a text output in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over views of the input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def query_duckdb_tuples(data_dir: str, sql: str) -> list[tuple]:
    """Return the result of ``query_duckdb`` as sorted tuples."""
    return _arrow_to_sorted_tuples(query_duckdb(data_dir, sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _arrow_to_sorted_tuples(actual), _arrow_to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _arrow_to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return _sort_nulls_first(zip(*(column.to_pylist() for column in table.columns)))


def _sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
