from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from logloom import build_session
from logloom.plans.catalog import QUERIES
from tests import awkward
from tests.support import get_sample_data_dir, collect_sorted_tuples, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session whose time zone has a DST change in the test data; results must be unaffected."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Sample data directory with two weeks of logs from a small fleet."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["fleet_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def answer(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., list]:
    """Return a helper that runs a named query on the given tables and collects sorted tuples."""

    def run_query(name: str, **tables: list[tuple]) -> list[tuple]:
        return collect_sorted_tuples(
            QUERIES[name](spark, write_tables(tmp_path_factory.mktemp(name), tables))
        )

    return run_query
