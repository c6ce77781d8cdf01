"""End-to-end tests for the CLI table commands. All log lines are synthetic."""

import datetime as dt

import pytest

from logloom.cli import main
from tests.support import text_of, collect_sorted_tuples

OLD_LINE = "10:00:00.000 [t] INFO  - lease lost"
NEW_LINE = "09:00:00.000 [t] ERROR - Lease lost"


def run(*args) -> None:
    assert main(list(map(str, args))) == 0


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Return a directory containing two text logs and the table imported from them."""
    root = tmp_path_factory.mktemp("site")
    (root / "logs").mkdir()
    (root / "logs" / "a.2025-01-01.log").write_text(f"{OLD_LINE}\n")
    (root / "logs" / "a.2025-03-05.log").write_text(f"{NEW_LINE}\n\tat a.B\n")
    run("import", root / "logs", root / "log_lines.parquet")
    return root


@pytest.fixture
def lines(site):
    return site / "log_lines.parquet"


@pytest.fixture
def answer(spark, tmp_path_factory):
    def run_and_read_output(*args):
        output_path = tmp_path_factory.mktemp("answer") / "rows"
        run(*args, "--output", output_path)
        return spark.read.parquet(str(output_path))

    return run_and_read_output


def test_parse_validate_and_merge(spark, lines, answer, tmp_path):
    run("parse", lines, tmp_path / "fields")
    assert (
        spark.read.parquet(str(tmp_path / "fields")).filter("level = 'ERROR'").count()
        == 1
    )
    assert collect_sorted_tuples(
        answer("validate", lines, tmp_path / "bad").select("n_no_clock")
    ) == [(0,), (1,)]
    run("merge", lines, tmp_path / "merged")
    assert text_of(tmp_path / "merged") == f"{OLD_LINE}\n{NEW_LINE}\n\tat a.B\n"


def test_search_excludes_expired_partitions(lines, answer, tmp_path, capsys):
    run("append", lines, tmp_path)
    run("upkeep", tmp_path, "2025-03-15", "--keep-days=30")
    assert "log_day=2025-01-01" in capsys.readouterr().out
    matches_df = answer(
        "search", tmp_path, "2025-01-01", "2025-04-01", "--pattern=lost"
    )
    assert collect_sorted_tuples(matches_df.select("line")) == [(NEW_LINE,)]


def test_index_and_find(lines, answer, tmp_path):
    run("index", lines, tmp_path)
    matches_df = answer("find", tmp_path, "lost lease", "error lease")
    assert collect_sorted_tuples(matches_df.select("search")) == [
        ("error lease",),
        ("lost lease",),
        ("lost lease",),
    ]


def test_accumulate_is_idempotent_per_batch_name(site, answer, tmp_path):
    for batch_name in ("monday", "tuesday", "monday"):
        counts_df = answer(
            "accumulate", site / "logs", tmp_path, batch_name, "--interval=3600"
        )
    assert collect_sorted_tuples(counts_df.drop("action")) == [
        (9, "ERROR", 2),
        (10, "INFO", 2),
    ]


def test_daily_defers_incomplete_loads(lines, answer, tmp_path):
    assert answer("daily", lines, tmp_path, "2000-01-01").isEmpty()
    assert collect_sorted_tuples(
        answer("daily", lines, tmp_path, "9999-01-01").select("log_date", "level")
    ) == [
        (dt.date(2025, 1, 1), "INFO"),
        (dt.date(2025, 3, 5), "ERROR"),
    ]


def test_named_query(site, answer):
    assert answer("query", "assemble_multiline_events", site).count() == 2


def test_rejects_output_path_that_would_overwrite_input_table(site, lines):
    assert main(["parse", str(lines), str(site)]) == 1
    assert lines.exists()
