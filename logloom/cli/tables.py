"""CLI commands for table ingestion, maintenance, search and named queries."""

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logloom.cli.command import INTERVAL_OPTION, command, option
from logloom.jobs import intake
from logloom.jobs.importing import import_text_logs
from logloom.jobs.incremental import MANUAL_LOAD, CumulativeCounts, DailyReport
from logloom.jobs.search import build_word_index, search_time_range, search_word_index
from logloom.plans.catalog import QUERIES
from logloom.sources.text import read_lines
from logloom.storage.day_store import DayPartitionedTable
from logloom.storage.paths import check_paths_disjoint

_LINES_OPTION = option("lines", "a Parquet table with the columns of log_lines")
_OUTPUT_OPTION = option(
    "--output", "a new Parquet folder; otherwise the first rows are shown"
)
_TIME_PATTERN_OPTION = option(
    "--time-pattern", "a Java regular expression for a valid timestamp"
)


@command(
    "logs",
    "table",
    option("--host-pattern", "a pattern whose group is the path's host id"),
    option("--split-bytes", "how much of a file one task reads", type=int),
)
def import_(spark: SparkSession, **given: Any) -> None:
    """Import text logs into a log_lines table."""
    import_text_logs(spark, **given)


@command(
    _LINES_OPTION,
    "table",
    option("--no-shuffle", "for lines that lie by day", action="store_true"),
)
def parse(
    spark: SparkSession, lines: str, table: str, no_shuffle: bool = False
) -> None:
    """Parse all log lines into a table partitioned by day."""
    intake.parse_to_table(
        _read_input(spark, lines, table), table, even_files=not no_shuffle
    )


@command(_LINES_OPTION, "quarantine", _TIME_PATTERN_OPTION, _OUTPUT_OPTION)
def validate(spark: SparkSession, lines: str, quarantine: str, **given: Any) -> None:
    """Quarantine lines without a valid timestamp and count them per file."""
    output = given.pop("output", None)
    _write_or_show(
        intake.validate_times(
            _read_input(spark, lines, quarantine), quarantine, **given
        ),
        output,
    )


@command(_LINES_OPTION, "output", "quarantine", _TIME_PATTERN_OPTION)
def repair(
    spark: SparkSession, lines: str, output: str, quarantine: str, **given: Any
) -> None:
    """Write text logs with repaired timestamps and quarantine unrepairable lines."""
    intake.repair_to_text(
        _read_input(spark, lines, output, quarantine), output, quarantine, **given
    )


@command(_LINES_OPTION, "output")
def merge(spark: SparkSession, lines: str, output: str) -> None:
    """Merge all files into one text log in time order."""
    intake.merge_to_text(_read_input(spark, lines, output), output)


@command(_LINES_OPTION, "store")
def append(spark: SparkSession, lines: str, store: str) -> None:
    """Append lines to a store partitioned by day."""
    DayPartitionedTable(spark, store).append(_read_input(spark, lines, store))


@command(
    "store",
    option("today", "the day to count back from", type=dt.date.fromisoformat),
    option("--keep-days", "how many days to keep", type=int),
)
def upkeep(spark: SparkSession, store: str, **given: Any) -> None:
    """Expire and compact a store's partitions, and print the directories that can be deleted."""
    table = DayPartitionedTable(spark, store)
    table.upkeep(**given)
    for folder in table.retired_folders():
        print(folder)


@command(
    "store",
    option("start", "the first moment", type=dt.datetime.fromisoformat),
    option("end", "the first moment that is left out", type=dt.datetime.fromisoformat),
    option("--pattern", "a Java regular expression"),
    _OUTPUT_OPTION,
)
def search(
    spark: SparkSession, store: str, output: str | None = None, **given: Any
) -> None:
    """Search a store for a pattern within a time range."""
    _write_or_show(
        search_time_range(DayPartitionedTable(spark, store), **given), output
    )


@command(_LINES_OPTION, "folder")
def index(spark: SparkSession, lines: str, folder: str) -> None:
    """Build an inverted index of all words."""
    build_word_index(_read_input(spark, lines, folder), folder)


@command(
    "folder",
    option("searches", "words that a line must all have", nargs="+"),
    _OUTPUT_OPTION,
)
def find(
    spark: SparkSession, folder: str, searches: list[str], output: str | None = None
) -> None:
    """Search an inverted index for lines containing the given words."""
    _write_or_show(search_word_index(spark, folder, searches), output)


@command(
    "logs",
    "table",
    option("batch", "a name under which these logs are added only once"),
    INTERVAL_OPTION,
    _OUTPUT_OPTION,
)
def accumulate(
    spark: SparkSession, logs: str, table: str, batch: str, **given: Any
) -> None:
    """Add hits from text logs to a cumulative counts table."""
    output = given.pop("output", None)
    check_paths_disjoint(spark, [logs], [table])
    counts = CumulativeCounts(spark, table, **given)
    counts.add_batch(read_lines(spark, logs), batch)
    _write_or_show(counts.read(), output)


@command(
    _LINES_OPTION,
    "table",
    option(
        "through",
        "the last day whose shipments are complete",
        type=dt.date.fromisoformat,
    ),
    option("--manual", "the uploads by hand are complete too", action="store_true"),
    _OUTPUT_OPTION,
)
def daily(
    spark: SparkSession,
    lines: str,
    table: str,
    through: dt.date,
    manual: bool = False,
    output: str | None = None,
) -> None:
    """Incrementally update the daily report with new loads."""
    lines_df = _read_input(spark, lines, table)
    report = DailyReport(spark, table)

    def is_complete(load: str) -> bool:
        return manual if load == MANUAL_LOAD else load <= str(through)

    report.apply(lines_df, list(filter(is_complete, report.waiting_loads(lines_df))))
    _write_or_show(report.read(), output)


@command(
    option("name", ", ".join(QUERIES), choices=QUERIES, metavar="name"),
    "data_dir",
    _OUTPUT_OPTION,
)
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query over a directory of tables."""
    _write_or_show(QUERIES[name](spark, data_dir), output)


def _read_input(spark: SparkSession, lines: str, *outputs: str) -> DataFrame:
    check_paths_disjoint(spark, [lines], outputs)
    return spark.read.parquet(lines)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=80)
