"""CLI commands for text log reports and synthetic log generation."""

import datetime as dt
from typing import Any

from pyspark.sql import SparkSession

from logloom.cli.command import (
    ERROR_LEVEL_OPTION,
    INTERVAL_OPTION,
    LEVELS_OPTION,
    command,
    option,
    words,
)
from logloom.jobs import look_alike, saved_reports
from logloom.jobs import reports as jobs
from logloom.settings import ReportSettings
from logloom.sources.synthetic import DEFAULT_ROWS, LoadProfile, generate_logs
from logloom.storage.paths import check_paths_disjoint
from logloom.storage.text import write_daily_logs


def _parse_level_ranges(text: str) -> dict[str, tuple[float, float]]:
    items = (item.replace("=", ":").split(":") for item in words(text))
    return {level: (float(low), float(high)) for level, low, high in items}


_SEED_OPTION = option("--seed", "the same seed gives the same logs", type=int)
_INTERVAL_REPORT_OPTIONS = (
    INTERVAL_OPTION,
    option("--strict", "fail on a line with a hit but no clock", action="store_true"),
    option("--set-aside", "a folder for the lines with a hit but no clock"),
)
_SAVED_COUNTS_OPTIONS = (
    "counts",
    "output",
    "set_aside",
    INTERVAL_OPTION,
    option("--count-digits", "a count with more digits is malformed", type=int),
)


@command(
    "logs",
    *jobs.ReportPaths._fields,
    LEVELS_OPTION,
    ERROR_LEVEL_OPTION,
    *_INTERVAL_REPORT_OPTIONS
)
def reports(
    spark: SparkSession, logs: str, set_aside: str | None = None, **given: Any
) -> None:
    """Write all six report outputs from a single scan."""
    output_paths = jobs.ReportPaths(*map(given.pop, jobs.ReportPaths._fields))
    jobs.run_all_reports(spark, logs, output_paths, ReportSettings(**given), set_aside)


@command("logs", "counts", "report", LEVELS_OPTION, *_INTERVAL_REPORT_OPTIONS)
def intervals(
    spark: SparkSession, logs: str, counts: str, report: str, **given: Any
) -> None:
    """Count hits per log level and time-of-day interval."""
    quarantine_path = given.pop("set_aside", None)
    jobs.run_interval_report(
        spark, logs, counts, report, ReportSettings(**given), quarantine_path
    )


@command("logs", "counts", "report", ERROR_LEVEL_OPTION, *_INTERVAL_REPORT_OPTIONS)
def errors(
    spark: SparkSession, logs: str, counts: str, report: str, **given: Any
) -> None:
    """Rank time-of-day intervals by error count."""
    quarantine_path = given.pop("set_aside", None)
    jobs.run_error_ranking(
        spark, logs, counts, report, ReportSettings(**given), quarantine_path
    )


@command("logs", "output", LEVELS_OPTION)
def totals(spark: SparkSession, logs: str, output: str, **given: Any) -> None:
    """Count total hits per log level."""
    jobs.run_level_totals(spark, logs, output, ReportSettings(**given))


@command("logs", "output", LEVELS_OPTION)
def tokens(spark: SparkSession, logs: str, output: str, **given: Any) -> None:
    """Report the maximum last-token length per log level."""
    jobs.run_longest_tokens(spark, logs, output, ReportSettings(**given))


@command(
    "logs", "output", LEVELS_OPTION, option("--pattern", "a Java regular expression")
)
def matches(spark: SparkSession, logs: str, output: str, **given: Any) -> None:
    """Report the maximum regex match length per log level."""
    jobs.run_longest_matches(spark, logs, output, ReportSettings(**given))


@command(*_SAVED_COUNTS_OPTIONS)
def saved_intervals(spark: SparkSession, **given: Any) -> None:
    """Build the interval report from saved counts."""
    saved_reports.run_saved_interval_report(spark, **given)


@command(*_SAVED_COUNTS_OPTIONS)
def saved_errors(spark: SparkSession, **given: Any) -> None:
    """Build the error ranking from saved counts."""
    saved_reports.run_saved_error_ranking(spark, **given)


@command(
    "output",
    option("--rows", "how many records", type=int),
    option(
        "--minutes", "without --rows: as many records as cover this time", type=float
    ),
    option("--start", "time of the first record", type=dt.datetime.fromisoformat),
    option("--period-ms", "time from one record to the next", type=int),
    _SEED_OPTION,
    option("--min-length", "shortest nominal message length", type=int),
    option("--length-span", "number of nominal message lengths", type=int),
    option("--frequency", "share of messages with a marker", type=float),
    option("--pattern", "the marker, such as ([a-c][0-9]|x[A-Z]){2,5}"),
    option(
        "--level-ranges", "such as ERROR=0:0.1,WARN=0.1:0.3", type=_parse_level_ranges
    ),
    option("--logger", "a logger name, which gives the layout with loggers"),
)
def generate(
    spark: SparkSession,
    output: str,
    rows: int | None = None,
    minutes: float = 0,
    **given: Any
) -> None:
    """Generate synthetic daily logs for load tests."""
    profile = LoadProfile(**given)
    if rows is None:
        rows = (
            profile.rows_in(dt.timedelta(minutes=minutes)) if minutes else DEFAULT_ROWS
        )
    records = generate_logs(spark, rows, profile)
    write_daily_logs(records, output, with_logger="logger" in given, presorted=True)


@command("lines", "hosts", option("measurements", "a folder for what was measured"))
def measure(spark: SparkSession, lines: str, hosts: str, measurements: str) -> None:
    """Profile each service's logs for use by 'imitate'."""
    check_paths_disjoint(spark, [lines, hosts], [measurements])
    look_alike.profile_services(
        spark.read.parquet(lines), spark.read.parquet(hosts), measurements
    )


@command(
    option("measurements", "what 'measure' wrote"),
    "output",
    _SEED_OPTION,
    option("--layout", "which lines have a logger", choices=look_alike.LAYOUTS),
)
def imitate(
    spark: SparkSession,
    measurements: str,
    output: str,
    layout: str = "measured",
    **given: Any
) -> None:
    """Generate synthetic load-test logs from each service's profile."""
    check_paths_disjoint(spark, [measurements], [output])
    synthetic_logs = look_alike.generate_synthetic_logs(
        spark, measurements, LoadProfile(**given), layout
    )
    look_alike.write_service_logs(synthetic_logs, output)
