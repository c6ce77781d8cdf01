"""Jobs that build reports from saved bucket counts without reading the raw logs.

The input is either a multi-run archive or the bucket counts of a single run. The output uses the
same format: lines are prefixed with a run id and a tab only if the input lines are.
"""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.history import (
    label_saved_counts,
    find_malformed_lines,
    rank_saved_counts,
)
from logloom.operators.ordering import SortedRows
from logloom.settings import INTERVAL_S, check_interval
from logloom.sources.saved_counts import INT_COUNT_DIGITS, read_run_archive
from logloom.storage.paths import check_paths_disjoint
from logloom.storage.text import write_run_archive
from logloom.storage.workspace import checkpoint


def run_saved_interval_report(
    spark: SparkSession,
    counts: str,
    output: str,
    set_aside: str,
    interval: int = INTERVAL_S,
    count_digits: int = INT_COUNT_DIGITS,
) -> DataFrame:
    """Write and return each run's interval report, quarantining malformed lines in ``set_aside``."""
    saved_counts = _screened(spark, counts, output, set_aside, interval, count_digits)
    report = checkpoint(label_saved_counts(saved_counts, interval, count_digits))
    write_run_archive(report, output, "report_line")
    return report


def run_saved_error_ranking(
    spark: SparkSession,
    counts: str,
    output: str,
    set_aside: str,
    interval: int = INTERVAL_S,
    count_digits: int = INT_COUNT_DIGITS,
) -> DataFrame:
    """Write and return each run's error ranking, quarantining malformed lines in ``set_aside``."""
    saved_counts = _screened(spark, counts, output, set_aside, interval, count_digits)
    ranking = SortedRows(rank_saved_counts(saved_counts, interval, count_digits))
    write_run_archive(ranking.rows(), output, "report_line")
    return ranking.with_position("run_id").select(
        "run_id", "position", "n", "bucket", "interval_start", "level", "report_line"
    )


def _screened(
    spark: SparkSession,
    counts: str,
    output: str,
    set_aside: str,
    interval: int,
    count_digits: int,
) -> DataFrame:
    check_interval(interval)
    check_paths_disjoint(spark, [counts], [output, set_aside])
    saved_counts = read_run_archive(spark, counts)
    write_run_archive(find_malformed_lines(saved_counts, count_digits), set_aside)
    return saved_counts
