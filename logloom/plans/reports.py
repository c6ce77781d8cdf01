"""Text report queries. The report jobs read text files, so input tables are staged as text."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logloom.jobs import reports, saved_reports
from logloom.operators.reports import label_intervals, rank_intervals
from logloom.sources.saved_counts import read_bucket_counts
from logloom.sources.tables import read_table
from logloom.sources.text import read_level_report, read_report
from logloom.storage.text import write_lines, write_run_archive
from logloom.storage.workspace import scratch_folder, work_folder


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four reports and return the lines of their six outputs."""
    work_dir = work_folder(spark, "reports")
    output_paths = reports.ReportPaths(
        *(f"{work_dir}/{name}" for name in reports.ReportPaths._fields)
    )
    with _stage_text_logs(spark, data_dir) as log_dir:
        reports.run_all_reports(
            spark, log_dir, output_paths, set_aside=f"{work_dir}/set_aside"
        )
    report_dfs = (
        read_report(spark, path).select(lit(output_no).alias("output_no"), "*")
        for output_no, path in enumerate(output_paths, start=1)
    )
    return reduce(DataFrame.union, report_dfs)


def level_counts_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each level in every 3-second interval of the day."""
    counts_path = _write_interval_outputs(spark, data_dir, reports.run_interval_report)
    return label_intervals(read_bucket_counts(spark, counts_path))


def error_intervals_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 3-second intervals of the day by error count."""
    counts_path = _write_interval_outputs(spark, data_dir, reports.run_error_ranking)
    return rank_intervals(read_bucket_counts(spark, counts_path))


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each level across all lines."""
    output_path = _write_level_output(spark, data_dir, reports.run_level_totals)
    return read_level_report(spark, output_path, "n", "bigint")


def max_last_token_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum last-token length per level."""
    output_path = _write_level_output(spark, data_dir, reports.run_longest_tokens)
    return read_level_report(spark, output_path, "max_len", "int")


def max_pattern_match_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the length of the longest marker pattern match per level."""
    output_path = _write_level_output(spark, data_dir, reports.run_longest_matches)
    return read_level_report(spark, output_path, "max_len", "int")


def interval_report_from_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each previous run's interval report from its saved counts."""
    return _run_saved_counts_report(
        spark, data_dir, "all", saved_reports.run_saved_interval_report
    )


def error_ranking_from_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each previous run's error ranking from its saved counts."""
    return _run_saved_counts_report(
        spark, data_dir, "error", saved_reports.run_saved_error_ranking
    )


@contextmanager
def _stage_text_logs(spark: SparkSession, data_dir: str) -> Iterator[str]:
    with scratch_folder(spark, "text-logs") as log_dir:
        write_lines(read_table(spark, data_dir, "log_lines"), log_dir)
        yield log_dir


def _write_interval_outputs(
    spark: SparkSession, data_dir: str, job: Callable[..., None]
) -> str:
    work_dir = work_folder(spark, "intervals")
    with _stage_text_logs(spark, data_dir) as log_dir:
        job(
            spark,
            log_dir,
            f"{work_dir}/counts",
            f"{work_dir}/report",
            set_aside=f"{work_dir}/set_aside",
        )
    return f"{work_dir}/counts"


def _write_level_output(
    spark: SparkSession, data_dir: str, job: Callable[..., None]
) -> str:
    output_path = work_folder(spark, "levels")
    with _stage_text_logs(spark, data_dir) as log_dir:
        job(spark, log_dir, output_path)
    return output_path


def _run_saved_counts_report(
    spark: SparkSession, data_dir: str, kind: str, job: Callable[..., DataFrame]
) -> DataFrame:
    work_dir = work_folder(spark, "saved-report")
    saved_counts = read_table(spark, data_dir, "saved_counts").filter(
        col("kind") == kind
    )
    with scratch_folder(spark, "saved-counts") as archive_dir:
        write_run_archive(saved_counts, archive_dir)
        return job(spark, archive_dir, f"{work_dir}/report", f"{work_dir}/malformed")
