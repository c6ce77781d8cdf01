"""Reports built from the saved bucket counts of earlier runs, whose logs may no longer exist.

``saved`` has the columns run_id and line, where each line has the form ``<bucket> <level>,<n>``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, try_divide, when

from logloom.functions.clock import bucket_label
from logloom.operators.ordering import sort_with_tiebreaker
from logloom.operators.reports import (
    bucket_counts,
    format_interval_key,
    format_interval_line,
    format_ranking_line,
)
from logloom.settings import ERROR, INTERVAL_S, LEVELS
from logloom.sources.saved_counts import INT_COUNT_DIGITS, with_count_fields


def label_saved_counts(
    saved: DataFrame, interval: int = INTERVAL_S, count_digits: int = INT_COUNT_DIGITS
) -> DataFrame:
    """Format well-formed lines for the interval report, sorted in report order within each run.

    Rows are (run_id, bucket, interval_start, level, n, report_line). Counts are not aggregated.
    """
    counts = _parse_and_label_counts(saved, interval, count_digits)
    ordered = sort_with_tiebreaker(counts, "run_id", format_interval_key())
    return ordered.withColumn("report_line", format_interval_line())


def rank_saved_counts(
    saved: DataFrame, interval: int = INTERVAL_S, count_digits: int = INT_COUNT_DIGITS
) -> DataFrame:
    """Format well-formed lines for the error ranking, sorted by run and descending count.

    Rows are (run_id, bucket, interval_start, level, n, report_line). Counts are not aggregated.
    """
    counts = _parse_and_label_counts(saved, interval, count_digits)
    ordered = sort_with_tiebreaker(counts, "run_id", desc("n"), "bucket", "level")
    return ordered.withColumn("report_line", format_ranking_line())


def find_malformed_lines(
    saved: DataFrame, count_digits: int = INT_COUNT_DIGITS
) -> DataFrame:
    """Return the rows (run_id, line) that cannot be parsed as a bucket count."""
    parsed = with_count_fields(saved, count_digits)
    return parsed.filter(col("n").isNull()).select("run_id", "line")


def validate_history(saved: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Add bucket, level, n and a rejection reason for lines that must be excluded from totals.

    A negative count indicates a 32-bit overflow, so its true value is unknown.
    """
    reason = (
        when(col("n").isNull(), "malformed")
        .when(~col("level").isin(*levels), "unknown_level")
        .when(col("line").contains(",-"), "negative_count")
    )
    return with_count_fields(saved).withColumn("reason", reason)


def history_totals(saved: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Sum valid counts across runs: (bucket, level, n). Lines are deduplicated within each run."""
    validated = validate_history(saved.select("run_id", "line").distinct(), levels)
    valid_counts = validated.filter(col("reason").isNull())
    return valid_counts.groupBy("bucket", "level").agg(F.sum("n").alias("n"))


def compare_with_history(
    lines: DataFrame, saved: DataFrame, interval: int = INTERVAL_S
) -> DataFrame:
    """Compare each interval's current error rate with earlier runs that used the same ``interval``.

    Rows are (bucket, n_now, errors_now, share_now, n_saved, errors_saved, share_saved).
    """

    def build_metrics(side: str) -> list[Column]:
        side_count = when(col("side") == side, col("n")).otherwise(0)
        total = F.sum(side_count)
        errors = F.sum(when(col("level") == ERROR, side_count).otherwise(0))
        return [
            total.alias(f"n_{side}"),
            errors.alias(f"errors_{side}"),
            try_divide(errors, total).alias(f"share_{side}"),
        ]

    current = bucket_counts(lines, interval).withColumn("side", lit("now"))
    historical = history_totals(saved).withColumn("side", lit("saved"))
    return (
        current.unionByName(historical)
        .groupBy("bucket")
        .agg(*build_metrics("now"), *build_metrics("saved"))
    )


def saved_counts_audit(saved: DataFrame) -> DataFrame:
    """Reconcile the error counts in each run's files of ``kind`` ``all`` and ``error``.

    Rows are (run_id, n_lines, n_repeated, n_malformed, n_overflowed, errors_in_all,
    errors_in_error, n_disagreeing). Metrics after n_repeated use lines deduplicated per file.
    Negative counts indicate overflow and are excluded from the sums. n_disagreeing is the number
    of buckets whose error counts differ between the two files.
    """
    n, kind = col("n"), col("kind")

    def sum_errors(file_kind: str) -> Column:
        is_valid_error = (kind == file_kind) & (col("level") == ERROR) & (n > 0)
        return F.sum(when(is_valid_error, n).otherwise(0)).alias(
            f"errors_in_{file_kind}"
        )

    line_counts = (
        saved.filter(kind.isin("all", "error")).groupBy("run_id", kind, "line").count()
    )
    per_bucket = (
        with_count_fields(line_counts)
        .groupBy("run_id", "bucket")
        .agg(
            F.sum("count").alias("n_lines"),
            F.sum(col("count") - 1).alias("n_repeated"),
            count_if(n.isNull()).alias("n_malformed"),
            count_if(n < 0).alias("n_overflowed"),
            sum_errors("all"),
            sum_errors("error"),
        )
    )
    sums = (
        F.sum(name).alias(name) for name in per_bucket.drop("run_id", "bucket").columns
    )
    is_mismatch = col("errors_in_all") != col("errors_in_error")
    return per_bucket.groupBy("run_id").agg(
        *sums, count_if(is_mismatch).alias("n_disagreeing")
    )


def _parse_and_label_counts(
    saved: DataFrame, interval: int, count_digits: int
) -> DataFrame:
    counts = with_count_fields(saved, count_digits).filter(col("n").isNotNull())
    label = bucket_label(col("bucket"), interval).alias("interval_start")
    return counts.select("run_id", "bucket", label, "level", "n")
