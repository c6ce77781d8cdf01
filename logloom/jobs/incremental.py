"""Report tables that are updated incrementally, without reprocessing earlier logs.

Applied batch and load IDs are committed atomically with the rows. An interrupted job leaves the
previous table intact, and resubmitting the same input is idempotent.
"""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from logloom.functions.clock import file_date
from logloom.functions.tokens import last_token_length
from logloom.functions.walltime import timestamp_ntz_literal
from logloom.operators.history import history_totals, validate_history
from logloom.operators.hits import extract_distinct_hits
from logloom.operators.reports import bucket_counts
from logloom.settings import INTERVAL_S
from logloom.storage.paths import check_paths_disjoint
from logloom.storage.snapshots import SnapshotTable
from logloom.storage.tables import store_table

_log = logging.getLogger(__name__)

MANUAL_LOAD = "manual"


class CumulativeCounts:
    """Cumulative hit counts per bucket and level: (bucket, level, n, action).

    action records how the latest batch affected a row: ``kept``, ``inserted`` or ``updated``.
    """

    def __init__(
        self, spark: SparkSession, path: str, interval: int = INTERVAL_S
    ) -> None:
        self._path = path
        self._interval = interval
        self._table = SnapshotTable(
            spark, path, "bucket BIGINT, level STRING, n BIGINT, action STRING"
        )
        stored_interval = self._table.facts().get("interval", interval)
        if stored_interval != interval:
            raise ValueError(
                f"{path} counts intervals of {stored_interval} seconds, not {interval}"
            )

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._table.read()

    def start_from_history(self, saved_counts: DataFrame, quarantine_path: str) -> bool:
        """Initialize the table from saved counts (run_id, line). Return False if it already exists.

        Malformed lines and overflowed counts are written to ``quarantine_path`` with a reason.
        """
        if self._table.facts():
            return False
        check_paths_disjoint(saved_counts.sparkSession, [self._path], [quarantine_path])
        invalid_rows = validate_history(saved_counts).filter(col("reason").isNotNull())
        store_table(invalid_rows.select("run_id", "line", "reason"), quarantine_path)
        totals = history_totals(saved_counts).withColumn("action", lit("kept"))
        self._table.replace(totals, interval=self._interval, batches=[])
        return True

    def add_batch(self, lines: DataFrame, batch: str) -> bool:
        """Upsert hit counts from ``lines``. Return False if ``batch`` was already applied."""
        applied_batches = self._table.facts().get("batches", [])
        if batch in applied_batches:
            return False
        old_count = col("old.n")
        new_count = col("new.n")
        action = (
            when(new_count.isNull(), "kept")
            .when(old_count.isNull(), "inserted")
            .otherwise("updated")
        )
        counts = bucket_counts(lines, self._interval)
        merged = (
            self.read()
            .alias("old")
            .join(counts.alias("new"), ["bucket", "level"], "full")
        )
        total = (zeroifnull(old_count) + zeroifnull(new_count)).alias("n")
        updated_counts = merged.select("bucket", "level", total, action.alias("action"))
        self._table.replace(
            updated_counts, interval=self._interval, batches=[*applied_batches, batch]
        )
        return True


class DailyReport:
    """Hit count and max last-token length per day and level: (log_date, level, n, max_len, n_loads).

    Lines are grouped into one load per shipped_at date, plus a ``manual`` load for lines with a
    null shipped_at. Late-arriving lines update the report for the date in their file name.
    Duplicate lines share the same shipped_at, so deduplicating within each run is sufficient.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(
            spark,
            path,
            "log_date DATE, level STRING, n BIGINT, max_len INT, n_loads INT",
        )

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._table.read()

    def applied_loads(self) -> list[str]:
        """Return the IDs of applied loads, each ``yyyy-MM-dd`` or ``manual``."""
        return self._table.facts().get("loads", [])

    def waiting_loads(self, lines: DataFrame) -> list[str]:
        """Return the IDs of pending loads in ``lines``, sorted by date with ``manual`` last.

        There is only one manual load. A warning is logged if its files change after it is applied.
        """
        dates = lines.select(col("shipped_at").cast("date")).distinct()
        available_loads = {load for (load,) in dates.select(_load_id()).collect()}
        stored_fingerprint = self._table.facts().get("manual_files")
        if (
            MANUAL_LOAD in available_loads
            and stored_fingerprint is not None
            and stored_fingerprint != _fingerprint_manual_files(lines)
        ):
            _log.warning(
                "the uploads by hand have changed since they were applied: not counted"
            )
        return sorted(available_loads.difference(self.applied_loads()))

    def apply(self, lines: DataFrame, loads: list[str]) -> list[str]:
        """Upsert any ``loads`` not yet applied and return their IDs. Each load must be complete."""
        applied_loads = self.applied_loads()
        new_loads = sorted(set(loads).difference(applied_loads))
        if not new_loads:
            return []
        hits = extract_distinct_hits(
            lines.filter(_build_load_filter(new_loads)),
            file_date(col("file_name")).alias("log_date"),
            col("shipped_at").cast("date").alias("shipped_on"),
            last_token_length(col("line")).alias("length"),
        )
        load_stats = hits.groupBy("log_date", "level", "shipped_on").agg(
            count("log_date").alias("n"), F.max("length").alias("max_len")
        )
        increments = (
            load_stats.filter("n > 0").drop("shipped_on").withColumn("n_loads", lit(1))
        )
        grouped = increments.unionByName(self.read()).groupBy("log_date", "level")
        updated_report = grouped.agg(
            F.sum("n").alias("n"),
            F.max("max_len").alias("max_len"),
            F.sum("n_loads").alias("n_loads"),
        )
        metadata = self._table.facts() | {"loads": sorted([*applied_loads, *new_loads])}
        if MANUAL_LOAD in new_loads:
            metadata["manual_files"] = _fingerprint_manual_files(lines)
        self._table.replace(updated_report, **metadata)
        return new_loads


def _fingerprint_manual_files(lines: DataFrame) -> int:
    """Fingerprint manually uploaded files by file_id and maximum byte offset."""
    manual_lines = lines.filter(col("shipped_at").isNull())
    max_offsets = manual_lines.groupBy("file_id").agg(
        F.max("byte_offset").alias("last")
    )
    return max_offsets.agg(zeroifnull(bit_xor(xxhash64("file_id", "last")))).first()[0]


def _load_id() -> Column:
    return coalesce(col("shipped_at").cast("date").cast("string"), lit(MANUAL_LOAD))


def _build_load_filter(loads: list[str]) -> Column:
    """Build a filter for sorted ``loads``, including a timestamp range for predicate pushdown."""
    shipped_at = col("shipped_at")
    manual_filter = shipped_at.isNull() if MANUAL_LOAD in loads else lit(False)
    load_dates = [
        dt.datetime.fromisoformat(load) for load in loads if load != MANUAL_LOAD
    ]
    if not load_dates:
        return manual_filter
    end = dt.datetime.combine(load_dates[-1], dt.time.max)
    in_range = shipped_at.between(
        timestamp_ntz_literal(load_dates[0]), timestamp_ntz_literal(end)
    )
    return (manual_filter | in_range) & (
        manual_filter | shipped_at.cast("date").isin([d.date() for d in load_dates])
    )
