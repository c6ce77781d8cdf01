"""Interval reports over log files that are still being written.

Spark's file source reads each file once, so it cannot tail a growing file. Instead, a table tracks
each file's processed byte offset, and every batch reads from that offset to the end of the file.
"""

import datetime as dt
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_prepend,
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from logloom.functions.clock import second_of_day
from logloom.functions.tokens import space_tokens
from logloom.operators import sweeps
from logloom.settings import ERROR
from logloom.sources.byte_ranges import SPLIT_BYTES, list_files, read_lines_with_offsets
from logloom.storage.paths import check_paths_disjoint
from logloom.storage.snapshots import SnapshotTable
from logloom.storage.tables import store_table

_log = logging.getLogger(__name__)

# Each row holds either a file offset or a per-second count, so both are committed atomically.
_PROGRESS_SCHEMA = "path STRING, start BIGINT, level STRING, second INT, n BIGINT"
_REPORTS_SCHEMA = (
    "setting_id BIGINT, bucket BIGINT, interval_start STRING, level STRING, n BIGINT"
)
_RANKINGS_SCHEMA = (
    "setting_id BIGINT, position INT, n BIGINT, bucket BIGINT, interval_start STRING"
)


@dataclass
class FileTailReports:
    """Maintains a report under ``folder`` for each row of ``settings``, a report_settings table.

    A line is counted once its terminator arrives. Files must be append-only and are identified by
    path. A job recreated with the same folder and level tokens resumes where the last one stopped.
    """

    spark: SparkSession
    logs: str
    folder: str
    settings: DataFrame
    error_level: str = ERROR
    split_bytes: int = SPLIT_BYTES

    def __post_init__(self) -> None:
        check_paths_disjoint(self.spark, [self.logs], [self.folder])
        self._progress = SnapshotTable(
            self.spark, f"{self.folder}/progress", _PROGRESS_SCHEMA
        )
        self._reports = SnapshotTable(
            self.spark, f"{self.folder}/reports", _REPORTS_SCHEMA
        )
        self._rankings = SnapshotTable(
            self.spark, f"{self.folder}/rankings", _RANKINGS_SCHEMA
        )
        self._screened = sweeps.validate_interval_settings(self.settings)
        valid_settings = self._screened.filter("reason IS NULL").drop("reason")
        self._error_settings = valid_settings.withColumn(
            "levels", lit([self.error_level])
        )

    def read(self) -> DataFrame:
        """Return (setting_id, bucket, interval_start, level, n) as of the last batch."""
        return self._reports.read()

    def error_rankings(self) -> DataFrame:
        """Return (setting_id, position, n, bucket, interval_start), ranked by most errors."""
        return self._rankings.read()

    def run(self, every: dt.timedelta | None = None) -> None:
        """Report rejected settings, then run one batch, or poll forever at interval ``every``."""
        rejected = sweeps.get_rejected_settings(self._screened)
        for setting in store_table(
            rejected, f"{self.folder}/rejected"
        ).toLocalIterator():
            _log.warning("setting %d (%s) is rejected: %s", *setting)
        self._run_batch()
        while every:
            time.sleep(every.total_seconds())
            self._run_batch()

    def _run_batch(self) -> None:
        self._count_new_lines()
        per_second = self._progress.read().filter(col("second").isNotNull())
        self._reports.replace(sweeps.roll_up_seconds(per_second, self.settings))
        error_counts = sweeps.roll_up_seconds(per_second, self._error_settings)
        window = Window.partitionBy("setting_id").orderBy(desc("n"), "bucket")
        self._rankings.replace(
            error_counts.withColumn("position", row_number().over(window))
        )

    def _count_new_lines(self) -> None:
        progress = self._progress.read()
        sizes = list_files(self.spark, self.logs).drop("changed_at")
        files = sizes.join(progress.select("path", "start"), "path", "left").fillna(
            {"start": 0}
        )
        full_lines = read_lines_with_offsets(files, self.split_bytes).dropna(
            subset="next_offset"
        )
        self._progress.replace(
            progress.unionByName(self._progress_of(full_lines))
            .groupBy("path", "level", "second")
            .agg(F.max("start").alias("start"), F.sum("n").alias("n"))
        )

    def _progress_of(self, lines: DataFrame) -> DataFrame:
        """Emit an offset row per line and a count row per matching token, in a single scan."""
        line, level = col("line"), col("level")
        tracked = sweeps.explode_interval_settings(
            self.settings.unionByName(self._error_settings)
        )
        is_match = array_contains(tracked.agg(collect_set(level)).scalar(), level)
        tokens = lines.withColumn(
            "level", explode(array_prepend(space_tokens(line), None))
        )
        return tokens.filter(level.isNull() | is_match).select(
            when(level.isNull(), col("path")).alias("path"),
            when(level.isNull(), col("next_offset")).alias("start"),
            level,
            when(level.isNotNull(), second_of_day(line)).alias("second"),
            lit(1).alias("n"),
        )
