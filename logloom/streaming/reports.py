"""Streaming log-level reports. There is no watermark, so late lines are never dropped.

Counts are keyed by time-of-day bucket and level, so the aggregation state is bounded. Each
micro-batch atomically replaces the whole report, which makes publishing idempotent.
"""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from logloom.functions.clock import time_bucket
from logloom.operators.hits import extract_distinct_hits
from logloom.operators.reports import (
    level_counts_by_interval,
    level_totals,
    rank_intervals,
)
from logloom.settings import DEFAULT_SETTINGS, ReportSettings
from logloom.storage.snapshots import SnapshotTable
from logloom.streaming.job import LiveJob


@dataclass(kw_only=True)
class _LiveReport(LiveJob):
    """Base class for running counts published in full after each batch. They fit on the heap."""

    settings: ReportSettings = DEFAULT_SETTINGS
    state_on_disk: bool = False

    _schema: ClassVar[str]

    def __post_init__(self) -> None:
        super().__post_init__()
        self._table = SnapshotTable(self.spark, f"{self.folder}/report", self._schema)

    def read(self) -> DataFrame:
        """Return the report as of the latest batch."""
        return self._table.read()

    @abstractmethod
    def _counts(self) -> DataFrame:
        """Build the streaming aggregation."""

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        self._table.replace(counts, batch=batch_id)

    def _writer(self) -> DataStreamWriter:
        return (
            self._counts()
            .writeStream.outputMode("complete")
            .foreachBatch(self._publish)
        )


class LiveIntervalReport(_LiveReport):
    """Hit counts per time-of-day interval and level, from a stream of text files."""

    _schema = "bucket BIGINT, interval_start STRING, level STRING, n BIGINT"

    def _counts(self) -> DataFrame:
        settings = self.settings
        return level_counts_by_interval(
            self._arriving_text(), settings.interval, settings.levels
        )


class LiveLevelTotals(_LiveReport):
    """Hit count and maximum last-token length per level, from a stream of text files."""

    _schema = "level STRING, n BIGINT, max_len INT"

    def _counts(self) -> DataFrame:
        return level_totals(self._arriving_text(), self.settings.levels)


@dataclass(kw_only=True)
class LiveErrorBoard(_LiveReport):
    """The top ``size`` intervals by error count, from a stream of log_lines Parquet files.

    Redelivered lines are deduplicated no matter how late they arrive. This requires keeping the
    key of every error hit in the on-disk state store; other lines add no state.
    """

    size: int = 100
    state_on_disk: bool = True

    _schema = "position INT, n BIGINT, bucket BIGINT, interval_start STRING"

    def _counts(self) -> DataFrame:
        bucket = time_bucket(col("line"), self.settings.interval).alias("bucket")
        lines = self._arriving_rows("log_lines")
        hits = extract_distinct_hits(
            lines, bucket, levels=[self.settings.error_level]
        ).dropna()
        return hits.groupBy("bucket", "level").agg(count("*").alias("n"))

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        ranked = rank_intervals(counts, self.settings.interval)
        super()._publish(ranked.filter(col("position") <= self.size), batch_id)
