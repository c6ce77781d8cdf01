"""Base classes for event-time streaming jobs over incoming log_records Parquet files.

A record is *late* if it was shipped more than ``max_delay`` after its event time. This depends
only on the record, not on micro-batch boundaries. Files may arrive out of order, and Spark's
watermarks would silently drop their records. These jobs keep a ledger instead, which lists every
distinct relevant record exactly once, as either used or excluded.
"""

import datetime as dt
import logging
from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from logloom.functions.walltime import MINUTE, epoch_minute
from logloom.operators.latency import MAX_DELAY, is_late
from logloom.sources.tables import SCHEMAS
from logloom.storage.snapshots import BatchTable
from logloom.streaming.extents import BatchExtents, get_source_batch_ids
from logloom.streaming.job import LiveJob

_log = logging.getLogger(__name__)

USED = "used"
LATE = "late"
OVERTAKEN = "overtaken"

# Sentinel epoch minutes below and above every possible timestamp.
_FIRST_MINUTE, _LAST_MINUTE = -(1 << 40), 1 << 40


@dataclass(kw_only=True)
class RecordJob(LiveJob):
    """A streaming job that processes on-time records and keeps a ledger in ``<folder>/records``."""

    max_delay: dt.timedelta = MAX_DELAY

    def __post_init__(self) -> None:
        super().__post_init__()
        schema = f"{SCHEMAS['log_records']}, status STRING"
        self._ledger = BatchTable(
            self.spark, f"{self.folder}/records", schema, split_by="status"
        )
        self._extents = BatchExtents(
            self.spark, f"{self.folder}/extents", "minute BIGINT"
        )

    def set_aside(self) -> DataFrame:
        """Return the distinct excluded records with their ``reason``: late or overtaken."""
        entries = self._ledger.read_through(self._ledger.last_batch()).drop("batch")
        return entries.filter(col("status") != USED).withColumnRenamed(
            "status", "reason"
        )

    @abstractmethod
    def _take(self, records: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent, as a batch may be retried after a restart."""

    def _writer(self) -> DataStreamWriter:
        return self._arriving_rows("log_records").writeStream.foreachBatch(self._take)

    def _enter(
        self, records: DataFrame, batch_id: int, is_overtaken: Column | bool = False
    ) -> DataFrame:
        """Add unseen records to the ledger and return the usable ones, with text columns nulled.

        Deduplication reads only batches with an overlapping record ID range in the same minute.
        """
        if self._ledger.last_batch() < batch_id:
            with_minute = records.withColumn("minute", epoch_minute(col("ts")))
            self._extents.add(with_minute, "record_id", batch_id)
            seen = self._ledger.read_batches(
                get_source_batch_ids(self._extents.overlapped_by(batch_id))
            )
            reason = when(is_late(self.max_delay), LATE).when(
                lit(is_overtaken), OVERTAKEN
            )
            text_cols = {
                c: when(reason.isNotNull(), col(c)) for c in ("logger", "message")
            }
            entries = records.withColumns(
                {**text_cols, "status": coalesce(reason, lit(USED))}
            )
            new_entries = entries.dropDuplicates(["record_id"]).join(
                seen, "record_id", "anti"
            )
            self._ledger.write(new_entries, batch_id)
        return self._used([batch_id])

    def _used(self, batch_ids: list[int]) -> DataFrame:
        used_records = self._ledger.read_batches(batch_ids).filter(
            col("status") == USED
        )
        return used_records.withColumn("minute", epoch_minute(col("ts")))


@dataclass(kw_only=True)
class WindowedJob(RecordJob):
    """A streaming job that keeps per-minute counts and emits each window once, after it closes.

    A minute closes once both event time and shipping time are ``max_delay`` plus ``disorder`` past
    it, so clock skew on one host cannot close it early. A run that processes a backlog closes
    minutes only when it ends. An on-time record for a closed minute is excluded as overtaken.
    """

    disorder: dt.timedelta = 2 * MINUTE

    _count_schema: ClassVar[str]
    _window_schema: ClassVar[str]

    def __post_init__(self) -> None:
        super().__post_init__()
        self._counts = BatchTable(self.spark, f"{self.folder}/open", self._count_schema)
        self._windows = BatchTable(
            self.spark, f"{self.folder}/windows", self._window_schema
        )
        self._in_backlog = False

    def read(self) -> DataFrame:
        """Return the results for all closed windows."""
        return self._windows.read_through(self._windows.last_batch()).drop("batch")

    def run(self, every: dt.timedelta | None = None) -> None:
        """Run the streaming query, then close the windows that the watermark has passed."""
        self._in_backlog = every is None
        try:
            super().run(every)
        finally:
            self._in_backlog = False
        self._close(self._due_minute())

    def finish(self) -> None:
        """Process all pending input and permanently close every window."""
        self.run()
        self._close(_LAST_MINUTE)

    def _window_minutes(self) -> int:
        return 1

    @abstractmethod
    def _concerning(self, records: DataFrame) -> DataFrame:
        """Filter to the records that this job must track in its ledger."""

    @abstractmethod
    def _added(self, counts: DataFrame, records: DataFrame) -> DataFrame:
        """Merge new records into the existing counts by ``minute``."""

    @abstractmethod
    def _windows_starting(
        self, counts: DataFrame, min_start: int, max_start: int
    ) -> DataFrame:
        """Return the results for windows whose start minute is in ``[min_start, max_start]``."""

    def _take(self, records: DataFrame, batch_id: int) -> None:
        if self._counts.last_batch() < batch_id:
            watermark = self._first_open_minute()
            is_overtaken = epoch_minute(col("ts")) < watermark
            new_df = self._enter(self._concerning(records), batch_id, is_overtaken)
            previous_state = self._counts.read_batch(batch_id - 1).drop("batch")
            state = previous_state.filter(
                col("minute") > watermark - self._window_minutes()
            )
            self._counts.write(
                self._added(state, new_df), batch_id, clocks=self._clocks(batch_id)
            )
        if not self._in_backlog:
            self._close(self._due_minute())

    def _clocks(self, batch_id: int) -> list[int]:
        """Return the event-time and shipping-time watermarks, each as its first open minute."""
        status = col("status")
        watermark_delay = lit(self.max_delay + self.disorder)
        max_times = (
            F.max(when(status == USED, col(name))) for name in ("ts", "shipped_at")
        )
        watermarks = (epoch_minute(ts - watermark_delay) for ts in max_times)
        entries = self._ledger.read_batch(batch_id)
        num_overtaken, *current = entries.agg(
            count_if(status == OVERTAKEN), *watermarks
        ).first()
        if num_overtaken:
            _log.warning(
                "%d records came after their minute had closed: set aside",
                num_overtaken,
            )
        previous = self._counts.facts().get("clocks", [_FIRST_MINUTE] * 2)
        return previous if None in current else list(map(max, previous, current))

    def _due_minute(self) -> int:
        return min(self._counts.facts().get("clocks", [_FIRST_MINUTE]))

    def _first_open_minute(self) -> int:
        return self._windows.facts().get("first_open", _FIRST_MINUTE)

    def _close(self, watermark: int) -> None:
        prev_watermark = self._first_open_minute()
        width = self._window_minutes()
        if watermark > prev_watermark:
            counts = self._counts.read_batch(self._counts.last_batch())
            closed = self._windows_starting(
                counts, prev_watermark - width + 1, watermark - width
            )
            self._windows.write(
                closed, self._windows.last_batch() + 1, first_open=watermark
            )
