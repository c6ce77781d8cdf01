"""Streaming gap detection: find when each host stops and resumes logging."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, zeroifnull

from logloom.functions.walltime import floor_time
from logloom.operators.latency import is_late
from logloom.operators.records import merge_spans
from logloom.storage.snapshots import BatchTable
from logloom.storage.workspace import materialize, scratch_folder
from logloom.streaming.event_time import RecordJob

_SCHEMA = (
    "host_id BIGINT, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ, shipped_at TIMESTAMP_NTZ, "
    "edition BIGINT, next_start TIMESTAMP_NTZ, then_silent BOOLEAN, settled BOOLEAN"
)


@dataclass(kw_only=True)
class LiveHostGaps(RecordJob):
    """Gaps longer than ``gap`` in each host's on-time records, from a stream of log_records files.

    The state table holds each host's activity sessions and whether a gap follows them. Each batch
    is merged into the open sessions, about one per host. A session is finalized (``settled``) once
    ``shipped_at`` has advanced well past it. If a record still arrives for a finalized period, all
    of that host's sessions are rewritten under a new version (``edition``). The result is
    therefore independent of file arrival order.
    """

    gap: dt.timedelta = dt.timedelta(minutes=30)

    def __post_init__(self) -> None:
        super().__post_init__()
        self._table = BatchTable(self.spark, f"{self.folder}/stretches", _SCHEMA)

    def read(self) -> DataFrame:
        """Return (host_id, silent_from, silent_until); silent_until is null for an ongoing gap."""
        gaps = self._current(self._table.last_batch()).filter("then_silent")
        return gaps.select(
            "host_id",
            col("end").alias("silent_from"),
            col("next_start").alias("silent_until"),
        )

    def _take(self, records: DataFrame, batch_id: int) -> None:
        # Duplicate on-time records do not affect sessions, so only late records need the ledger.
        self._enter(records.filter(is_late(self.max_delay)), batch_id)
        on_time = records.filter(~is_late(self.max_delay))
        # A bucket of width ``gap`` cannot contain a gap, so its min and max timestamps are enough.
        buckets = on_time.groupBy(
            "host_id", floor_time(col("ts"), self.gap).alias("slot")
        ).agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.max("shipped_at").alias("shipped_at"),
        )
        with scratch_folder(self.spark, "signs") as scratch_dir:
            spans = materialize(buckets, scratch_dir)
            combined = spans.unionByName(
                self._affected(spans, batch_id), allowMissingColumns=True
            )
            self._table.write(self._stretches(combined), batch_id)

    def _affected(self, spans: DataFrame, batch_id: int) -> DataFrame:
        """Return open sessions, plus all sessions of hosts with a span before their open ones."""
        open_sessions = self._table.read_batch(batch_id - 1).filter("NOT settled")
        open_from = open_sessions.groupBy("host_id").agg(
            F.min("start").alias("open_from")
        )
        stale_hosts = (
            spans.join(open_from, "host_id")
            .filter("start < open_from")
            .select("host_id")
        )
        if stale_hosts.isEmpty():
            return open_sessions
        reopened = self._current(batch_id - 1).join(stale_hosts, "host_id", "semi")
        return open_sessions.unionByName(reopened.withColumn("edition", lit(batch_id)))

    def _current(self, batch_id: int) -> DataFrame:
        is_final_or_latest = col("settled") | (col("batch") == batch_id)
        versions = self._table.read_batch(batch_id).select("host_id", "edition")
        sessions = self._table.read_through(batch_id).filter(is_final_or_latest)
        return sessions.join(versions, versions.columns, "semi")

    def _stretches(self, spans: DataFrame) -> DataFrame:
        max_aggs = {name: F.max(name) for name in ("shipped_at", "edition")}
        host_window = Window.partitionBy("host_id")
        next_start = col("next_start")
        max_event_time = spans.agg(F.max("end")).scalar()
        watermark = F.max("shipped_at").over(host_window) - lit(
            self.max_delay + self.gap
        )
        return (
            merge_spans(spans, ["host_id"], self.gap, **max_aggs)
            .withColumn("edition", zeroifnull(F.max("edition").over(host_window)))
            .withColumn("next_start", lead("start").over(host_window.orderBy("start")))
            .withColumn("then_silent", col("end") + lit(self.gap) < max_event_time)
            .withColumn("settled", next_start.isNotNull() & (next_start < watermark))
        )
