"""Streaming join of warnings with the errors that follow them."""

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, explode, least, lit, sequence, when

from logloom.functions.draws import hash_to_index
from logloom.functions.walltime import MINUTE, floor_time, micros_between
from logloom.operators.groups import with_group_totals
from logloom.operators.records import THREAD_KEY, has_level
from logloom.session import shuffle_partitions
from logloom.settings import ERROR, WARN
from logloom.storage.snapshots import BatchTable
from logloom.storage.workspace import materialize, scratch_folder
from logloom.streaming.event_time import RecordJob
from logloom.streaming.extents import get_source_batch_ids

_PAIR_SCHEMA = (
    "warning_id BIGINT, error_id BIGINT, host_id BIGINT, thread STRING, lead_us BIGINT"
)
_SLOT_KEY = (*THREAD_KEY, "slot")
_TILE_KEY = (*_SLOT_KEY, "warning_part", "error_part")
_RECORDS_PER_PART = 500


@dataclass(kw_only=True)
class LiveEscalations(RecordJob):
    """Pairs each warning exactly once with each error its thread logs at most ``within`` later.

    A batch's new records are joined with each other and with ledger records from the surrounding
    minutes, so no pair is missed when files arrive out of order.
    """

    within: dt.timedelta = MINUTE

    def __post_init__(self) -> None:
        super().__post_init__()
        self._pairs = BatchTable(self.spark, f"{self.folder}/pairs", _PAIR_SCHEMA)

    def read(self) -> DataFrame:
        """Return the pairs found so far: (warning_id, error_id, host_id, thread, lead_us)."""
        return self._pairs.read_through(self._pairs.last_batch()).drop("batch")

    def _take(self, records: DataFrame, batch_id: int) -> None:
        is_relevant = col("level").isin(WARN, ERROR) & col("thread").isNotNull()
        new_records = self._enter(records.filter(is_relevant), batch_id)
        minute = col("minute")
        margin = math.ceil(self.within / MINUTE)
        nearby_minute = explode(sequence(minute - margin, minute + margin)).alias(
            "minute"
        )
        minutes = self._extents.of(batch_id).select(nearby_minute)
        batch_ids = get_source_batch_ids(
            self._extents.before(batch_id).join(minutes, "minute", "semi")
        )
        history = self._used(batch_ids).join(minutes, "minute", "semi")
        events = new_records.unionByName(history).withColumn(
            "is_new", col("batch") == batch_id
        )
        with scratch_folder(records.sparkSession, "slots") as scratch_dir:
            self._pairs.write(
                find_new_escalations(events, self.within, scratch_dir), batch_id
            )


def find_new_escalations(
    events: DataFrame, within: dt.timedelta, scratch_dir: str
) -> DataFrame:
    """Return warning-error pairs from deduplicated events where at least one side ``is_new``.

    An error can only match warnings in its own time slot or the previous one. Even a small burst
    of input can produce billions of pairs, so both sides of the join are salted according to their
    per-slot counts and repartitioned into a fixed number of partitions.
    """
    slot = col("slot")
    warning_ts = col("warning.ts")
    error_ts = col("error.ts")
    slots = when(has_level(ERROR), array(slot - lit(within), slot)).otherwise(
        array(slot)
    )
    slotted_events = (
        events.select("record_id", *THREAD_KEY, "level", "ts", "is_new")
        .withColumn("slot", floor_time(col("ts"), within))
        .withColumn("slot", explode(slots))
    )
    count_aggs = {
        level: (F.sum, has_level(level).cast("int")) for level in (WARN, ERROR)
    }
    with_counts = with_group_totals(
        slotted_events, _SLOT_KEY, ["record_id"], **count_aggs
    )
    candidates = materialize(with_counts.filter(least(WARN, ERROR) > 0), scratch_dir)

    def num_salts(level: str) -> Column:
        return ceil(col(level) / _RECORDS_PER_PART).cast("int")

    def salt_side(
        level: str, salt_col: str, other_level: str, other_salt_col: str
    ) -> DataFrame:
        return (
            candidates.filter(has_level(level))
            .withColumn(salt_col, hash_to_index(num_salts(level), col("record_id")))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), num_salts(other_level) - 1))
            )
            .repartition(shuffle_partitions(events.sparkSession), *_TILE_KEY)
        )

    warnings = salt_side(WARN, "warning_part", ERROR, "error_part").alias("warning")
    errors = salt_side(ERROR, "error_part", WARN, "warning_part").alias("error")
    return (
        warnings.hint("merge")
        .join(errors, list(_TILE_KEY))
        .filter(error_ts.between(warning_ts, warning_ts + lit(within)))
        .filter("warning.is_new OR error.is_new")
        .select(
            col("warning.record_id").alias("warning_id"),
            col("error.record_id").alias("error_id"),
            *THREAD_KEY,
            micros_between(warning_ts, error_ts).alias("lead_us"),
        )
    )
