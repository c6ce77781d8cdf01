"""Exactly-once streaming ingestion that parses incoming log lines into a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from logloom.functions.clock import file_date
from logloom.operators.parsing import validate_lines
from logloom.session import settings_applied
from logloom.sources.tables import LINE_KEY
from logloom.storage.paths import Location
from logloom.storage.snapshots import empty_table
from logloom.streaming.extents import BatchExtents
from logloom.streaming.job import LiveJob

_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"
_RECORD_COLUMNS = (
    *LINE_KEY,
    "host_id",
    "log_date",
    "ts",
    "thread",
    "level",
    "logger",
    "message",
)
_SCHEMA = (
    "file_id BIGINT, byte_offset BIGINT, host_id BIGINT, ts TIMESTAMP_NTZ, thread STRING, "
    "level STRING, logger STRING, message STRING, reason STRING, line STRING, "
    "status STRING, log_date DATE, batch BIGINT"
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LiveIngest(LiveJob):
    """Deduplicates incoming log_lines rows, storing valid ones and quarantining the rest.

    Output is partitioned as ``<folder>/lines/status=<accepted|quarantined>/log_date=<day>``.
    A line may be redelivered at any time, so streaming deduplication state could never be evicted.
    Instead, each batch is deduplicated against earlier batches with an overlapping byte range in
    the same file; usually there are none. Each batch writes its own partitions and overwrites them
    if it is retried after a restart.
    """

    sizes_own_shuffles = True

    def __post_init__(self) -> None:
        super().__post_init__()
        group_schema = "file_id BIGINT, log_date DATE"
        self._extents = BatchExtents(self.spark, f"{self.folder}/extents", group_schema)

    def read(self) -> DataFrame:
        """Return (file_id, byte_offset, host_id, log_date, ts, thread, level, logger, message)."""
        return self._stored([f"status={_ACCEPTED}"]).select(*_RECORD_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return lines that failed validation: (file_id, byte_offset, host_id, reason, line)."""
        quarantined = self._stored([f"status={_QUARANTINED}"])
        return quarantined.select(*LINE_KEY, "host_id", "reason", "line")

    def _writer(self) -> DataStreamWriter:
        return self._arriving_rows("log_lines").writeStream.foreachBatch(self._store)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with_date = batch.withColumn("log_date", file_date(col("file_name")))
        self._extents.add(with_date, "byte_offset", batch_id)
        deduplicated = batch.drop("shipped_at").dropDuplicates(list(LINE_KEY))
        existing_keys = self._known_keys(batch_id)
        new_lines = deduplicated.join(existing_keys, list(LINE_KEY), "anti")
        is_invalid = col("reason").isNotNull()
        validated = validate_lines(new_lines).select(
            *_RECORD_COLUMNS,
            "reason",
            when(is_invalid, col("line")).alias("line"),
            when(is_invalid, _QUARANTINED).otherwise(_ACCEPTED).alias("status"),
            lit(batch_id).alias("batch"),
        )
        # Estimate the shuffle size from the number of input splits to avoid a scan.
        num_splits = max(
            batch.rdd.getNumPartitions(), existing_keys.rdd.getNumPartitions()
        )
        num_parts = self.partitions or max(
            self.spark.sparkContext.defaultParallelism, num_splits
        )
        with settings_applied(
            batch.sparkSession, {"spark.sql.shuffle.partitions": str(num_parts)}
        ):
            (
                validated.hint("rebalance", "status", "log_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("status", "log_date", "batch")
                .parquet(f"{self.folder}/lines")
            )

    def _known_keys(self, batch_id: int) -> DataFrame:
        """Read the line keys from earlier partitions that may contain duplicates of this batch."""
        overlaps = (
            self._extents.overlapped_by(batch_id)
            .select("log_date", "source")
            .distinct()
        )
        subdirs = [
            f"status={status}/log_date={log_date or _NULL_PARTITION}/batch={source_batch_id}"
            for log_date, source_batch_id in overlaps.collect()
            for status in (_ACCEPTED, _QUARANTINED)
        ]
        return self._stored(subdirs).select(*LINE_KEY)

    def _stored(self, subdirs: list[str]) -> DataFrame:
        root = Location(self.spark, f"{self.folder}/lines")
        paths = [
            str(path) for path in (root / subdir for subdir in subdirs) if path.exists()
        ]
        if not paths:
            return empty_table(self.spark, _SCHEMA)
        return (
            self.spark.read.schema(_SCHEMA)
            .option("basePath", str(root))
            .parquet(*paths)
        )
