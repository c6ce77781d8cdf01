"""Base class for streaming jobs, covering the file source, checkpointing and triggers."""

import datetime as dt
import threading
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from logloom.functions.walltime import format_duration
from logloom.session import settings_applied
from logloom.sources.tables import SCHEMAS
from logloom.storage.paths import check_paths_disjoint

_query_start_lock = threading.Lock()

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state store's row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class LiveJob(ABC):
    """A streaming job that keeps its checkpoints and outputs under ``folder``.

    Files must appear in ``inbox`` atomically, for example by being moved there. A job recreated
    with the same folder resumes from its checkpoint without losing or duplicating data.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        partitions: Overrides the session's shuffle partition count. Fixed after the first run.
        state_on_disk: Use the RocksDB state store. On-heap state is faster, but only when small.
            Also fixed after the first run.
        max_file_age: Skip files modified this long before the newest file. The names of newer
            files are kept in memory. Spark's default of one week would drop late uploads.
        sizes_own_shuffles: Whether the job sizes its shuffles per batch, making ``partitions``
            unnecessary.
    """

    spark: SparkSession
    inbox: str
    folder: str
    files_per_batch: int | None = None
    partitions: int | None = None
    state_on_disk: bool = True
    max_file_age: dt.timedelta = dt.timedelta(days=36_500)

    sizes_own_shuffles: ClassVar[bool] = False

    def __post_init__(self) -> None:
        check_paths_disjoint(self.spark, [self.inbox], [self.folder])

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the writer for the job's streaming query."""

    def start(self, every: dt.timedelta | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or an available-now trigger if unset."""
        trigger = (
            {"processingTime": format_duration(every)}
            if every
            else {"availableNow": True}
        )
        writer = self._writer().trigger(**trigger)
        conf = dict(_ROCKSDB_STATE_CONF) if self.state_on_disk else {}
        if self.partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session configuration when it starts.
        with _query_start_lock, settings_applied(self.spark, conf):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def run(self, every: dt.timedelta | None = None) -> None:
        """Start the query and block until it terminates. Raises if a batch fails."""
        query = self.start(every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def finish(self) -> None:
        """Process all pending input, assuming that no more will arrive."""
        self.run()

    def _arriving_text(self) -> DataFrame:
        return self._reader().text(self.inbox).select(col("value").alias("line"))

    def _arriving_rows(self, table_name: str) -> DataFrame:
        return self._reader().schema(SCHEMAS[table_name]).parquet(self.inbox)

    def _reader(self) -> DataStreamReader:
        limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        max_age = f"{self.max_file_age.total_seconds():.0f}s"
        return self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=max_age, **limit
        )
