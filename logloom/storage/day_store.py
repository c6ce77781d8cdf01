"""Raw log lines partitioned by day, with crash-safe retention and compaction.

Lines are stored in immutable ``<path>/write=<id>/log_day=<day>`` directories. A commit log entry
lists the directories that make up each day, so every change is atomic.
"""

import datetime as dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from logloom.functions.clock import file_date
from logloom.session import settings_applied
from logloom.settings import RETENTION_DAYS
from logloom.sources.tables import SCHEMAS
from logloom.storage.paths import UniqueFolder, Location
from logloom.storage.snapshots import CommitLog, empty_table

UNDATED = "undated"

_SCHEMA = SCHEMAS["log_lines"] + ", log_day STRING"
_DAY_PREFIX = "log_day="
_MAX_CONCURRENT_DAYS = 8
# Each partition becomes a file, so coalesce to the advisory size even if that leaves cores idle.
_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


class DayPartitionedTable:
    """A table with the log_lines schema, partitioned by log_day (``yyyy-MM-dd`` or ``undated``)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._notes = CommitLog(spark, path)
        self._own_writes: dict[str, UniqueFolder] = {}

    def read(
        self, start_date: dt.date | None = None, end_date: dt.date | None = None
    ) -> DataFrame:
        """Read all lines or an inclusive date range, pruning partitions before file listing."""
        writes, _ = self._state()
        if start_date or end_date:
            min_day = str(start_date or dt.date.min)
            max_day = str(end_date or dt.date.max)
            writes = {
                day: names for day, names in writes.items() if min_day <= day <= max_day
            }
        return self._read(writes)

    def append(self, lines: DataFrame) -> None:
        """Append lines without deduplicating, partitioned by the date in their file names."""
        writes, compacted_days = self._state()
        day = coalesce(file_date(col("file_name")).cast("string"), lit(UNDATED))
        name, days = self._write(lines.withColumn("log_day", day))
        updated_writes = {day: [*writes.get(day, []), name] for day in days}
        self._commit(writes | updated_writes, compacted_days - updated_writes.keys())

    def upkeep(self, today: dt.date, keep_days: int = RETENTION_DAYS) -> list[str]:
        """Expire days older than ``keep_days``, compact the rest and return the expired days.

        Only days appended to since the last upkeep are deduplicated and rewritten. Undated lines
        never expire. Replaced and expired directories are deleted if this instance wrote them.
        Those from earlier runs are no longer read, and ``retired_folders`` lists them for cleanup.
        """
        writes, compacted_days = self._state()
        cutoff = str(today - dt.timedelta(days=keep_days))
        expired = sorted(day for day in writes if day != UNDATED and day < cutoff)
        retained = {day: names for day, names in writes.items() if day not in expired}
        uncompacted = {
            day: names for day, names in retained.items() if day not in compacted_days
        }
        if uncompacted:
            name = self._compact(uncompacted)
            retained |= {day: [name] for day in uncompacted}
        if uncompacted or expired:
            self._commit(
                retained,
                retained,
                retired={day: writes[day] for day in (*expired, *uncompacted)},
            )
        for day in (*expired, *uncompacted):
            for name in self._own_writes.keys() & writes[day]:
                self._own_writes[name].remove_child(_DAY_PREFIX + day)
        return expired

    def retired_folders(self) -> list[str]:
        """List the directories that any ``upkeep`` run dropped from the table but that still exist.

        They are safe to delete. Directories that were never committed are not included.
        """
        return self._folders(self._still_retired())

    def _still_retired(self) -> dict[str, list[str]]:
        root = Location(self._spark, self._path)
        existing_by_day = {}
        for day, names in self._notes.latest().get("retired", {}).items():
            if existing := [
                name for name in names if (root / name / (_DAY_PREFIX + day)).exists()
            ]:
                existing_by_day[day] = existing
        return existing_by_day

    def _state(self) -> tuple[dict[str, list[str]], set[str]]:
        """Return the committed writes for each day, and the days known to have no duplicates."""
        commit = self._notes.latest()
        return commit.get("writes", {}), set(commit.get("compact", []))

    def _commit(
        self,
        writes: Mapping[str, list[str]],
        compacted_days: Iterable[str],
        retired: Mapping[str, list[str]] | None = None,
    ) -> None:
        all_retired = self._still_retired()
        for day, names in (retired or {}).items():
            all_retired[day] = all_retired.get(day, []) + names
        self._notes.add(
            {
                "writes": writes,
                "compact": sorted(compacted_days),
                "retired": all_retired,
            }
        )

    def _folders(self, writes: Mapping[str, list[str]]) -> list[str]:
        return [
            f"{self._path}/{name}/{_DAY_PREFIX}{day}"
            for day in writes
            for name in writes[day]
        ]

    def _read(self, writes: Mapping[str, list[str]]) -> DataFrame:
        if not writes:
            return empty_table(self._spark, _SCHEMA)
        reader = self._spark.read.schema(f"{_SCHEMA}, write STRING").option(
            "basePath", self._path
        )
        return reader.parquet(*self._folders(writes)).drop("write")

    def _write(self, lines: DataFrame) -> tuple[str, list[str]]:
        """Write lines to a new directory and return its name and the days it contains."""
        write_dir = UniqueFolder(self._spark, self._path, "write=")
        # Rebalancing produces one file for a small partition and evenly sized files for a large one.
        lines.hint("rebalance", "log_day").write.partitionBy("log_day").parquet(
            str(write_dir)
        )
        self._own_writes[write_dir.name] = write_dir
        partition_dirs = [
            name for name in write_dir.names() if name.startswith(_DAY_PREFIX)
        ]
        return write_dir.name, [
            name.removeprefix(_DAY_PREFIX) for name in partition_dirs
        ]

    def _compact(self, writes: Mapping[str, list[str]]) -> str:
        """Deduplicate the given days into a new directory and return its name.

        Each day runs as a separate job. Deduplicating all days together would mix them across
        partitions, requiring a second full shuffle to repartition by day.
        """
        write_dir = UniqueFolder(self._spark, self._path, "write=")

        def compact_day(day: str) -> None:
            lines = self._read({day: writes[day]}).drop("log_day")
            lines.distinct().write.parquet(str(write_dir / (_DAY_PREFIX + day)))

        # Every job gets its own copy of the caller's job group and other local properties.
        jobs = {
            day: inheritable_thread_target(self._spark)(compact_day) for day in writes
        }
        with settings_applied(self._spark, _COALESCE_CONF), ThreadPoolExecutor(
            _MAX_CONCURRENT_DAYS
        ) as pool:
            list(pool.map(lambda day: jobs[day](day), writes))
        self._own_writes[write_dir.name] = write_dir
        return write_dir.name
