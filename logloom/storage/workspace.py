"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results go there rather than to executor disks, so they outlive any executor.
"""

import atexit
import logging
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logloom.storage.paths import UniqueFolder, Location

_log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="logloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(f"file://{temp_dir}")
    return context.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for output that backs a returned DataFrame."""
    path = str(UniqueFolder(spark, shared_folder(spark), f"{label}-"))
    _log.info("writing %s to %s", label, path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it when the ``with`` block exits."""
    scratch_dir = UniqueFolder(spark, shared_folder(spark), f"{label}-")
    try:
        yield str(scratch_dir)
    finally:
        scratch_dir.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage, preserving partitioning and row order."""
    spark = rows.sparkSession
    shared_dir = shared_folder(spark)
    current_dir = spark.sparkContext.getCheckpointDir()
    # Spark only reads this setting at startup.
    if not (
        current_dir and Location(spark, shared_dir).holds(Location(spark, current_dir))
    ):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialize(rows: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate the lineage.

    Unlike ``checkpoint``, this gives Spark accurate size statistics. The result is broadcast only
    if it is small; otherwise it uses a plain shuffle join, whose skewed keys adaptive query
    execution (AQE) can split. AQE cannot do so while one side of the join is still an aggregation.

    For a short-lived table, pass a path from ``scratch_folder`` as ``scratch_dir``.
    """
    spark = rows.sparkSession
    path = str(UniqueFolder(spark, scratch_dir or shared_folder(spark), "table-"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
