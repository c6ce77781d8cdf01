"""Replay a stored table through a streaming job, to backfill or test settings on past data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from logloom.functions.walltime import epoch_minute
from logloom.storage.blocks import write_files_from_blocks
from logloom.storage.paths import Location
from logloom.storage.text import BYTE_ORDER_MARK
from logloom.storage.workspace import scratch_folder
from logloom.streaming.following import FileTailReports
from logloom.streaming.job import LiveJob


def replay(
    df: DataFrame, job: LiveJob, num_chunks: int = 3, as_text: bool = False
) -> DataFrame:
    """Deliver ``df`` to the job's inbox in shipped_at order and return the job's final output.

    Rows are delivered unchanged in ``num_chunks`` chunks of similar size, with null shipping times
    last. The job is restarted for each chunk, as it would be by a scheduler. With ``as_text``, the
    ``line`` column is delivered as text files; otherwise full rows are delivered as Parquet.
    """
    if num_chunks < 1:
        raise ValueError(f"deliveries must be at least 1, got {num_chunks}")
    spark = job.spark
    minute = epoch_minute(col("shipped_at"))
    quantiles = [chunk_id / num_chunks for chunk_id in range(num_chunks)]
    bounds = df.agg(percentile_approx(minute, quantiles, accuracy=100)).first()[0] or []
    chunk_exprs = [
        when(minute < bound, chunk_id) for chunk_id, bound in enumerate(bounds[1:])
    ]
    chunked_df = df.withColumn("delivery", coalesce(*chunk_exprs, lit(num_chunks - 1)))

    inbox = Location(spark, job.inbox)
    inbox.make_folder()
    with scratch_folder(spark, "deliveries") as staging_dir:
        if as_text:
            # Readers strip a leading byte order mark, so make sure no file starts with one.
            bom_guard = when(col("line").startswith(BYTE_ORDER_MARK), "\n")
            lines = chunked_df.select(concat_ws("", bom_guard, "line"), "delivery")
            lines.write.partitionBy("delivery").text(staging_dir)
        else:
            chunked_df.write.partitionBy("delivery").parquet(staging_dir)
        for chunk_id in range(num_chunks):
            chunk_dir = Location(spark, staging_dir) / f"delivery={chunk_id}"
            if chunk_dir.exists():
                chunk_dir.move_to(inbox / f"delivery-{chunk_id}")
            if chunk_id < num_chunks - 1:
                job.run()
    job.finish()
    return job.read()


def replay_file_appends(
    blocks: DataFrame, job: FileTailReports, num_chunks: int = 3
) -> DataFrame:
    """Rebuild the files in raw_blocks by appending chunks, rerunning the job after each append."""
    block = col("block_no").cast("double")
    extents = blocks.groupBy("file_id").agg(
        F.min(block).alias("low"), F.max(block).alias("high")
    )
    fraction = zeroifnull(try_divide(block - col("low"), col("high") - col("low")))
    for step in range(1, num_chunks + 1):
        delivered = blocks.join(extents, "file_id").filter(
            fraction <= step / num_chunks
        )
        write_files_from_blocks(
            delivered,
            job.logs,
            fraction > (step - 1) / num_chunks if step > 1 else None,
        )
        job.run()
    return job.read()
