"""Reassemble files from shipped byte blocks."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, regexp_extract, xxhash64

from logloom.storage.paths import Location
from logloom.storage.task_files import resolve_file_system

_BLOCKS_PER_RANGE = 64


def write_files_from_blocks(
    blocks: DataFrame, output_dir: str, is_new: Column | None = None
) -> None:
    """Write ``<file_id>.log`` from (file_id, block_no, data) rows, deduplicating resent blocks.

    On a local or mounted file system, tasks write each file in parallel, and it is complete once
    this returns. If an earlier call wrote the leading blocks, ``is_new`` flags the remaining ones,
    and only those are appended. HDFS and object stores do not support random-access writes, so
    there each file is rewritten sequentially.
    """
    target = Location(blocks.sparkSession, output_dir)
    target.make_folder()
    uri = target.canonical()
    if uri.startswith("file:"):
        _write_ranges(
            blocks.withColumn("is_new", lit(True) if is_new is None else is_new), uri
        )
    else:
        _write_streams(blocks, uri)


def extract_file_id(path: Column) -> Column:
    """Extract the file_id from the path of a file written by ``write_files_from_blocks``."""
    return regexp_extract(path, r"/(-?[0-9]+)\.log\z", 1).try_cast("bigint")


def _write_ranges(blocks: DataFrame, uri: str) -> None:
    """Write each range of new blocks at its byte offset. Task retries are idempotent."""
    _, path = resolve_file_system(uri)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (file_id, start, file_size), range_blocks in groupby(
            rows, itemgetter("file_id", "start", "total")
        ):
            descriptor = os.open(
                f"{path}/{file_id}.log", os.O_WRONLY | os.O_CREAT, 0o666
            )
            with open(descriptor, "wb") as stream:
                stream.truncate(file_size)
                stream.seek(start)
                stream.writelines(block["data"] for block in range_blocks)
            yield pa.record_batch({"file_id": [file_id]})

    range_keys = ["file_id", "range", "is_new"]
    file_window = Window.partitionBy("file_id")
    blocks_with_range = blocks.withColumn(
        "range", expr(f"block_no div {_BLOCKS_PER_RANGE}")
    )
    block_sizes = blocks_with_range.select(
        *range_keys, "block_no", xxhash64("data"), length("data").alias("size")
    )
    range_offsets = (
        block_sizes.distinct()
        .groupBy(range_keys)
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "start",
            F.sum("size").over(file_window.orderBy("range", "is_new")) - col("size"),
        )
        .withColumn("total", F.sum("size").over(file_window))
    )
    new_blocks = (
        blocks_with_range.filter("is_new")
        .select(*range_keys, "block_no", "data")
        .join(range_offsets, range_keys)
    )
    partitioned_blocks = new_blocks.repartition("file_id", "range").distinct()
    partitioned_blocks.sortWithinPartitions("file_id", "block_no").mapInArrow(
        write_partition, "file_id BIGINT"
    ).count()


def _write_streams(blocks: DataFrame, uri: str) -> None:
    """Write each file from a single task and replace it atomically, so task retries are safe."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(uri)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_id, file_blocks in groupby(rows, key=itemgetter("file_id")):
            temp_path = f"{path.rstrip('/')}/.{uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                for block in file_blocks:
                    stream.write(block["data"])
            fs.move(temp_path, f"{path.rstrip('/')}/{file_id}.log")
            yield pa.record_batch({"file_id": [file_id]})

    distinct_blocks = blocks.select("file_id", "block_no", "data").distinct()
    sorted_blocks = distinct_blocks.repartition("file_id").sortWithinPartitions(
        "file_id", "block_no"
    )
    sorted_blocks.mapInArrow(write_partition, "file_id BIGINT").count()
