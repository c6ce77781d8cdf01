"""Read lines with their byte offsets, which Spark's text reader does not expose.

Each task reads a file split and keeps the lines that start in it. Offsets are computed from the
task's read position, so no text is shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    when,
)

from logloom.session import shuffle_partitions
from logloom.storage.task_files import resolve_file_system
from logloom.storage.text import BYTE_ORDER_MARK

SPLIT_BYTES = 1 << 26

_READ_BYTES = 1 << 21
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)\z"
_UNBOUNDED_SIZE = 1 << 62


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (path, size, changed_at) for each file that ``read_lines`` would read."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr("path", "length AS size", "modificationTime AS changed_at")


def read_lines_with_offsets(
    files: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read one row per line from ``files`` (path, size), from the optional ``start`` offset column.

    The output has the input's other columns followed by byte_offset, next_offset and line.
    next_offset is null for an unterminated last line. Lines end at LF, CRLF or CR. A leading byte
    order mark (BOM) is skipped, and invalid UTF-8 is replaced with U+FFFD. A compressed file is
    read as a single split, and its offsets refer to the uncompressed bytes.
    """
    if split_bytes < 1:
        raise ValueError(f"split_bytes must be at least 1, got {split_bytes}")
    start = col("start")
    size = col("size")
    is_splittable = ~col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    files_with_start = (
        files if "start" in files.columns else files.withColumn("start", lit(0))
    )
    max_start = when(is_splittable, size - 1).otherwise(start)
    splits = (
        files_with_start.withColumn(
            "size", when(is_splittable, size).otherwise(_UNBOUNDED_SIZE)
        )
        .filter(start < size)
        .withColumn("start", explode(sequence(start, max_start, lit(split_bytes))))
        .withColumn("end", least(size, when(is_splittable, start + split_bytes)))
    )
    passthrough_schema = splits.drop("start", "end", "size").schema
    passthrough_cols = list(passthrough_schema.names)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, split in enumerate(
                batch.select(["path", "start", "end", "size"]).to_pylist()
            ):
                for lines in _read_split(**split):
                    metadata = batch.select(passthrough_cols).take(
                        np.full(len(lines), row_index)
                    )
                    yield pa.record_batch(
                        metadata.columns + lines.columns,
                        passthrough_cols + lines.column_names,
                    )

    schema = f"{passthrough_schema.toDDL()}, byte_offset BIGINT, next_offset BIGINT, line BINARY"
    lines = splits.repartition(shuffle_partitions(files.sparkSession)).mapInArrow(
        read_partition, schema
    )
    decoded_line = make_valid_utf8(col("line").cast("string"))
    return lines.dropna(subset="line").withColumn("line", decoded_line)


def _read_split(path: str, start: int, end: int, size: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of the lines that start in the byte range [start, end).

    Reading begins one byte early to detect and skip a line that starts in an earlier split.
    """
    fs, fs_path = resolve_file_system(path)
    position = 0 if size == _UNBOUNDED_SIZE else max(start - 1, 0)
    with (
        fs.open_input_file(fs_path) if position else fs.open_input_stream(fs_path)
    ) as stream:
        if position:
            stream.seek(position)
        remainder = b""
        while position < end:
            read_size = max(min(end - position, _READ_BYTES), len(remainder))
            chunk = stream.read(min(read_size, size - position - len(remainder)))
            raw_lines = (remainder + chunk).splitlines(keepends=True)
            # Buffer the last line: it may be incomplete, even if it only lacks the LF of a CRLF.
            remainder = raw_lines.pop() if chunk else b""
            if raw_lines:
                offsets = np.cumsum([position, *map(len, raw_lines)])
                yield _build_line_batch(raw_lines, offsets).filter(
                    (offsets[:-1] >= start) & (offsets[:-1] < end)
                )
                position = int(offsets[-1])
            if not chunk:
                return


def _build_line_batch(raw_lines: list[bytes], offsets: np.ndarray) -> pa.RecordBatch:
    """Build a (byte_offset, next_offset, line) batch. line is null for a BOM-only file."""
    lines = [raw_line.rstrip(b"\r\n") for raw_line in raw_lines]
    start_offsets = offsets[:-1].copy()
    is_unterminated = np.zeros(len(raw_lines), bool)
    is_unterminated[-1] = lines[-1] == raw_lines[-1]
    bom = BYTE_ORDER_MARK.encode()
    if start_offsets[0] == 0 and raw_lines[0].startswith(bom):
        start_offsets[0], lines[0] = len(bom), (
            None if raw_lines[0] == bom else lines[0][len(bom) :]
        )
    next_offsets = pa.array(offsets[1:], mask=is_unterminated)
    return pa.record_batch(
        {
            "byte_offset": start_offsets,
            "next_offset": next_offsets,
            "line": pa.array(lines, pa.binary()),
        }
    )
