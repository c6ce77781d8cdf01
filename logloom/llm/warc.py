"""Read and write web archives as seekable Zstandard bundles of WARC records.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet table ``index``, which maps each
record ID to its bundle, frame and offset. Each task attempt writes uniquely named bundles, and
Spark commits the index rows of only one attempt. Readers locate bundles through the index, so
orphaned files from a lost executor are never read.

Tasks open bundles with PyArrow, which supports local and mounted folders, HDFS and object stores.
"""

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from logloom.llm.arrays import Batches, iter_chunks
from logloom.llm.corpus import broadcast_if_small, cast_to_schema
from logloom.llm.seekable import BundleReader, BundleWriter, RecordLocation
from logloom.llm.warc_records import build_page_record, parse_record
from logloom.operators.groups import with_group_totals
from logloom.session import shuffle_partitions
from logloom.storage.paths import Location
from logloom.storage.task_files import resolve_file_system
from logloom.storage.workspace import materialize, scratch_folder

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 19,
    bundle_bytes: int = 1 << 27,
) -> None:
    """Write one WARC record per (page_id, url, html) row to a new archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    page_id becomes a response record and the rest become revisit records that refer to it. Rows
    tied for the lowest ID and rows with a null ID are all written as responses.

    Null html becomes an empty payload. Whitespace, control and non-ASCII characters in a URL are
    percent-encoded, and an empty URL is read back as null. Records are never split, regardless of
    size. Other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    payloads = cast_to_schema(pages, "pages").select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    hashed = payloads.withColumn("content", unhex(sha2("payload", 256)))
    captured_at_utc = (captured_at or dt.datetime.now()).astimezone(dt.timezone.utc)
    write = partial(
        _write_bundles,
        bundles=_bundles_uri(spark, folder),
        date=f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    with scratch_folder(spark, "revisits") as scratch:
        revisits = _find_revisits(
            hashed.where(length("payload") >= min_revisit_bytes), scratch
        )
        records = hashed.join(revisits, ["page_id", "content"], "left").drop("content")
        records.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
            f"{folder}/index"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one (record_id, page_id, bundle, frame, offset, length) row per record."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records, locating them through each bundle's footer and verifying payload digests.

    Returns (record_id, page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload). A revisit record has a null payload, with the size and digest of the original.
    """
    bundles = _bundles_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            yield from _read_bundle(bundles, row["bundle"])

    bundle_names = read_index(spark, folder).select("bundle").distinct()
    partitioned = bundle_names.repartition(shuffle_partitions(spark))
    return partitioned.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def fetch_records(keys: DataFrame, folder: str, by: str = "record_id") -> DataFrame:
    """Fetch the records whose record_id or page_id is in ``keys``, reading only their frames."""
    bundles = _bundles_uri(keys.sparkSession, folder)

    def read_partition(batches: Batches) -> Batches:
        for name, rows in groupby(_iter_rows(batches), key=itemgetter("bundle")):
            locations = (
                RecordLocation(*(row[field] for field in RecordLocation._fields))
                for row in rows
            )
            yield from _read_bundle(bundles, name, locations)

    matches = read_index(keys.sparkSession, folder).join(
        keys.select(by), by, "left_semi"
    )
    sorted_matches = matches.repartition("bundle").sortWithinPartitions(
        "bundle", "frame", "offset"
    )
    return sorted_matches.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _find_revisits(pages: DataFrame, scratch: str) -> DataFrame:
    """Find duplicates as (page_id, content, refers_to, refers_to_url) without shuffling payloads."""
    keys = materialize(
        pages.select("page_id", "url", "content").dropna(subset="page_id"), scratch
    )
    page = struct("page_id", "url")
    with_original = with_group_totals(
        keys, ["content"], spread_by=["page_id"], first=(F.min, page)
    )
    revisits = with_original.where(col("page_id") > col("first.page_id")).select(
        "page_id",
        "content",
        col("first.page_id").alias("refers_to"),
        col("first.url").alias("refers_to_url"),
    )
    row_bytes = 128 + coalesce(octet_length("refers_to_url"), lit(0))
    return broadcast_if_small(materialize(revisits.distinct(), scratch), row_bytes)


def _write_bundles(
    batches: Batches, bundles: str, date: str, frame_bytes: int, bundle_bytes: int
) -> Batches:
    """Write a partition to bundles, rolling over at ``bundle_bytes``, and yield the index rows."""
    fs, path = resolve_file_system(bundles)
    pages = _iter_rows(iter_chunks(batches, "payload"))
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.zst"
        page_ids = []
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}", compression=None) as stream:
            writer = BundleWriter(stream, frame_bytes)
            for page in chain([first_page], pages):
                writer.add(*build_page_record(**page, date=date))
                page_ids.append(page["page_id"])
                if writer.bytes_written >= bundle_bytes:
                    break
            writer.finish()
        index = dict(zip(RecordLocation._fields, zip(*writer.places)))
        yield pa.record_batch(
            {**index, "page_id": page_ids, "bundle": [name] * len(page_ids)},
            schema=_INDEX_SCHEMA,
        )


def _read_bundle(
    bundles: str, name: str, locations: Iterable[RecordLocation] | None = None
) -> Batches:
    """Yield one batch of parsed records per frame, restricted to ``locations`` if given."""
    fs, path = resolve_file_system(bundles)
    with fs.open_input_file(f"{path}/{name}") as stream:
        reader = BundleReader(stream)
        for _, frame_locations in groupby(
            locations or reader.places(), key=lambda loc: loc.frame
        ):
            records = [
                parse_record(record) for record in reader.records(frame_locations)
            ]
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _bundles_uri(spark: SparkSession, folder: str) -> str:
    return f"{Location(spark, folder).canonical()}bundles"
