"""Tests for WARC archives stored as seekable bundles. All pages and URLs are synthetic."""

import datetime as dt
import io
import random
import struct

import pytest
import zstandard

from logloom.llm.seekable import BundleReader, BundleWriter
from logloom.llm.warc import fetch_records, read_archive, read_index, write_archive
from logloom.llm.warc_records import build_page_record, parse_record
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_edge_case_payloads_round_trip(spark, tmp_path):
    html_by_id = EDGE_CASE_TEXTS | {
        20: "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    }
    archive_dir = f"{tmp_path}/with space"
    write_archive(
        create_pages_df(spark, [(n, None, html) for n, html in html_by_id.items()]),
        archive_dir,
    )
    records_df = read_archive(spark, archive_dir)
    assert collect_by_id(
        records_df.select(*SUMMARY_COLUMNS)
    ) == brute_force.build_archive_records(html_by_id)
    for row in records_df.filter("record_type = 'response'").collect():
        assert (row.url, row.payload) == (
            None,
            (html_by_id[row.page_id] or "").encode(),
        )


def test_handles_duplicate_and_null_ids_small_payloads_and_malformed_urls(
    spark, tmp_path
):
    rows = [(2, "", "long"), (2, "", "long"), (None, "x", "long")]
    rows += [(3, "http://a/é b\r\nX: y", "long"), (4, "x", "abc"), (5, "x", "abc")]
    write_archive(create_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=4)
    assert collect_sorted_tuples(
        read_archive(spark, str(tmp_path)).select("page_id", "url", "refers_to")
    ) == [
        (None, "x", None),
        (2, None, None),
        (2, None, None),
        (3, "http://a/%C3%A9%20b%0D%0AX:%20y", 2),
        (4, "x", None),
        (5, "x", None),
    ]


def test_bundle_decodes_as_standard_warc_and_revisit_references_response(
    spark, tmp_path
):
    pages_df = create_pages_df(
        spark, [(1, "http://a/", "same"), (2, "http://b/", "same")]
    ).coalesce(1)
    write_archive(
        pages_df, str(tmp_path), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    )
    (bundle,) = tmp_path.glob("bundles/*.warc.zst")
    decoder = zstandard.ZstdDecompressor()
    warc_text = (
        decoder.stream_reader(bundle.read_bytes(), read_across_frames=True)
        .read()
        .decode()
    )
    preamble, response, revisit = warc_text.split("WARC/1.1\r\n")
    response_id = (
        read_index(spark, str(tmp_path)).filter("page_id = 1").first().record_id
    )
    assert (
        not preamble
        and response.endswith("\r\n\r\nsame\r\n\r\n")
        and "same" not in revisit
    )
    assert (
        f"WARC-Record-ID: <{response_id}>\r\nWARC-Date: 2025-03-01T00:00:00Z"
        in response
    )
    assert f"WARC-Refers-To: <{response_id}>" in revisit


def test_fetches_records_across_bundles_and_ignores_orphan_files(spark, tmp_path):
    html_by_id = {n: generate_text(random.Random(n), 80) for n in range(400)}
    pages_df = create_pages_df(
        spark, [(n, "u", html) for n, html in html_by_id.items()]
    ).coalesce(2)
    write_archive(pages_df, str(tmp_path), frame_bytes=3000, bundle_bytes=10_000)
    assert len(list(tmp_path.glob("bundles/*"))) > 6
    (tmp_path / "bundles" / "of-a-lost-attempt.warc.zst").write_bytes(b"cut short")
    assert read_archive(spark, str(tmp_path)).count() == len(html_by_id)
    keys_df = read_index(spark, str(tmp_path)).filter("page_id IN (0, 7, 399)")
    fetched_df = fetch_records(keys_df, str(tmp_path)).select("page_id", "payload")
    assert collect_by_id(fetched_df) == {
        n: (html_by_id[n].encode(),) for n in (0, 7, 399)
    }


def test_seek_table_allows_reading_past_corrupt_frames():
    stream = io.BytesIO()
    writer = BundleWriter(stream, frame_bytes=20)
    for index in range(5):
        writer.add(f"id-{index}", b"record %03d" % index)
    writer.finish()
    data = stream.getvalue()
    assert data[-9:] == b"\x04\0\0\0\0\xb1\xea\x92\x8f"
    assert struct.unpack("<8I", data[-41:-9])[1::2] == (20, 20, 10, 0)

    reader = BundleReader(io.BytesIO(bytes(20) + data[20:]))
    assert reader.places()[3] == ("id-3", 1, 10, 10)
    assert list(reader.records(reader.places()[3:])) == [b"record 003", b"record 004"]
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(io.BytesIO(data[:-1]))


def test_detects_corrupt_payload():
    _, record = build_page_record(
        1, "u", b"payload", None, None, "2025-03-01T00:00:00Z"
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"payload", b"pAyload"))


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    write_archive(create_pages_df(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_archive(create_pages_df(spark, []), str(tmp_path))
