"""Serialize and parse WARC 1.1 response and revisit records for web pages."""

import base64
import hashlib
import string
import uuid
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    refers_to_url: str | None,
    date: str,
) -> tuple[str, bytes]:
    """Build a page's WARC record and return its ID and serialized bytes.

    If ``refers_to`` is set, the result is a revisit record that omits the payload.
    """
    digest = _compute_digest(payload)
    record_id = _make_record_id(page_id, url, digest, date)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{_make_record_id(refers_to, refers_to_url, digest, date)}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    return record_id, _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a record produced by ``build_page_record``.

    Raises ValueError if a response payload's length or digest does not match its headers.
    """
    fields, body = _parse_headers(record)
    record_id = fields["WARC-Record-ID"].strip("<>")
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http_headers["Content-Length"])
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), _compute_digest(payload)) != (size, digest):
        raise ValueError(f"the payload of record {record_id} is damaged")
    return {
        "record_id": record_id,
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(
    page_id: int | None, url: str | None, digest: str, date: str
) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{_encode_target_uri(url)} {page_id} {digest} {date}"
    ).urn


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def _serialize_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
