"""Serialize and parse WARC 1.1 records. Each record is a separate gzip member, allowing random access by offset."""

from __future__ import annotations

import base64
import gzip
import string
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields for the record's page ID and, in a revisit, the page ID of the referenced response.
PAGE_FIELD = "WARC-Page-ID"
REFERS_FIELD = "WARC-Refers-To-Page-ID"
BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A page's WARC record. Size and digest (hex SHA-1) describe the full payload, even for revisits, which omit it."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def serialize_record(record: Record, warc_date: str, compression_level: int) -> bytes:
    """Serialize a record as a gzip member.

    Everything except visible ASCII is percent-encoded in the target URI. A missing URL becomes ``about:blank``.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(record.url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record.payload_digest)).decode(),
        PAGE_FIELD: record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(record.refers_to, record.payload_digest)
        fields[REFERS_FIELD] = record.refers_to
    return gzip.compress(
        _format_headers("WARC/1.1", fields) + block + BLANK_LINE,
        compression_level,
        mtime=0,
    )


def unpack(member: bytes) -> Record:
    """Parse the output of ``serialize_record``. Raise if the bytes are corrupt or not exactly one complete record."""
    warc_header, _, rest = gzip.decompress(member).partition(BLANK_LINE)
    fields = _fields(warc_header)
    if (
        not warc_header.startswith(b"WARC/")
        or rest[int(fields["Content-Length"]) :] != BLANK_LINE
    ):
        raise ValueError("These bytes are not one WARC record.")
    http_header, _, payload = rest[: -len(BLANK_LINE)].partition(BLANK_LINE)
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (PAGE_FIELD, REFERS_FIELD)
    )
    return Record(
        page_id=page_id,
        url=fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        refers_to=refers_to,
        payload_bytes=int(_fields(http_header)["Content-Length"]),
        payload_digest=base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        payload=payload if fields["WARC-Type"] == "response" else None,
    )


def _format_headers(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
