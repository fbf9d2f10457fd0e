"""Serialize and parse WARC 1.1 response and revisit records for HTML pages."""

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa

RECORD_COLUMNS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "url": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "refers_to_record": pa.string(),
    "payload": pa.binary(),
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def format_record(
    record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None
) -> bytes:
    """Serialize a response record, or a revisit record if ``refers_to`` is the original's ID.

    A revisit record contains the HTTP headers and the payload digest, but not the payload.
    """
    block = _HTTP_HEAD % len(payload) + _BLANK_LINE + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _to_uri(url),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
    }
    if refers_to:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Refers-To-Date"] = date
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(data: bytes) -> Iterator[tuple]:
    """Yield a tuple of ``RECORD_COLUMNS`` values for each record in a buffer of complete records.

    Raises:
        ValueError: If a payload does not match the size and digest declared in its record.
    """
    start = 0
    while start < len(data):
        fields, block_start = _parse_head(data, start)
        http_fields, payload_start = _parse_head(data, block_start)
        end = block_start + int(fields["Content-Length"])
        record_id = fields["WARC-Record-ID"][1:-1]
        size = int(http_fields["Content-Length"])
        record_type = fields["WARC-Type"]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = data[payload_start:end] if record_type == "response" else None
        if payload is not None and (len(payload), _payload_digest(payload)) != (
            size,
            digest,
        ):
            raise ValueError(f"The payload of {record_id} is damaged")
        refers_to = fields["WARC-Refers-To"][1:-1] if record_type == "revisit" else None
        yield record_id, record_type, fields[
            "WARC-Target-URI"
        ], size, digest, refers_to, payload
        start = end + len(_BLANK_LINE)


def _parse_head(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _to_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")
