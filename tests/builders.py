"""Test data builders. All URLs, pages and corrupt files are synthetic."""

import gzip
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsmill.sources.tables import SCHEMAS

ARTICLE_TEXT = "Long enough to pass for a story. " * 12


def document(body: str, head: str = "") -> str:
    return f"<html><head>{head}</head><body>{body}</body></html>"


def archive_name(serial: int, month: int = 3) -> str:
    return f"CC-NEWS-2025{month:02}01000000-{serial:05}.warc.gz"


def archive_path(serial: int, month: int = 3) -> str:
    return f"crawl-data/CC-NEWS/2025/{month:02}/{archive_name(serial, month)}"


def out_name(serial: int, month: int = 3) -> str:
    return archive_name(serial, month).replace(".warc", ".wrc")


def timestamp_at(hours: float = 0) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def build_http_response(body: str | bytes, status: int = 200, *headers: str) -> bytes:
    """Build a raw HTTP response message."""
    head = "\r\n".join([f"HTTP/1.1 {status} X", *headers]).encode()
    return head + b"\r\n\r\n" + (body.encode() if isinstance(body, str) else body)


def build_warc_headers(
    url: str = "http://a.example/", kind: str = "response"
) -> list[str]:
    return ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Target-URI: {url}"]


def record(
    content: bytes, url: str = "http://a.example/", kind: str = "response"
) -> bytes:
    """Build a single uncompressed WARC record."""
    lines = [*build_warc_headers(url, kind), f"Content-Length: {len(content)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def build_archive(*bodies: str) -> bytes:
    """Build a valid WARC archive with a leading warcinfo record and one gzip member per record."""
    pages = [
        record(build_http_response(body), f"http://a.example/{n}")
        for n, body in enumerate(bodies, start=1)
    ]
    return b"".join(map(gzip.compress, [record(b"info", kind="warcinfo"), *pages]))


def build_wrc_entry(url: str, html: str) -> bytes:
    return f"{url}\n{len(html.encode())}\n{html}\n\n".encode()


def build_wrc_file(*pages: str) -> bytes:
    """Build a valid WRC (cleaned-page) file with the URLs u0, u1 and so on."""
    return gzip.compress(
        b"".join(build_wrc_entry(f"u{n}", html) for n, html in enumerate(pages))
    )


def build_corrupt_variants(*parts: bytes) -> dict[str, bytes]:
    """Build corrupt gzip variants of the parts, keyed by file name.

    The data is truncated at every offset, both before and after compression, and each
    compressed byte is overwritten in turn.
    """
    raw = b"".join(parts)
    compressed = b"".join(map(gzip.compress, parts))
    variants = [gzip.compress(raw[:end]) for end in range(len(raw) + 1)]
    variants += [compressed[:end] for end in range(len(compressed) + 1)]
    variants += [
        compressed[:offset] + b"\xaa" + compressed[offset + 1 :]
        for offset in range(len(compressed) + 1)
    ]
    return {f"file{n}": data for n, data in enumerate(variants)}


def write_file(directory: Path, name: str, content: bytes | str) -> Path:
    """Write a file, creating parent directories as needed."""
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def write_manifest(mirror_dir: Path, lines: list[str], month: int = 3) -> None:
    content = gzip.compress("\n".join(lines).encode())
    write_file(mirror_dir, f"crawl-data/CC-NEWS/2025/{month:02}/warc.paths.gz", content)


def build_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or a crawl table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_parquet_table(path: Path, schema: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(schema, rows), path)
