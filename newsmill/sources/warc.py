"""Read gzipped web archives (WARC) into DataFrames, either sequentially or through an index."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from newsmill.functions.messages import HEADER_TERMINATORS
from newsmill.functions.text import WHITE_SPACE
from newsmill.sources._gunzip import (
    GzipPosition,
    CorruptFileError,
    GzipStream,
    fits_in_value,
    open_gzip,
    parse_size,
    read_value,
)
from newsmill.sources.files import BYTES_PER_TASK, list_files, scan_files
from newsmill.sources.indexes import IndexedFormat

OVERSIZE_FAULT = "oversize_record"
HEADER_COLUMNS = {
    "record_type": pa.string(),
    "url": pa.string(),
    "content_bytes": pa.int64(),
}

ReadListener = Callable[[int], None]

_RECORD_COLUMNS = {
    "record_idx": pa.int64(),
    "header_lines": pa.list_(pa.string()),
    "content": pa.binary(),
    "fault": pa.string(),
}


def read_warc(files_df: DataFrame) -> DataFrame:
    """Read the listed files into ``record_idx, header_lines, content, fault`` rows.

    Reading a file stops at its first error, with a final row that has only the next ``record_idx``
    and the reason in ``fault``. Earlier records are kept and other files are unaffected. The only
    ``fault`` after which reading continues is a record too large for Spark (2 GiB or more).
    """
    return scan_files(files_df, _read_records, _RECORD_COLUMNS)


def read_warc_responses(
    files_df: DataFrame,
    max_pages: int | None = None,
    on_read: ReadListener | None = None,
) -> DataFrame:
    """Like :func:`read_warc`, but filter to responses and faults inside the reader.

    A file with neither yields one row of nulls. With ``max_pages``, a file is closed as soon as
    that many responses with a body are found. Otherwise, a file large enough to cause a straggler
    task is indexed first and then read in parallel.

    Args:
        on_read: Callback invoked in the task with the size of each response read.
    """
    if max_pages is not None and max_pages < 1:
        raise ValueError("The limit per file must be at least 1")
    reader = partial(_read_responses, max_pages=max_pages, on_read=on_read)
    split_reader = (
        None
        if max_pages
        else partial(_build_indexed_format("response", on_read).read_split, outer=True)
    )
    return scan_files(
        files_df, reader, _RECORD_COLUMNS, outer=True, read_split=split_reader
    )


def index_warc(files_df: DataFrame, range_bytes: int | None = None) -> DataFrame:
    """Build an index of record locations, with one row per row of :func:`read_warc`.

    Instead of headers and content, each row has ``record_type``, ``url``, ``content_bytes`` and
    the location of the record's first byte: the ``path`` and ``size`` of its file, the
    ``member_offset`` of its gzip member and its offset within that member, ``skip_bytes``.

    Args:
        range_bytes: Index every archive in splits of this size. Does not affect the result. By
            default, only archives large enough to cause straggler tasks are split.
    """
    if range_bytes is None:
        return _build_indexed_format().index(files_df)
    return _build_indexed_format().index_split(files_df, range_bytes)


def read_indexed_warc(
    index_df: DataFrame, range_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Add ``header_lines`` and ``content`` to any subset of a stored :func:`index_warc` index.

    Each ``range_bytes`` split can be read by a separate task. This does not affect the result.
    """
    return _build_indexed_format().read(index_df, range_bytes)


def warc_table(
    spark: SparkSession, folder: str, access_log: str | None = None
) -> DataFrame:
    """Expose all archives under a directory as one table that reads only what a query needs.

    The table has the rows and columns of :func:`read_warc`, plus ``record_type``, ``url`` and
    ``content_bytes``. See :meth:`~newsmill.sources.indexes.IndexedFormat.table`.
    """
    return _build_indexed_format().table(list_files(spark, folder), access_log)


def read_heads(
    stream: GzipStream, record_type: str | None = None
) -> Iterator[tuple | None]:
    """Yield each record's position, ``HEADER_COLUMNS`` and fault, or None if its type differs."""
    while header := _read_record_header(stream):
        read_value(stream, header.content_bytes, "cut_record", keep=False)
        values = [
            _get_header_value(header.lines, name)
            for name in ("WARC-Type", "WARC-Target-URI")
        ]
        fault = None if fits_in_value(header.content_bytes) else OVERSIZE_FAULT
        yield (
            (header.start, (*values, header.content_bytes), fault)
            if header.is_a(record_type)
            else None
        )


class _RecordHeader(NamedTuple):
    start: GzipPosition
    lines: list[str]
    content_bytes: int

    def is_a(self, record_type: str | None) -> bool:
        return (
            record_type is None
            or _get_header_value(self.lines, "WARC-Type") == record_type
        )


def _build_indexed_format(
    record_type: str | None = None, on_read: ReadListener | None = None
) -> IndexedFormat:
    return IndexedFormat(
        position="record_idx",
        head=HEADER_COLUMNS,
        body={name: _RECORD_COLUMNS[name] for name in ("header_lines", "content")},
        read_heads=partial(read_heads, record_type=record_type),
        read_body=partial(_read_body, on_read=on_read),
    )


def _read_body(stream: GzipStream, on_read: ReadListener | None) -> tuple:
    header = _read_record_header(stream)
    content = read_value(stream, header.content_bytes, "cut_record", keep=True)
    _notify_read_listener(content, on_read)
    return header.lines, content


def _notify_read_listener(content: bytes | None, on_read: ReadListener | None) -> None:
    if on_read and content is not None:
        on_read(len(content))


def _read_records(path: str, record_type: str | None = None) -> Iterator[tuple]:
    record_idx = 0
    try:
        with open_gzip(path) as stream:
            while header := _read_record_header(stream):
                matches_type = header.is_a(record_type)
                content = read_value(
                    stream, header.content_bytes, "cut_record", keep=matches_type
                )
                if matches_type:
                    yield record_idx, header.lines, content, (
                        OVERSIZE_FAULT if content is None else None
                    )
                record_idx += 1
    except CorruptFileError as error:
        yield record_idx, None, None, str(error)


def _read_responses(
    path: str, max_pages: int | None, on_read: ReadListener | None = None
) -> Iterator[tuple]:
    page_count = 0
    for record in _read_records(path, "response"):
        _notify_read_listener(record[2], on_read)
        yield record
        page_count += any(
            terminator.encode() in (record[2] or b"")
            for terminator in HEADER_TERMINATORS
        )
        if page_count == max_pages:
            return


def _read_record_header(stream: GzipStream) -> _RecordHeader | None:
    """Read the next record's header, or return None at end of file."""
    start, lines = None, []
    for raw_line in stream:
        if line := raw_line.rstrip(b"\r\n"):
            start = start or stream.bookmark(len(raw_line))
            lines.append(line.decode(errors="replace"))
        elif lines and raw_line.endswith(b"\n"):
            content_length = parse_size(_get_header_value(lines, "Content-Length"))
            if content_length is None:
                raise CorruptFileError("bad_content_length")
            return _RecordHeader(start, lines, content_length)
    if lines:
        raise CorruptFileError("cut_record")
    return None


def _get_header_value(lines: list[str], header_name: str) -> str:
    for line in reversed(lines):
        name, colon, value = line.partition(":")
        if colon and name.strip(WHITE_SPACE) == header_name:
            return value.strip(WHITE_SPACE)
    return ""
