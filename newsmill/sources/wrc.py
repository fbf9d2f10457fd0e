"""Read and format cleaned-page files (WRC), the export format for downstream tools.

An entry consists of a URL line, a line with the HTML size in bytes, the HTML and an empty line.
The labelled variant adds a label line after the URL.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.text import WHITE_SPACE, trim_white_space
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
from newsmill.sources.ledger import exclude_metadata_files
from newsmill.tasks import flat_map_rows

_ENTRY_COLUMNS = {
    "entry_idx": pa.int64(),
    "url": pa.string(),
    "html_bytes": pa.int64(),
    "html": pa.binary(),
    "fault": pa.string(),
}
_SUMMARY_COLUMNS = {
    "entries": pa.int64(),
    "html_bytes": pa.int64(),
    "faults": pa.int64(),
}


def read_wrc(
    files_df: DataFrame,
    *,
    max_entries: int | None = None,
    trim_urls: bool = True,
    outer: bool = False,
    balance: bool = False,
) -> DataFrame:
    """Read the listed gzip files into ``entry_idx, url, html_bytes, html, fault`` rows.

    An entry with an unparseable size yields a row with a ``fault``, and reading resumes after the
    next empty line. Any other corruption yields a ``fault`` row and stops reading that file.

    Args:
        files_df: The file listing.
        max_entries: Close each file after this many valid entries.
        trim_urls: Strip leading and trailing whitespace from URLs.
        outer: See :func:`~newsmill.sources.files.scan_files`.
        balance: Split very large files across tasks. Set this if downstream work is expensive.
    """
    if max_entries is not None and max_entries < 1:
        raise ValueError("The limit per file must be at least 1")
    reader = partial(_read_entries, max_entries=max_entries)
    split_reader = (
        partial(_format().read_split, outer=outer)
        if balance and not max_entries
        else None
    )
    return _decode_entries(
        scan_files(
            files_df, reader, _ENTRY_COLUMNS, outer=outer, read_split=split_reader
        ),
        trim_urls,
    )


def index_wrc(files_df: DataFrame, outer: bool = False) -> DataFrame:
    """Build an index: the rows of :func:`read_wrc` with each entry's location but no ``html``."""
    return _format().index(files_df, outer)


def read_indexed_wrc(
    index_df: DataFrame, range_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Add ``html`` to any subset of a stored :func:`index_wrc` index."""
    return _decode_entries(_format().read(index_df, range_bytes), trim_urls=True)


def wrc_table(
    spark: SparkSession, folder: str, access_log: str | None = None
) -> DataFrame:
    """Expose all WRC files under a directory as one table that reads only what a query needs.

    The table has the rows and columns of :func:`read_wrc`. The directory may be the ingest job's
    ``data_dir``. See :meth:`~newsmill.sources.indexes.IndexedFormat.table`.
    """
    files_df = exclude_metadata_files(list_files(spark, folder))
    return _decode_entries(_format().table(files_df, access_log), trim_urls=True)


def check_wrc(files_df: DataFrame) -> DataFrame:
    """Scan each file in full and count its valid ``entries``, ``html_bytes`` and ``faults``."""
    return scan_files(files_df, _summarize, _SUMMARY_COLUMNS)


def check_wrc_bytes(files_df: DataFrame) -> DataFrame:
    """Like :func:`check_wrc`, but read the file contents from the ``file_bytes`` column."""
    return flat_map_rows(files_df, _summarize, ["file_bytes"], _SUMMARY_COLUMNS)


def format_wrc_entry(labelled: bool = False) -> Column:
    """Serialize ``url``, ``html`` and optionally ``label`` as an entry, or null if unwritable."""
    label_cols = ["label"] if labelled else []
    lines = [
        F.coalesce("url", F.lit("")),
        *label_cols,
        F.octet_length("html").cast("string"),
        "html",
    ]
    entry = F.concat(
        *(part for line in lines for part in (line, F.lit("\n"))), F.lit("\n")
    )
    return F.when(unwritable_reason().isNull(), entry)


def unwritable_reason() -> Column:
    """Return the reason a row's ``url`` and ``html`` cannot be serialized, or null if they can."""
    no_html = F.when(F.isnull("html"), "no_html")
    return no_html.when(F.contains("url", F.lit("\n")), "line_break_in_url")


class _Entry(NamedTuple):
    fault: str | None
    start: GzipPosition | None = None
    url: str | None = None
    html_bytes: int | None = None
    html: bytes | None = None


def _decode_entries(entries_df: DataFrame, trim_urls: bool) -> DataFrame:
    entries_df = entries_df.withColumn(
        "html", F.make_valid_utf8(F.col("html").cast("string"))
    )
    return (
        entries_df.withColumn("url", trim_white_space("url"))
        if trim_urls
        else entries_df
    )


def _format() -> IndexedFormat:
    return IndexedFormat(
        position="entry_idx",
        head={name: _ENTRY_COLUMNS[name] for name in ("url", "html_bytes")},
        body={"html": _ENTRY_COLUMNS["html"]},
        read_heads=_read_headers,
        read_body=lambda stream: (next(_parse_entries(stream, keep=True)).html,),
    )


def _read_headers(stream: GzipStream) -> Iterator[tuple]:
    for entry in _parse_entries(stream, keep=False):
        yield entry.start, (entry.url, entry.html_bytes), entry.fault


def _read_entries(file: str | bytes, max_entries: int | None = None) -> Iterator[tuple]:
    valid_count = 0
    for entry_idx, entry in enumerate(_entries(file)):
        yield entry_idx, entry.url, entry.html_bytes, entry.html, entry.fault
        valid_count += not entry.fault
        if valid_count == max_entries:
            return


def _entries(file: str | bytes) -> Iterator[_Entry]:
    try:
        with open_gzip(file) as stream:
            yield from _parse_entries(stream, keep=True)
    except CorruptFileError as error:
        yield _Entry(str(error))


def _parse_entries(stream: GzipStream, keep: bool) -> Iterator[_Entry]:
    """Yield each entry without reading ahead, including its HTML only if ``keep`` is set."""
    while url_line := stream.readline():
        start = stream.bookmark(len(url_line))
        size = _read_size(stream)
        if size is None:
            yield _Entry("bad_size")
            _skip_past_empty_line(stream)
            continue
        html = read_value(stream, size, "cut_entry", keep)
        url = url_line[:-1].decode(errors="replace")
        if fits_in_value(size):
            yield _Entry(None, start, url, size, html)
        else:
            yield _Entry("oversize_entry", url=url)
        stream.readline()
        stream.readline()


def _read_size(stream: GzipStream) -> int | None:
    size_line = stream.readline()
    if not size_line.endswith(b"\n"):
        raise CorruptFileError("cut_entry")
    return parse_size(_decode_and_strip(size_line))


def _skip_past_empty_line(stream: GzipStream) -> None:
    while _decode_and_strip(stream.readline()):
        pass


def _decode_and_strip(line: bytes) -> str:
    return line.decode(errors="replace").strip(WHITE_SPACE)


def _summarize(file: str | bytes) -> Iterator[tuple]:
    entry_count = html_bytes = fault_count = 0
    for entry in _entries(file):
        if entry.fault:
            fault_count += 1
        else:
            entry_count += 1
            html_bytes += entry.html_bytes
    yield entry_count, html_bytes, fault_count
