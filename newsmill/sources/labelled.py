"""Reader for labelled files, the uncompressed outputs of validation runs.

Each entry consists of a URL line, the model's answer, a line with the HTML size in bytes, the HTML
and an empty line. This library writes one-word answers, but other tools write the full model
response, which spans multiple lines and echoes the prompt. An answer therefore ends only at a line
that contains a number n and is followed by exactly n bytes and an empty line.
"""

import io
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill import storage
from newsmill.functions.prompts import extract_label, continuation
from newsmill.sources._gunzip import fits_in_value, parse_size
from newsmill.sources.files import scan_files

_TEXT_COLUMNS = ("url", "answer", "html")
_ENTRY_COLUMNS = {
    "entry_idx": pa.int64(),
    "offset": pa.int64(),
    **dict.fromkeys(_TEXT_COLUMNS, pa.binary()),
    "rest": pa.binary(),
    "reason": pa.string(),
}
_ENTRY_END = b"\n\n"


def read_labelled(files: DataFrame) -> DataFrame:
    """Parse a file table into ``entry_idx, offset, url, answer, html, rest, reason, label`` rows.

    Values are not trimmed, and invalid UTF-8 is replaced with U+FFFD. ``answer`` excludes any
    echoed prompt, and ``label`` is extracted from ``answer`` only. Unparseable trailing bytes are
    returned in ``rest``, in a final row with the ``reason`` ``no_entry``. The other reasons are
    ``missing_file`` and ``oversize_entry`` (2 GiB or more). Each file is parsed independently.
    """
    entries = scan_files(files, _read_entries, _ENTRY_COLUMNS)
    text_cols = {
        name: F.make_valid_utf8(F.col(name).cast("string")) for name in _TEXT_COLUMNS
    }
    decoded = entries.withColumns(text_cols).withColumn(
        "answer", continuation("answer")
    )
    return decoded.withColumn("label", extract_label("answer"))


def _read_entries(path: str) -> Iterator[tuple]:
    try:
        file = storage.open_seekable(path)
    except FileNotFoundError:
        yield _build_error_row(0, 0, "missing_file")
        return
    with io.BufferedReader(file, storage.BLOCK_BYTES) as stream:
        start, file_size = 0, file.size()
        for entry_idx in count():
            if start == file_size:
                return
            bounds = _find_entry_bounds(stream, start, file_size)
            end = bounds[-1] + len(_ENTRY_END) if bounds else file_size
            stream.seek(start)
            content = stream.read(end - start) if fits_in_value(end - start) else None
            if bounds and content:
                answer_start, size_start, html_start, html_end = (
                    bound - start for bound in bounds
                )
                fields = (
                    content[: answer_start - 1],
                    content[answer_start : size_start - 1],
                    content[html_start:html_end],
                )
                yield entry_idx, start, *fields, None, None
            else:
                yield _build_error_row(
                    entry_idx,
                    start,
                    "oversize_entry" if bounds else "no_entry",
                    content,
                )
            start = end


def _find_entry_bounds(
    stream: io.BufferedReader, start: int, file_size: int
) -> tuple[int, ...] | None:
    """Return the start offsets of an entry's answer, size line and HTML, and the HTML end offset."""
    stream.seek(start)
    answer_start = start + len(stream.readline())
    line_start = answer_start + len(stream.readline())
    while (line := stream.readline()).endswith(b"\n"):
        html_start = line_start + len(line)
        html_size = parse_size(line[:-1].decode("latin-1"))
        if html_size is not None and html_start + html_size < file_size:
            stream.seek(html_start + html_size)
            if stream.read(len(_ENTRY_END)) == _ENTRY_END:
                return answer_start, line_start, html_start, html_start + html_size
            stream.seek(html_start)
        line_start = html_start
    return None


def _build_error_row(
    entry_idx: int, offset: int, reason: str, unparsed: bytes | None = None
) -> tuple:
    return entry_idx, offset, None, None, None, unparsed, reason
