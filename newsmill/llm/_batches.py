"""Helpers for converting between Arrow and NumPy arrays and for chunking data by byte size."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK_BYTES = 1 << 20
_WORD_END = re.compile(rb"\s|\Z")
_LINE_END = re.compile(rb"[\r\n]|\Z")


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary column and each value's start offset.

    Offsets start at 0 and end with the total length. Nulls have zero length.
    """
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose n-th value holds ``values[offsets[n] : offsets[n + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column whose n-th value is ``values[offsets[n] : offsets[n + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_values_and_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column without nulls into values and offsets, inverting :func:`list_array`."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's 0-based position."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - sizes_to_offsets(counts)[indices]


def slice_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``, or one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in ``column``, or a single row."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(
                to_bytes_and_offsets(batch[column])[1], max_bytes
            )
        )


def group_by_size[Part: (pa.Array, pa.RecordBatch)](
    parts: Iterator[Part], max_bytes: int
) -> Iterator[list[Part]]:
    """Group consecutive arrays or batches up to ``max_bytes``; a larger one gets its own group."""
    group, group_bytes = [], 0
    for part in parts:
        if group and group_bytes + part.nbytes > max_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(part)
        group_bytes += part.nbytes
    if group:
        yield group


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text in a column as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_word_blocks(text: bytes) -> Iterator[bytes]:
    """Split text at whitespace into blocks of about 1 MiB."""
    return _blocks(text, _WORD_END)


def iter_line_blocks(text: bytes) -> Iterator[bytes]:
    """Split text at line boundaries into blocks of about 1 MiB, or more for very long lines."""
    return _blocks(text, _LINE_END)


def _blocks(text: bytes, boundary: re.Pattern) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = boundary.search(text, start + _BLOCK_BYTES).end()
        yield text[start:end]
        start = end
