"""Streaming gzip decompression that returns all bytes up to a corruption before raising.

Decompression can only start at a member boundary, so positions use :class:`GzipPosition`.
"""

import io
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from typing import NamedTuple

import pyarrow as pa

from newsmill import storage

_BLOCK_BYTES = 1 << 16
_GZIP_WBITS = zlib.MAX_WBITS | 16
# Matches a member's magic bytes, including a partial match at the end of a block.
_MEMBER_START = re.compile(rb"\x1f(?:\x8b\x08|\x8b?\Z)")
# Arrow and Spark cannot hold a value of 2 GiB or more.
LARGEST_VALUE = 2**31 - 1
# A number with this many digits exceeds any real file size.
_MAX_SIZE_DIGITS = 30


class CorruptFileError(Exception):
    """Raised when a file cannot be read any further. The message is the failure reason."""


class GzipPosition(NamedTuple):
    """The file offset of a gzip member and the number of decompressed bytes to skip from there."""

    member_offset: int
    skip_bytes: int


class GzipStream(io.BufferedReader):
    """Decompressed stream of consecutive members. Corrupt data raises :class:`CorruptFileError`."""

    def bookmark(self, bytes_back: int) -> GzipPosition:
        """Return the position ``bytes_back`` bytes before the current one. Call in file order."""
        return self.raw.bookmark(self.tell() - bytes_back)


class GzipFile:
    """A gzip file, given as a URI or as bytes, that is readable from any :class:`GzipPosition`."""

    def __init__(self, file: str | bytes):
        open_source = (
            pa.BufferReader if isinstance(file, bytes) else storage.open_seekable
        )
        try:
            self._source = open_source(file)
        except FileNotFoundError:
            raise CorruptFileError("missing_file") from None
        self.size = self._source.size()
        self._block, self._block_offset = b"", 0
        self._stream, self._stream_offset = None, None

    def stream_at(self, member_offset: int, skip_bytes: int) -> GzipStream:
        """Return a stream at a position. Forward seeks within a member reuse the open stream."""
        if member_offset != self._stream_offset or skip_bytes < self._stream.tell():
            self._stream = self._content(member_offset, self.size)
            self._stream_offset = member_offset
        read_value(
            self._stream, skip_bytes - self._stream.tell(), "cut_gzip", keep=False
        )
        return self._stream

    def intact_members(self, start: int, stop: int) -> Iterator[tuple[int, GzipStream]]:
        """Yield the end offset and stream of each checksum-valid member starting in a byte range.

        The range may start at any byte. Bytes inside a valid member are not scanned for headers.
        """
        for offset, end in self._intact_spans(start, stop):
            yield end, self._content(offset, end)

    def first_intact_member(self, start: int, stop: int) -> int | None:
        """Return the start offset of the first of :meth:`intact_members`, or None."""
        return next((offset for offset, _ in self._intact_spans(start, stop)), None)

    def close(self) -> None:
        """Close the file and release its buffers."""
        self._source.close()
        self._block, self._stream = b"", None

    def _intact_spans(self, start: int, stop: int) -> Iterator[tuple[int, int]]:
        while start < min(stop, self.size):
            data = self._read_at(start)
            header = _MEMBER_START.search(data)
            if not header or header.start():
                start += header.start() if header else len(data)
            elif end := self._end_of_member(start):
                yield start, end
                start = end
            else:
                start += 1

    def _content(self, start: int, end: int) -> GzipStream:
        chunks = _inflate(lambda offset: self._read_at(offset)[: end - offset], start)
        return GzipStream(_ChunkStream(chunks), _BLOCK_BYTES)

    def _end_of_member(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        with suppress(zlib.error):
            while not decompressor.eof and (data := self._read_at(offset)):
                decompressor.decompress(data)
                offset += len(data) - len(decompressor.unused_data)
        return offset if decompressor.eof else None

    def _read_at(self, offset: int) -> bytes:
        if not 0 <= offset - self._block_offset < len(self._block):
            read_size = min(storage.BLOCK_BYTES, self.size - offset)
            self._block, self._block_offset = (
                self._source.read_at(read_size, offset),
                offset,
            )
        start = offset - self._block_offset
        return self._block[start : start + _BLOCK_BYTES]


@contextmanager
def open_gzip(file: str | bytes) -> Iterator[GzipStream]:
    """Open a gzip file, given as a URI or as bytes, as one decompressed stream of all members."""
    with closing(GzipFile(file)) as gzip_file:
        yield gzip_file.stream_at(0, 0)


def parse_size(digits: str) -> int | None:
    """Parse a string of ASCII digits as an integer. Return None for any other input."""
    if not (digits.isascii() and digits.isdigit()):
        return None
    return int(digits.lstrip("0")[:_MAX_SIZE_DIGITS] or 0)


def fits_in_value(size: int) -> bool:
    """Return whether ``size`` bytes fit in a single column value."""
    return size <= LARGEST_VALUE


def read_value(
    stream: io.BufferedReader, size: int, reason: str, keep: bool
) -> bytes | None:
    """Read the next ``size`` bytes. Memory use grows with the bytes read, not the declared size.

    If ``keep`` is false or the value is too large for a column, skip the bytes and return None.
    """
    blocks, keep = [], keep and fits_in_value(size)
    while size:
        block = stream.read(min(size, storage.BLOCK_BYTES))
        if not block:
            raise CorruptFileError(reason)
        if keep:
            blocks.append(block)
        size -= len(block)
    return b"".join(blocks) if keep else None


def _inflate(
    read_at: Callable[[int], bytes], offset: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(member offset, decompressed chunk)`` pairs, starting at the member at ``offset``."""
    decompressor, data = None, read_at(offset)
    if not (offset or data.startswith(b"\x1f\x8b")):
        raise CorruptFileError("not_gzip" if data else "empty_file")
    while data:
        if decompressor is None:
            decompressor = zlib.decompressobj(_GZIP_WBITS)
            member_offset = offset
        snapshot = decompressor.copy()
        try:
            yield member_offset, decompressor.decompress(data)
        except zlib.error:
            yield member_offset, _decompress_until_error(snapshot, data)
            raise CorruptFileError("damaged_gzip") from None
        offset += len(data) - len(decompressor.unused_data)
        data = decompressor.unused_data or read_at(offset)
        decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise CorruptFileError("cut_gzip")


def _decompress_until_error(decompressor, data: bytes) -> bytes:
    # zlib discards the output of a call that fails, so the block is replayed byte by byte.
    recovered = bytearray()
    with suppress(zlib.error):
        for offset in range(len(data)):
            recovered += decompressor.decompress(data[offset : offset + 1])
    return bytes(recovered)


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[tuple[int, bytes]]):
        self._chunks = chunks
        self._current, self._position = io.BytesIO(), 0
        # (stream position, file offset) of the start of each recently read member.
        self._members = deque()

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer) -> int:
        while not (bytes_read := self._current.readinto(buffer)):
            member_offset, chunk = next(self._chunks, (None, None))
            if chunk is None:
                break
            if not self._members or self._members[-1][1] != member_offset:
                self._members.append((self._position, member_offset))
            self._current = io.BytesIO(chunk)
        self._position += bytes_read
        return bytes_read

    def bookmark(self, position: int) -> GzipPosition:
        while len(self._members) > 1 and self._members[1][0] <= position:
            self._members.popleft()
        start, member_offset = self._members[0]
        return GzipPosition(member_offset, position - start)
