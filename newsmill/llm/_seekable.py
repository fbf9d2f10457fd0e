"""The seekable Zstandard format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read such a file sequentially and will ignore the seek table.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from newsmill.llm._batches import sizes_to_offsets

# Magic numbers of the skippable frame and of the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
# Header: magic, size. Entry: compressed size, uncompressed size. Footer: frame count, flags, magic.
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Buffers records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int):
        self.compressed_bytes = 0
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _FOOTER_MAGIC
        )
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._file.write(compressed)
            self._entries.append(_ENTRY.pack(len(compressed), len(self._frame)))
            self.compressed_bytes += len(compressed)
            self._frame.clear()


class FrameReader:
    """Reads individual frames from a file, using the seek table to locate them."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        table_end = file.size() - _FOOTER.size
        footer = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
            if table_end >= 0
            else ()
        )
        if footer[1:] != (0, _FOOTER_MAGIC):
            raise ValueError("The file does not end with a seek table")
        seek_table = file.read_at(
            footer[0] * _ENTRY.size, table_end - footer[0] * _ENTRY.size
        )
        self.offsets = sizes_to_offsets(np.frombuffer(seek_table, "<u4")[::2])

    def read(self, frame_index: int) -> bytes:
        """Decompress a frame and verify its checksum."""
        start, end = self.offsets[frame_index : frame_index + 2].tolist()
        return zstandard.decompress(self._file.read_at(end - start, start))
