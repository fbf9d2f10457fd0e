"""In-memory reference parsers for the file and message formats."""

import re
import zlib
from contextlib import suppress

from tests.brute_force.markup import UNICODE_WHITESPACE


def gunzip(data):
    """Return the bytes that can be decompressed, and whether the gzip file is valid."""
    output, decompressor = bytearray(), None
    for byte in data:
        decompressor = decompressor or zlib.decompressobj(31)
        try:
            output += decompressor.decompress(bytes([byte]))
        except zlib.error:
            return bytes(output), False
        decompressor = None if decompressor.eof else decompressor
    return bytes(output), bool(data) and decompressor is None


def decode(data):
    return data.decode(errors="replace")


def parse_header_lines(lines):
    pairs = (line.split(":", 1) for line in lines if line and ":" in line)
    return {
        name.strip(UNICODE_WHITESPACE): value.strip(UNICODE_WHITESPACE)
        for name, value in pairs
    }


def split_http_message(content):
    """Split an HTTP message into headers and body, or return None if there is no separator."""
    for separator in (b"\r\n\r\n", b"\n\n"):
        if content and separator in content:
            return content.split(separator, 1)
    return None


def parse_http_fields(content):
    """Return the status code, media type and Location header of an HTTP message."""
    lines = decode(split_http_message(content)[0]).split("\n")
    status_match = re.match("HTTP/[^ ]* ([0-9]{3})", lines[0])

    def get_first_header(prefix):
        return next(
            (line[len(prefix) :] for line in lines if line.lower().startswith(prefix)),
            "",
        )

    media_type = (
        get_first_header("content-type:").split(";")[0].strip("\t\n\v\f\r ").lower()
    )
    return (
        int(status_match[1]) if status_match else 0,
        media_type,
        get_first_header("location:").strip("\t\n\v\f\r "),
    )


def warc_records(data):
    """Return an archive's ``(header lines, content)`` records, and whether it is corrupt."""
    remaining, is_valid = gunzip(data)
    records = []
    while remaining.strip(b"\r\n"):
        header = re.match(rb"(?s)(?:\r*\n)*+(.*?)\n\r*\n", remaining)
        lines = (
            [decode(line.rstrip(b"\r")) for line in header[1].split(b"\n")]
            if header
            else []
        )
        length = parse_header_lines(lines).get("Content-Length", "")
        if not re.fullmatch("[0-9]+", length) or header.end() + int(length) > len(
            remaining
        ):
            return records, True
        records.append((lines, remaining[header.end() : header.end() + int(length)]))
        remaining = remaining[header.end() + int(length) :]
    return records, not is_valid


def get_warc_record_offsets(data):
    """Yield ``(gzip member offset, bytes to skip)`` for the start of each record in an archive."""
    byte_locations, decompressor = [], None
    for offset, byte in enumerate(data):
        if decompressor is None:
            decompressor, member_offset, first_index = (
                zlib.decompressobj(31),
                offset,
                len(byte_locations),
            )
        try:
            decompressed_size = len(decompressor.decompress(bytes([byte])))
        except zlib.error:
            break
        byte_locations += [
            (member_offset, len(byte_locations) - first_index + n)
            for n in range(decompressed_size)
        ]
        decompressor = None if decompressor.eof else decompressor
    decompressed, position = gunzip(data)[0], 0
    for _, content in warc_records(data)[0]:
        header = re.compile(rb"(?s)(?:\r*\n)*+(.*?)\n\r*\n").match(
            decompressed, position
        )
        yield byte_locations[header.start(1)]
        position = header.end() + len(content)


def recover_records_after_corruption(data):
    """Yield ``(position, member offset, header lines, content)`` for intact records after corruption."""
    records, is_corrupt = warc_records(data)
    last_offset = (
        max((start for start, _ in get_warc_record_offsets(data)), default=-1)
        if is_corrupt
        else len(data)
    )
    offset = max(last_offset, 0)
    position = len(records)
    while offset < len(data):
        decompressor = zlib.decompressobj(31)
        with suppress(zlib.error):
            decompressor.decompress(data[offset:])
        end = (
            len(data) - len(decompressor.unused_data)
            if decompressor.eof
            else offset + 1
        )
        for lines, content in (
            warc_records(data[offset:end])[0] if offset > last_offset else ()
        ):
            if parse_header_lines(lines).get("WARC-Type"):
                position += 1
                yield position, offset, lines, content
        offset = end


def parse_labelled_entries(data):
    """Return a labelled file's ``(url, answer, html)`` entries, and any unparsed trailing bytes."""
    entries = []
    while header := re.match(rb"([^\n]*)\n[^\n]*", data):
        for length_match in re.compile(rb"\n(?=([0-9]+)\n)").finditer(
            data, header.end()
        ):
            start = length_match.end(1) + 1
            end = start + int(length_match[1])
            if data[end : end + 2] == b"\n\n":
                fields = (
                    header[1],
                    data[header.end(1) + 1 : length_match.start()],
                    data[start:end],
                )
                entries.append(tuple(map(decode, fields)))
                data = data[end + 2 :]
                break
        else:
            break
    return entries, data


def parse_wrc_entries(data):
    """Return a cleaned-page (WRC) file's ``(url, html)`` entries, with None for each malformed one."""
    remaining, is_valid = gunzip(data)
    entries = []
    while remaining:
        if remaining.count(b"\n") < 2:
            return [*entries, None]
        url, length, remaining = remaining.split(b"\n", 2)
        length = decode(length).strip(UNICODE_WHITESPACE)
        if not re.fullmatch("[0-9]+", length):
            entries.append(None)
            line = b"-"
            while decode(line).strip(UNICODE_WHITESPACE):
                line, _, remaining = remaining.partition(b"\n")
        elif int(length) > len(remaining):
            return [*entries, None]
        else:
            entries.append(
                (
                    decode(url).strip(UNICODE_WHITESPACE),
                    decode(remaining[: int(length)]),
                )
            )
            remaining = b"".join(remaining[int(length) :].split(b"\n", 2)[2:])
    return entries if is_valid else [*entries, None]
