"""Tests for recovering records after a fault. All archives and their corruption are synthetic."""

import gzip
import random

import pytest

from newsmill.plans.imports import index_archives, salvage_archives
from newsmill.sources._gunzip import GzipFile
from newsmill.sources.salvage import index_recoverable_records
from newsmill.sources.warc import read_indexed_warc
from tests.brute_force import files
from tests.builders import (
    build_archive,
    build_corrupt_variants,
    document,
    build_http_response,
    write_file,
    record,
)
from tests.comparing import assert_same_rows, rows

BAD_LENGTH_MEMBER = gzip.compress(
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: x\r\n\r\nlost"
)


def build_gzip_member(body, url="http://a.example/"):
    return gzip.compress(record(build_http_response(body), url))


def write_and_index_archives(spark, tmp_path, contents):
    (tmp_path / "in").mkdir()
    for name, data in contents.items():
        write_file(tmp_path / "in", name, data)
    return index_archives(spark, f"{tmp_path}/in", f"{tmp_path}/index")


def test_recovery_matches_brute_force_for_any_range_size(spark, tmp_path):
    # This record embeds a whole archive verbatim, and small byte ranges start inside it.
    nested_member = gzip.compress(
        record(build_archive("inner", "pages")), compresslevel=0
    )
    record_parts = record(
        build_http_response("in two members", 200, "Content-Length: 2")
    ).split(b"HTTP")
    contents = build_corrupt_variants(
        *(record(build_http_response(body)) for body in "ab")
    )
    contents |= {
        "nested": build_archive("first")
        + BAD_LENGTH_MEMBER
        + nested_member
        + build_gzip_member("last"),
        "nested before": nested_member + BAD_LENGTH_MEMBER + build_gzip_member("last"),
        "junk": b"junk"
        + build_gzip_member("one")
        + b"\x1f\x8b\x08"
        + build_gzip_member("two")
        + b"\x1f",
        "shared": BAD_LENGTH_MEMBER
        + gzip.compress(record(b"x") * 2 + record(b"cut short")[:-9]),
        "split": BAD_LENGTH_MEMBER
        + gzip.compress(record_parts[0])
        + gzip.compress(b"HTTP" + record_parts[1]),
    }
    expected = [
        (name, record_idx, offset, content)
        for name, data in contents.items()
        for record_idx, offset, _, content in files.recover_records_after_corruption(
            data
        )
    ]
    assert [row[1] for row in expected if row[0] == "nested"] == [3, 4]
    index_df = write_and_index_archives(spark, tmp_path, contents)
    for range_bytes in (37, 1 << 20):
        recovered_df = read_indexed_warc(
            index_recoverable_records(index_df, range_bytes)
        )
        assert_same_rows(
            recovered_df.select("file", "record_idx", "member_offset", "content"),
            expected,
        )


def test_finds_gzip_header_spanning_block_boundary():
    for padding_bytes in range((1 << 16) - 3, (1 << 16) + 1):
        data = bytes(padding_bytes) + gzip.compress(b"found")
        members = GzipFile(data).intact_members(0, len(data))
        assert [(end, content.read()) for end, content in members] == [
            (len(data), b"found")
        ]


def test_multi_block_member_is_read_exactly_to_its_end():
    payload = random.Random(0).randbytes(3 << 20)
    first_member = gzip.compress(payload)
    members = GzipFile(first_member + build_gzip_member("next")).intact_members(0, 1)
    assert [(end, content.read()) for end, content in members] == [
        (len(first_member), payload)
    ]


def test_empty_index_returns_no_rows(spark, tmp_path):
    index_df = write_and_index_archives(spark, tmp_path, {})
    recoverable_df = index_recoverable_records(index_df)
    assert recoverable_df.dtypes == index_df.dtypes and recoverable_df.isEmpty()
