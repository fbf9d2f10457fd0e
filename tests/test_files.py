"""Tests for listing, reading and writing files. All file corruption is synthetic."""

import gzip
import os
import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

from newsmill import storage
from newsmill.sources import _gunzip, file_sink, warc
from newsmill.sources.file_sink import write_files
from newsmill.sources.files import list_files, scan_files
from newsmill.sources.warc import read_warc, read_warc_responses
from newsmill.sources.wrc import read_wrc, format_wrc_entry
from tests.brute_force import files
from tests.builders import (
    build_archive,
    build_corrupt_variants,
    build_wrc_entry,
    build_http_response,
    write_file,
    record,
    build_wrc_file,
)
from tests.comparing import assert_same_rows, rows


def write_and_list_files(spark, directory, contents):
    for name, data in contents.items():
        write_file(directory, name, data)
    return list_files(spark, str(directory))


def test_list_files_includes_empty_files_and_skips_hidden_files(spark, tmp_path):
    contents = {
        "a/b/c d/1": "x",
        "a/b/e/f/2": "",
        "a/b/3": "yz",
        "a/b/_x/4": "",
        "a/b/e/.5": "",
    }
    actual = rows(write_and_list_files(spark, tmp_path, contents), "file", "size")
    assert actual == [("a/b/3", 2), ("a/b/c d/1", 1), ("a/b/e/f/2", 0)]
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "missing"))


def test_read_warc_keeps_records_before_corruption(spark, tmp_path):
    nested_record = record(build_http_response(record(b"inner")))
    variants = build_corrupt_variants(
        record(b"", kind="warcinfo"), nested_record, b"content-length: 0\n\n"
    )
    expected = []
    for name, data in variants.items():
        records, has_fault = files.warc_records(data)
        file_rows = [(*fields, False) for fields in records] + [
            (None, None, True)
        ] * has_fault
        expected += [(name, index, *row) for index, row in enumerate(file_rows)]
    result_df = read_warc(write_and_list_files(spark, tmp_path, variants))
    assert_same_rows(result_df.withColumn("fault", F.isnotnull("fault")), expected)


def test_read_warc_reports_reason_for_each_fault(spark, tmp_path):
    valid_archive = build_archive("a")
    contents_by_fault = {
        "bad_content_length": gzip.compress(b"Content-Length: x\n\n"),
        "cut_gzip": valid_archive[:-3],
        "cut_record": gzip.compress(b"Content-Length: " + b"9" * 5000 + b"\n\nshort"),
        "damaged_gzip": valid_archive + b"junk",
        "empty_file": b"",
        "missing_file": valid_archive,
        "not_gzip": b"text",
    }
    files_df = write_and_list_files(spark, tmp_path, contents_by_fault)
    (tmp_path / "missing_file").unlink()
    actual = rows(read_warc(files_df).filter("content is null"), "file", "fault")
    assert actual == [(reason, reason) for reason in contents_by_fault]


def test_read_warc_handles_records_larger_than_buffers(spark, tmp_path):
    contents = [random.Random(seed).randbytes(3 << 20) for seed in range(4)]
    compressed = gzip.compress(b"".join(map(record, contents)), 1)
    actual = rows(
        read_warc(write_and_list_files(spark, tmp_path, {"big": compressed})),
        "record_idx",
        "content",
    )
    assert actual == list(enumerate(contents))


def test_reading_continues_after_oversized_record(tmp_path, monkeypatch):
    monkeypatch.setattr(_gunzip, "LARGEST_VALUE", 100)
    records = [record(bytes(101), kind="resource"), record(bytes(101)), record(b"page")]
    path = storage.as_uri(write_file(tmp_path, "f", gzip.compress(b"".join(records))))
    actual = [(index, *rest) for index, _, *rest in warc._read_responses(path, None)]
    assert actual == [(1, None, "oversize_record"), (2, b"page", None)]


def test_only_oversized_archives_are_split_across_partitions(spark, tmp_path):
    contents = {f"small{n}": build_archive("a", "b", "c") for n in range(8)}
    contents["large"] = build_archive(
        *(random.Random(n).randbytes(30_000).hex() for n in range(60))
    )
    records_df = read_warc_responses(write_and_list_files(spark, tmp_path, contents))
    partition_counts_df = (
        records_df.select("file", F.spark_partition_id())
        .distinct()
        .groupBy("file")
        .count()
    )
    assert dict(rows(partition_counts_df)) == {**dict.fromkeys(contents, 1), "large": 4}
    assert records_df.count() == 8 * 3 + 60
    large_df = records_df.filter("file = 'large'").withColumn(
        "task", F.spark_partition_id()
    )
    assert [index for _, index in rows(large_df, "task", "record_idx")] == list(
        range(1, 61)
    )


def test_read_wrc_keeps_valid_entries_of_corrupt_files(spark, tmp_path):
    variants = build_corrupt_variants(
        build_wrc_entry(" u ", "<p>é\n\n"),
        b"v\nabc\nlost\n\n",
        build_wrc_entry("", "last"),
    )
    expected = [
        (name, index, *(entry or (None, None)), entry is None)
        for name, data in variants.items()
        for index, entry in enumerate(files.parse_wrc_entries(data))
    ]
    result_df = read_wrc(write_and_list_files(spark, tmp_path, variants)).drop(
        "html_bytes"
    )
    assert_same_rows(result_df.withColumn("fault", F.isnotnull("fault")), expected)


def test_max_entries_stops_reading_before_later_corruption(spark, tmp_path):
    files_df = write_and_list_files(
        spark, tmp_path, {"f": build_wrc_file("a", "b") + b"junk"}
    )
    assert rows(read_wrc(files_df, max_entries=2), "html", "fault") == [
        ("a", None),
        ("b", None),
    ]


@pytest.mark.parametrize("files_per_deck", [200_000, 150])
def test_scan_files_balances_partitions_by_file_count_and_bytes(
    frame, monkeypatch, files_per_deck
):
    monkeypatch.setattr("newsmill.sources.files._FILES_PER_DECK", files_per_deck)
    sizes = [None, 0, *range(1000, 1358), *[1_000_000] * 40]
    file_rows = [(f"file:/{index}", size, size) for index, size in enumerate(sizes)]
    files_df = frame("path string, size long, bytes long", file_rows)
    scanned_df = scan_files(files_df, lambda path: [(0,)], {"position": pa.int64()})
    partition_stats_df = scanned_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum("bytes")
    )
    _, file_counts, byte_totals = zip(*partition_stats_df.collect())
    num_groups = len(sizes) // files_per_deck + 1
    assert len(file_counts) == 4 and sum(file_counts) == len(sizes)
    assert max(file_counts) - min(file_counts) <= 2 * (num_groups - 1)
    assert max(byte_totals) - min(byte_totals) <= 2000 + 2_000_000 * (num_groups - 1)


def test_pages_round_trip_through_file_written_by_multiple_tasks(frame, tmp_path):
    rng = random.Random(1)
    pages = [
        (
            n,
            "".join(rng.choices(" a\r가", k=n % 4)),
            "".join(rng.choices("\n\r0é📰", k=n % 9)),
        )
        for n in range(500)
    ]
    pages_df = frame(
        "position long, url string, html string", pages
    ).repartitionByRange(5, "position")
    chunks_df = pages_df.select(
        F.lit("a/b.gz").alias("file"), "position", format_wrc_entry().alias("data")
    )
    written_df = write_files(chunks_df, str(tmp_path), compress=True)
    assert rows(written_df, "file", "size") == [
        ("a/b.gz", (tmp_path / "a/b.gz").stat().st_size)
    ]
    assert (
        rows(read_wrc(written_df, trim_urls=False), "entry_idx", "url", "html") == pages
    )


def test_write_files_overwrites_only_target_files(frame, tmp_path):
    write_file(tmp_path, "replaced", "an earlier, longer content")
    write_file(tmp_path, "other", "kept")
    chunks = [("replaced", 2, "b"), ("empty", 0, None), ("replaced", 1, "a")]
    write_files(frame("file string, position int, data string", chunks), str(tmp_path))
    actual = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert actual == {"replaced": "ab", "empty": "", "other": "kept"}


def test_failed_write_keeps_existing_file_and_removes_staging_files(spark, tmp_path):
    write_file(tmp_path, "f", "earlier")
    data = F.when(F.col("position") < 7, "x").otherwise(
        F.raise_error("made-up failure")
    )
    chunks_df = (
        spark.range(8).toDF("position").withColumns({"file": F.lit("f"), "data": data})
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_files(chunks_df.coalesce(1), str(tmp_path))
    assert os.listdir(tmp_path) == ["f"] and (tmp_path / "f").read_text() == "earlier"


@pytest.mark.parametrize("contents", [["ab"], ["a", "b"]])
def test_commit_is_idempotent_on_task_retry(tmp_path, contents):
    parts = [
        storage.as_uri(write_file(tmp_path, f"drafts/{text}", text))
        for text in contents
    ]
    for _ in range(2):
        file_sink._commit_parts(
            parts, f"file:{tmp_path}/drafts", f"file:{tmp_path}/out"
        )
    assert (tmp_path / "out").read_text() == "ab"


def test_commit_falls_back_to_copy_when_rename_fails(tmp_path, monkeypatch):
    mock_fs = Mock(
        wraps=LocalFileSystem(), **{"move.side_effect": OSError("target exists")}
    )
    monkeypatch.setattr(storage, "locate", lambda path: (mock_fs, path))
    staged = write_file(tmp_path, "draft", "new")
    target = write_file(tmp_path, "target", "earlier")
    storage.commit_file(str(staged), str(target))
    assert target.read_text() == "new"
