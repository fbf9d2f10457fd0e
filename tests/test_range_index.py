"""Tests that indexing by byte range matches sequential indexing for any range boundaries."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from newsmill.sources import indexes, range_index, warc, wrc
from newsmill.sources.files import list_files
from newsmill.sources.warc import index_warc, read_warc, read_warc_responses
from tests.brute_force import files
from tests.builders import (
    build_archive,
    build_corrupt_variants,
    build_wrc_entry,
    build_http_response,
    record,
)
from tests.comparing import assert_same_rows
from tests.test_indexes import LARGE_PAGES, gzip_with_random_splits, write_input_dir


def build_adversarial_files(parts: list[bytes]) -> dict[str, bytes]:
    """Build gzip files from the parts with mixed compression, random splits and corruption."""
    contents = build_corrupt_variants(*parts[:3])
    for seed in range(25):
        rng = random.Random(seed)
        sampled_parts = rng.choices(parts, k=12)
        members = [gzip.compress(part, rng.choice([0, 0, 9])) for part in sampled_parts]
        contents[f"members{seed}"] = b"".join(members)
        contents[f"spoiled{seed}"] = b"".join(
            [*members[:7], members[7][:-5], *members[8:]]
        )
        contents[f"cut{seed}"] = gzip_with_random_splits(b"".join(sampled_parts), seed)
    return contents


# The last two records embed archives, whose gzip headers show if the outer member is uncompressed.
ARCHIVES = build_adversarial_files(
    [
        record(b"", kind="request"),
        record(build_http_response("é")),
        b"\r\n" + record(build_http_response("after an empty line")),
        record(build_archive("inner", "pages")),
        record(build_archive(*"many inner pages"), kind="resource"),
    ]
)


@pytest.mark.parametrize("range_bytes", [7, 150, 1000])
def test_range_index_matches_sequential_records_and_faults(
    spark, tmp_path, range_bytes
):
    files_df = list_files(spark, write_input_dir(tmp_path, ARCHIVES))
    index_df = index_warc(files_df, range_bytes)
    expected_offsets = [
        (name, record_idx, *offsets)
        for name, data in ARCHIVES.items()
        for record_idx, offsets in enumerate(files.get_warc_record_offsets(data))
    ]
    valid_df = index_df.filter("fault is null").select(
        "file", "record_idx", "member_offset", "skip_bytes"
    )
    assert_same_rows(valid_df, expected_offsets)
    assert_same_rows(index_df, index_warc(files_df).collect())


def test_record_numbering_includes_unindexed_records(spark, tmp_path):
    files_df = list_files(
        spark, write_input_dir(tmp_path, ARCHIVES | {"pageless": build_archive() * 9})
    )
    response_format = warc._build_indexed_format("response")
    expected = response_format.index(files_df, outer=True).collect()
    assert_same_rows(response_format.index_split(files_df, 200, outer=True), expected)


def test_wrc_range_index_matches_sequential_index(spark, tmp_path):
    nested_entry = build_wrc_entry("u", build_wrc_entry("inner", "page").decode())
    parts = [
        build_wrc_entry(" u ", "<p>é\n\n"),
        b"v\nno size\nlost\n\n",
        build_wrc_entry("", "last"),
        nested_entry,
    ]
    files_df = list_files(
        spark, write_input_dir(tmp_path, build_adversarial_files(parts))
    )
    assert_same_rows(
        wrc._format().index_split(files_df, 30), wrc._format().index(files_df).collect()
    )


def test_handles_duplicate_stale_and_empty_listings(frame, tmp_path):
    input_uri = f"file:{write_input_dir(tmp_path, dict.fromkeys('abc', build_archive(*'several pages')))}"
    sizes = [("a", 300), ("a", 300), ("b", 10**6), ("c", None), ("missing", 500)]
    files_df = frame(
        "file string, path string, size long",
        [(name, f"{input_uri}/{name}", size) for name, size in sizes],
    )
    assert_same_rows(index_warc(files_df, 100), index_warc(files_df).collect())
    assert index_warc(files_df.limit(0), 100).isEmpty()
    with pytest.raises(ValueError, match="range_bytes"):
        index_warc(files_df, 0)


def test_large_archive_is_indexed_in_parallel_in_one_pass(spark, tmp_path, monkeypatch):
    files_df = list_files(
        spark, write_input_dir(tmp_path, {"large": build_archive(*LARGE_PAGES)})
    )
    expected = index_warc(files_df).collect()
    monkeypatch.setattr(indexes, "_QUICKLY_INDEXED", 1000)
    monkeypatch.delattr(range_index, "_bridge_gap")
    parallel_index_df = index_warc(files_df)
    assert_same_rows(parallel_index_df, expected)
    assert parallel_index_df.select(F.spark_partition_id()).distinct().count() == 4
    responses_df = read_warc(files_df).filter("record_idx > 0")
    assert_same_rows(read_warc_responses(files_df), responses_df.collect())
    null_size_df = files_df.withColumn("size", F.lit(None))
    assert_same_rows(index_warc(files_df.union(null_size_df)), expected * 2)


def test_broken_run_chain_raises_instead_of_dropping_records():
    with pytest.raises(OSError, match="has changed"):
        list(
            range_index._resolve_run_chain(
                "archive", [{"run": 0, "link": 70, "length": 1}]
            )
        )
