"""Tests for reading WARC and WRC files by offset, and as tables with predicate pushdown."""

import gzip
import random
import re
from functools import reduce
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.plans.imports import index_archives
from newsmill.sources.files import list_files
from newsmill.sources.indexes import count_file_opens
from newsmill.sources.warc import (
    read_indexed_warc,
    read_warc,
    read_warc_responses,
    warc_table,
)
from newsmill.sources.wrc import read_wrc, wrc_table
from tests.brute_force import files
from tests.builders import (
    build_archive,
    build_corrupt_variants,
    document,
    build_wrc_entry,
    build_http_response,
    write_file,
    record,
    build_wrc_file,
)
from tests.comparing import assert_same_rows, rows

# Random pages compress poorly, so a few of them are enough to produce a large file.
LARGE_PAGES = [random.Random(n).randbytes(30_000).hex() for n in range(50)]


def gzip_with_random_splits(data: bytes, seed: int) -> bytes:
    """Split the data into gzip members at random offsets, some empty and some uncompressed."""
    rng = random.Random(seed)
    boundaries = sorted([0, 0, len(data), *rng.choices(range(len(data)), k=seed) * 2])
    members = (data[start:end] for start, end in pairwise(boundaries))
    return b"".join(gzip.compress(member, rng.choice([0, 9])) for member in members)


def write_input_dir(tmp_path, contents):
    for name, data in contents.items():
        write_file(tmp_path / "in", name, data)
    return f"{tmp_path}/in"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_indexed_read_matches_sequential_read(spark, tmp_path):
    # The second record embeds a whole archive, which must not be mistaken for a gzip member.
    parts = [
        record(b"", kind="warcinfo"),
        b"\n\r\n",
        record(build_archive("inner")),
        record(build_http_response("é")),
    ]
    contents = build_corrupt_variants(parts[0], parts[3], b"Content-Length: x\n\n")
    contents |= {
        f"cut{seed}": gzip_with_random_splits(b"".join(parts * 3), seed)
        for seed in range(12)
    }
    input_dir = write_input_dir(tmp_path, contents)
    index_df = index_archives(spark, input_dir, f"{tmp_path}/index")

    expected_offsets = [
        (name, *offsets)
        for name, data in contents.items()
        for offsets in files.get_warc_record_offsets(data)
    ]
    valid_df = index_df.filter("fault is null").select(
        "file", "member_offset", "skip_bytes"
    )
    assert_same_rows(valid_df, expected_offsets)
    sequential_df = read_warc(list_files(spark, input_dir))
    expected = sequential_df.collect()
    assert_same_rows(
        read_indexed_warc(index_df).select(sequential_df.columns), expected
    )
    subset_df = read_indexed_warc(
        index_df.filter("file = 'cut5' and record_idx % 4 != 1"), range_bytes=40
    )
    expected_subset = [
        row for row in expected if row.file == "cut5" and row.record_idx % 4 != 1
    ]
    assert_same_rows(subset_df.select(sequential_df.columns), expected_subset)
    assert subset_df.select(F.spark_partition_id()).distinct().count() > 4

    write_file(tmp_path / "in", "cut5", build_archive("replaced"))
    with pytest.raises(Exception, match="has changed since it was indexed"):
        subset_df.collect()


def test_large_single_member_file_is_split_without_shuffling_content(
    spark, tmp_path, capsys
):
    compressed = gzip.compress(
        b"".join(record(build_http_response(page)) for page in LARGE_PAGES), 1
    )[:-20_000]
    files_df = list_files(
        spark,
        write_input_dir(tmp_path, {"large": compressed, "pageless": build_archive()}),
    )
    responses_df = read_warc_responses(files_df)
    expected = [
        *read_warc(files_df).filter("file = 'large'").collect(),
        ("pageless", *[None] * 4),
    ]
    assert_same_rows(responses_df, expected)
    assert (
        responses_df.filter("file = 'large'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    responses_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "content#" in columns for columns in shuffle_inputs
    )


def test_large_wrc_file_is_split_across_partitions(spark, tmp_path):
    compressed = (
        build_wrc_file(*LARGE_PAGES[:25])
        + gzip.compress(b"u\nno size\n\n")
        + build_wrc_file(*LARGE_PAGES[25:])
    )
    files_df = list_files(
        spark, write_input_dir(tmp_path, {"large": compressed[:-100]})
    )
    balanced_df = read_wrc(files_df, balance=True)
    assert_same_rows(balanced_df, read_wrc(files_df).collect())
    assert balanced_df.select(F.spark_partition_id()).distinct().count() > 1


def test_predicate_pushdown_matches_filtering_full_scan(spark, tmp_path):
    contents = {
        "03/a": build_archive("x", "yy"),
        "03/b": build_archive("z")[:-9],
        "03/c": b"",
    }
    input_dir = write_input_dir(tmp_path, contents | {"04/d": build_archive()})
    table_df = warc_table(spark, input_dir)
    sequential_df = read_warc(list_files(spark, input_dir))
    materialized_df = spark.createDataFrame(table_df.toArrow())
    assert_same_rows(
        materialized_df.select(sequential_df.columns), sequential_df.collect()
    )
    predicates = [
        "file like '03/%' and record_type = 'response'",
        "file = '04/d' or record_type != 'warcinfo'",
        "not record_type <=> 'response'",
        "record_type = 'response' and string(content) like '%yy'",
        "size(header_lines) is null",
        "true",
    ]
    # The same DataFrame can be reused with every predicate, even within a single query.
    actual_df, expected_df = (
        reduce(DataFrame.union, map(df.where, predicates))
        for df in (table_df, materialized_df)
    )
    assert_same_rows(actual_df, expected_df.collect())


def test_pushdown_prunes_files_and_skips_payloads(spark, tmp_path):
    input_dir = write_input_dir(
        tmp_path, {f"{month}/{n}": build_archive("x") for month in "123" for n in "ab"}
    )
    table_df = warc_table(spark, input_dir, access_log=f"{tmp_path}/log")
    filtered_df = table_df.filter(
        "record_type = 'response' and (file rlike '^1/' or file = '3/b')"
    )
    assert len(filtered_df.collect()) == 3
    open_counts = rows(count_file_opens(spark, f"{tmp_path}/log"))
    assert open_counts == [
        (f"file:{input_dir}/{name}", 1) for name in ("1/a", "1/b", "3/b")
    ]
    plan_pattern = r"(?s)fetch_bodies.*Filter [^\n]*record_type.*index_files.*Filter [^\n]*RLIKE\(file"
    assert (
        re.search(plan_pattern, get_executed_plan(filtered_df))
        and get_executed_plan(filtered_df).count("fetch_bodies") == 1
    )
    assert "fetch_bodies" not in get_executed_plan(
        filtered_df.groupBy("url").sum("content_bytes")
    )


def test_wrc_table_matches_sequential_read(spark, tmp_path):
    contents = build_corrupt_variants(
        build_wrc_entry(" u ", "<p>é\n\n"),
        b"v\nabc\nlost\n\n",
        build_wrc_entry("", "last"),
    )
    input_dir = write_input_dir(tmp_path, contents)
    sequential_df = read_wrc(list_files(spark, input_dir))
    assert_same_rows(
        wrc_table(spark, input_dir).select(sequential_df.columns),
        sequential_df.collect(),
    )
