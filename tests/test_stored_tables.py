"""Tests for the page table, the label table and exports."""

import gzip
import itertools

import pytest

from newsmill.plans import exports
from newsmill.sources.label_table import LabelTable
from newsmill.sources.results import write_table
from tests.builders import (
    archive_name,
    document,
    build_wrc_entry,
    timestamp_at,
    out_name,
    write_file,
)
from tests.comparing import rows

ANSWER_SCHEMA = (
    "page_id long, answered_at timestamp, batch_id long, slot int, label string"
)
PAGES = [
    (1, archive_name(1), 0, "u", document("<nav>x</nav>")),
    (2, archive_name(1), 1, None, document("y")),
    (3, archive_name(2), 0, "u\nv", document("z")),
    (4, "undated", 0, "w", None),
]


def snapshot_data_files(directory, partition):
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob(f"{partition}/*.parquet")
    }


def test_null_page_ids_raise_instead_of_being_deduplicated(frame, tmp_path):
    pages_df = frame("stored_pages", [(None, *page[1:]) for page in PAGES])
    with pytest.raises(Exception, match="no page_id"):
        exports.export_wrc(pages_df, str(tmp_path))


def test_label_upserts_are_order_independent(spark, frame, tmp_path):
    large_page_id = 5_000_000
    batches = [
        [
            (1, timestamp_at(0), 9, 0, "error"),
            (large_page_id, timestamp_at(0), 9, 1, "error"),
        ],
        [(1, timestamp_at(1), 3, 0, "unknown"), (2, timestamp_at(1), 3, 1, "error")],
        [(1, timestamp_at(1), 4, 0, "error"), (1, timestamp_at(1), 4, 1, "article")],
    ]
    for index, permutation in enumerate(itertools.permutations(batches)):
        label_table = LabelTable(spark, f"{tmp_path}/{index}")
        for batch in [*permutation, permutation[0]]:
            label_table.upsert(frame(ANSWER_SCHEMA, batch))
        actual = rows(label_table.labels(), "page_id", "label")
        assert actual == [(1, "article"), (2, "error"), (large_page_id, "error")]


def test_small_label_upserts_are_appended_until_compaction(spark, frame, tmp_path):
    page_ids = [bucket * 1_000_000 + n for bucket in range(3) for n in range(50)]
    label_table = LabelTable(spark, f"{tmp_path}/labels", max_appended_loads=2)
    label_table.upsert(
        frame(
            ANSWER_SCHEMA,
            [(page_id, timestamp_at(1), 1, 0, "error") for page_id in page_ids],
        )
    )
    files_before = snapshot_data_files(tmp_path, "bucket=*")

    label_table.upsert(
        frame(
            ANSWER_SCHEMA,
            [(page_id, timestamp_at(2), 2, 0, "article") for page_id in page_ids[::50]],
        )
    )
    label_table.upsert(
        frame(
            ANSWER_SCHEMA,
            [(1, timestamp_at(2), 3, 0, None), (2, timestamp_at(0), 3, 1, "unknown")],
        )
    )
    expected = dict.fromkeys(page_ids, "error") | dict.fromkeys(
        page_ids[::50], "article"
    )
    del expected[1]
    assert files_before < snapshot_data_files(tmp_path, "bucket=*")
    assert rows(label_table.labels(), "page_id", "label") == sorted(expected.items())

    label_table.upsert(frame(ANSWER_SCHEMA, [(1, timestamp_at(0), 4, 0, "unknown")]))
    assert spark.read.parquet(f"{label_table.path}/bucket=0").count() == 50
    assert rows(label_table.labels(), "page_id", "label") == sorted(expected.items())


def test_exports_write_one_file_per_archive_and_report_rejected_rows(frame, tmp_path):
    pages_df = frame("stored_pages", PAGES)
    labels_df = frame("page_id long, label string", [(2, "error"), (3, "article")])
    for _ in range(2):
        wrc_export = exports.export_wrc(pages_df, f"{tmp_path}/wrc")
        labelled_export = exports.export_labelled(
            pages_df, labels_df, f"{tmp_path}/labelled"
        )

    assert {
        p.name: gzip.decompress(p.read_bytes()) for p in tmp_path.glob("wrc/*.gz")
    } == {
        out_name(1): build_wrc_entry("u", PAGES[0][4])
        + build_wrc_entry("", PAGES[1][4]),
        out_name(2): b"",
        "undated~.wrc.gz": b"",
    }
    assert rows(wrc_export.rejected, "page_id", "reason") == [
        (3, "line_break_in_url"),
        (4, "no_html"),
    ]
    labelled_contents = sorted(
        path.read_text() for path in tmp_path.glob("labelled/*.labelled.wrc")
    )
    assert labelled_contents == ["", f"\nerror\n40\n{document('y')}\n\n"]
    assert rows(labelled_export.rejected, "page_id", "reason") == [
        (3, "line_break_in_url")
    ]


def test_write_table_overwrites_only_previous_results(spark, tmp_path):
    write_table(spark.range(5), f"{tmp_path}/table")
    stored_df = write_table(spark.range(2), f"{tmp_path}/table")
    unrelated_file = write_file(tmp_path, "other/notes.txt", "keep me")
    for path in (tmp_path / "table", tmp_path / "other", tmp_path):
        with pytest.raises(FileExistsError):
            write_table(stored_df, str(path))
    assert stored_df.count() == 2 and unrelated_file.exists()
