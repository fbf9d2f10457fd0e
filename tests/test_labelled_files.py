"""Tests for reading labelled files with arbitrary answer text. All answers are synthetic."""

import random

from newsmill.plans.exports import export_labelled
from newsmill.plans.imports import import_labelled
from tests.brute_force import files
from tests.brute_force.crawl import QUESTION, parse_answer
from tests.builders import write_file
from tests.comparing import assert_same_rows, rows


def test_parses_multiline_answers_containing_numbers(spark, tmp_path):
    echoed_answer = f"[text]\nerror\n404\n12{QUESTION}\n Article.".encode()
    entries = [
        b" u \n" + echoed_answer + b"\n003\n\n\xc3\xa9\n\n",
        b"\n\n0\n\n\n",
        b"v\nerror\n9\ncut",
    ]
    write_file(tmp_path, "in/f", b"".join(entries))
    valid_df, rejected_df = import_labelled(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert rows(valid_df, "entry_idx", "url", "answer", "label", "html") == [
        (0, " u ", "\n Article.", "article", "\né"),
        (1, "", "", "unknown", ""),
    ]
    assert rows(rejected_df) == [
        ("f", len(echoed_answer) + 20, b"v\nerror\n9\ncut", "no_entry")
    ]


def test_parsing_random_files_matches_brute_force(spark, tmp_path):
    rng = random.Random(3)
    fragments = [b"\n", b"\n", b"\n\n", b"0", b"1\n", b"2\n", b"\r", b"\xff"]
    contents = {f"f{n}": b"".join(rng.choices(fragments, k=n % 60)) for n in range(300)}
    expected_entries, expected_remainders = [], []
    for name, data in contents.items():
        write_file(tmp_path / "in", name, data)
        entries, remainder = files.parse_labelled_entries(data)
        expected_entries += [
            (name, n, url, parse_answer(answer)[0], html)
            for n, (url, answer, html) in enumerate(entries)
        ]
        expected_remainders += [(name, remainder)] if remainder else []
    valid_df, rejected_df = import_labelled(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert len(expected_entries) > 100
    assert_same_rows(
        valid_df.select("file", "entry_idx", "url", "answer", "html"), expected_entries
    )
    assert_same_rows(rejected_df.select("file", "rest"), expected_remainders)


def test_export_import_round_trip(spark, frame, tmp_path):
    pages = [(1, "a", 0, "u", "1\n\n\n2"), (2, "a", 1, "", ""), (3, "b", 0, "v", None)]
    labels_df = frame(
        "page_id long, label string", [(1, "error"), (2, "article"), (3, "error")]
    )
    export_labelled(frame("stored_pages", pages), labels_df, f"{tmp_path}/files")
    valid_df, rejected_df = import_labelled(
        spark, f"{tmp_path}/files", f"{tmp_path}/out"
    )
    assert rows(valid_df, "url", "label", "html") == [
        ("", "article", ""),
        ("u", "error", "1\n\n\n2"),
    ]
    assert rejected_df.isEmpty()
