"""Tests for the streaming jobs. Each batch of input is followed by a restart from the checkpoint."""

import json
import os
import uuid
from datetime import date

import pytest

from newsmill.rules import NO_RULES
from newsmill.sources.tables import stream_table
from newsmill.streaming import feeds, landing, replies
from tests.builders import (
    build_archive,
    archive_name,
    archive_path,
    document,
    build_warc_headers,
    build_http_response,
    timestamp_at,
    out_name,
    write_file,
    write_parquet_table,
    build_wrc_file,
)
from tests.comparing import rows


class FileStreamSource:
    def __init__(self, spark, folder, table):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), table)

    def deliver(self, *records):
        write_parquet_table(
            self.folder / f"{uuid.uuid4().hex}.parquet", self.table, list(records)
        )


@pytest.fixture
def feed(spark, tmp_path):
    return lambda table: FileStreamSource(spark, tmp_path, table)


def run(job):
    job.catch_up()
    return job.result()


def delete_last_commit(out_dir):
    """Simulate a failure after a micro-batch writes its output but before it commits."""
    last_commit = max((out_dir / "_checkpoint/commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def build_reply_row(batch_id, answers, hours=0):
    return batch_id, 200, json.dumps({"answers": answers}), timestamp_at(hours)


def test_ingests_each_landed_archive_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    job = landing.ingest_landed_archives(
        spark, str(landing_dir), f"{tmp_path}/out", NO_RULES
    )
    assert job.result().kept.count() == 0
    write_file(landing_dir, archive_path(2), build_archive("first"))
    write_file(landing_dir, "misnamed", build_archive("never read"))
    job.catch_up()

    write_file(landing_dir, archive_path(2), build_archive("changed after it was read"))
    backdated_file = write_file(
        landing_dir, archive_path(1), build_archive("late") + b"junk"
    )
    os.utime(backdated_file, (1e9, 1e9))
    write_file(landing_dir, archive_path(3), b"")
    job.catch_up()
    delete_last_commit(tmp_path / "out")
    valid_df, rejected_df = run(job)

    assert rows(valid_df, "file", "html") == [
        (archive_path(1), document("late")),
        (archive_path(2), document("first")),
    ]
    assert rows(rejected_df, "file", "reason") == [
        (archive_path(1), "damaged_gzip"),
        (archive_path(3), "empty_file"),
        ("misnamed", "bad_name"),
    ]


def test_restart_scores_only_new_files(spark, tmp_path, spy):
    job = landing.validate_landed_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", spy)
    write_file(tmp_path, "in/2025/03/a", build_wrc_file("not found", ""))
    job.catch_up()
    write_file(tmp_path, "in/2025/03/b", build_wrc_file("short") + b"junk")
    write_file(tmp_path, "in/2025/03/completed", "a\nb\n")
    query = job.follow("1 second")
    query.processAllAvailable()
    query.stop()

    valid_df, rejected_df = job.result()
    assert rows(valid_df, "html", "label") == [
        ("not found", "error"),
        ("short", "unknown"),
    ]
    assert rows(rejected_df, "file", "reason") == [("2025/03/b", "damaged_gzip")]
    assert spy.seen() == ["not found", "short"]


def test_redelivered_records_do_not_duplicate_pages_or_counts(feed, tmp_path):
    record_source = feed("warc_records")
    clean_job = feeds.clean_record_stream(
        record_source.stream, NO_RULES, f"{tmp_path}/clean"
    )
    progress_job = feeds.track_ingest_progress(
        record_source.stream, f"{tmp_path}/progress"
    )
    page = ("a", 1, build_warc_headers(), build_http_response("x"))
    non_page = ("b", 0, [], b"")
    record_source.deliver(page, page, non_page)
    clean_job.catch_up()
    assert rows(run(progress_job)) == [("a", 1, 1, 0, 0), ("b", 1, 0, 0, 1)]

    delete_last_commit(tmp_path / "clean")
    delete_last_commit(tmp_path / "progress")
    record_source.deliver(
        page,
        ("a", 0, build_warc_headers(), None),
        ("a", 2, build_warc_headers(), build_http_response("y")),
    )
    valid_df, rejected_df = run(clean_job)
    assert rows(valid_df, "record_idx", "html") == [
        (1, document("x")),
        (2, document("y")),
    ]
    assert rows(rejected_df, "record_idx", "reason") == [(0, "no_body")]
    assert rows(run(progress_job)) == [("a", 3, 2, 1, 0), ("b", 1, 0, 0, 1)]


def test_deduplicates_queued_archives_across_directories(feed, frame, tmp_path):
    manifest_source = feed("manifest_lines")
    completed_df = frame("completed_lines", [(out_name(2), 2025, 3)])
    job = feeds.queue_pending_archives(
        manifest_source.stream, completed_df, f"{tmp_path}/out"
    )
    manifest_source.deliver(
        (archive_path(1), 2025, 3), (archive_path(2), 2025, 3), (" ", 2025, 3)
    )
    job.catch_up()
    manifest_source.deliver(
        (f"other/{archive_name(1)}", 2025, 3),
        (archive_path(2), 2025, 1),
        ("x", 2025, 3),
    )
    valid_df, rejected_df = run(job)
    assert rows(valid_df, "crawl_month", "out_name") == [
        (1, out_name(2)),
        (3, out_name(1)),
    ]
    assert rows(rejected_df, "warc_path", "reason") == [("x", "bad_name")]


def test_answer_join_buffers_unmatched_rows_and_retracts_stale_matches(feed, tmp_path):
    item_source = feed("batch_items")
    reply_source = feed("model_replies")
    job = replies.join_answer_streams(
        item_source.stream, reply_source.stream, f"{tmp_path}/out"
    )
    item_source.deliver(
        *((batch_id, 0, batch_id * 10, timestamp_at()) for batch_id in (1, 3, 4)),
        (2, 5, 25, timestamp_at()),
    )
    reply_source.deliver(
        build_reply_row(1, ["error"]),
        build_reply_row(2, ["article", "error"]),
        build_reply_row(3, ["article"]),
    )
    assert rows(run(job), "page_id", "label") == [(10, "error"), (30, "article")]

    item_source.deliver(
        (1, 1, 11, timestamp_at()),
        (2, 1, 21, timestamp_at()),
        (2, 5, 25, timestamp_at()),
    )
    reply_source.deliver(build_reply_row(4, ["?"], hours=900))
    job.catch_up()
    delete_last_commit(tmp_path / "out")
    expected = [(21, "article"), (25, "error"), (30, "article"), (40, "unknown")]
    assert rows(run(job), "page_id", "label") == expected


def test_late_replies_prune_unrelated_inbox_partitions(feed, tmp_path):
    item_source = feed("batch_items")
    reply_source = feed("model_replies")
    job = replies.join_answer_streams(
        item_source.stream, reply_source.stream, f"{tmp_path}/out"
    )
    item_source.deliver(
        *((batch_id, 0, batch_id, timestamp_at()) for batch_id in (1, 100_000, 200_000))
    )
    job.catch_up()
    (middle_bucket_file,) = (tmp_path / "out/inbox/bucket=1").rglob("*.parquet")
    middle_bucket_file.write_text("damage made up for the test")
    reply_source.deliver(
        build_reply_row(1, ["error"]), build_reply_row(200_000, ["article"])
    )
    assert rows(run(job), "page_id", "label") == [(1, "error"), (200_000, "article")]


def test_micro_batch_does_not_walk_landing_directory(spark, tmp_path, monkeypatch):
    write_file(tmp_path / "in", archive_path(1), build_archive("page"))
    monkeypatch.setattr(landing, "walk_files", None)
    job = landing.ingest_landed_archives(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", NO_RULES
    )
    query = job.follow("1 second")
    query.processAllAvailable()
    query.stop()
    assert job.result().kept.count() == 1


def test_late_replies_are_aggregated_by_utc_event_date(feed, frame, tmp_path):
    items_df = frame(
        "batch_items",
        [
            (batch_id, slot, 0, timestamp_at())
            for batch_id in (1, 2, 3)
            for slot in (0, 1)
        ],
    )
    reply_source = feed("model_replies")
    job = replies.track_scoring_health(items_df, reply_source.stream, f"{tmp_path}/out")
    reply_source.deliver(
        build_reply_row(1, ["a", "b"], 0),
        build_reply_row(2, ["a"], 240),
        build_reply_row(9, ["a"], 48),
    )
    job.catch_up()
    reply_source.deliver(
        build_reply_row(1, ["a", "b"], 0), build_reply_row(3, None, 23.9)
    )
    assert rows(run(job)) == [
        (date(2025, 3, 1), 2, 1, 2, 2),
        (date(2025, 3, 11), 1, 1, 0, 2),
    ]
