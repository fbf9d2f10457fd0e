"""Incrementally ingest archives as a mirror's manifests grow, without a landing directory.

Archives are processed in chunks of ``archives_per_wave``, each committed as a separate run. The
job writes the following under ``out_dir``::

    pages/run_id=<id>/      the run's cleaned pages, with their path and month
    rejects/run_id=<id>/    invalid names, failed archives and rejected records, with a reason
    outcomes/run_id=<id>/   the outcome for each path
    _runs/<id>              the run's commit marker; readers ignore runs without one
    _ledgers/               a snapshot of the ledgers from when the job first ran

Like the batch job, it logs completed archives in the ledgers of ``data_dir``. Work is keyed by
path, so a name listed under two directories is ingested twice but logged once.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill import storage
from newsmill.operators.archives import (
    ARCHIVE_KEY,
    MONTH_KEY,
    OUTPUT_KEY,
    parse_archive_paths,
    is_pending,
    filter_unlogged,
    parse_archive_names,
    with_logged_flag,
)
from newsmill.operators.progress import ProgressListener, ProgressMeter, log_progress
from newsmill.operators.run_report import run_events, run_rejects, run_report
from newsmill.partitioning import split_into_chunks
from newsmill.plans.ingest import clean_in_loads
from newsmill.plans.maintenance import with_ledger_lines
from newsmill.settings import Settings, SettingsSource
from newsmill.sources.ledger import append_to_ledgers, get_distinct_months, read_ledgers
from newsmill.sources.manifest_stream import stream_manifests
from newsmill.sources.manifests import Month
from newsmill.sources.tables import SCHEMAS
from newsmill.streaming.job import PollingJob
from newsmill.workspace import checkpoint

PATH_KEY = [*ARCHIVE_KEY, "warc_path"]

_KEY_SCHEMA = "crawl_year int, crawl_month int, archive_name string, warc_path string"
_TABLE_SCHEMAS = {
    "pages": f"{_KEY_SCHEMA}, record_idx bigint, url string, html string, kind string, reason string",
    "rejects": f"{_KEY_SCHEMA}, record_idx bigint, url string, reason string, detail string",
    "outcomes": f"{_KEY_SCHEMA}, out_name string, outcome string",
}


def follow_mirror(
    spark: SparkSession,
    settings: SettingsSource,
    months: Iterable[Month],
    out_dir: str,
    *,
    onwards: bool = False,
    on_progress: ProgressListener = log_progress,
) -> PollingJob["FollowedMirror"]:
    """Fetch, clean and log each newly listed archive once, across restarts.

    Archives already in the ledgers when the job first ran are skipped. An archive that cannot be
    fetched stays pending and is retried when its manifest next changes. For a corrupt archive, the
    pages before the fault are kept and the archive stays pending for the batch job.

    Args:
        months: The ``(year, month)`` pairs to follow.
        onwards: Also follow all later months as they become available.
    """
    settings = Settings.load(settings).require("base_url", "data_dir")
    settings = replace(settings, keep_downloads=False)
    mirror = FollowedMirror(spark, storage.qualify_path(spark, out_dir), settings)

    def process_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        replace(mirror, spark=batch_df.sparkSession).ingest(batch_df, on_progress)

    manifest_df = stream_manifests(
        spark, settings.manifest_url or settings.base_url, months, onwards
    )
    return PollingJob(
        spark,
        manifest_df.writeStream.foreachBatch(process_batch),
        out_dir,
        lambda: mirror,
    )


@dataclass(frozen=True)
class FollowedMirror:
    """The output tables that :func:`follow_mirror` maintains under ``root``."""

    spark: SparkSession
    root: str
    settings: Settings

    def pages(self) -> DataFrame:
        """Return the cleaned pages, each with its month, archive, path and record index."""
        return (
            self._read("pages").filter(F.col("kind") == "page").drop("kind", "reason")
        )

    def rejects(self) -> DataFrame:
        """Return all rejects. A path that could not be fetched appears once per attempt."""
        return self._read("rejects")

    def report(self) -> DataFrame:
        """Return the ``outcome`` of each validly named path, with its page and ledger metrics.

        The metrics are its ``pages``, ``rejected`` records and ``html_bytes``, and the
        ``ledger_lines`` that reference its output file.
        """
        outcomes_df = self._read("outcomes").filter(F.col("outcome") != "bad_name")
        final_outcome = F.max_by("outcome", F.col("outcome") != "fetch_failed").alias(
            "outcome"
        )
        latest_df = outcomes_df.groupBy(*PATH_KEY, "out_name").agg(final_outcome)
        metrics = {
            "pages": F.count_if(F.col("kind") == "page"),
            "rejected": F.count_if(F.col("kind") == "rejected"),
            "html_bytes": F.sum(F.octet_length("html")),
        }
        metrics_df = (
            self._read("pages")
            .groupBy(PATH_KEY)
            .agg(*(c.alias(n) for n, c in metrics.items()))
        )
        joined_df = latest_df.join(metrics_df, PATH_KEY, "left").fillna(
            0, list(metrics)
        )
        report_df = with_ledger_lines(
            joined_df, self.settings.data_dir, get_distinct_months(outcomes_df)
        )
        return report_df.select(
            *MONTH_KEY, "warc_path", "outcome", *metrics, "ledger_lines"
        )

    def ingest(
        self, manifest_df: DataFrame, on_progress: ProgressListener = log_progress
    ) -> None:
        """Ingest the manifest's unprocessed archives. Safe to rerun after an interruption."""
        paths_df = parse_archive_names(parse_archive_paths(manifest_df).distinct())
        candidates_df = with_logged_flag(paths_df, self._first_ledgers()).filter(
            "not (valid_name and logged)"
        )
        processed_df = self._read("outcomes").filter(F.col("outcome") != "fetch_failed")
        new_df = candidates_df.join(processed_df, PATH_KEY, "left_anti")
        new_df = checkpoint(new_df.withColumn("logged", F.lit(False)))
        new_count, pending_count = new_df.agg(
            F.count("*"), F.count_if(is_pending())
        ).first()
        meter = ProgressMeter(
            pending_count, on_progress, self.settings.progress_seconds
        )
        for chunk_df in split_into_chunks(
            new_df, self.settings.archives_per_wave, PATH_KEY
        ):
            if new_count:
                self._commit_wave(chunk_df, meter)
            self._log_finished()

    def _commit_wave(self, archives_df: DataFrame, meter: ProgressMeter) -> None:
        run_id = uuid.uuid4().hex

        def append_rows(df: DataFrame, table: str = "pages") -> None:
            df.write.parquet(f"{self.root}/{table}/run_id={run_id}", mode="append")

        pending_df = archives_df.filter(is_pending()).select(PATH_KEY)
        staged_df = clean_in_loads(pending_df, self.settings, meter, append_rows)
        events_df = checkpoint(
            run_events(archives_df, staged_df, self._read("pages", [run_id]), PATH_KEY)
        )
        append_rows(run_rejects(events_df), "rejects")
        append_rows(run_report(events_df, PATH_KEY), "outcomes")
        storage.write_atomic(f"{self.root}/_runs/{run_id}", b"")

    def _log_finished(self) -> None:
        """Append committed but unlogged archives to the ledgers, even from interrupted runs."""
        done_df = (
            self._read("outcomes").filter(F.col("outcome") == "done").select(OUTPUT_KEY)
        )
        ledger_df = read_ledgers(
            self.spark, self.settings.data_dir, get_distinct_months(done_df)
        )
        append_to_ledgers(
            filter_unlogged(done_df.distinct(), ledger_df), self.settings.data_dir
        )

    def _first_ledgers(self) -> DataFrame:
        snapshot_dir = f"{self.root}/_ledgers"
        if not storage.exists(f"{snapshot_dir}/taken"):
            snapshot_path = storage.make_unique_path(snapshot_dir, "lines")
            read_ledgers(self.spark, self.settings.data_dir).write.parquet(
                snapshot_path
            )
            storage.write_atomic(
                f"{snapshot_dir}/taken",
                snapshot_path.removeprefix(snapshot_dir).encode(),
            )
        with storage.open_file(f"{snapshot_dir}/taken") as marker_file:
            snapshot_path = snapshot_dir + marker_file.read().decode()
        return self.spark.read.schema(SCHEMAS["completed_lines"]).parquet(snapshot_path)

    def _read(self, table: str, run_ids: list[str] | None = None) -> DataFrame:
        run_ids = run_ids or [
            name for name, _ in storage.entries(f"{self.root}/_runs") if name.isalnum()
        ]
        partition_paths = [f"{self.root}/{table}/run_id={run_id}" for run_id in run_ids]
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*partition_paths)
