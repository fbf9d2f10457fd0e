"""Streaming jobs over feeds of manifest lines and archive records.

A feed may redeliver a row after any delay. Each job takes a streaming DataFrame, from
:func:`newsmill.sources.tables.stream_table` or any other source, and keeps only row keys in state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.operators.archives import (
    ARCHIVE_KEY,
    parse_archive_paths,
    parse_archive_names,
    with_logged_flag,
)
from newsmill.operators.crawl_reports import summarize_archive_progress
from newsmill.operators.records import clean_records, deduplicate_records
from newsmill.partitioning import deduplicate_by_key
from newsmill.rules import CleanRules
from newsmill.sources.results import Result
from newsmill.streaming.job import (
    StreamJob,
    create_append_job,
    read_epochs,
    create_output_folder,
    write_epoch,
)


def queue_pending_archives(
    manifest_df: DataFrame, ledger_df: DataFrame, out_dir: str
) -> StreamJob[Result]:
    """Append each newly listed, pending archive to ``<out_dir>/queue`` exactly once.

    Lines with an invalid name are stored as rejects. The ledger is a static DataFrame.
    """
    parsed_df = parse_archive_names(parse_archive_paths(manifest_df))
    deduplicated_df = deduplicate_by_key(parsed_df, [*ARCHIVE_KEY, "valid_name"])
    unprocessed_df = with_logged_flag(deduplicated_df, ledger_df).filter(
        "not (valid_name and logged)"
    )
    reason = F.when(~F.col("valid_name"), "bad_name").alias("reason")
    queue_df = unprocessed_df.select(*ARCHIVE_KEY, "out_name", "warc_path", reason)
    return create_append_job(queue_df, out_dir, "queue")


def clean_record_stream(
    records_df: DataFrame, rules: CleanRules, out_dir: str
) -> StreamJob[Result]:
    """Append the cleaned page of each response to ``<out_dir>/pages`` exactly once.

    Responses without a body are stored as rejects.
    """
    return create_append_job(
        deduplicate_records(clean_records(records_df, rules)), out_dir, "pages"
    )


def track_ingest_progress(records_df: DataFrame, out_dir: str) -> StreamJob[DataFrame]:
    """Maintain running record counts per archive in ``<out_dir>/progress``.

    Each micro-batch writes only the archives it updated. Reads return the latest row per archive.
    """
    spark = records_df.sparkSession
    counts_df = summarize_archive_progress(records_df)
    table_path = create_output_folder(spark, out_dir, "progress")

    def read_latest_counts() -> DataFrame:
        latest_row = F.max_by(F.struct(*counts_df.columns), "epoch").alias("newest")
        versions_df = read_epochs(spark, table_path, counts_df)
        return versions_df.groupBy("archive_name").agg(latest_row).select("newest.*")

    writer = counts_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, epoch_id: write_epoch(batch_df, table_path, epoch_id)
    )
    return StreamJob(spark, writer, out_dir, read_latest_counts)
