"""Streaming jobs that watch a landing directory and process each new file once.

Files are tracked by path, so a file that is later overwritten is not reprocessed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsmill.functions.names import is_archive_path, decode_file_name
from newsmill.plans.ingest import clean_archives
from newsmill.plans.validate import score_entries
from newsmill.rules import CleanRules
from newsmill.scorers import DEFAULT_BATCH_SIZE, Scorer
from newsmill.session import get_core_count
from newsmill.sources.files import stream_files, walk_files
from newsmill.sources.ledger import exclude_metadata_files
from newsmill.sources.results import Result, read_result, write_result
from newsmill.streaming.job import StreamJob, create_output_folder

_PAGE_SCHEMA = "file string, record_idx bigint, url string, html string, reason string"
_LABELLED_PAGE_SCHEMA = (
    "file string, entry_idx bigint, url string, label string, answer string, html string, "
    "reason string, detail string"
)


def ingest_landed_archives(
    spark: SparkSession, landing_dir: str, out_dir: str, rules: CleanRules
) -> StreamJob[Result]:
    """Clean each new archive and write its pages to the table ``<out_dir>/pages``.

    Files with invalid names, read faults and records without a body are stored as rejects.
    """

    def clean_files(files_df: DataFrame) -> DataFrame:
        has_valid_name = is_archive_path(decode_file_name("file"))
        cleaned_df = clean_archives(files_df.filter(has_valid_name), rules).filter(
            F.col("kind") != "empty"
        )
        invalid_df = files_df.filter(~has_valid_name).select(
            "file", F.lit("bad_name").alias("reason")
        )
        return cleaned_df.unionByName(invalid_df, allowMissingColumns=True)

    return _create_file_stream_job(
        spark, landing_dir, out_dir, clean_files, _PAGE_SCHEMA
    )


def validate_landed_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    scorer: Scorer,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> StreamJob[Result]:
    """Label the pages of each new WRC file and write them to the table ``<out_dir>/pages``.

    The landing directory may be the ingest job's ``data_dir``. Invalid entries and pages whose
    scoring call failed are stored as rejects.
    """

    def label_files(files_df: DataFrame) -> DataFrame:
        scored_df = score_entries(exclude_metadata_files(files_df), scorer, batch_size)
        return scored_df.filter(F.isnotnull("label") | F.isnotnull("reason"))

    return _create_file_stream_job(
        spark, landing_dir, out_dir, label_files, _LABELLED_PAGE_SCHEMA
    )


def _create_file_stream_job(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    process: Callable[[DataFrame], DataFrame],
    columns: str,
) -> StreamJob[Result]:
    table_path = create_output_folder(spark, out_dir, "pages")
    schema = StructType.fromDDL(columns)

    def process_batch(files_df: DataFrame, epoch_id: int) -> None:
        files_df = files_df.coalesce(get_core_count(spark)).persist()
        try:
            write_result(process(files_df).to(schema), f"{table_path}/epoch={epoch_id}")
        finally:
            files_df.unpersist()

    def reject_empty_files() -> None:
        # Spark's file stream source emits no row for an empty file.
        empty_files_df = exclude_metadata_files(walk_files(spark, landing_dir)).filter(
            F.col("size") == 0
        )
        rejects_df = empty_files_df.withColumn("reason", F.lit("empty_file"))
        write_result(rejects_df.to(schema), f"{table_path}/epoch=-1")

    writer = stream_files(spark, landing_dir).writeStream.foreachBatch(process_batch)
    read_output = partial(read_result, spark, table_path, schema)
    return StreamJob(spark, writer, out_dir, read_output, reject_empty_files)
