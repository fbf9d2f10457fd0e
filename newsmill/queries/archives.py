"""Queries on manifests, ledgers and output files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import archives
from newsmill.sources.ledger import parse_output_paths
from newsmill.sources.tables import load_for_parsing, load_table
from newsmill.sources.wrc import check_wrc_bytes


def pending_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the archives that have not been ingested yet."""
    return archives.get_pending_archives(*_load_archives_and_ledger(spark, tables_dir))


def month_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the completed archives and remaining download volume per month."""
    warc_files = load_table(spark, tables_dir, "warc_files")
    return archives.summarize_month_progress(
        *_load_archives_and_ledger(spark, tables_dir), warc_files
    )


def ledger_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile manifests, ledgers and files to find missing, corrupt, unlogged or orphan outputs."""
    files = load_for_parsing(spark, tables_dir, "wrc_files")
    outputs = parse_output_paths(
        files.select(F.col("wrc_path").alias("file"), "file_bytes")
    )
    return archives.audit_ledgers(
        *_load_archives_and_ledger(spark, tables_dir), check_wrc_bytes(outputs)
    )


def _load_archives_and_ledger(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    manifest_archives = archives.list_archives(
        load_table(spark, tables_dir, "manifest_lines")
    )
    return manifest_archives, load_table(spark, tables_dir, "completed_lines")
