"""Schemas and readers for the crawl's Parquet tables, stored at ``<tables_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from newsmill.partitioning import repartition_if_small
from newsmill.rules import CleanRules
from newsmill.session import get_file_stream_options

SCHEMAS = {
    # Lines of each month's archive manifest and of its ledger of completed outputs.
    "manifest_lines": "warc_path string, crawl_year int, crawl_month int",
    "completed_lines": "out_name string, crawl_year int, crawl_month int",
    # Files served by the mirror, files left in staging by interrupted runs, and ingest outputs.
    "warc_files": (
        "warc_path string, http_status int, content_length string, modified_at timestamp, "
        "file_bytes binary"
    ),
    "cached_files": "archive_name string, file_bytes binary",
    "wrc_files": "wrc_path string, modified_at timestamp, file_bytes binary",
    # Archive records, pages before and after cleaning, and plain-text documents.
    "warc_records": (
        "archive_name string, record_idx bigint, header_lines array<string>, content binary"
    ),
    "pages": "page_id bigint, url string, html string",
    "raw_pages": "page_id bigint, url string, html string",
    "stored_pages": (
        "page_id bigint, archive_name string, record_idx bigint, url string, html string"
    ),
    "documents": "doc_id bigint, text string",
    # Logged model requests, model responses, and human review labels.
    "batch_items": "batch_id bigint, slot int, page_id bigint, sent_at timestamp",
    "model_replies": "batch_id bigint, http_status int, reply_body string, answered_at timestamp",
    "page_labels": "page_id bigint, review_label string, reviewed_at timestamp",
    "clean_rules": "rule_set string, rule_kind string, rule_value string",
}


def load_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def load_for_parsing(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    """Read a table for CPU-bound processing, repartitioning it if needed to use all cores."""
    return repartition_if_small(load_table(spark, tables_dir, table_name))


def load_rules(
    spark: SparkSession, tables_dir: str, rule_set: str = "default"
) -> CleanRules:
    """Load one rule set from the ``clean_rules`` table."""
    return CleanRules.from_table(load_table(spark, tables_dir, "clean_rules"), rule_set)


def stream_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**get_file_stream_options(spark))
        .parquet(input_dir)
    )
