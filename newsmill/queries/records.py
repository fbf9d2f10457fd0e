"""Queries on the WARC records table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import crawl_reports, records, redirects
from newsmill.operators.records import RECORD_KEY
from newsmill.plans.exports import export_cleaned_records
from newsmill.sources.tables import load_for_parsing, load_rules, load_table
from newsmill.workspace import new_shared_path


def parse_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per record and header name, with the header's value."""
    deduplicated = records.deduplicate_records(
        _records(spark, tables_dir).drop("content")
    )
    headers = F.explode("headers").alias("header_name", "header_value")
    return records.parse_headers(deduplicated).select(*RECORD_KEY, headers)


def select_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deduplicated HTTP response records with their URLs."""
    responses = records.filter_responses(_records(spark, tables_dir))
    return records.deduplicate_records(responses.select(*RECORD_KEY, "url", "content"))


def http_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the decoded body of every response, flagging responses without one."""
    return records.extract_http_bodies(select_responses(spark, tables_dir))


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every response that has a body, then write and return the table of pages."""
    raw_records = load_for_parsing(spark, tables_dir, "warc_records")
    rules = load_rules(spark, tables_dir)
    return export_cleaned_records(
        raw_records, rules, new_shared_path(spark, "cleaned-records")
    ).kept


def archive_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count records and bytes by archive and record type, showing what ingestion keeps or skips."""
    return crawl_reports.count_records_by_type(_records(spark, tables_dir))


def response_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the HTTP statuses and media types of the responses ingested as pages."""
    return crawl_reports.profile_responses(_records(spark, tables_dir))


def approx_crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs and hosts per crawl month."""
    return crawl_reports.estimate_crawl_coverage(_records(spark, tables_dir))


def resolve_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each redirecting URL to its final destination."""
    return redirects.resolve_redirects(_records(spark, tables_dir))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "warc_records")
