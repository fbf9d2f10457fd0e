"""Convert archive records to pages: parse headers, filter responses, extract and clean bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.functions.markup import clean_markup
from newsmill.functions.messages import has_body, header_map, header_value, http_body
from newsmill.partitioning import deduplicate_by_key
from newsmill.rules import CleanRules

RECORD_KEY = ["archive_name", "record_idx"]


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate by record key. This shuffles, so drop large columns first."""
    # Archive names share a long prefix, so sorting by record index first is much faster.
    return deduplicate_by_key(df, ["record_idx", "archive_name"])


def parse_headers(records: DataFrame) -> DataFrame:
    """Replace ``header_lines`` with a ``headers`` map column."""
    return records.withColumn("headers", header_map("header_lines")).drop(
        "header_lines"
    )


def record_type() -> Column:
    """Return a record's ``WARC-Type``, or ``''`` if missing."""
    return header_value("header_lines", "WARC-Type")


def record_url() -> Column:
    """Return the URL a record was captured from, or ``''`` if missing."""
    return header_value("header_lines", "WARC-Target-URI")


def filter_responses(records: DataFrame) -> DataFrame:
    """Keep records whose type is exactly ``response`` and add their ``url``."""
    return records.filter(record_type() == "response").withColumn("url", record_url())


def filter_responses_with_body(records: DataFrame) -> DataFrame:
    """Keep responses with a body, which are ingested as pages regardless of status or media type."""
    return filter_responses(records).filter(has_body("content"))


def extract_http_bodies(messages: DataFrame) -> DataFrame:
    """Replace ``content`` with its decoded ``body``, flagging messages without one as ``rejected``."""
    bodies = messages.withColumn("body", http_body("content")).drop("content")
    return bodies.withColumn("rejected", F.isnull("body"))


def clean_messages(messages: DataFrame, rules: CleanRules) -> DataFrame:
    """Replace ``content`` with cleaned ``html``, setting ``reason`` if the message has no body."""
    pages = messages.withColumn("html", clean_markup(http_body("content"), rules))
    return pages.drop("content").withColumn(
        "reason", F.when(F.isnull("html"), "no_body")
    )


def clean_records(records: DataFrame, rules: CleanRules) -> DataFrame:
    """Return ``archive_name, record_idx, url, html, reason`` per response, including duplicates."""
    return clean_messages(
        filter_responses(records).select(*RECORD_KEY, "url", "content"), rules
    )
