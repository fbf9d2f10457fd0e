"""Reports on archive contents. Record content is reduced to metrics before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions.messages import (
    body_offset,
    has_body,
    header_value,
    http_head,
    http_status,
    media_type,
)
from newsmill.functions.names import url_host
from newsmill.functions.text import byte_length
from newsmill.operators.records import (
    RECORD_KEY,
    deduplicate_records,
    record_type,
    filter_responses,
    filter_responses_with_body,
)

# 2**15 registers per sketch give a standard error of about 0.6%.
_SKETCH_BITS = 15


def count_records_by_type(records: DataFrame) -> DataFrame:
    """Count records and content bytes per archive and ``warc_type``."""
    sizes = records.select(
        *RECORD_KEY,
        record_type().alias("warc_type"),
        F.isnull("content").alias("is_null"),
        byte_length("content").alias("bytes"),
    )
    return (
        deduplicate_records(sizes)
        .groupBy("archive_name", "warc_type")
        .agg(
            F.count("*").alias("records"),
            F.count_if("is_null").alias("null_contents"),
            F.sum("bytes").alias("content_bytes"),
            F.max("bytes").alias("largest_bytes"),
        )
    )


def summarize_archive_progress(records: DataFrame) -> DataFrame:
    """Count each archive's ``records`` by outcome: ``pages``, ``rejected`` or ``skipped``.

    Supports streaming input.
    """
    outcomes = records.select(
        *RECORD_KEY,
        F.when(record_type() == "response", has_body("content")).alias("is_page"),
    )
    return (
        deduplicate_records(outcomes)
        .groupBy("archive_name")
        .agg(
            F.count("*").alias("records"),
            F.count_if("is_page").alias("pages"),
            F.count_if(~F.col("is_page")).alias("rejected"),
            F.count_if(F.isnull("is_page")).alias("skipped"),
        )
    )


def profile_responses(records: DataFrame) -> DataFrame:
    """Count the responses that become pages, and their body bytes, by status and media type."""
    responses = filter_responses_with_body(records).withColumn(
        "head", http_head("content")
    )
    profiles = responses.select(
        *RECORD_KEY,
        http_status("head").alias("status"),
        media_type("head").alias("media_type"),
        (F.octet_length("content") - body_offset("content")).alias("bytes"),
    )
    return (
        deduplicate_records(profiles)
        .groupBy("status", "media_type")
        .agg(F.count("*").alias("responses"), F.sum("bytes").alias("body_bytes"))
    )


def estimate_crawl_coverage(records: DataFrame) -> DataFrame:
    """Count ``responses`` and estimate distinct ``urls`` and ``hosts`` per month and overall.

    The ``all`` row merges the monthly HyperLogLog sketches, so a URL counts once across months.
    """
    month = F.regexp_substr(
        header_value("header_lines", "WARC-Date"), F.lit(r"\A\d{4}-\d{2}")
    )
    captures = filter_responses(records).select(
        *RECORD_KEY, "url", F.coalesce(month, F.lit("undated")).alias("period")
    )
    monthly = (
        deduplicate_records(captures)
        .filter(F.col("url") != "")
        .groupBy("period")
        .agg(
            F.count("*").alias("responses"),
            F.hll_sketch_agg("url", _SKETCH_BITS).alias("urls"),
            F.hll_sketch_agg(F.nullif(url_host("url"), F.lit("")), _SKETCH_BITS).alias(
                "hosts"
            ),
        )
    )
    overall = monthly.agg(
        F.lit("all").alias("period"),
        F.zeroifnull(F.sum("responses")).alias("responses"),
        F.hll_union_agg("urls").alias("urls"),
        F.hll_union_agg("hosts").alias("hosts"),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in ("urls", "hosts")}
    return monthly.unionByName(overall).withColumns(estimates)
