"""Track which archives are listed, completed and pending."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.functions.messages import parse_content_length
from newsmill.functions.names import (
    is_archive_path,
    extract_archive_month,
    extract_archive_year,
    output_name,
)
from newsmill.functions.text import trim_white_space

MONTH_KEY = ["crawl_year", "crawl_month"]
ARCHIVE_KEY = [*MONTH_KEY, "archive_name"]
OUTPUT_KEY = [*MONTH_KEY, "out_name"]


def parse_archive_paths(manifest_lines: DataFrame) -> DataFrame:
    """Return the trimmed, non-empty manifest lines, each with its ``archive_name``."""
    paths = manifest_lines.select(
        *MONTH_KEY, trim_white_space("warc_path").alias("warc_path")
    )
    archive_name = F.substring_index("warc_path", "/", -1).alias("archive_name")
    return paths.filter(F.col("warc_path") != "").select(
        *MONTH_KEY, archive_name, "warc_path"
    )


def parse_archive_names(paths: DataFrame) -> DataFrame:
    """Derive ``valid_name``, ``name_year``, ``name_month`` and ``out_name`` from each path."""
    return paths.withColumns(
        {
            "valid_name": is_archive_path("warc_path"),
            "name_year": extract_archive_year("warc_path"),
            "name_month": extract_archive_month("warc_path"),
            "out_name": output_name("archive_name"),
        }
    )


def list_archives(manifest_lines: DataFrame) -> DataFrame:
    """Return one row per month and archive name, keeping the lexicographically first path."""
    by_archive = parse_archive_paths(manifest_lines).groupBy(*ARCHIVE_KEY)
    return parse_archive_names(by_archive.agg(F.min("warc_path").alias("warc_path")))


def parse_ledger_entries(ledger_lines: DataFrame) -> DataFrame:
    """Return the distinct, trimmed, non-empty lines of each month's ledger."""
    names = ledger_lines.select(
        *MONTH_KEY, trim_white_space("out_name").alias("out_name")
    )
    return names.filter(F.col("out_name") != "").distinct()


def filter_unlogged(outputs: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Keep rows whose ``out_name`` is not in their month's ledger. ``outputs`` may be streaming."""
    unlogged = outputs.join(parse_ledger_entries(ledger_lines), OUTPUT_KEY, "left_anti")
    return unlogged.select(outputs.columns)


def get_pending_archives(archives: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Return the archives with valid names that are not yet in their month's ledger."""
    valid_archives = archives.filter("valid_name").select(
        *ARCHIVE_KEY, "warc_path", "out_name"
    )
    return filter_unlogged(valid_archives, ledger_lines)


def with_logged_flag(archives: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Add a ``logged`` flag that is true if the row's ``out_name`` is in its month's ledger."""
    entries = parse_ledger_entries(ledger_lines).withColumn("logged", F.lit(True))
    return archives.join(entries, OUTPUT_KEY, "left").fillna({"logged": False})


def is_pending() -> Column:
    """Return whether a row from :func:`with_logged_flag` still needs to be ingested."""
    return F.col("valid_name") & ~F.col("logged")


def summarize_month_progress(
    archives: DataFrame, ledger_lines: DataFrame, replies: DataFrame
) -> DataFrame:
    """Count each month's completed and pending archives, and what is fetchable from the mirror."""
    available_sizes = replies.filter(F.col("http_status") == 200).select(
        "warc_path", parse_content_length("content_length").alias("offered_bytes")
    )
    is_valid = F.col("valid_name")
    is_logged = F.col("logged")
    fetchable_bytes = F.when(is_pending(), F.col("offered_bytes"))
    return (
        with_logged_flag(archives, ledger_lines)
        .join(available_sizes, "warc_path", "left")
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("listed"),
            F.count_if(~is_valid).alias("bad_names"),
            F.count_if(is_valid & is_logged).alias("completed"),
            F.count_if(is_pending()).alias("pending"),
            F.count(fetchable_bytes).alias("fetchable"),
            F.zeroifnull(F.sum(fetchable_bytes)).alias("fetchable_bytes"),
        )
    )


def audit_ledgers(
    archives: DataFrame, ledger_lines: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Reconcile manifests, ledgers and files, returning one row per output found in any of them.

    ``outputs`` holds each file's counts of valid ``entries`` and ``faults``. A logged output that
    is missing or damaged indicates data loss, an intact but unlogged output would be reprocessed
    unnecessarily, and an unlisted output is an orphan.
    """
    sources = [
        archives.filter("valid_name").select(*OUTPUT_KEY, F.lit(True).alias("listed")),
        parse_ledger_entries(ledger_lines).withColumn("logged", F.lit(True)),
        outputs.select(*OUTPUT_KEY, "entries", "faults"),
    ]
    faults = F.max("faults")
    state = (
        F.when(faults.isNull(), "missing")
        .when(faults > 0, "damaged")
        .otherwise("sound")
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            sources,
        )
        .groupBy(*OUTPUT_KEY)
        .agg(
            (F.count("listed") > 0).alias("listed"),
            (F.count("logged") > 0).alias("logged"),
            state.alias("output_state"),
            F.max("entries").alias("entries"),
        )
    )
