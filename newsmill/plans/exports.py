"""Jobs that export pages for manual review and downstream tools."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.names import encode_file_name, replace_suffix
from newsmill.operators.records import clean_records, deduplicate_records
from newsmill.operators.texts import (
    deduplicate_in_file_order,
    deduplicate_pages,
    drop_empty_text,
    extract_full_texts,
)
from newsmill.partitioning import cluster_by_archive, deduplicate_hot_keys
from newsmill.plans.ingest import clean_archives
from newsmill.rules import CleanRules
from newsmill.sources.file_sink import write_files, write_files_with_metadata
from newsmill.sources.files import list_files
from newsmill.sources.results import Result, write_result, write_table
from newsmill.sources.wrc import unwritable_reason, format_wrc_entry
from newsmill.workspace import checkpoint

PREVIEW_PAGES = 10


class ExportResult(NamedTuple):
    """The output of an export job.

    Attributes:
        files: The file table, with each file's ``archive_name``.
        rejected: The pages that the format cannot represent, each with a ``reason``.
        pages: The pages that were written, or ``None`` if they were not requested.
    """

    files: DataFrame
    rejected: DataFrame
    pages: DataFrame | None


def export_wrc(pages: DataFrame, out_dir: str) -> ExportResult:
    """Write stored pages as one gzip ``<name>.wrc.gz`` per archive. A rerun overwrites the files.

    Pages that the format cannot represent are written to ``rejects/`` with a reason.
    """
    return _export(
        deduplicate_in_file_order(pages), out_dir, labelled=False, with_pages=False
    )


def export_labelled(
    pages: DataFrame, labels: DataFrame, out_dir: str, with_pages: bool = False
) -> ExportResult:
    """Export labelled pages like :func:`export_wrc`, as uncompressed ``<name>.labelled.wrc``."""
    key_cols = ["archive_name", "record_idx", "page_id"]
    # Key labels by file position so that the HTML is shuffled only once, when range-partitioning.
    keyed_labels = deduplicate_pages(pages.select(key_cols)).join(
        labels.select("page_id", "label"), "page_id"
    )
    page_html = deduplicate_hot_keys(pages.select(*key_cols, "url", "html"), key_cols)
    combined = page_html.unionByName(keyed_labels, allowMissingColumns=True)
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name) for name in ("url", "html", "label")
    ]
    merged = cluster_by_archive(combined).groupBy(key_cols).agg(*agg_exprs)
    return _export(merged.filter(F.isnotnull("label")), out_dir, True, with_pages)


def with_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate pages and inner-join their ``label`` on ``page_id``."""
    return deduplicate_pages(pages).join(labels.select("page_id", "label"), "page_id")


def export_articles(pages: DataFrame, labels: DataFrame, out_table: str) -> DataFrame:
    """Write the pages labelled as articles, with their full text, and return the table."""
    articles = with_labels(pages, labels.filter(F.col("label") == "article"))
    texts = drop_empty_text(extract_full_texts(articles))
    return write_table(
        texts.select("page_id", "archive_name", "url", "text"), out_table
    )


def export_cleaned_records(
    records: DataFrame, rules: CleanRules, out_table: str
) -> Result:
    """Clean, deduplicate and write responses, storing those without a body as rejects."""
    return write_result(deduplicate_records(clean_records(records, rules)), out_table)


def preview_archives(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    rules: CleanRules,
    max_pages: int = PREVIEW_PAGES,
) -> DataFrame:
    """Write the first ``max_pages`` cleaned pages of each archive under a folder for review.

    Each archive produces an uncompressed ``<name>.wrc`` in file order and is read only as far as
    needed. Returns the pages as ``file, record_idx, url, html``.
    """
    cleaned = checkpoint(clean_archives(list_files(spark, folder), rules, max_pages))
    entries = cleaned.select(
        replace_suffix("file", ".warc.gz", ".wrc").alias("file"),
        F.col("record_idx").alias("position"),
        format_wrc_entry().alias("data"),
    )
    write_files(entries, out_dir, in_order=True)
    return cleaned.filter(F.col("kind") == "page").select(
        "file", "record_idx", "url", "html"
    )


def _export(
    pages: DataFrame, out_dir: str, labelled: bool, with_pages: bool
) -> ExportResult:
    """Write pages that are already deduplicated and range-partitioned by file order."""
    suffix = ".labelled.wrc" if labelled else ".wrc.gz"
    pages = pages.withColumn("reason", unwritable_reason())
    entries = pages.sortWithinPartitions(
        "archive_name", "record_idx", "page_id"
    ).select(
        replace_suffix(encode_file_name("archive_name"), ".warc.gz", suffix).alias(
            "file"
        ),
        "archive_name",
        F.col("record_idx").alias("position"),
        format_wrc_entry(labelled).alias("data"),
        F.when(
            F.isnotnull("reason") | F.lit(with_pages), F.struct(pages.columns)
        ).alias("note"),
    )
    files, metadata = write_files_with_metadata(
        entries, out_dir, compress=not labelled, in_order=True
    )
    rejected = write_table(metadata.filter(F.isnotnull("reason")), f"{out_dir}/rejects")
    written = metadata.filter(F.isnull("reason")).drop("reason")
    return ExportResult(files, rejected, written if with_pages else None)
