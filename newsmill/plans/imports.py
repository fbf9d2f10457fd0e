"""Jobs that load folders of files into tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators.records import clean_messages
from newsmill.partitioning import disable_broadcast
from newsmill.rules import CleanRules
from newsmill.sources.files import list_files
from newsmill.sources.indexes import count_file_opens
from newsmill.sources.labelled import read_labelled
from newsmill.sources.ledger import exclude_metadata_files
from newsmill.sources.results import Result, write_result, write_table
from newsmill.sources.salvage import index_recoverable_records
from newsmill.sources.warc import (
    OVERSIZE_FAULT,
    index_warc,
    read_indexed_warc,
    warc_table,
)
from newsmill.sources.wrc import wrc_table
from newsmill.workspace import checkpoint, new_shared_path

# File format -> (function that reads a folder as a table, name of the payload column).
_FOLDER_TABLES = {"warc": (warc_table, "content"), "wrc": (wrc_table, "html")}


class SalvageResult(NamedTuple):
    """The pages recovered by :func:`salvage_archives`, with a per-file report.

    Attributes:
        pages: The ``file``, ``record_idx``, ``member_offset``, ``url`` and ``html`` of each page.
        report: Per corrupt ``file``: the ``record_idx`` and type of its ``fault``, and the totals
            of ``pages``, ``rejected`` responses and ``html_bytes`` found after the fault.
    """

    pages: Result
    report: DataFrame


def index_archives(
    spark: SparkSession, folder: str, out_table: str, range_bytes: int | None = None
) -> DataFrame:
    """Write and return an index of record locations for all archives under a folder.

    Pass any subset of its rows to :func:`~newsmill.sources.warc.read_indexed_warc` to read them.
    """
    return write_table(index_warc(list_files(spark, folder), range_bytes), out_table)


def salvage_archives(
    index: DataFrame, out_table: str, rules: CleanRules
) -> SalvageResult:
    """Recover, clean and store the responses that follow a fault in the indexed archives.

    Ingestion keeps the pages before a fault, so the two outputs do not overlap.
    """
    responses = checkpoint(
        index_recoverable_records(index).filter(F.col("record_type") == "response")
    )
    cleaned = clean_messages(read_indexed_warc(responses), rules)
    reason = F.coalesce("fault", "reason").alias("reason")
    columns = ["file", "record_idx", "member_offset", "url", "html", reason]
    result = write_result(cleaned.select(*columns), out_table)

    all_responses = result.kept.unionByName(result.rejected, allowMissingColumns=True)
    counts = all_responses.groupBy("file").agg(
        F.count("html").alias("pages"),
        F.count("reason").alias("rejected"),
        F.sum(F.octet_length("html")).alias("html_bytes"),
    )
    corrupt_files = index.filter(F.col("fault") != OVERSIZE_FAULT).select(
        "file", "record_idx", "fault"
    )
    return SalvageResult(result, corrupt_files.join(counts, "file", "left").fillna(0))


def import_labelled(spark: SparkSession, folder: str, out_table: str) -> Result:
    """Load the labelled files under a folder into a table, rejecting malformed trailing data.

    Skips the rejects table that this library writes alongside its own labelled files.
    """
    files = list_files(spark, folder).filter(
        ~F.col("file").rlike(r"\Arejects/part-.*\.parquet\z")
    )
    valid, rejected = write_result(read_labelled(files), out_table)
    return Result(
        valid.drop("rest"), rejected.select("file", "offset", "rest", "reason")
    )


def search_folder(
    spark: SparkSession, folder: str, file_format: str, condition: Column
) -> DataFrame:
    """Report which files in a ``warc`` or ``wrc`` folder contain rows matching a condition.

    Returns:
        One row per ``file``: whether the search ``opened`` it, its number of ``matches``, and the
        total size of their content or HTML in ``match_bytes``.
    """
    (read_table, payload_col), access_log = _FOLDER_TABLES[
        file_format
    ], new_shared_path(spark, "access-log")
    by_file = read_table(spark, folder, access_log).filter(condition).groupBy("file")
    match_bytes = F.sum(F.octet_length(payload_col)).alias("match_bytes")
    match_stats = checkpoint(by_file.agg(F.count("*").alias("matches"), match_bytes))
    files = exclude_metadata_files(list_files(spark, folder))
    files = files.join(count_file_opens(spark, access_log), "path", "left")
    file_stats = files.join(disable_broadcast(match_stats), "file", "left").fillna(0)
    return file_stats.select(
        "file", (F.col("times") > 0).alias("opened"), "matches", "match_bytes"
    )
