"""Recovery of the records that follow a corrupt section of an archive.

A sequential reader stops at the first error because it can no longer locate the next record.
However, crawlers compress each record as a separate gzip member, and a member can be detected from
any offset by its header and checksum. The remainder of a corrupt archive is therefore split into
byte ranges, each scanned by an independent task.

A range may start inside a member, where any match is a false positive: a crawled file embedded in
a record. These are filtered out afterwards using a running maximum of member end offsets across
the ranges.
"""

from collections.abc import Iterator
from contextlib import closing, suppress

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmill.sources._gunzip import CorruptFileError, GzipFile
from newsmill.sources.files import BYTES_PER_TASK, get_file_stats, estimate_task_count
from newsmill.sources.warc import HEADER_COLUMNS, OVERSIZE_FAULT, read_heads
from newsmill.tasks import flat_map_rows
from newsmill.workspace import checkpoint

_RECOVERED_COLUMNS = {
    "member_end": pa.int64(),
    "member_offset": pa.int64(),
    "skip_bytes": pa.int64(),
    **HEADER_COLUMNS,
    "fault": pa.string(),
}
_RANGE_KEY = ["archive", "start"]


def index_recoverable_records(
    index: DataFrame, range_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Return the rows a persisted :func:`~newsmill.sources.warc.index_warc` lost to corruption.

    Recovers each complete record that has a type, from every intact gzip member after the one
    containing the archive's last valid record. ``record_idx`` continues from the error row, so it
    matches the original position if exactly one record was lost. Single-member archives yield no
    rows, and valid archives are not opened. An archive embedded uncompressed in a corrupt member
    is indistinguishable from subsequent records.

    Args:
        range_bytes: Number of bytes of an archive that each task scans. Does not affect the result.
    """
    if range_bytes < 1:
        raise ValueError("range_bytes must be at least 1")
    ranges = checkpoint(_get_corrupt_archive_ranges(index, range_bytes))
    range_sizes = ranges.select((F.col("stop") - F.col("start")).alias("size"))
    num_tasks = estimate_task_count(
        index.sparkSession, *get_file_stats(range_sizes)[:2]
    )
    partitioned = ranges.repartitionByRange(num_tasks, "path", "start")
    passthrough_cols = [*_RANGE_KEY, "last_member", "fault_idx"]
    candidates = checkpoint(
        flat_map_rows(
            partitioned,
            _search,
            ["path", "size", "start", "stop"],
            _RECOVERED_COLUMNS,
            passthrough_cols,
        )
    )

    # These windows process one row per range, regardless of how many records an archive has.
    preceding_ranges = Window.partitionBy("archive").orderBy("start")
    preceding_ranges = preceding_ranges.rowsBetween(Window.unboundedPreceding, -1)
    prior_ends = candidates.groupBy(_RANGE_KEY).agg(
        F.max(F.max("member_end")).over(preceding_ranges).alias("covered")
    )
    min_offset = F.zeroifnull(F.greatest("covered", F.col("last_member") + 1))
    records = candidates.join(prior_ends, _RANGE_KEY).filter(
        F.col("member_offset") >= min_offset
    )
    prior_counts = records.groupBy(_RANGE_KEY).agg(
        F.sum(F.count("*")).over(preceding_ranges).alias("before")
    )
    row_num = F.row_number().over(
        Window.partitionBy(_RANGE_KEY).orderBy("member_offset", "skip_bytes")
    )
    record_idx = F.col("fault_idx") + F.zeroifnull("before") + row_num
    numbered = records.join(prior_counts, _RANGE_KEY).select(
        "*", "archive.*", record_idx.alias("record_idx")
    )
    return numbered.select(index.columns)


def _get_corrupt_archive_ranges(index: DataFrame, range_bytes: int) -> DataFrame:
    """Split each corrupt ``archive`` into ranges, from the ``last_member`` with a valid record."""
    archive_key = F.struct(
        *index.drop("record_idx", *_RECOVERED_COLUMNS).columns
    ).alias("archive")
    archive_stats = index.groupBy(archive_key).agg(
        F.max("member_offset").alias("last_member"),
        F.max(F.when(F.col("fault") != OVERSIZE_FAULT, F.col("record_idx"))).alias(
            "fault_idx"
        ),
    )
    corrupt = archive_stats.filter(
        F.isnotnull("fault_idx") & (F.col("archive.size") > 0)
    )
    starts = F.sequence(
        F.zeroifnull("last_member"), F.col("archive.size") - 1, F.lit(range_bytes)
    )
    ranges = corrupt.select(
        "*", "archive.path", "archive.size", F.explode(starts).alias("start")
    )
    return ranges.withColumn("stop", F.least(F.col("start") + range_bytes, "size"))


def _search(path: str, size: int, start: int, stop: int) -> Iterator[tuple]:
    """For each intact member starting in a range, yield an end-offset row and one row per record."""
    with closing(GzipFile(path)) as file:
        if file.size != size:
            raise OSError(f"{path} has changed since it was indexed")
        for member_end, stream in file.intact_members(start, stop):
            yield member_end, *[None] * (len(_RECOVERED_COLUMNS) - 1)
            with suppress(CorruptFileError):
                for offsets, (record_type, *header), error in read_heads(stream):
                    if record_type:
                        yield member_end, *offsets, record_type, *header, error
