"""Indexed access to gzip record files, so that a query reads only the data it selects.

A single scan of a file builds its index: the small header and the offsets of each record. Bodies
are then fetched by offset as an additional column. Index rows can be filtered, persisted and
repartitioned across any number of tasks before the fetch, so record content is never shuffled.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from newsmill import storage
from newsmill.session import get_core_count
from newsmill.sources._gunzip import CorruptFileError, GzipFile, GzipStream
from newsmill.sources.files import get_file_stats, scan_files, estimate_task_count
from newsmill.sources.range_index import index_in_ranges
from newsmill.tasks import iter_bounded_batches
from newsmill.workspace import checkpoint, ship_package

LOCATION_COLUMNS = {
    "path": pa.string(),
    "size": pa.int64(),
    "member_offset": pa.int64(),
    "skip_bytes": pa.int64(),
}
# Approximate gzip compression ratio for web pages.
_COMPRESSION_RATIO = 4
# Minimum size of a range deep in a gzip member, as a fraction of the data decompressed to reach it.
_USEFUL_SHARE = 1 / 8
# At this file size, indexing in one task takes about as long as the overhead of splitting the work.
_QUICKLY_INDEXED = 256 << 20


@dataclass(frozen=True)
class IndexedFormat:
    """A gzip-compressed record format that supports indexed reads.

    Attributes:
        position: Name of the column holding each record's zero-based position in its file.
        head: Names and types of the header columns stored in the index.
        body: Names and types of the body columns fetched by offset.
        read_heads: Yields ``(bookmark, head, fault)`` for each record in a stream, or None to
            exclude a record from the index. A record without a bookmark has no body.
        read_body: Reads the body of the record at the stream's current position.
    """

    position: str
    head: dict[str, pa.DataType]
    body: dict[str, pa.DataType]
    read_heads: Callable[[GzipStream], Iterable[tuple | None]]
    read_body: Callable[[GzipStream], tuple]

    def index(self, files: DataFrame, outer: bool = False) -> DataFrame:
        """Build the index of a file table. A corrupt file ends with a ``fault``-only row.

        Large files that would cause straggler tasks are delegated to :meth:`index_split`.
        """
        return scan_files(
            files,
            self._index_file,
            self._index_columns,
            outer=outer,
            read_split=partial(self.index_split, outer=outer),
            split_above=_QUICKLY_INDEXED,
        )

    def index_split(
        self, files: DataFrame, range_bytes: int, outer: bool = False
    ) -> DataFrame:
        """Return the same rows as :meth:`index`, scanning byte ranges in parallel."""
        return index_in_ranges(
            files, self._index_file, self._index_columns, range_bytes, outer
        )

    def read(self, index: DataFrame, range_bytes: int) -> DataFrame:
        """Add the body columns to a persisted index. Each task reads consecutive byte ranges.

        The job fails if a file's size has changed since it was indexed.
        """
        if range_bytes < 1:
            raise ValueError("range_bytes must be at least 1")
        files = index.select("path", "size").distinct()
        num_tasks = max(
            get_core_count(index.sparkSession),
            -(-get_file_stats(files)[1] // range_bytes),
        )
        # Error rows have no offset. Sort them last so they do not interrupt sequential body reads.
        sort_keys = ["path", F.asc_nulls_last("member_offset")]
        partitioned = index.repartitionByRange(
            num_tasks, *sort_keys, _member_range_index(range_bytes)
        )
        return self._with_bodies(
            partitioned.sortWithinPartitions(*sort_keys, self.position)
        )

    def read_split(self, files: DataFrame, range_bytes: int, outer: bool) -> DataFrame:
        """Index the files, then read them in byte ranges."""
        return self.read(checkpoint(self.index(files, outer)), range_bytes)

    def table(self, files: DataFrame, access_log: str | None = None) -> DataFrame:
        """Return the records of a file table as a DataFrame that supports predicate pushdown.

        Filters on ``file`` are applied to the listing, so other files are never opened. Filters on
        header columns run before bodies are fetched, and the fetch is skipped if no body column is
        used. The trade-off is that bodies are decompressed twice, so jobs that need every record
        use a sequential scan instead.

        Args:
            access_log: Directory where tasks log the files they open, for :func:`count_file_opens`.
        """
        spark = files.sparkSession
        index_type = pa.list_(pa.struct(self._index_columns))
        access_log = access_log and storage.qualify_path(spark, access_log)

        def index_files(paths: pa.Array) -> pa.Array:
            if access_log:
                lines = "".join(
                    json.dumps({"path": path}) + "\n" for path in paths.to_pylist()
                )
                storage.write_atomic(
                    storage.make_unique_path(access_log, "opened"), lines.encode()
                )
            return pa.array(
                [list(self._index_file(path)) for path in paths.to_pylist()], index_type
            )

        # Both steps are deterministic expressions, so the optimizer can push filters through them.
        # A Python data source is not an option: Spark 4.1 retains its pushed-down filters for all
        # later uses of the same DataFrame, which then silently drop rows.
        headers = F.inline_outer(
            F.arrow_udf(index_files, from_arrow_type(index_type))("path")
        )
        # Range bounds are computed after the listing is filtered, so selecting few files creates
        # few tasks.
        num_tasks = estimate_task_count(spark, *get_file_stats(files)[:2])
        partitioned = files.repartitionByRange(num_tasks, F.xxhash64("path"))
        index = partitioned.select(*files.drop(*LOCATION_COLUMNS).columns, headers)
        return self._with_bodies(index.where(F.isnotnull(self.position))).drop(
            *LOCATION_COLUMNS
        )

    @property
    def _index_columns(self) -> dict[str, pa.DataType]:
        return {
            self.position: pa.int64(),
            **self.head,
            "fault": pa.string(),
            **LOCATION_COLUMNS,
        }

    def _index_file(self, path: str, start_offset: int = 0) -> Iterator[tuple]:
        position = 0
        size = None
        null_offsets = (None, None)
        try:
            with closing(GzipFile(path)) as file:
                size = file.size
                for record in self.read_heads(file.stream_at(start_offset, 0)):
                    if record:
                        offsets, header, error = record
                        yield position, *header, error, path, size, *(
                            offsets or null_offsets
                        )
                    position += 1
        except CorruptFileError as error:
            yield position, *[None] * len(self.head), str(
                error
            ), path, size, *null_offsets

    def _with_bodies(self, index: DataFrame) -> DataFrame:
        ship_package(index.sparkSession)
        body_type = pa.struct(self.body)

        def fetch_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            locations = (
                tuple(loc.values()) for batch in batches for loc in batch.to_pylist()
            )
            return (
                pa.array(rows, body_type)
                for rows in iter_bounded_batches(self._bodies_at(locations))
            )

        body_col = F.arrow_udf(fetch_bodies, from_arrow_type(body_type))(
            F.struct(*LOCATION_COLUMNS)
        )
        return index.withColumns({name: body_col[name] for name in self.body})

    def _bodies_at(self, locations: Iterable[tuple]) -> Iterator[tuple]:
        for (path, size, no_body), group in groupby(
            locations, lambda loc: (*loc[:2], loc[2] is None)
        ):
            if no_body:
                yield from ((None,) * len(self.body) for _ in group)
                continue
            with closing(GzipFile(path)) as file:
                if file.size != size:
                    raise OSError(f"{path} has changed since it was indexed")
                yield from (self.read_body(file.stream_at(*loc[2:])) for loc in group)


def count_file_opens(spark: SparkSession, access_log: str) -> DataFrame:
    """Count how many ``times`` each ``path`` was opened by queries on a table."""
    log_dirs = list(filter(storage.exists, [storage.qualify_path(spark, access_log)]))
    return (
        spark.read.json(log_dirs, "path string")
        .groupBy("path")
        .agg(F.count("*").alias("times"))
    )


def _member_range_index(range_bytes: int) -> Column:
    """Return the range of its gzip member that a record starts in. Only large members are split."""
    log_offset = F.log1p(
        F.col("skip_bytes") * (_USEFUL_SHARE / _COMPRESSION_RATIO / range_bytes)
    )
    return F.floor(log_offset / _USEFUL_SHARE)
