"""An incrementally updated index of a growing folder of archives.

Storage layout::

    records/<segment>/   the index rows for one batch of archives
    files/<segment>/     the size and modification time of each archive when it was listed
    _commits/<segment>   an empty commit marker, written last, that makes the segment visible

Segments are immutable, and their names sort in commit order. The latest segment that lists a file
is authoritative for it. An interrupted update therefore keeps its committed batches, and
uncommitted data is never read.

Compaction adds a segment named ``<number>-<id>-from-<first>``, which supersedes all earlier
segments numbered ``first`` or higher. Those are retained for readers that still use them.
"""

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsmill import storage
from newsmill.partitioning import (
    broadcast_if_small,
    split_into_chunks,
    disable_broadcast,
    estimate_partition_count,
)
from newsmill.sources.files import list_files
from newsmill.sources.indexes import LOCATION_COLUMNS
from newsmill.sources.warc import HEADER_COLUMNS, index_warc
from newsmill.workspace import checkpoint

FILES_PER_CHUNK = 2000

_MERGED_FROM_SEPARATOR = "-from-"
# A file is unchanged if all of these columns match. They are null in a removed file's tombstone.
_FILE_VERSION_COLUMNS = {
    "path": pa.string(),
    "size": pa.int64(),
    "modified_ns": pa.int64(),
}
_TABLE_COLUMNS = {
    "files": _FILE_VERSION_COLUMNS,
    "records": {
        "record_idx": pa.int64(),
        **HEADER_COLUMNS,
        "fault": pa.string(),
        **LOCATION_COLUMNS,
    },
}


@dataclass(frozen=True)
class IndexStore:
    """The index of one folder, stored at ``path``. Supports one writer and concurrent readers."""

    spark: SparkSession
    path: str

    def update(self, folder: str, files_per_wave: int = FILES_PER_CHUNK) -> DataFrame:
        """Index the archives under a folder that are new or have a new size or modification time.

        Unchanged archives are not opened, and nothing is written if there are no changes. A missing
        folder is an error, since it would otherwise look as if every archive had been removed.

        Returns:
            Each current or removed ``file``, with its ``size`` and its ``change``: added,
            changed, removed or unchanged.
        """
        if files_per_wave < 1:
            raise ValueError("files_per_wave must be at least 1")
        self._check_place(folder)
        changes_df = checkpoint(
            self._compare(list_files(self.spark, folder, with_times=True))
        )
        pending_df = changes_df.where(F.col("change") != "unchanged")
        if not pending_df.isEmpty():
            for batch_df in split_into_chunks(pending_df, files_per_wave, ["file"]):
                self._add_segment(batch_df)
        return changes_df.select("file", "size", "change")

    def records(self) -> DataFrame:
        """Return a snapshot of the committed :func:`~newsmill.sources.warc.index_warc` rows.

        Later updates do not affect the DataFrame. Filters are pushed down to the Parquet scan.
        """
        return self._records(self._segments())

    def compact(self, fully: bool = False) -> int:
        """Merge the latest segments into one, sorted by file, dropping superseded rows.

        An older segment is included only once the later ones together list at least as many files.
        However often this is called, a growing index thus has O(log n) segments and rewrites each
        row O(log n) times. :meth:`records` returns the same rows before, during and after
        compaction, even if it is interrupted. Compaction counts as the index's single writer.

        Args:
            fully: Merge all segments regardless of size.

        Returns:
            The number of segments merged, or 0 if nothing was written.
        """
        segments = self._segments()
        to_merge = segments if fully else self._worth_merging(segments)
        if len(to_merge) < 2:
            return 0
        files_df = self._files(to_merge).where("latest")
        if to_merge == segments:
            # Drop tombstones: no older segment remains from which a removed file could reappear.
            files_df = files_df.where(F.isnotnull("path"))
        records_df = self._records(to_merge)
        sort_columns = ["file", "record_idx"]
        partitioned_df = records_df.repartitionByRange(
            estimate_partition_count(records_df), *sort_columns
        )
        self._commit(
            partitioned_df.sortWithinPartitions(sort_columns),
            files_df,
            _MERGED_FROM_SEPARATOR + _parse_segment_number(to_merge[0]),
        )
        return len(to_merge)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded segments and uncommitted writes, which new readers skip.

        The store never deletes them. They are safe to delete when no writer or older reader runs.
        """
        active_segments = set(self._segments())
        return sorted(
            f"{self._root}/{table}/{segment}"
            for table in _TABLE_COLUMNS
            for segment, size in storage.entries(f"{self._root}/{table}")
            if size is None and segment not in active_segments
        )

    def _records(self, segments: list[str]) -> DataFrame:
        superseded_df = (
            self._files(segments).where(~F.col("latest")).select("file", "segment")
        )
        stored_df = self._read("records", segments)
        current_df = stored_df.join(
            broadcast_if_small(superseded_df), superseded_df.columns, "left_anti"
        )
        return current_df.drop("segment")

    def _compare(self, listing_df: DataFrame) -> DataFrame:
        indexed_df = self._files(self._segments()).where("latest and path is not null")
        previous_df = indexed_df.select("file", _file_version_struct().alias("before"))
        change_type = (
            F.when(F.isnull("before"), "added")
            .when(F.isnull("path"), "removed")
            .when(F.col("before") == _file_version_struct(), "unchanged")
            .otherwise("changed")
        )
        joined_df = disable_broadcast(listing_df).join(previous_df, "file", "full")
        return joined_df.select(
            "file", *_FILE_VERSION_COLUMNS, change_type.alias("change")
        )

    def _add_segment(self, files_df: DataFrame) -> None:
        existing_df = files_df.where(F.isnotnull("path")).select("file", "path", "size")
        self._commit(index_warc(existing_df), files_df)

    def _worth_merging(self, segments: list[str]) -> list[str]:
        """Return segments starting at the first with no more files than all later ones combined."""
        file_counts = dict(
            self._read("files", segments).groupBy("segment").count().collect()
        )
        remaining_files = sum(file_counts.values())
        for i, segment in enumerate(segments):
            remaining_files -= file_counts.get(segment, 0)
            if file_counts.get(segment, 0) <= remaining_files:
                return segments[i:]
        return []

    def _commit(
        self, records_df: DataFrame, files_df: DataFrame, suffix: str = ""
    ) -> None:
        last_number = max(map(_parse_segment_number, self._segments()), default="0")
        segment = f"{int(last_number) + 1:010}-{uuid.uuid4().hex}{suffix}"
        for table, df in {"records": records_df, "files": files_df}.items():
            segment_df = df.select(
                "file", *_TABLE_COLUMNS[table], F.lit(segment).alias("segment")
            )
            segment_df.write.parquet(f"{self._root}/{table}/{segment}")
        storage.write_atomic(f"{self._root}/_commits/{segment}", b"")

    def _check_place(self, folder: str) -> None:
        if f"{self._root}/".startswith(f"{storage.qualify_path(self.spark, folder)}/"):
            raise ValueError(
                f"The index {self.path} must lie outside the folder {folder}"
            )
        if unexpected := {name for name, _ in storage.entries(self._root)} - {
            "_commits",
            *_TABLE_COLUMNS,
        }:
            raise FileExistsError(
                f"{self.path} holds {min(unexpected)!r}, so it cannot be updated"
            )

    def _files(self, segments: list[str]) -> DataFrame:
        is_latest = F.col("segment") == F.max("segment").over(
            Window.partitionBy("file")
        )
        return self._read("files", segments).withColumn("latest", is_latest)

    def _read(self, table: str, segments: list[str]) -> DataFrame:
        schema = pa.schema(
            {"file": pa.string(), **_TABLE_COLUMNS[table], "segment": pa.string()}
        )
        folders = (f"{self._root}/{table}/{segment}" for segment in segments)
        return self.spark.read.schema(from_arrow_schema(schema)).parquet(*folders)

    def _segments(self) -> list[str]:
        """Return the committed segments not superseded by compaction, oldest first."""
        commits = storage.entries(f"{self._root}/_commits")
        segments = []
        for segment in sorted(name for name, _ in commits if name[0].isdigit()):
            merged_from = segment.partition(_MERGED_FROM_SEPARATOR)[2]
            while (
                merged_from
                and segments
                and _parse_segment_number(segments[-1]) >= merged_from
            ):
                segments.pop()
            segments.append(segment)
        return segments

    @property
    def _root(self) -> str:
        return storage.qualify_path(self.spark, self.path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index stored as either an :class:`IndexStore` or a plain Parquet table."""
    if storage.exists(f"{storage.qualify_path(spark, path)}/records"):
        return IndexStore(spark, path).records()
    return spark.read.parquet(path)


def _parse_segment_number(segment: str) -> str:
    return segment.partition("-")[0]


def _file_version_struct() -> Column:
    return F.struct(*_FILE_VERSION_COLUMNS)
