"""Store web pages as WARC records in seekable Zstandard bundles, with deduplicated payloads.

::

    <folder>/bundles/*.warc.zst   frames of complete records, followed by a seek table
    <folder>/index/               Parquet: each record's bundle, frame, offset and length

Each frame holds many records, so it compresses well. Frames are independent, so a bundle can be
split across tasks and a record can be read without decompressing the whole bundle. The index is
committed by Spark and is the source of truth for which bundles belong to the archive. Each task
attempt writes to unique file names, so failed or duplicate attempts are harmless.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsmill import storage
from newsmill.llm._batches import slice_by_size
from newsmill.llm._columns import id_sort_keys
from newsmill.llm._seekable import FrameReader, FrameWriter
from newsmill.llm._warc_records import RECORD_COLUMNS, format_record, parse_records
from newsmill.partitioning import (
    broadcast_if_small,
    look_up,
    disable_broadcast,
    repartition_if_small,
)
from newsmill.session import (
    get_core_count,
    get_shuffle_partitions,
    get_max_partition_bytes,
)
from newsmill.tasks import flat_map_rows
from newsmill.workspace import checkpoint, ship_package

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_INDEX_BATCH_ROWS = 4096


@dataclass(frozen=True)
class WarcArchive:
    """A folder of WARC bundles and their index."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        frame_bytes: int = 1 << 20,
        bundle_bytes: int = 1 << 30,
        level: int = 3,
    ) -> "WarcArchive":
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        Among pages with identical payloads, the one with the smallest ``page_id`` is written as a
        response record and the others as revisit records that refer to it. A null ``html`` becomes
        an empty payload. A null or empty ``url`` is written as ``about:blank``, and spaces and
        control characters in URLs are percent-encoded. Duplicate rows produce identical records
        with the same record id. A large ``pages`` table is only shuffled if there are too many
        revisits to broadcast.

        Args:
            min_revisit_bytes: Payloads smaller than this are never deduplicated.
            captured_at: The capture timestamp for all records. Defaults to the current time.
            frame_bytes: The uncompressed frame size, which determines the cost of reading a single
                record. Larger records get their own frame.
            bundle_bytes: The compressed size at which a task rolls over to a new bundle.
            level: The Zstandard compression level.
        """
        ship_package(self.spark)
        folder = storage.qualify_path(self.spark, self.folder)
        if storage.exists(f"{folder}/index"):
            raise FileExistsError(f"{folder} already holds an archive")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
        pages_with_ids = repartition_if_small(
            pages.select("page_id", "url", payload)
        ).select("*", _build_record_id())
        revisits = broadcast_if_small(_find_revisits(pages_with_ids, min_revisit_bytes))
        records_df = pages_with_ids.join(revisits, "record_id", "left").drop("page_id")
        writer_factory = partial(FrameWriter, frame_bytes=frame_bytes, level=level)

        with storage.private_folder(folder) as staging_dir:

            def write_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                rows = (row for batch in batches for row in batch.to_pylist())
                records = (
                    (row["record_id"], format_record(**row, date=date)) for row in rows
                )
                entries = _write_bundles(
                    records, staging_dir, writer_factory, bundle_bytes
                )
                for chunk in batched(entries, _INDEX_BATCH_ROWS):
                    yield pa.record_batch(list(zip(*chunk)), _INDEX_SCHEMA)

            def commit_bundle(bundle: str) -> Iterator[tuple]:
                storage.commit_file(
                    f"{staging_dir}/{bundle}", f"{folder}/bundles/{bundle}"
                )
                yield (bundle,)

            index = checkpoint(
                records_df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
            )
            flat_map_rows(
                _get_distinct_bundles(index),
                commit_bundle,
                ["bundle"],
                {"published": pa.string()},
            ).count()
        index.sortWithinPartitions("record_id").write.parquet(f"{folder}/index")
        return self

    def index(self) -> DataFrame:
        """Read the index: ``record_id``, ``bundle``, ``frame``, ``offset`` in the frame and ``length``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def records(self) -> DataFrame:
        """Read all records, using the seek tables to split the bundles across tasks.

        Returns ``record_id``, ``record_type``, ``url``, ``payload_bytes``, ``payload_digest``
        (base32), ``payload`` and ``page_id``. A revisit record has no ``payload`` and references
        its response through ``refers_to_record`` (record id) and ``refers_to`` (page id). A corrupt
        bundle fails the job.
        """
        folder = storage.qualify_path(self.spark, self.folder)
        max_split_bytes = get_max_partition_bytes(self.spark)

        def plan_splits(bundle: str) -> Iterator[tuple]:
            with _open_bundle(folder, bundle) as file:
                for frames in slice_by_size(FrameReader(file).offsets, max_split_bytes):
                    yield bundle, frames.start, frames.stop

        def read_split(bundle: str, low: int, high: int) -> Iterator[tuple]:
            with _open_bundle(folder, bundle) as file:
                frames = map(FrameReader(file).read, range(low, high))
                yield from chain.from_iterable(map(parse_records, frames))

        split_schema = {"bundle": pa.string(), "low": pa.int32(), "high": pa.int32()}
        splits = checkpoint(
            flat_map_rows(
                _get_distinct_bundles(self.index()),
                plan_splits,
                ["bundle"],
                split_schema,
            )
        )
        partitioned_splits = splits.repartition(max(1, splits.count()))
        return _with_page_ids(
            flat_map_rows(
                partitioned_splits, read_split, list(split_schema), RECORD_COLUMNS
            )
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Fetch records by ``record_id``, reading only the frames that contain them, once each."""
        folder = storage.qualify_path(self.spark, self.folder)

        def read_spans(bundle: str, frame: int, spans: list[dict]) -> Iterator[tuple]:
            with _open_bundle(folder, bundle) as file:
                data = FrameReader(file).read(frame)
            for span in spans:
                yield from parse_records(
                    data[span["offset"] : span["offset"] + span["length"]]
                )

        entries = self.index().join(
            record_ids.select("record_id"), "record_id", "left_semi"
        )
        entries = entries.repartition(
            get_shuffle_partitions(self.spark), "bundle", "frame"
        )
        spans = F.collect_list(F.struct("offset", "length")).alias("spans")
        frames = entries.groupBy("bundle", "frame").agg(spans)
        return _with_page_ids(
            flat_map_rows(frames, read_spans, frames.columns, RECORD_COLUMNS)
        )


def _build_record_id() -> Column:
    """Build a URN from the page id and a hash of the URL and payload, so distinct rows get distinct ids."""
    url_hash = F.sha2(F.coalesce("url", F.lit("")), 256).cast("binary")
    content_hash = F.substring(F.sha2(F.concat(url_hash, "payload"), 256), 1, 32)
    return F.format_string("urn:newsmill:page:%s:%s", "page_id", content_hash).alias(
        "record_id"
    )


def _with_page_ids(records: DataFrame) -> DataFrame:
    def extract_page_id(column_name: str) -> Column:
        return F.split_part(column_name, F.lit(":"), F.lit(4)).try_cast("long")

    id_columns = {
        "page_id": extract_page_id("record_id"),
        "refers_to": extract_page_id("refers_to_record"),
    }
    return disable_broadcast(records.withColumns(id_columns))


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``record_id`` of each revisit and the id of the ``original`` record it refers to."""
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    eligible = pages.where(F.length("payload") >= min_revisit_bytes)
    digests = checkpoint(eligible.select(digest, "page_id", "record_id"))
    original_id = F.min(F.struct(*id_sort_keys("page_id"), "record_id"))[
        "record_id"
    ].alias("original")
    groups = digests.groupBy("digest").agg(original_id, F.count("*").alias("pages"))
    with_originals = look_up(
        digests.drop("page_id"), groups.where(F.col("pages") > 1), "digest"
    )
    revisits = with_originals.where(F.col("record_id") != F.col("original"))
    return revisits.select("record_id", "original").distinct()


def _write_bundles(
    records: Iterator[tuple[str, bytes]],
    folder: str,
    writer_factory: Callable[[pa.NativeFile], FrameWriter],
    bundle_bytes: int,
) -> Iterator[tuple]:
    """Write records to new bundles and yield their index entries."""
    for first_record in records:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with storage.create_file(f"{folder}/{bundle}") as file:
            writer = writer_factory(file)
            for record_id, record in chain([first_record], records):
                yield record_id, bundle, *writer.add(record), len(record)
                if writer.compressed_bytes >= bundle_bytes:
                    break
            writer.finish()


def _get_distinct_bundles(index: DataFrame) -> DataFrame:
    return (
        index.select("bundle")
        .distinct()
        .repartition(get_core_count(index.sparkSession))
    )


def _open_bundle(folder: str, bundle: str) -> pa.NativeFile:
    filesystem, path = storage.locate(f"{folder}/bundles/{bundle}")
    return filesystem.open_input_file(path)
