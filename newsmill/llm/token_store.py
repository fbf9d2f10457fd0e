"""Parquet storage for token ids, with efficient reads of single documents or token ranges.

::

    <folder>/tokens/shard-*.parquet   in ascending doc_id order, one row per document
    <folder>/shards/                  each shard's id range and stream offset; written last

Token ids are a dictionary-encoded list column, and the monotonic integer columns are delta-encoded.
Row groups are sized by token count and every page is indexed, so a filter on ``doc_id`` or on a
token offset decodes only the pages it needs. Reading the metadata does not scan the token ids.

Each task writes its shard directly from Arrow to a temporary file and commits it by renaming it
once complete. Retries are idempotent: a retried task rewrites the same file.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsmill import storage
from newsmill.llm._batches import (
    split_batches_by_size,
    list_array,
    to_values_and_offsets,
)
from newsmill.llm.tokenizer import Tokenizer
from newsmill.partitioning import broadcast_if_small, estimate_partition_count
from newsmill.tasks import apply_arrow_udf
from newsmill.workspace import ship_package

_INT_COLUMNS = ["doc_id", "shard", "shard_start", "shard_end"]
_ROW_SCHEMA = pa.schema(
    {**dict.fromkeys(_INT_COLUMNS, pa.int64()), "token_ids": pa.list_(pa.int32())}
)
_SHARD_SCHEMA = pa.schema(
    dict.fromkeys(
        ["shard", "first_doc_id", "last_doc_id", "n_docs", "n_tokens"], pa.int64()
    )
)


@dataclass(frozen=True)
class TokenStore:
    """A directory of tokenized documents whose token ids, in order, form a single stream."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer: Tokenizer,
        end_id: int,
        row_group_tokens: int = 1 << 21,
        page_bytes: int = 256 << 10,
    ) -> "TokenStore":
        """Tokenize each document, append ``end_id`` and write it. The directory must be new.

        A null or empty text is stored as just ``end_id``. Duplicate rows are preserved. Rows with
        the same ``doc_id`` are adjacent and ordered by text hash, and null ids sort last. Documents
        are never split, so a long one enlarges its row group. Texts are shuffled once, with the
        shard count based on input size. Other columns are ignored, and an empty input gives an
        empty store.
        """
        ship_package(self.spark)
        folder = storage.qualify_path(self.spark, self.folder)
        if storage.exists(f"{folder}/tokens"):
            raise FileExistsError(f"{folder} already holds tokens")
        storage.create_folder(f"{folder}/tokens")
        texts = documents.select(F.col("doc_id").cast("long"), "text")
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        partitioned = texts.repartitionByRange(
            estimate_partition_count(texts), *sort_keys
        ).sortWithinPartitions(sort_keys)
        partitioned = partitioned.withColumn(
            "shard", F.spark_partition_id().cast("long")
        )

        with storage.private_folder(folder) as staging_dir:

            def write_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                row_groups = _iter_row_groups(
                    _tokenize_batches(batches, tokenizer, end_id), row_group_tokens
                )
                if (first_group := next(row_groups, None)) is not None:
                    staging_path = storage.make_unique_path(staging_dir, "shard")
                    summary = _write_shard(
                        staging_path, chain([first_group], row_groups), page_bytes
                    )
                    storage.commit_file(
                        staging_path, _shard_path(folder, summary["shard"])
                    )
                    yield pa.RecordBatch.from_pylist([summary], _SHARD_SCHEMA)

            shards = partitioned.mapInArrow(
                write_partition, from_arrow_schema(_SHARD_SCHEMA)
            )
            start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
            shards.withColumn("start", start).write.parquet(f"{folder}/shards")
        return self

    def shards(self) -> DataFrame:
        """Return ``shard``, ``first_doc_id``, ``last_doc_id``, ``n_docs``, ``n_tokens`` and ``start``."""
        schema = from_arrow_schema(_SHARD_SCHEMA).add("start", "long")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, stream offset ``start``, ``n_tokens`` and ``token_ids`` per document."""
        return self._placed(self._rows(f"{self.folder}/tokens"))

    def token_range(self, low: int, high: int) -> DataFrame:
        """Return :meth:`documents` clipped to the stream offsets ``[low, high)``.

        Only shard files that overlap the range are opened.
        """
        start, shard = F.col("start"), F.col("shard")
        overlap_start = F.greatest(start, F.lit(low))
        overlap_length = F.least(start + F.col("n_tokens"), F.lit(high)) - overlap_start
        shard_offsets = dict(
            self.shards().where(overlap_length > 0).select("shard", "start").collect()
        )
        rows = self._rows(
            *(_shard_path(self.folder, shard_id) for shard_id in shard_offsets)
        )
        if shard_offsets:
            first_shard = min(shard_offsets)
            last_shard = max(shard_offsets)
            rows = rows.where(
                (shard > first_shard)
                | (F.col("shard_end") > low - shard_offsets[first_shard])
            )
            rows = rows.where(
                (shard < last_shard)
                | (F.col("shard_start") < high - shard_offsets[last_shard])
            )
        ids = F.slice(
            "token_ids",
            (overlap_start - start + 1).cast("int"),
            overlap_length.cast("int"),
        )
        return self._placed(rows).withColumns(
            {"start": overlap_start, "n_tokens": overlap_length, "token_ids": ids}
        )

    def _rows(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_ROW_SCHEMA)).parquet(*paths)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            broadcast_if_small(self.shards().select("shard", "start")), "shard"
        ).select(
            "doc_id",
            (F.col("start") + F.col("shard_start")).alias("start"),
            (F.col("shard_end") - F.col("shard_start")).alias("n_tokens"),
            "token_ids",
        )


def id_checksum(token_ids: Column | str) -> Column:
    """Return the CRC-32 of the token ids as little-endian int32 values, for verifying a store."""

    def checksum_batch(id_lists: pa.Array) -> pa.Array:
        ids, offsets = to_values_and_offsets(id_lists)
        ids = ids.astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

    return apply_arrow_udf(token_ids, checksum_batch, pa.int64())


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/tokens/shard-{shard:08}.parquet"


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in split_batches_by_size(batches, "text", tokenizer.batch_bytes):
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        int_columns = [
            batch["doc_id"],
            batch["shard"],
            base_offset + offsets[:-1],
            base_offset + offsets[1:],
        ]
        yield pa.record_batch([*int_columns, list_array(ids, offsets)], _ROW_SCHEMA)
        base_offset += len(ids)


def _iter_row_groups(
    batches: Iterator[pa.RecordBatch], row_group_tokens: int
) -> Iterator[pa.Table]:
    """Yield row groups, bucketing documents by start offset into spans of ``row_group_tokens``."""

    def split_by_row_group(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        group_ids, first_indices = np.unique(
            batch["shard_start"].to_numpy() // row_group_tokens, return_index=True
        )
        return zip(
            group_ids,
            (batch[start:end] for start, end in pairwise([*first_indices, len(batch)])),
        )

    for _, slices in groupby(
        chain.from_iterable(map(split_by_row_group, batches)), itemgetter(0)
    ):
        yield pa.Table.from_batches(map(itemgetter(1), slices))


def _write_shard(path: str, row_groups: Iterator[pa.Table], page_bytes: int) -> dict:
    """Write one shard and return its metadata as a ``_SHARD_SCHEMA`` row."""
    writer_options = {
        "compression": "zstd",
        "use_dictionary": ["token_ids.list.element"],
        "column_encoding": dict.fromkeys(_INT_COLUMNS, "DELTA_BINARY_PACKED"),
        "sorting_columns": [pq.SortingColumn(0)],
        "data_page_size": page_bytes,
        "write_page_index": True,
        "write_page_checksum": True,
    }
    summary = {"n_docs": 0}
    with storage.create_file(path) as file, pq.ParquetWriter(
        file, _ROW_SCHEMA, **writer_options
    ) as writer:
        for row_group in row_groups:
            writer.write_table(row_group, row_group_size=len(row_group))
            first_row, last_row = (
                row_group.select(_INT_COLUMNS).take([0, len(row_group) - 1]).to_pylist()
            )
            summary.setdefault("first_doc_id", first_row["doc_id"])
            summary["n_docs"] += len(row_group)
    final_stats = {"last_doc_id": last_row["doc_id"], "n_tokens": last_row["shard_end"]}
    return {"shard": last_row["shard"], **summary, **final_stats}
