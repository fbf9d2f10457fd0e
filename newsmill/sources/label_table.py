"""A merge-on-read table with one current label per page, maintained by upserts.

A load that is small relative to a bucket is appended to it, and reads select the latest row for
each page. A bucket is compacted to one row per page only once enough has been appended. The write
cost of an upsert therefore scales with the size of the load, however its IDs are distributed.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill import storage
from newsmill.operators.answers import get_latest_labels
from newsmill.workspace import checkpoint

# "load_id" identifies the load that appended a row, and is null after the bucket is compacted.
_SCHEMA = (
    "page_id long, answered_at timestamp, batch_id long, slot int, label string, "
    "load_id string, bucket int"
)

# Pages from one archive have adjacent IDs and share a bucket. A labelling wave touches all buckets.
_NUM_BUCKETS = 32
_IDS_PER_RANGE = 1_000_000


@dataclass(frozen=True)
class LabelTable:
    """The label table stored at ``path``. Concurrent writers are not supported.

    Attributes:
        max_appended_share: Fraction of appended rows above which a bucket is compacted.
        max_appended_loads: Number of appended loads above which a bucket is compacted, to limit
            its file count.
    """

    spark: SparkSession
    path: str
    max_appended_share: float = 0.2
    max_appended_loads: int = 100

    def labels(self) -> DataFrame:
        """Return the current labels as ``page_id, answered_at, batch_id, slot, label`` rows."""
        return get_latest_labels(self._rows()).filter(F.isnotnull("label"))

    def upsert(self, answers: DataFrame) -> None:
        """Insert answers for new pages, and update existing pages when the answer is newer.

        Loads are idempotent and can be applied in any order. An answer with a null label is a
        tombstone that deletes the page's label.
        """
        bucket_col = F.expr(f"int(pmod(page_id div {_IDS_PER_RANGE}, {_NUM_BUCKETS}))")
        metadata_cols = {"load_id": F.lit(uuid.uuid4().hex), "bucket": bucket_col}
        existing = self._rows()
        updates = checkpoint(answers.withColumns(metadata_cols).to(existing.schema))
        affected_buckets = updates.agg(F.collect_set("bucket")).first()[0]
        combined = existing.filter(F.col("bucket").isin(affected_buckets)).unionByName(
            updates
        )
        buckets_to_compact = self._crowded_buckets(combined)
        needs_compaction = F.col("bucket").isin(buckets_to_compact)
        if buckets_to_compact:
            compacted = get_latest_labels(combined.filter(needs_compaction)).withColumn(
                "bucket", bucket_col
            )
            writer = compacted.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, mode="overwrite", partitionBy="bucket")
        if len(buckets_to_compact) < len(affected_buckets):
            to_append = get_latest_labels(
                updates.filter(~needs_compaction)
            ).withColumns(metadata_cols)
            to_append.write.parquet(self.path, mode="append", partitionBy="bucket")

    def _crowded_buckets(self, df: DataFrame) -> list[int]:
        too_many_rows = F.count("load_id") > self.max_appended_share * F.count("*")
        too_many_loads = F.size(F.collect_set("load_id")) > self.max_appended_loads
        buckets = df.groupBy("bucket").agg(
            (too_many_rows | too_many_loads).alias("crowded")
        )
        return [
            bucket for bucket, needs_compaction in buckets.collect() if needs_compaction
        ]

    def _rows(self) -> DataFrame:
        existing_paths = filter(
            storage.exists, [storage.qualify_path(self.spark, self.path)]
        )
        return self.spark.read.schema(_SCHEMA).parquet(*existing_paths)
