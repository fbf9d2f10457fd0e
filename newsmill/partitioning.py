"""Partitioning and join helpers that handle skew from large archives and duplicate rows."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.session import (
    get_core_count,
    estimate_scanned_bytes,
    get_shuffle_partitions,
    get_max_partition_bytes,
)
from newsmill.workspace import checkpoint

_MAX_BROADCAST_KEYS = 500_000
_NEGLIGIBLE_BYTES = 256 << 10
_ROWS_PER_SALT = 256
_MAX_SALTS = 10_000
_MAX_SALTED_KEYS = 10_000
_HOT_KEY_MIN_ROWS = 1000


def estimate_partition_count(df: DataFrame, fraction: float = 1.0) -> int:
    """Estimate the partitions needed to shuffle ``fraction`` of the bytes scanned by ``df``."""
    spark = df.sparkSession
    return max(
        get_shuffle_partitions(spark),
        math.ceil(
            fraction * estimate_scanned_bytes(df) / get_max_partition_bytes(spark)
        ),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, for work that costs far more than the scan.

    A large table already splits into enough tasks and is never shuffled here. Only a table with
    too few bytes and files to keep half of the cores busy is repartitioned.
    """
    spark = df.sparkSession
    num_cores = get_core_count(spark)
    is_small = (
        _NEGLIGIBLE_BYTES
        <= estimate_scanned_bytes(df)
        <= num_cores // 2 * get_max_partition_bytes(spark)
    )
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) <= num_cores // 2
        else df
    )


def look_up(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, salting hot keys to avoid skew.

    Salting spreads a hot key's rows across many tasks, even if the rows are identical. ``df`` is
    read twice, first to count the keys, so it should be cheap to compute.
    """
    salt_count = F.least(
        F.ceil(F.count("*") / _ROWS_PER_SALT), F.lit(_MAX_SALTS)
    ).alias("_salts")
    frequent_keys = df.groupBy(join_key).agg(salt_count).filter(F.col("_salts") > 1)
    hot_keys = F.broadcast(
        checkpoint(frequent_keys.orderBy(F.desc("_salts")).limit(_MAX_SALTED_KEYS))
    )
    num_buckets = F.coalesce("_salts", F.lit(1))
    # Unlike a row number, the partition ID is stable across task retries.
    salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), num_buckets)
    all_salts = F.sequence(F.lit(0), num_buckets - 1)
    salted = (
        df.join(hot_keys, join_key, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated = (
        lookup_df.join(hot_keys, join_key, "left")
        .withColumn("_salt", F.explode(all_salts))
        .drop("_salts")
    )
    return salted.join(replicated, [join_key, "_salt"], "left").drop("_salt")


def deduplicate_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep one row per key in a batch or streaming DataFrame.

    Spark deduplicates map-side before a batch shuffle, but not for a stream, where all duplicates
    of a row would reach the same task. Streams are therefore deduplicated per Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                batch.select(key_cols).append_column("_row", np.arange(len(batch)))
            )
            first_rows = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    prededuplicated = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return prededuplicated.dropDuplicates(key_cols)


def deduplicate_hot_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep one row per hot key so that its duplicates cannot skew a later shuffle.

    Other keys keep all their rows, to be deduplicated by that shuffle. Counting reads only the
    key columns, and a DataFrame without hot keys is returned unchanged.
    """
    key_counts = df.groupBy(key_cols).agg(F.count("*").alias("_copies"))
    frequent_keys = key_counts.filter(F.col("_copies") > _HOT_KEY_MIN_ROWS)
    if frequent_keys.isEmpty():
        return df
    top_keys = frequent_keys.orderBy(F.desc("_copies")).limit(_MAX_SALTED_KEYS)
    hot_keys = F.broadcast(checkpoint(top_keys.select(key_cols)))
    deduplicated = df.join(hot_keys, key_cols, "left_semi").dropDuplicates(key_cols)
    return (
        df.join(hot_keys, key_cols, "left_anti")
        .unionByName(deduplicated)
        .select(df.columns)
    )


def cluster_by_archive(df: DataFrame) -> DataFrame:
    """Range-partition evenly by file order, combining small archives and splitting large ones."""
    # A partition with many small archives is slow to write, so use more partitions than cores.
    num_partitions = max(
        estimate_partition_count(df), 2 * get_core_count(df.sparkSession)
    )
    sort_cols = [
        name for name in ("archive_name", "record_idx", "page_id") if name in df.columns
    ]
    return df.repartitionByRange(num_partitions, *sort_cols)


def split_into_chunks(
    df: DataFrame, chunk_size: int, sort_cols: list[str]
) -> Iterator[DataFrame]:
    """Split a file or archive listing into consecutive chunks. Always yields at least one."""
    row_count = df.count()
    if row_count <= chunk_size:
        yield df
        return
    # These IDs follow the sort order but are not consecutive, which avoids a single-task sort.
    indexed = checkpoint(
        df.orderBy(sort_cols).withColumn("_place", F.monotonically_increasing_id())
    )
    last_id = -1
    for _ in range(0, row_count, chunk_size):
        chunk = checkpoint(
            indexed.filter(F.col("_place") > last_id)
            .orderBy("_place")
            .limit(chunk_size)
        )
        last_id = chunk.agg(F.max("_place")).first()[0]
        yield chunk.drop("_place")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a narrow table and hint a broadcast join if it is small, or a shuffle join if not."""
    keys = checkpoint(keys)
    return (
        F.broadcast(keys)
        if keys.count() <= _MAX_BROADCAST_KEYS
        else disable_broadcast(keys)
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table whose size Spark would underestimate.

    Spark estimates the size of a file listing, and of any data read through it, from the few
    folder names that the listing was generated from.
    """
    return df.hint("merge")
