"""Distributed prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmill.partitioning import broadcast_if_small
from newsmill.workspace import checkpoint

# Rough upper bound on the size of narrow rows (ids, keys and sizes) relative to the full documents.
NARROW_RANGE_FRACTION = 1 / 16


def with_offsets(
    df: DataFrame,
    size: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    num_partitions: int,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` within each group.

    A plain window function would sort each group in a single task. Instead, the rows are
    range-partitioned so that a large group spans many tasks. Each partition computes a local running
    total and adds the total of the preceding partitions. ``group_cols`` must not contain nulls, and
    ``order_cols`` should leave no ties between distinct rows. The input is read twice, so it should
    be narrow.
    """
    partitioned = df.repartitionByRange(num_partitions, *group_cols, *order_cols)
    # Range boundaries are sampled, so checkpoint to give both reads the same partitions.
    partitioned = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    key_cols = [*group_cols, "_range"]
    totals = partitioned.groupBy(*key_cols).agg(F.sum(size).alias("_total"))
    running_total = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    base_offsets = totals.select(
        *key_cols, (running_total - F.col("_total")).alias("_base")
    )
    local_window = (
        Window.partitionBy(*key_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (F.col("_base") + F.sum(size).over(local_window) - size).alias("offset")
    joined = partitioned.join(broadcast_if_small(base_offsets), key_cols).repartition(
        num_partitions, *key_cols
    )
    return joined.select(*df.columns, offset)
