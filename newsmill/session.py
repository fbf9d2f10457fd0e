"""Spark session configuration tuned for tables that store full web pages."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Options that must be set before the session starts.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let micro-batches and retries reuse Spark's codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Defaults that apply unless the cluster or the caller overrides them.
RECOMMENDED_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    # A page can be a megabyte in size, so default-sized batches would not fit in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_STREAM_BYTES_PER_CORE = 2 << 30
_TABLE_RELATION_NODES = ("LogicalRelation", "HiveTableRelation")
_UNKNOWN_BYTES = 1 << 62


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended options plus ``options``. Other sessions work too."""
    config = {**STARTUP_OPTIONS, **(options or {})}
    spark = SparkSession.builder.appName("newsmill").config(map=config).getOrCreate()
    _set_default_options(spark, RECOMMENDED_OPTIONS)
    return spark


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL options, skipping any that are already set on the session."""
    applied_keys = _set_default_options(spark, options)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution will not resize."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or get_core_count(spark)
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per input partition in a file scan."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_scanned_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's source tables, ignoring those of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    sizes = (
        n.computeStats().sizeInBytes()
        for n in nodes
        if n.nodeName() in _TABLE_RELATION_NODES
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def get_hadoop_option(spark: SparkSession, key: str) -> str | None:
    """Return a value from the cluster's Hadoop configuration."""
    return spark.sparkContext._jsc.hadoopConfiguration().get(key)


def get_listing_options(spark: SparkSession) -> dict[str, str]:
    """Return options that limit parallel file listing to one task per core, not one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_core_count(spark)
        )
    }


def get_file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return options for streaming files from a landing folder and its subfolders."""
    return {
        "recursiveFileLookup": "true",
        # By default Spark skips files a week older than the newest, which can drop late arrivals.
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": str(get_core_count(spark) * _STREAM_BYTES_PER_CORE),
    }


def _set_default_options(spark: SparkSession, options: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    return unset_keys
