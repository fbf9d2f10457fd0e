"""Restartable streaming jobs and their sink helpers."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newsmill import storage
from newsmill.session import (
    default_options,
    get_listing_options,
    get_shuffle_partitions,
)
from newsmill.sources.results import Result, read_result, with_status
from newsmill.workspace import ship_package

# Late rows must never be dropped, so there is no watermark to evict keys from the state store.
# RocksDB keeps that state on disk and checkpoints only the changes from each micro-batch.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Output = TypeVar("Output")


@dataclass(frozen=True)
class StreamJob(Generic[Output]):
    """A stream and its sink, checkpointed to ``<out_dir>/_checkpoint``.

    The first run permanently fixes the number of state partitions: ``spark.sql.shuffle.partitions``
    if the session sets it, otherwise one per core.

    Attributes:
        spark: The Spark session.
        writer: The stream writer, not yet started.
        out_dir: The job's dedicated output directory on shared storage.
        result: Reads the output written so far.
        audit: Checks all input for problems the stream cannot detect. This scans the full history,
            so it runs once after catching up, and only on demand while the job is running.
    """

    spark: SparkSession
    writer: DataStreamWriter
    out_dir: str
    result: Callable[[], Output]
    audit: Callable[[], None] = lambda: None

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with default_options(self.spark, get_listing_options(self.spark)):
            self._start(availableNow=True).awaitTermination()
        self.audit()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data at the given trigger interval until the query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options) -> StreamingQuery:
        ship_package(self.spark)
        partition_options = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        with default_options(self.spark, _STATE_STORE_OPTIONS | partition_options):
            writer = self.writer.trigger(**trigger_options)
            return writer.start(checkpointLocation=f"{self.out_dir}/_checkpoint")


class PollingJob(StreamJob[Output]):
    """A job on a Python data source, for which Spark has no ``availableNow`` trigger."""

    def catch_up(self) -> None:
        """Run until the source has no new data, then stop."""
        query = self.follow("0 seconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        self.audit()


def create_output_folder(spark: SparkSession, out_dir: str, table_name: str) -> str:
    """Create an output table's directory so that it is readable before any rows are written."""
    table_path = storage.qualify_path(spark, f"{out_dir}/{table_name}")
    storage.create_table_folder(spark, table_path)
    return table_path


def create_append_job(
    df: DataFrame, out_dir: str, table_name: str
) -> StreamJob[Result]:
    """Append a stream to a table exactly once, partitioning rows with a ``reason`` separately."""
    spark = df.sparkSession
    table_path = create_output_folder(spark, out_dir, table_name)
    writer = with_status(df).writeStream.format("parquet").partitionBy("status")
    return StreamJob(
        spark,
        writer.option("path", table_path),
        out_dir,
        lambda: read_result(spark, table_path, df.schema),
    )


def write_epoch(batch_df: DataFrame, table_path: str, epoch_id: int) -> None:
    """Write a micro-batch to its own ``epoch`` partition, so that replays are idempotent."""
    batch_df.write.parquet(f"{table_path}/epoch={epoch_id}", mode="overwrite")


def read_epochs(
    spark: SparkSession, table_path: str, template_df: DataFrame
) -> DataFrame:
    """Read all :func:`write_epoch` output, using the schema of ``template_df`` plus ``epoch``."""
    return spark.read.schema(f"{template_df.schema.toDDL()}, epoch bigint").parquet(
        table_path
    )
