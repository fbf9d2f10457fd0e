"""Streaming jobs over the live log of model calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.operators.answers import attach_answers, count_batch_items
from newsmill.operators.label_reports import summarize_scoring_health
from newsmill.streaming.job import (
    StreamJob,
    read_epochs,
    create_output_folder,
    write_epoch,
)
from newsmill.workspace import checkpoint

# Batch ids increase over time, so a micro-batch touches only a few inbox buckets.
_IDS_PER_BUCKET = 1 << 16
_NUM_BUCKETS = 1024


def join_answer_streams(
    items_df: DataFrame, replies_df: DataFrame, out_dir: str
) -> StreamJob[DataFrame]:
    """Incrementally maintain ``attach_answers`` over all input in ``<out_dir>/answers``.

    A scoring batch has no completion signal, and a late item can turn a valid batch into a failed
    one. A stream-stream join cannot retract rows, so events are staged in ``<out_dir>/inbox`` and
    each micro-batch recomputes the batches it affects. The latest result for a batch, even one
    without answers, supersedes all earlier ones. The inbox is partitioned by batch id range, so a
    late event requires reading only its own bucket.
    """
    spark = items_df.sparkSession
    inbox_path, table_path = (
        create_output_folder(spark, out_dir, name) for name in ("inbox", "answers")
    )
    event_stream_df = items_df.select("batch_id", "slot", "page_id").unionByName(
        replies_df.select("batch_id", "reply_body", "answered_at"),
        allowMissingColumns=True,
    )

    def compute_answers(events_df: DataFrame) -> DataFrame:
        return attach_answers(
            events_df.filter(F.isnotnull("slot")), events_df.filter(F.isnull("slot"))
        )

    def read_inbox(buckets: list[int]) -> DataFrame:
        reader = spark.read.schema(event_stream_df.schema).option(
            "basePath", inbox_path
        )
        return reader.parquet(*(f"{inbox_path}/bucket={bucket}" for bucket in buckets))

    def process_batch(new_events_df: DataFrame, epoch_id: int) -> None:
        bucket = F.pmod(F.expr(f"batch_id div {_IDS_PER_BUCKET}"), F.lit(_NUM_BUCKETS))
        buckets = new_events_df.agg(F.collect_set(bucket)).first()[0]
        if not buckets:
            return
        bucketed_df = new_events_df.withColumns(
            {"bucket": bucket, "epoch": F.lit(epoch_id)}
        )
        writer = bucketed_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(inbox_path, mode="overwrite", partitionBy=["bucket", "epoch"])
        events_df = read_inbox(buckets)
        affected_ids_df = (
            events_df.filter(F.col("epoch") == epoch_id).select("batch_id").distinct()
        )
        answers_df = compute_answers(
            events_df.join(affected_ids_df, "batch_id", "left_semi")
        )
        write_epoch(
            answers_df.unionByName(affected_ids_df, allowMissingColumns=True),
            table_path,
            epoch_id,
        )

    def read_latest_answers() -> DataFrame:
        versions_df = read_epochs(spark, table_path, compute_answers(read_inbox([])))
        latest_epochs_df = versions_df.groupBy("batch_id").agg(
            F.max("epoch").alias("epoch")
        )
        answers_df = versions_df.filter(F.isnotnull("slot"))
        return answers_df.join(
            latest_epochs_df, ["batch_id", "epoch"], "left_semi"
        ).drop("epoch")

    return StreamJob(
        spark,
        event_stream_df.writeStream.foreachBatch(process_batch),
        out_dir,
        read_latest_answers,
    )


def track_scoring_health(
    items_df: DataFrame, replies_df: DataFrame, out_dir: str
) -> StreamJob[DataFrame]:
    """Maintain daily counts of failed batches and lost pages in ``<out_dir>/days``.

    ``items_df`` is static and is aggregated once. The result has only one row per day, so each
    micro-batch overwrites it in full.
    """
    spark = replies_df.sparkSession
    daily_df = summarize_scoring_health(
        checkpoint(count_batch_items(items_df)), replies_df
    )
    table_path = create_output_folder(spark, out_dir, "days")
    writer = daily_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_df.write.parquet(table_path, mode="overwrite")
    )
    return StreamJob(
        spark,
        writer,
        out_dir,
        lambda: spark.read.schema(daily_df.schema).parquet(table_path),
    )
