"""Extract labels from the model call log, which records the items sent and replies received."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmill.functions.prompts import (
    LABELS,
    extract_label,
    continuation,
    parse_answers,
)
from newsmill.partitioning import deduplicate_by_key

# Items are aggregated in chunks of 2**10 consecutive slots, regardless of batch size.
_CHUNK_BITS = 10


def count_batch_items(items: DataFrame) -> DataFrame:
    """Count the items ``sent`` in each batch."""
    return items.groupBy("batch_id").agg(F.count_distinct("slot").alias("sent"))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate replies and parse their ``answers`` without echoed prompts. Supports streaming."""
    parsed = replies.select(
        "batch_id",
        "answered_at",
        F.isnotnull("reply_body").alias("has_body"),
        F.transform(parse_answers("reply_body"), continuation).alias("answers"),
    )
    return deduplicate_by_key(parsed, ["batch_id"])


def with_outcome(batches: DataFrame) -> DataFrame:
    """Add ``answered`` and ``outcome`` to batch sizes joined with parsed replies."""
    answer_count = F.array_size("answers").cast("long")
    outcome = (
        F.when(~F.col("has_body").eqNullSafe(True), "no_reply")
        .when(answer_count.isNull(), "bad_body")
        .when(answer_count != F.col("sent"), "wrong_count")
        .otherwise("ok")
    )
    return batches.withColumns({"answered": answer_count, "outcome": outcome})


def check_replies(items: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each batch's ``outcome``: ``no_reply``, ``bad_body``, ``wrong_count`` or ``ok``."""
    return with_outcome(
        count_batch_items(items).join(parse_replies(replies), "batch_id", "left")
    )


def resolve_item_answers(items: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each sent item with its ``answer`` and ``label``, or its batch's failure ``reason``.

    Answers are matched to items in slot order. To avoid aggregating a whole batch into one row,
    each chunk of items is joined to the slice of answers at its offset within the batch.
    """
    chunk = F.zeroifnull(F.shiftright("slot", _CHUNK_BITS)).alias("chunk")
    chunks = items.groupBy("batch_id", chunk).agg(
        F.sort_array(F.collect_set(F.struct("slot", "page_id"))).alias("item")
    )
    batch_window = Window.partitionBy("batch_id")
    offsets = chunks.select(
        "batch_id", "chunk", F.size("item").alias("size")
    ).withColumns(
        {
            "end": F.sum("size").over(batch_window.orderBy("chunk")),
            "sent": F.sum("size").over(batch_window),
        }
    )

    is_ok = F.col("outcome") == "ok"
    answer_slice = F.slice(
        "answers", (F.col("end") - F.col("size") + 1).cast("int"), F.col("size")
    )
    chunk_answers = with_outcome(
        offsets.join(parse_replies(replies), "batch_id", "left")
    ).select(
        "batch_id",
        "chunk",
        "answered_at",
        F.when(is_ok, answer_slice).otherwise(F.array()).alias("answer"),
        F.when(~is_ok, F.col("outcome")).alias("reason"),
    )
    item_answers = chunks.join(chunk_answers, ["batch_id", "chunk"]).select(
        "batch_id", "answered_at", "reason", F.inline(F.arrays_zip("item", "answer"))
    )
    label = extract_label("answer").alias("label")
    return item_answers.select(
        "batch_id", "item.*", "answer", label, "answered_at", "reason"
    )


def attach_answers(items: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the items from :func:`resolve_item_answers` that received an answer."""
    return (
        resolve_item_answers(items, replies).filter(F.isnull("reason")).drop("reason")
    )


def get_latest_labels(answers: DataFrame) -> DataFrame:
    """Return each page's latest label, breaking ties by highest ``batch_id``, then ``slot``."""
    latest = F.max(F.struct("answered_at", "batch_id", "slot", "label")).alias("latest")
    return answers.groupBy("page_id").agg(latest).select("page_id", "latest.*")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each page's latest valid human ``verdict``, breaking ties alphabetically."""
    newest_first = F.struct(
        (-F.unix_micros("reviewed_at")).alias("age"), "review_label"
    )
    valid_reviews = reviews.filter(F.col("review_label").isin(*LABELS))
    return valid_reviews.groupBy("page_id").agg(
        F.min(newest_first)["review_label"].alias("verdict")
    )
