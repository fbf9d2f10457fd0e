"""Reports on validation progress, label quality and label distribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmill.functions.markup import extract_clean_text
from newsmill.functions.messages import http_body, http_head, http_status
from newsmill.functions.names import url_host
from newsmill.functions.prompts import LABELS, MAX_MODEL_TEXT_BYTES
from newsmill.functions.text import byte_length
from newsmill.operators.answers import parse_replies, with_outcome
from newsmill.operators.records import (
    RECORD_KEY,
    deduplicate_records,
    filter_responses_with_body,
)
from newsmill.operators.scoring import classify_pages
from newsmill.operators.texts import (
    deduplicate_pages,
    extract_full_texts,
    extract_model_texts,
    truncate_text,
)
from newsmill.rules import CleanRules
from newsmill.scorers import Scorer
from newsmill.session import get_core_count
from newsmill.workspace import checkpoint

_SAMPLE_HASH_RANGE = 2**62


def label_counts() -> list[Column]:
    """Return aggregates that count ``label`` as ``articles``, ``errors`` and ``unknowns``."""
    return [F.count_if(F.col("label") == label).alias(f"{label}s") for label in LABELS]


def validation_funnel(
    pages: DataFrame, items: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count each archive's pages that have text or are truncated, sent, labelled or outstanding."""
    sizes = extract_full_texts(pages).select(
        "page_id", "archive_name", byte_length("text").alias("bytes")
    )
    sent_pages = items.select("page_id").distinct().withColumn("was_sent", F.lit(True))
    has_text = F.col("bytes") > 0
    return (
        deduplicate_pages(sizes)
        .join(sent_pages, "page_id", "left")
        .join(labels.select("page_id", "label"), "page_id", "left")
        .groupBy("archive_name")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(has_text).alias("with_text"),
            F.count_if(F.col("bytes") > MAX_MODEL_TEXT_BYTES).alias("truncated"),
            F.count("was_sent").alias("sent"),
            F.count("label").alias("labelled"),
            F.count_if(has_text & F.isnull("label")).alias("outstanding"),
        )
    )


def label_shares_by_host(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each host's pages by label and compute the share of articles among labelled pages."""
    return (
        deduplicate_pages(pages.select("page_id", url_host("url").alias("host")))
        .join(labels.select("page_id", "label"), "page_id", "left")
        .groupBy("host")
        .agg(
            F.count("*").alias("pages"),
            *label_counts(),
            F.count_if(F.isnull("label")).alias("unlabelled"),
        )
        .withColumn(
            "article_share",
            F.try_divide("articles", F.col("pages") - F.col("unlabelled")),
        )
    )


def label_agreement(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the full confusion matrix of human verdicts and model labels.

    On the diagonal, ``share_of_verdict`` is the recall and ``share_of_model`` is the precision.
    """
    pairs = verdicts.join(labels, "page_id").select(
        "verdict", F.col("label").alias("model_label")
    )
    return _count_label_combinations(pairs, "pages").withColumns(
        {
            "share_of_verdict": _share_of_group("pages", within="verdict"),
            "share_of_model": _share_of_group("pages", within="model_label"),
        }
    )


def labels_by_http_status(
    records: DataFrame, rules: CleanRules, scorer: Scorer
) -> DataFrame:
    """Clean and classify every page in the records, and count the labels per HTTP status.

    Pages without text count as ``no_text``, and those whose model call failed as ``failed``.
    """
    texts = filter_responses_with_body(records).select(
        *RECORD_KEY,
        http_status(http_head("content")).alias("status"),
        extract_clean_text(http_body("content"), rules).alias("text"),
    )
    scored = classify_pages(deduplicate_records(truncate_text(texts)), scorer)
    placeholder_label = F.when(F.isnull("reason"), "no_text").otherwise("failed")
    return (
        scored.groupBy("status", F.coalesce("label", placeholder_label).alias("label"))
        .agg(F.count("*").alias("pages"))
        .withColumn("share", _share_of_group("pages", within="status"))
    )


def estimate_label_shares(
    pages: DataFrame, scorer: Scorer, sample_size: int = 5000
) -> DataFrame:
    """Estimate each label's ``share`` of the pages with text by scoring only a sample."""
    sample = sample_model_texts(pages, sample_size).repartition(
        get_core_count(pages.sparkSession)
    )
    labels = classify_pages(sample, scorer).filter(F.isnotnull("label")).select("label")
    shares = _count_label_combinations(labels, "sampled").withColumn(
        "share", _share_of_group("sampled")
    )
    return shares.filter(F.isnotnull("share"))


def sample_model_texts(pages: DataFrame, size: int) -> DataFrame:
    """Return a uniform, deterministic sample of ``size`` pages with text, or all if fewer exist.

    The pages with the lowest ``page_id`` hashes are selected. Only pages below a hash threshold
    are parsed, and the threshold is raised until enough of them have text.
    """
    hashed_pages = pages.withColumn(
        "lot", F.pmod(F.xxhash64("page_id"), F.lit(_SAMPLE_HASH_RANGE))
    )
    fraction = 1.5 * size / max(pages.count(), 1)
    while True:
        candidates = extract_model_texts(
            hashed_pages.filter(
                F.col("lot") <= int(min(fraction, 1) * _SAMPLE_HASH_RANGE)
            )
        )
        texts = deduplicate_pages(candidates.select("page_id", "lot", "text"))
        sample = checkpoint(texts.orderBy("lot", "page_id").limit(size).drop("lot"))
        if fraction >= 1 or sample.count() == size:
            return sample
        fraction *= 4


def summarize_scoring_health(batch_sizes: DataFrame, replies: DataFrame) -> DataFrame:
    """Count replies, failed replies, and pages scored and lost per UTC day.

    ``batch_sizes`` holds the number of items ``sent`` per batch. ``replies`` may be streaming.
    """
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("answered_at") / 86_400).cast("int")
    )
    is_ok = F.col("outcome") == "ok"
    sent_count = F.col("sent")
    return (
        with_outcome(parse_replies(replies).join(batch_sizes, "batch_id"))
        .groupBy(day.alias("reply_day"))
        .agg(
            F.count("*").alias("replies"),
            F.count_if(~is_ok).alias("failed"),
            F.sum(F.when(is_ok, sent_count).otherwise(0)).alias("pages_scored"),
            F.sum(F.when(is_ok, 0).otherwise(sent_count)).alias("pages_lost"),
        )
    )


def _count_label_combinations(df: DataFrame, count_col: str) -> DataFrame:
    """Count rows by their label columns, filling missing combinations with 0."""
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias(count_col)
    )
    for column in df.columns:
        zero_counts = zero_counts.withColumn(column, F.explode(F.lit(list(LABELS))))
    weighted = df.withColumn(count_col, F.lit(1)).unionByName(zero_counts)
    return weighted.groupBy(*df.columns).agg(F.sum(count_col).alias(count_col))


def _share_of_group(count_col: str, within: str | None = None) -> Column:
    """Divide a count by its group total. Intended for aggregated data with few rows per group."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(within or F.lit(0)))
    )
