"""Extract text from pages and build the model's prompts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.functions.markup import full_text, page_text
from newsmill.functions.prompts import MAX_MODEL_TEXT_BYTES, build_prompt
from newsmill.functions.text import normalize_text_white_space, truncate_bytes
from newsmill.partitioning import (
    cluster_by_archive,
    deduplicate_by_key,
    deduplicate_hot_keys,
)
from newsmill.prompt_format import PROMPT_END, PROMPT_START


def deduplicate_pages(df: DataFrame) -> DataFrame:
    """Deduplicate by ``page_id``. This shuffles, so drop wide columns first."""
    return deduplicate_by_key(df.withColumn("page_id", _require_page_id()), ["page_id"])


def deduplicate_in_file_order(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and range-partition them by file order, using one shuffle for both."""
    key_cols = ["archive_name", "record_idx", "page_id"]
    prededuplicated = deduplicate_hot_keys(
        pages.withColumn("page_id", _require_page_id()), key_cols
    )
    return cluster_by_archive(prededuplicated).dropDuplicates(key_cols)


def extract_text(pages: DataFrame, separator: str = "") -> DataFrame:
    """Add ``text``: the text nodes of ``html`` with whitespace preserved, or ``''`` if null."""
    return pages.withColumn("text", F.coalesce(page_text("html", separator), F.lit("")))


def normalize_text(texts: DataFrame) -> DataFrame:
    """Collapse and trim Unicode whitespace in ``text``."""
    return texts.withColumn("text", normalize_text_white_space("text"))


def truncate_text(texts: DataFrame, max_bytes: int = MAX_MODEL_TEXT_BYTES) -> DataFrame:
    """Truncate ``text`` to ``max_bytes`` on a character boundary and add ``cut_bytes`` removed."""
    truncated = texts.withColumns(
        {"text": truncate_bytes("text", max_bytes), "cut_bytes": F.octet_length("text")}
    )
    return truncated.withColumn(
        "cut_bytes", (F.col("cut_bytes") - F.octet_length("text")).cast("long")
    )


def drop_empty_text(texts: DataFrame) -> DataFrame:
    """Drop rows whose ``text`` is null or empty."""
    return texts.filter(F.octet_length("text") > 0)


def extract_full_texts(pages: DataFrame) -> DataFrame:
    """Add ``text``: the full text of each page on one line, or ``''`` if it has none."""
    return pages.withColumn("text", F.coalesce(full_text("html"), F.lit("")))


def extract_model_texts(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Add the model input ``text`` and a ``truncated`` flag for text that exceeded the limit.

    Pages without text are dropped, or kept with ``''`` if ``keep_empty`` is set.
    """
    texts = extract_full_texts(pages)
    truncated = truncate_text(texts if keep_empty else drop_empty_text(texts))
    return truncated.withColumn("truncated", F.col("cut_bytes") > 0).drop("cut_bytes")


def build_prompts(
    texts: DataFrame, prefix: str = PROMPT_START, suffix: str = PROMPT_END
) -> DataFrame:
    """Add ``prompt``: ``text`` wrapped in the prefix and suffix of the zero-shot template."""
    return texts.withColumn("prompt", build_prompt("text", prefix, suffix))


def _require_page_id() -> Column:
    # Fail on null IDs, since deduplication would collapse all such pages into one.
    return F.coalesce("page_id", F.raise_error("A page has no page_id"))
