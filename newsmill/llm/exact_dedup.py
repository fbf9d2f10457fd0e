"""Skew-resistant exact deduplication using only built-in Spark functions.

Texts are duplicates if their SHA-256 digests match after removing all ASCII whitespace. The
canonical row of each group is the one with the most characters, with ties broken by the smallest
``doc_id``.

A Misra-Gries summary finds candidate heavy hitters among the digests, and an exact count verifies
them and selects their canonical rows. These are broadcast, so duplicates of a frequent text are
resolved map-side. Only the remaining rows are shuffled by digest, and none of their groups exceeds
the fraction ``support`` of the table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmill.llm._removal import remove_rows, row_identity
from newsmill.partitioning import repartition_if_small
from newsmill.session import get_core_count
from newsmill.workspace import checkpoint

# Fraction of rows above which a text is a heavy hitter. This is the minimum that freqItems allows.
MIN_SUPPORT = 1e-4

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_exact_duplicates(
    documents: DataFrame, support: float = MIN_SUPPORT
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Null, empty and blank texts are all considered equal. Identical rows count as duplicates, and
    exactly one row per group is ``kept``. Very long texts are hashed in full, other columns are
    ignored, and empty input returns no rows. Texts are read once, and only their digests are
    shuffled.

    Args:
        support: The fraction of rows above which a digest is a heavy hitter, at least 0.0001. At
            most ``1 / support`` canonical rows are broadcast.
    """
    digests = _compute_digests(documents)
    return _assign_canonical_rows(
        digests, _find_heavy_hitters(digests, support)
    ).select(
        F.col("rank.identity.doc_id"),
        F.col("winner.identity.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("winner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, support: float = MIN_SUPPORT
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns.

    Canonical rows are selected from the digests. Nearly all of them, and all duplicates of heavy
    hitters, are then resolved map-side, so only the texts of the remaining duplicates are shuffled.
    """
    digests = _compute_digests(documents)
    heavy_hitters = _find_heavy_hitters(digests, support)
    is_canonical = F.col("identity") == F.col("winner.identity")
    duplicates = _assign_canonical_rows(digests, heavy_hitters).filter(
        F.col("rank") != F.col("winner")
    )

    def drop_heavy_hitter_duplicates(df: DataFrame) -> DataFrame:
        joined = df.select("*", _text_digest("row.text")).join(
            heavy_hitters, "digest", "left"
        )
        return joined.filter(F.isnull("winner") | is_canonical).select(df.columns)

    candidates = duplicates.select("rank.identity", "winner").withColumn(
        "stays", is_canonical
    )
    return remove_rows(documents, candidates, drop_heavy_hitter_duplicates)


def _compute_digests(documents: DataFrame) -> DataFrame:
    """Compute each row's ``digest`` and a ``rank`` sort key that puts the canonical row first."""
    negated_length = (-F.zeroifnull(F.length("text"))).alias("shortness")
    # The serial number breaks ties between identical rows.
    rank = F.struct(
        negated_length, row_identity(), F.monotonically_increasing_id().alias("serial")
    )
    texts = repartition_if_small(documents.select("doc_id", "text"))
    return checkpoint(texts.select(_text_digest("text"), rank.alias("rank")))


def _text_digest(column: str) -> Column:
    text = F.coalesce(column, F.lit(""))
    for char in _WHITE_SPACE:
        text = F.replace(text, F.lit(char))
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _assign_canonical_rows(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Add the canonical row's rank (``winner``) and the ``group_size`` for each row's digest."""
    joined = digests.join(heavy_hitters, "digest", "left")
    digest_window = Window.partitionBy("digest")
    infrequent = joined.filter(F.isnull("winner")).withColumns(
        {
            "winner": F.min("rank").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return joined.filter(F.isnotnull("winner")).unionByName(infrequent)


def _find_heavy_hitters(digests: DataFrame, support: float) -> DataFrame:
    """Return ``digest``, ``winner`` and ``group_size`` per heavy hitter, with a broadcast hint."""
    # freqItems is Spark's Misra-Gries summary. A single task merges the summaries of all
    # partitions, so coalesce to one partition per core.
    hex_digests = digests.select(F.hex("digest").alias("name")).coalesce(
        get_core_count(digests.sparkSession)
    )
    summary = hex_digests.freqItems(["name"], support).select(
        F.explode("name_freqItems").alias("name")
    )
    candidates = F.broadcast(summary.select(F.unhex("name").alias("digest")))
    candidate_counts = (
        digests.join(candidates, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("rank").alias("winner"), F.count("*").alias("group_size"))
    )
    heavy_hitters = candidate_counts.filter(
        F.col("group_size") > max(1, support * digests.count())
    )
    return F.broadcast(checkpoint(heavy_hitters))
