"""Sample sources to target weights, with exact word budgets.

Every document gets a pseudo-random sort key. Each source is range-partitioned and sorted by that
key, and prefix sums of the word counts locate the cutoff where its budget is exhausted. A budget
larger than the source is filled with full epochs first. The result depends only on the rows and the
seed, not on the partitioning or row order of the input.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm._columns import int_divide, text_or_empty, row_struct
from newsmill.llm.prefix_sums import NARROW_RANGE_FRACTION, with_offsets
from newsmill.partitioning import (
    broadcast_if_small,
    estimate_partition_count,
    repartition_if_small,
)
from newsmill.session import get_core_count
from newsmill.workspace import checkpoint

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class Mixture:
    """Configuration of a data mixture. Sizes are in words, delimited by ASCII whitespace.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get 0. Or a list of weights
            assigned round-robin to the sources in code point order, with the null source last.
        share: Size of the output, as a multiple of the corpus size.
        max_epochs: Maximum number of passes over a source. Any resulting shortfall is redistributed
            among the other sources in proportion to their weights.
        seed: Determines which documents are sampled for a source's final, partial epoch.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def plan_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many words the mixture samples from each row.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, the number of words
    ``taken`` including repeats, and ``source``. Per source, ``taken`` sums to the rounded target.
    Null is treated as a separate source, duplicate rows are separate documents, and a null or blank
    text has size 0. A long text is counted in full and may be partially sampled. Other columns are
    ignored, and empty input returns no rows. Texts are read once, and only sizes are shuffled.
    """
    plan = _allocate_words(documents, mixture)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_documents(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row, with all its columns, as many times as :func:`plan_mixture` samples it.

    In each source, the copy that exhausts the budget has its ``text`` truncated after the last
    sampled word. Rows without words are dropped. Texts are not shuffled, because a row's key alone
    determines which side of its source's cutoff it falls on.
    """
    cutoffs = broadcast_if_small(_find_cutoffs(_allocate_words(documents, mixture)))
    keyed = documents.filter(F.col("text").rlike(_WORD)).select(
        *_ordering_columns(mixture.seed), row_struct()
    )
    before_cutoff = F.col("key") < F.col("cut_key")
    at_cutoff = F.col("key") == F.col("cut_key")
    has_ties = F.col("cut_rows") > 1
    joined = keyed.join(cutoffs, "origin").filter(~(at_cutoff & has_ties))
    if not cutoffs.filter(has_ties).isEmpty():
        # Duplicate rows share a key. If the cutoff falls among them, keep one to represent them all.
        duplicates = keyed.join(cutoffs.filter(has_ties), "origin").filter(at_cutoff)
        joined = joined.unionByName(duplicates.dropDuplicates(["origin"]))
    full_copies = F.when(at_cutoff, F.col("cut_copies")).otherwise(
        F.col("epochs") + before_cutoff.cast("long")
    )
    copies = full_copies + (at_cutoff & (F.col("cut_words") > 0)).cast("long")
    repeated = joined.filter(copies > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), copies))
    )
    prefix_pattern = F.format_string(f"^(?:{_SPACE}*+{_WORD}++){{%d}}+", "cut_words")
    truncated = F.col("row").withField(
        "text", F.regexp_substr("row.text", prefix_pattern)
    )
    row = F.when(F.col("copy") > full_copies, truncated).otherwise(F.col("row"))
    return repeated.select(row.alias("row")).select("row.*")


def _ordering_columns(seed: int) -> list[Column]:
    """Return the source, wrapped in a struct for null-safe joins, and a seeded sort key."""
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    return [F.struct("source").alias("origin"), key.alias("key")]


def _allocate_words(documents: DataFrame, mixture: Mixture) -> DataFrame:
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(f"{_WORD}+")).cast("long").alias("size")
    )
    texts = repartition_if_small(documents.select("doc_id", "text", "source"))
    doc_sizes = checkpoint(
        texts.select("doc_id", *_ordering_columns(mixture.seed), word_count)
    )
    sources = checkpoint(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    budgets = _compute_budgets(_assign_weights(sources, mixture.weights), mixture)
    order_cols = ["key", "doc_id", "size"]
    num_partitions = estimate_partition_count(documents, NARROW_RANGE_FRACTION)
    doc_offsets = with_offsets(
        doc_sizes, F.col("size"), ["origin"], order_cols, num_partitions
    )
    last_epoch_words = F.least(
        F.greatest(F.col("remainder") - F.col("offset"), F.lit(0)), "size"
    )
    words_taken = F.col("epochs") * F.col("size") + last_epoch_words
    return doc_offsets.join(broadcast_if_small(budgets), "origin").withColumn(
        "taken", words_taken
    )


def _assign_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    num_partitions = get_core_count(sources.sparkSession)
    indexed = with_offsets(
        sources, F.lit(1), [], [source.asc_nulls_last()], num_partitions
    )
    cycled_weight = F.lit(list(map(float, weights)))[
        (F.col("offset") % len(weights)).cast("int")
    ]
    return checkpoint(indexed.select(*sources.columns, cycled_weight.alias("weight")))


def _compute_budgets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and ``remainder`` words."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(mixture.max_epochs)
    # Water-filling: increase the words per unit of weight until no more sources reach their cap.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped <= prev_num_capped:
            break
        words_per_weight = (
            mixture.share * total_words - capped_words
        ) / uncapped_weight
        prev_num_capped = num_capped
    budget = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    targets = sources.withColumn("target", F.least(weight * words_per_weight, cap))
    return targets.withColumns(
        {"epochs": int_divide(budget, size), "remainder": budget % size}
    )


def _find_cutoffs(plan: DataFrame) -> DataFrame:
    """Return each non-empty source's cutoff key, with the full copies and extra words taken there."""
    offset = F.col("offset")
    remainder = F.col("remainder")
    boundaries = plan.filter(
        (offset <= remainder) & (remainder < offset + F.col("size"))
    )
    cutoff_rows = plan.join(
        broadcast_if_small(boundaries.select("origin", "key")), ["origin", "key"]
    )
    words_taken, size = F.sum("taken"), F.max("size")
    return cutoff_rows.groupBy("origin", "epochs", F.col("key").alias("cut_key")).agg(
        F.count("*").alias("cut_rows"),
        int_divide(words_taken, size).alias("cut_copies"),
        (words_taken % size).alias("cut_words"),
    )
