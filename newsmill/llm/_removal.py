"""Remove the rows listed in a narrow key table without shuffling the text of the other rows."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm._columns import id_sort_keys, row_struct
from newsmill.partitioning import broadcast_if_small
from newsmill.workspace import checkpoint

# Maximum Bloom filter size in 64-bit words. The false positive rate stays low up to about
# 30 million candidates.
MAX_FILTER_WORDS = 1 << 22

_CANDIDATES_PER_BLOOM_WORD = 4
_BLOOM_BITS_PER_CANDIDATE = 4


def row_identity() -> Column:
    """Return a row key shared only by duplicate rows. It sorts by ``doc_id``, nulls last."""
    return F.struct(*id_sort_keys(), F.xxhash64("text").alias("text_hash")).alias(
        "identity"
    )


def remove_rows(
    documents: DataFrame,
    candidates: DataFrame,
    prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Keep one row per candidate ``identity`` where ``stays`` is true, and drop other candidates.

    All remaining rows are kept, so duplicate rows must be listed as candidates. A broadcast Bloom
    filter of bounded size lets nearly all non-candidates bypass the shuffle. Only its hits are
    shuffled for an exact join, and each task emits just one copy of a duplicate row. Exceeding the
    filter's capacity causes more false positives but never changes the result.

    Args:
        prefilter: Optionally drops rows marked for removal before the shuffle. It receives a
            DataFrame with ``identity`` and ``row`` columns.
    """
    candidates = checkpoint(candidates.select("identity", "stays").distinct())
    words = min(MAX_FILTER_WORDS, candidates.count() // _CANDIDATES_PER_BLOOM_WORD + 1)
    word_index, mask = _bloom_filter_position(words)
    bloom_filter = F.broadcast(
        candidates.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    )
    rows = documents.select(row_identity(), row_struct()).select("*", word_index)
    joined = rows.join(bloom_filter, "word", "left")
    is_hit = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    hits = prefilter(joined.filter(is_hit).select("identity", "row")).dropDuplicates(
        ["identity"]
    )
    keys_to_drop = broadcast_if_small(candidates.filter(~F.col("stays")))
    retained_hits = hits.join(keys_to_drop, "identity", "left_anti")
    return joined.filter(~is_hit).select("row.*").union(retained_hits.select("row.*"))


def _bloom_filter_position(words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for an ``identity``."""
    key_hash = F.xxhash64("identity")
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63)
        for n in range(_BLOOM_BITS_PER_CANDIDATE)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _BLOOM_BITS_PER_CANDIDATE), F.lit(words)
    )
    return word_index.alias("word"), reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
