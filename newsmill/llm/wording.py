"""Word and character trigram frequency features, based on a corpus of trusted texts.

Both kinds of n-gram are counted in hash buckets. Scoring a text against counts that include it
would leak its own words and inflate its score. The trusted texts are therefore split into two
folds by text hash, and every text is scored out of fold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from newsmill.llm._batches import iter_utf8_bytes, iter_word_blocks
from newsmill.partitioning import repartition_if_small
from newsmill.session import get_core_count
from newsmill.workspace import ship_package

WORDING_FEATURES = (
    "unseen_words",
    "word_surprisal",
    "unseen_trigrams",
    "trigram_surprisal",
)
MAX_EXAMPLES = 20_000

_HASH_BUCKET_BITS = 19
# Indexed by fold, n-gram kind (words, then trigrams) and hash bucket.
_COUNTS_SHAPE = (2, 2, 1 << _HASH_BUCKET_BITS)
# An arbitrary large odd multiplier that distributes trigrams across the buckets.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_CHARACTERS = 1 << 20


@dataclass(frozen=True)
class NgramModel:
    """Hashed n-gram counts for a corpus, each quantized to its bit length."""

    levels: np.ndarray

    def measure(self, text: bytes) -> list[float]:
        """Compute the case-insensitive ``WORDING_FEATURES`` over the full text.

        For words and for trigrams, the features are the unseen fraction and the mean surprisal.
        Surprisal ranges from 0 for the most frequent n-grams to 1 for unseen ones.
        """
        other_fold = 1 - _assign_fold(text)
        histograms = np.zeros((2, 64))
        for kind, buckets in _hash_ngrams(text):
            histograms[kind] += np.bincount(
                self.levels[other_fold, kind][buckets], minlength=64
            )
        fractions = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
        surprisal = (fractions * self._surprisal[other_fold]).sum(axis=1)
        return [fractions[0, 0], surprisal[0], fractions[1, 0], surprisal[1]]

    @cached_property
    def _surprisal(self) -> np.ndarray:
        return 1 - np.arange(64) / np.maximum(self.levels.max(axis=2, keepdims=True), 1)


def fit_ngram_model(
    documents: DataFrame, trusted_ids: DataFrame, max_examples: int = MAX_EXAMPLES
) -> NgramModel:
    """Count words and trigrams over the full text of the documents with a trusted ``doc_id``.

    Args:
        max_examples: Maximum number of trusted ids to use, sampled by hash. Only the sampled ids
            are broadcast, so the join does not shuffle any text.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTS_SHAPE, np.int64)
        for batch in batches:
            for text in iter_utf8_bytes(batch["text"]):
                fold_counts = counts[_assign_fold(text)]
                for kind, buckets in _hash_ngrams(text):
                    np.add.at(fold_counts[kind], buckets, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = repartition_if_small(documents.select("doc_id", "text")).join(
        F.broadcast(ids), "doc_id", "left_semi"
    )
    partial_counts = texts.coalesce(get_core_count(spark)).mapInArrow(
        count_ngrams, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    levels = np.zeros(_COUNTS_SHAPE, np.uint8)
    levels.flat[totals["cell"].to_numpy()] = np.frexp(totals["count"].to_numpy())[1]
    return NgramModel(levels)


def _assign_fold(text: bytes) -> int:
    return xxh3_64_intdigest(text) & 1


def _hash_ngrams(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the hash buckets of a text's words (kind 0) and trigrams (kind 1) in chunks."""
    shift = np.uint64(64 - _HASH_BUCKET_BITS)
    overlap = ""
    for block in iter_word_blocks(text):
        lowered = block.decode(errors="replace").lower()
        words = lowered.encode().split()
        yield 0, np.fromiter(
            map(xxh3_64_intdigest, words), np.uint64, len(words)
        ) >> shift
        lowered = overlap + lowered
        for start in range(0, len(lowered), _CHUNK_CHARACTERS):
            chunk = lowered[start : start + _CHUNK_CHARACTERS + 2]
            codepoints = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(
                np.uint64
            )
            yield 1, (
                codepoints[:-2] << 42 | codepoints[1:-1] << 21 | codepoints[2:]
            ) * _HASH_MULTIPLIER >> shift
        overlap = lowered[-2:]
