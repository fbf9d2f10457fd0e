"""Near-duplicate detection with SimHash.

Each text is ASCII-lowercased and split into words on ASCII whitespace. Its shingles are all word
n-grams of length ``shingle_words``, including duplicates; a shorter text forms a single shingle. A
fingerprint bit is 1 if it is set in the XXH64 hash of more than half of the shingles. Documents
whose fingerprints are within Hamming distance ``max_distance`` share an edge, and each connected
component is a cluster. The edges come from the trie join in :mod:`newsmill.llm.hamming_join`.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from newsmill.llm._batches import iter_utf8_bytes, iter_word_blocks
from newsmill.llm._removal import remove_rows, row_identity
from newsmill.llm.components import connected_components
from newsmill.llm.hamming_join import link_fingerprints
from newsmill.partitioning import look_up, repartition_if_small
from newsmill.tasks import apply_arrow_udf
from newsmill.workspace import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit fingerprint of the full text as a long, or 0 if the text has no words."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_fingerprint(text, shingle_words) for text in iter_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(buffer, "<i8"))

    return apply_arrow_udf(text, fingerprint_batch, pa.int64())


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's smallest id) per row.

    Null, empty and blank texts have fingerprint 0 and are clustered normally. Duplicate rows are
    preserved, and a cluster with only null ids has a null ``component_id``. Texts are read once,
    and fingerprints are deduplicated before the similarity join.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    clusters = _group_fingerprints(fingerprints, max_distance)
    component_ids = clusters.select(
        "fingerprint", F.col("winner.doc_id").alias("component_id")
    )
    clustered = look_up(
        fingerprints.select("identity.doc_id", "fingerprint"),
        component_ids,
        "fingerprint",
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`find_near_duplicates` cluster.

    All columns are preserved, and an empty input gives an empty result. Exactly one row per cluster
    is kept, even if ids are duplicated or null. Clustering uses only the fingerprints, so little
    more than the text of the dropped rows is shuffled.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    clusters = _group_fingerprints(fingerprints, max_distance)
    representatives = clusters.filter("identity = winner").selectExpr(
        "identity", "true as stays"
    )
    flagged = (
        fingerprints.groupBy("identity")
        .count()
        .join(representatives, "identity", "left")
    )
    return remove_rows(
        documents, flagged.fillna({"stays": False}).filter("count > 1 or not stays")
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    texts = repartition_if_small(documents.select("doc_id", "text"))
    return checkpoint(texts.select(row_identity(), fingerprint))


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's minimum ``identity`` and its cluster's representative, ``winner``."""
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    components = components.withColumnRenamed("node", "fingerprint")
    members = checkpoint(distinct.join(components, "fingerprint"))
    representatives = members.groupBy("component").agg(
        F.min("identity").alias("winner")
    )
    assignments = look_up(members.drop("identity"), representatives, "component").drop(
        "component"
    )
    representative = F.coalesce("winner", "identity")
    return distinct.join(assignments, "fingerprint", "left").withColumn(
        "winner", representative
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one block at a time, to avoid holding all words of a long text in memory."""
    words, has_full_shingle = [], False
    for block in iter_word_blocks(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + block.lower().split()
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    if words and not has_full_shingle:
        yield [b" ".join(words)]
