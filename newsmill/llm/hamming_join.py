"""A distributed binary-trie self-join of 64-bit fingerprints by Hamming distance.

The distance threshold prunes nothing near the root of a trie, so every subtree would have to be
compared with most others. The bits are therefore split into blocks, some of which must match
exactly in any pair within the threshold. One trie is built per combination of matching blocks, with
those blocks as its top levels. Each close pair then shares a subtree in at least one trie, so
subtrees can be joined in separate tasks.

A skewed subtree that is too large for one task, such as a large cluster of near-duplicates, is
split into runs of consecutive keys. The same traversal then finds the pairs of runs that may
contain a close pair, and each pair of runs becomes a task.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm._columns import int_divide
from newsmill.llm._trie import Trie
from newsmill.llm.components import union_sets
from newsmill.llm.prefix_sums import with_offsets
from newsmill.partitioning import broadcast_if_small
from newsmill.session import get_shuffle_partitions
from newsmill.workspace import checkpoint, ship_package

KEYS_PER_TASK = 1 << 16

# Target average number of keys per subtree (joined in one call) and per shuffle partition.
_KEYS_PER_SUBTREE = 1 << 12
_KEYS_PER_PARTITION = 1 << 20
# Add blocks while more keys than this share an exact-match prefix, up to _MAX_TRIES tries.
_KEYS_PER_PREFIX = 1 << 8
_MAX_TRIES = 128


@dataclass(frozen=True)
class _Tries:
    """The bit permutation of each trie, for fingerprints split into ``blocks`` blocks."""

    blocks: int
    max_distance: int

    @classmethod
    def for_count(cls, count: int, max_distance: int) -> "_Tries":
        tries = cls(max_distance + 1, max_distance)
        while count >> tries.exact_bits > _KEYS_PER_PREFIX:
            candidate = cls(tries.blocks + 1, max_distance)
            if len(candidate.leading_blocks) > _MAX_TRIES:
                break
            tries = candidate
        return tries

    @property
    def leading_blocks(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.blocks), self.blocks - self.max_distance))

    @property
    def exact_bits(self) -> int:
        """The number of leading bits on which a close pair matches in at least one trie."""
        return (self.blocks - self.max_distance) * (64 // self.blocks)

    def keys(self, fingerprint: Column) -> Column:
        """Return an array with the permuted fingerprint for each trie."""
        return F.array(
            [self._key(fingerprint, leading) for leading in self.leading_blocks]
        )

    def _key(self, fingerprint: Column, leading: tuple[int, ...]) -> Column:
        key, shift = F.lit(0).cast("long"), 64
        for block in [*leading, *(n for n in range(self.blocks) if n not in leading)]:
            low = 64 * block // self.blocks
            high = 64 * (block + 1) // self.blocks
            bits = F.shiftrightunsigned(
                F.shiftleft(fingerprint, 64 - high), 64 - high + low
            )
            shift -= high - low
            key = key.bitwiseOR(F.shiftleft(bits, shift))
        return key


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, keys_per_task: int = KEYS_PER_TASK
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all close pairs.

    Each task emits at most one edge per key rather than every close pair. The ``fingerprint``
    column must be distinct, non-null, and cheap to read several times.

    Args:
        max_distance: Maximum Hamming distance of a close pair, from 0 to 63.
        keys_per_task: Size of the runs that an oversized subtree is split into. It only affects how
            the work is partitioned, never the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    spark = fingerprints.sparkSession
    count = fingerprints.count()
    ship_package(spark)
    tries = _Tries.for_count(count, max_distance)
    num_partitions = max(
        get_shuffle_partitions(spark),
        count * len(tries.leading_blocks) // _KEYS_PER_PARTITION,
    )
    depth = min(max(1, (count // _KEYS_PER_SUBTREE).bit_length()), tries.exact_bits)
    permuted_keys = F.posexplode(tries.keys(F.col("fingerprint"))).alias("trie", "key")
    subtree = F.shiftrightunsigned("key", 64 - depth) * _MAX_TRIES + F.col("trie")
    keys = fingerprints.select("fingerprint", permuted_keys)
    keys = keys.select("fingerprint", "key", subtree.alias("subtree"))

    subtree_sizes = keys.groupBy("subtree").count()
    skewed = subtree_sizes.filter(F.col("count") > keys_per_task).select("subtree")
    tasks = keys.withColumn("runs", F.array().cast("array<bigint>"))
    if skewed.count():
        skewed = broadcast_if_small(skewed)
        split_tasks = _expand_run_pairs(
            keys.join(skewed, "subtree", "left_semi"),
            tries,
            keys_per_task,
            num_partitions,
        )
        tasks = tasks.join(skewed, "subtree", "left_anti").unionByName(split_tasks)

    def build_edges(group: pa.Table) -> pa.Table:
        order = np.argsort(trie_keys := _to_uint64(group["key"]))
        trie_keys = trie_keys[order]
        vertices = group["fingerprint"].to_numpy()[order]
        roots = np.arange(len(trie_keys))
        for a, b in Trie(trie_keys, trie_keys, ~trie_keys).close_pairs(
            tries.exact_bits, max_distance, roots
        ):
            union_sets(roots, a, b)
        is_linked = roots != np.arange(len(trie_keys))
        return pa.table({"a": vertices[roots[is_linked]], "b": vertices[is_linked]})

    grouped = tasks.repartition(num_partitions, "subtree", "runs").groupBy(
        "subtree", "runs"
    )
    return grouped.applyInArrow(build_edges, "a bigint, b bigint")


def _expand_run_pairs(
    keys: DataFrame, tries: _Tries, keys_per_task: int, num_partitions: int
) -> DataFrame:
    """Replicate each key of a skewed subtree once per pair of ``runs`` it must be joined in."""

    def find_run_pairs(runs: pa.Table) -> pa.Table:
        runs, run_ids = runs.sort_by("run"), np.arange(len(runs))
        trie = Trie(*(_to_uint64(runs[name]) for name in ("first", "ones", "zeros")))
        pair_batches = trie.close_pairs(tries.exact_bits, tries.max_distance, run_ids)
        pairs = np.vstack(
            [np.zeros((0, 2), np.int64), *map(np.column_stack, pair_batches)]
        )
        # A pair's task also self-joins both runs, so only unpaired runs need a task of their own.
        tasks = [*pairs.tolist(), *np.setdiff1d(run_ids, pairs)[:, None].tolist()]
        return pa.table(
            {"subtree": pa.repeat(runs["subtree"][0], len(tasks)), "runs": tasks}
        )

    # All keys in a subtree share the sign bit, so their signed order matches the trie order.
    indexed_keys = with_offsets(keys, F.lit(1), ["subtree"], ["key"], num_partitions)
    run = int_divide(F.col("offset"), F.lit(keys_per_task)).alias("run")
    keys_with_run = checkpoint(indexed_keys.select(*keys.columns, run))
    runs = keys_with_run.groupBy("subtree", "run").agg(
        F.min("key").alias("first"),
        F.bit_and("key").alias("ones"),
        F.bitwise_not(F.bit_or("key")).alias("zeros"),
    )
    pairs = runs.groupBy("subtree").applyInArrow(
        find_run_pairs, "subtree bigint, runs array<bigint>"
    )
    run_tasks = pairs.withColumn("run", F.explode("runs"))
    return keys_with_run.join(broadcast_if_small(run_tasks), ["subtree", "run"]).drop(
        "run"
    )


def _to_uint64(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
