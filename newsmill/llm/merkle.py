"""A Merkle manifest of a dataset: a root hash over all rows, and an inclusion proof for each.

A row's leaf is the SHA-256 of its fields. The leaves of each source are sorted by ``doc_id`` and
hashed in groups of ``fan_out`` until one node remains, the source's subroot. The subroots, sorted
by source, are combined into the root in the same way. Digests are lower-case hex strings, including
when they are the input to another hash.

The tree is split into aligned blocks that span a few levels. A block is one row that stores each of
its levels as a single hex string, so a parent is the hash of a fixed-width substring, and a node's
siblings are the substrings on either side of it. The block roots are the nodes of the next tier.
No task holds more than one block at a time regardless of source size, and only built-in Spark
functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.columns import as_column
from newsmill.llm._columns import int_divide
from newsmill.llm.prefix_sums import NARROW_RANGE_FRACTION, with_offsets
from newsmill.partitioning import look_up, estimate_partition_count
from newsmill.workspace import checkpoint

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HASH_HEX_LENGTH = 64
_EMPTY_PROOF_SQL = "cast(array() as array<struct<left: string, right: string>>)"


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding null fields as ``-`` and others as ``<UTF-8 byte length>:<value>``."""
    parts = []
    for value in (F.col(name).cast("string") for name in fields):
        length_prefix = F.concat(F.octet_length(value).cast("string"), F.lit(":"))
        parts += [F.coalesce(length_prefix, F.lit("-")), value]
    return _sha256(F.concat_ws("", *parts))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root by hashing a leaf with the proof's siblings, level by level."""
    return F.aggregate(
        proof,
        as_column(leaf),
        lambda node, step: _sha256(F.concat(step.left, node, step.right)),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof into one digest, level by level and from left to right."""
    return _sha256(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step.left, step.right)), ""
        )
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest stored at ``path`` as the Parquet tables ``leaves`` and ``blocks``.

    It stores two to three digests per document. Proofs are extracted from the blocks on demand.

    Attributes:
        fan_out: Number of children per parent. The last parent of a level may have as few as one.
        block_levels: Number of levels per block. It does not affect any digest, but like the other
            attributes it must be the same for writing and reading.
        fields: Columns hashed into each leaf. Must include ``doc_id``.
    """

    spark: SparkSession
    path: str
    fan_out: int = 3
    block_levels: int = 6
    fields: Sequence[str] = LEAF_FIELDS

    def __post_init__(self):
        if self.fan_out < 2 or self.block_levels < 1 or "doc_id" not in self.fields:
            raise ValueError(
                "A manifest needs a fan_out above 1, a level per block and doc_id"
            )

    def write(self, documents: DataFrame) -> "Manifest":
        """Write the manifest to a new directory. Texts are read once; only digests are shuffled.

        Null and empty values produce different leaves, and long texts are hashed in full. Sources
        are sorted by their UTF-8 bytes, nulls first. Null ``doc_id`` values sort last, ties are
        broken by leaf hash, and each duplicate row gets its own leaf. Other columns are ignored.
        Empty input produces no leaves and no root.
        """
        hashed = checkpoint(documents.select("doc_id", _tree_key(), self._leaf()))
        tree_sizes = hashed.groupBy("tree").count()
        max_tree_size, num_sources = tree_sizes.agg(
            F.zeroifnull(F.max("count")), F.count("*")
        ).first()
        num_partitions = estimate_partition_count(documents, NARROW_RANGE_FRACTION)
        indexed = with_offsets(
            hashed,
            F.lit(1),
            ["tree"],
            [F.asc_nulls_last("doc_id"), "leaf"],
            num_partitions,
        )
        leaves = indexed.select(
            "doc_id", "tree.source", F.col("offset").alias("position"), "leaf"
        )
        leaves.write.parquet(f"{self.path}/leaves")

        nodes = self.leaves().select(
            _tree_key(), "position", F.col("leaf").alias("node")
        )
        tiers = self._climb(nodes, max_tree_size)
        subroot_proofs = self._crown(
            tiers[-1].select("tree", "node"), num_sources, num_partitions
        )
        self._descend(tiers, subroot_proofs).write.parquet(f"{self.path}/blocks")
        return self

    def leaves(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``position`` within the source and ``leaf`` per row."""
        return self.spark.read.parquet(f"{self.path}/leaves")

    def root(self) -> str | None:
        """Return the root hash of the dataset, or None if it is empty."""
        block = self._blocks().select("root").first()
        return block and block.root

    def prove(self, leaves: DataFrame) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to some or all rows of :meth:`leaves`.

        A proof has one step per level: the sibling digests to the ``left`` and ``right`` of the
        path from the leaf to the root, each side concatenated into one string.
        """
        return self._with_paths(leaves.select("*", _tree_key()), self._blocks()).drop(
            "tree"
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning a :meth:`prove` row per leaf plus three columns.

        ``found_leaf`` is the stored leaf if any row of the copy hashes to it. Otherwise it is the
        smallest :meth:`unknown` leaf with that ``doc_id``, or null if the document is missing.
        ``folded_root`` is the root recomputed from it, and ``verified`` is whether that matches
        the stored root.
        """
        actual_leaves = checkpoint(self._distinct_leaves(documents))
        join_key = F.struct("doc_id").alias("identity")
        intact = actual_leaves.select("leaf", F.lit(True).alias("intact"))
        altered = (
            self._unknown(actual_leaves)
            .groupBy(join_key)
            .agg(F.min("leaf").alias("altered"))
        )
        leaves = self.leaves()
        joined = look_up(
            look_up(leaves.select("*", join_key), altered, "identity"), intact, "leaf"
        )
        found_leaf = F.when(F.col("intact"), F.col("leaf")).otherwise(F.col("altered"))
        proofs = self.prove(
            joined.select(*leaves.columns, found_leaf.alias("found_leaf"))
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof("found_leaf", "proof")
        )
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unknown(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` of the distinct rows modified or added since writing."""
        return self._unknown(self._distinct_leaves(documents)).select("doc_id", "leaf")

    @property
    def _block_nodes(self) -> int:
        return self.fan_out**self.block_levels

    def _leaf(self) -> Column:
        return leaf_hash(self.fields).alias("leaf")

    def _blocks(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/blocks")

    def _distinct_leaves(self, documents: DataFrame) -> DataFrame:
        return documents.select("doc_id", self._leaf()).distinct()

    def _unknown(self, actual_leaves: DataFrame) -> DataFrame:
        return actual_leaves.join(
            self.leaves().select("leaf").distinct(), "leaf", "left_anti"
        )

    def _climb(self, nodes: DataFrame, max_tree_size: int) -> list[DataFrame]:
        """Build tiers bottom-up from ``tree, position, node`` rows, up to one block per tree."""
        tiers = [self._tier(nodes)]
        while self._block_nodes ** len(tiers) < max_tree_size:
            tiers.append(self._tier(_blocks_to_nodes(tiers[-1])))
        return tiers

    def _tier(self, nodes: DataFrame) -> DataFrame:
        """Build one row per ``tree`` and ``block``, with each level's digests and the top ``node``."""
        sorted_nodes = F.sort_array(F.collect_list(F.struct("position", "node")))[
            "node"
        ]
        # Cast to binary, because substring on a string has to count characters from the start.
        concatenated = F.array_join(sorted_nodes, "").cast("binary").alias("node")
        blocks = nodes.groupBy("tree", self._block_of_node()).agg(concatenated)
        for level in map(_level_column_name, range(self.block_levels)):
            blocks = blocks.withColumnRenamed("node", level)
            blocks = blocks.withColumn("node", self._parents(F.col(level)))
        return checkpoint(blocks.withColumn("node", F.col("node").cast("string")))

    def _parents(self, level: Column) -> Column:
        stride = self.fan_out * _HASH_HEX_LENGTH
        starts = F.sequence(F.lit(1), F.length(level), F.lit(stride))
        parents = F.transform(
            starts, lambda start: _sha256(F.substring(level, start, stride))
        )
        concatenated = F.array_join(parents, "").cast("binary")
        return F.when(_has_parents(level), concatenated).otherwise(level)

    def _crown(
        self, subroots: DataFrame, num_sources: int, num_partitions: int
    ) -> DataFrame:
        """Return each ``tree``'s ``subroot``, the ``root``, and the ``proof`` that links them."""
        members = subroots.select(
            F.col("tree").alias("member"), F.lit(0).alias("tree"), "node"
        )
        indexed = with_offsets(members, F.lit(1), ["tree"], ["member"], num_partitions)
        nodes = checkpoint(indexed.withColumnRenamed("offset", "position"))
        tiers = self._climb(nodes, num_sources)
        root = tiers[-1].selectExpr(
            "tree", "node as root", f"{_EMPTY_PROOF_SQL} as proof"
        )
        proofs = self._with_paths(nodes, self._descend(tiers, root))
        return proofs.selectExpr("member as tree", "node as subroot", "root", "proof")

    def _descend(self, tiers: list[DataFrame], tree_roots: DataFrame) -> DataFrame:
        """Return the bottom-tier blocks with their tree's root columns and ``proof`` to the root."""
        blocks = tiers[-1].join(tree_roots, "tree")
        for lower_tier in reversed(tiers[:-1]):
            blocks = self._with_paths(_blocks_to_nodes(lower_tier), blocks)
            blocks = blocks.withColumnRenamed("position", "block")
        return blocks

    def _with_paths(self, nodes: DataFrame, blocks: DataFrame) -> DataFrame:
        """Join each node to its block's roots and proof, prepending its steps within the block."""
        root_cols = [
            f"above.{name}" for name in ("subroot", "root") if name in blocks.columns
        ]
        parent_blocks = blocks.select("tree", "block", F.struct("*").alias("above"))
        joined = parent_blocks.join(
            nodes.select("*", self._block_of_node()), ["tree", "block"]
        )
        steps = F.array_compact(F.array(*map(self._step, range(self.block_levels))))
        proof = F.concat(steps, "above.proof").alias("proof")
        return joined.select(*nodes.columns, *root_cols, proof)

    def _step(self, height: int) -> Column:
        """Return the siblings of a node's ancestor at ``height`` in its block, null for a root."""
        level = F.col("above")[_level_column_name(height)]
        ancestor = int_divide(
            F.col("position") % self._block_nodes, F.lit(self.fan_out**height)
        )
        start = ancestor.cast("int") * _HASH_HEX_LENGTH + 1
        left_len = ancestor.cast("int") % self.fan_out * _HASH_HEX_LENGTH
        right_len = (self.fan_out - 1) * _HASH_HEX_LENGTH - left_len
        left = (
            F.substring(level, start - left_len, left_len).cast("string").alias("left")
        )
        right = (
            F.substring(level, start + _HASH_HEX_LENGTH, right_len)
            .cast("string")
            .alias("right")
        )
        return F.when(_has_parents(level), F.struct(left, right))

    def _block_of_node(self) -> Column:
        return int_divide(F.col("position"), F.lit(self._block_nodes)).alias("block")


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def _tree_key() -> Column:
    # Wrap in a struct so that a null source joins and sorts like any other value.
    return F.struct("source").alias("tree")


def _level_column_name(height: int) -> str:
    return f"level_{height}"


def _blocks_to_nodes(blocks: DataFrame) -> DataFrame:
    return blocks.withColumnRenamed("block", "position")


def _has_parents(level: Column) -> Column:
    """Check whether a tree level has multiple nodes. A single node in block 0 is the tree's root."""
    return (F.col("block") > 0) | (F.length(level) > _HASH_HEX_LENGTH)
