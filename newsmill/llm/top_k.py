"""Exact top-k search by inner product, with columnar branch-and-bound.

Candidates are partitioned into blocks. Each task holds one block in a columnar (dimension-major)
layout and streams all queries from shared storage. Scores are accumulated a few dimensions at a
time, and the contribution of the remaining dimensions is bounded by the product of the two vectors'
residual norms. Pairs whose upper bound is below the query's k-th best score are pruned, and the
remaining pairs are compacted before the next dimensions are read.

Blocks are searched in passes of increasing size. Each pass uses the k-th best scores from earlier
passes as thresholds, so its tasks can prune from the first candidate and emit few rows per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmill.functions.columns import as_column
from newsmill.llm._batches import to_values_and_offsets
from newsmill.llm._side_table import SideTable
from newsmill.session import get_core_count
from newsmill.workspace import checkpoint, ship_package

BLOCK_DIMENSIONS = 16
BLOCK_VALUES = 1 << 21

_QUERIES_PER_STEP = 128
_CANDIDATES_PER_STEP = 2048
# Switch from a dense matrix to sparse pairs once the fraction of unpruned pairs drops to this.
_SPARSE_THRESHOLD = 1 / 32
# Compacting the matrix is worth the copy once at most this fraction of its candidates remains.
_COMPACTION_THRESHOLD = 1 / 2
# Below this norm, all sums in a bound are integers under 2**24, which are exact in float32.
_SMALL_NORM_THRESHOLD = 2048
_PASS_GROWTH_FACTOR = 8
_INT64_INFO = np.iinfo(np.int64)
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    values = as_column(vector).cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * float(scale))))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column; other columns are ignored. Ties
    are broken by the smaller ``vec_id``, and all candidates are returned if there are fewer than
    ``k``. Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Shorter vectors are zero-padded, and scores are clamped
    to the range of a long. The result is empty if either input is empty.

    Args:
        exclude_own_id: Whether to exclude the candidate that has the same id as the query.
        block_values: Number of vector components per block. It limits task memory and does not
            affect the result. Each candidate is shuffled once, and nothing is broadcast.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    ship_package(spark)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates, num_blocks = _assign_blocks(
        _filter_valid_vectors(candidates), block_values
    )
    top_matches = _rank_matches(spark.createDataFrame([], _MATCH_SCHEMA).limit(0), k)
    start = 0
    stop = get_core_count(spark)
    while start < num_blocks:
        thresholds = top_matches.filter(F.col("rank") == k).selectExpr(
            "query_id as vec_id", "score as bar_score", "vec_id as bar_id"
        )
        query_table = SideTable.store(
            queries.join(thresholds, "vec_id", "left"), "queries"
        )
        stop = min(stop, num_blocks)
        pass_candidates = candidates.filter(F.col("block").between(start, stop - 1))
        partitioned = pass_candidates.repartitionById(
            stop - start, F.col("block") - start
        )
        matches = partitioned.mapInArrow(
            _BlockSearch(query_table, k, exclude_own_id, block_values).run,
            _MATCH_SCHEMA,
        )
        top_matches = checkpoint(
            _rank_matches(matches.unionByName(top_matches.drop("rank")), k)
        )
        start, stop = stop, stop * _PASS_GROWTH_FACTOR
    return top_matches


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.isnotnull("vec_id") & F.forall("vector", F.isnotnull)
    columns = [F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")]
    return vectors.filter(is_valid).select(columns)


def _assign_blocks(vectors: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return the vectors, downcast to the narrowest type and assigned a ``block``, and the block count."""
    min_max = F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    aggregates = map(F.zeroifnull, [F.max(F.size("vector")), *min_max])
    count, width, min_value, max_value = vectors.agg(F.count("*"), *aggregates).first()
    bits = max(~min_value, max_value).bit_length() + 1
    element_type = next(name for name, size in _INTEGER_BITS.items() if bits <= size)
    blocks_by_size = -(-count * max(width, BLOCK_DIMENSIONS) // block_values)
    num_blocks = min(count, max(blocks_by_size, get_core_count(vectors.sparkSession)))
    block = F.pmod(F.hash("vec_id"), F.lit(num_blocks)).alias("block")
    return (
        vectors.select("vec_id", F.col("vector").cast(f"array<{element_type}>"), block),
        num_blocks,
    )


@dataclass
class _Vectors:
    """Vectors sorted by ``ids`` in ascending order.

    Attributes:
        exact: The integer components, one row per vector.
        vertical: The components as floats, indexed by dimension block, vector and dimension. Each
            block is followed by two values, both rounded up: the residual norm after this block,
            and the residual norm after the previous block, if there is one.
        norms: The norm of each vector.
    """

    ids: np.ndarray
    exact: np.ndarray
    vertical: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> "_Vectors":
        blocks = matrix.reshape(len(ids), -1, BLOCK_DIMENSIONS).transpose(1, 0, 2)
        columnar = np.zeros((len(blocks), len(ids), BLOCK_DIMENSIONS + 2))
        columnar[:, :, :BLOCK_DIMENSIONS] = blocks
        residual_norms = np.sqrt(
            np.cumsum((columnar**2).sum(axis=2)[::-1], axis=0)[::-1]
        )
        columnar[:-1, :, -2] = columnar[1:, :, -1] = np.ceil(residual_norms[1:])
        dtype = (
            np.float32
            if residual_norms[0].max() < _SMALL_NORM_THRESHOLD
            else np.float64
        )
        return cls(ids, matrix, columnar.astype(dtype, copy=False), residual_norms[0])

    def __getitem__(self, run: slice) -> "_Vectors":
        return _Vectors(
            self.ids[run], self.exact[run], self.vertical[:, run], self.norms[run]
        )


@dataclass(frozen=True)
class _BlockSearch:
    """Searches one block of candidates for every query in the ``asked`` side table.

    For a query with k results from earlier passes, ``bar_score`` and ``bar_id`` hold the score and
    id of its k-th result. Only candidates that outrank that result are emitted.
    """

    asked: SideTable
    k: int
    exclude_own_id: bool
    block_values: int

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [batch for batch in batches if len(batch)]):
            return
        candidates, dim_order = _prepare_vectors(pa.Table.from_batches(batches))
        for table in self.asked.blocks(self.block_values):
            matrix = _as_matrix(table, len(dim_order))
            queries = _Vectors.of(table["vec_id"].to_numpy(), matrix[:, dim_order])
            kth_scores = table["bar_score"].fill_null(_INT64_INFO.min).to_numpy()
            kth_ids = table["bar_id"].fill_null(_INT64_INFO.max).to_numpy()
            query_idx, vec_id, score = np.hstack(
                list(self._steps(queries, candidates, kth_scores))
            )
            wins_tiebreak = (score == kth_scores[query_idx]) & (
                vec_id <= kth_ids[query_idx]
            )
            matches = pa.record_batch(
                dict(query_id=queries.ids[query_idx], vec_id=vec_id, score=score)
            )
            yield matches.filter((score > kth_scores[query_idx]) | wins_tiebreak)

    def _steps(
        self, queries: _Vectors, candidates: _Vectors, kth_scores: np.ndarray
    ) -> Iterator[np.ndarray]:
        thresholds = np.where(kth_scores > _INT64_INFO.min, kth_scores, -np.inf)
        for start in range(0, len(queries.ids), _QUERIES_PER_STEP):
            chunk = slice(start, start + _QUERIES_PER_STEP)
            matches = _search(
                queries[chunk],
                candidates,
                thresholds[chunk],
                self.k,
                self.exclude_own_id,
            )
            yield matches + [[start], [0], [0]]


def _prepare_vectors(table: pa.Table) -> tuple[_Vectors, np.ndarray]:
    """Deduplicate vectors by id, keeping the smallest, and sort dimensions by descending norm.

    Returns the vectors and the dimension order.
    """
    max_length = max(1, pc.max(pc.list_value_length(table["vector"])).as_py())
    matrix = _as_matrix(table, -(-max_length // BLOCK_DIMENSIONS) * BLOCK_DIMENSIONS)
    ids = table["vec_id"].to_numpy()
    rows = np.argsort(ids)
    if not np.diff(ids[rows]).all():
        rows = np.lexsort([*matrix.T[::-1], ids])
        rows = rows[np.unique(ids[rows], return_index=True)[1]]
    dim_order = np.argsort(-np.linalg.norm(matrix.astype(float), axis=0))
    return _Vectors.of(ids[rows], matrix[rows][:, dim_order]), dim_order


def _as_matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = pc.list_slice(table["vector"].combine_chunks(), 0, width)
    values, offsets = to_values_and_offsets(vectors)
    matrix = np.zeros((len(table), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _search(
    queries: _Vectors,
    candidates: _Vectors,
    thresholds: np.ndarray,
    k: int,
    exclude_own_id: bool,
) -> np.ndarray:
    """Find each query's top ``k`` matches, pruning those that cannot reach its score threshold.

    Returns an array with three rows: query index, candidate id and score.
    """
    matches = np.zeros((3, 0), np.int64)
    # Start with small chunks to tighten the thresholds before most candidates are scanned.
    start, step = 0, min(4 * k, _CANDIDATES_PER_STEP)
    while start < len(candidates.ids):
        chunk = candidates[start : start + step]
        query_idx, candidate_idx = _prune_candidate_pairs(queries, chunk, thresholds)
        if exclude_own_id:
            ids_differ = queries.ids[query_idx] != chunk.ids[candidate_idx]
            query_idx = query_idx[ids_differ]
            candidate_idx = candidate_idx[ids_differ]
        new_matches = [
            query_idx,
            chunk.ids[candidate_idx],
            _compute_exact_scores(queries, chunk, query_idx, candidate_idx),
        ]
        matches = np.hstack([matches, new_matches])
        matches = matches[:, np.lexsort([matches[1], ~matches[2], matches[0]])]
        rank = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
        # Later candidates have larger ids and lose ties, so they need a strictly higher score.
        np.maximum.at(
            thresholds, matches[0, rank == k - 1], matches[2, rank == k - 1] + 1.0
        )
        matches = matches[:, rank < k]
        start = start + step
        step = min(2 * step, _CANDIDATES_PER_STEP)
    return matches


def _prune_candidate_pairs(
    queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray
) -> list[np.ndarray]:
    """Return the query and candidate indices of pairs whose score may reach the query's threshold."""
    # The rounding tolerance can only add false positives, which exact scoring rejects later.
    thresholds = (
        thresholds
        - 1e-11 * len(queries.vertical) * queries.norms * candidates.norms.max()
    )
    thresholds = thresholds.astype(
        np.result_type(queries.vertical, candidates.vertical)
    )
    # A single dot product adds a block's score and replaces the old residual bound with the new one.
    query_terms = queries.vertical.copy()
    query_terms[:, :, -1] *= -1
    blocks = iter(range(len(query_terms)))
    active_idx = np.arange(len(candidates.ids))
    for block in blocks:
        operands = (
            query_terms[block],
            candidates.vertical[block].take(active_idx, axis=0).T,
        )
        if block == 0:
            upper_bound = np.matmul(*operands)
        else:
            upper_bound += np.matmul(*operands)
        is_viable = upper_bound >= thresholds[:, None]
        if len(
            viable_cols := np.flatnonzero(is_viable.any(axis=0))
        ) <= _COMPACTION_THRESHOLD * len(active_idx):
            active_idx, upper_bound, is_viable = (
                arr.take(viable_cols, axis=-1)
                for arr in (active_idx, upper_bound, is_viable)
            )
        if np.count_nonzero(is_viable) <= _SPARSE_THRESHOLD * is_viable.size:
            break
    query_idx, col_idx = np.nonzero(is_viable)
    candidate_idx, upper_bound = active_idx[col_idx], upper_bound[query_idx, col_idx]
    for block in blocks:
        upper_bound += np.einsum(
            "ij,ij->i",
            query_terms[block, query_idx],
            candidates.vertical[block, candidate_idx],
        )
        is_viable = upper_bound >= thresholds[query_idx]
        query_idx, candidate_idx, upper_bound = (
            query_idx[is_viable],
            candidate_idx[is_viable],
            upper_bound[is_viable],
        )
    return [query_idx, candidate_idx]


def _compute_exact_scores(
    queries: _Vectors,
    candidates: _Vectors,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    fits_int64 = queries.norms.max() * candidates.norms.max() < _INT64_INFO.max / 2
    dtype = np.int64 if fits_int64 else object
    scores = np.zeros(len(query_idx), dtype)
    for start in range(0, queries.exact.shape[1], BLOCK_DIMENSIONS):
        dims = slice(start, start + BLOCK_DIMENSIONS)
        left = queries.exact[query_idx, dims]
        right = candidates.exact[candidate_idx, dims]
        scores += (left.astype(dtype) * right.astype(dtype)).sum(axis=1)
    return scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
