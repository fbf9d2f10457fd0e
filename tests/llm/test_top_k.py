import math
import tracemalloc

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from newsmill.llm import queries
from newsmill.llm.top_k import _prune_candidate_pairs, _Vectors, top_k
from tests.builders import write_parquet_table
from tests.comparing import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, vector string, score string"
VECTORS_SCHEMA = "vec_id long, vector array<bigint>"
EDGE_CASE_EMBEDDINGS = {
    0: [0.5, -0.001],
    50: None,
    100: [1.0, None],
    150: [float("nan"), 1.0],
    200: [0.0, 0.0],
    -50: [-1.0, 3e5],
    1: [float("inf"), 0.0],
    2: [0.5, -0.001],
    3: [0.5, -0.001],
    4: [],
    5: [1.0, 3e5, 7.0],
}


def brute_force_top_k(query_vectors, candidates, k, exclude_own_id=True):
    for query_id, query in query_vectors:
        scores = [
            (
                -max(
                    -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_own_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    "table", ["sample", EDGE_CASE_EMBEDDINGS, {0: [1.0], 1: [2.0]}, {0: [1.0]}, {}]
)
def test_results_match_sql(spark, sample, tmp_path, table):
    tables_dir = sample.tables_dir if table == "sample" else tmp_path
    if table != "sample":
        write_parquet_table(
            tables_dir / "embeddings.parquet",
            EMBEDDINGS_SCHEMA,
            [(*r, "", "") for r in table.items()],
        )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert_same_rows(queries.nearest_vectors(spark, str(tables_dir)), expected)


def test_query_matches_brute_force(spark, sample):
    embeddings = pq.read_table(f"{sample.tables_dir}/embeddings.parquet").to_pylist()
    candidates = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    query_vectors = [row for row in candidates if row[0] % 50 == 0]
    result_df = queries.nearest_vectors(spark, sample.tables_dir)
    assert_same_rows(result_df, brute_force_top_k(query_vectors, candidates, 5))


def test_each_candidate_is_shuffled_once_across_blocks(frame, monkeypatch):
    candidates = list(
        enumerate(np.random.default_rng(2).integers(-3, 4, (400, 4)).tolist())
    )
    vectors_df = frame(VECTORS_SCHEMA, [*candidates, (7, [9, 9, 9, 9])])
    shuffle_counts = []
    original_repartition = type(vectors_df).repartitionById

    def count_and_repartition(df, *args):
        shuffle_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(vectors_df), "repartitionById", count_and_repartition)
    assert_same_rows(
        top_k(vectors_df, vectors_df, 3, block_values=160),
        brute_force_top_k(candidates, candidates, 3),
    )
    assert len(shuffle_counts) == 3 and sum(shuffle_counts) == 401


@pytest.mark.parametrize("block_values", [5000, 1 << 21])
def test_pruning_and_blocking_preserve_exact_results(frame, block_values):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(1500, 50)) * rng.permutation(np.geomspace(1, 60, 50))
    ).astype(int)
    matrix[::3] = matrix[0]
    candidates = list(enumerate(matrix.tolist()))
    query_vectors = candidates[::10]
    duplicated_df = frame(
        VECTORS_SCHEMA, [*candidates, *candidates[:200], (None, candidates[0][1])]
    )
    result_df = top_k(
        frame(VECTORS_SCHEMA, query_vectors * 2),
        duplicated_df,
        7,
        block_values=block_values,
    )
    assert_same_rows(result_df, brute_force_top_k(query_vectors, candidates, 7))


@pytest.mark.parametrize(
    "norms", [(2040, 2040), (2040, 10**5), (10**5, 2040), (9000, 9000)]
)
@pytest.mark.parametrize("decay", [1, 6, 60])
def test_pruning_keeps_only_pairs_at_or_above_threshold(norms, decay):
    matrix = np.random.default_rng(3).normal(size=(2048, 64)) * np.geomspace(
        decay, 1, 64
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    query_vectors, candidates = (
        _Vectors.of(np.arange(2048), (matrix * n).astype(int)) for n in norms
    )
    scores = query_vectors.exact[:128] @ candidates.exact.T
    for thresholds in (
        scores.max(axis=1),
        scores.max(axis=1) + 1,
        np.sort(scores)[:, -5],
    ):
        pairs = _prune_candidate_pairs(query_vectors[:128], candidates, thresholds)
        assert np.array_equal(pairs, np.nonzero(scores >= thresholds[:, None]))


def test_pruning_small_norm_vectors_has_bounded_memory_per_pair():
    vectors = _Vectors.of(
        np.arange(2048), np.random.default_rng(4).integers(-60, 61, (2048, 64))
    )
    thresholds = np.sort(vectors.exact[:128] @ vectors.exact.T)[:, -5]
    tracemalloc.start()
    try:
        _prune_candidate_pairs(vectors[:128], vectors, thresholds)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # Passes over this memory dominate the runtime of a large search.
    assert peak_bytes < 12 * 128 * 2048


def test_scores_beyond_double_precision_are_exact(frame):
    candidates = [(n, [2**30, n % 50]) for n in range(200)] + [(900, [2**60, 0])]
    query_vectors = [(49, [2**30, 1])]
    result_df = top_k(
        frame(VECTORS_SCHEMA, query_vectors),
        frame(VECTORS_SCHEMA, candidates),
        6,
        exclude_own_id=False,
    )
    assert_same_rows(
        result_df, brute_force_top_k(query_vectors, candidates, 6, exclude_own_id=False)
    )
