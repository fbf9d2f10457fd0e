import numpy as np
import pyarrow.parquet as pq
import pytest

from newsmill.llm._feast import (
    InertiaCounter,
    compute_eigenpairs,
    find_leading_intervals,
)
from newsmill.llm.queries import whitened_embeddings
from newsmill.llm.whitening import MAX_DIMENSIONS, fit_whitening, compute_moments
from tests.builders import write_parquet_table
from tests.comparing import rows

EMBEDDINGS_SCHEMA = (
    "vec_id long, embedding array<float>, vector string, component string"
)
VECTORS_SCHEMA = "vec_id long, vector array<double>"
SPECTRA = {
    "spread": np.arange(1.0, 41),
    "all equal": np.ones(20),
    "repeated": np.repeat([9.0, 4, 1], 6),
    "clustered": 1 + 1e-11 * np.arange(15),
    "steep": 10.0 ** -np.arange(10),
    "low rank": np.array([5.0, 2, 1, *[0] * 20]),
    "single": np.array([3.0]),
}


def build_matrix_with_spectrum(eigenvalues, rotated=True):
    random_matrix = np.random.default_rng(1).normal(
        size=(len(eigenvalues), len(eigenvalues))
    )
    basis = np.linalg.qr(random_matrix).Q if rotated else np.eye(len(eigenvalues))
    return basis * eigenvalues @ basis.T


def assert_matches_reference_whitening(result_df, embeddings):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in embeddings
        if vector is not None and None not in vector and np.isfinite(vector).all()
    ]
    valid_rows.sort(key=lambda row: -1 if row[0] is None else row[0])
    quantised = np.floor(
        1024 * np.array([v for _, v in valid_rows], np.float32).astype(float)
    )
    x = quantised.astype(np.int64) + 100_000
    n = len(valid_rows)
    centred = x - x.sum(axis=0) / n
    covariance = centred.T @ centred / n
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    n_components = min(8, np.linalg.matrix_rank(covariance))
    actual = result_df.orderBy("component", "vec_id").toArrow()
    columns = {
        name: actual[name].to_numpy().reshape(n_components, n).T
        for name in actual.column_names
    }

    assert (
        actual["vec_id"].to_pylist()
        == [vec_id for vec_id, _ in valid_rows] * n_components
    )
    assert (columns["component"] == np.arange(n_components) + 1).all() and (
        columns["n"] == n
    ).all()
    assert (columns["deviation"].T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert np.allclose(
        columns["explained"],
        eigenvalues[::-1][:n_components] / eigenvalues.sum(),
        1e-12,
        0,
    )
    whitened = (
        centred
        @ eigenvectors[:, ::-1][:, :n_components]
        / np.sqrt(eigenvalues[::-1][:n_components])
    )
    signs = np.sign((whitened * columns["whitened"]).sum(axis=0))
    assert np.allclose(columns["whitened"], whitened * signs, 0, 1e-10)
    assert (
        len(np.unique(columns["identity_error"])) == 1
        and columns["identity_error"].max() < 1e-10
    )


@pytest.mark.parametrize("rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_contour_integration_finds_leading_eigenpairs(name, rotated):
    matrix = build_matrix_with_spectrum(SPECTRA[name], rotated)
    eigenpairs = [
        compute_eigenpairs(matrix, interval)
        for interval in find_leading_intervals(matrix, 8, 3)
    ]
    eigenvalues, eigenvectors = (np.hstack(parts) for parts in zip(*eigenpairs))
    expected = sorted(filter(None, SPECTRA[name]), reverse=True)[:8]
    assert np.allclose(sorted(eigenvalues, reverse=True)[:8], expected, 1e-13, 1e-15)
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), 0, 1e-9)
    assert np.allclose(matrix @ eigenvectors, eigenvectors * eigenvalues, 0, 1e-13)


def test_inertia_counts_eigenvalues_and_detects_count_mismatch():
    matrix = build_matrix_with_spectrum(SPECTRA["spread"])
    assert InertiaCounter(matrix).above(-1, 0.5, 17.5, 39.9, 41).tolist() == [
        40,
        40,
        23,
        1,
        0,
    ]
    interval = next(find_leading_intervals(matrix, 8, 3))
    assert interval.nearby <= 6
    with pytest.raises(ArithmeticError):
        compute_eigenpairs(matrix, interval._replace(inside=interval.inside + 1))


def test_query_matches_dense_eigendecomposition(spark, sample):
    table = pq.read_table(f"{sample.tables_dir}/embeddings.parquet").to_pydict()
    result_df = whitened_embeddings(spark, sample.tables_dir)
    assert_matches_reference_whitening(
        result_df, list(zip(table["vec_id"], table["embedding"]))
    )


def test_handles_low_rank_input_with_edge_case_rows(spark, tmp_path):
    valid = np.random.default_rng(2).normal(size=(5, 12)).tolist()
    invalid = [
        None,
        *([value, *valid[0][1:]] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    embeddings = [*enumerate(valid + invalid), (0, valid[0]), (None, valid[1])]
    write_parquet_table(
        tmp_path / "embeddings.parquet",
        EMBEDDINGS_SCHEMA,
        [(*row, "a", "b") for row in embeddings],
    )
    assert_matches_reference_whitening(
        whitened_embeddings(spark, str(tmp_path)), embeddings
    )


@pytest.mark.parametrize("vectors", [[], [None, []], [[0.5, 1.0]] * 3])
def test_zero_variance_produces_no_components(spark, tmp_path, vectors):
    write_parquet_table(
        tmp_path / "embeddings.parquet",
        EMBEDDINGS_SCHEMA,
        [(1, v, "a", "b") for v in vectors],
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_vectors_are_padded_or_truncated_to_fitted_dimensions(frame):
    train_df = frame(
        VECTORS_SCHEMA, [(1, [4.0, 0.0]), (2, [4.0]), (3, []), (4, [0.0])]
    ).repartition(3)
    whitening = fit_whitening(train_df, components=2)
    test_df = frame(
        VECTORS_SCHEMA, [(1, [6.0, 0.0, 9.0]), (2, None), (3, []), (4, [np.nan])]
    )
    actual = rows(test_df.withColumn("vector", whitening.apply("vector")))
    assert actual == [
        (1, [pytest.approx(2)]),
        (2, None),
        (3, [pytest.approx(-1)]),
        (4, None),
    ]


def test_deviation_is_null_on_long_overflow(frame):
    vectors_df = frame("vector array<bigint>", [([-(2**40)],), ([0],), ([2**40],)])
    deviations_df = vectors_df.select(
        compute_moments(vectors_df).deviation("vector").alias("deviation")
    )
    assert rows(deviations_df) == [(None,), (None,), (0,)]


def test_rejects_too_many_dimensions(frame):
    with pytest.raises(ValueError, match="dimensions"):
        compute_moments(frame(VECTORS_SCHEMA, [(1, [0.0] * (MAX_DIMENSIONS + 1))]))
