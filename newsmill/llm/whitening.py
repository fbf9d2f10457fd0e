"""PCA whitening: project embeddings onto their leading components and scale to unit variance.

The mean and covariance are computed in two scans. Inertia counts then split the top of the
covariance spectrum into intervals, and one task per interval finds its eigenpairs by FEAST contour
integration. The same counts verify that no eigenpair was missed. Vectors are never shuffled, and
the data collected to the driver is bounded by the square of the number of dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.columns import as_column
from newsmill.llm._batches import list_array, to_values_and_offsets
from newsmill.llm._feast import (
    SpectralInterval,
    compute_eigenpairs,
    find_leading_intervals,
)
from newsmill.tasks import apply_arrow_udf, flat_map_rows
from newsmill.workspace import ship_package

# At this many dimensions, the covariance matrix takes 128 MiB.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class Moments:
    """The ``count``, ``mean`` and population ``covariance`` of a set of vectors.

    Attributes:
        sums: The sum of each dimension. Integer sums are exact, or None if they overflow a long.
    """

    count: int
    sums: tuple[int | float | None, ...]
    mean: np.ndarray
    covariance: np.ndarray

    def deviation(self, vector: Column | str) -> Column:
        """Return an integer vector's squared distance from the mean, multiplied by the squared count.

        The result is exact, or null if it overflows a long.
        """
        sums = F.lit(list(self.sums)).cast("array<bigint>")
        count = F.lit(self.count).cast("long")

        def compute_scaled_diff(x: Column, total: Column) -> Column:
            return F.try_subtract(F.try_multiply(F.zeroifnull(x), count), total)

        def add_square(acc: Column, x: Column) -> Column:
            return F.try_add(acc, F.try_multiply(x, x))

        return F.aggregate(
            F.zip_with(vector, sums, compute_scaled_diff),
            F.lit(0).cast("long"),
            add_square,
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: principal ``components`` as columns, sorted by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, vector: Column | str) -> Column:
        """Return the whitened vector, or null if the input fails :func:`is_valid_vector`.

        Vectors are truncated or zero-padded to the fitted number of dimensions.
        """
        mean = self.moments.mean
        projection = self.components / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = _as_list_array(
                (_as_matrix(vectors.drop_null(), len(mean)) - mean) @ projection
            )
            null_mask = np.array(vectors.is_null())
            return whitened.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))

        truncated = F.when(is_valid_vector(vector), F.slice(vector, 1, len(mean)))
        return apply_arrow_udf(truncated, whiten, pa.list_(pa.float64()))

    def identity_error(self, vectors: DataFrame) -> float:
        """Whiten the ``vector`` column and return its covariance's max absolute deviation from identity."""
        covariance = compute_moments(
            vectors.select(self.apply("vector").alias("vector"))
        ).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and that all its elements are non-null and finite."""
    all_finite = F.forall(
        as_column(vector), lambda x: F.abs(x.cast("double")) < float("inf")
    )
    return all_finite.eqNullSafe(True)


def fit_whitening(
    vectors: DataFrame, components: int, per_interval: int = 4
) -> Whitening:
    """Fit the leading principal components of the ``vector`` column, using all rows.

    Rows are handled as in :func:`compute_moments`. Zero-variance directions cannot be whitened, so
    fewer components are returned if the vectors span fewer dimensions, and none for an empty table
    or a single vector. Components with equal variance form an arbitrary orthogonal basis of their
    eigenspace. Signs are normalized so that each component's largest-magnitude element is positive.

    Args:
        per_interval: Number of components each task computes. Every interval needs the same number
            of linear solves, so increase this along with ``components``.
    """
    if min(components, per_interval) < 1:
        raise ValueError("components and per_interval must be positive")
    moments = compute_moments(vectors)
    intervals = list(
        find_leading_intervals(moments.covariance, components, per_interval)
    )
    eigenpairs = _compute_eigenpairs(
        vectors.sparkSession, moments.covariance, intervals
    )
    top_eigenpairs = eigenpairs.sort_by([("variance", "descending")]).slice(
        0, components
    )
    eigenvectors = _as_matrix(
        top_eigenpairs["direction"].combine_chunks(), len(moments.mean)
    )
    signs = [np.sign(max(eigenvector, key=abs)) for eigenvector in eigenvectors]
    return Whitening(
        moments, top_eigenpairs["variance"].to_numpy(), eigenvectors.T * signs
    )


def compute_moments(vectors: DataFrame) -> Moments:
    """Compute the moments of the ``vector`` column, centering vectors before multiplying them.

    Rows that fail :func:`is_valid_vector` are dropped, duplicate rows are all counted, shorter
    vectors are zero-padded, and other columns are ignored.

    Raises:
        ValueError: If a vector has more than ``MAX_DIMENSIONS`` elements.
    """
    vectors = vectors.select("vector").filter(is_valid_vector("vector"))
    exploded = vectors.select(F.posexplode_outer("vector").alias("dimension", "x"))
    dim_stats = exploded.groupBy("dimension").agg(
        F.count("*").alias("rows"),
        F.try_sum("x").alias("exact"),
        F.avg("x").alias("mean"),
    )
    # Empty vectors are counted under a null dimension.
    dim_stats = dim_stats.orderBy("dimension").take(MAX_DIMENSIONS + 2)
    count = sum(stats.rows for stats in dim_stats if not stats.dimension)
    dim_stats = [stats for stats in dim_stats if stats.dimension is not None]
    if len(dim_stats) > MAX_DIMENSIONS:
        raise ValueError(f"A vector has more than {MAX_DIMENSIONS} dimensions")
    mean = np.array([stats.mean * (stats.rows / count) for stats in dim_stats])
    covariance = (
        _compute_scatter_matrix(vectors, mean) / count
        if dim_stats
        else np.zeros((0, 0))
    )
    return Moments(count, tuple(stats.exact for stats in dim_stats), mean, covariance)


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centered vectors. Each task emits one partial matrix, as rows."""
    ship_package(vectors.sparkSession)
    size = len(mean)
    schema = "row long, products array<double>"

    def compute_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centered = _as_matrix(batch["vector"], size) - mean
            total += centered.T @ centered
        yield _nonzero_rows_to_batch(total)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _nonzero_rows_to_batch(_sum_rows(batches, size))

    rows = (
        vectors.mapInArrow(compute_partial, schema)
        .repartition("row")
        .mapInArrow(merge_partials, schema)
    )
    return _sum_rows(rows.toArrow().to_batches(), size)


def _compute_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, intervals: list[SpectralInterval]
) -> pa.Table:
    """Compute eigenvalues (``variance``) and eigenvectors (``direction``), using one task per interval."""
    broadcast_covariance = spark.sparkContext.broadcast(covariance)

    def solve_interval(interval_id: int) -> Iterator[tuple]:
        eigenvalues, eigenvectors = compute_eigenpairs(
            broadcast_covariance.value, intervals[interval_id]
        )
        return zip(eigenvalues, eigenvectors.T)

    interval_ids = spark.range(0, len(intervals), numPartitions=max(1, len(intervals)))
    output_schema = {"variance": pa.float64(), "direction": pa.list_(pa.float64())}
    try:
        return flat_map_rows(
            interval_ids, solve_interval, ["id"], output_schema
        ).toArrow()
    finally:
        broadcast_covariance.unpersist()


def _nonzero_rows_to_batch(matrix: np.ndarray) -> pa.RecordBatch:
    rows = np.flatnonzero(matrix.any(axis=1))
    return pa.record_batch({"row": rows, "products": _as_list_array(matrix[rows])})


def _sum_rows(batches: Iterator[pa.RecordBatch], size: int) -> np.ndarray:
    total = np.zeros((size, size))
    for batch in batches:
        np.add.at(total, batch["row"].to_numpy(), _as_matrix(batch["products"], size))
    return total


def _as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    if len(vectors):
        values, offsets = to_values_and_offsets(vectors)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _as_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
