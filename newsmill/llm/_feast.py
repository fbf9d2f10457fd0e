"""FEAST contour integration solver for the eigenpairs of a covariance matrix in an interval."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Eigenvalues below this fraction of the trace are indistinguishable from rounding error.
NEGLIGIBLE_EIGENVALUE_RATIO = 1e-12

_QUADRATURE_NODES = 8
_MAX_ITERATIONS = 30
# Eigenvalues closer together than this fraction of the trace may remain in one interval.
_MIN_INTERVAL_WIDTH_RATIO = 1e-7


class SpectralInterval(NamedTuple):
    """An interval of the spectrum with no eigenvalue close to either endpoint.

    Attributes:
        inside: Number of eigenvalues in the interval, from the inertia count.
        nearby: Number of eigenvalues within twice its radius, used as the FEAST subspace size.
    """

    low: float
    high: float
    inside: int
    nearby: int


class InertiaCounter:
    """Counts the eigenvalues of a symmetric matrix above any shift, without computing them.

    By Sylvester's law of inertia, this is the number of positive pivots in the factorization of
    the shifted matrix. Householder reflections first reduce the matrix to tridiagonal form, where
    the count is numerically stable and takes linear time.
    """

    def __init__(self, matrix: np.ndarray):
        self._diagonal = []
        self._couplings = [0.0]
        submatrix = matrix.astype(float)
        while len(submatrix):
            self._diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(reflector @ reflector)
            if self._couplings[-1] > 0:
                reflector[0] += np.copysign(np.sqrt(self._couplings[-1]), reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = 2 * (submatrix @ reflector)
                update -= (reflector @ update) * reflector
                submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                    [update, reflector]
                )

    def above(self, *shifts: float) -> np.ndarray:
        """Count the eigenvalues greater than each shift."""
        shifts = np.array(shifts)
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        with np.errstate(over="ignore"):
            for diagonal_entry, coupling in zip(self._diagonal, self._couplings):
                pivots = diagonal_entry - shifts - coupling / pivots
                pivots[pivots == 0] = -np.finfo(float).tiny
                counts += pivots > 0
        return counts

    def between(self, low: float, high: float) -> int:
        """Count the eigenvalues in ``(low, high]``."""
        return int(np.subtract(*self.above(low, high)))

    def gap(self, low: float, high: float) -> float:
        """Find a point in the middle third of an interval that is not close to any eigenvalue."""
        # Using more bins than eigenvalues guarantees that at least one bin is empty.
        num_bins = self.between(low, high) + 1
        edges = np.linspace((2 * low + high) / 3, (low + 2 * high) / 3, num_bins + 1)
        empty_bin = np.argmax(np.diff(self.above(*edges)))
        return float(edges[empty_bin : empty_bin + 2].mean())


def find_leading_intervals(
    covariance: np.ndarray, num_eigenvalues: int, max_per_interval: int
) -> Iterator[SpectralInterval]:
    """Yield disjoint intervals covering the top ``num_eigenvalues`` eigenvalues, largest first.

    Each interval contains at most ``max_per_interval`` eigenvalues, unless they are tightly
    clustered. Negligible eigenvalues are excluded.
    """
    trace = np.trace(covariance)
    if not trace > 0:
        return
    inertia = InertiaCounter(covariance)
    stack = [
        (
            inertia.gap(0, 2 * NEGLIGIBLE_EIGENVALUE_RATIO * trace),
            1.25 * np.linalg.norm(covariance),
        )
    ]
    while stack and num_eigenvalues > 0:
        low, high = stack.pop()
        num_inside = inertia.between(low, high)
        radius = (high - low) / 2
        if not num_inside:
            continue
        num_nearby = inertia.between(low - radius, high + radius)
        exceeds_limit = (
            num_inside > max_per_interval or num_nearby > 2 * max_per_interval
        )
        if exceeds_limit and radius > _MIN_INTERVAL_WIDTH_RATIO * trace:
            split_point = inertia.gap(low, high)
            stack += [(low, split_point), (split_point, high)]
        else:
            num_eigenvalues -= num_inside
            yield SpectralInterval(low, high, num_inside, num_nearby)


def compute_eigenpairs(
    covariance: np.ndarray, interval: SpectralInterval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in an interval and their unit eigenvectors as columns.

    A random subspace is projected onto the interval's eigenspace, and Rayleigh-Ritz extracts the
    eigenpairs from it. This repeats until the number of converged pairs matches the inertia count,
    followed by one more iteration to reach full precision.

    Raises:
        ArithmeticError: If the number of converged pairs does not settle on the inertia count.
    """
    dim = len(covariance)
    tolerance = 64 * np.sqrt(dim) * np.finfo(float).eps * np.linalg.norm(covariance)
    vectors = np.random.default_rng(0).normal(size=(dim, interval.nearby))
    was_complete = False
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(_apply_spectral_projector(covariance, interval, vectors)).Q
        values, rotation = np.linalg.eigh(basis.T @ covariance @ basis)
        vectors = basis @ rotation
        converged = (
            np.linalg.norm(covariance @ vectors - vectors * values, axis=0) <= tolerance
        )
        accepted = converged & (interval.low < values) & (values <= interval.high)
        is_complete = accepted.sum() == interval.inside
        if is_complete and was_complete:
            return values[accepted], vectors[:, accepted]
        was_complete = is_complete
    raise ArithmeticError(f"Found {accepted.sum()} eigenvalues in {interval}")


def _apply_spectral_projector(
    covariance: np.ndarray, interval: SpectralInterval, vectors: np.ndarray
) -> np.ndarray:
    """Apply the contour integral of the resolvent around the interval's circle to ``vectors``.

    The trapezoid rule damps an eigenvector at ``x`` radii from the centre by ``1 + x ** 16``. Nodes
    on the lower semicircle are conjugates of those on the upper one, so they need no linear solve.
    """
    centre = (interval.high + interval.low) / 2
    radius = (interval.high - interval.low) / 2
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(_QUADRATURE_NODES) + 0.5) / _QUADRATURE_NODES
    )
    identity = np.eye(len(covariance))
    total = np.zeros_like(vectors)
    for offset in node_offsets:
        total += (
            offset * np.linalg.solve((centre + offset) * identity - covariance, vectors)
        ).real
    return total / _QUADRATURE_NODES
