"""Minimum covariance determinant (MCD) estimation for points spread over any number of partitions.

The concentration steps (C-steps) follow Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance
Determinant Estimator" (1999). They are initialized from the covariance of all points and from a spherical covariance,
instead of from random subsets.

Coordinates are in units of their measurement error, and the variance in every direction is floored at 1. This keeps the
scatter matrix nonsingular along directions where all points agree and leaves directions with real variance unchanged.

The search never reads individual points. It requests *shell moments*: the moments of the points in thin shells around
given ellipsoids. These are additive across partitions, so the estimate does not depend on the partitioning.
"""

import math
from collections.abc import Generator, Sequence
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from capturelake.llm.batches import run_bounds

# Eight shells per doubling of the squared distance, which is 1 at the outer boundary of the middle shell.
_SHELLS, _SHELLS_PER_DOUBLING = 256, 8
_REWEIGHTING_CONFIDENCE = 0.975
# Convergence tolerance: C-steps continue while they reduce the log-determinant by more than this.
_TOLERANCE = 0.01


class Ellipsoid(NamedTuple):
    """An estimate of location and scatter."""

    centre: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, moments: np.ndarray, inflation: float = 1.0) -> "Ellipsoid":
        """Build an estimate from a moment matrix: the summed outer products of the points, each with a 1 prepended."""
        means = moments / moments[0, 0]
        variances, axes = np.linalg.eigh(
            inflation * (means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]))
        )
        return cls(means[0, 1:], axes * np.maximum(variances, 1) @ axes.T)

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        offsets = points - self.centre
        return np.einsum("ij,ij->i", offsets @ np.linalg.inv(self.scatter), offsets)

    def log_determinant(self) -> float:
        return np.linalg.slogdet(self.scatter)[1]

    def as_ball(self) -> "Ellipsoid":
        return Ellipsoid(
            self.centre, np.eye(len(self.centre)) * self.scatter.diagonal().mean()
        )


# Yields lists of ellipsoids, receives their shell moments, and finally yields a single Ellipsoid as the estimate.
Search = Generator[list[Ellipsoid] | Ellipsoid, np.ndarray, None]


def compute_shell_moments(
    points: np.ndarray, ellipsoids: Sequence[Ellipsoid]
) -> np.ndarray:
    """Compute the moments of the points in each shell around each ellipsoid."""
    augmented = np.column_stack([np.ones(len(points)), points])
    moments = np.zeros(shell_moments_shape(ellipsoids))
    for shells, ellipsoid in zip(moments, ellipsoids):
        log_bins = np.ceil(
            _SHELLS_PER_DOUBLING
            * np.log2(np.maximum(ellipsoid.squared_distances(points), 1e-30))
        )
        shell_ids = np.clip(log_bins + _SHELLS // 2, 0, _SHELLS - 1).astype(np.uint8)
        order = np.argsort(shell_ids, kind="stable")
        for start, stop in pairwise(run_bounds(shell_ids[order])):
            shell_points = augmented[order[start:stop]]
            shells[shell_ids[order[start]]] = shell_points.T @ shell_points
    return moments


def shell_moments_shape(ellipsoids: Sequence[Ellipsoid]) -> tuple[int, ...]:
    return (
        len(ellipsoids),
        _SHELLS,
        len(ellipsoids[0].centre) + 1,
        len(ellipsoids[0].centre) + 1,
    )


def search(coverage: float, dimensions: int) -> Search:
    """Find the ``coverage`` fraction of points with the smallest covariance determinant, then refit on all inliers."""
    (initial_shells,) = yield [Ellipsoid(np.zeros(dimensions), np.eye(dimensions))]
    initial_fit = Ellipsoid.of(initial_shells.sum(axis=0))
    fits, is_spherical = [initial_fit, initial_fit.as_ball()], True
    while True:
        subset_moments = [_trimmed_moments(shells, coverage) for shells in (yield fits)]
        refits = [Ellipsoid.of(moments) for moments in subset_moments]
        # Keep the second fit spherical until it has converged on the bulk of the points.
        was_spherical = is_spherical
        if is_spherical := is_spherical and _has_determinant_decreased(
            fits[1], refits[1].as_ball()
        ):
            refits[1] = refits[1].as_ball()
        if not (was_spherical or any(map(_has_determinant_decreased, fits, refits))):
            break
        fits = refits

    moments = subset_moments[np.argmin([fit.log_determinant() for fit in refits])]
    raw = Ellipsoid.of(moments, _consistency_factor(coverage, dimensions))
    (shells,) = yield [
        Ellipsoid(
            raw.centre,
            raw.scatter * chi_square_quantile(_REWEIGHTING_CONFIDENCE, dimensions),
        )
    ]
    inlier_moments = shells[: _SHELLS // 2 + 1].sum(axis=0)
    yield Ellipsoid.of(
        inlier_moments, _consistency_factor(_REWEIGHTING_CONFIDENCE, dimensions)
    )


def minimum_covariance_determinant(points: np.ndarray, coverage: float) -> Ellipsoid:
    """Run :func:`search` on in-memory points and return the estimate."""
    steps = search(coverage, points.shape[1])
    result = next(steps)
    while not isinstance(result, Ellipsoid):
        result = steps.send(compute_shell_moments(points, result))
    return result


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty cube-root transformation."""
    return (
        dimensions
        * max(_wilson_hilferty_distribution(dimensions).inv_cdf(probability), 0) ** 3
    )


def _trimmed_moments(shells: np.ndarray, fraction: float) -> np.ndarray:
    """Sum the moments of the nearest ``fraction`` of the points, giving the boundary shell a partial weight."""
    counts = shells[:, 0, 0]
    remaining = math.ceil(fraction * counts.sum()) - (np.cumsum(counts) - counts)
    return np.tensordot(np.clip(remaining / np.maximum(counts, 1), 0, 1), shells, 1)


def _has_determinant_decreased(fit: Ellipsoid, refit: Ellipsoid) -> bool:
    return refit.log_determinant() < fit.log_determinant() - _TOLERANCE


def _wilson_hilferty_distribution(dimensions: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dimensions), math.sqrt(2 / (9 * dimensions)))


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its innermost ``fraction``."""
    cutoff = chi_square_quantile(fraction, dimensions)
    return fraction / _wilson_hilferty_distribution(dimensions + 2).cdf(
        (cutoff / (dimensions + 2)) ** (1 / 3)
    )
