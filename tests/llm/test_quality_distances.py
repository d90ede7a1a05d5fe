"""Test Mahalanobis distances and quality verdicts against a reference minimum covariance determinant (MCD) estimator.

The reference uses many random starts and sorts all points in each concentration step.
"""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from capturelake.llm import queries
from capturelake.llm.quality import evaluate_quality

CHI_SQUARES = np.sort(np.random.default_rng(0).chisquare(7, 2_000_000))


def get_trimmed_chi_squares(quantile: float) -> np.ndarray:
    return CHI_SQUARES[: int(quantile * len(CHI_SQUARES))]


def fit(
    points: np.ndarray, consistency_factor: float = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean, the principal axes and the variance along each axis, clipped to a minimum of 1."""
    variances, axes = np.linalg.eigh(consistency_factor * np.cov(points.T, bias=True))
    return points.mean(axis=0), axes, np.maximum(variances, 1)


def squared_distances(
    points: np.ndarray, centre: np.ndarray, axes: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    return (((points - centre) @ axes) ** 2 / variances).sum(axis=1)


def compute_reference_estimate(
    points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    subsets = []
    for seed in range(20):
        subset = np.random.default_rng(seed).choice(points, 8, replace=False)
        for _ in range(30):
            subset = points[
                np.argsort(squared_distances(points, *fit(subset)))[
                    : -(-3 * len(points) // 4)
                ]
            ]
        subsets.append(subset)
    raw_fit = fit(
        min(subsets, key=lambda subset: fit(subset)[2].prod()),
        7 / get_trimmed_chi_squares(0.75).mean(),
    )
    return fit(
        points[
            squared_distances(points, *raw_fit) <= get_trimmed_chi_squares(0.975)[-1]
        ],
        7 / get_trimmed_chi_squares(0.975).mean(),
    )


def test_single_group_distances_and_verdicts_match_reference_mcd(spark, sample_dir):
    single_group_df = queries.read_documents(spark, sample_dir).withColumns(
        {"lang": lit("any"), "source": lit("any")}
    )
    scored = evaluate_quality(single_group_df).where("NOT base_failed").toPandas()
    words = scored.n_words + 1
    chars = scored.word_chars + 1
    lines = scored.n_lines + 2
    denominators = {
        "n_symbols": chars,
        "n_capitals": chars,
        "n_letterless": words,
        "n_echoes": words,
        "n_dup_lines": lines,
    }
    features = [
        (np.arcsin(np.sqrt(scored[name] / count)), count)
        for name, count in denominators.items()
    ]
    features += [
        (np.log(chars / words) / 2, chars),
        (np.arcsin(np.sqrt(scored.n_repeat_words / words)), lines),
    ]
    is_first = (
        ~scored.drop(columns=["doc_id", "distance", "kept"]).duplicated().to_numpy()
    )

    def geometric_mean(count: np.ndarray) -> int:
        return round(np.exp(np.log(count[is_first]).mean()))

    points = np.column_stack(
        [values * 2 * geometric_mean(count) ** 0.5 for values, count in features]
    )
    sq_distances = squared_distances(
        points, *compute_reference_estimate(points[is_first])
    ) * np.minimum(words / geometric_mean(words), 1)
    assert scored.distance.to_numpy() == pytest.approx(
        np.sqrt(sq_distances).to_numpy(), rel=0.03, abs=0.05
    )

    threshold = get_trimmed_chi_squares(0.9999)[-1]
    is_unambiguous = abs(sq_distances / threshold - 1) > 0.07
    assert (scored.kept == (sq_distances <= threshold))[
        is_unambiguous
    ].all() and 0 < scored.kept.sum() < len(scored)
