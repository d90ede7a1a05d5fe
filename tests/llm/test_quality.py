"""Test text counts against SQL, robust covariance against exhaustive search, and quality verdicts against labels."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from capturelake.llm import queries
from capturelake.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from capturelake.llm.robust_covariance import (
    Ellipsoid,
    chi_square_quantile,
    minimum_covariance_determinant,
)
from capturelake.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpora import (
    documents,
    evaluate_on_texts,
    generate_prose,
    run_sql,
    stored,
    words_of,
    write_corpus,
)
from tests.support.rows import (
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
    values,
)


def test_counts_match_sql_and_verdicts_match_labels(spark, corpus_dir, sample_dir):
    verdicts = queries.quality_verdicts(spark, corpus_dir).toArrow()
    expected = run_sql(queries.equivalent_sql("text_counts"), corpus_dir)
    assert_same_rows(verdicts.drop_columns(["kept", "distance"]), expected)
    rows = verdicts.to_pylist()
    assert {(row["kept"], row["distance"]) for row in rows if row["base_failed"]} == {
        (False, None)
    }

    kept_by_id = {row["doc_id"]: row["kept"] for row in rows if not row["base_failed"]}
    if corpus_dir == sample_dir:
        labels = [
            row for row in stored(sample_dir, "labels") if row["doc_id"] in kept_by_id
        ]
        assert (
            np.mean(
                [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 1]
            )
            > 0.99
        )
        assert (
            np.mean(
                [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 0]
            )
            < 0.05
        )
    else:
        assert all(kept_by_id.values())


def test_additional_text_statistics(spark):
    null_stats, stats = evaluate_on_texts(
        spark, text_statistics("text"), [None, "go go ÉA 12 --\n\ngo\ngo"]
    )
    assert null_stats == (0,) * len(STATISTICS)
    expected = {
        "n_capitals": 2,
        "n_letterless": 2,
        "n_lines": 3,
        "n_dup_lines": 1,
        "n_echoes": 2,
    }
    assert expected.items() <= dict(zip(STATISTICS, stats)).items()


def test_mcd_is_robust_to_20_percent_outliers():
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 300], [300, 400]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, -5], covariance, 8000),
            rng.normal([80, -80], 3, (2000, 2)),
        ]
    )
    fit = minimum_covariance_determinant(points, coverage=0.75)
    assert fit.centre == pytest.approx([5, -5], abs=1)
    assert fit.scatter == pytest.approx(covariance, rel=0.12)
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.01, rel=0.01)


def test_mcd_matches_exhaustive_subset_search():
    rng = np.random.default_rng(2)
    points = np.vstack([rng.uniform(-9, 9, (9, 2)), rng.uniform(100, 900, (3, 2))])
    fits = (
        Ellipsoid(np.mean(subset, axis=0), np.cov(np.transpose(subset)))
        for subset in combinations(points, 9)
    )
    best_fit = min(fits, key=Ellipsoid.log_determinant)
    assert minimum_covariance_determinant(
        points, coverage=0.75
    ).centre == pytest.approx(best_fit.centre)


@pytest.mark.parametrize("count", [1, 30])
def test_mcd_is_nonsingular_for_identical_points(count):
    fit = minimum_covariance_determinant(np.full((count, 3), 2.0), coverage=0.75)
    assert fit.squared_distances(np.array([[2.0, 2, 2], [2, 2, 5]])) == pytest.approx(
        [0, 9]
    )


def test_detects_outliers_per_group_regardless_of_size_and_duplicates(spark):
    def generate_symbol_text(seed: int) -> str:
        return generate_prose(seed).replace(" ", " | ")

    rows = [(i, generate_prose(i), "en", "news") for i in range(300)]
    rows += [(1000 + i, generate_symbol_text(i), "en", "tables") for i in range(70)]
    rows += [(2000 + i, generate_symbol_text(-1), "en", "news") for i in range(400)]
    rows += [
        (3000, generate_prose(-2), "en", "tables"),
        (3001, generate_symbol_text(-3), "en", "tiny"),
        (400, generate_prose(-4), "xx", None),
    ]
    docs_df = documents(spark, rows)
    rules = QualityRules(block_size=100)

    filtered_df = drop_low_quality(docs_df, rules)
    assert_same_rows(
        filtered_df.drop("n_chars"), [row for row in rows if row[0] < 2000]
    )
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    assert set(values(evaluate_quality(docs_df).filter("kept").select("doc_id"))) == {
        row[0] for row in rows if row[0] < 2000
    }


def generate_noisy_text(seed: int, uppercase_ratio: float, numeric_ratio: float) -> str:
    """Generate prose with the given fractions of words uppercased and replaced by numbers."""
    words = words_of(generate_prose(seed, 1000).lower())
    words[: int(1000 * uppercase_ratio)] = map(
        str.upper, words[: int(1000 * uppercase_ratio)]
    )
    words[1000 - int(1000 * numeric_ratio) :] = map(
        str, range(10_000, 10_000 + int(1000 * numeric_ratio))
    )
    return " ".join(words)


def test_rejects_correlation_outlier_regardless_of_block_size(spark, tmp_path):
    ratios = [Random(seed).uniform(0.02, 0.4) for seed in range(200)]
    rows = [
        (seed, generate_noisy_text(seed, ratio, ratio), "en", "lists", 0)
        for seed, ratio in enumerate(ratios)
    ]
    # Each of the outlier's statistics is typical on its own. It is closer to the centre than many valid documents,
    # so no Euclidean distance threshold could separate it from them.
    data_dir = write_corpus(
        tmp_path, [*rows, (-1, generate_noisy_text(-1, 0.3, 0.1), "en", "lists", 0)]
    )
    verdicts = collect_tuples(
        queries.quality_verdicts(spark, data_dir).select("doc_id", "distance", "kept")
    )
    assert [doc_id for doc_id, _, is_kept in verdicts if not is_kept] == [-1]

    blockwise_df = evaluate_quality(
        queries.read_documents(spark, data_dir), QualityRules(block_size=30)
    )
    distances = {doc_id: distance for doc_id, distance, _ in verdicts}
    assert dict(
        collect_tuples(blockwise_df.select("doc_id", "distance"))
    ) == pytest.approx(distances, abs=2e-6)
