"""Test Strassen multiplication, score heaps and triplet mining against brute-force references."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from capturelake.llm.hard_negatives import MiningConfig, mine_hard_negatives
from capturelake.llm.score_heaps import ScoreHeaps
from capturelake.llm.strassen import inner_products
from tests.llm.brute_force import hard_negatives
from tests.support.rows import assert_same_rows, create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int, vector string, pair string, row string, place string"


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (3, 0, 2), (17, 33, 5), (64, 64, 64), (70, 19, 131)]
)
@pytest.mark.parametrize("leaf", [4, 16])
def test_inner_products_are_exact_despite_intermediate_overflow(shape, leaf):
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(-(2**28), 2**28, (num_rows, shape[1]))
        for num_rows in (shape[0], shape[2])
    )
    assert (
        inner_products(left, right, leaf)
        == left.astype(object) @ right.astype(object).T
    ).all()


def test_heaps_keep_top_k_within_score_bounds_across_tiles():
    rng = np.random.default_rng(1)
    scores = rng.integers(-6, 6, (30, 90))
    is_allowed = rng.random((30, 90)) < 0.3
    lower_bounds, upper_bounds = rng.integers(-7, 7, (2, 30))
    heaps = ScoreHeaps(lower_bounds, upper_bounds, 3)
    for start in range(0, 90, 7):
        heaps.offer(
            scores[:, start : start + 7], is_allowed[:, start : start + 7], start
        )
    for heap_id, row in enumerate(scores):
        is_eligible = (
            is_allowed[heap_id]
            & (lower_bounds[heap_id] <= row)
            & (row <= upper_bounds[heap_id])
        )
        ranked = [i for i in np.argsort(-row, kind="stable") if is_eligible[i]]
        assert [
            i
            for entry_heap_id, _, i in zip(*heaps.entries())
            if entry_heap_id == heap_id
        ] == ranked[:3]


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(block_values=64 * 50, tile=(20, 18))]
)
def test_triplets_match_brute_force(spark, cluster_like, mining):
    rng = Random(2)
    rows = [
        (n, [rng.randint(-3, 3) / 300 for _ in range(40)], rng.choice([0, 0, 0, 1, 2]))
        for n in range(300)
    ]
    rows += [(n, rows[0][1], n % 4) for n in range(300, 450)]
    rows += [
        *(
            (600 + 3 * n, vector, 1)
            for n, vector in enumerate(
                [None, [], [0.0] * 40, [None], [math.nan], [1, -math.inf]]
            )
        ),
        (900, [1.0] * 45, 77),
        (903, [-4000.5, 9000.25], 2),
        (906, [1.0], None),
        (None, [1.0], 1),
        (-3, rows[1][1], -1),
        (2**63 - 2, rows[1][1], -1),
        rows[3],
        (6, [0.5] * 40, 0),
    ]
    triplets_df = mine_hard_negatives(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), col("vec_id") % 3 == 0, mining
    )
    expected = hard_negatives(rows, lambda vec_id: vec_id % 3 == 0)
    assert len(expected) > 500
    assert_same_rows(triplets_df, expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 1), (2, [1.0], 1)], [(0, [1.0], 1), (2, [1.0], 2)]]
)
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    assert_same_rows(
        mine_hard_negatives(
            create_df(spark, rows, EMBEDDINGS_SCHEMA), col("vec_id") == 0
        ),
        [],
    )


def test_rejects_scores_that_overflow_int64(spark):
    with pytest.raises(ValueError, match="do not fit 64 bits"):
        mine_hard_negatives(
            create_df(spark, [(0, [1e30], 1)], EMBEDDINGS_SCHEMA), lit(True)
        )
