"""Test scores against the per-n-gram smoothing formula, and check that automaton probabilities sum to one."""

import math
from collections import Counter
from collections.abc import Iterator
from inspect import signature

import numpy as np
import pytest
from pyspark.sql.functions import col

from capturelake.llm import queries
from capturelake.llm.backoff_automaton import (
    PRIOR_POWER,
    PRIOR_SCALE,
    BackoffAutomaton,
    NGrams,
)
from capturelake.llm.batches import (
    sizes_to_bounds,
    byte_lengths,
    pack_integers,
    unpack_integers,
)
from capturelake.llm.count_exchange import distinct_keys, plan_tiers
from capturelake.llm.language_model import score_documents
from tests.llm.corpora import (
    documents,
    is_held_out,
    get_lowercase_words,
    generate_prose,
    stored,
)
from tests.support.rows import collect_tuples


def compute_reference_scores(
    rows: list[tuple[int | None, str | None, bool]], order: int
) -> Iterator[tuple]:
    """Yield (id, n_tokens, n_known, train_tokens, unigram score, model score) for each (id, text, is_train) row."""
    tokenized_docs = [(b"", *get_lowercase_words(text), b"") for _, text, _ in rows]
    counts = Counter(
        tokens[start:end]
        for tokens, (_, _, is_train) in zip(tokenized_docs, rows)
        for end in range(2, len(tokens) + 1)
        for start in range(max(end - order, 0), end)
        if is_train
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    train_tokens = sum(unigram_counts)
    vocab_size = len(unigram_counts)

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (train_tokens + vocab_size + 1)
        context_count = counts[ngram[:-1]]
        backoff_prob = compute_probability(ngram[1:])
        prior = PRIOR_SCALE * context_count**PRIOR_POWER
        return (
            (counts[ngram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )

    for (doc_id, _, _), tokens in zip(rows, tokenized_docs):
        ngrams = [
            tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        scores = (
            sum(math.log10(compute_probability(ngram[-length:])) for ngram in ngrams)
            for length in (1, order)
        )
        yield doc_id, len(ngrams), sum(
            counts[ngram[-1:]] > 0 for ngram in ngrams
        ), train_tokens, *scores


def assert_same_scores(
    actual_rows: list[tuple], expected_rows: Iterator[tuple]
) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: str(row[:4]))
        for rows in (actual_rows, expected_rows)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert np.array([row[4:] for row in actual]) == pytest.approx(
        np.array([row[4:] for row in expected]), rel=1e-9
    )


def test_scores_match_brute_force_and_beat_unigrams_on_held_out_text(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"], not is_held_out(row["doc_id"], 7))
        for row in stored(corpus_dir)
    ]
    scored = queries.language_model_scores(spark, corpus_dir).toArrow().sort_by("score")
    expected = sorted(compute_reference_scores(rows, order=3), key=lambda row: row[-1])
    assert_same_scores(
        collect_tuples(scored.drop_columns(["held_out", "score_per_token"])),
        iter(expected),
    )

    held_out = [row for row in scored.to_pylist() if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, _, is_train in rows if not is_train
    }
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


@pytest.mark.parametrize(
    ("order", "trained_below", "fan_in"),
    [(1, 20, 2), (2, 20, 4), (5, 20, 100), (3, 0, 100)],
)
def test_scores_match_brute_force_across_orders_with_small_blocks_and_multiple_tiers(
    spark, order, trained_below, fan_in
):
    texts = [None, "a", *(generate_prose(i % 7, 3 * i) for i in range(28))]
    docs = documents(spark, enumerate(texts)).coalesce(2)
    scored_df = score_documents(
        docs, col("doc_id") < trained_below, order, block_bytes=900, fan_in=fan_in
    )
    actual = collect_tuples(
        scored_df.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
        )
    )
    assert_same_scores(
        actual,
        compute_reference_scores(
            [(i, text, i < trained_below) for i, text in enumerate(texts)], order
        ),
    )


def test_hot_key_does_not_exceed_reducer_fan_in():
    key, count, senders = np.array([2**63], np.uint64), np.array([1]), range(5_000)
    for tier in plan_tiers(
        blocks=len(senders), keys=5_000_000_000, fan_in=20, least_desks=8
    ):
        fan_in_by_reducer = Counter(
            tier.questions(0, sender, key, count)["desk"][0].as_py()
            for sender in senders
        )
        assert max(fan_in_by_reducer.values()) <= 20
        senders = [reducer // tier.ranges for reducer in fan_in_by_reducer]
    assert senders == [0]


@pytest.mark.parametrize("gigabytes", [3, 30, 52, 1_000, 100_000])
def test_exchange_row_count_scales_linearly_with_corpus_size(gigabytes):
    def estimate_rows_per_gb(size_gb: float) -> float:
        num_blocks = round(320 * size_gb)
        fan_in = signature(score_documents).parameters["fan_in"].default
        tiers = plan_tiers(num_blocks, round(267e6 * size_gb), fan_in, least_desks=8)
        sender_counts = [num_blocks, *(tier.bands for tier in tiers)]
        return (
            max(count * tier.ranges for count, tier in zip(sender_counts, tiers))
            / size_gb
        )

    assert estimate_rows_per_gb(gigabytes) <= 10 * estimate_rows_per_gb(0.5)


@pytest.mark.parametrize(
    ("count", "bits"), [(0, 64), (1, 64), (4_096, 64), (4_096, 20)]
)
def test_distinct_keys_match_numpy_even_when_only_low_bits_differ(count, bits):
    keys = np.tile(
        np.random.default_rng(0).integers(2**bits, size=count, dtype=np.uint64), 2
    )
    assert all(
        map(np.array_equal, distinct_keys(keys), np.unique(keys, return_inverse=True))
    )


def test_integer_packing_uses_smallest_supported_width_and_round_trips():
    segments = [[0], [255, 1], [0, 256, 7], [2**48 - 1], [2**56], [3, 2**64 - 1]]
    numbers = np.array(sum(segments, []), np.uint64)
    sizes = np.array(list(map(len, segments)))
    packed = pack_integers(numbers, sizes_to_bounds(sizes))
    assert (byte_lengths(packed) / sizes).tolist() == [1, 1, 2, 6, 8, 8]
    assert np.array_equal(unpack_integers(packed, sizes), numbers)
    assert len(unpack_integers(packed[:0], sizes[:0])) == 0


def test_transition_probabilities_sum_to_one_for_each_state():
    # Token 4 is absent from the training data, so it represents all out-of-vocabulary words.
    stream = np.array([0, 1, 2, 1, 2, 3, 0, 2, 2, 1, 0, 4, 0], np.int32)
    train_tokens = 10
    levels = []
    for length in (1, 2, 3):
        ends = np.array(
            [
                end
                for end in range(length - 1, len(stream))
                if stream[end - length + 2 : end].all()
            ]
        )
        _, ngram_ids = np.unique(
            [stream[end - length + 1 : end + 1] for end in ends],
            axis=0,
            return_inverse=True,
        )
        levels.append(
            NGrams(
                ends,
                ngram_ids,
                np.bincount(ngram_ids, (ends >= 1) & (ends <= train_tokens)),
            )
        )
    automaton = BackoffAutomaton(stream, levels, train_tokens, 4)
    state = 0
    visited = set()
    for token in stream:
        next_states, log_probs = automaton.advance(np.full(5, state), np.arange(5))
        assert (10**log_probs).sum() == pytest.approx(1)
        state = next_states[token]
        visited.add(state)
    assert len(visited) > 6
