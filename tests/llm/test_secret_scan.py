"""Test known secret patterns against reference regular expressions, and the Markov models on held-out samples.

All credentials in this module are fake.
"""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from capturelake.llm import queries
from capturelake.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    train_randomness_model,
)
from capturelake.llm.vocabularies import read_token_bytes, resolve_tokenizer_path
from tests.llm.corpora import evaluate_on_texts, stored
from tests.llm.spans import build_reference_report, find_reference_spans
from tests.support.rows import assert_same_rows, create_df

RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


@pytest.fixture(scope="module")
def english() -> list[str]:
    tokens = read_token_bytes(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return [
        token[1:].decode()
        for token in tokens
        if token[:1] == b" " and token[1:].isalpha() and token.islower()
    ]


@pytest.fixture(scope="module")
def model(spark, english):
    return train_randomness_model(generate_labelled_samples(spark, english[::2]))


def test_report_flags_known_patterns_and_ignores_prose(spark, corpus_dir, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    assert_same_rows(
        queries.secret_spans(spark, corpus_dir),
        [build_reference_report(row, RULES) for row in stored(corpus_dir)],
    )


def test_detects_known_patterns_in_random_text(spark, model):
    rng = Random(5)
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "ſecret",
        "passwd",
        *"=:\"' \né\U0001f600",
        "x",
    ]
    parts += ["AKIA", "Q7" * 4, "abcdef012345"]
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)),
    ]
    actual = evaluate_on_texts(
        spark, find_secrets("text", model, min_log_ratio=math.inf), texts
    )
    assert [[span[:3] for span in spans] for spans in actual] == [
        find_reference_spans(text, RULES) for text in texts
    ]
    assert {span[0] for spans in actual for span in spans} == set(RULES)


def test_scores_match_reference_markov_log_likelihood_ratio(spark, english):
    def trigrams(token: str) -> list[str]:
        return [f"^^{token}"[i : i + 3] for i in range(len(token))]

    def probability(label: bool, ngram: str) -> float:
        lower_order_prob = probability(label, ngram[1:]) if len(ngram) > 1 else 1 / 68
        return (ngram_counts[label, ngram] + 30 * lower_order_prob) / (
            context_counts[label, ngram[:-1]] + 30
        )

    samples = generate_labelled_samples(spark, english, per_label=300)
    ngrams = [
        (label, trigram[i:])
        for token, label in samples.collect()
        for trigram in trigrams(token)
        for i in range(3)
    ]
    ngram_counts = Counter(ngrams)
    context_counts = Counter((label, ngram[:-1]) for label, ngram in ngrams)
    tokens = [
        "",
        "x",
        *(
            row.token
            for row in generate_labelled_samples(
                spark, english, per_label=100, seed=2
            ).collect()
        ),
    ]
    expected = [
        sum(
            math.log(probability(True, t) / probability(False, t))
            for t in trigrams(token)
        )
        for token in tokens
    ]
    assert train_randomness_model(samples).score(pa.array(tokens)) == pytest.approx(
        expected, abs=0.01
    )


def test_accuracy_on_held_out_samples(spark, english, model):
    held_out = generate_labelled_samples(
        spark, english[1::2], per_label=3000, seed=1
    ).toArrow()
    flagged = model.score(held_out["token"].combine_chunks()) >= 10
    is_random = held_out["is_random"].to_numpy()
    assert np.mean(flagged[is_random]) > 0.97 and np.mean(flagged[~is_random]) < 0.002


def test_flags_random_tokens_not_covered_by_known_pattern(spark, model):
    key = "q8ZrT2vXk0LmB7wYc4NfJ9hD"
    names = "getElementsByTagName MAX_CONNECTION_RETRIES /usr/share/documentation internationalization 2024-01-15-notes"
    texts = [f"é {key} {names}", f"secret={key}", "word" * 250_000 + " " + key]
    actual = [
        [span[:3] for span in spans]
        for spans in evaluate_on_texts(spark, find_secrets("text", model), texts)
    ]
    assert actual == [
        [("random", 2, 26)],
        [("assign", 0, 31)],
        [("random", 1_000_001, 1_000_025)],
    ]


def test_scores_are_zero_without_valid_training_samples(spark):
    samples = create_df(
        spark,
        [(None, True), ("x", None), ("", False)],
        "token string, is_random boolean",
    )
    assert train_randomness_model(samples).score(
        pa.array(["q8ZrT2vXk0LmB7wY", ""])
    ).tolist() == [0, 0]
