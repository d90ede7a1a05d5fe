"""Test the forward algorithm against exhaustive segmentation, and language ID accuracy on held-out documents."""

import math
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from capturelake.llm import queries
from capturelake.llm.corpus import bounded_sample
from capturelake.llm.language_id import train_language_identifier
from capturelake.llm.segmentations import (
    Lattice,
    PieceTrie,
    expected_piece_counts,
    word_log_likelihoods,
)
from tests.llm.corpora import (
    documents,
    is_held_out,
    evaluate_on_texts,
    generate_prose,
    stored,
)
from tests.support.rows import assert_same_rows, create_df, collect_tuples


def iter_segmentations(word: bytes, pieces: list[bytes]) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(word[len(piece) :], pieces)
            )


def test_lattices_sum_over_all_segmentations():
    trie = PieceTrie(
        [b"ab", b"aba", b"bab", b"aa", b"abab", b"abbbb", "é".encode(), b"a"]
    )
    words = [b"a", b"ababab", b"aaaaa", b"abbb", "béab".encode(), b"\0z"]
    log_probs = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2)
    ).T
    weights = np.arange(1, len(words) + 1)
    piece_counts = np.zeros(len(trie.pieces))
    lattice = Lattice(pa.array(words), trie)
    for word, weight, actual in zip(words, weights, lattice.log_likelihoods(log_probs)):
        paths = list(iter_segmentations(word, trie.pieces))
        assert np.exp(actual) == pytest.approx(
            sum(np.exp(log_probs[path].sum(axis=0)) for path in paths), rel=1e-9, abs=0
        )
        for path in paths:
            np.add.at(
                piece_counts,
                path,
                weight * math.exp(log_probs[path, 0].sum() - actual[0]),
            )
    assert lattice.expected_counts(log_probs[:, 0], weights) == pytest.approx(
        piece_counts
    )


def test_predictions_match_brute_force_posterior(spark):
    labelled = [("abab aab", "x"), ("ABA ab", "x"), ("bab bb ba", "y")]
    train_df = create_df(
        spark,
        [(n, *row) for n, row in enumerate(labelled)],
        "doc_id bigint, text string, lang string",
    )
    identifier = train_language_identifier(
        train_df, [b"ab", b"aba", b"bab", b" a", b" b", b"bb"], iterations=2
    )
    pieces = identifier.trie.pieces
    texts = ["a", "b", "ab ba", " Ba\taba\n", "bba a"]

    def segment_words(text: str) -> list[list[list[int]]]:
        return [
            list(iter_segmentations(f" {word}".encode(), pieces))
            for word in text.lower().split()
        ]

    def compute_joint_scores(language: str) -> list[float]:
        train_texts, probs = [
            text for text, label in labelled if label == language
        ], np.full(len(pieces), 1 / len(pieces))
        for _ in range(2):
            piece_counts = np.zeros(len(pieces))
            for paths in segment_words(" ".join(train_texts)):
                for path in paths:
                    np.add.at(
                        piece_counts,
                        path,
                        probs[path].prod()
                        / sum(probs[other].prod() for other in paths),
                    )
            probs = 0.99 * piece_counts / piece_counts.sum() + 0.01 / len(pieces)
        return [
            len(train_texts)
            * math.prod(
                sum(probs[path].prod() for path in paths) for paths in segment_words(t)
            )
            for t in texts
        ]

    expected = [
        ("xy"[int(y > x)], pytest.approx(max(x, y) / (x + y), rel=1e-4))
        for x, y in zip(*map(compute_joint_scores, "xy"))
    ]
    assert (
        list(map(tuple, evaluate_on_texts(spark, identifier.identify("text"), texts)))
        == expected
    )


@pytest.mark.parametrize("size", [1_500, 100_000])
def test_chunked_long_words_match_full_lattice(size):
    trie = PieceTrie([b"ab", b"aba", b"bab", b"aa", b"abab", b"a" * 9])
    rng = Random(0)
    words = [
        bytes(rng.choices(b"aab", k=length))
        for length in (3, 1024, 1025, 1027, 2048, 3000)
    ] + [b"a" * 3000]
    log_probs = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2)
    ).T
    words, weights = pa.array(words), np.arange(1, len(words) + 1)
    full_lattice = Lattice(words, trie)
    assert word_log_likelihoods(words, trie, log_probs, size) == pytest.approx(
        full_lattice.log_likelihoods(log_probs), rel=1e-12
    )
    counts = expected_piece_counts(words, weights, trie, log_probs[:, 0], size)
    assert counts == pytest.approx(
        full_lattice.expected_counts(log_probs[:, 0], weights)
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    predicted = queries.predicted_languages(spark, corpus_dir).toArrow()
    rows = stored(corpus_dir)
    assert_same_rows(
        predicted.select([0, 1]),
        [(row["doc_id"], is_held_out(row["doc_id"], 4)) for row in rows],
    )

    predictions_by_id = {
        doc_id: (lang, score) for doc_id, _, lang, score in collect_tuples(predicted)
    }
    is_correct = []
    for row in (row for row in rows if row["doc_id"] is not None):
        lang, score = predictions_by_id[row["doc_id"]]
        assert 0 <= score <= 1 and (lang == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
        if (
            is_held_out(row["doc_id"], 4)
            and row["lang"]
            and len(row["text"] or "") > 100
        ):
            is_correct.append(lang == row["lang"])
    assert np.mean(is_correct) > 0.98


def test_classifies_short_and_long_texts_after_training_on_bounded_sample(spark):
    langs = ["de", "en", "fi"]
    docs = documents(
        spark,
        [(i, generate_prose(i, lang=lang), lang) for i, lang in enumerate(langs * 80)],
    )
    assert_same_rows(bounded_sample(docs, 5, ["lang"]).select("lang"), zip(langs * 5))
    assert bounded_sample(docs, 5).count() == 5

    identifier = train_language_identifier(
        docs, [b"sch", b" th", b"ing", b"aa"], documents_per_language=5
    )
    texts = [generate_prose(-1, 6, lang).upper() for lang in langs] + [
        "".join(generate_prose(-2, 3000, lang).split()) for lang in langs
    ]
    # This text has a long English prefix but is mostly Finnish.
    texts.append(generate_prose(-3, 20_000) + " " + generate_prose(-4, 90_000, "fi"))
    assert [
        lang for lang, _ in evaluate_on_texts(spark, identifier.identify("text"), texts)
    ] == [*langs, *langs, "fi"]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1, "same", "b"), (2, "same", "a")], ("a", 0.5)),
        ([(1, "same", None), (2, None, "a")], ("und", 0)),
    ],
)
def test_handles_ties_and_missing_training_data(spark, rows, expected):
    identifier = train_language_identifier(documents(spark, rows), [], iterations=1)
    assert evaluate_on_texts(spark, identifier.identify("text"), ["same"]) == [expected]
