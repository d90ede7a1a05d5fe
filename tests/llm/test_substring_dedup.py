"""Test substring deduplication by window doubling against a brute-force count of all full-length windows."""

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from capturelake.llm import queries
from capturelake.llm.packets import GroupSizes
from capturelake.llm.substring_dedup import remove_repeated_passages, window_lengths
from tests.llm.corpora import generate_prose, run_sql, stored, words_of
from tests.support.rows import assert_same_rows, create_df


def deduplicate_word_windows(texts: list[str | None], window: int) -> list[list[str]]:
    word_lists = list(map(words_of, texts))
    ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    deduped = []
    for words, doc_ngrams in zip(word_lists, ngrams):
        is_removed = np.zeros(len(words), bool)
        for i, ngram in enumerate(doc_ngrams):
            is_removed[i : i + window] |= counts[ngram] > 1
        deduped.append(
            [word for word, removed in zip(words, is_removed) if not removed]
        )
    return deduped


def test_query_matches_brute_force_and_sql(spark, corpus_dir):
    rows = stored(corpus_dir)
    texts = [row["text"] for row in rows]
    expected = [
        (
            row["doc_id"],
            len(words),
            len(words) - len(deduped),
            sha256(" ".join(deduped).encode()).hexdigest(),
        )
        for row, words, deduped in zip(
            rows, map(words_of, texts), deduplicate_word_windows(texts, 35)
        )
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)
    assert Counter(
        run_sql(queries.equivalent_sql("repeated_passages"), corpus_dir)
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("window", "shortest", "sizes"), [(1, 8, GroupSizes()), (13, 3, GroupSizes(300, 3))]
)
def test_level_wise_pruning_matches_brute_force_on_three_word_vocabulary(
    spark, window, shortest, sizes
):
    rng = Random(window)
    texts = [
        " ".join(rng.choices("abc", k=size)) + f" end{size}"
        for size in [*range(60), 4095, 4096, 9000]
    ]
    corpus_df = create_df(spark, enumerate(texts), "doc_id int, text string")
    deduped_df = remove_repeated_passages(corpus_df, window, shortest, sizes)
    expected = enumerate(map(" ".join, deduplicate_word_windows(texts, window)))
    assert_same_rows(deduped_df.selectExpr("doc_id", "trim(text)"), expected)


def test_merges_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        ("x", " one\ta b c d\n\ntwo  b c d e f g"),
        ("y", "a b c d\nthree e f g"),
        ("z", "a b"),
        ("z", None),
    ]
    assert_same_rows(
        remove_repeated_passages(
            create_df(spark, rows, "doc_id string, text string"), window=3
        ),
        [
            ("x", " one\ttwo  ", 12, 10, ((1, 5), (6, 12))),
            ("y", "three ", 8, 7, ((0, 4), (5, 8))),
            ("z", "a b", 2, 0, ()),
            ("z", "", 0, 0, ()),
        ],
    )


def test_doubling_stops_when_no_candidates_remain(spark, empty_dir):
    texts = [
        generate_prose(1),
        f"{generate_prose(2)} {' '.join(words_of(generate_prose(1))[:34])}",
    ]
    deduped_df = remove_repeated_passages(
        create_df(spark, enumerate(texts), "doc_id int, text string"), 35
    )
    assert_same_rows(deduped_df.select("doc_id", "text"), enumerate(texts))
    assert_same_rows(queries.repeated_passages(spark, empty_dir), [])


def test_window_length_doubles_at_each_level():
    assert window_lengths(35, 8) == [9, 18, 35]
    assert window_lengths(50, 1) == [1, 2, 4, 7, 13, 25, 50]


@pytest.mark.parametrize(
    ("records", "shuffles"), [(0, 1), (10**8, 1), (8 * 10**9, 1), (3 * 10**13, 2)]
)
def test_group_size_and_fan_out_stay_bounded_as_corpus_grows(records, shuffles):
    steps = GroupSizes().steps(records, cores=16)
    assert (
        len(steps) == shuffles
        and max(np.diff([0, *steps])) <= 14
        and records >> steps[-1] <= 2**19
    )
