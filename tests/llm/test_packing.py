"""Test token ids against the reference tokenizer, packing plans against bounds, and the pack/unpack round trip."""

import json
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from capturelake.llm import queries, recipe
from capturelake.llm.byte_level import TOKEN_ID
from capturelake.llm.linear_grouping import plan_layouts
from capturelake.llm.packing import assemble_sequences, pack_pieces
from capturelake.llm.tokenizing import tokenize_into_pieces
from capturelake.llm.vocabularies import read_token_bytes, resolve_tokenizer_path
from tests.llm.corpora import documents, generate_prose, stored
from tests.support.rows import assert_same_rows, create_df, collect_tuples


def encode_texts(
    texts: list[str | None], tokenizer_name: str = recipe.TOKENIZER
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], TOKEN_ID
        )
        for text in texts
    ]


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return each sequence's token count, asserting that the (sequence, offset, length) placements are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_every_piece_has_expected_token_ids_and_valid_placement(spark, corpus_dir):
    rows, expected = stored(corpus_dir), []
    for row, ids in zip(rows, encode_texts([row["text"] for row in rows])):
        bounds = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        for piece_index, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    stop - start,
                    crc32(ids[start:stop].tobytes()),
                )
            )

    packed = queries.packed_sequences(spark, corpus_dir).toArrow()
    assert_same_rows(packed.drop_columns(["sequence_id", "offset"]), expected)
    lengths = get_sequence_lengths(
        collect_tuples(packed.select(["sequence_id", "offset", "length"]))
    )
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * sum(lengths) / 2048 + 1


@pytest.mark.parametrize("name", [recipe.TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_token_ids_match_reference_tokenizer(spark, name):
    rng = Random(3)
    special_token = json.loads(resolve_tokenizer_path(name).read_text())[
        "added_tokens"
    ][0]["content"]
    parts = [
        *" \n\t.,'sdZ7é<\xa0\x85 　\x1c\x7f中\U0001f600",
        "  ",
        " ",
        "the",
        "'ll",
        "\r\n",
        special_token,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)]
    tokens = [
        token.decode(errors="ignore")
        for token in read_token_bytes(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    ]
    texts += ["\n".join(tokens), "".join(rng.sample(tokens, 20_000))]
    tokenized_df = tokenize_into_pieces(
        documents(spark, enumerate(texts)).coalesce(1),
        resolve_tokenizer_path(name),
        10**6,
        end_id=0,
    )
    assert_same_rows(
        tokenized_df.select("doc_id", "token_ids"),
        enumerate(ids.tobytes() for ids in encode_texts(texts, name)),
    )


def test_documents_round_trip_through_packed_sequences(spark, cluster_like):
    texts = [*(generate_prose(i, 1 + i % 20) for i in range(60)), *["the same"] * 200]
    pieces_df = tokenize_into_pieces(
        documents(spark, enumerate(texts)).coalesce(2),
        resolve_tokenizer_path(recipe.TOKENIZER),
        64,
        0,
    )
    actual = []
    for _, token_ids, doc_ids, offsets in collect_tuples(
        assemble_sequences(pack_pieces(pieces_df, 64, groups=4, salt_size=20))
    ):
        parts = np.split(np.frombuffer(token_ids, TOKEN_ID), offsets[1:])
        actual += zip(doc_ids, (ids.tolist() for ids in parts))
    assert sorted(actual) == list(
        enumerate(ids.tolist() for ids in encode_texts(texts))
    )


@pytest.mark.parametrize("seed", range(20))
def test_plans_assign_each_piece_once_within_capacity(seed):
    rng = Random(seed)
    capacity = rng.choice([1, 7, 100, 512])
    max_count = rng.choice([3, 1000, 10**11])
    histogram = {
        rng.randint(1, capacity): rng.randint(1, max_count)
        for _ in range(rng.randrange(60))
    }
    assigned_counts = Counter()
    settings = (rng.choice([1, 5, 64]), rng.choice([0.1, 0.34]))
    copies = 1 + seed % 3
    for slots, num_sequences in plan_layouts(histogram, capacity, *settings, copies):
        assert len(dict(slots)) == len(slots) and (
            num_sequences >= copies or set(dict(slots).values()) == {1}
        )
        assert (
            num_sequences > 0
            and 0 < sum(length * count for length, count in slots) <= capacity
        )
        for length, count in slots:
            assigned_counts[length] += count * num_sequences
    assert assigned_counts == histogram


@pytest.mark.parametrize("seed", range(30))
def test_plans_are_within_one_sequence_of_optimal(seed):
    rng = Random(seed)
    histogram = {length: rng.randint(1, 4) for length in rng.sample(range(12, 70), 5)}
    candidates = product(*(range(count + 1) for count in histogram.values()))
    feasible_patterns = [
        pattern for pattern in candidates if 0 < np.dot(pattern, list(histogram)) <= 100
    ]

    @cache
    def count_min_sequences(remaining: tuple[int, ...]) -> int:
        residuals = (
            tuple(available - used for available, used in zip(remaining, pattern))
            for pattern in feasible_patterns
        )
        return min(
            (
                1 + count_min_sequences(residual)
                for residual in residuals
                if min(residual) >= 0
            ),
            default=0,
        )

    num_sequences = sum(
        layout.sequences
        for layout in plan_layouts(histogram, 100, groups=64, small_share=0.1)
    )
    assert 0 <= num_sequences - count_min_sequences(tuple(histogram.values())) <= 1


def test_configurations_reach_an_optimum_that_best_fit_alone_misses():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert (
        sum(
            layout.sequences
            for layout in plan_layouts(histogram, 1000, groups=5, small_share=0.2)
        )
        == 9000
    )
    assert (
        sum(
            layout.sequences
            for layout in plan_layouts(histogram, 1000, groups=5, small_share=0.9)
        )
        == 11_000
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 10"):
        pack_pieces(
            create_df(spark, [(1, 0, length)], "doc_id bigint, piece int, length int"),
            10,
        )
