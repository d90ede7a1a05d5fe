"""Test windowed encoding against direct tokenization on texts with no safe split point.

The windows are very small so that their boundaries fall at every kind of position.
"""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from capturelake.llm import recipe
from capturelake.llm.byte_level import TOKEN_ID
from capturelake.llm.tokenizing import tokenize_into_pieces
from capturelake.llm.vocabularies import resolve_tokenizer_path
from capturelake.llm.windowed_encoding import encode_in_windows
from tests.llm.corpora import documents
from tests.support.rows import assert_same_rows

ALPHABETS = [
    "a",
    "ab",
    "etaoinshr",
    "0123456789",
    "0",
    "=",
    "-=*'",
    " ",
    " \n\t\xa0",
    "中文字的",
    "é\U0001f600",
    "'sl d",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(recipe.TOKENIZER)))


@pytest.mark.parametrize("window", [16, 17, 50])
def test_token_ids_match_tokenizer_for_all_character_classes(tokenizer, window):
    rng = Random(window)
    alphabets = [
        *ALPHABETS,
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
    ]
    for _ in range(1000):
        runs = (
            rng.choices(rng.choice(alphabets), k=rng.choice([1, 2, 13, 90]))
            for _ in range(6)
        )
        text = "".join(map("".join, runs))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode_in_windows(tokenizer, text, window).tolist() == expected


def test_empty_text_returns_no_ids_and_undersized_window_raises(tokenizer):
    assert not encode_in_windows(tokenizer, "")
    with pytest.raises(ValueError, match="at least 16"):
        encode_in_windows(tokenizer, "text", 15)


def test_token_ids_match_for_batch_of_short_and_long_unspaced_texts(spark, tokenizer):
    rng = Random(1)
    texts = [
        "a short one",
        *(
            "".join(rng.choices(letters, k=300_000))
            for letters in ("etaoinshr", "aZ7+/")
        ),
        "",
    ]
    tokenized_df = tokenize_into_pieces(
        documents(spark, enumerate(texts)).coalesce(1),
        resolve_tokenizer_path(recipe.TOKENIZER),
        10**6,
        0,
    )
    expected = (
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], TOKEN_ID)
        for text in texts
    )
    assert_same_rows(
        tokenized_df.select("doc_id", "token_ids"),
        enumerate(ids.tobytes() for ids in expected),
    )
