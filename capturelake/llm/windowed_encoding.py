"""Exact byte-level BPE encoding, one window at a time, for text with no safe split point.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair: the first merge to
cross a boundary would also cross it if that pair were encoded alone. A very long word can therefore be encoded in
chunks. When a chunk boundary fails this check, the encoder backtracks and re-encodes the preceding tokens together with
the new chunk.
"""

import re
from array import array
from collections.abc import Iterator

from tokenizers import Tokenizer
from tokenizers.models import Model

# A word boundary depends on fewer than this many following characters.
_LOOKAHEAD = 4


def encode_in_windows(tokenizer: Tokenizer, text: str, window: int = 8192) -> array:
    """Return the same ids as ``tokenizer.encode`` without special tokens, for any ``window`` size (in characters)."""
    if window < 4 * _LOOKAHEAD:
        raise ValueError(f"A window has at least {4 * _LOOKAHEAD} characters: {window}")
    added_tokens = {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    added_token_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    ids, model = array("I"), tokenizer.model
    for segment in (
        re.split(f"({added_token_pattern})", text) if added_tokens else [text]
    ):
        if segment in added_tokens:
            ids.append(added_tokens[segment])
            continue
        word_start = len(ids)
        for chunk, ends_word in _iter_word_chunks(tokenizer, segment, window):
            _extend_word(model, ids, word_start, chunk)
            if ends_word:
                word_start = len(ids)
    return ids


def _iter_word_chunks(
    tokenizer: Tokenizer, text: str, window: int
) -> Iterator[tuple[str, bool]]:
    """Yield ``(chunk, ends_word)`` pairs in the tokenizer's alphabet, splitting only words that fill a window.

    Such a word is a run of a single character class, so pre-tokenizing from its middle finds the same end.
    """
    pre_tokenize, start = tokenizer.pre_tokenizer.pre_tokenize_str, 0
    while start < len(text):
        safe_end = window if start + window >= len(text) else window - _LOOKAHEAD
        if words := [
            (word, end)
            for word, (_, end) in pre_tokenize(text[start : start + window])
            if end <= safe_end
        ]:
            yield from ((word, True) for word, _ in words)
            start += words[-1][1]
        else:
            yield "".join(
                word for word, _ in pre_tokenize(text[start : start + window // 2])
            ), False
            start += window // 2


def _extend_word(model: Model, ids: array, word_start: int, chunk: str) -> None:
    """Update ``ids[word_start:]`` in place to encode its current bytes followed by ``chunk``."""

    def encode(symbols: str) -> list[int]:
        return [token.id for token in model.tokenize(symbols)]

    def is_valid_boundary(*token_pair: int) -> bool:
        return encode("".join(map(model.id_to_token, token_pair))) == list(token_pair)

    new_ids, backtrack_size = encode(chunk), 4
    while len(ids) > word_start and not is_valid_boundary(ids[-1], new_ids[0]):
        backtrack_start = max(len(ids) - backtrack_size, word_start)
        chunk = "".join(map(model.id_to_token, ids[backtrack_start:])) + chunk
        del ids[backtrack_start:]
        new_ids = encode(chunk)
        backtrack_size = 2 * backtrack_size
    ids.extend(new_ids)
