"""Fast byte-level BPE encoding that produces the same token ids as tokenizing each text in full.

Byte-level BPE never merges across the start of a word, so texts are split into fragments at pre-tokenizer boundaries
and each task encodes each distinct fragment once. Single-word fragments need no further splitting and go straight to
the faster ``tiktoken`` implementation, using the tokenizer's own merges. Fragments too long for a single call are
encoded in windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from capturelake.llm.batches import (
    ArrayFunction,
    bounded_slices,
    sizes_to_bounds,
    byte_lengths,
    concat_binaries,
    split_into_binaries,
    memoized,
)
from capturelake.llm.windowed_encoding import encode_in_windows

TOKEN_ID = np.dtype("<u4")

# Letters outside the BMP fall back to the tokenizer, since the libraries' Unicode versions disagree on them.
_PLAIN_WORD = r"^ ?[^\P{L}\x{10000}-\x{10FFFF}]+$"
_LONGEST_PLAIN_WORD = 200
# The tokenizer uses on the order of 100 bytes of working memory per token.
_BYTES_PER_CALL = 256 * 1024
# Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
_UNICODE_SPACE_LEAD_BYTES = frozenset({0xC2, 0xE1, 0xE2, 0xE3})
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class ByteLevelVocabulary:
    """Token ids by byte sequence, byte lengths by token id, and bytes that make a preceding space unsafe to split at."""

    ranks: dict[bytes, int]
    token_bytes: np.ndarray
    unsafe_starts: frozenset[int]

    @classmethod
    def of(cls, config: dict) -> "ByteLevelVocabulary | None":
        """Build from a tokenizer's JSON config; return None unless it is plain byte-level BPE with ids in merge order."""
        if not _is_plain_byte_level_bpe(config):
            return None
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        remapped = {
            chr(256 + index): byte
            for index, byte in enumerate(sorted(set(range(256)) - set(printable)))
        }
        vocabulary = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        merged = ["".join(pair).replace(" ", "") for pair in config["model"]["merges"]]
        tokens = [*map(chr, printable), *remapped, *merged]
        if not vocabulary.keys() >= set(tokens) or any(
            vocabulary[a] >= vocabulary[b] for a, b in pairwise(merged)
        ):
            return None

        token_to_id = vocabulary | {
            token["content"]: token["id"] for token in added_tokens
        }
        token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        byte_decoder = str.maketrans(remapped)
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
            for token in tokens
        }
        return cls(
            ranks,
            token_bytes,
            _UNICODE_SPACE_LEAD_BYTES
            | {ord(token["content"][0]) for token in added_tokens},
        )

    def encoder(self, tokenizer: Tokenizer) -> ArrayFunction:
        """Return a function that encodes each text as one binary value of token ids."""
        word_encoder = tiktoken.Encoding(
            "words", pat_str="[^\n]+", mergeable_ranks=self.ranks, special_tokens={}
        )

        def encode_words(words: list[str]) -> list[int]:
            return word_encoder.encode_ordinary("\n".join(words))

        def encode_with_tokenizer(fragments: list[str]) -> list[int]:
            return tokenizer.encode_batch_fast(
                [fragments], is_pretokenized=True, add_special_tokens=False
            )[0].ids

        @memoized
        def encode_fragments(fragments: pa.Array) -> pa.Array:
            texts = fragments.cast(pa.string())
            lengths = byte_lengths(fragments)
            is_word = pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            is_word = is_word & (lengths <= _LONGEST_PLAIN_WORD)
            is_long = lengths > _BYTES_PER_CALL
            word_rows, other_rows, long_rows = map(
                np.flatnonzero, (is_word, ~is_word & ~is_long, is_long)
            )
            id_lists = chain(
                map(encode_words, _batch_texts(texts.take(word_rows))),
                map(encode_with_tokenizer, _batch_texts(texts.take(other_rows))),
                (encode_in_windows(tokenizer, texts[row].as_py()) for row in long_rows),
            )
            ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID)
            order = np.concatenate([word_rows, other_rows, long_rows])
            bounds = np.searchsorted(
                sizes_to_bounds(self.token_bytes[ids]), sizes_to_bounds(lengths[order])
            )
            return split_into_binaries(ids, bounds).take(
                np.argsort(order, kind="stable")
            )

        def encode(texts: pa.Array) -> pa.Array:
            data = concat_binaries(texts)
            text_bounds = sizes_to_bounds(byte_lengths(texts))
            bounds = self._fragment_bounds(data, text_bounds)
            fragments = split_into_binaries(data, bounds).dictionary_encode()
            encoded = encode_fragments(fragments.dictionary).take(fragments.indices)
            return split_into_binaries(
                concat_binaries(encoded),
                sizes_to_bounds(byte_lengths(encoded))[
                    np.searchsorted(bounds, text_bounds)
                ],
            )

        return encode

    def _fragment_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Split between texts, before a word's leading space, and between a letter and a period, comma or newline."""
        begins_word = data > ord(" ")
        for byte in self.unsafe_starts:
            begins_word &= data != byte
        is_letter = (data | 0x20) - ord("a") < 26
        ends_word = (data == ord(".")) | (data == ord(",")) | (data == ord("\n"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & begins_word[1:]
        is_boundary[1:-1] |= is_letter[:-1] & ends_word[1:]
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer.items()
        and config["normalizer"] is None
        and model.get("type") == "BPE"
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(" \n.,")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    return (
        texts[rows].to_numpy(zero_copy_only=False).tolist()
        for rows in bounded_slices(texts, _BYTES_PER_CALL)
    )
