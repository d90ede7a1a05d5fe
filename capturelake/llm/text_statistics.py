"""Exact per-text counts of words, symbols and repetitions, used to assess text quality."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from capturelake.llm.batches import (
    TokenizedTexts,
    byte_lengths,
    map_texts,
    segment_ids,
    segment_sums,
    split_words,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_letterless",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)

_SYMBOL = "[#*$%&|<>]"
_WINDOW = 8
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_SIZE = 2**18


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all 0 for null or blank text.

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>`` and uppercase letters;
    - ``n_letterless``: words with no letters;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines and those that duplicate an earlier line;
    - ``n_repeat_words``: words inside any eight-word window that occurs more than once;
    - ``n_echoes``: words identical to the preceding word.
    """
    return map_texts(
        text,
        lambda: _count,
        f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>",
    )


def _count(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    n_lines, n_distinct_lines = _count_lines(texts)

    def sum_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        return segment_sums(
            vocabulary_values.to_numpy(zero_copy_only=False)[words.codes], words.bounds
        )

    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(words.vocabulary, _SYMBOL)),
        "n_capitals": sum_per_text(
            pc.count_substring_regex(words.vocabulary, r"\p{Lu}")
        ),
        "n_letterless": sum_per_text(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\p{L}"))
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.bounds),
        "n_echoes": segment_sums(_flag_repeated_words(words), words.bounds),
    }
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = byte_lengths(pc.ascii_ltrim_whitespace(lines)) > 0
    text_indices = segment_ids(pc.list_value_length(line_lists).to_numpy())[has_word]
    distinct = np.unique(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct >> 32, minlength=len(texts)
    )


def _flag_repeated_words(words: TokenizedTexts) -> np.ndarray:
    equals_previous = np.append(words.codes == np.roll(words.codes, 1), False)
    equals_previous[words.bounds] = False
    return equals_previous[:-1]


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Flag words in windows that repeat within a text. Candidates are found by hash, then verified word by word."""
    covered = np.zeros(len(words.codes), bool)
    n_windows = len(words.codes) - _WINDOW + 1
    if n_windows < 2:
        return covered
    columns = [words.codes[offset : offset + n_windows] for offset in range(_WINDOW)]
    is_repeated, window_keys = _find_candidate_windows(columns, words.bounds)
    for column in columns:
        window_keys <<= 32
        window_keys |= column[is_repeated]
        _dense_rank_in_place(window_keys)
    is_repeated[is_repeated] = (np.bincount(window_keys) > 1)[window_keys]
    for offset in range(_WINDOW):
        covered[offset : offset + n_windows] |= is_repeated
    return covered


def _find_candidate_windows(
    columns: list[np.ndarray], bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the windows that lie within one text and have a duplicate hash, and their text indices."""
    text_indices = np.repeat(
        np.arange(len(bounds) - 1, dtype=np.uint32), np.diff(bounds)
    )
    hashes = text_indices[: len(columns[0])].copy()
    for column in columns:
        hashes *= _ODD_MULTIPLIER
        hashes += column.view(np.uint32)
    is_candidate = pd.Index(hashes, copy=False).isin(_find_duplicate_values(hashes))
    is_candidate &= text_indices[: len(hashes)] == text_indices[_WINDOW - 1 :]
    del hashes
    text_indices = text_indices[: len(is_candidate)][is_candidate]
    return is_candidate, text_indices.astype(np.int64)


def _find_duplicate_values(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_duplicate = sorted_values[1:] == sorted_values[:-1]
    return sorted_values[1:][is_duplicate > np.append(False, is_duplicate[:-1])]


def _dense_rank_in_place(values: np.ndarray) -> None:
    """Replace values with their dense ranks in place, working in chunks to keep temporary copies small."""
    chunks = np.array_split(values, len(values) // _CHUNK_SIZE + 1)
    distinct = np.unique(np.concatenate([pd.unique(chunk) for chunk in chunks]))
    for chunk in chunks:
        chunk[:] = np.searchsorted(distinct, chunk)
