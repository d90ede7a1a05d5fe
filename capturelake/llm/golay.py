"""Fuzzy hashing with the binary Golay code: any two 64-bit fingerprints within Hamming distance 3 share a key.

The Golay code is perfect: every 23-bit word is within distance 3 of exactly one of 4,096 codewords. A fingerprint is
split into three segments, each padded to 23 bits. An even-parity segment maps to the index of its nearest codeword. An
odd-parity segment maps to the codeword indices of all its one-bit neighbours, giving one or six distinct indices. Two
segments that differ in one bit have opposite parity, so they share an index.

Three bit errors either leave one segment unchanged and put at most one error in another, or put one in each. Each case
has a hash family that combines the exact bits of unchanged segments with the codeword indices of near matches. This
yields about 50 keys of 33 to 36 bits per fingerprint.
"""

from itertools import combinations, permutations

import numpy as np

from capturelake.llm.batches import segment_ids, segment_positions

MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEIGHBOURS = 6
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_EXACT = "exact"
_FUZZY = "fuzzy"
_IGNORED = "ignored"
_HASH_FAMILIES = (*permutations((_EXACT, _FUZZY, _IGNORED)), (_FUZZY, _FUZZY, _FUZZY))


class GolayHasher:
    """Fuzzy hasher that uses syndrome lookup tables to find a word's error pattern and its neighbours' codewords."""

    def __init__(self) -> None:
        bit_masks = [1 << position for position in range(_WORD_BITS)]
        errors = np.array(
            [
                sum(flipped)
                for weight in range(4)
                for flipped in combinations(bit_masks, weight)
            ]
        )
        self._errors = errors[np.argsort(_compute_syndromes(errors))]
        neighbour_indices = self.decode(
            (self._errors[:, None] ^ np.array(bit_masks)).ravel()
        ).reshape(len(errors), -1)
        xor_masks = [
            sorted(set(row))
            for row in (
                neighbour_indices ^ (self._errors[:, None] >> _CHECK_BITS)
            ).tolist()
        ]
        self._neighbour_counts = np.array([len(row) for row in xor_masks])
        self._index_changes = np.array(
            [row + [0] * (_MAX_NEIGHBOURS - len(row)) for row in xor_masks]
        )

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each 23-bit word."""
        return (words ^ self._errors[_compute_syndromes(words)]) >> _CHECK_BITS

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all hash keys for signed 64-bit fingerprints, and the index of each key's source fingerprint."""
        segments = [
            (fingerprints >> shift) & ((1 << width) - 1) for shift, width in _SEGMENTS
        ]
        fuzzy_indices = [self._indices(segment) for segment in segments]
        all_keys, all_source_rows = [], []
        for family_id, family in enumerate(_HASH_FAMILIES):
            keys = np.zeros(len(fingerprints), np.int64)
            source_rows = np.arange(len(fingerprints))
            for match_mode, segment, (indices, counts) in zip(
                family, segments, fuzzy_indices
            ):
                if match_mode == _EXACT:
                    keys = keys << _WORD_BITS | segment[source_rows]
                elif match_mode == _FUZZY:
                    repeat_indices = segment_ids(counts[source_rows])
                    positions = segment_positions(counts[source_rows])
                    source_rows = source_rows[repeat_indices]
                    keys = (
                        keys[repeat_indices] << _INDEX_BITS
                        | indices[source_rows, positions]
                    )
            all_keys.append(keys * len(_HASH_FAMILIES) + family_id)
            all_source_rows.append(source_rows)
        return np.concatenate(all_keys), np.concatenate(all_source_rows)

    def _indices(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a padded row of codeword indices per segment, and the number of valid entries in each row."""
        syndromes = _compute_syndromes(segments)
        is_odd = np.bitwise_count(segments) % 2 == 1
        neighbour_indices = (segments[:, None] >> _CHECK_BITS) ^ self._index_changes[
            syndromes
        ]
        indices = np.where(
            is_odd[:, None], neighbour_indices, self.decode(segments)[:, None]
        )
        return indices, np.where(is_odd, self._neighbour_counts[syndromes], 1)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder after division by the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
