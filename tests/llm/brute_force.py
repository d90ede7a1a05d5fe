"""Brute-force reference implementations of the operators."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping


def tokenize_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    ]


def find_spelling_neighbors(words: Iterable[str]) -> dict[str, set[str]]:
    """Find words at edit distance 1 by trying every single-character deletion and substitution."""
    vocabulary = set(words)
    neighbors = defaultdict(set)
    letters = ["", *set("".join(vocabulary))]
    for word in vocabulary:
        for edited in vocabulary & {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in letters
        }:
            if edited != word:
                neighbors[word].add(edited)
                neighbors[edited].add(word)
    return neighbors


def group_spelling_variants(
    occurrences: Mapping[str, int], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    counts = {
        word: n
        for word, n in occurrences.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = find_spelling_neighbors(counts)
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def hard_negatives(
    rows: Iterable[tuple], is_anchor: Callable[[int], bool]
) -> list[tuple]:
    """Mine hard-negative triplets from (id, vector, label) rows."""
    records_by_id = defaultdict(list)
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            records_by_id[vec_id].append(
                (str(label), [math.floor(256 * x) for x in vector])
            )
    deduped = {vec_id: min(records) for vec_id, records in records_by_id.items()}
    triplets = []
    for anchor in filter(is_anchor, deduped):
        label, vector = deduped[anchor]
        scores = {
            other: sum(a * b for a, b in zip(vector, other_vector))
            for other, (_, other_vector) in deduped.items()
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        negatives = [other for other in ranked if deduped[other][0] != label]
        for positive in [other for other in ranked if deduped[other][0] == label][:5]:
            pos_score = scores[positive]
            hard_ids = [
                other
                for other in negatives
                if 50 * pos_score <= 100 * scores[other] <= 95 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, other, pos_score, scores[other])
                for rank, other in enumerate(hard_ids[:3], 1)
            ]
    return triplets
