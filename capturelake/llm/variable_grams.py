"""Find word pairs at edit distance 1 using an inverted index of variable-length grams.

Based on Li, Wang and Yang, "VGRAM: Improving Performance of Approximate Queries on String Collections Using
Variable-Length Grams" (2007). Grams are extended while they remain frequent, which keeps posting lists short. For each
word, counting the grams affected by an edit at each position gives an upper bound on how many any single edit can
affect. A matching word is missing from at most that many of the word's posting lists.

A word's posting lists are considered shortest first, and at most that bound plus one are needed to find two that no
single edit can both affect. Only those two are read. Candidates from them are checked against the remaining lists using
a bitmask of their grams, and those within the bound are verified.

Posting lists are keyed by word length and gram position as well as by gram. A gram covers at most half of the shorter
word in a pair, including its two boundary markers. No edit can therefore affect every gram, so even the shortest words
are found through the index.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, explode, expr, levenshtein, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from capturelake.operators.relational import splittable_join
from capturelake.session import materialize

_START, _END = "\x02", "\x03"
_GRAMS_TYPE = "array<struct<place: int, text: string, frequency: bigint>>"
_DECOMPOSITION_SCHEMA = (
    f"word string, length int, grams {_GRAMS_TYPE}, affected int, merged {_GRAMS_TYPE}"
)

Gram = tuple[int, str, int]


@dataclass(frozen=True)
class GramSettings:
    """Index tuning parameters. None of them affects which pairs are found.

    Grams have ``shortest`` to ``longest`` characters. A gram is extended if it occurs more than ``frequency`` times in
    the vocabulary and is among the ``dictionary_size`` most frequent. Posting lists are salted into buckets of about
    ``part_size`` words for the join.
    """

    shortest: int = 2
    longest: int = 8
    frequency: int = 100
    dictionary_size: int = 200_000
    part_size: int = 20_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.shortest < self.longest
            and self.dictionary_size >= 0
            and self.part_size >= 1
        ):
            raise ValueError(
                "Grams need a range of positive lengths, and a part of a list at least one word"
            )


class Decomposition(NamedTuple):
    """A word's grams as (position, text, frequency) tuples.

    ``affected`` is the maximum number of grams one edit can affect; ``merged`` holds the grams used to probe the index.
    """

    grams: list[Gram]
    affected: int
    merged: list[Gram]


@dataclass(frozen=True)
class GramDictionary:
    """The internal nodes of a pruned gram trie, with their frequencies. Every sub-gram of an entry is also an entry."""

    frequent: Mapping[str, int]
    shortest: int
    longest: int

    @classmethod
    def of(cls, words: DataFrame, settings: GramSettings) -> "GramDictionary":
        """Count the grams of all words and prune those rare enough to have short posting lists already."""
        padded = words.select(concat(lit(_START), "word", lit(_END)).alias("marked"))
        with_size = padded.withColumn(
            "size", explode(lit(list(range(settings.shortest, settings.longest))))
        )
        positions = expr("explode(sequence(1, length(marked) - size + 1))")
        with_position = with_size.where("size <= length(marked)").withColumn(
            "place", positions
        )
        counts = with_position.groupBy(
            expr("substring(marked, place, size) AS gram")
        ).count()
        # A sub-gram is shorter than its gram and at least as frequent, so it always sorts first.
        ranked = counts.where(col("count") > settings.frequency).orderBy(
            desc("count"), F.length("gram"), "gram"
        )
        return cls(
            dict(ranked.limit(settings.dictionary_size).collect()),
            settings.shortest,
            settings.longest,
        )

    def decompose(self, word: str, length: int) -> Decomposition:
        """Split a word into grams for matching words of ``length`` (its own or one less). Rare grams have frequency 0.

        At each position the gram is extended while it is frequent, and skipped if the previous gram already covers it.
        This depends only on the gram's own characters and, unless it has the maximum length, the preceding character,
        so only edits at those positions can affect it.
        """
        padded = f"{_START}{word}{_END}"
        max_size = min(self.longest, length // 2 + 1)
        min_size = min(self.shortest, max_size)
        grams = []
        edit_ranges = []
        deltas = [0] * (len(padded) + 1)
        covered = 0
        for position in range(len(padded) - min_size + 1):
            end = max(position + min_size, covered)
            limit = min(position + max_size, len(padded))
            while (
                frequency := self.frequent.get(text := padded[position:end], 0)
            ) and end < limit:
                end += 1
            if end > covered:
                start = max(position - (end - position < max_size), 0)
                covered = end
                grams.append((position, text, frequency))
                edit_ranges.append((frequency, start, end, grams[-1]))
                deltas[start] += 1
                deltas[end] -= 1

        # An edit after the first gram leaves it intact. Any other edit leaves the second gram intact but shifts it.
        first, (position, *second) = _find_rarest_disjoint_pair(edit_ranges)
        return Decomposition(
            grams,
            max(accumulate(deltas)),
            [first, (position + length - len(word), *second)],
        )


def _find_rarest_disjoint_pair(
    edit_ranges: list[tuple[int, int, int, Gram]],
) -> tuple[Gram, Gram]:
    """Scan grams from rarest to most frequent until two are found that no single edit can both affect."""
    ranked = sorted(edit_ranges, key=itemgetter(0))
    ends_first = starts_last = ranked[0]
    for entry in ranked:
        ends_first = entry if entry[2] < ends_first[2] else ends_first
        starts_last = entry if entry[1] > starts_last[1] else starts_last
        if ends_first[2] <= starts_last[1]:
            break
    return ends_first[3], starts_last[3]


def find_near_pairs(
    words: DataFrame, settings: GramSettings = GramSettings()
) -> DataFrame:
    """Return each (``word``, ``other``) pair at edit distance 1 once. Input words must be distinct and non-null."""
    return (
        find_candidate_pairs(words, settings)
        .where(levenshtein("word", "other", 1) == 1)
        .distinct()
    )


def find_candidate_pairs(
    words: DataFrame, settings: GramSettings = GramSettings()
) -> DataFrame:
    """Return pairs that share enough grams to be one edit apart, possibly with duplicates.

    ``other`` is either shorter than ``word``, or the same length and sorts before it.

    Each bit set in one word's mask but not the other's implies at least one missing gram. The same filter on character
    bigrams, of which an edit affects two, avoids most verifications when a word has only a few long grams.
    """
    bigrams_expr = "transform(sequence(1, length(word) + 1), place -> substring(' ' || word || ' ', place, 2))"
    masks = {
        "gram_mask": _hash_bitmask("grams.text"),
        "pair_mask": _hash_bitmask(bigrams_expr),
    }
    decomposed = materialize(
        _decompose_words(words, GramDictionary.of(words, settings)).withColumns(masks)
    )

    columns = ("word", "affected", *masks)
    n_buckets_expr = f"(frequency DIV {settings.part_size} + 1)"
    postings = (
        decomposed.where("length = length(word)")
        .selectExpr(*columns, "length", "inline(grams)")
        .selectExpr(
            f"xxhash64(length, place, text, pmod(xxhash64(word), {n_buckets_expr})) AS list",
            *(f"{name} AS other_{name}" for name in columns),
        )
    )
    probe_grams = decomposed.selectExpr(*columns, "length", "inline(merged)")
    probes = probe_grams.withColumn(
        "part", expr(f"explode(sequence(0, {n_buckets_expr} - 1))")
    ).selectExpr("xxhash64(length, place, text, part) AS list", *columns)
    candidates = splittable_join(probes, postings, ["list"]).where(
        """bit_count(pair_mask & ~other_pair_mask) <= 2 AND bit_count(other_pair_mask & ~pair_mask) <= 2
           AND bit_count(gram_mask & ~other_gram_mask) <= affected
           AND bit_count(other_gram_mask & ~gram_mask) <= other_affected
           AND if(length(other_word) = length(word), other_word < word, length(other_word) < length(word))"""
    )
    return candidates.selectExpr("word", "other_word AS other")


def _hash_bitmask(array_expr: str) -> Column:
    return expr(
        f"aggregate({array_expr}, 0L, (bits, text) -> bits | shiftleft(1L, hash(text) & 63))"
    )


def _decompose_words(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Decompose each word twice: to match words of the same ``length``, and words one code point shorter."""
    row_type = to_arrow_type(StructType.fromDDL(_DECOMPOSITION_SCHEMA))

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = (
                (word, len(word) - delta)
                for word in batch["word"].to_pylist()
                for delta in (0, 1)
            )
            rows = [
                (word, length, *dictionary.decompose(word, length))
                for word, length in targets
                if length >= 0
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return words.select("word").mapInArrow(decompose_batches, _DECOMPOSITION_SCHEMA)
