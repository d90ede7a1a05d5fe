"""Detect credentials in text using known patterns and a randomness score.

Long tokens are scored by two character-level Markov models, one of random strings and one of ordinary identifiers.
A token is reported if its log-likelihood ratio reaches a threshold.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, lit, regexp_extract_all, xxhash64

from capturelake.llm.batches import (
    sizes_to_bounds,
    byte_lengths,
    concat_binaries,
    map_texts,
    segment_sums,
)
from capturelake.llm.corpus import bounded_sample, null_to_empty

# Maps each kind to (regex, capture group, minimum length of that group). The reported span is the whole match.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"

_TOKEN_CHARACTER = r"[A-Za-z0-9+/_-]"
# The models' alphabet. Symbol 0 marks a token boundary, and the last symbol represents any other character.
_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_NUM_SYMBOLS = len(_CHARACTERS) + 2
_PRIOR_WEIGHT = 30.0
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("score", pa.float64()),
    ]
)

# Common key alphabets and identifier naming conventions.
_KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_uppercase + "234567",
    string.digits + "abcdef",
    string.digits + "ABCDEF",
)
_NAMING_STYLES = (
    ("", str.lower),
    ("", str.title),
    ("", str.upper),
    ("_", str.lower),
    ("_", str.upper),
    ("-", str.lower),
    ("-", str.title),
    ("/", str.lower),
    ("/", str.title),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) of each character given the previous two."""

    log_ratios: np.ndarray

    def score(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-likelihood ratio. A positive value means it looks more random than ordinary."""
        return segment_sums(
            self.log_ratios[_encode_transitions(tokens)],
            sizes_to_bounds(byte_lengths(tokens)),
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both second-order Markov models on rows with a ``token`` and an ``is_random`` label.

    Rows with a null in either column are ignored. With no samples the models are identical and no token looks random.
    """
    labelled_df = samples.select("token", "is_random").dropna()
    counts_df = (
        labelled_df.mapInArrow(_count_transitions, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
    )
    # Safe to collect: the number of cells is bounded by the alphabet size.
    cells, totals = (column.to_numpy() for column in counts_df.toArrow().columns)
    ordinary_counts, random_counts = np.bincount(
        cells, totals, 2 * _NUM_SYMBOLS**3
    ).reshape(2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)
    return RandomnessModel(
        np.log(
            _smoothed_probabilities(random_counts)
            / _smoothed_probabilities(ordinary_counts)
        )
        .ravel()
        .astype(np.float32)
    )


def find_common_words(
    documents: DataFrame, sample_size: int = 1_000, limit: int = 20_000
) -> list[str]:
    """Return the ``limit`` most frequent lowercase words in up to ``sample_size`` documents, to model ordinary text."""
    words = regexp_extract_all(
        null_to_empty("text"), lit(r"(?<!\S)[a-z]{2,30}+(?!\S)"), 0
    )
    counts_df = (
        bounded_sample(documents, sample_size)
        .select(explode(words).alias("word"))
        .groupBy("word")
        .count()
    )
    return (
        counts_df.orderBy(desc("count"), xxhash64("word"))
        .limit(limit)
        .toArrow()["word"]
        .to_pylist()
    )


def generate_labelled_samples(
    spark: SparkSession, words: Sequence[str], per_label: int = 30_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic training samples: random keys, and identifiers built from ``words``."""
    rng = random.Random(seed)

    def make_key() -> str:
        return "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 44)))

    def make_part() -> str:
        return (
            rng.choice(words)
            if words and rng.random() < 0.9
            else str(int(10 ** rng.uniform(0, 6)))
        )

    def make_identifier() -> str:
        separator, apply_case = rng.choice(_NAMING_STYLES)
        return separator.join(apply_case(make_part()) for _ in range(rng.randint(2, 6)))

    def make_number() -> str:
        return rng.choice(["", "-", "/"]).join(
            f"{rng.randrange(10_000):04}" for _ in range(4)
        )

    ordinary_tokens = [
        make_number() if i % 20 == 0 else make_identifier() for i in range(per_label)
    ]
    tokens = [*ordinary_tokens, *(make_key() for _ in range(per_label))]
    return spark.createDataFrame(
        pa.table({"token": tokens, "is_random": np.arange(len(tokens)) >= per_label})
    )


def find_secrets(
    text: Column | str,
    model: RandomnessModel,
    min_log_ratio: float = 10.0,
    min_length: int = 16,
) -> Column:
    """Return an array of spans: ``kind``, ``start`` and exclusive ``end`` in code points, and the model's ``score``.

    Every match of a known pattern is reported regardless of its score. A token of at least ``min_length`` characters
    not covered by such a match is reported as ``random`` if it scores at least ``min_log_ratio``. Spans are sorted by
    start, then by kind in :data:`SECRET_PATTERNS` order. Null or empty text has no spans. Lowering ``min_length`` finds
    shorter keys at the cost of more false positives on rare words.
    """
    scan = partial(_scan_texts, model, min_log_ratio, min_length)
    return map_texts(
        text,
        lambda: scan,
        "array<struct<kind: string, start: bigint, end: bigint, score: double>>",
    )


def _encode_transitions(tokens: pa.Array) -> np.ndarray:
    """Encode each byte of the tokens, together with the two preceding symbols, as a single trigram index."""
    byte_to_symbol = np.full(256, _NUM_SYMBOLS - 1, np.int32)
    byte_to_symbol[list(_CHARACTERS.encode())] = np.arange(1, _NUM_SYMBOLS - 1)
    symbols = byte_to_symbol[concat_binaries(tokens)]
    lengths = byte_lengths(tokens)
    starts = sizes_to_bounds(lengths)[:-1][lengths > 0]
    transitions = symbols
    for _ in range(2):
        context = np.roll(transitions, 1)
        context[starts] = 0
        transitions = context * _NUM_SYMBOLS + symbols
    return transitions


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * _NUM_SYMBOLS**3, np.int64)
    for batch in batches:
        labels = np.repeat(
            batch["is_random"].to_numpy(zero_copy_only=False),
            byte_lengths(batch["token"]),
        )
        counts += np.bincount(
            labels * _NUM_SYMBOLS**3 + _encode_transitions(batch["token"]),
            minlength=len(counts),
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return probabilities along the last axis. Rare contexts back off to shorter ones, and finally to uniform."""
    backoff = (
        _smoothed_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _NUM_SYMBOLS
    )
    return (counts + _PRIOR_WEIGHT * backoff) / (
        counts.sum(axis=-1, keepdims=True) + _PRIOR_WEIGHT
    )


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` pairs. Arrow's regex engine prefilters the texts, then Python locates the matches."""
    search = re.compile(pattern, re.ASCII).finditer
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in search(texts[row].as_py()):
            yield row, match


def _scan_texts(
    model: RandomnessModel, min_log_ratio: float, min_length: int, texts: pa.Array
) -> pa.Array:
    def score_matches(
        pattern: str, group: int = 0, min_group_len: int = 0
    ) -> Iterator[tuple[int, int, int, float]]:
        matches = [
            (row, match)
            for row, match in _matches(texts, pattern)
            if len(match[group]) >= min_group_len
        ]
        scores = model.score(
            pa.array([match[group] for _, match in matches], pa.string())
        )
        return (
            (row, *match.span(), score)
            for (row, match), score in zip(matches, scores.tolist())
        )

    spans = [[] for _ in range(len(texts))]
    for kind, rule in SECRET_PATTERNS.items():
        for row, *span in score_matches(*rule):
            spans[row].append((kind, *span))
    for row, start, end, score in score_matches(
        f"{_TOKEN_CHARACTER}{{{max(min_length, 1)},}}"
    ):
        if score >= min_log_ratio:
            spans[row].append((RANDOM, start, end, score))
    return pa.array(
        [list(_drop_covered_spans(row_spans)) for row_spans in spans],
        pa.list_(_SPAN_TYPE),
    )


def _drop_covered_spans(spans: list[tuple]) -> Iterator[tuple]:
    """Yield spans sorted by start, dropping ``random`` spans contained in a match of a known pattern."""
    max_end = 0
    for kind, start, end, score in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM or end > max_end:
            yield kind, start, end, score
        max_end = max(max_end, end)
