"""Language identification using unigram models marginalised over segmentations.

All languages share a fixed vocabulary of byte pieces, and each has its own piece probabilities. The likelihood of a
text is the sum over all of its segmentations. Texts are lowercased and each word is prefixed with one space. Pieces
never cross word boundaries, so the sum factorises over words and each task scores a distinct word only once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from capturelake.llm.batches import (
    ArrayFunction,
    bounded_slices,
    map_texts,
    memoized,
    readable,
    segment_sums,
    split_words,
)
from capturelake.llm.corpus import bounded_sample
from capturelake.llm.segmentations import (
    PieceTrie,
    expected_piece_counts,
    word_log_likelihoods,
)
from capturelake.session import materialize

UNDETERMINED = "und"

_LATTICE_CELLS = 400_000
_TRAINING_PARTITIONS = 8
# Smoothing: in each language, this probability mass is spread uniformly over all pieces, seen or not.
_UNSEEN_MASS = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained classifier. ``log_probabilities`` has one row per piece of ``trie`` and one column per language."""

    languages: list[str]
    log_priors: np.ndarray
    trie: PieceTrie
    log_probabilities: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most probable ``language`` and its posterior probability ``score``.

        Ties are broken by language name. Returns ``und`` with score 0 if the text is null or contains no letters, or
        if the model has no languages.
        """
        return map_texts(
            text, self._start_task, "struct<language: string, score: double>"
        )

    def word_log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per word and one column per language."""
        max_cells = _LATTICE_CELLS // min(len(self.languages), 20)
        return word_log_likelihoods(
            _prepend_space(words), self.trie, self.log_probabilities, max_cells
        )

    def _start_task(self) -> ArrayFunction:
        num_languages = len(self.languages)

        @memoized
        def score_words(words: pa.Array) -> pa.Array:
            return pa.FixedSizeListArray.from_arrays(
                self.word_log_likelihoods(words).ravel(), num_languages
            )

        def identify_batch(texts: pa.Array) -> pa.Array:
            predictions = np.full(len(texts), num_languages)
            posteriors = np.zeros(len(texts))
            valid_idx = np.flatnonzero(
                pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            )
            if num_languages and len(valid_idx):
                words = split_words(pc.utf8_lower(texts.take(valid_idx)))
                scores_by_language = (
                    score_words(words.vocabulary)
                    .flatten()
                    .to_numpy()
                    .reshape(-1, num_languages)
                    .T.copy()
                )
                log_joint = np.stack(
                    [
                        segment_sums(scores[words.codes], words.bounds)
                        for scores in scores_by_language
                    ],
                    axis=1,
                )
                log_joint += self.log_priors
                predictions[valid_idx] = log_joint.argmax(axis=1)
                posteriors[valid_idx] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
            return pa.StructArray.from_arrays(
                [labels, posteriors], ["language", "score"]
            )

        return identify_batch


def train_language_identifier(
    labelled: DataFrame,
    pieces: Sequence[bytes],
    documents_per_language: int = 2_000,
    iterations: int = 3,
    max_languages: int = 500,
) -> LanguageIdentifier:
    """Fit the probabilities of ``pieces`` by expectation maximisation on the ``text`` and ``lang`` columns.

    Each language is fitted on a hash-based sample of at most ``documents_per_language`` whole documents; its prior uses
    the full document count. Rows with a null language or text are ignored, and rows are not deduplicated. The model
    holds one probability per piece and language and is serialised with every task, so more than ``max_languages``
    distinct labels raise ``ValueError``.
    """
    labelled = labelled.select("doc_id", col("lang").cast("string"), "text").dropna(
        subset=["lang", "text"]
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")
    languages = list(doc_counts)
    trie = PieceTrie(pieces)

    sample = bounded_sample(labelled, documents_per_language, ["lang"]).select(
        "lang", readable("text").alias("text")
    )
    partial_counts = sample.mapInArrow(
        partial(_count_words, languages),
        "language int, word string, occurrences bigint",
    )
    word_counts = materialize(
        partial_counts.repartition(
            max(_TRAINING_PARTITIONS, len(languages)), "language", "word"
        )
        .groupBy("language", "word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )

    expected_counts = np.ones((len(trie.pieces), len(languages)))
    for _ in range(iterations):
        e_step = partial(
            _run_expectation_step, trie, _smoothed_log_probabilities(expected_counts)
        )
        grouped_counts = word_counts.mapInArrow(
            e_step, "language int, piece bigint, uses double"
        ).groupBy("piece", "language")
        piece_ids, language_ids, totals = (
            column.to_numpy() for column in grouped_counts.sum("uses").toArrow().columns
        )
        expected_counts = np.zeros_like(expected_counts)
        expected_counts[piece_ids, language_ids] = totals
    return LanguageIdentifier(
        languages,
        np.log(list(doc_counts.values())),
        trie,
        _smoothed_log_probabilities(expected_counts),
    )


def _prepend_space(words: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(words, 0, 0, " ")


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - _UNSEEN_MASS) * frequencies + _UNSEEN_MASS / len(counts)).astype(
        np.float32
    )


def _count_words(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in bounded_slices(texts):
                codes, vocabulary, _ = split_words(pc.utf8_lower(texts[rows]))
                language_ids = np.full(
                    len(vocabulary), languages.index(language.as_py()), np.int32
                )
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "word": vocabulary,
                        "occurrences": np.bincount(codes),
                    }
                )


def _run_expectation_step(
    trie: PieceTrie, log_probabilities: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the expected piece counts per language for one partition of word counts."""
    expected_counts = np.zeros(log_probabilities.T.shape)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            language_rows = batch.filter(pc.equal(batch["language"], language))
            model = log_probabilities[:, language].astype(np.float64)
            occurrences = language_rows["occurrences"].to_numpy()
            expected_counts[language] += expected_piece_counts(
                _prepend_space(language_rows["word"]),
                occurrences,
                trie,
                model,
                _LATTICE_CELLS,
            )
    language, piece = np.nonzero(expected_counts)
    yield pa.record_batch(
        {
            "language": language.astype(np.int32),
            "piece": piece,
            "uses": expected_counts[language, piece],
        }
    )
