"""Text scoring with a distributed n-gram language model that never has to fit on a single machine.

Texts are grouped into blocks of about a million tokens. For each of its distinct n-grams, a block emits the count in
its own training texts and receives the corpus-wide count. It then builds and traverses the part of the backoff
automaton that is reachable from its texts.

Nothing is pruned or broadcast. N-grams are keyed by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id
from xxhash import xxh64_intdigest

from capturelake.llm.backoff_automaton import BOUNDARY, BackoffAutomaton, NGrams
from capturelake.llm.batches import (
    bounded_slices,
    sizes_to_bounds,
    readable,
    segment_positions,
    segment_sums,
    split_words,
)
from capturelake.llm.count_exchange import (
    REQUEST_SCHEMA,
    Tier,
    resolve_count_requests,
    counts_in_key_order,
    distinct_keys,
    plan_tiers,
)
from capturelake.session import materialize, get_shuffle_partitions

_BLOCK_BYTES = 6 * 1024 * 1024
_BLOCK_SCHEMA = "trained_on array<boolean>, stream binary, word_keys binary, tokens bigint, train_tokens bigint"
_SCORE_SCHEMA = "trained_on boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    block_bytes: int = _BLOCK_BYTES,
    fan_in: int = 1_024,
) -> DataFrame:
    """Score every row with an n-gram model of the given ``order``, trained on the rows where ``training`` is true.

    Tokens are the ASCII-lowercased words plus an end token; a null or blank text has only the end token. The result has
    ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training), the log10 probabilities
    ``unigram_score`` (add-one smoothed unigrams) and ``score`` (full model), and the corpus-wide ``train_tokens``.
    Duplicate rows are each counted and scored. With no training rows, all tokens are unknown and both scores are 0.

    Each task holds one block of about ``block_bytes`` of text, or aggregates counts from up to about ``fan_in`` blocks.
    Neither setting affects the scores.
    """
    if order < 1:
        raise ValueError(f"The order of the model is at least 1: {order}")
    texts = documents.select(
        "doc_id",
        training.eqNullSafe(True).alias("trained_on"),
        readable("text").alias("text"),
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    blocks = texts.mapInArrow(
        partial(_build_blocks, block_bytes),
        f"doc_ids array<{id_type}>, {_BLOCK_SCHEMA}",
    )
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    totals = blocks.agg(count("*"), F.sum("tokens"), F.sum("train_tokens")).first()
    block_count, token_count, train_tokens = (total or 0 for total in totals)

    tiers = plan_tiers(
        block_count, token_count, fan_in, get_shuffle_partitions(documents.sparkSession)
    )
    # Count one n-gram length at a time, longest first, so the largest shuffle does not compete for disk space.
    count_responses = [
        _count_corpus_ngrams(blocks, length, tiers) for length in range(order, 0, -1)
    ]
    vocabulary_size = count_responses[-1].agg(F.sum("distinct_seen")).first()[0] or 0

    def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, train_tokens, vocabulary_size)

    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.unionByName, count_responses).groupBy("asker")
    )
    scores = cogrouped.applyInArrow(score_group, f"doc_id {id_type}, {_SCORE_SCHEMA}")
    return scores.withColumn("train_tokens", lit(train_tokens).cast("bigint"))


class _Block(NamedTuple):
    """Texts encoded as one ``stream`` of word ids, with a boundary token before the first text and after each text."""

    stream: np.ndarray
    word_keys: np.ndarray
    text_tokens: np.ndarray
    trained_on: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, row_idx: int) -> "_Block":
        byte_planes = pa.decompress(
            batch["stream"][row_idx].as_buffer(),
            4 * (batch["tokens"][row_idx].as_py() + 1),
            "zstd",
        )
        stream = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view(np.int32)
            .ravel()
        )
        word_keys = np.frombuffer(batch["word_keys"][row_idx].as_py(), np.uint64)
        trained_on = batch["trained_on"][row_idx].values.to_numpy(zero_copy_only=False)
        return cls(
            stream, word_keys, np.diff(np.flatnonzero(stream == BOUNDARY)), trained_on
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys, and the end position and key index of each occurrence."""
        if length == 1:
            return (
                self.word_keys,
                np.arange(len(self.stream), dtype=np.int32),
                self.stream,
            )
        keys = word_keys = self.word_keys[self.stream]
        for _ in range(1, length):
            keys = _mix_bits(np.roll(keys, 1)) ^ word_keys
        end_positions = 1 + np.flatnonzero(
            segment_positions(self.text_tokens) >= length - 2
        )
        keys, ngram_ids = distinct_keys(keys[end_positions])
        return keys, end_positions.astype(np.int32), ngram_ids


def _mix_bits(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


def _build_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts into blocks. Word ids are assigned in key order, and the boundary token has the smallest key."""
    for batch in batches:
        for rows in bounded_slices(batch["text"], block_bytes):
            codes, vocabulary, bounds = split_words(pc.ascii_lower(batch["text"][rows]))
            words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            word_keys, word_ids = distinct_keys(
                np.array([0, *map(xxh64_intdigest, words)], np.uint64)
            )
            stream = np.insert(word_ids[1:][codes], bounds, BOUNDARY)
            list_offsets = [0, len(bounds) - 1]
            trained_on = batch["trained_on"][rows]
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        list_offsets, batch["doc_id"][rows]
                    ),
                    "trained_on": pa.ListArray.from_arrays(list_offsets, trained_on),
                    # Byte-shuffle the ids: grouping bytes of equal significance compresses much better.
                    "stream": [
                        pa.compress(
                            stream.view(np.uint8).reshape(-1, 4).T.tobytes(),
                            "zstd",
                            asbytes=True,
                        )
                    ],
                    "word_keys": [word_keys.tobytes()],
                    "tokens": [len(stream) - 1],
                    "train_tokens": [
                        (np.diff(bounds) + 1)[
                            trained_on.to_numpy(zero_copy_only=False)
                        ].sum()
                    ],
                }
            )


def _count_corpus_ngrams(
    blocks: DataFrame, length: int, tiers: list[Tier]
) -> DataFrame:
    """Return the corpus-wide counts of each block's n-grams of the given length."""
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_build_count_requests, length, tiers[0]), REQUEST_SCHEMA
    )
    return resolve_count_requests(requests, tiers).withColumn("length", lit(length))


def _build_count_requests(
    length: int, tier: Tier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, block_id in enumerate(batch["block"].to_pylist()):
            block = _Block.read(batch, row_idx)
            keys, end_positions, ngram_ids = block.ngrams(length)
            if not len(keys):
                continue
            is_training = np.concatenate(
                [[False], np.repeat(block.trained_on, block.text_tokens)]
            )
            counts = np.bincount(
                ngram_ids[is_training[end_positions]], minlength=len(keys)
            )
            yield tier.questions(
                block_id, xxh64_intdigest(block_id.to_bytes(8, "little")), keys, counts
            )


def _score_block(
    block_row: pa.Table,
    count_responses: pa.Table,
    order: int,
    train_tokens: int,
    vocabulary_size: int,
) -> pa.Table:
    block, levels = _Block.read(block_row, 0), []
    for length in range(1, order + 1):
        counts = counts_in_key_order(
            count_responses.filter(pc.equal(count_responses["length"], length))
        )
        levels.append(NGrams(*block.ngrams(length)[1:], counts))
    weights = BackoffAutomaton(
        block.stream, levels, train_tokens, vocabulary_size
    ).traverse(block.stream)

    word_counts = levels[0].counts[block.stream[1:]]
    bounds = sizes_to_bounds(block.text_tokens)
    return pa.table(
        {
            "doc_id": block_row["doc_ids"][0].values,
            "trained_on": block.trained_on,
            "n_tokens": block.text_tokens,
            "n_known": segment_sums(word_counts > 0, bounds),
            "unigram_score": segment_sums(
                np.log10((word_counts + 1) / (train_tokens + vocabulary_size + 1)),
                bounds,
            ),
            "score": segment_sums(weights[1:], bounds),
        }
    )
