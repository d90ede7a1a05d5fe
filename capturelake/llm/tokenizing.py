"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from capturelake.llm.batches import (
    ArrayFunction,
    bounded_slices,
    sizes_to_bounds,
    byte_lengths,
    concat_binaries,
    split_into_binaries,
    readable,
    release_memory_after,
    segment_ids,
    segment_positions,
)
from capturelake.llm.byte_level import TOKEN_ID, ByteLevelVocabulary

_PIECE_SCHEMA = "piece int, start bigint, length bigint, token_ids binary"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str | Path, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of ``max_length`` ids; only the first may be shorter.

    Each piece has ``doc_id``, a zero-based index ``piece``, a token offset ``start``, a ``length``, and ``token_ids``
    as little-endian uint32 values. Null or empty text yields one piece containing only the end id, and duplicate rows
    yield duplicate pieces. ``tokenizer_path`` is a JSON file in the ``tokenizers`` format. With a plain byte-level BPE,
    memory use stays close to the size of the text and its ids, even for a very long text with no spaces.
    """
    if max_length < 1:
        raise ValueError(f"A piece holds at least one token: {max_length}")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary = ByteLevelVocabulary.of(json.loads(tokenizer_json))
    make_encoder = vocabulary.encoder if vocabulary else _make_text_encoder

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = make_encoder(tokenizer)
        for batch in batches:
            for rows in bounded_slices(batch["text"]):
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    encode(batch["text"][rows]),
                    max_length,
                    end_id,
                )

    texts = documents.select("doc_id", readable("text").alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.mapInArrow(
        lambda batches: release_memory_after(tokenize_batches(batches)), schema
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.Array, max_length: int, end_id: int
) -> pa.RecordBatch:
    token_counts = byte_lengths(encoded) // TOKEN_ID.itemsize
    ids = np.insert(concat_binaries(encoded, TOKEN_ID), np.cumsum(token_counts), end_id)
    piece_counts = token_counts // max_length + 1
    doc_indices = segment_ids(piece_counts)
    piece_indices = segment_positions(piece_counts)
    ends = (token_counts % max_length + 1)[doc_indices] + piece_indices * max_length
    starts = np.maximum(ends - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "token_ids": split_into_binaries(ids, sizes_to_bounds(ends - starts)),
        }
    )


def _make_text_encoder(tokenizer: Tokenizer) -> ArrayFunction:
    def encode(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            (np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in encodings),
            pa.binary(),
        )

    return encode
