"""Exact substring deduplication: remove every word sequence that occurs more than once in a corpus.

A window can repeat only if all shorter windows inside it repeat. All short windows are therefore counted first, and
only the *passages* made up entirely of repeated windows are recounted at twice the length, until the full length is
reached or no passages remain. For a 35-word window the lengths are 9, 18 and 35. Windows are also hashed by doubling,
following Karp, Miller and Rosenberg (1972): a window's hash is computed from the hashes of its two halves.

Intermediate levels use 48-bit hashes, where a collision only retains a passage for one more level. The final level uses
128 bits, making collisions unlikely in any corpus. Counting emits only the windows that occur *once*, which avoids
skew: a window shared by a third of all documents shuffles one record per sender and produces no output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, sha2, substring, unhex, xxhash64
from pyspark.sql.types import StructType

from capturelake.llm.batches import (
    bounded_slices,
    sizes_to_bounds,
    byte_lengths,
    concat_binaries,
    readable,
    release_memory_after,
    run_bounds,
    segment_ids,
    segment_positions,
)
from capturelake.llm.packets import PACKET_SCHEMA, Grouping, GroupSizes
from capturelake.operators.relational import splittable_join
from capturelake.session import IterationCheckpointer

# A window address packs the passage id (high bits) and the word position (low bits), which limits the passage length.
_POSITION_BITS = 12
_PASSAGE_WORDS = 2**_POSITION_BITS
_PASSAGE_ID_EXPR = f"shiftleft(bigint(spark_partition_id()), 28) + (monotonically_increasing_id() & {2**28 - 1})"
# Replaces the address when a hash is known to occur more than once.
_REPEATED_SENTINEL = np.uint64(2**64 - 1)
_SHORT_HASH_MASK = np.uint64(2**64 - 2**16)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_OTHER_ODD = np.uint64(0xD6E8FEB86659FD93)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    documents: DataFrame,
    window: int,
    min_window: int = 8,
    group_sizes: GroupSizes = GroupSizes(),
) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text``, original ``n_words``, ``n_removed`` and removed ``spans``.

    A word and its trailing whitespace are removed if the word is part of ``window`` consecutive words that also occur
    elsewhere, in the same text or another. All occurrences are removed, so no tie-breaking is needed, and duplicate
    rows match each other regardless of their ids. Spans are zero-based, end-exclusive word ranges that are never
    overlapping or adjacent. Null text is treated as empty, texts shorter than the window are left unchanged, and long
    texts are processed as overlapping passages.

    Doubling starts from at least ``min_window`` words, since nearly all shorter windows repeat. Neither ``min_window``
    nor ``group_sizes`` affects the result.
    """
    if not (1 <= window <= _PASSAGE_WORDS // 2 and min_window >= 1):
        raise ValueError(
            f"A window has 1 to {_PASSAGE_WORDS // 2} words, and doubling starts from at least one"
        )
    texts = documents.select("doc_id", readable("text").alias("text"))
    # Identical texts get identical spans. The id only salts the join key to avoid skew from heavily duplicated texts.
    document_hash = sha2(concat_ws(" ", xxhash64("doc_id"), "text"), 256)
    texts = texts.withColumn("document", unhex(substring(document_hash, 1, 32)))

    repeated = _find_repeated_passages(
        texts.select("document", "text"),
        window_lengths(window, min_window),
        group_sizes,
    )
    spans = repeated.groupBy("document").agg(
        expr("sort_array(collect_set(array(start, start + words))) AS spans")
    )
    with_spans = splittable_join(
        texts, spans.hint("merge"), ["document"], "left"
    ).select("doc_id", "text", "spans")
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return with_spans.mapInArrow(
        lambda batches: release_memory_after(
            map(_remove_spans_from_batch, _slice_batches(batches))
        ),
        schema,
    )


def window_lengths(window: int, min_window: int) -> list[int]:
    """Return the window length per level. Each is double the previous one, minus one if its halves overlap by a word."""
    half = -(-window // 2)
    return (
        [*window_lengths(half, min_window), window]
        if min_window <= half < window
        else [window]
    )


def _find_repeated_passages(
    texts: DataFrame, lengths: list[int], group_sizes: GroupSizes
) -> DataFrame:
    """Return ``document``, ``start`` and ``words`` for passages in which every window of the final length repeats."""
    window = lengths[-1]
    passage_checkpointer = IterationCheckpointer()
    run_checkpointer = IterationCheckpointer()
    passages = texts.mapInArrow(
        lambda batches: release_memory_after(
            _split_into_passages(rows, window) for rows in _slice_batches(batches)
        ),
        "document binary, start bigint, words int, text string",
    )
    for length in lengths:
        passages = passage_checkpointer.advance(
            passages.withColumn("passage", expr(_PASSAGE_ID_EXPR))
        )
        n_windows = passages.agg(F.sum(col("words") - length + 1)).first()[0]
        if not n_windows:
            return passages
        steps = group_sizes.steps(
            n_windows, texts.sparkSession.sparkContext.defaultParallelism
        )
        breaks = _find_breaks(passages, length, window, steps)
        repeated_runs = run_checkpointer.advance(
            _split_at_breaks(passages.drop("text"), breaks, length, window)
        )
        passages = (
            passages.select("passage", "text")
            .join(repeated_runs.hint("merge"), "passage")
            .selectExpr(
                "document",
                "start",
                "words",
                "substring_index(substring_index(text, ' ', place + words), ' ', -words) text",
            )
        )
    return repeated_runs


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in bounded_slices(batch["text"]))


def _split_into_passages(texts: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split texts into whitespace-normalized passages that overlap so that each full window lies in exactly one."""
    word_lists = pc.ascii_split_whitespace(
        trimmed := pc.ascii_trim_whitespace(texts["text"])
    )
    word_counts = pc.if_else(
        pc.equal(trimmed, ""), 0, pc.list_value_length(word_lists)
    ).to_numpy()
    stride = _PASSAGE_WORDS - window + 1
    passage_counts = np.maximum(-(-(word_counts - window + 1) // stride), 0)
    text_indices = segment_ids(passage_counts)
    starts = segment_positions(passage_counts) * stride
    sizes = np.minimum(word_counts[text_indices] - starts, _PASSAGE_WORDS)
    words = word_lists.values.take(
        np.repeat(word_lists.offsets.to_numpy()[text_indices] + starts, sizes)
        + segment_positions(sizes)
    )
    return pa.record_batch(
        {
            "document": texts["document"].take(text_indices),
            "start": starts,
            "words": sizes.astype(np.int32),
            "text": pc.binary_join(
                pa.LargeListArray.from_arrays(sizes_to_bounds(sizes), words), " "
            ),
        }
    )


def _find_breaks(
    passages: DataFrame, length: int, window: int, steps: tuple[int, ...]
) -> DataFrame:
    """Count windows of ``length`` words by hash, then group those that occur once into breaks per passage."""
    n_lanes = 2 if length == window else 1
    by_hash = Grouping(
        n_lanes + 1, lambda records: records[:, 0], _deduplicate_by_hash, steps
    )
    by_passage = Grouping(
        1,
        _passage_key,
        lambda records: records[np.argsort(_passage_key(records))],
        steps,
    )

    def emit_window_hashes(rows: pa.RecordBatch) -> pa.RecordBatch:
        sender_id = xxhash.xxh32_intdigest(str(rows["passage"][0]).encode())
        return by_hash.packets(_build_window_records(rows, length, n_lanes), sender_id)

    def emit_unique_windows(records: np.ndarray, group_id: int) -> pa.RecordBatch:
        addresses = records[:, -1]
        return by_passage.packets(
            addresses[addresses != _REPEATED_SENTINEL, None], group_id
        )

    hash_packets = passages.select("passage", "text").mapInArrow(
        lambda rows: release_memory_after(
            map(emit_window_hashes, _slice_batches(rows))
        ),
        PACKET_SCHEMA,
    )
    return by_passage.apply(
        by_hash.apply(hash_packets, emit_unique_windows, PACKET_SCHEMA),
        lambda records, _: _addresses_to_breaks(
            records[:, 0].astype(np.int64), window - length + 1
        ),
        "passage bigint, breaks array<int>",
    )


def _build_window_records(
    passages: pa.RecordBatch, length: int, n_lanes: int
) -> np.ndarray:
    """Build one record per window: its hash as ``n_lanes`` 64-bit integers, followed by its address."""
    space_terminated = pc.binary_join_element_wise(passages["text"], "", " ")
    data = np.append(concat_binaries(space_terminated), np.zeros(8, np.uint8))
    word_ends = np.flatnonzero(data == 0x20)
    bounds = np.searchsorted(word_ends, sizes_to_bounds(byte_lengths(space_terminated)))
    window_counts = np.diff(bounds) - length + 1
    positions = segment_positions(window_counts)
    window_starts = np.repeat(bounds[:-1], window_counts) + positions

    records = np.empty((len(window_starts), n_lanes + 1), np.uint64)
    for lane in range(n_lanes):
        records[:, lane] = _hash_windows(
            _hash_words(data, word_ends, seed=lane), length
        )[window_starts]
    if n_lanes == 1:
        records[:, 0] &= _SHORT_HASH_MASK
    records[:, -1] = (
        np.repeat(passages["passage"].to_numpy() << _POSITION_BITS, window_counts)
        + positions
    )
    return records


def _hash_words(data: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Hash each space-terminated word eight bytes at a time, falling back to xxHash for words over 32 bytes."""
    starts = np.append(0, ends[:-1] + 1)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    sizes = ends - starts
    pending = np.arange(len(ends))
    hashes = _mix_bits(sizes.astype(np.uint64) + np.uint64(seed << 40))
    for offset in range(0, 32, 8):
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
        )
        hashes[pending] = _mix_bits(hashes[pending] * _ODD + chunks)
        pending = pending[sizes[pending] > offset + 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : ends[index]], seed
        )
    return hashes


def _hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine word hashes into a hash for each sliding window of ``length`` words."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = _mix_bits(hashes[:-step] * _ODD + hashes[step:])
        covered = covered + step
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to the values in place."""
    values ^= values >> np.uint64(32)
    values *= _OTHER_ODD
    values ^= values >> np.uint64(29)
    return values


def _deduplicate_by_hash(records: np.ndarray) -> np.ndarray:
    """Return one record per hash, sorted by hash. Duplicated hashes get ``_REPEATED_SENTINEL`` as their address."""
    records = records.take(np.argsort(records[:, 0]), axis=0)
    bounds = run_bounds(*records.T[:-1])
    if (np.diff(records[bounds[:-1], 0]) == 0).any():
        records = records.take(np.lexsort(records.T[-2::-1]), axis=0)
        bounds = run_bounds(*records.T[:-1])
    distinct = records.take(bounds[:-1], axis=0)
    distinct[np.diff(bounds) > 1, -1] = _REPEATED_SENTINEL
    return distinct


def _passage_key(addresses: np.ndarray) -> np.ndarray:
    """Return a key that distributes blocks of 64 passages across groups, preserving order within each block."""
    low_bits = np.uint64(_POSITION_BITS + 6)
    block_ids = addresses[:, 0] >> low_bits
    return addresses[:, 0] ^ (block_ids ^ block_ids * _ODD) << low_bits


def _addresses_to_breaks(addresses: np.ndarray, min_run_length: int) -> pa.RecordBatch:
    """Convert the ordered addresses of unique windows into the starts and exclusive ends of each passage's *breaks*.

    A break starts and ends at a unique window and contains fewer than ``min_run_length`` consecutive repeated windows.
    """
    if not len(addresses):
        return pa.record_batch(
            {"passage": addresses, "breaks": pa.array([], pa.list_(pa.int32()))}
        )
    passage_ids, positions = np.divmod(addresses, _PASSAGE_WORDS)
    split_indices = np.flatnonzero(
        (np.diff(passage_ids) != 0) | (np.diff(positions) > min_run_length)
    )
    first_indices = np.append(0, split_indices + 1)
    last_indices = np.append(split_indices, len(positions) - 1)
    edges = (
        np.column_stack([positions[first_indices], positions[last_indices] + 1])
        .ravel()
        .astype(np.int32)
    )
    bounds = run_bounds(passage_ids[first_indices])
    breaks = pa.ListArray.from_arrays((2 * bounds).astype(np.int32), edges)
    return pa.record_batch(
        {"passage": passage_ids[first_indices[bounds[:-1]]], "breaks": breaks}
    )


def _split_at_breaks(
    passages: DataFrame, breaks: DataFrame, length: int, window: int
) -> DataFrame:
    """Return the runs between breaks that still fit a full window, with their offset in the passage as ``place``."""
    edges = expr(
        f"concat(array(0), coalesce(breaks, array()), array(words - {length - 1}))"
    )
    run_expr = (
        f"struct(edges[at] AS place, edges[at + 1] - edges[at] + {length - 1} AS words)"
    )
    runs_expr = f"filter(transform(sequence(0, size(edges) - 2, 2), at -> {run_expr}), s -> s.words >= {window})"
    return (
        passages.join(breaks.hint("merge"), "passage", "left")
        .withColumn("edges", edges)
        .selectExpr("passage", "document", "start", f"inline({runs_expr})")
        .withColumn("start", col("start") + col("place"))
    )


def _remove_spans_from_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    results = map(
        _remove_spans_from_text,
        rows["text"].cast(pa.binary()).to_pylist(),
        rows["spans"].to_pylist(),
    )
    texts, n_words, n_removed, spans = zip(*results)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "spans": pa.array(
                spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            ),
        }
    )


def _remove_spans_from_text(
    text: bytes, ordered_spans: list[list[int]] | None
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    spans: list[tuple[int, int]] = []
    for start, end in ordered_spans or ():
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))

    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | (data - 0x09 < 5)
    word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
    if spans:
        edges = [0, *np.append(word_starts, len(text))[np.ravel(spans)], len(text)]
        text = b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))
    return text, len(word_starts), sum(end - start for start, end in spans), spans
