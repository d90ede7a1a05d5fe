"""Array helpers for the Arrow batches that Spark passes to Python tasks."""

import gc
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from capturelake.llm.corpus import null_to_empty

ArrayFunction = Callable[[pa.Array], pa.Array]

# Processing a slice of text takes roughly 20 times its size in memory.
_SLICE_BYTES = 2 * 1024 * 1024
_CACHE_BYTES = 48 * 1024 * 1024


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


def readable(text: Column | str) -> Column:
    """Sanitize text for Python UDFs, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def release_memory_after(results: Iterator) -> Iterator:
    """Yield a task's results, then release unused memory to the OS.

    Python workers outlive their tasks, so an idle one would hold its peak memory while later stages start new workers.
    """
    yield from results
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    text: Column | str, compute_factory: Callable[[], ArrayFunction], result_type: str
) -> Column:
    """Compute one value per text in size-bounded slices, using a function built per task by ``compute_factory``."""

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = compute_factory()
        for texts in batches:
            for row_slice in bounded_slices(texts):
                yield compute(texts[row_slice])

    @arrow_udf(result_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(process_slices(batches))

    return map_texts_udf(readable(text))


def bounded_slices(values: pa.Array, max_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Return balanced row slices of at most ``max_bytes``, not counting their first value. Values are never split."""
    ends = np.cumsum(byte_lengths(values) + 1)
    if not len(ends):
        return []
    target_offsets = np.linspace(0, ends[-1], -(-ends[-1] // max_bytes) + 1)
    split_points = np.unique(
        np.searchsorted(ends, target_offsets, side="right")
    ).tolist()
    return [slice(start, stop) for start, stop in zip(split_points, split_points[1:])]


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value. Values must be non-null."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def concat_binaries(values: pa.Array, dtype: type = np.uint8) -> np.ndarray:
    """Concatenate the bytes of non-null string or binary values and view them as ``dtype``."""
    if not len(values):
        return np.empty(0, dtype)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)


def split_into_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split an array at ``bounds`` into one binary value per segment. Inverse of :func:`concat_binaries`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def pack_integers(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each non-empty segment of unsigned integers into a binary value, at the byte width of its maximum."""
    values = values.astype("<u8", copy=False)
    sizes = np.diff(bounds)
    limits = np.array([256**width for width in range(1, 8)], np.uint64)
    widths = 1 + np.searchsorted(
        limits, np.maximum.reduceat(values, bounds[:-1]), side="right"
    )
    return split_into_binaries(
        values.view(np.uint8)[_low_byte_mask(widths, sizes)],
        sizes_to_bounds(widths * sizes),
    )


def unpack_integers(segments: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`pack_integers`, given the number of integers in each segment."""
    values = np.zeros(sizes.sum(), "<u8")
    values.view(np.uint8)[_low_byte_mask(byte_lengths(segments) // sizes, sizes)] = (
        concat_binaries(segments)
    )
    return values


def _low_byte_mask(widths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a mask that selects the low bytes of each 64-bit integer, up to its segment's byte width."""
    return np.repeat((np.arange(8) < widths[:, None]).view(np.uint64), sizes).view(bool)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], axis=0, dtype=sums.dtype
    )
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of rows that are equal in all columns. Columns must be non-empty."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(columns[0])]])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        words.indices.to_numpy(), words.dictionary, sizes_to_bounds(counts)
    )


def memoized(compute: ArrayFunction) -> ArrayFunction:
    """Cache the per-value results of ``compute`` across a task's slices, up to a fixed memory limit."""
    cached_keys: list[pa.Array] = []
    cached_results: list[pa.Array] = []

    def get_or_compute(values: pa.Array) -> pa.Array:
        indices = (
            pc.index_in(values, pa.chunked_array(cached_keys, values.type))
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = np.flatnonzero(indices < 0)
        indices[misses] = sum(map(len, cached_keys)) + np.arange(len(misses))
        cached_keys.append(values.take(misses))
        cached_results.append(compute(cached_keys[-1]))
        results = pa.concat_arrays(cached_results).take(indices)
        if sum(chunk.nbytes for chunk in cached_keys + cached_results) > _CACHE_BYTES:
            del cached_keys[-1], cached_results[-1]
        return results

    return get_or_compute
