"""Decompression of page bodies and gzip members, for which Spark has no built-in function."""

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from capturelake.functions.expression import sql_expression
from capturelake.storage import iter_bounded_arrays, iter_python_values

# Error code for a valid stream whose decompressed content exceeds Spark's row size limit.
TOO_LARGE = "too_large"

_GZIP_ONLY = zlib.MAX_WBITS | 16
_GZIP_OR_ZLIB = zlib.MAX_WBITS | 32
_GZIP_START = b"\x1f\x8b"
_ZLIB_STARTS = (b"\x78\x01", b"\x78\x9c", b"\x78\xda")
_ROW_BYTES = 2_000_000_000
_STEP_BYTES = 16 * 1024 * 1024
_DECOMPRESSED_SCHEMA = StructType(
    [StructField("content", BinaryType()), StructField("size", LongType())]
)


class DecompressedStream(NamedTuple):
    """The content of a valid stream (None if discarded), with its decompressed and compressed sizes in bytes."""

    content: bytes | None
    size: int
    compressed_size: int


def decompress_first_stream(
    blocks: Iterable[bytes], wbits: int = _GZIP_ONLY, keep: bool = True
) -> DecompressedStream | None:
    """Decompress the first stream in ``blocks``, consuming only as many blocks as needed.

    Returns None, never partial content, if the stream is truncated, corrupt or fails its checksum. Streams of any size
    are fully validated, but the content is retained only if ``keep`` is true and it fits in a Spark row.
    """
    decompressor = zlib.decompressobj(wbits)
    max_size = _ROW_BYTES if keep else -1
    chunks, size, bytes_read = [], 0, 0
    for block in blocks:
        bytes_read += len(block)
        while not decompressor.eof:
            try:
                chunk = decompressor.decompress(block, _STEP_BYTES)
            except zlib.error:
                return None
            block = decompressor.unconsumed_tail
            size = size + len(chunk)
            chunks.append(chunk)
            if size > max_size:
                chunks.clear()
            if len(chunk) < _STEP_BYTES:
                break
        if decompressor.eof:
            return DecompressedStream(
                b"".join(chunks) if size <= max_size else None,
                size,
                bytes_read - len(decompressor.unused_data),
            )
    return None


@sql_expression
def compression_of(body: str) -> str:
    """Detect ``gzip`` or ``zlib`` compression from the body's two magic bytes. Returns null for anything else."""
    magic = f"substring({body}, 1, 2)"
    zlib_headers = ", ".join(f"X'{header.hex()}'" for header in _ZLIB_STARTS)
    return f"CASE WHEN {magic} = X'{_GZIP_START.hex()}' THEN 'gzip' WHEN {magic} IN ({zlib_headers}) THEN 'zlib' END"


def decompress_body(body: bytes) -> bytes:
    """Decompress one gzip or zlib layer. Returns the body unchanged if it is uncompressed or decompression fails."""
    stream = (
        decompress_first_stream([body], _GZIP_OR_ZLIB)
        if body.startswith((_GZIP_START, *_ZLIB_STARTS))
        else None
    )
    return body if stream is None or stream.content is None else stream.content


def _decompress_batches(batches: Iterator[pa.Array], wbits: int) -> Iterator[pa.Array]:
    """Decompress each batch into arrays bounded by decompressed size, since a small batch can expand enormously."""
    for batch in batches:
        streams = (
            decompress_first_stream([value], wbits) if value else None
            for value in iter_python_values(batch)
        )
        yield from iter_bounded_arrays(
            (stream[:2] if stream else (None, None) for stream in streams),
            _DECOMPRESSED_SCHEMA,
        )


@arrow_udf(_DECOMPRESSED_SCHEMA)
def inflate_body(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Return the ``content`` and ``size`` of each value's first gzip or zlib stream. Both are null if it is invalid."""
    return _decompress_batches(bodies, _GZIP_OR_ZLIB)


@arrow_udf(_DECOMPRESSED_SCHEMA)
def inflate_member(ranges: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Return the ``content`` and ``size`` of each value's first gzip member. Both are null if it is invalid."""
    return _decompress_batches(ranges, _GZIP_ONLY)
