"""WARC record sources: files stored in a table, files in a folder, or a service that supports range requests.

A WARC file is a sequence of gzip members with one record each. Every store stops reading a range at the end of its
first member, so an oversized range costs nothing extra.
"""

import errno
import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from tempfile import SpooledTemporaryFile
from typing import BinaryIO, Protocol
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, explode, expr
from pyspark.sql.types import StructType

from capturelake.functions.compression import (
    TOO_LARGE,
    DecompressedStream,
    decompress_first_stream,
)
from capturelake.operators.relational import maybe_matching
from capturelake.session import scratch_location, get_shuffle_partitions
from capturelake.sources.http import DOWNLOAD_SCHEMA, Client
from capturelake.sources.warc_blocks import (
    BAD_GZIP,
    BLOCK_KEY_COLUMNS,
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    NO_DATA,
    PIECE_BYTES,
    WarcBlockStore,
    get_block_number,
)
from capturelake.storage import (
    SOURCE_FILE_EXPR,
    iter_bounded_arrays,
    flat_map_rows,
    get_executor_uri,
)

_READ_SCHEMA = "filename string, byte_offset bigint, member_length bigint, data binary, error string"
_SCAN_SCHEMA = "filename string, byte_offset bigint, length bigint, record binary, record_size bigint"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 16 * 1024
_BUFFER_BYTES = 1024 * 1024
# Workers spill larger files to local disk while processing them.
_IN_MEMORY_FILE_BYTES = 8 * 1024 * 1024
# Ranges that start in the same file span of this size are read together. This bounds the list of ranges per row.
_SPAN_BYTES = 32 * 1024 * 1024
_MOST_BROADCAST_RANGES = 300_000
_MAX_VALUE_BYTES = 2**31 - 2


class WarcStore(Protocol):
    """Interface for reading the WARC records of crawl captures."""

    def read(self, ranges: DataFrame, inflate: bool = True) -> DataFrame:
        """Read the gzip member at each distinct ``filename`` and ``byte_offset``, up to ``length`` bytes.

        The member is validated and returned in ``data``, decompressed or as stored, with its compressed
        ``member_length``. Failures are reported in ``error``. Ranges of files missing from the store produce no row.
        """


@dataclass(frozen=True)
class WarcTable:
    """A table with one row of ``filename`` and ``file_bytes`` per file. Files are never shuffled.

    Ranges known to be ``few`` are broadcast-joined to the files. Otherwise, the required members are first written to
    a block table; prebuild it with ``store-warc-blocks`` if the files are read more than once.
    """

    files: DataFrame
    few: bool = False

    def prepared_for(self, ranges: DataFrame) -> "WarcTable | WarcBlocks":
        """Return a store that uses a broadcast join or a temporary block table, depending on the range count."""
        if self.few or ranges.count() <= _MOST_BROADCAST_RANGES:
            return WarcTable(self.files, few=True)
        spark = self.files.sparkSession
        first_block = get_block_number("0")
        block_keys = ranges.select(
            "filename",
            explode(array(first_block, get_block_number("byte_offset"))).alias("block"),
        )
        blocks = WarcTable(maybe_matching(self.files, ranges, ["filename"])).blocks()
        store = WarcBlockStore(spark, scratch_location(spark, "blocks"))
        store.add(maybe_matching(blocks, block_keys, BLOCK_KEY_COLUMNS))
        return store

    def read(self, ranges: DataFrame, inflate: bool = True) -> DataFrame:
        """Join files to grouped ranges rather than to each range, and send only the covered bytes to Python."""
        if not self.few:
            return self.prepared_for(ranges).read(ranges, inflate)

        def read_spans(spans: Iterator[dict]) -> Iterator[tuple]:
            for span in spans:
                yield from _read_span(
                    io.BytesIO(span["bytes"]), span, inflate, origin=span["start"]
                )

        slice_expr = f"""substring(file_bytes, int(least(start, {_MAX_VALUE_BYTES})) + 1,
                                int(least(last_start - start + longest, {_MAX_VALUE_BYTES})))"""
        slices = self.files.join(
            broadcast(_group_ranges_into_spans(ranges)), "filename"
        ).withColumn("bytes", expr(slice_expr))
        return flat_map_rows(
            slices.select("filename", "start", "ranges", "bytes"),
            read_spans,
            _READ_SCHEMA,
        )

    def blocks(self) -> DataFrame:
        """Split the files into block rows for :class:`WarcBlockStore`."""
        return self._per_file(_split_into_blocks, BLOCK_SCHEMA)

    def scan(self, past_damage: bool = False) -> DataFrame:
        """Scan all gzip members in every file; see :func:`_scan_members`."""
        return self._per_file(
            lambda file, filename: _scan_members(file, filename, past_damage),
            _SCAN_SCHEMA,
        )

    def _per_file(
        self, convert: Callable[[BinaryIO, str], Iterator[tuple]], schema: str
    ) -> DataFrame:
        """Apply ``convert`` to each file, sent in consecutive chunks within its task to bound worker memory."""

        def convert_files(rows: Iterator[dict]) -> Iterator[tuple]:
            for first_row in rows:
                with SpooledTemporaryFile(_IN_MEMORY_FILE_BYTES) as file:
                    file.write(first_row["piece"])
                    for row in islice(rows, first_row["further"]):
                        file.write(row["piece"])
                    yield from convert(file, first_row["filename"])

        slice_expr = f"substring(whole, n * {PIECE_BYTES} + 1, {PIECE_BYTES})"
        chunks_expr = f"transform(sequence(0, further), n -> {slice_expr})"
        # The single-element array binds the bytes to a lambda variable, so they are extracted from the row only once.
        split_expr = (
            f"transform(array(coalesce(file_bytes, X'')), whole -> {chunks_expr})[0]"
        )
        sized_files = self.files.withColumn(
            "further",
            expr(f"int(greatest(length(file_bytes) - 1, 0) DIV {PIECE_BYTES})"),
        )
        return flat_map_rows(
            sized_files.selectExpr(
                "filename", "further", f"explode({split_expr}) AS piece"
            ),
            convert_files,
            schema,
        )


@dataclass(frozen=True)
class WarcFolder:
    """WARC files under a folder on shared storage. Tasks seek within them, so none is shuffled or held in memory."""

    spark: SparkSession
    location: str

    def read(self, ranges: DataFrame, inflate: bool = True) -> DataFrame:
        root_uri = get_executor_uri(self.spark, self.location)

        def read_spans(spans: Iterator[dict]) -> Iterator[tuple]:
            for file, span in _open_files(root_uri, spans):
                yield from _read_span(file, span, inflate)

        return flat_map_rows(
            self._spread(_group_ranges_into_spans(ranges), "filename", "start"),
            read_spans,
            _READ_SCHEMA,
        )

    def scan(self, past_damage: bool = False) -> DataFrame:
        """Scan all gzip members in every file; see :func:`_scan_members`."""
        return self._per_file(
            lambda file, filename: _scan_members(file, filename, past_damage),
            _SCAN_SCHEMA,
        )

    def blocks(self) -> DataFrame:
        """Split the files into block rows for :class:`WarcBlockStore`."""
        return self._per_file(_split_into_blocks, BLOCK_SCHEMA)

    def as_udf(self) -> Callable[..., Column]:
        """Return a UDF for SQL that reads the compressed member at a filename, offset and length.

        The result holds ``content`` or an ``error``. Both are null if the file is not in the folder.
        """
        root_uri = get_executor_uri(self.spark, self.location)
        result_schema = StructType.fromDDL(DOWNLOAD_SCHEMA)

        def read_members(ranges: list[dict]) -> Iterator[tuple]:
            for filename, file_ranges in groupby(
                ranges, lambda range_row: range_row["filename"] or ""
            ):
                for file, span in _open_files(
                    root_uri, iter([{"filename": filename, "ranges": file_ranges}])
                ):
                    yield from (
                        row[-2:] for row in _read_span(file, span, inflate=False)
                    )
                yield from ((None, None) for _ in file_ranges)

        @arrow_udf(result_schema)
        def read_ranges(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for columns in batches:
                ranges = pa.table(
                    list(columns), ["filename", "byte_offset", "length"]
                ).to_pylist()
                yield from iter_bounded_arrays(read_members(ranges), result_schema)

        # Spark would evaluate a deterministic UDF once for a filter and again for the result.
        return read_ranges.asNondeterministic()

    def _per_file(
        self, convert: Callable[[BinaryIO, str], Iterator[tuple]], schema: str
    ) -> DataFrame:
        root_uri = get_executor_uri(self.spark, self.location)

        def convert_files(rows: Iterator[dict]) -> Iterator[tuple]:
            for file, row in _open_files(root_uri, rows):
                yield from convert(file, row["filename"])

        listing = self.spark.read.load(
            self.location, "binaryFile", recursiveFileLookup=True
        )
        path_expr = f"regexp_replace({SOURCE_FILE_EXPR}, '^[^/]*(//[^/]*)?', '')"
        folder = unquote(urlsplit(root_uri).path).rstrip("/") + "/"
        filenames = listing.selectExpr(
            f"substr({path_expr}, {len(folder) + 1}) AS filename"
        )
        return flat_map_rows(self._spread(filenames, "filename"), convert_files, schema)

    def _spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition to a fixed count so AQE does not coalesce by size, since small rows trigger large reads."""
        return df.repartition(get_shuffle_partitions(self.spark), *keys)


@dataclass(frozen=True)
class WarcService:
    """A service that serves HTTP range requests for ``<service>/<filename>``."""

    service: str
    client: Client = Client()

    def read(self, ranges: DataFrame, inflate: bool = True) -> DataFrame:
        def download_range(range_row: dict) -> Iterator[tuple]:
            url = f"{self.service.rstrip('/')}/{range_row['filename']}"
            response = self.client.download(
                url, (range_row["byte_offset"], range_row["length"])
            )
            return _read_response_member(range_row, *response, inflate)

        return self.client.for_each(ranges, download_range, _READ_SCHEMA)


def read_members_from_responses(responses: DataFrame, inflate: bool) -> DataFrame:
    """Convert range responses, each with a ``body`` or an ``error``, to the output of :meth:`WarcStore.read`."""

    def read_responses(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            yield from _read_response_member(row, row["body"], row["error"], inflate)

    projected = responses.select("filename", "byte_offset", "length", "body", "error")
    return flat_map_rows(projected, read_responses, _READ_SCHEMA)


def _read_response_member(
    range_row: dict, content: bytes | None, error: str | None, inflate: bool
) -> Iterator[tuple]:
    filename = range_row["filename"]
    offset = range_row["byte_offset"]
    if error is not None:
        yield filename, offset, None, None, error
    else:
        yield from _read_span(
            io.BytesIO(content),
            {"filename": filename, "ranges": [range_row]},
            inflate,
            offset,
        )


def _group_ranges_into_spans(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(
        "filename", expr(f"byte_offset div {_SPAN_BYTES} AS span")
    ).agg(
        F.min("byte_offset").alias("start"),
        F.max("byte_offset").alias("last_start"),
        expr(f"least(max(length), {_MAX_VALUE_BYTES}) AS longest"),
        expr("sort_array(collect_list(struct(byte_offset, length))) AS ranges"),
    )


def _is_file_in_folder(file_system: FileSystem, folder: str, filename: str) -> bool:
    """Return whether a filename from an index refers to a file under the folder, rejecting path traversal."""
    if "\0" in filename or not {"", ".."}.isdisjoint(filename.split("/")):
        return False
    try:
        return file_system.get_file_info(f"{folder}/{filename}").is_file
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return False
        raise


def _open_files(root_uri: str, rows: Iterator[dict]) -> Iterator[tuple[BinaryIO, dict]]:
    """Open each row's file in turn, skipping files that are not in the folder."""
    file_system, base_path = FileSystem.from_uri(root_uri)
    folder = base_path.rstrip("/")
    for row in rows:
        if _is_file_in_folder(file_system, folder, row["filename"]):
            with io.BufferedReader(
                file_system.open_input_file(f"{folder}/{row['filename']}"),
                _BUFFER_BYTES,
            ) as file:
                yield file, row


def _read_member_at(
    file: BinaryIO, start: int, end: int, keep: bool = True
) -> DecompressedStream | None:
    file.seek(start)
    return decompress_first_stream(
        (
            file.read(min(_READ_BYTES, end - pos))
            for pos in range(start, end, _READ_BYTES)
        ),
        keep=keep,
    )


def _read_span(
    file: BinaryIO, span: dict, inflate: bool, origin: int = 0
) -> Iterator[tuple]:
    """Read the span's ranges from ``file``, which starts at offset ``origin`` of the WARC file."""
    size = file.seek(0, io.SEEK_END)
    for range_row in span["ranges"]:
        member_key = (span["filename"], range_row["byte_offset"])
        start = range_row["byte_offset"] - origin
        if start >= size:
            yield *member_key, None, None, NO_DATA
        elif (
            member := _read_member_at(
                file, start, min(size, start + range_row["length"]), inflate
            )
        ) is None:
            yield *member_key, None, None, BAD_GZIP
        elif inflate:
            yield *member_key, member.compressed_size, member.content, (
                TOO_LARGE if member.content is None else None
            )
        elif member.compressed_size > _MAX_VALUE_BYTES:
            yield *member_key, member.compressed_size, None, TOO_LARGE
        else:
            file.seek(start)
            yield *member_key, member.compressed_size, file.read(
                member.compressed_size
            ), None


def _scan_members(file: BinaryIO, filename: str, past_damage: bool) -> Iterator[tuple]:
    """Yield a file's members from byte 0, each with its ``record_size`` and, if it fits in a row, its ``record``.

    An offset with no valid member yields a row with both fields null and ends the scan. With ``past_damage``, the scan
    continues instead, and that row's ``length`` extends to the next valid member or the end of the file.
    """
    offset, size = 0, file.seek(0, io.SEEK_END)
    while offset < size:
        if member := _read_member_at(file, offset, size):
            length = member.compressed_size
            yield filename, offset, length, member.content, member.size
        elif past_damage:
            length = (
                next(
                    (start for start, _ in _find_valid_members(file, offset + 1, size)),
                    size,
                )
                - offset
            )
            yield filename, offset, length, None, None
        else:
            yield filename, offset, None, None, None
            return
        offset += length


def _find_valid_members(
    file: BinaryIO, start: int, size: int
) -> Iterator[tuple[int, int]]:
    """Yield the offset and length of every valid member from ``start`` on, including those nested in another."""
    for chunk_start in range(start, size, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(_READ_BYTES + len(_GZIP_MAGIC) - 1)
        magic_pos = -1
        while (magic_pos := chunk.find(_GZIP_MAGIC, magic_pos + 1)) >= 0:
            if member := _read_member_at(
                file, chunk_start + magic_pos, size, keep=False
            ):
                yield chunk_start + magic_pos, member.compressed_size


def _split_into_blocks(file: BinaryIO, filename: str) -> Iterator[tuple]:
    size = file.seek(0, io.SEEK_END)
    block_number = 0
    members = {}
    for offset, length in _find_valid_members(file, 0, size):
        if offset // BLOCK_BYTES > block_number:
            yield filename, block_number, size, members
            block_number, members = offset // BLOCK_BYTES, {}
        file.seek(offset)
        members[offset] = file.read(length)
    yield filename, block_number, size, members
