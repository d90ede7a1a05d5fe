"""Exports for use outside Spark: CSV, one file per page body, and new WARC files.

Files that tasks write directly are committed atomically under deterministic names. This makes the writes idempotent:
task retries and reruns overwrite the same files instead of creating duplicates.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import accumulate, groupby

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, pmod, sha2, unix_micros, xxhash64
from pyspark.sql.types import StructType

from capturelake import storage
from capturelake.functions.times import time_digits
from capturelake.sinks.staging import get_last_committed_path, replacing
from capturelake.sinks.tables import SUCCESS_MARKER_OPTIONS

WARC_FILE_BYTES = 128 * 1024 * 1024

# Use RFC 4180 quoting, UTC timestamps and no whitespace trimming so that every value round-trips.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, export_dir: str, rows_per_file: int = 2_000_000) -> None:
    """Overwrite ``export_dir`` with ``df`` as standard UTF-8 CSV files with a header row.

    The previous export stays intact until the new one is complete; see :mod:`capturelake.sinks.staging`.
    """
    writer = df.write.options(
        **_CSV_OPTIONS,
        **dict.fromkeys(SUCCESS_MARKER_OPTIONS, False),
        maxRecordsPerFile=rows_per_file,
    )
    with replacing(
        df.sparkSession, export_dir, own_files="part-*.csv,export-*.csv"
    ) as staging_dir:
        writer.csv(staging_dir)


def read_csv(
    spark: SparkSession, export_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the last export committed by :func:`write_csv`."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        get_last_committed_path(spark, export_dir), schema
    )


def write_body_files(snapshots_df: DataFrame, export_dir: str) -> DataFrame:
    """Write each ``body`` under ``export_dir`` and return its ``url``, ``captured_at`` and relative ``file`` path.

    Files are written lazily, when the result is evaluated. Each filename combines the timestamp, a URL slug and a
    SHA-256 of the exact timestamp and URL, which prevents collisions and path traversal.
    """
    root_uri = storage.get_executor_uri(snapshots_df.sparkSession, export_dir)
    key_hash = sha2(concat_ws(" ", unix_micros("captured_at"), "url"), 256)
    hashed_df = snapshots_df.withColumns(
        {"hash": key_hash, "digits": time_digits("captured_at")}
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for row in rows:
            url_slug = re.sub("[^A-Za-z0-9]+", "_", row["url"].partition("://")[2])[:60]
            filename = f"content/{row['hash'][:2]}/{row['hash'][2:4]}/{row['digits']}-{url_slug}-{row['hash']}"
            _write_atomically(file_system, f"{base_path}/{filename}", [row["body"]])
            yield row["url"], row["captured_at"], filename

    schema = "url string, captured_at timestamp, file string"
    return storage.flat_map_rows(
        hashed_df.select("url", "captured_at", "body", "hash", "digits"),
        write_partition,
        schema,
    )


def write_named_files(files_df: DataFrame, export_dir: str) -> None:
    """Write each row's ``content`` to its ``file_path`` under ``export_dir``."""
    root_uri = storage.get_executor_uri(files_df.sparkSession, export_dir)

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for row in rows:
            _write_atomically(
                file_system, f"{base_path}/{row['file_path']}", [row["content"]]
            )
            yield (row["file_path"],)

    storage.flat_map_rows(
        files_df.select("file_path", "content"), write_partition, "file_path string"
    ).count()


def write_warc_files(
    members_df: DataFrame,
    key_columns: Sequence[str],
    export_dir: str,
    target_bytes: int = WARC_FILE_BYTES,
) -> DataFrame:
    """Pack each gzip ``member`` into files of about ``target_bytes`` and return each row with its new byte range.

    Files are written lazily, when the result is evaluated. ``key_columns`` uniquely identify a record, and the files
    for one set of records share a subdirectory. ``members_df`` is scanned twice; the first pass reads only the keys
    and ``member_length``.
    """
    root_uri = storage.get_executor_uri(members_df.sparkSession, export_dir)
    record_hash = xxhash64(*key_columns, "member_length")
    total_bytes, fingerprint = members_df.agg(
        F.sum("member_length"), F.hex(bit_xor(record_hash))
    ).first()
    file_count = math.ceil((total_bytes or 1) / target_bytes)
    passthrough_schema = members_df.drop("member", "member_length").schema

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for file_number, group in groupby(rows, lambda row: row["file"]):
            filename, records = (
                f"warc-{fingerprint}-{file_count}/{file_number:05}.warc.gz",
                list(group),
            )
            _write_atomically(
                file_system,
                f"{base_path}/{filename}",
                (record["member"] for record in records),
            )
            offsets = accumulate(
                (record["member_length"] for record in records), initial=0
            )
            for record, offset in zip(records, offsets):
                yield *map(
                    record.get, passthrough_schema.names
                ), filename, offset, record["member_length"]

    assigned_df = members_df.withColumn("file", pmod(record_hash, file_count))
    sorted_df = assigned_df.repartition("file").sortWithinPartitions(
        "file", *key_columns
    )
    schema = f"{passthrough_schema.toDDL()}, filename string, byte_offset bigint, length bigint"
    return storage.flat_map_rows(sorted_df, write_partition, schema)


def _write_atomically(
    file_system: FileSystem, path: str, chunks: Iterable[bytes]
) -> None:
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    file_system.create_dir(parent_dir)
    try:
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.writelines(chunks)
        file_system.move(temp_path, path)
    except OSError:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
