"""Helpers for listing locations through Hadoop file systems and opening files from within tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# SQL expression for the percent-decoded path of a row's source file.
SOURCE_FILE_EXPR = "url_decode(replace(_metadata.file_path, '+', '%2B'))"

# Maps Hadoop URI schemes to their PyArrow equivalents, for the file systems that PyArrow supports.
_ARROW_SCHEMES = {
    **{scheme: scheme for scheme in ("file", "hdfs", "s3", "gs", "abfs", "abfss")},
    **{"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"},
}
_BATCH_BYTES = 1024 * 1024
_BATCH_ROWS = 10_000


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a folder."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def list_child_names(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if there is no such folder."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.isDirectory(path):
        return []
    name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(path, name_filter)
    )


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file listed by ``DataFrame.inputFiles``."""
    file_system, path = resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_executor_uri(spark: SparkSession, location: str) -> str:
    """Return a URI that tasks can open directly, resolving the location as Spark's readers and writers do."""
    file_system, path = resolve_hadoop_path(spark, location)
    return to_arrow_uri(file_system.makeQualified(path).toUri().toASCIIString())


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to a PyArrow URI. Unsupported schemes fail fast here rather than during a job."""
    scheme, _, rest = uri.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Tasks cannot open {uri} by themselves; use a table, or one of {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{rest.replace('.blob.core.', '.dfs.core.', 1) if 'wasb' in scheme else rest}"


def iter_python_values(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield a batch's values or rows as Python objects, converting in slices to avoid a second full copy in memory."""
    slice_length = max(len(batch) * _BATCH_BYTES // max(batch.nbytes, _BATCH_BYTES), 1)
    for start in range(0, len(batch), slice_length):
        yield from batch.slice(start, slice_length).to_pylist()


def iter_bounded_arrays(
    rows: Iterable[tuple], schema: StructType
) -> Iterator[pa.StructArray]:
    """Batch rows into Arrow arrays of bounded byte size, so memory use does not grow with the row count."""
    row_type = pa.struct(list(to_arrow_schema(schema)))
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _estimate_size_bytes(row)
        if buffer_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.array(buffer, row_type)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.array(buffer, row_type)


def _estimate_size_bytes(values: Iterable) -> int:
    """Sum the lengths of string and binary values, recursing into lists and maps."""
    size = 0
    for value in values:
        if isinstance(value, bytes | str):
            size += len(value)
        elif isinstance(value, list | dict):
            size += _estimate_size_bytes(
                value.values() if isinstance(value, dict) else value
            )
    return size


def flat_map_rows(
    rows: DataFrame, convert: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``convert``. Intended for tasks that read, write or download binary data."""
    output_schema = StructType.fromDDL(schema)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = convert(row for batch in batches for row in iter_python_values(batch))
        return map(
            pa.RecordBatch.from_struct_array,
            iter_bounded_arrays(results, output_schema),
        )

    return rows.mapInArrow(convert_batches, output_schema)
