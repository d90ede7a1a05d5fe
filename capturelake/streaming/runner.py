"""Read a location as a stream and apply each micro-batch to a table exactly once."""

import re
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from capturelake import schemas, storage
from capturelake.functions.expression import quote
from capturelake.sinks.tables import Table


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process all available files once, or repeatedly with an ``interval`` such as ``"10 minutes"``."""

    interval: str | None = None
    files_per_batch: int | None = None


def run_stream(
    spark: SparkSession,
    source: str,
    schema_name: str,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    pace: Pace,
    on_caught_up: Callable[[], None] = lambda: None,
) -> None:
    """Call ``process_batch`` with each micro-batch of ``source`` and its batch ID.

    The source is a file, a folder with optional ``key=value`` partitions, or a table written by this library, and
    ``schema_name`` is its key in :data:`schemas.TABLE_SCHEMAS`. Files are processed oldest first, and ``on_caught_up``
    is called whenever none remain. The checkpoint is stored with the output, so the two can only be reset together.
    """
    if not storage.exists(spark, source):
        raise FileNotFoundError(f"Nothing can arrive in {source}: it does not exist")
    interval_seconds = (
        pace.interval
        and spark.sql(f"SELECT INTERVAL {quote(pace.interval)}")
        .first()[0]
        .total_seconds()
    )
    checkpoint_dir = f"{output}/progress"
    while True:
        stream = _read_source_stream(
            spark,
            source.rstrip("/"),
            schema_name,
            pace,
            from_start=not storage.exists(spark, checkpoint_dir),
        )
        if stream is not None:
            writer = stream.writeStream.foreachBatch(process_batch).option(
                "checkpointLocation", checkpoint_dir
            )
            writer.trigger(availableNow=True).start().awaitTermination()
        on_caught_up()
        if not pace.interval:
            return
        time.sleep(interval_seconds)


def make_batch_tag(batch_id: int) -> str:
    """Return the tag that identifies a micro-batch's writes."""
    return f"batch{batch_id}"


def _read_source_stream(
    spark: SparkSession, source: str, schema_name: str, pace: Pace, from_start: bool
) -> DataFrame | None:
    """Return the source as a streaming DataFrame, or None for a table with no committed write yet."""
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[schema_name])
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    if not storage.is_folder(spark, source):
        # Spark can stream a single file only if its path is a glob pattern.
        return reader.parquet(re.sub(r"(\w)$", r"[\1]", source))

    table = Table(spark, source, schema)
    input_path = source
    if table.was_started():
        if not (versions := table.delivered_versions(complete=from_start)):
            return None
        input_path = f"{source}/{{{','.join(versions)}}}"
    return reader.option("basePath", source).parquet(input_path).select(*schema.names)
