"""Spark session setup and checkpointing of intermediate results to shared storage."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from capturelake import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Results do not depend on these settings: every job also runs in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reduce overhead between stages: skip call site capture for columns and reuse generated code across iterations.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``overrides`` take precedence."""
    builder = SparkSession.builder.appName("capturelake").config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors and survive executor loss.

    It must be configured explicitly on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder on storage that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="capturelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of the ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def at_most(spark: SparkSession, key: str, size: int) -> Iterator[None]:
    """Like :func:`configured`, but cap a byte-size setting at ``size``. A lower existing value is preserved."""
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with configured(spark, key, f"{min(size, to_bytes(spark.conf.get(key)))}b"):
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates the lineage in a way that survives executor loss and gives the optimizer accurate size statistics.
    The upstream shuffle files are no longer needed and are cleaned up immediately.
    """
    return _written_to(rows, scratch_location(rows.sparkSession, "step"))


def materialize_with_metrics(
    rows: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return SQL aggregates observed during the write, avoiding a second job."""
    observation = Observation()
    metric_columns = (
        expr(agg_expr).alias(f"value_{i}") for i, agg_expr in enumerate(agg_exprs)
    )
    return materialize(rows.observe(observation, *metric_columns)), list(
        observation.get.values()
    )


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._location: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but delete the previous checkpoint, invalidating the previous call's result."""
        location = scratch_location(rows.sparkSession, "step")
        checkpointed_df = _written_to(rows, location)
        if self._location:
            file_system, previous_path = storage.resolve_hadoop_path(
                rows.sparkSession, self._location
            )
            file_system.delete(previous_path, True)
        self._location = location
        return checkpointed_df


def _written_to(rows: DataFrame, location: str) -> DataFrame:
    spark = rows.sparkSession
    with configured(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.option("parquet.compression.codec.zstd.level", "1").parquet(
            location, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(location)
