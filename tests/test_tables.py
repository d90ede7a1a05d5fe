"""Tests for atomic table writes and checkpointing, which requires an explicit shared directory on a cluster."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from capturelake.session import (
    CHECKPOINT_DIR_KEY,
    IterationCheckpointer,
    materialize,
    get_checkpoint_dir,
)
from capturelake.sinks.tables import Table, UpsertTable
from tests.support.rows import assert_same_rows, create_df

SCHEMA = "part string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, records, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, partition="part")


def test_failed_write_preserves_previous_version(spark, table, rows):
    table.replace(rows(("a", 1)))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "'a' AS part", "if(id = 3, raise_error('stop'), id) AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("a", 1)])

    table.replace(table.read().withColumn("value", col("value") + 1))
    assert_same_rows(table.read(), [("a", 2)])


def test_version_without_success_marker_is_ignored(table, rows):
    table.replace(rows(("a", 1)))
    success_marker = Path(table.location, table.live_versions()[0], "_SUCCESS")
    success_marker.unlink()
    assert table.was_started() and not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_partitions_overwrites_only_partitions_in_input(table, rows):
    table.replace(rows(("a", 1), ("", 2), ("007", 3), ("x/[y]*", 4)))
    table.append(rows(("a", 5), ("007", 6)))
    table.replace_partitions(rows(("a", 7), ("b", 8)))
    table.replace_partitions(rows())
    table.append(rows(("a", 9)))
    assert_same_rows(
        table.read(),
        [("", 2), ("007", 3), ("x/[y]*", 4), ("007", 6), ("a", 7), ("b", 8), ("a", 9)],
    )

    table.replace(rows())
    assert_same_rows(table.read(), [])


def test_upserts_are_idempotent_and_compacted(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    totals_table = UpsertTable(
        table,
        lambda df: df.groupBy("part").agg(F.sum("value").alias("value")),
        compact_after=2,
    )
    for batch_id in (0, 0, 1, 2, 2, 3):
        totals_table.upsert(
            rows(("a", 1), ("a", 1), (f"only {batch_id}", 1)), tag=f"batch{batch_id}"
        )
    assert_same_rows(
        totals_table.read(),
        [("a", 8), *((f"only {batch_id}", 1) for batch_id in range(4))],
    )
    assert len(table.live_versions()) == 2


def test_append_compaction_preserves_rows_and_streamed_versions(
    table, rows, monkeypatch
):
    monkeypatch.setattr("capturelake.sinks.tables._MOST_APPENDS", 5)
    for batch_id in range(11):
        for _ in range(2):
            table.append(rows(("ab"[batch_id % 2], batch_id)), tag=f"batch{batch_id}")
    assert_same_rows(
        table.read(), [("ab"[batch_id % 2], batch_id) for batch_id in range(11)]
    )
    assert (
        len(table.live_versions()) <= 5
        and len(table.delivered_versions(complete=True)) == 11
    )


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    checkpoint_files = [Path(urlsplit(file).path) for file in first_df.inputFiles()]
    assert_same_rows(checkpointer.advance(first_df.filter("id > 1")), [(2,)])
    assert checkpoint_files and not any(file.exists() for file in checkpoint_files)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert {
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    } == {True}


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)
