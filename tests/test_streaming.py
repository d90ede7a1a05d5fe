"""Tests that streaming jobs give the same result regardless of micro-batch boundaries or where they are interrupted."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from capturelake.plans.ingest import ingest_history
from capturelake.queries import equivalent_sql
from capturelake.schemas import CRAWL_COLUMNS
from capturelake.sinks.tables import Table
from capturelake.sources.datasets import load, get_table_location
from capturelake.streaming.crawl_lines import stream_crawl_lines
from capturelake.streaming.history import (
    stream_change_alerts,
    stream_latest_snapshots,
    stream_site_counts,
)
from capturelake.streaming.runner import Pace
from tests.support.brute_force import ingestion
from tests.support.brute_force.tables import group_rows, table
from tests.support.rows import assert_same_rows, run_sql, values, write_parquet

ONE_FILE_AT_A_TIME = Pace(files_per_batch=1)


def split_into_three_batches(
    data_dir: str, table_name: str, arrival_column: str
) -> list[list[dict]]:
    loads = [
        rows
        for _, rows in sorted(
            group_rows(table(data_dir, table_name), arrival_column).items()
        )
    ]
    return [
        sum(loads[i * len(loads) // 3 : (i + 1) * len(loads) // 3], [])
        for i in range(3)
    ]


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Return a runner that processes one file, adds two more, crashes after the next append, and restarts the job."""

    def write_batch(batch_index: int, rows: list[dict], table_name: str) -> None:
        path = write_parquet(
            Path(tmp_path, "in", f"{batch_index}.parquet"), rows, table_name
        )
        os.utime(path, (1_700_000_000 + batch_index,) * 2)

    def append_and_crash(self, rows, tag=None, original_append=Table.append):
        original_append(self, rows, tag)
        raise RuntimeError("stopped")

    def run(job, batches: list[list[dict]], table_name: str):
        job_args = spark, f"{tmp_path}/in", f"{tmp_path}/out", ONE_FILE_AT_A_TIME
        write_batch(0, batches[0], table_name)
        job(*job_args)
        write_batch(1, batches[1], table_name)
        write_batch(2, batches[2], table_name)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Table, "append", append_and_crash)
            job(*job_args)
        return job(*job_args)

    return run


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (stream_latest_snapshots, "stream_latest_snapshot"),
        (stream_site_counts, "stream_monthly_counts"),
        (stream_change_alerts, "stream_content_changes"),
    ],
)
def test_history_streams_recover_from_crash(awkward_dir, run_with_a_crash, job, query):
    result_df = run_with_a_crash(
        job,
        split_into_three_batches(awkward_dir, "history_captures", "loaded_at"),
        "history_captures",
    )
    assert_same_rows(result_df, run_sql(equivalent_sql(query), awkward_dir))


def test_crawl_line_stream_recovers_from_crash(
    spark, awkward_dir, run_with_a_crash, tmp_path
):
    result_df = run_with_a_crash(
        stream_crawl_lines,
        split_into_three_batches(awkward_dir, "crawl_lines", "received_at"),
        "crawl_lines",
    )
    assert_same_rows(
        result_df.select(*CRAWL_COLUMNS), ingestion.stream_index_ingest(awkward_dir)
    )

    ingested_ids = {row[0] for row in ingestion.crawl_index_ingest(awkward_dir)}
    expected_skipped = [
        (row["line_id"],)
        for row in table(awkward_dir, "crawl_lines")
        if row["line_id"] not in ingested_ids
    ]
    assert_same_rows(
        Table(spark, f"{tmp_path}/out/skipped", "line_id bigint").read(),
        expected_skipped,
    )


def test_change_alerts_handle_out_of_order_files_and_reject_stale_loads(
    spark, awkward_dir, tmp_path
):
    rows = table(awkward_dir, "history_captures")
    for part in range(3):
        write_parquet(
            tmp_path / f"in/{part}.parquet", rows[part::3], "history_captures"
        )
    job_args = spark, f"{tmp_path}/in", f"{tmp_path}/out", ONE_FILE_AT_A_TIME
    assert_same_rows(
        stream_change_alerts(*job_args),
        run_sql(equivalent_sql("stream_content_changes"), awkward_dir),
    )

    write_parquet(tmp_path / "in/stale.parquet", rows[:100], "history_captures")
    with pytest.raises(ValueError, match="already applied"):
        stream_change_alerts(*job_args)


def test_alerts_are_not_duplicated_when_data_arrives_after_mid_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    first_batch, *later_batches = split_into_three_batches(
        awkward_dir, "history_captures", "loaded_at"
    )
    job_args = spark, f"{tmp_path}/in", f"{tmp_path}/out"
    write_parquet(tmp_path / "in/first.parquet", first_batch, "history_captures")
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="upsert"):
        patch.delattr("capturelake.sinks.tables.UpsertTable.upsert")
        stream_change_alerts(*job_args)
    write_parquet(
        tmp_path / "in/later.parquet", sum(later_batches, []), "history_captures"
    )
    assert_same_rows(
        stream_change_alerts(*job_args),
        run_sql(equivalent_sql("stream_content_changes"), awkward_dir),
    )


def test_streams_read_partitioned_directories(spark, awkward_dir, tmp_path):
    history_df = load(spark, awkward_dir, "history_captures").selectExpr(
        "*", "'x' AS region"
    )
    history_df.write.parquet(
        f"{tmp_path}/history", partitionBy=["region", "statuscode"]
    )
    counts_df = stream_site_counts(spark, f"{tmp_path}/history", f"{tmp_path}/counts")
    assert_same_rows(
        counts_df, run_sql(equivalent_sql("stream_monthly_counts"), awkward_dir)
    )

    lines_df = load(spark, awkward_dir, "crawl_lines").filter("crawl_id LIKE 'CRAWL%'")
    Table(spark, f"{tmp_path}/lines", lines_df.schema, partition="crawl_id").append(
        lines_df
    )
    captures_df = stream_crawl_lines(
        spark, f"{tmp_path}/lines", f"{tmp_path}/index"
    ).select(*CRAWL_COLUMNS)
    assert_same_rows(
        captures_df,
        [
            row
            for row in ingestion.stream_index_ingest(awkward_dir)
            if "CRAWL" in row[-1]
        ],
    )


def test_stream_reads_only_committed_live_table_versions(spark, awkward_dir, tmp_path):
    for _ in range(3):
        ingested_df = ingest_history(
            spark, get_table_location(awkward_dir, "history_lines"), str(tmp_path)
        )
    max(tmp_path.glob("captures/*/_SUCCESS")).unlink()
    counts_df = stream_site_counts(spark, f"{tmp_path}/captures", f"{tmp_path}/out")
    assert (
        sum(values(counts_df.select("captures")))
        == ingested_df.filter("captured_at IS NOT NULL").count()
        > 0
    )
