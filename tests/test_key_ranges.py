"""Tests for range-partitioned tables: upserts checked against a dict, file pruning and interrupted writes."""

from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from capturelake.plans import ingest
from capturelake.schemas import CDX_FIELDS
from capturelake.sinks.key_ranges import RangePartitionedTable
from capturelake.sources.datasets import read_table
from tests.support.rows import (
    assert_same_rows,
    create_df,
    collect_tuples,
    utc,
    write_parquet,
)

ROW_SCHEMA = "name string, value int"


def make_range_table(spark, location) -> RangePartitionedTable:
    return RangePartitionedTable(
        spark,
        str(location),
        f"{ROW_SCHEMA}, key_range string",
        point="name",
        range_rows=20,
    )


def assert_table_contents(
    table: RangePartitionedTable, expected: dict[str, int]
) -> None:
    rows = collect_tuples(table.read())
    assert sorted(row[:2] for row in rows) == sorted(expected.items())
    manifest = sorted(
        collect_tuples(
            table.manifest().select("first_point", "last_point", "rows", "key_range")
        )
    )
    assert all(previous[1] < current[0] for previous, current in pairwise(manifest))
    assert len(manifest) == len(table.read().inputFiles())
    for min_key, max_key, row_count, key_range in manifest:
        keys = [key for key, _, partition in rows if partition == key_range]
        assert (min(keys), max(keys), len(keys)) == (
            min_key,
            max_key,
            row_count,
        ) and 20 <= row_count <= 40


def test_oversized_range_is_split_and_uncommitted_write_is_ignored(
    spark, cluster_like, tmp_path
):
    table = make_range_table(spark, tmp_path)
    expected = {f"k{i:03}": 0 for i in range(100)}
    table.build(create_df(spark, list(expected.items()), ROW_SCHEMA))
    original_files = set(table.read().inputFiles())

    updates = {"": 1, "k000": 1, "z": 1, **{f"k050/{i}": 1 for i in range(130)}}
    table.upsert(create_df(spark, list(updates.items()), ROW_SCHEMA))
    assert_table_contents(table, expected | updates)
    assert len(original_files & set(table.read().inputFiles())) == 2

    (tmp_path / table.live_versions()[0] / "_SUCCESS").unlink()
    assert_table_contents(table, expected)


def test_large_ranges_are_written_as_multiple_sorted_files(
    spark, cluster_like, tmp_path
):
    table = replace(make_range_table(spark, tmp_path), range_rows=200, file_rows=40)
    expected = {f"k{i:03}é": 0 for i in range(700)}
    updates = {"": 1, "k000é": 1, **{f"k350{i}": 1 for i in range(450)}}
    table.build(create_df(spark, list(expected.items()), ROW_SCHEMA))
    table.upsert(create_df(spark, list(updates.items()), ROW_SCHEMA))
    assert_same_rows(table.read().drop("key_range"), (expected | updates).items())

    files = sorted(table.read().inputFiles())
    all_keys = []
    for entry in table.manifest().sort("first_point").collect():
        keys_per_file = [
            pq.read_table(file)["name"].to_pylist()
            for file in files
            if f"={entry.key_range}/" in file
        ]
        range_keys = [key for file_keys in keys_per_file for key in file_keys]
        assert (range_keys[0], range_keys[-1], len(range_keys)) == (
            entry.first_point,
            entry.last_point,
            entry.rows,
        )
        assert 200 <= entry.rows <= 400 and max(map(len, keys_per_file)) <= 41
        all_keys += range_keys
    assert all_keys == sorted(expected | updates)


def test_rejects_zero_range_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="at least one row"):
        RangePartitionedTable(
            spark, str(tmp_path), ROW_SCHEMA, point="name", range_rows=0
        )


def test_in_place_merge_reads_and_rewrites_only_affected_ranges(spark, tmp_path):
    ts = utc("2020-01-01")
    output_dir = tmp_path / "out"
    stored_rows = [
        (f"test,a)/{n:02}", ts, f"http://a.test/{n:02}", "text/html", 200, "D", 1, ts)
        for n in range(50)
    ]
    index_path = write_parquet(tmp_path / "index", stored_rows, "history_captures")
    manifest = ingest.range_history(spark, index_path, str(output_dir), range_rows=10)
    ranges = [row.key_range for row in manifest.sort("first_point").collect()]
    files = [
        next(output_dir.glob(f"captures/*/key_range={key_range}/*.parquet"))
        for key_range in ranges
    ]
    contents = [file.read_bytes() for file in files]

    raw_lines = [
        b"test,a)/03 20200101000000 http://a.test/03 text/html 200 D 1",
        b"test,corrected)/ 20200101000000 http://a.test/12 text/html 200 D 1",
        b"test,a)/13 20210101000000 http://a.test/13 text/html 404 E 2",
    ]
    metadata = {
        "response_id": 1,
        "received_at": utc("2026-01-01"),
        "field_names": list(CDX_FIELDS),
    }
    incoming_rows = [
        {"line_id": i, "raw_line": raw_line, **metadata}
        for i, raw_line in enumerate(raw_lines)
    ]
    lines_path = write_parquet(tmp_path / "lines", incoming_rows, "history_lines")
    # Deliberately corrupt these files so the merge fails if it opens any of them.
    for file, content in zip(files[2:], contents[2:]):
        file.write_bytes(bytes(len(content)))
    merged = ingest.merge_history_lines(
        spark, f"{output_dir}/captures/", lines_path, str(output_dir), range_rows=10
    )
    for file, content in zip(files[2:], contents[2:]):
        file.write_bytes(content)

    changed = merged.filter("action != 'kept'").select("urlkey", "statuscode", "action")
    assert_same_rows(
        changed, [("test,corrected)/", 200, "updated"), ("test,a)/13", 404, "inserted")]
    )
    assert [
        path.name for path in output_dir.glob("captures/*partitions*/key_range=*")
    ] == [f"key_range={ranges[1]}"]
    assert read_table(spark, f"{output_dir}/captures", "history_captures").count() == 51
