"""Tests for Python worker memory usage when reading many records from a table of WARC files."""

import io
from random import Random

import pytest

from capturelake.operators.content import read_records
from capturelake.sources import warc
from capturelake.sources.warc import WarcTable
from tests.support.awkward_archive import member, build_warc_record
from tests.support.rows import assert_same_rows, create_df, get_physical_plan

MEGABYTE = 1024 * 1024


@pytest.fixture(autouse=True)
def many_ranges(monkeypatch):
    monkeypatch.setattr(warc, "_MOST_BROADCAST_RANGES", 0)


def test_each_record_is_decompressed_once(spark):
    warc_table = WarcTable(
        create_df(spark, [("f", member(build_warc_record()))], "warc_files")
    )
    pointers = [
        {"filename": "f", "byte_offset": offset, "length": 5000} for offset in (0, 1)
    ]
    records_df = read_records(
        create_df(spark, pointers, "crawl_captures"), warc_table
    ).select("byte_offset", "record")
    assert get_physical_plan(records_df).count("ArrowEvalPython") == 1
    assert_same_rows(records_df, [(0, build_warc_record())])


def test_large_file_is_sent_to_python_in_chunks_without_losing_records(
    spark, monkeypatch
):
    max_chunk_sizes = []
    original_flat_map_rows = warc.flat_map_rows

    def flat_map_rows_spy(df, *args):
        (binary_column,) = (name for name, dtype in df.dtypes if dtype == "binary")
        max_chunk_sizes.append(
            df.selectExpr(f"max(length({binary_column}))").first()[0]
        )
        return original_flat_map_rows(df, *args)

    monkeypatch.setattr(warc, "flat_map_rows", flat_map_rows_spy)
    large_file = io.BytesIO()
    expected_rows = [("small", 0, b"x")]
    for size in (10, 3 * MEGABYTE, 700_000, 6 * MEGABYTE, 10):
        expected_rows.append(("large", large_file.tell(), Random(size).randbytes(size)))
        large_file.write(member(expected_rows[-1][2]))
    file_rows = [
        ("empty", b""),
        ("zeros", bytes(2 * MEGABYTE)),
        ("large", large_file.getvalue()),
        ("none", None),
    ]
    warc_table = WarcTable(
        create_df(
            spark, file_rows + [("small", member(b"x"))] * 2, "warc_files"
        ).coalesce(1)
    )
    record_locations = [row[:2] for row in expected_rows] + [
        (name, 0) for name, _ in file_rows
    ]
    pointers = [
        {"filename": name, "byte_offset": offset, "length": 7 * MEGABYTE}
        for name, offset in record_locations
    ]
    records_df = read_records(create_df(spark, pointers, "crawl_captures"), warc_table)
    assert_same_rows(
        records_df.select("filename", "byte_offset", "record"), expected_rows
    )
    assert max_chunk_sizes == [MEGABYTE]
