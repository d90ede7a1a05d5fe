"""Tests that compare takedown output against a row-by-row reference implementation."""

from collections import Counter
from itertools import accumulate

import pytest

from capturelake.queries import exports
from capturelake.sinks.staging import new_generation
from tests.support.brute_force import content as brute_force
from tests.support.brute_force.parsing import make_key_matcher, summary, url_key
from tests.support.brute_force.tables import group_rows, select_fields, table
from tests.support.rows import collect_tuples

PATTERNS = ("*.invalid", "blog.portal.example/*", "portal.example/about")
POINTER_COLUMNS = "filename byte_offset length"


def is_removed(row: dict) -> bool:
    keys = filter(None, (url_key(row["url"]), row.get("urlkey")))
    return any(make_key_matcher(pattern)(key) for key in keys for pattern in PATTERNS)


def test_takedown_removes_matching_rows_and_preserves_others(
    spark, data_dir, tmp_path, monkeypatch
):
    crawl_rows = table(data_dir, "crawl_captures")
    original_files = brute_force._load_warc_files(data_dir)
    removed_locations = {
        select_fields(row, "filename byte_offset")
        for row in crawl_rows
        if is_removed(row)
    }
    affected_filenames = {name for name, _ in removed_locations} & original_files.keys()
    expected_rows = Counter()
    expected_events = Counter()
    for name in ("history_captures", "replay_bodies", "crawl_captures"):
        for row in table(data_dir, name):
            pointer, content = (None,) * 3, row.get("body")
            if is_removed(row):
                expected_events["removed", name] += 1
                continue
            if name == "crawl_captures":
                pointer = select_fields(row, POINTER_COLUMNS)
                content = brute_force.record(data_dir, row)[0].get("record")
            if pointer[0] in affected_filenames:
                content = None if pointer[:2] in removed_locations else content
                pointer = ("", 0, 0) if content is None else ("new",)
                expected_events["cleared", name] += content is None
            expected_rows[
                name,
                *select_fields(row, "url captured_at"),
                *pointer,
                summary(content)[1],
            ] += 1

    monkeypatch.setattr(exports, "scratch_location", lambda *_: str(tmp_path))
    actual_rows = collect_tuples(exports.archive_takedown(spark, data_dir))
    output_dir = str(tmp_path / "0000000001")
    output_files = brute_force._load_warc_files(output_dir)
    new_filenames = output_files.keys() - original_files.keys()
    assert (
        new_filenames
        and Counter(
            (*row[:3], "new", row[6]) if row[3] in new_filenames else row
            for row in actual_rows
        )
        == expected_rows
    )
    assert {
        name: output_files[name] for name in output_files.keys() - new_filenames
    } == {n: original_files[n] for n in original_files.keys() - affected_filenames}
    captures_by_file = group_rows(table(output_dir, "crawl_captures"), "filename")
    for name in new_filenames:
        offsets, lengths = zip(
            *sorted(
                {
                    select_fields(row, "byte_offset length")
                    for row in captures_by_file[name,]
                }
            )
        )
        assert list(accumulate(lengths, initial=0)) == [
            *offsets,
            len(output_files[name]),
        ]
    actual_events = Counter(
        select_fields(row, "event source") for row in table(output_dir, "takedown_log")
    )
    assert (
        actual_events.pop(("dropped", "warc_files"))
        and actual_events == +expected_events
    )


def test_generation_is_published_only_when_complete(spark, tmp_path):
    with (
        pytest.raises(InterruptedError),
        new_generation(spark, str(tmp_path)) as (staging_dir, _),
    ):
        spark.range(1).write.parquet(f"{staging_dir}/first")
        raise InterruptedError
    assert not list(tmp_path.glob("0*"))
    for generation in (1, 2):
        with new_generation(spark, str(tmp_path)) as (staging_dir, output_dir):
            spark.range(generation).write.parquet(f"{staging_dir}/first")
        assert (
            output_dir.endswith(f"/{generation:010}")
            and spark.read.parquet(f"{output_dir}/first").count() == generation
        )
