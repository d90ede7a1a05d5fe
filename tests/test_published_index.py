"""Tests for the published index: file layout, block directory, incremental updates and block pruning in lookups."""

import gzip
import re
import shutil
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest

from capturelake.plans.ingest import publish_history, update_published_history
from capturelake.plans.sql_functions import (
    call_table_function,
    register_history_function,
)
from capturelake.queries.ingestion import history_index_publish
from capturelake.sinks.published_index import PublishedIndex
from capturelake.sinks.tables import Table
from tests.support.brute_force.ingestion import history_index_merge
from tests.support.brute_force.lookups import history_answer
from tests.support.brute_force.tables import HISTORY_COLUMN_NAMES, select_fields
from tests.support.rows import assert_same_rows, collect_tuples, utc, write_parquet

NOON = utc("2024-01-01T12:00:00")


def get_expected_merged_lines(data_dir: str) -> list[str]:
    def format_field(value) -> str:
        return re.sub(
            r"[\t-\r ]", lambda match: f"%{ord(match[0]):02X}", str(value or "-")
        )

    rows = (
        (key, f"{ts.year:04}{ts:%m%d%H%M%S}", *rest)
        for key, ts, *rest, _ in history_index_merge(data_dir)
    )
    return sorted({" ".join(map(format_field, row)) for row in rows})


def read_published_files(spark, index_dir: Path) -> dict[str, list[str]]:
    """Return the lines of each active file in index order, read with plain gzip as an external tool would."""
    names = set(
        PublishedIndex(spark, str(index_dir))
        .directory()
        .toArrow()["filename"]
        .to_pylist()
    )
    files = {
        name: gzip.decompress((index_dir / name).read_bytes()).decode().split("\n")[:-1]
        for name in names
    }
    return dict(sorted(files.items(), key=lambda item: item[1]))


def test_blocks_contain_merged_index_in_sorted_order(spark, data_dir):
    rows = sorted(collect_tuples(history_index_publish(spark, data_dir)))
    assert [row[0] for row in rows] == get_expected_merged_lines(data_dir)
    keys_by_block = {}
    for line, *block in rows:
        keys_by_block.setdefault(tuple(block), []).append(line.split(" ")[0])
    assert all(
        block[3:] == (keys[0], keys[-1]) and len(keys) <= 3000
        for block, keys in keys_by_block.items()
    )
    for previous, block in pairwise([("", 0, 0), *keys_by_block]):
        assert block[1] == (previous[1] + previous[2] if block[0] == previous[0] else 0)


def make_stored_rows() -> list[tuple]:
    rng = Random(0)
    rows = [
        (
            f"test,s{site})/{page}",
            NOON + timedelta(days=day),
            f"s{site}.test/{page}",
            rng.choice(["a", "b", None]),
            rng.choice([200, 200, 0]),
            f"D{day // 3 % 2}",
            day,
        )
        for site in range(6)
        for page in ("", "docs", "docs/a")
        for day in range(20)
    ]
    return [(*row, NOON) for row in rows]


def test_update_reads_and_rewrites_only_affected_files(spark, tmp_path, monkeypatch):
    edge_case_rows = [
        ("test,s0)/misfiled", NOON, "s5.test/moved", "kept", 200, "X", 1, NOON),
        ("test,s5)/a%20b", NOON, "s5.test/a b", "twin", 200, "X", 1, NOON),
        ("test,s5)/a%20b", NOON, "s5.test/a%20b", "twin", 200, "X", 1, NOON),
        (
            "test,s5)/",
            NOON + timedelta(milliseconds=5),
            "s5.test/",
            "late",
            200,
            "X",
            1,
            NOON,
        ),
    ]
    key, _, url, _, status, *_ = make_stored_rows()[130]
    updates = [
        [
            "test,s5)/moved 20240101120000 s5.test/moved 404",
            "test,s5)/a%20b 20240101120000 s5.test/a%20b 404",
            "test,s5)/elsewhere 20240101120000 s5.test/ 301",
            f"{key} 20240111120000 {url} {status}",
        ],
        [
            "test,s5)/ 20240101120000 s5.test/ 302",
            "a)/ 20240101120000 a -",
            "z)/ 20240101120000 z 1",
            "no time z 200",
        ],
    ]
    output_dir, received_rows = tmp_path / "cdx", []
    index_path = write_parquet(
        tmp_path / "index", make_stored_rows() + edge_case_rows, "history_captures"
    )
    publish_history(spark, index_path, str(output_dir), block_lines=10, file_lines=50)
    files_before = read_published_files(spark, output_dir)
    unaffected_files = list(files_before)[2:-2]
    hidden_file = output_dir / list(files_before)[3]

    for batch_id, lines in enumerate(updates):
        fields, batch_dir = [
            "urlkey",
            "timestamp",
            "original",
            "statuscode",
        ], tmp_path / f"step{batch_id}"
        batch = [
            (len(received_rows) + i, NOON, fields, line.encode())
            for i, line in enumerate(lines)
        ]
        received_rows += batch
        hidden_file.rename(tmp_path / "aside")
        update_published_history(
            spark,
            write_parquet(batch_dir / "batch", batch, "history_lines"),
            str(output_dir),
        )
        (tmp_path / "aside").rename(hidden_file)
        write_parquet(
            batch_dir / "history_lines.parquet", received_rows, "history_lines"
        )
        shutil.copy(index_path, batch_dir / "history_captures.parquet")
        files_after = read_published_files(spark, output_dir)
        assert (
            sum(files_after.values(), []) == get_expected_merged_lines(str(batch_dir))
            and set(unaffected_files) <= files_after.keys()
        )
    assert_same_rows(
        Table(spark, f"{output_dir}/set_aside", "raw_line binary").read(),
        [(b"no time z 200",)],
    )

    def fail_before_directory_write(table, df, tag):
        assert not df.collect(), "stopped"

    monkeypatch.setattr(Table, "replace", fail_before_directory_write)
    with pytest.raises(AssertionError, match="stopped"):
        publish_history(spark, index_path, str(output_dir))
    assert read_published_files(spark, output_dir) == files_after


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> tuple:
    index_dir = tmp_path_factory.mktemp("published")
    session = spark.newSession()
    captures_path = write_parquet(
        index_dir / "history_captures.parquet", make_stored_rows(), "history_captures"
    )
    blocks = (
        publish_history(
            session, captures_path, str(index_dir), block_lines=10, file_lines=100
        )
        .toArrow()
        .to_pylist()
    )
    register_history_function(session, PublishedIndex(session, str(index_dir)))
    return session, index_dir, sorted(blocks, key=lambda block: block["first_line"])


LOOKUPS = [
    ("s1.test/docs", {}, [8, 9]),
    ("s1.test/docs/*", {"from_ts": NOON + timedelta(days=9, microseconds=1)}, [9, 11]),
    ("*.test", {"max_results": 12, "skip_rows": 9}, range(3)),
    (
        "*.test",
        {
            "max_results": 2,
            "filters": [("url", "regex", ".*docs.*"), ("statuscode", "eq", "0")],
        },
        range(4),
    ),
    (
        "*.s2.test",
        {
            "max_results": 4,
            "filters": [("mimetype", "ne", "a")],
            "collapses": ["digest"],
        },
        range(12, 16),
    ),
    (
        "*.test",
        {
            "max_results": 2,
            "collapses": ["timestamp", "length", "digest", "mimetype", "urlkey"],
        },
        range(13),
    ),
    ("s3.test/*", {"max_results": 7, "latest": True}, [19, 21, 23]),
    (
        "s3.test/d*",
        {"max_results": 3, "latest": True, "collapses": ["digest"]},
        range(20, 24),
    ),
]


def assert_lookup_matches_table(
    session, index_dir: Path, pattern: str, settings: dict
) -> None:
    filters = [
        dict(zip(("field", "op", "operand"), entry))
        for entry in settings.get("filters", ())
    ]
    expected = history_answer(
        str(index_dir), settings | {"url_pattern": pattern, "filters": filters}
    )
    assert expected
    actual = call_table_function(session, "history_index", pattern, **settings).select(
        HISTORY_COLUMN_NAMES.split()
    )
    assert_same_rows(
        actual, [select_fields(row, HISTORY_COLUMN_NAMES) for row in expected]
    )


@pytest.mark.parametrize(("pattern", "settings", "readable"), LOOKUPS)
def test_lookup_scans_only_its_key_range_and_stops_at_limit(
    published, pattern, settings, readable
):
    session, index_dir, blocks = published
    original_contents = {file: file.read_bytes() for file in index_dir.glob("files/*")}
    # Deliberately corrupt all other blocks so that reading any of them fails.
    for block in (block for i, block in enumerate(blocks) if i not in readable):
        with (index_dir / block["filename"]).open("r+b") as file:
            file.seek(block["block_offset"])
            file.write(b"spoilt")
    try:
        assert_lookup_matches_table(session, index_dir, pattern, settings)
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def test_per_task_early_termination_returns_complete_results(published):
    session, index_dir, _ = published
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for pattern, settings, _ in LOOKUPS[4:7]:
        assert_lookup_matches_table(session, index_dir, pattern, settings)
    session.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
