"""Tests for ingest and merge jobs: file inputs, row reconciliation and idempotency."""

import gzip
import json
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from capturelake.cli import main
from capturelake.plans import ingest
from capturelake.schemas import HISTORY_COLUMNS
from capturelake.sinks.tables import Table
from capturelake.sources.catalog import read_catalog
from capturelake.sources.datasets import (
    load,
    get_table_location,
    get_table_locations,
    read_table,
)
from tests.support.brute_force.ingestion import crawl_index_ingest
from tests.support.rows import (
    assert_same_rows,
    collect_tuples,
    utc,
    values,
    write_parquet,
)


@pytest.mark.parametrize(
    ("job", "name"),
    [(ingest.ingest_history, "history_lines"), (ingest.ingest_crawls, "crawl_lines")],
)
def test_each_line_is_ingested_or_skipped_exactly_once_after_rerun(
    spark, awkward_dir, tmp_path, job, name
):
    for _ in range(2):
        captures = job(spark, get_table_location(awkward_dir, name), str(tmp_path))
    skipped = Table(spark, f"{tmp_path}/skipped", "line_id bigint").read()
    assert_same_rows(
        captures.select("line_id").union(skipped),
        collect_tuples(load(spark, awkward_dir, name).select("line_id")),
    )


def test_cli_ingests_history_from_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # The invalid byte is synthetic test data.
    (tmp_path / "in/plain.cdx").write_bytes(
        b"20240120103000 http://a.test/\xff -\r\n\nshort line\n"
    )
    members = [
        gzip.compress(f"2024012010300{second} http://b.test/ 200\n".encode())
        for second in (1, 2)
    ]
    (tmp_path / "in/packed.cdx.gz").write_bytes(b"".join(members))

    options = f"--lines {tmp_path}/in --output {tmp_path}/out --text-files --fields original statuscode timestamp"
    main(["ingest-history", *options.split()])
    stored = read_table(spark, f"{tmp_path}/out/captures", "history_captures")
    captures = stored.select("url", "captured_at", "statuscode")
    gzip_rows = [
        ("http://b.test/", utc(f"2024-01-20T10:30:0{second}"), 200) for second in (1, 2)
    ]
    assert_same_rows(
        captures, [("http://a.test/?", utc("2024-01-20T10:30:00"), 0), *gzip_rows]
    )
    skipped = Table(
        spark, f"{tmp_path}/out/skipped", "raw_line binary, problem string"
    ).read()
    assert_same_rows(skipped, [(b"", "blank"), (b"short line", "too_few_fields")])


def test_malformed_json_lines_are_not_partially_parsed(spark, tmp_path):
    # Generate synthetic corrupt lines.
    rng, lines = Random(1), []
    for line_id in range(10_000):
        line = bytearray(
            b'{"url": "http://a.test/", "mime": "text/html", "more": [1, {"y": null}], "length": 12}'
        )
        pos = rng.randrange(len(line))
        line[pos : pos + rng.choice((0, 1, 5, 200))] = rng.choices(
            b'"\\{}],:\t\xff0', k=rng.randint(0, 2)
        )
        lines.append((line_id, "CRAWL-1", utc("2026-01-01"), bytes(line)))
    lines_path = write_parquet(tmp_path / "crawl_lines.parquet", lines, "crawl_lines")
    captures = ingest.ingest_crawls(spark, lines_path, f"{tmp_path}/out").drop("urlkey")
    assert_same_rows(captures, crawl_index_ingest(str(tmp_path)))


def test_crawl_id_is_derived_from_directory_name(spark, tmp_path):
    for dir_name in ("CRAWL 1+2", "crawl_id=CRAWL-3"):
        (tmp_path / "in" / dir_name).mkdir(parents=True)
        (tmp_path / "in" / dir_name / "index.json").write_text(
            '{"url": "http://a.test/", "status": "200"}\nBusy\n'
        )
    captures = ingest.ingest_crawls(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", text_files=True
    )
    expected = [
        (crawl_id, "test,a)/", 200, "", 0) for crawl_id in ("CRAWL 1+2", "CRAWL-3")
    ]
    assert_same_rows(
        captures.select("crawl_id", "urlkey", "statuscode", "digest", "byte_offset"),
        expected,
    )


@pytest.mark.parametrize(
    "document",
    ["", "[]", "<h1>Busy</h1>", '[{"id": ""}, {"name": "x"}]', '[{"id": "cut"}, {"i'],
)
def test_invalid_catalog_raises_and_preserves_previous_version(
    spark, tmp_path, document
):
    (tmp_path / "good.json").write_text('[7, null, {"id": "CRAWL-1"}]')
    ingest.load_catalog(spark, f"{tmp_path}/good.json", f"{tmp_path}/out")
    fetches_path = write_parquet(
        tmp_path / "downloads", [(utc("2025-01-01"), document)], "catalog_fetches"
    )
    with pytest.raises(PySparkException, match="crawl catalog is empty"):
        ingest.load_catalog(spark, fetches_path, f"{tmp_path}/out")
    assert collect_tuples(read_catalog(spark, f"{tmp_path}/out/catalog")) == [
        (0, "CRAWL-1", "", None, None, True)
    ]


def test_in_place_history_merge_is_idempotent(spark, awkward_dir, tmp_path):
    index_path, lines_path = get_table_locations(
        awkward_dir, "history_captures", "history_lines"
    )
    first_run_rows = collect_tuples(
        ingest.merge_history_lines(spark, index_path, lines_path, str(tmp_path)).select(
            *HISTORY_COLUMNS
        )
    )
    quarantined = Table(spark, f"{tmp_path}/set_aside", "line_id bigint").read()
    null_ts_captures = load(spark, awkward_dir, "history_captures").filter(
        "captured_at IS NULL"
    )
    assert quarantined.filter("line_id IS NULL").count() == null_ts_captures.count() > 0

    second_run = ingest.merge_history_lines(
        spark, f"{tmp_path}/captures", lines_path, str(tmp_path)
    )
    assert_same_rows(
        second_run.select(*HISTORY_COLUMNS, "action"),
        [(*row, "kept") for row in first_run_rows],
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/set_aside", "line_id bigint").read(),
        collect_tuples(quarantined),
    )


def test_crawl_merge_rerun_does_not_drop_or_duplicate_quarantined_rows(
    spark, awkward_dir, tmp_path
):
    quarantine_table = Table(
        spark, f"{tmp_path}/set_aside", "line_id bigint, url string"
    )
    runs = []
    for _ in range(2):
        ingest.merge_crawl_lines(
            spark,
            *get_table_locations(awkward_dir, "crawl_captures", "crawl_lines"),
            str(tmp_path),
        )
        runs.append(Counter(collect_tuples(quarantine_table.read())))
    null_ts_captures = (
        load(spark, awkward_dir, "crawl_captures")
        .filter("captured_at IS NULL")
        .selectExpr("bigint(NULL)", "url")
    )
    assert runs[0] == runs[1] > Counter(collect_tuples(null_ts_captures)) > Counter()


def test_incremental_crawl_merge_rewrites_only_affected_partitions(
    spark, awkward_dir, tmp_path
):
    index_path, lines_path = get_table_locations(
        awkward_dir, "crawl_captures", "crawl_lines"
    )
    first_run = ingest.merge_crawl_lines(
        spark, index_path, lines_path, f"{tmp_path}/out"
    )
    line = json.dumps(
        {"url": "http://new.test/", "timestamp": "20240801000000"}
    ).encode()
    new_lines_path = write_parquet(
        tmp_path / "more",
        [(1, "CRAWL-2024-31", utc("2026-02-01"), line)],
        "crawl_lines",
    )

    for action in ("inserted", "kept"):
        merged = ingest.merge_crawl_lines(
            spark, index_path, new_lines_path, f"{tmp_path}/out"
        )
        assert values(merged.filter("url = 'http://new.test/'").select("action")) == [
            action
        ]
        assert (
            Counter(collect_tuples(merged.drop("action")))
            - Counter(collect_tuples(first_run.drop("action")))
        ).total() == 1
        assert merged.count() == first_run.count() + 1
        assert all(
            "CRAWL-2024-31" in file
            for file in set(merged.inputFiles()) ^ set(first_run.inputFiles())
        )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (ingest.compact_history, "history_captures"),
        (ingest.compact_crawls, "crawl_captures"),
    ],
)
def test_compaction_preserves_rows_and_range_partitions_by_key(
    spark, sample_dir, tmp_path, job, name
):
    original = load(spark, sample_dir, name)
    assert_same_rows(
        job(spark, get_table_location(sample_dir, name), str(tmp_path)).select(
            *original.columns
        ),
        collect_tuples(original),
    )
    for directory in {file.parent for file in tmp_path.rglob("*.parquet")}:
        files = map(pq.ParquetFile, sorted(directory.glob("*.parquet")))
        keys = [
            key
            for file in files
            for key in file.read(["urlkey"])[0].to_pylist()
            if key is not None
        ]
        assert keys == sorted(keys)
