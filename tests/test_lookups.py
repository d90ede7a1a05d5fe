"""Tests for lookup code paths that the sample tables do not exercise."""

from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from capturelake.functions.spans import MAX_SPANS, covering_spans, enclosing_spans
from capturelake.operators.lookups import answer_crawl_lookups, answer_history_lookups
from capturelake.operators.matching import match_pages, with_scope
from capturelake.plans.ingest import compact_crawls
from capturelake.plans.lookups import look_up_history
from capturelake.sinks.tables import Table
from capturelake.sources.catalog import read_catalog_from_data_dir
from capturelake.sources.datasets import load, get_table_location
from tests.support.brute_force.lookups import crawl_answer, history_answer
from tests.support.brute_force.parsing import make_key_matcher
from tests.support.brute_force.tables import CRAWL, HISTORY_COLUMN_NAMES, select_fields
from tests.support.rows import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    utc,
    values,
    write_parquet,
)

pytestmark = pytest.mark.usefixtures("cluster_like")

MANY_FILTERS = [
    {"field": "statuscode", "op": "ne", "operand": code}
    for code in ("0", "100", "204", "301", "404")
]
EDGE_CASE_LOOKUPS = [
    {
        "lookup_id": 1,
        "url_pattern": "*.example",
        "max_results": 2**63 - 1,
        "skip_rows": 7,
        "latest": True,
    },
    {
        "lookup_id": 2,
        "url_pattern": "*.example",
        "max_results": 10**6,
        "collapses": ["timestamp:4", "digest"],
    },
    {
        "lookup_id": 3,
        "url_pattern": "forge.example/*",
        "filters": MANY_FILTERS,
        "crawl_ids": ["", "CRAWL-2025-05"],
    },
    {"lookup_id": 4, "url_pattern": "portal.example", "skip_rows": 2**63 - 1},
]


def test_small_history_lookup_batch_with_very_large_limits(
    spark, awkward_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "100000"})
    captures = load(spark, awkward_dir, "history_captures")
    expected = [
        (lookup["lookup_id"], *select_fields(row, f"row_no {HISTORY_COLUMN_NAMES}"))
        for lookup in EDGE_CASE_LOOKUPS
        for row in history_answer(awkward_dir, lookup)
    ]
    assert_same_rows(
        answer_history_lookups(
            create_df(spark, EDGE_CASE_LOOKUPS, "history_lookups"), captures
        ),
        expected,
    )

    single_lookup_results = answer_history_lookups(
        create_df(spark, EDGE_CASE_LOOKUPS[2:3], "history_lookups"), captures
    )
    assert "StringStartsWith(urlkey,example,forge)/)" in get_physical_plan(
        single_lookup_results
    )
    assert_same_rows(single_lookup_results, [row for row in expected if row[0] == 3])


def test_small_crawl_lookup_batch_with_very_large_limits(spark, awkward_dir):
    catalog = read_catalog_from_data_dir(spark, awkward_dir)
    results = answer_crawl_lookups(
        create_df(spark, EDGE_CASE_LOOKUPS, "crawl_lookups"),
        load(spark, awkward_dir, "crawl_captures"),
        catalog,
    )
    expected = [
        (lookup["lookup_id"], *select_fields(row, f"row_no {CRAWL}"))
        for lookup in EDGE_CASE_LOOKUPS
        for row in crawl_answer(awkward_dir, lookup)
    ]
    assert_same_rows(results, expected)


def test_paginated_lookups_share_one_ranking(spark, awkward_dir):
    base_lookup = {"url_pattern": "*.example", "collapses": ["digest"]}
    lookups = [
        base_lookup | {"lookup_id": n, "skip_rows": 3 * n, "max_results": 1 + n % 40}
        for n in range(400)
    ]
    ranked = [
        select_fields(row, HISTORY_COLUMN_NAMES)
        for row in history_answer(awkward_dir, base_lookup | {"max_results": 10**6})
    ]
    pages = (
        (lookup["lookup_id"], ranked[lookup["skip_rows"] :][: lookup["max_results"]])
        for lookup in lookups
    )
    captures = load(spark, awkward_dir, "history_captures")
    results = answer_history_lookups(
        create_df(spark, lookups, "history_lookups"), captures
    )
    assert_same_rows(
        results,
        [
            (lookup_id, row_no, *row)
            for lookup_id, rows in pages
            for row_no, row in enumerate(rows, 1)
        ],
    )

    staged_tables = (
        pq.read_table(file) for file in results.inputFiles() if "/step-" in file
    )
    matched_keys = [
        key
        for table in staged_tables
        if "urlkey" in table.column_names
        for key in table["urlkey"].to_pylist()
    ]
    assert len(matched_keys) == len(set(matched_keys)) > 0


def test_timestamp_matches_one_span_if_in_range_and_none_otherwise(spark):
    epoch_micros = [
        -(4**20),
        -5,
        -1,
        0,
        1,
        3,
        4,
        15,
        16,
        4**25 - 1,
        4**25,
        4**25 + 12_345,
    ]
    timestamps = [
        None,
        *(
            utc("1970-01-01") + timedelta(microseconds=micros)
            for micros in epoch_micros
        ),
    ]
    time_ranges = [(start, end) for start in timestamps for end in timestamps]
    spans_per_range = values(
        create_df(spark, time_ranges, "a timestamp, b timestamp").select(
            covering_spans("a", "b")
        )
    )
    spans_per_ts = values(
        create_df(spark, zip(timestamps), "at timestamp").select(enclosing_spans("at"))
    )
    for (start, end), range_spans in zip(time_ranges, spans_per_range):
        assert len(range_spans) <= MAX_SPANS
        in_range = [
            ts is not None and (start or ts) <= ts <= (end or ts) for ts in timestamps
        ]
        assert [
            sum(span in (ts_spans or ()) for span in range_spans)
            for ts_spans in spans_per_ts
        ] == in_range


def generate_time_range_lookups(
    captures, base_lookups: list[dict], max_results: int
) -> list[dict]:
    """Generate 100 lookups per base lookup, with time bounds that are open or within a microsecond of a capture."""
    rng = Random(1)
    timestamps = sorted(values(captures.select("captured_at").dropna().distinct()))
    bounds = [
        ts + timedelta(microseconds=offset)
        for ts in timestamps[1:-1]
        for offset in (-1, 0, 1)
    ]
    lookups = []
    for lookup_id, base_lookup in enumerate(base_lookups * 100):
        time_range = [
            None if rng.random() < 0.15 else ts for ts in sorted(rng.sample(bounds, 2))
        ]
        pagination = {
            "max_results": rng.choice([1, 7, max_results]),
            "skip_rows": rng.choice([None, 3]),
        }
        lookups.append(
            base_lookup
            | pagination
            | {"lookup_id": lookup_id, "from_ts": time_range[0], "to_ts": time_range[1]}
        )
    return lookups


@pytest.mark.parametrize("most_results", [50, 2**63 - 1])
def test_history_lookups_with_many_time_ranges_use_span_join(
    spark, awkward_dir, most_results
):
    captures = load(spark, awkward_dir, "history_captures")
    variants = [
        {},
        {"latest": True, "filters": MANY_FILTERS[:1]},
        {"collapses": ["digest"]},
    ]
    lookups = generate_time_range_lookups(
        captures,
        [{"url_pattern": "*.example"} | variant for variant in variants],
        most_results,
    )
    results = answer_history_lookups(
        create_df(spark, lookups, "history_lookups"), captures
    )
    expected = (
        (lookup["lookup_id"], row)
        for lookup in lookups
        for row in history_answer(awkward_dir, lookup)
    )
    assert_same_rows(
        results,
        [
            (lookup_id, *select_fields(row, f"row_no {HISTORY_COLUMN_NAMES}"))
            for lookup_id, row in expected
        ],
    )
    assert "Union" in get_physical_plan(results)


def test_crawl_lookups_with_many_time_ranges_use_span_join(spark, awkward_dir):
    captures = load(spark, awkward_dir, "crawl_captures")
    base_lookup = {
        "url_pattern": "*.example",
        "crawl_ids": values(captures.select("crawl_id").distinct()),
    }
    lookups = generate_time_range_lookups(captures, [base_lookup], 50)
    results = answer_crawl_lookups(
        create_df(spark, lookups, "crawl_lookups"),
        captures,
        read_catalog_from_data_dir(spark, awkward_dir),
    )
    expected = [
        (lookup["lookup_id"], row)
        for lookup in lookups
        for row in crawl_answer(awkward_dir, lookup)
    ]
    assert_same_rows(
        results,
        [
            (lookup_id, *select_fields(row, f"row_no {CRAWL}"))
            for lookup_id, row in expected
        ],
    )
    assert expected and "span_start" in get_physical_plan(results)


def test_large_lookup_batch_prunes_partitions_and_pushes_down_key_filter(
    spark, awkward_dir, configure, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "100000"})
    index = compact_crawls(
        spark, get_table_location(awkward_dir, "crawl_captures"), str(tmp_path)
    )
    # Deliberately corrupt the files of all other crawls so that reading any of them fails.
    for file in tmp_path.rglob("*.parquet"):
        if "CRAWL-2024-44" not in str(file):
            file.write_bytes(bytes(file.stat().st_size))
    lookups = [
        {"lookup_id": i, "url_pattern": f"portal.example/{i or ''}*"}
        for i in range(1000)
    ]
    results = answer_crawl_lookups(
        create_df(spark, lookups, "crawl_lookups"),
        index,
        read_catalog_from_data_dir(spark, awkward_dir),
    )
    assert "StringStartsWith(urlkey,example,port" in get_physical_plan(results)
    assert_same_rows(
        results,
        [
            (0, *select_fields(row, f"row_no {CRAWL}"))
            for row in crawl_answer(awkward_dir, lookups[0])
        ],
    )


def test_history_lookup_with_many_collapse_fields(spark, awkward_dir):
    collapses = [
        "original",
        "timestamp",
        "length",
        "mimetype",
        "statuscode",
        "digest",
    ] * 2
    lookup = {"lookup_id": 1, "url_pattern": "*.example", "collapses": collapses}
    results = answer_history_lookups(
        create_df(spark, [lookup], "history_lookups"),
        load(spark, awkward_dir, "history_captures"),
    )
    assert_same_rows(
        results,
        [
            (1, *select_fields(row, f"row_no {HISTORY_COLUMN_NAMES}"))
            for row in history_answer(awkward_dir, lookup)
        ],
    )


def test_batch_of_invalid_lookups_returns_no_captures_and_is_quarantined(
    spark, awkward_dir, tmp_path
):
    # The second lookup's filter regex is valid in Python but not in Java.
    python_only_filters = [{"field": "url", "op": "regex", "operand": "(?P<name>a)"}]
    rows = [
        {"lookup_id": 1, "url_pattern": "*"},
        {"lookup_id": 2, "url_pattern": "a.test", "filters": python_only_filters},
    ]
    lookups_path = write_parquet(tmp_path / "lookups", rows, "history_lookups")
    results = look_up_history(
        spark,
        lookups_path,
        get_table_location(awkward_dir, "history_captures"),
        f"{tmp_path}/out",
    )
    assert_same_rows(results, [])
    rejected = Table(
        spark, f"{tmp_path}/out/refused", "lookup_id bigint, problem string"
    ).read()
    assert_same_rows(rejected, [(1, "no_url"), (2, "bad_filter")])


def test_random_url_patterns_match_same_keys_as_brute_force(spark):
    rng = Random(4)
    patterns = {
        "".join(
            rng.choices(("*.", "a", "a", "b", ".", "/", "/", ":1", "?", "*", "*"), k=4)
        )
        for _ in range(900)
    }
    keys = {
        "".join(rng.choices(("a", "a", "b", ",", ")/", ")/", "/", ":1", "?"), k=size))
        for size in [2, 3, 4, 5] * 500
    }
    scopes = with_scope(create_df(spark, zip(patterns), "url_pattern string"))
    matches = match_pages(scopes, create_df(spark, zip(keys), "urlkey string")).select(
        "url_pattern", "urlkey"
    )
    assert_same_rows(
        matches,
        [
            (pattern, key)
            for pattern in patterns
            for key in filter(make_key_matcher(pattern), keys)
        ],
    )
