"""Tests for the physical plan properties that queries need in order to scale."""

import pytest

from capturelake import queries
from capturelake.operators.crawls import select_crawls
from capturelake.operators.selection import captured_in_period, url_matches
from capturelake.plans.ingest import ingest_crawls
from capturelake.sources.catalog import read_catalog_from_data_dir
from capturelake.sources.datasets import load, get_table_location, read_table
from tests.support.rows import create_df, get_physical_plan, utc, values


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure({"spark.sql.maxMetadataStringLength": "100000"})


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(queries.by_name()[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("url_exact", "EqualTo(urlkey,example,portal)/about)"),
        ("url_exact", "GreaterThan(captured_at,"),
        ("url_prefix", "StringStartsWith(urlkey,example,portal)/docs/)"),
        ("url_host_one_level", "StringStartsWith(urlkey,example,portal))"),
        ("yearly_snapshots", "StringStartsWith(urlkey,example,portal:)"),
        ("archived_urls", "LessThan(captured_at,"),
        ("url_domain", "In(crawl_id,"),
        ("content_filter", "EqualTo(statuscode,200)"),
        ("sql_table_functions", "EqualTo(urlkey,example,portal)/about)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "history_scan",
        "canonical_keys",
        "repair_text",
        "lookup_match_counts",
        "crawl_churn",
    ],
)
def test_metadata_queries_use_no_python_udfs(plan, name):
    assert not any(operator in plan(name) for operator in ("Python", "MapInArrow"))


def test_site_wildcard_is_pushed_down_as_single_prefix_filter(spark, sample_dir):
    site_captures = load(spark, sample_dir, "history_captures").filter(
        url_matches("forge.example/*")
    )
    assert "StringStartsWith(urlkey,example,forge)/)" in get_physical_plan(
        site_captures
    )


def test_unused_columns_are_pruned(plan):
    assert (
        "ReadSchema: struct<urlkey:string,captured_at:timestamp,statuscode:int>"
        in plan("counts_by_year")
    )


def test_unused_headers_are_not_parsed(plan):
    assert "map_from_entries" in plan("header_profile")
    assert "map_from_entries" not in plan("body_size_stats")


@pytest.mark.parametrize(
    ("name", "operator"),
    [("first_per_digest", "partial_min_by"), ("latest_captures", "5, Partial")],
)
def test_partial_aggregation_or_limit_runs_before_shuffle(plan, name, operator):
    assert operator in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "capture_pairs",
        "crawls_for_range",
        "lookup_match_counts",
        "approx_crawl_overlap",
        "sql_table_functions",
    ],
)
def test_all_joins_are_equi_joins(plan, cluster_like, name):
    assert not any(operator in plan(name) for operator in ("Cartesian", "NestedLoop"))


def test_crawl_index_scan_prunes_partitions_and_pushes_down_key_filter(
    spark, sample_dir, tmp_path
):
    ingest_crawls(spark, get_table_location(sample_dir, "crawl_lines"), str(tmp_path))
    index = read_table(spark, f"{tmp_path}/captures", "crawl_captures")
    catalog = read_catalog_from_data_dir(spark, sample_dir)
    for selected in (
        select_crawls(index, catalog),
        select_crawls(index, catalog, since="2025-01-01"),
    ):
        scan = next(
            line
            for line in get_physical_plan(
                selected.filter(url_matches("a.test"))
            ).splitlines()
            if "FileScan" in line
        )
        assert "EqualTo(urlkey,test,a)/)" in scan
        assert (
            "crawl_id"
            in scan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
        )


@pytest.mark.parametrize(
    ("bounds", "days"),
    [
        ({}, [1, 2, 3, None]),
        ({"since": "2024-01-02"}, [2, 3]),
        ({"after": "2024-01-02"}, [3]),
        ({"until": "2024-01-02T01:00:00+01:00"}, [1, 2]),
        ({"after": "2024-01-01", "before": utc("2024-01-03")}, [2]),
    ],
)
def test_time_filter_supports_exclusive_inclusive_and_open_bounds(spark, bounds, days):
    rows = [(day, day and utc(f"2024-01-0{day}")) for day in (1, 2, 3, None)]
    assert (
        values(
            create_df(spark, rows, "day int, captured_at timestamp")
            .filter(captured_in_period(**bounds))
            .select("day")
        )
        == days
    )
