"""Compare each query that has an exact result with its SQL equivalent or brute-force reference, on both datasets."""

from importlib.resources import files

import pytest

from capturelake import queries
from tests.support.brute_force import content, ingestion, lookups, recordings
from tests.support.rows import assert_same_rows, run_sql

QUERIES = queries.by_name()
SQL_QUERY_NAMES = sorted(
    name for name in QUERIES if files(queries).joinpath("sql", f"{name}.sql").is_file()
)
BRUTE_FORCE_QUERIES = {
    name: getattr(module, name)
    for module in (content, ingestion, lookups, recordings)
    for name in QUERIES
    if hasattr(module, name)
}
PROPERTY_TESTED_QUERIES = {
    "approx_crawl_overlap",
    "approx_distinct_pages",
    "approx_frequent_digests",
    "approx_length_quantiles",
    "archive_takedown",
    "history_index_publish",
    "media_type_from_url",
    "page_change_forecast",
    "shared_content_store",
    "site_link_rank",
    "site_restore",
    "snapshot_warc_pack",
    "warc_subset_export",
}


def test_every_query_has_test_coverage():
    assert set(QUERIES) == {
        *SQL_QUERY_NAMES,
        *BRUTE_FORCE_QUERIES,
        *PROPERTY_TESTED_QUERIES,
    }


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql(spark, data_dir, name):
    expected = run_sql(queries.equivalent_sql(name), data_dir)
    assert expected
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", sorted(BRUTE_FORCE_QUERIES))
def test_query_matches_brute_force(spark, data_dir, name):
    expected = list(BRUTE_FORCE_QUERIES[name](data_dir))
    assert expected
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
