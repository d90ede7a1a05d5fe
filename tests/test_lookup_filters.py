"""Tests for the Bloom filters that prefilter captures for lookups. They go through the driver, so must be few and small."""

from datetime import timedelta

import pytest

from capturelake.operators import lookups
from capturelake.operators.relational import maybe_matching
from tests.support.rows import assert_same_rows, create_df, utc

CATALOG_SCHEMA = (
    "crawl_id string, from_ts timestamp, to_ts timestamp, is_latest boolean"
)


def test_bloom_filters_add_each_page_at_most_twice_and_only_for_its_crawls(
    spark, monkeypatch
):
    key_counts = []

    def spy_maybe_matching(df, keys_df, keys, **options):
        key_counts.append(keys_df.select(*keys).distinct().count())
        return maybe_matching(df, keys_df, keys, **options)

    monkeypatch.setattr(lookups, "maybe_matching", spy_maybe_matching)
    monkeypatch.setattr(lookups, "_RANKED_WHOLE", 100)
    monkeypatch.setattr(lookups, "_SAMPLED_ONE_IN", 8)
    crawl_ids = [f"c{n}" for n in range(10)]
    timestamps = [utc("2024-01-01") + timedelta(seconds=n) for n in range(600)]
    rows = [
        {
            "url": f"http://a.test/{n:03}",
            "captured_at": timestamps[n],
            "crawl_id": crawl_ids[n % 10],
        }
        for n in range(600)
    ]
    lookup = {
        "lookup_id": 1,
        "url_pattern": "a.test/*",
        "max_results": 2,
        "crawl_ids": [*crawl_ids, "unheld"],
    }
    inputs = (
        create_df(spark, [lookup], "crawl_lookups"),
        create_df(spark, rows, "crawl_captures"),
        create_df(spark, [], CATALOG_SCHEMA),
    )
    results = lookups.answer_crawl_lookups(*inputs).select("crawl_id", "row_no", "url")
    assert_same_rows(
        results,
        [(crawl_ids[n % 10], n // 10 + 1, f"http://a.test/{n:03}") for n in range(20)],
    )
    assert sum(key_counts) <= 2 * len(rows)


@pytest.mark.parametrize(
    ("most_keys", "most_others"), [(0, 100_000), (100_000, 3_000), (10**12, 100)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, most_keys, most_others):
    candidates = maybe_matching(
        spark.range(200_000), spark.range(100_000), ["id"], most_keys=most_keys
    )
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 100000)", "count_if(id >= 100000)"
    ).first()
    assert true_positives == 100_000 and false_positives <= most_others
