"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

from collections import Counter
from itertools import combinations, pairwise
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from capturelake.operators import estimates, forecasts
from capturelake.operators.selection import captured_in_period
from capturelake.queries import histories, reports
from capturelake.sources.datasets import load
from tests.support.brute_force.parsing import url_key
from tests.support.brute_force.tables import UNKNOWN_DIGESTS, group_rows, table
from tests.support.rows import create_df, collect_tuples, utc


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_pages(spark, data_dir):
    timestamped_rows = [
        row | {"period": str(ts.year)}
        for row in table(data_dir, "history_captures")
        if (ts := row["captured_at"])
    ]
    rows_by_period = group_rows(timestamped_rows, "period") | {
        ("all",): timestamped_rows
    }
    expected = {
        period: (
            len(rows),
            approx_count(len({row["urlkey"] for row in rows})),
            approx_count(len({row["digest"] for row in rows} - set(UNKNOWN_DIGESTS))),
        )
        for (period,), rows in rows_by_period.items()
    }
    assert {
        row[0]: row[1:]
        for row in collect_tuples(reports.approx_distinct_pages(spark, data_dir))
    } == expected


def test_length_quantiles(spark, data_dir):
    rows_by_mimetype = group_rows(
        (
            row
            for row in table(data_dir, "history_captures")
            if (row["length"] or 0) > 0
        ),
        "mimetype",
    )
    result = collect_tuples(reports.approx_length_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (*key, len(rows)) for key, rows in rows_by_mimetype.items()
    }
    for mimetype, count, *quantiles in result:
        lengths = [row["length"] for row in rows_by_mimetype[(mimetype,)]]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in lengths
            assert (
                sum(length < estimate for length in lengths)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(length <= estimate for length in lengths)
                >= (probability - 0.005) * count - 1
            )


def test_frequent_digests(spark, data_dir):
    exact_counts = Counter(
        row["digest"]
        for row in table(data_dir, "history_captures")
        if row["digest"] not in UNKNOWN_DIGESTS
    )
    estimated_counts = dict(
        collect_tuples(reports.approx_frequent_digests(spark, data_dir))
    )
    total = exact_counts.total()
    assert {
        digest for digest, count in exact_counts.items() if count >= 0.002 * total
    } <= estimated_counts.keys()
    assert all(
        exact_counts[digest] >= 0.001 * total >= abs(exact_counts[digest] - count)
        for digest, count in estimated_counts.items()
    )


def test_crawl_overlap(spark, data_dir):
    rows_by_crawl = group_rows(table(data_dir, "crawl_captures"), "crawl_id")
    pages = {
        crawl_id: {url_key(row["url"]) for row in rows} - {None}
        for (crawl_id,), rows in rows_by_crawl.items()
    }
    expected = {
        (a, b): (
            approx_count(union_size := len(pages[a] | pages[b])),
            pytest.approx(len(pages[a] & pages[b]) / union_size, abs=0.05),
        )
        for a, b in combinations(sorted(filter(pages.get, pages)), 2)
    }
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(reports.approx_crawl_overlap(spark, data_dir))
    } == expected


def test_sketches_stay_accurate_at_high_cardinality(spark):
    captures_df = spark.range(300_000, numPartitions=12).selectExpr(
        "string(id % 200000) AS urlkey",
        "if(id < 150000, 'a', 'b') AS crawl_id",
        "CASE WHEN id % 500 = 0 THEN 'common' WHEN id % 1100 = 1 THEN 'rare' ELSE string(id) END AS digest",
        "timestamp_seconds(0) AS captured_at",
    )
    assert collect_tuples(estimates.frequent_digests(captures_df, 0.002)) == [
        ("common", pytest.approx(600, abs=300))
    ]
    assert collect_tuples(estimates.crawl_overlaps(captures_df)) == [
        ("a", "b", approx_count(200_000), pytest.approx(0.5, abs=0.05))
    ]
    assert collect_tuples(estimates.distinct_counts_by_year(captures_df))[0][1:] == (
        300_000,
        approx_count(200_000),
        approx_count(299_129),
    )


def visits(data_dir: str) -> list[tuple]:
    valid_rows = (
        row
        for row in table(data_dir, "history_captures")
        if row["statuscode"] == 200
        and row["captured_at"]
        and row["digest"] not in UNKNOWN_DIGESTS
    )
    deduplicated = sorted(
        (*key, min(row["digest"] for row in rows))
        for key, rows in group_rows(valid_rows, "urlkey captured_at").items()
    )
    return [
        (*curr[:2], prev[1], curr[2] != prev[2])
        for prev, curr in pairwise(deduplicated)
        if prev[0] == curr[0]
    ]


def test_change_forecast_scores_every_held_out_visit(spark, data_dir):
    forecast = collect_tuples(histories.page_change_forecast(spark, data_dir))
    assert sorted(row[:4] for row in forecast) == [
        visit for visit in visits(data_dir) if visit[1] >= utc("2024-01-01")
    ]
    assert all(0 <= row[4] <= 1 for row in forecast)


def test_change_forecast_beats_base_rate_without_data_leakage(spark, sample_dir):
    forecast = collect_tuples(histories.page_change_forecast(spark, sample_dir))
    base_rate = mean(
        changed for _, ts, _, changed in visits(sample_dir) if ts < utc("2024-01-01")
    )
    assert mean((row[4] - row[3]) ** 2 for row in forecast) <= 0.7 * mean(
        (base_rate - row[3]) ** 2 for row in forecast
    )

    # Overwriting digests from the cutoff onward must not change the prediction for any page's first visit after it.
    cutoff = utc("2024-07-01")
    captures_df = load(spark, sample_dir, "history_captures")
    is_rewritten = captured_in_period(since=cutoff) & (F.length("digest") > 1)
    rewritten_df = captures_df.withColumn(
        "digest", when(is_rewritten, "other").otherwise(col("digest"))
    )
    new_forecast = collect_tuples(
        forecasts.forecast_changes(rewritten_df, "2024-01-01")
    )
    assert {
        row[:2]: row[4] for row in new_forecast if row[2] < cutoff
    } == pytest.approx(
        {row[:2]: row[4] for row in forecast if row[2] < cutoff}, abs=1e-6
    )


def test_change_forecast_without_training_data(spark):
    rows = [("a)/", utc(f"2024-01-0{day}"), 200, "X") for day in (1, 2)]
    captures_df = create_df(
        spark,
        rows,
        "urlkey string, captured_at timestamp, statuscode int, digest string",
    )
    assert [
        row[3:]
        for row in collect_tuples(forecasts.forecast_changes(captures_df, "2020-01-01"))
    ] == [(False, 0.5)]


def get_train_test_page_types(data_dir: str) -> tuple[dict, dict]:
    """Return media type labels by page for the training set and for all other pages (None if unlabeled)."""
    train_labels, test_labels = {}, {}
    for (page,), rows in group_rows(
        table(data_dir, "history_captures"), "urlkey"
    ).items():
        counts = Counter(
            (row["mimetype"] or "").lower() for row in rows if row["statuscode"] == 200
        )
        label = min(
            counts.keys() - {"", "unk", "warc/revisit"},
            key=lambda mimetype: (-counts[mimetype], mimetype),
            default=None,
        )
        in_train_period = any(
            row["captured_at"] and row["captured_at"] < utc("2023-01-01")
            for row in rows
        )
        (train_labels if label and in_train_period else test_labels)[page] = label
    return train_labels, test_labels


def test_predicts_known_media_type_for_every_held_out_page(spark, data_dir):
    train_labels, test_labels = get_train_test_page_types(data_dir)
    predictions = collect_tuples(histories.media_type_from_url(spark, data_dir))
    assert Counter(row[:2] for row in predictions) == Counter(test_labels.items())
    assert {row[2] for row in predictions} <= set(train_labels.values())


def test_media_type_model_halves_majority_class_error_rate(spark, sample_dir):
    majority_class = Counter(
        get_train_test_page_types(sample_dir)[0].values()
    ).most_common(1)[0][0]
    held_out = [
        row[1:]
        for row in collect_tuples(histories.media_type_from_url(spark, sample_dir))
        if row[1]
    ]
    assert (
        sum(label != prediction for label, prediction in held_out)
        <= sum(label != majority_class for label, _ in held_out) / 2
    )
