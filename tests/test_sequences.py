"""Tests that order-based operators give the same result for any partitioning and split skewed groups evenly."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from capturelake.operators.ordering import MERGE_DEPTH, take_ordered, with_row_number
from capturelake.operators.relational import top_n_per_key, splittable_join
from capturelake.operators.runs import Runs
from capturelake.operators.slices import SLICE, Slices
from capturelake.operators.thinning import collapse, distinct_on
from capturelake.operators.timeline import (
    Timelines,
    following,
    min_after,
    previous,
    sum_before,
)
from tests.support.rows import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_tuples,
    utc,
    values,
)

pytestmark = pytest.mark.usefixtures("cluster_like")


def nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]


def test_slice_ids_follow_sort_order(spark, configure):
    configure({"spark.sql.shuffle.partitions": "37"})
    texts = (
        None,
        "",
        "\0",
        "\0\0",
        "\0\1",
        "\1",
        "a",
        "a\0",
        "a\2",
        "ab",
        "'\\${x}",
        "～",
        "\U0001f600",
    )
    numbers = (None, -(2**63), -1, 0, 15, 16, 2**63 - 1)
    df = create_df(
        spark,
        [(text, number) for text in texts for number in numbers],
        "text string, number bigint",
    )

    sliced_rows = sorted(
        collect_tuples(Slices.of(df, df.columns).distribute(df)), key=nulls_last
    )
    slice_ids = [slice_id for *_, slice_id in sliced_rows]
    assert slice_ids == sorted(slice_ids) and len(set(slice_ids)) == 37


def test_duplicate_rows_are_distributed_across_slices(spark):
    df = spark.range(60_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, '5', string(id)) AS key"
    )
    slices = Slices.of(df, ["key"])
    sliced_rows = collect_tuples(slices.distribute(df))
    assert max(Counter(slice_id for _, slice_id in sliced_rows).values()) < 0.2 * len(
        sliced_rows
    )
    assert set(sliced_rows) <= set(collect_tuples(slices.replicate(df.distinct())))


@pytest.mark.parametrize("slice_size", [1, 2, 3, 7, 1000])
def test_runs_are_independent_of_slice_boundaries(spark, slice_size):
    rng = Random(slice_size)
    rows = [
        (number // 60, number, *rng.choices((0, 0, 1, None), k=3))
        for number in range(600)
    ]
    sliced_df = create_df(
        spark, rows, "page int, number int, a int, b int, c int"
    ).withColumn(SLICE, expr(f"int(number div {slice_size})"))
    for column_index in (2, 3, 4):
        rows = [
            next(run)
            for _, run in groupby(rows, lambda row: (row[0], row[column_index]))
        ]

    collapsed_df = Runs(
        [col("a"), col("b"), col("c")], ["number"], within=["page"]
    ).first_rows(sliced_df)
    assert_same_rows(collapsed_df.select("page", "number", "a", "b", "c"), rows)


def test_assigns_row_numbers_within_groups(spark):
    rng = Random(3)
    rows = [
        (rng.choice("aaaabc"), rng.choice((None, 1, 1, 1, 2, 3, 4))) for _ in range(900)
    ]
    numbered_df = with_row_number(
        create_df(spark, rows, "key string, value int").repartition(5),
        ["value"],
        "n",
        within=["key"],
    )
    groups = groupby(sorted(rows, key=nulls_last), lambda row: row[0])
    assert_same_rows(
        numbered_df,
        [(*row, n) for _, group in groups for n, row in enumerate(group, 1)],
    )


@pytest.mark.parametrize(("skip", "limit"), [(0, 0), (2, 3), (MERGE_DEPTH, 3)])
def test_offset_and_limit(spark, skip, limit):
    page_df = take_ordered(
        spark.range(MERGE_DEPTH + 50).repartition(4), limit, ["id"], skip
    )
    assert_same_rows(page_df, [(skip + n, n + 1) for n in range(limit)])


@pytest.mark.parametrize("count", [2, 1200])
def test_top_n_per_key(spark, count):
    top_n_df = top_n_per_key(
        spark.range(5000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], count, "n"
    )
    assert_same_rows(
        top_n_df, [(number % 2, number, number // 2 + 1) for number in range(2 * count)]
    )


def test_timeline_windows_span_day_partitions_of_hot_key(spark):
    rng = Random(5)
    capture_counts = {"hot": 400} | {
        f"page {number}": rng.randint(1, 8) for number in range(120)
    }
    rows, expected = [], []
    for urlkey, count in capture_counts.items():
        timestamps = [
            utc("1969-12-01") + timedelta(hours=hour)
            for hour in sorted(rng.sample(range(2000), count))
        ]
        series = rng.choices((None, None, None, 1, 2, 3), k=count)
        rows += [
            (urlkey, captured_at, value)
            for captured_at, value in zip(timestamps, series)
        ]
        for i, running_total in zip(
            range(count), accumulate((value or 0 for value in series), initial=0)
        ):
            before = list(filter(None, series[:i]))
            after = list(filter(None, series[i + 1 :]))
            expected.append(
                (
                    urlkey,
                    timestamps[i],
                    (before or [None])[-1],
                    (after or [None])[0],
                    running_total,
                    min(after, default=None),
                )
            )

    captures_df = create_df(spark, rows, "urlkey string, captured_at timestamp, x int")
    windowed_df = Timelines.of(captures_df).look(
        captures_df,
        a=previous("x"),
        b=following("x"),
        c=sum_before("x"),
        d=min_after("x"),
    )
    assert_same_rows(windowed_df.select("urlkey", "captured_at", *"abcd"), expected)
    assert (
        max(values(windowed_df.groupBy("urlkey", "_day").count().select("count"))) <= 24
    )


def test_timeline_uses_plain_window_without_hot_keys(spark):
    captures_df = spark.range(5000).selectExpr(
        "string(id % 1000) AS urlkey", "timestamp_seconds(id) AS captured_at", "id"
    )
    windowed_df = Timelines.of(captures_df).look(captures_df, before=previous("id"))
    assert get_physical_plan(windowed_df).count("Exchange") == 1
    assert_same_rows(
        windowed_df.select("id", "before"),
        [(n, n - 1000 if n >= 1000 else None) for n in range(5000)],
    )


def test_skewed_join_key_is_split_when_joining_to_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    joined_df = splittable_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        splittable_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


@pytest.fixture
def four_days(spark):
    rows = [
        (f"http://portal.example/#{day}", utc(f"2024-01-0{day}"), digest)
        for day, digest in enumerate("AABA", 1)
    ]
    return create_df(spark, rows, "url string, captured_at timestamp, digest string")


def collect_capture_days(captures_df) -> list[int]:
    return sorted(
        captured_at.day for captured_at in values(captures_df.select("captured_at"))
    )


def test_distinct_keeps_one_row_per_value_and_collapse_one_per_run(four_days):
    assert collect_capture_days(distinct_on(four_days, "digest")) == [1, 3]
    assert collect_capture_days(collapse(four_days, "digest")) == [1, 3, 4]


@pytest.mark.parametrize(
    ("key", "days"),
    [
        ("urlkey", [1]),
        ("url", [1, 2, 3, 4]),
        ("captured_at", [1, 2, 3, 4]),
        ("captured_at:6", [1]),
    ],
)
def test_distinct_on_accepts_column_or_prefix_key(four_days, key, days):
    assert collect_capture_days(distinct_on(four_days, key)) == days


@pytest.mark.parametrize(
    "keys",
    [(), ("month",), ("urlkey", "month"), ("urlkey:0",), ("urlkey:-1",), ("size",)],
)
def test_distinct_on_rejects_invalid_keys(four_days, keys):
    with pytest.raises(ValueError):
        distinct_on(four_days, *keys)


@pytest.mark.parametrize("entry", ["month", "digest:0", "digest:x", "Digest", "length"])
def test_collapse_rejects_invalid_keys(four_days, entry):
    with pytest.raises(ValueError, match="Cannot collapse"):
        collapse(four_days, entry)
