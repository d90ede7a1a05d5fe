"""Tests for how much data is shuffled and staged when writing a range-partitioned table."""

from capturelake import session
from capturelake.operators.relational import anti_join_keys
from capturelake.sinks.key_ranges import RangePartitionedTable
from tests.support.rows import assert_same_rows, create_df, get_shuffled_binary_columns


def test_build_shuffles_and_stages_rows_once(
    spark, cluster_like, tmp_path, monkeypatch
):
    shuffle_counts = []
    staged_columns = []
    original_written_to = session._written_to
    original_store = RangePartitionedTable._store

    def spy_written_to(df, location):
        staged_columns.extend(df.columns)
        # Only plans with a shuffle can be inspected, so add one and exclude it from the count.
        shuffle_counts.append(
            get_shuffled_binary_columns(df.repartition(2)).count("payload")
            - df.columns.count("payload")
        )
        return original_written_to(df, location)

    def spy_store(table, df, *args):
        shuffle_counts.append(get_shuffled_binary_columns(df).count("payload"))
        original_store(table, df, *args)

    monkeypatch.setattr(session, "_written_to", spy_written_to)
    monkeypatch.setattr(RangePartitionedTable, "_store", spy_store)
    table = RangePartitionedTable(
        spark,
        str(tmp_path),
        "name string, payload binary, key_range string",
        point="name",
    )
    rows = [(f"k{i}", bytes([i])) for i in range(100)]
    table.build(create_df(spark, rows, "name string, payload binary"))
    assert_same_rows(table.read().drop("key_range"), rows)
    assert (sum(shuffle_counts), staged_columns.count("payload")) == (1, 1)


def test_anti_join_retains_bloom_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr("capturelake.operators.relational._FILTER_WORD_BITS", 2)
    unmatched = anti_join_keys(spark.range(1000), spark.range(0, 2000, 10), ["id"])
    assert_same_rows(unmatched, [(i,) for i in range(1000) if i % 10])
