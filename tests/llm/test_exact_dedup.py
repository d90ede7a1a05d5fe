"""Test exact deduplication against SQL and dictionary references, including groups that span many partitions."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import input_file_name

from capturelake.llm import queries
from capturelake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from tests.llm.corpora import documents, run_sql, stored
from tests.support.rows import assert_same_rows, values


def test_duplicate_groups_match_sql(spark, corpus_dir):
    expected = run_sql(queries.equivalent_sql("exact_duplicates"), corpus_dir)
    assert max(size for _, _, size, _, _ in expected) > 1
    assert_same_rows(queries.exact_duplicates(spark, corpus_dir), expected)


def test_duplicate_groups_match_grouping_by_full_text(spark, corpus_dir):
    ids_by_text = defaultdict(list)
    for row in stored(corpus_dir):
        ids_by_text[row["text"] or ""].append(row["doc_id"])
    expected = [
        (
            doc_id,
            max(set(ids) - {None}, default=None),
            len(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    actual_df = queries.exact_duplicates(spark, corpus_dir)
    assert_same_rows(
        actual_df.select("doc_id", "keep_id", "group_size", "text_sha256"), expected
    )
    assert_same_rows(
        actual_df.filter("kept").select("doc_id", "text_sha256"),
        {(row[1], row[3]) for row in expected},
    )


def test_hot_key_and_common_prefix_do_not_skew_partitions(spark, cluster_like):
    text_expr = "repeat('the same long beginning ', 9) || if(id % 2 = 0, 'hot', string(id DIV 4))"
    actual_df = find_exact_duplicates(
        spark.range(8000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    expected = [
        (doc_id, doc_id // 4 * 4 + 1, 2) if doc_id % 2 else (doc_id, 0, 4000)
        for doc_id in range(8000)
    ]
    assert_same_rows(actual_df.select("doc_id", "keep_id", "group_size"), expected)

    partition_sizes_df = (
        spark.read.parquet(*actual_df.inputFiles()).groupBy(input_file_name()).count()
    )
    assert max(values(partition_sizes_df.select("count"))) < 2000


def test_deduplicates_on_normalised_text_and_preserves_original_row(spark):
    rows = [
        (3, "a b"),
        (1, " A\n B "),
        (1, " A\n B "),
        (None, "A b"),
        (4, "ab"),
        (5, None),
        (6, "\t"),
    ]
    deduped_df = drop_exact_duplicates(
        documents(spark, rows), normalise=fold_case_and_space
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, " A\n B "), (4, "ab"), (5, None)]
    )


def test_rejects_unknown_keep_option(spark):
    with pytest.raises(ValueError, match="newest"):
        find_exact_duplicates(documents(spark, []), keep="newest")
