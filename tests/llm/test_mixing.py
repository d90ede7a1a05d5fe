"""Test source targets against iterative redistribution, and sampling thresholds against a global sort."""

from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import lit

from capturelake.llm import queries
from capturelake.llm.mixing import MixConfig, allocate_mix, mix_sources, named_weights
from tests.llm.corpora import documents, stored, words_of
from tests.support.rows import assert_same_rows, get_physical_plan, collect_tuples


def compute_redistributed_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([3, 1, 2])))
    targets = {}
    while True:
        rate = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * rate > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_source_word_counts_approximate_targets(spark, corpus_dir):
    rows = [
        (row["doc_id"], len(words_of(row["text"])), row["source"])
        for row in stored(corpus_dir)
    ]
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    targets = compute_redistributed_targets(sizes)
    source_lookup = {(*row[:2], sizes[row[2]]): row[2] for row in rows}

    mixed_rows = collect_tuples(queries.source_mix(spark, corpus_dir))
    sampled_words = Counter()
    assert Counter(row[:3] for row in mixed_rows) == Counter(
        (*row[:2], sizes[row[2]]) for row in rows
    )
    for doc_id, size, source_size, target, num_words, copies in mixed_rows:
        source = source_lookup[doc_id, size, source_size]
        assert (
            target == pytest.approx(targets[source])
            and copies in (0, 1, 2)
            and num_words == copies * size
        )
        sampled_words[source] += num_words
    for source, target in targets.items():
        size_by_id = Counter()
        for doc_id, size, _ in (row for row in rows if row[2] == source):
            size_by_id[doc_id] += size
        assert abs(sampled_words[source] - target) <= max(size_by_id.values()) / 2 + 0.5


def test_refined_thresholds_match_global_sort_and_produce_nested_samples(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(1 + id % 9)) AS text", "'hot' AS source"
    )
    sorted_rows = collect_tuples(
        docs.orderBy(MixConfig(lit(1)).draw("doc_id", "text")).selectExpr(
            "doc_id", "1 + doc_id % 9"
        )
    )
    prefix_sums = [0, *accumulate(size for _, size in sorted_rows)]
    for budget in (0.3, 0.55):
        target = round(budget * prefix_sums[-1])
        cutoff = min(
            range(len(prefix_sums)),
            key=lambda count: (abs(prefix_sums[count] - target), -count),
        )
        sampled_df = (
            allocate_mix(docs, MixConfig(lit(1), budget))
            .filter("copies > 0")
            .select("doc_id")
        )
        assert_same_rows(sampled_df, [row[:1] for row in sorted_rows[:cutoff]])


def test_documents_with_null_or_duplicate_ids_are_sampled_independently(spark):
    docs = spark.range(2_000).selectExpr(
        "if(id < 999, NULL, 7L) AS doc_id", "'word ' || id AS text", "'a' AS source"
    )
    assert (
        allocate_mix(docs, MixConfig(lit(1), budget=0.25)).filter("copies = 1").count()
        == 500
    )


def test_upsamples_rows_without_python_udf_or_shuffle(spark):
    rows = [
        (i, "a b", None, ("rare", "unwanted", None)[i % 3], None) for i in range(30)
    ]
    mixed_df = mix_sources(
        documents(spark, rows),
        MixConfig(named_weights({"rare": 1.0}), budget=9, max_passes=3),
    )
    assert_same_rows(mixed_df, rows[::3] * 3)
    assert not any(
        operator in get_physical_plan(mixed_df)
        for operator in ("Python", "Arrow", "hashpartitioning", "Sort")
    )
