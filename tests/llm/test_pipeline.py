"""Test the effect of each pipeline stage on its input, and the handling of empty input tables."""

from collections import Counter

import pytest

import corpus_pipeline
from capturelake.llm import queries
from capturelake.llm.linear_grouping import plan_layouts
from capturelake.sinks.tables import Table
from tests.llm.corpora import words_of
from tests.llm.test_near_dedup import (
    compute_reference_components,
    compute_reference_simhash,
)
from tests.support.rows import collect_tuples

QUERIES = (
    queries.quality_verdicts,
    queries.source_mix,
    queries.packed_sequences,
    queries.predicted_languages,
    queries.secret_spans,
    queries.personal_data_spans,
    queries.exact_duplicates,
    queries.page_main_texts,
    queries.near_duplicates,
    queries.language_model_scores,
)


def test_each_stage_applies_its_transformation(spark, corpus_dir, tmp_path):
    docs = queries.read_documents(spark, corpus_dir)
    input_dtypes = docs.dtypes
    snapshots = [collect_tuples(docs)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        snapshots.append(collect_tuples(docs))
    raw, filtered, exact_deduped, near_deduped, mixed, pieces = snapshots

    assert (
        Counter(raw)
        > Counter(filtered)
        > Counter(exact_deduped)
        >= Counter(near_deduped)
    )
    assert (
        len(filtered) > len(raw) / 2
        and min(len(words_of(row[1])) for row in filtered) >= 20
    )
    assert sorted(row[1] for row in exact_deduped) == sorted(
        {row[1] for row in filtered}
    )

    fingerprints = {row[1]: compute_reference_simhash(row[1]) for row in exact_deduped}
    components = compute_reference_components(fingerprints.values())
    retained_component_ids = [
        min(components[fingerprints[row[1]]]) for row in near_deduped
    ]
    assert sorted(retained_component_ids) == sorted(set(map(min, components.values())))

    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert Counter(doc_id for doc_id, piece, *_ in pieces if piece == 0) == Counter(
        row[0] for row in mixed
    )
    assignments = [
        (doc_id, piece, sequence)
        for doc_id, piece, *_, sequence, _ in pieces
        if doc_id is not None
    ]
    assert len(set(assignments)) == len(assignments)
    unconstrained = plan_layouts(Counter(row[3] for row in pieces), 2048, 512, 1 / 3)
    assert (
        len({row[-2] for row in pieces})
        <= 1.001 * sum(layout.sequences for layout in unconstrained) + 2
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_input(spark, empty_dir, query):
    assert collect_tuples(query(spark, empty_dir)) == []


def test_cli_writes_empty_manifest_for_empty_input(spark, empty_dir, tmp_path):
    corpus_pipeline.main(["--data-dir", empty_dir, "--output", str(tmp_path)])
    assert (
        collect_tuples(
            Table(spark, f"{tmp_path}/manifest", "sequence_id bigint").read()
        )
        == []
    )
