"""Sort-based exact deduplication that compares the full text of adjacent rows.

Documents are range-partitioned on sampled boundaries, and each task sorts one partition, spilling to disk if needed.
The partition key is the content's leading bytes, its digest and the document id rather than the full text. This keeps
the sample small and avoids skew, since texts with a common prefix, and even copies of one text, can span partitions.
Runs of duplicates that cross a partition boundary are merged by comparing each partition's first and last texts.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    expr,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    trim,
    unhex,
)

from capturelake.llm.batches import release_memory_after
from capturelake.llm.corpus import wrap_in_struct, null_to_empty
from capturelake.operators.relational import splittable_join
from capturelake.session import materialize

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_SPLITTER_BYTES = 16


def unchanged(text: Column) -> Column:
    """Return the text unchanged, so that only identical texts are duplicates."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, then collapse and trim whitespace."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def find_exact_duplicates(
    documents: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = unchanged,
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Rows with equal text after ``normalise`` form a group. Exactly one row per group is kept, even among identical rows:
    the one with the smallest or largest id, nulls last. Null and empty texts are treated as equal.
    """
    df = _with_duplicate_groups(
        documents.select("doc_id", "text"),
        struct("row.doc_id", "digest"),
        keep,
        normalise,
    )
    groups_df = df.groupBy("group").agg(
        expr("max(if(kept, row.doc_id, NULL)) AS keep_id"), expr("count(*) AS size")
    )
    return splittable_join(
        df, groups_df.filter("size > 1"), ["group"], "left"
    ).selectExpr(
        "row.doc_id",
        "if(kept, row.doc_id, keep_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "kept",
        "lower(hex(row.digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = unchanged,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept. Texts are shuffled once, for the sort."""
    return (
        _with_duplicate_groups(documents, col("row"), keep, normalise)
        .filter("kept")
        .select("row.*")
    )


def _with_duplicate_groups(
    documents: DataFrame, payload: Column, keep: KeepStrategy, normalise: Normaliser
) -> DataFrame:
    """Return each document's ``payload`` as ``row``, with its duplicate ``group`` id and a ``kept`` flag."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"Either the smallest or the largest id is kept, not {keep!r}")
    id_order = (asc_nulls_last if keep == "smallest" else desc_nulls_last)("row.doc_id")
    content = normalise(null_to_empty("row.text")).cast("binary")
    keyed_df = wrap_in_struct(documents).select(
        "row",
        substring(content, 1, _SPLITTER_BYTES).alias("head"),
        unhex(sha2(content, 256)).alias("digest"),
    )
    sorted_df = (
        keyed_df.repartitionByRange("head", "digest", id_order)
        .select("head", "digest", content.alias("content"), payload.alias("row"))
        .sortWithinPartitions("head", "digest", "content", id_order)
        .select("row", "content", monotonically_increasing_id().alias("position"))
    )
    schema = sorted_df.schema.toNullable().add("run", "long")
    runs_df = materialize(
        sorted_df.mapInArrow(
            lambda batches: release_memory_after(_mark_runs(batches)), schema
        )
    )

    # Each partition emits at most two boundary rows, so these are small enough to broadcast.
    boundary_df = runs_df.filter("position IS NULL").select(
        "run", F.min("run").over(Window.partitionBy("content")).alias("group")
    )
    joined_df = runs_df.filter("position IS NOT NULL").join(
        broadcast(boundary_df), "run", "left"
    )
    return joined_df.selectExpr(
        "row",
        "coalesce(group, run) AS group",
        "position = coalesce(group, run) AS kept",
    )


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set each sorted row's ``run`` to the position of the first row with the same content, and null out the content.

    The contents of the partition's first and last runs are appended as boundary rows with a null position.
    """
    boundary_runs, previous_content, run_id = {}, None, 0
    for batch in filter(len, batches):
        contents = batch["content"]
        positions = batch["position"].to_numpy()
        content_changed = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(
            [[contents[0].as_py() != previous_content], content_changed]
        )
        runs = np.maximum.accumulate(np.where(is_run_start, positions, run_id))
        boundary_runs = boundary_runs or {runs[0]: contents[0].as_py()}
        previous_content = contents[-1].as_py()
        run_id = runs[-1]
        output = pa.record_batch(
            {
                "row": batch["row"],
                "content": pa.nulls(len(batch), contents.type),
                "position": positions,
                "run": runs,
            }
        )
        yield output
    if boundary_runs:
        boundary_runs[run_id] = previous_content
        yield pa.RecordBatch.from_pylist(
            [{"run": run, "content": text} for run, text in boundary_runs.items()],
            output.schema,
        )
