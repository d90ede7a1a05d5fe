"""Upsert incoming index records into a stored index.

Uses a union and one aggregation instead of a join, so both inputs are shuffled once and deduplicated map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from capturelake.functions.expression import sql_expression
from capturelake.functions.urls import url_key
from capturelake.operators.relational import (
    group_by_hashed,
    maybe_matching,
    newest,
    sort_key,
)
from capturelake.operators.selection import has_time
from capturelake.schemas import CRAWL_COLUMNS, HISTORY_COLUMNS, SNAPSHOT_KEY_COLUMNS
from capturelake.session import materialize

# Non-key columns of a capture, in tie-breaking order for conflicting stored rows.
_HISTORY_VALUE_COLUMNS = ("digest", "mimetype", "statuscode", "length", "urlkey")
_CRAWL_VALUE_COLUMNS = (
    "filename",
    "byte_offset",
    "length",
    "digest",
    "mimetype",
    "statuscode",
)


def has_history_key() -> Column:
    """Return a predicate for rows that have all the key fields of a history capture."""
    return col("urlkey").isNotNull() & col("url").isNotNull() & has_time()


@sql_expression
def history_point() -> str:
    """Build a compact string key that identifies a history capture and sorts in approximate index order.

    The URL key is derived from ``url``, so a record that corrects the stored ``urlkey`` still matches its capture.
    """
    timestamp_hex = f"lpad(hex(unix_micros(captured_at) ^ {-(2**63)}), 16, '0')"
    return f"concat_ws(' ', left({url_key.sql('url')}, 200), {timestamp_hex}, left(sha2(url, 256), 32))"


def merge_history(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by URL and timestamp, returning each row with its merge ``action`` and last-modified ``loaded_at``.

    The latest incoming record takes precedence per column. Its nulls fall back to the most recently loaded stored row.
    """
    paired = _pair_old_and_new(
        stored.filter(has_history_key()),
        incoming.filter(has_history_key()).withColumn("loaded_at", col("received_at")),
        SNAPSHOT_KEY_COLUMNS,
        [*_HISTORY_VALUE_COLUMNS, "loaded_at"],
        stored_order=[newest("loaded_at"), *_HISTORY_VALUE_COLUMNS],
    )
    merged = paired.withColumns(
        {
            name: coalesce(f"new.{name}", f"old.{name}")
            for name in _HISTORY_VALUE_COLUMNS
        }
    )
    return merged.withColumn(
        "action", _merge_action(_HISTORY_VALUE_COLUMNS)
    ).selectExpr(
        *HISTORY_COLUMNS,
        "action",
        "if(action = 'kept', old.loaded_at, new.loaded_at) AS loaded_at",
    )


def merge_crawls(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by crawl, URL and timestamp, returning each row with its merge ``action``.

    The latest incoming record replaces the entire stored row, so a byte range never mixes two sources.
    """
    keys = ["crawl_id", "url", "captured_at"]
    paired = _pair_old_and_new(
        stored.filter(has_time()),
        incoming.filter(has_time()),
        keys,
        _CRAWL_VALUE_COLUMNS,
        _CRAWL_VALUE_COLUMNS,
    )
    merged = paired.withColumn("winner", coalesce("new", "old")).select(
        *keys, "old", "winner.*"
    )
    return merged.select(
        *CRAWL_COLUMNS, _merge_action(_CRAWL_VALUE_COLUMNS).alias("action")
    )


def find_new_captures(lookup_results: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per URL and timestamp in ``lookup_results`` but not in ``stored``, with its ``lookups`` count.

    Lookups request different fields, so each column takes the minimum non-null value across the results.
    """
    keys = list(SNAPSHOT_KEY_COLUMNS)
    value_aggs = (F.min(name).alias(name) for name in _HISTORY_VALUE_COLUMNS)
    lookup_count = count_distinct("lookup_id").alias("lookups")
    candidates = materialize(
        lookup_results.dropna(subset=keys).groupBy(*keys).agg(*value_aggs, lookup_count)
    )
    return candidates.join(
        maybe_matching(stored, candidates, keys).select(*keys).distinct(),
        keys,
        "left_anti",
    )


def _pair_old_and_new(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    stored_order: Sequence[Column | str],
) -> DataFrame:
    """Pair each key's first stored row (``old``) with its latest incoming record (``new``). Either may be null."""
    updates = incoming.select(
        *keys, *value_columns, struct("received_at", "line_id").alias("arrival")
    )
    combined = stored.select(*keys, *value_columns).unionByName(
        updates, allowMissingColumns=True
    )
    return group_by_hashed(combined, keys).agg(
        min_by(
            struct(*value_columns), when(isnull("arrival"), sort_key(*stored_order))
        ).alias("old"),
        max_by(struct(*value_columns), "arrival").alias("new"),
    )


def _merge_action(value_columns: Sequence[str]) -> Column:
    is_unchanged = " AND ".join(f"{name} <=> old.{name}" for name in value_columns)
    return expr(
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'kept' ELSE 'updated' END"
    )
