"""Deduplicate captures into snapshots.

:func:`distinct_on` keeps one capture per value across the whole input, while :func:`collapse` drops only
consecutive duplicates: given the digests A A B A, the former keeps two captures and the latter three.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from capturelake.functions.expression import quote, sql_expression
from capturelake.functions.times import time_digits, utc_month, utc_year
from capturelake.operators.relational import top_n_per_key, first_per_key, newest
from capturelake.operators.runs import Runs
from capturelake.operators.selection import has_time, is_success, with_urlkey
from capturelake.operators.slices import Slices
from capturelake.schemas import CDX_FIELDS, CRAWL_ORDER, HISTORY_ORDER, INDEX_ORDER

_PREFIX_LENGTH = "(?=0*[1-9])[0-9]{1,9}"
COLLAPSE_SYNTAX = f"(?:{'|'.join(CDX_FIELDS)})(?::{_PREFIX_LENGTH})?"


def _as_text(column: str) -> str:
    return time_digits.sql(column) if column == "captured_at" else f"string({column})"


def _deterministic_order(captures: DataFrame) -> list[str]:
    """Return the index sort columns present in the table, plus tie-breakers that make the order deterministic."""
    order = (
        (*CRAWL_ORDER, "crawl_id")
        if "crawl_id" in captures.columns
        else (*HISTORY_ORDER, "loaded_at")
    )
    return [name for name in order if name in captures.columns]


def distinct_on(captures: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first capture in index order. Nulls compare as equal.

    A key is a column, ``year``, ``month``, or ``column:N`` for the column's first N characters. Include ``urlkey`` in
    the keys to deduplicate within each page.
    """
    if not keys:
        raise ValueError("At least one key is needed")
    if "month" in keys and "year" not in keys:
        raise ValueError(
            "Thinning by month needs the year too; otherwise all Januaries would be one"
        )
    keyed = with_urlkey(captures)
    key_exprs = {name: name for name in keyed.columns}
    key_exprs |= {
        "year": utc_year.sql("captured_at"),
        "month": utc_month.sql("captured_at"),
    }

    derived_keys = {}
    for key in keys:
        name, is_prefix, length = key.partition(":")
        if (
            name not in key_exprs
            or is_prefix
            and not re.fullmatch(_PREFIX_LENGTH, length)
        ):
            raise ValueError(
                f"Cannot thin by {key!r}: use one of {', '.join(key_exprs)}, or 'name:N' with N above 0"
            )
        if key not in keyed.columns:
            derived_keys[f"_{key}"] = expr(
                f"left({_as_text(key_exprs[name])}, {length})"
                if is_prefix
                else key_exprs[name]
            )
    column_keys = [key for key in keys if key in keyed.columns]
    return first_per_key(
        keyed.withColumns(derived_keys),
        [*column_keys, *derived_keys],
        _deterministic_order(keyed),
    ).select(*captures.columns)


@sql_expression
def collapse_parts(collapse: str) -> str:
    """Parse a valid collapse spec, ``field`` or ``field:N``, into a struct of ``field`` and ``length``."""
    length = f"int(split_part({collapse} || ':{2**31 - 1}', ':', 2))"
    return f"struct(substring_index({collapse}, ':', 1) AS field, {length} AS length)"


@sql_expression
def collapse_value(parts: str, columns: Sequence[str] = HISTORY_ORDER) -> str:
    """Return the string to compare for the given :func:`collapse_parts`. Timestamps use their 14-digit form."""
    cases = " ".join(
        f"WHEN '{field}' THEN {_as_text(name)}"
        for field, name in CDX_FIELDS.items()
        if name in columns
    )
    return f"substring(CASE {parts}.field {cases} END, 1, {parts}.length)"


def collapse(
    captures: DataFrame, *collapses: str, within_pages: bool = False
) -> DataFrame:
    """Drop consecutive duplicates in index order, applying each of ``collapses`` in turn.

    A collapse spec is a CDX field such as ``digest``, or a field prefix such as ``timestamp:8`` for the day. Runs of
    duplicates span page boundaries, as on an index server, unless ``within_pages`` is set.
    """
    keyed = with_urlkey(captures)
    for spec in collapses:
        if (
            not re.fullmatch(COLLAPSE_SYNTAX, spec)
            or CDX_FIELDS[spec.partition(":")[0]] not in keyed.columns
        ):
            fields = ", ".join(
                field for field, name in CDX_FIELDS.items() if name in keyed.columns
            )
            raise ValueError(
                f"Cannot collapse by {spec!r}: use one of {fields}, or 'name:N' with N above 0"
            )
    if not collapses:
        return captures
    values = [
        collapse_value(collapse_parts.sql(quote(spec)), keyed.columns)
        for spec in collapses
    ]
    order = _deterministic_order(keyed)
    runs = (
        Runs(values, order[1:], within=order[:1])
        if within_pages
        else Runs(values, order)
    )
    return runs.first_rows(
        Slices.of(captures, order, with_urlkey).distribute(keyed)
    ).select(*captures.columns)


def latest_snapshots(captures: DataFrame) -> DataFrame:
    """Return the latest successful capture of each page."""
    keyed = with_urlkey(captures.filter(is_success() & has_time()))
    return first_per_key(
        keyed, ["urlkey"], [newest(), *_deterministic_order(keyed)[2:]]
    )


def latest_per_page(captures: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` captures of each page, with a 1-based ``recency`` rank."""
    keyed = with_urlkey(captures)
    return top_n_per_key(
        keyed,
        ["urlkey"],
        [newest(), *_deterministic_order(keyed)[2:]],
        count,
        "recency",
    )


def quota_per_crawl(captures: DataFrame, limit: int) -> DataFrame:
    """Split a limit evenly: return each crawl's first ``ceil(limit / num_crawls)`` captures, with their ``row_no``."""
    num_crawls = captures.agg(count_distinct("crawl_id")).scalar()
    ranked = top_n_per_key(
        with_urlkey(captures), ["crawl_id"], INDEX_ORDER, limit, "row_no"
    )
    return ranked.filter((col("row_no") - 1) * num_crawls < limit).select(
        *captures.columns, "row_no"
    )
