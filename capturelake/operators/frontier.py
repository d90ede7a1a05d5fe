"""Evaluate many queries over one scope, stopping each scan early once the query's limit is met.

The scope's captures are first grouped into *posting lists*, an inverted index on the values in equality filters:
``statuscode eq 404`` and ``mimetype eq text/html`` together identify one list, and a query without equality filters
uses the list for the whole scope. Each list is sorted once for all its queries, newest first if requested.

Each query scans a prefix of its list, up to its scan depth (``reach``). It completes once it has enough rows or has
exhausted the list; otherwise its scan depth at least doubles. Collapsing needs no state between iterations, because a
collapsed prefix is a prefix of the collapsed list. A query that collapses first and then takes the newest rows cannot
stop early, so it scans the whole list in the first iteration.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from capturelake.functions.filters import FILTER_FIELDS
from capturelake.operators.matching import match_pages
from capturelake.operators.ordering import with_row_number
from capturelake.operators.relational import (
    fingerprint,
    maybe_matching,
    newest,
    splittable_join,
)
from capturelake.operators.slices import SLICE
from capturelake.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# A posting list's shape is a bitmask: one bit per field with an equality filter, plus this bit for newest-first order.
_NEWEST_FIRST = 1 << len(FILTER_FIELDS)
_BLOCK_ROWS = 1024
# The initial scan depth is sufficient if the query selects one in this many captures.
_ASSUMED_INVERSE_SELECTIVITY = 8


def rank_by_frontier(
    queries: DataFrame,
    captures: DataFrame,
    order: Sequence[str],
    rank_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rank incrementally, with the same result as applying ``rank_fn`` to all ``captures`` in each query's scope.

    Each query has an ID (``question``), ``scope``, ``stem``, ``filters`` and ``depth``, plus either ``latest`` and
    ``collapses`` or a single target ``crawl_id``. ``rank_fn`` receives query-capture pairs whose ``SLICE`` follows
    the sort order, and returns the selected pairs within ``depth``, with their ``rank``.
    """
    apart = [name for name in ("crawl_id",) if name in queries.columns]
    queries = _with_posting_list(queries, apart)
    postings = materialize(_entries(queries, captures, apart))
    recency = f"if(shape >= {_NEWEST_FIRST}, {newest()}, 0)"
    sorted_postings = materialize(
        with_row_number(postings, [recency, *order], "position", within=["list"]).drop(
            "shape", *apart
        )
    )

    keys, results = ["question", *apart], []
    active_queries, (max_scan_depth,) = materialize_with_metrics(
        _with_initial_scan_depth(queries, postings), "coalesce(max(reach), 0)"
    )
    while max_scan_depth is not None:
        ranked = materialize(
            rank_fn(
                _within_reach(
                    active_queries,
                    sorted_postings.filter(col("position") <= max_scan_depth),
                )
            )
        )
        match_counts = ranked.groupBy(*keys).agg(F.max("rank").alias("found"))
        updated = (
            active_queries.join(match_counts, keys, "left")
            .withColumn("reach", _next_scan_depth())
            .drop("found")
        )
        updated, (max_scan_depth,) = materialize_with_metrics(updated, "max(reach)")
        results.append(
            splittable_join(ranked, updated.filter("reach IS NULL").select(*keys), keys)
        )
        active_queries = updated.filter("reach IS NOT NULL")
    return reduce(DataFrame.unionByName, results)


def _with_posting_list(queries: DataFrame, apart: Sequence[str]) -> DataFrame:
    """Add each query's ``shape``, ``term``, posting list ID (``list``) and full-scan flag (``needs_all``).

    The term is a hash of the equality filter values. A collision merges two lists, which is safe because the filters
    are still applied to each row.
    """
    values = [
        f"get(filter(filters, f -> f.field = '{field}' AND f.op = 'eq'), 0).operand"
        for field in FILTER_FIELDS
    ]
    latest, collapses = (
        ("latest", "size(collapses) > 0")
        if "latest" in queries.columns
        else ("false", "false")
    )
    bits = [f"nvl2({value}, {1 << bit}, 0)" for bit, value in enumerate(values)]
    with_terms = queries.selectExpr(
        "*",
        f"({latest} AND {collapses}) IS TRUE AS needs_all",
        f"{' + '.join(bits)} + if({latest} AND NOT needs_all, {_NEWEST_FIRST}, 0) AS shape",
        f"xxhash64({', '.join(values)}) AS term",
    )
    return materialize(
        with_terms.withColumn(
            "list",
            fingerprint(with_terms.select("scope", "stem", "shape", "term", *apart)),
        )
    )


def _entries(
    queries: DataFrame, captures: DataFrame, apart: Sequence[str]
) -> DataFrame:
    """Return one row per capture and matching posting list. A capture matches at most one list per scope and shape."""
    posting_lists = queries.select(
        "list", *(join_keys := ["scope", "stem", "shape", "term", *apart])
    ).distinct()
    pages = captures.select("urlkey").distinct()
    shapes = materialize(
        match_pages(posting_lists.select("scope", "stem", "shape").distinct(), pages)
    )
    values = (
        f"if(shape & {1 << bit} > 0, string({field}), NULL)"
        for bit, field in enumerate(FILTER_FIELDS)
    )
    with_shapes = splittable_join(
        maybe_matching(captures, shapes, ["urlkey"]), shapes, ["urlkey"]
    )
    with_terms = with_shapes.withColumn("term", expr(f"xxhash64({', '.join(values)})"))
    return splittable_join(with_terms, posting_lists, join_keys).select(
        "list", "shape", *captures.columns
    )


def _with_initial_scan_depth(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Add the initial scan depth (``reach``), dropping queries whose posting list is empty.

    The scan depths of all queries on a list sum to at least the length of that list.
    """
    sizes = postings.groupBy("list").agg(count("*").alias("size"))
    list_stats = sizes.join(queries.groupBy("list").count(), "list")
    scan_depth = f"bigint(if(needs_all, size, least(size, greatest({_ASSUMED_INVERSE_SELECTIVITY}D * depth, ceil(size / count)))))"
    initialized = splittable_join(queries, list_stats, ["list"]).withColumn(
        "reach", expr(scan_depth)
    )
    return initialized.drop("scope", "stem", "shape", "term", "needs_all", "count")


def _next_scan_depth() -> Column:
    """Return twice the scan depth a query needs at its observed selectivity, or null if it is complete."""
    next_depth = "bigint(least(size, 2D * reach * depth / greatest(found, 0.25D)))"
    return expr(f"if(found >= depth OR reach >= size, NULL, {next_depth})")


def _within_reach(walkers: DataFrame, listed: DataFrame) -> DataFrame:
    """Join queries to their posting list prefixes, keyed by block to spread deep scans across tasks."""
    query_blocks = walkers.withColumn(
        "block", expr(f"explode(sequence(0, (reach - 1) DIV {_BLOCK_ROWS}))")
    )
    posting_blocks = listed.withColumn(
        "block", expr(f"(position - 1) DIV {_BLOCK_ROWS}")
    )
    slice_rows = f"greatest({_BLOCK_ROWS}, ceil(reach / {get_shuffle_partitions(walkers.sparkSession)}))"
    joined = splittable_join(posting_blocks, query_blocks, ["list", "block"]).filter(
        "position <= reach"
    )
    sliced = joined.withColumn(SLICE, expr(f"int((position - 1) DIV {slice_rows})"))
    return sliced.drop("list", "block", "position", "reach", "size")
