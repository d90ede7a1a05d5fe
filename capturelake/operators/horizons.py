"""Sample-based limit pushdown for queries over large scopes. Works for a single query and with arbitrary filters.

The query first runs on a sample of the captures. If the sample fills its limit, the last result row is the query's
*cutoff*: the full index is a superset of the sample, so the full result ends at or before that row. Pages and
timestamps past the cutoff are then pruned before any capture is shuffled or sorted. Any sample gives a valid bound, so
sampling affects performance but never the result. A query whose limit the sample does not fill keeps its full scope.

The bound holds with one collapse, since a sequence has at least as many runs as any of its subsequences. It does not
hold with a second collapse, or when taking the latest rows after a collapse, so those queries get no cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit, xxhash64

from capturelake.operators.relational import splittable_join

# Number of largest pages to also prune by time during the scan. Their time ranges are broadcast, one small row each.
_LARGE_PAGE_LIMIT = 10_000


def supports_cutoff(queries: DataFrame) -> Column:
    """Return a predicate for queries whose result on a sample bounds their full result."""
    if "collapses" not in queries.columns:
        return lit(True)
    return expr("zeroifnull(array_size(collapses)) <= if(latest, 0, 1)")


def prune_by_cutoffs(
    candidate_pages: DataFrame, ranked_sample: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop pages past their query's cutoff and narrow the query's time range on the remaining pages.

    ``candidate_pages`` pairs queries with pages and their ``last`` capture timestamp. ``ranked_sample`` holds each
    query's results on the sample, with their ``rank`` and the required ``depth``.
    """
    cutoffs = ranked_sample.filter("rank = depth").selectExpr(
        *keys, "urlkey AS _far_key", "captured_at AS _far_time"
    )
    latest = "latest" if "latest" in candidate_pages.columns else "false"
    time_bounds = {
        "from_ts": expr(f"if({latest}, greatest(from_ts, _far_time), from_ts)"),
        "to_ts": expr(
            f"if({latest} IS NOT TRUE AND urlkey = _far_key, least(to_ts, _far_time), to_ts)"
        ),
    }
    with_cutoffs = splittable_join(candidate_pages, cutoffs, keys, "left")
    pruned = with_cutoffs.filter(
        f"if({latest}, last >= _far_time, urlkey <= _far_key) IS NOT FALSE"
    )
    return pruned.withColumns(time_bounds).select(candidate_pages.columns)


def prune_by_periods(captures: DataFrame, candidate_pages: DataFrame) -> DataFrame:
    """Prune captures of large pages that fall outside all their queries' time ranges, without shuffling the captures.

    Ranges with and without a start are aggregated separately, as queries often request both the oldest and the latest
    rows of a page.
    """
    page_bounds = candidate_pages.groupBy(xxhash64("urlkey").alias("_page")).agg(
        F.max("captures").alias("_captures"),
        expr("every(coalesce(from_ts, to_ts) IS NOT NULL) AS _is_cut"),
        expr("max(to_ts) FILTER (WHERE from_ts IS NULL) AS _until"),
        expr("min(from_ts) AS _from"),
        expr("if(any(to_ts IS NULL), NULL, max(to_ts)) AS _to"),
    )
    large_pages = (
        page_bounds.filter("_is_cut")
        .orderBy(desc("_captures"), "_page")
        .limit(_LARGE_PAGE_LIMIT)
    )
    with_bounds = captures.withColumn("_page", xxhash64("urlkey")).join(
        broadcast(large_pages), "_page", "left"
    )
    is_in_bounds = "_is_cut IS NULL OR captured_at <= _until OR captured_at BETWEEN _from AND coalesce(_to, captured_at)"
    return with_bounds.filter(is_in_bounds).select(captures.columns)
