"""Batch execution of lookups against a stored index, with the same semantics as an index server.

Lookups that differ at most in offset and limit share one *query*, identified by the ``question`` column. Its matches
are ranked once, to the maximum depth its lookups need, and each lookup then takes its own rank range. A query may match
a single page or an entire top-level domain, so matches are partitioned into slices and only the top rows of each slice
are merged.

Queries that differ only in time range share one *selection*. If there are many, the selection's captures are matched
once and ranked per aligned time span, and each query merges the top rows of the few spans that cover its range.
A scope that still has more than a few queries is *skewed*. Its queries use an inverted index and stop once they reach
their limit; see :mod:`capturelake.operators.frontier`. This avoids unnecessary join fan-out from captures to queries.
The remaining queries use sample-based cutoffs if their scopes are large; see :mod:`capturelake.operators.horizons`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from capturelake.functions.filters import (
    FILTER_FIELDS,
    is_regex_filter,
    passes_filter,
    passes_filters,
)
from capturelake.functions.guarded_patterns import (
    SECONDS_PER_TEXT,
    is_risky_filter,
    passes_guarded_filters,
)
from capturelake.functions.patterns import anchored_regex
from capturelake.functions.requests import DEFAULT_MAX_RESULTS
from capturelake.functions.spans import MAX_SPANS, covering_spans, enclosing_spans
from capturelake.operators.crawls import sorted_crawl_ids, with_resolved_crawls
from capturelake.operators.frontier import rank_by_frontier
from capturelake.operators.horizons import (
    supports_cutoff,
    prune_by_periods,
    prune_by_cutoffs,
)
from capturelake.operators.matching import match_pages, with_scope
from capturelake.operators.ordering import with_row_number
from capturelake.operators.relational import (
    ascending,
    fingerprint,
    top_n_per_key,
    maybe_matching,
    newest,
    splittable_join,
)
from capturelake.operators.runs import IS_EDGE, POSITION, Runs
from capturelake.operators.selection import with_urlkey
from capturelake.operators.slices import SLICE, Slices
from capturelake.operators.thinning import collapse_parts, collapse_value
from capturelake.operators.validation import (
    filter_valid_lookups,
    check_crawl_lookups,
    check_history_lookups,
)
from capturelake.schemas import (
    CRAWL_COLUMNS,
    CRAWL_ORDER,
    HISTORY_COLUMNS,
    HISTORY_ORDER,
)
from capturelake.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Maximum number of key prefixes pushed down to the scan. They are truncated to the longest length that fits that limit.
_SCAN_PREFIXES = 24
_PREFIX_LENGTHS = (0, 2, 6, 12, 24, 1024)
# Maximum number of top rows per query that a single task may merge. Above this, row numbering is distributed.
_MERGE_ROWS = 2_000_000
# Up to this many time ranges per selection, testing each against every capture is cheaper than ranking by spans.
_PERIODS_TESTED = 32
# Up to this many queries per scope, joining each to every capture is cheaper than building posting lists.
_QUESTIONS_PAIRED = 16
# Up to this many captures, ranking them all is cheaper than first computing cutoffs from a 1-in-N sample.
_RANKED_WHOLE, _SAMPLED_ONE_IN = 2_000_000, 128

_PAGING = ("lookup_id", "max_results", "skip_rows")
_PERIOD = ("from_ts", "to_ts")
_SPAN = ("span_bits", "span_start")
# Number of top rows a lookup needs: offset plus limit.
_DEPTH_EXPR = f"coalesce(try_add(skip_rows, max_results), {2**63 - 1})"
# Log2 of the rank block size for the range join, chosen so that a lookup needs few blocks and uses most of each.
_BLOCK_BITS_EXPR = "least(int(log2(max_results)), 62)"


@dataclass(frozen=True)
class _LookupBounds:
    """Maximum filter counts, collapse count and depth across a batch of lookups, used to size the query plan."""

    filters: int
    risky_filters: int
    collapses: int
    depth: int


@dataclass(frozen=True)
class _Search:
    """Execution context for lookups against one archive's ``captures``, prefiltered by the ``in_reach`` predicate.

    Matches are partitioned by ``apart`` and ranked by ``first_by``, then by the index ``order``.
    ``is_narrowed`` means the captures are already filtered by page, so that filter can be skipped.
    """

    captures: DataFrame
    in_reach: Column
    extent: _LookupBounds
    order: Sequence[str]
    first_by: Sequence[str] = ()
    apart: Sequence[str] = ()
    is_narrowed: bool = False

    def narrowed_to(self, captures: DataFrame) -> "_Search":
        return replace(self, captures=materialize(captures), is_narrowed=True)

    def reachable(self, df: DataFrame) -> DataFrame:
        return with_urlkey(df).filter(self.in_reach)

    def selected(self, pairs: DataFrame) -> DataFrame:
        """Keep the query-capture pairs whose capture is in the query's time range and passes its filters."""
        pairs = pairs.filter(_overlaps_period("captured_at", "captured_at"))
        pairs = pairs.filter(passes_filters("filters", self.extent.filters))
        if not self.extent.risky_filters:
            return pairs
        filter_result = passes_guarded_filters("risky_filters", 10 * SECONDS_PER_TEXT)
        return pairs.filter(
            coalesce(
                filter_result,
                F.expr("raise_error('Unsafe filters: ' || to_json(risky_filters))"),
            )
        )

    def ranked(self, matches: DataFrame) -> DataFrame:
        """Apply each query's collapses and return its top remaining matches with their ``rank``."""
        keys = ["question", *self.apart]
        if not self.extent.collapses:
            return _rank_matches(
                matches.withColumn(IS_EDGE, lit(False)),
                keys,
                [*self.first_by, *self.order],
                self.extent,
            )
        runs = Runs(
            [_nth_collapse_value(i) for i in range(self.extent.collapses)],
            self.order,
            keys,
        )
        return _rank_matches(
            runs.inside_slices(matches),
            keys,
            [*self.first_by, POSITION],
            self.extent,
            runs.across_slices,
        )


def answer_history_lookups(lookups: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the captures for each valid history lookup, with its ``lookup_id`` and a 1-based ``row_no``.

    A lookup selects by URL pattern, filters and time range, applies its collapses sequentially in index order, sorts
    newest first if requested, and then applies its offset and limit. A regex timeout fails the job; use
    :func:`unsafe_lookups` to detect such lookups beforehand.
    """
    collapses = F.expr(f"transform(collapses, entry -> {collapse_parts.sql('entry')})")
    normalized = _normalize_lookups(
        filter_valid_lookups(check_history_lookups(lookups))
    ).withColumn("collapses", collapses)
    results = _execute_lookups(
        normalized,
        lambda _: captures,
        HISTORY_ORDER,
        first_by=[f"if(latest, {newest()}, 0)"],
    )
    return results.selectExpr("lookup_id", "row_no", *HISTORY_COLUMNS)


def answer_crawl_lookups(
    lookups: DataFrame, captures: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the captures for each valid crawl lookup, with its ``lookup_id`` and a 1-based ``row_no`` per crawl.

    A lookup's limit applies per crawl. Crawls that no lookup selects are not read.
    """

    def filter_to_selected_crawls(asked: DataFrame) -> DataFrame:
        crawl_ids = sorted_crawl_ids(
            asked.select(explode("crawl_ids").alias("crawl_id"))
        )
        return captures.filter(array_contains(crawl_ids, col("crawl_id")))

    valid_lookups = filter_valid_lookups(check_crawl_lookups(lookups)).withColumn(
        "skip_rows", lit(0).cast("bigint")
    )
    results = _execute_lookups(
        with_resolved_crawls(_normalize_lookups(valid_lookups), catalog),
        filter_to_selected_crawls,
        CRAWL_ORDER,
        ["crawl_id"],
    )
    return results.selectExpr("lookup_id", "row_no", *CRAWL_COLUMNS)


def has_risky_filter() -> Column:
    """Return a predicate for lookups with a regex whose structure does not guarantee a bounded running time."""
    return F.expr(f"exists(filters, f -> {is_risky_filter.sql('f')})")


def unsafe_lookups(valid_lookups: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the ``lookup_id`` of each lookup with a risky regex that times out on any capture in its scope.

    Each distinct regex is tested once per scope, and a task does not retry a regex that has timed out.
    """
    risky_filter = F.expr(
        f"explode(filter(filters, f -> {is_risky_filter.sql('f')})) AS risky"
    )
    scoped_filters = with_scope(valid_lookups).select(
        "lookup_id", "scope", "stem", risky_filter
    )
    keys = ["scope", "stem", "risky"]
    field_values = with_urlkey(captures).select(*FILTER_FIELDS).distinct()
    timed_out = match_pages(
        scoped_filters.select(*keys).distinct(), field_values
    ).filter(passes_guarded_filters("array(risky)").isNull())
    return (
        splittable_join(scoped_filters, timed_out.select(*keys).distinct(), keys)
        .select("lookup_id")
        .distinct()
    )


def _execute_lookups(
    asked: DataFrame,
    get_captures: Callable[[DataFrame], DataFrame],
    order: Sequence[str],
    apart: Sequence[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Route each query to the cheapest ranking strategy, then join the ranked rows back to its lookups."""
    array_columns = (
        "filters",
        "risky_filters",
        "collapses" if "collapses" in asked.columns else "array()",
    )
    max_exprs = (
        f"coalesce(max({expr}), 0)"
        for expr in (*(f"array_size({name})" for name in array_columns), _DEPTH_EXPR)
    )
    asked, bounds = materialize_with_metrics(asked, *max_exprs)
    prefixes, max_lookups_per_scope = _profile_lookups(asked)
    prefix_filter = reduce(or_, map(col("urlkey").startswith, prefixes), lit(False))
    search = _Search(
        get_captures(asked),
        prefix_filter,
        _LookupBounds(*bounds),
        order,
        first_by,
        apart,
    )

    remaining, span_lookups = (
        _split_by_period_count(asked)
        if max_lookups_per_scope > _PERIODS_TESTED
        else (asked, None)
    )
    join_lookups, skewed_lookups = (
        _split_by_scope_skew(remaining)
        if max_lookups_per_scope > _QUESTIONS_PAIRED
        else (remaining, None)
    )
    strategies = (
        (join_lookups, _rank_by_join),
        (skewed_lookups, _rank_by_posting_lists),
        (span_lookups, _rank_by_spans),
    )
    output_columns = ["question", "block_sizes", "rank", *apart, *order]
    rankings = [
        strategy(subset, search).selectExpr(*output_columns)
        for subset, strategy in strategies
        if subset is not None
    ]
    return _join_ranks_to_lookups(reduce(DataFrame.union, rankings), asked)


def _normalize_lookups(lookups: DataFrame) -> DataFrame:
    """Fill defaults, prepare filters and scope, and assign one ``question`` ID to lookups differing only in paging."""
    operand = (
        f"if({is_regex_filter.sql('f')}, {anchored_regex.sql('f.operand')}, f.operand)"
    )
    safe_filters = f"filter(filters, f -> NOT {is_risky_filter.sql('f')})"
    filter_columns = {
        "filters": F.expr(
            f"transform({safe_filters}, f -> struct(f.field AS field, f.op AS op, {operand} AS operand))"
        ),
        "risky_filters": F.expr(f"filter(filters, f -> {is_risky_filter.sql('f')})"),
    }
    with_defaults = lookups.fillna(
        {"max_results": DEFAULT_MAX_RESULTS, "skip_rows": 0}
    ).filter("max_results > 0")
    scoped = (
        with_scope(with_defaults)
        .filter("stem IS NOT NULL")
        .drop("url_pattern", "field_names")
    )
    return scoped.withColumns(
        {"question": fingerprint(scoped.drop(*_PAGING)), **filter_columns}
    )


def _profile_lookups(asked: DataFrame) -> tuple[list[str], int]:
    """Compute, in one pass, a few prefixes covering all requested keys and an upper bound on lookups per scope.

    Fewer sites yield longer prefixes.
    """
    stem_lengths = asked.selectExpr("stem", f"explode(array{_PREFIX_LENGTHS}) AS size")
    prefix_counts = stem_lengths.groupBy(
        "size", F.expr("left(stem, size) AS prefix")
    ).count()
    top_prefixes = top_n_per_key(
        prefix_counts, ["size"], ["-count"], _SCAN_PREFIXES + 1, "place"
    ).collect()
    excluded_lengths = {row.size for row in top_prefixes if row.place > _SCAN_PREFIXES}
    max_lookups_per_scope = max(
        (row["count"] for row in top_prefixes if row.size == _PREFIX_LENGTHS[-1]),
        default=0,
    )
    return [
        row.prefix
        for row in top_prefixes
        if row.size == max(set(_PREFIX_LENGTHS) - excluded_lengths)
    ], max_lookups_per_scope


def _split_by_scope_skew(asked: DataFrame) -> list[DataFrame | None]:
    """Split lookups into those on non-skewed and skewed scopes. An empty subset is returned as None."""
    is_skewed = (count_distinct("question") > _QUESTIONS_PAIRED).alias("is_crowded")
    skewed_scopes = asked.groupBy("scope", "stem").agg(is_skewed).filter("is_crowded")
    # With a left join, Spark can broadcast the few skewed scopes but never the lookups.
    predicates, flagged = ("is_crowded IS NULL", "is_crowded"), splittable_join(
        asked, skewed_scopes, ["scope", "stem"], "left"
    )
    flagged, counts = materialize_with_metrics(
        flagged, *(f"count_if({predicate})" for predicate in predicates)
    )
    return [
        flagged.filter(predicate).select(asked.columns) if count else None
        for predicate, count in zip(predicates, counts)
    ]


def _split_by_period_count(asked: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split off any lookups whose selection is queried over many time ranges, adding their ``selection`` column.

    Lookups with collapses are never split off, because a row's neighbours depend on the time range.
    """
    supports_spans = coalesce(*_PERIOD).isNotNull()
    if "collapses" in asked.columns:
        supports_spans &= zeroifnull(array_size("collapses")) == 0
    with_selection = asked.withColumn(
        "selection",
        when(supports_spans, fingerprint(asked.drop("question", *_PAGING, *_PERIOD))),
    )
    period_counts = (
        with_selection.filter(supports_spans)
        .groupBy("selection")
        .agg(count_distinct("question").alias("periods"))
    )
    hot_selections = period_counts.filter(col("periods") > _PERIODS_TESTED)
    if hot_selections.isEmpty():
        return asked, None
    with_selection = materialize(
        splittable_join(with_selection, hot_selections, ["selection"], "left")
    )
    skip_spans = isnull("periods")
    return with_selection.filter(skip_spans).select(
        asked.columns
    ), with_selection.filter(~skip_spans).drop("periods")


def _rank_by_join(asked: DataFrame, search: _Search) -> DataFrame:
    return _rank_with_cutoffs(_find_candidate_pages(asked, search), search)


def _rank_with_cutoffs(
    candidate_pages: DataFrame, search: _Search, size: int | None = None
) -> DataFrame:
    """Rank the ``size`` captures of the candidate pages, pruning large inputs first with sample-based cutoffs."""
    size = _count_matched_captures(candidate_pages) if size is None else size
    if size <= _RANKED_WHOLE:
        return search.ranked(_matches(candidate_pages, search, size))
    captures = search.reachable(search.captures)
    prunable_pages = candidate_pages.filter(supports_cutoff(candidate_pages))
    sample_search = search.narrowed_to(
        _prefilter_by_pages(
            captures.sample(1 / _SAMPLED_ONE_IN, seed=size),
            prunable_pages,
            search,
            size,
        )
    )
    sample_size = size // _SAMPLED_ONE_IN
    sampled_pages = maybe_matching(
        prunable_pages,
        sample_search.captures,
        ["urlkey", *search.apart],
        most_keys=sample_size,
    )
    ranked_sample = _rank_with_cutoffs(sampled_pages, sample_search, sample_size)
    pruned_pages = materialize(
        prune_by_cutoffs(candidate_pages, ranked_sample, ["question", *search.apart])
    )
    pruned_search = search.narrowed_to(
        _prefilter_by_pages(
            prune_by_periods(captures, pruned_pages),
            pruned_pages,
            search,
            min(size, pruned_pages.count()),
        )
    )
    return search.ranked(
        _matches(pruned_pages, pruned_search, pruned_search.captures.count())
    )


def _rank_by_posting_lists(asked: DataFrame, search: _Search) -> DataFrame:
    queries = _explode_crawl_ids(_distinct_queries(asked))
    captures = search.reachable(search.captures).select(*search.apart, *search.order)
    return rank_by_frontier(
        queries,
        captures,
        search.order,
        lambda pairs: search.ranked(search.selected(pairs)),
    )


def _matches(candidate_pages: DataFrame, search: _Search, size: int) -> DataFrame:
    """Join each query to the captures that match its scope, time range and filters, in ordered slices.

    Only the captures of ``candidate_pages`` (about ``size`` rows) are shuffled into slices, and each page's queries
    are replicated to its slices. This spreads hot pages across tasks and leaves the result partitioned by ``SLICE``.
    """

    def prefilter(captures: DataFrame) -> DataFrame:
        return (
            captures
            if search.is_narrowed
            else _prefilter_by_pages(captures, candidate_pages, search, size)
        )

    slices = Slices.of(search.captures, search.order, prefilter, size)
    queries = slices.replicate(candidate_pages.drop("captures", "last"))
    captures = slices.distribute(prefilter(search.captures))
    return search.selected(captures.join(queries, ["urlkey", *search.apart, SLICE]))


def _prefilter_by_pages(
    captures: DataFrame, candidate_pages: DataFrame, search: _Search, max_pages: int
) -> DataFrame:
    return maybe_matching(
        search.reachable(captures),
        candidate_pages,
        ["urlkey", *search.apart],
        most_keys=max_pages,
    )


def _count_matched_captures(candidate_pages: DataFrame) -> int:
    return (
        candidate_pages.select("urlkey", "captures")
        .distinct()
        .agg(F.sum("captures"))
        .first()[0]
        or 0
    )


def _explode_crawl_ids(queries: DataFrame) -> DataFrame:
    if "crawl_ids" not in queries.columns:
        return queries
    return queries.withColumn("crawl_id", explode("crawl_ids")).drop("crawl_ids")


def _distinct_queries(asked: DataFrame) -> DataFrame:
    """Deduplicate lookups to one row per query, with the ``depth`` and ``block_sizes`` that its lookups need."""
    return asked.groupBy(*asked.drop(*_PAGING).columns).agg(
        F.expr(f"max({_DEPTH_EXPR}) AS depth"),
        F.expr(f"collect_set({_BLOCK_BITS_EXPR}) AS block_sizes"),
    )


def _find_candidate_pages(asked: DataFrame, search: _Search) -> DataFrame:
    """Join each query to the pages that may contain a match. URL key filters are evaluated here, once per page.

    Crawl queries are restricted to crawls that contain the page, so candidate pages never outnumber captures.
    """
    crawl_aggs = (
        [collect_set("crawl_id").alias("held_in")]
        if "crawl_ids" in asked.columns
        else []
    )
    pages = (
        search.reachable(search.captures)
        .groupBy("urlkey")
        .agg(
            F.count("*").alias("captures"),
            F.min("captured_at").alias("first"),
            F.max("captured_at").alias("last"),
            *crawl_aggs,
        )
    )
    passes_key_filters = f"forall(filters, f -> f.field != 'urlkey' OR {passes_filter.sql('f', fields=('urlkey',))})"
    in_scope = match_pages(_distinct_queries(asked), pages)
    candidates = in_scope.filter(_overlaps_period("first", "last")).filter(
        f"{passes_key_filters} IS NOT FALSE"
    )
    if crawl_aggs:
        with_common_crawls = candidates.withColumn(
            "crawl_ids", array_intersect("crawl_ids", "held_in")
        ).drop("held_in")
        candidates = with_common_crawls.filter("size(crawl_ids) > 0")
    residual_filters = F.expr("filter(filters, f -> f.field != 'urlkey')")
    return _explode_crawl_ids(
        materialize(
            candidates.drop("scope", "stem", "first").withColumn(
                "filters", residual_filters
            )
        )
    )


def _overlaps_period(first: str, last: str) -> str:
    return f"(from_ts IS NULL OR {last} >= from_ts) AND (to_ts IS NULL OR {first} <= to_ts)"


def _nth_collapse_value(number: int) -> Column:
    """Return the comparison key for the collapse at index ``number``, or a unique value per row if there is none."""
    collapse_expr = f"get(collapses, {number})"
    return F.expr(
        f"if({collapse_expr} IS NULL, string({POSITION}), {collapse_value.sql(collapse_expr)})"
    )


def _rank_matches(
    sliced_matches: DataFrame,
    keys: list[str],
    order: Sequence[str],
    bounds: _LookupBounds,
    resolve_boundaries: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the top ``depth`` matches of each query with a 1-based ``rank``."""
    # Prune a row if its own slice already has enough earlier rows that are guaranteed to remain after collapsing.
    rank_in_slice = row_number().over(
        Window.partitionBy(*keys, SLICE).orderBy(IS_EDGE, *ascending(*order))
    )
    top_rows = (
        sliced_matches.withColumn("rank", rank_in_slice)
        .filter(f"{IS_EDGE} OR rank <= depth")
        .drop("rank")
    )

    if (
        bounds.depth * get_shuffle_partitions(sliced_matches.sparkSession)
        <= _MERGE_ROWS
    ):
        ranked = resolve_boundaries(top_rows.repartition(*keys)).withColumn(
            "rank", _rank(keys, order)
        )
    else:
        ranked = with_row_number(
            materialize(resolve_boundaries(top_rows).drop(SLICE)),
            order,
            "rank",
            within=keys,
        )
    return ranked.filter("rank <= depth")


def _rank_by_spans(asked: DataFrame, search: _Search) -> DataFrame:
    """Produce the same ranking as :func:`_rank_matches` without joining every query to every capture.

    Each query is rewritten as a lookup for the top rows of its selection in each span of its time range.
    """
    bounds = search.extent
    partition_by = search.apart
    order = [*search.first_by, *search.order]
    keys = ["question", *partition_by]
    span_keys = ["question", *_SPAN]
    lookup_columns = {
        "lookup_id": struct("question", "depth", "block_sizes"),
        "question": col("selection"),
        "skip_rows": lit(0).cast("bigint"),
        "max_results": col("depth"),
    }
    query_lookups = (
        _distinct_queries(asked)
        .withColumns(lookup_columns)
        .drop("selection", "depth", "block_sizes")
    )
    span_lookups = materialize(
        query_lookups.select(
            "question", *_PAGING, inline(covering_spans(*_PERIOD)).alias(*_SPAN)
        )
    )

    unbounded_lookups = query_lookups.withColumns(
        dict.fromkeys(_PERIOD, lit(None).cast("timestamp"))
    )
    candidate_pages = _find_candidate_pages(unbounded_lookups, search)
    matches = _matches(
        candidate_pages, search, _count_matched_captures(candidate_pages)
    ).withColumn(IS_EDGE, lit(False))
    span_matches = matches.select(
        "*", inline(enclosing_spans("captured_at")).alias(*_SPAN)
    )
    ranked_per_span = _rank_matches(
        maybe_matching(span_matches, span_lookups, span_keys),
        [*span_keys, *partition_by],
        order,
        bounds,
    )
    top_rows = _join_ranks_to_lookups(ranked_per_span, span_lookups, span_keys)

    query_matches = top_rows.select(
        "lookup_id.*", *matches.drop("question", "depth", "block_sizes", SLICE).columns
    )
    if bounds.depth * MAX_SPANS <= _MERGE_ROWS:
        ranked = query_matches.withColumn("rank", _rank(keys, order))
    else:
        ranked = with_row_number(materialize(query_matches), order, "rank", within=keys)
    return ranked.filter("rank <= depth")


def _rank(keys: Sequence[str], order: Sequence[str]) -> Column:
    return (
        row_number()
        .over(Window.partitionBy(*keys).orderBy(*ascending(*order)))
        .cast("bigint")
    )


def _join_ranks_to_lookups(
    ranked: DataFrame, asked: DataFrame, keys: Sequence[str] = ("question",)
) -> DataFrame:
    """Range-join ranked rows to lookups, bucketing ranks into blocks to limit join fan-out."""
    blocks = (
        f"sequence(shiftright(skip_rows, bits), shiftright({_DEPTH_EXPR} - 1, bits))"
    )
    lookup_blocks = asked.withColumn("bits", F.expr(_BLOCK_BITS_EXPR)).selectExpr(
        *keys, *_PAGING, "bits", f"explode({blocks}) AS block"
    )
    ranked_blocks = ranked.withColumn("bits", explode("block_sizes")).withColumn(
        "block", F.expr("(rank - 1) >> bits")
    )
    joined = splittable_join(ranked_blocks, lookup_blocks, [*keys, "bits", "block"])
    return joined.withColumn("row_no", F.expr("rank - skip_rows")).filter(
        "row_no BETWEEN 1 AND max_results"
    )
