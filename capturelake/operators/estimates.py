"""Approximate aggregations that scan the index once and shuffle only mergeable sketches."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from capturelake.functions.digests import is_known_digest
from capturelake.functions.times import utc_year
from capturelake.operators.crawls import sorted_crawl_ids
from capturelake.operators.selection import has_time, with_urlkey

# Sketches with 2^14 entries estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
# Maximum quantile rank error, as a fraction of the row count.
_RANK_ERROR = 0.001
# Per-task sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 64


def distinct_counts_by_year(captures: DataFrame) -> DataFrame:
    """Count ``captures`` exactly and estimate distinct ``pages`` and ``contents``, per year and for ``all`` years."""
    content_hash = when(is_known_digest("digest"), xxhash64("digest"))
    yearly_sketches = (
        captures.filter(has_time())
        .groupBy(utc_year("captured_at").alias("year"))
        .agg(
            count("*").alias("captures"),
            hll_sketch_agg(xxhash64("urlkey"), _SKETCH_BITS).alias("pages"),
            hll_sketch_agg(content_hash, _SKETCH_BITS).alias("contents"),
        )
    )
    period_sketches = yearly_sketches.withColumn(
        "period", expr("explode(array(string(year), 'all'))")
    )
    return period_sketches.groupBy("period").agg(
        F.sum("captures").alias("captures"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("pages", "contents")
        ),
    )


def length_quantiles(captures: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Count ``captures`` with a known length per media type, and add one column per approximate length quantile."""
    estimates = percentile_approx(
        "length", list(quantiles.values()), math.ceil(1 / _RANK_ERROR)
    )
    stats = (
        captures.filter("length > 0")
        .groupBy("mimetype")
        .agg(count("*").alias("captures"), estimates.alias("at"))
    )
    return stats.select(
        "mimetype",
        "captures",
        *(col("at")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def frequent_digests(captures: DataFrame, share: float) -> DataFrame:
    """Find heavy-hitter digests among the rows with a known digest.

    Returns every digest with a frequency of at least ``share``, and none below half of that. The sketch's count
    error is at most ``3.5 / max_tracked`` of the rows, which is kept under a quarter of ``share``.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError(f"The share must lie between 0.0001 and 1: {share}")
    max_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    with_digest = captures.filter(is_known_digest("digest")).withColumn(
        "group", spark_partition_id() % _MERGE_GROUPS
    )
    partial_sketches = with_digest.groupBy("group").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(digest, {max_tracked}) AS sketch"),
    )
    # approx_top_k_combine fails on empty partitions, so use a single partition and a constant grouping key.
    merged = (
        partial_sketches.repartition(1)
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
    )
    candidates = merged.selectExpr(
        "rows", f"inline(approx_top_k_estimate(sketch, {top_k})) AS (digest, captures)"
    )
    return candidates.filter(col("captures") >= col("rows") * 0.75 * share).drop("rows")


def crawl_overlaps(captures: DataFrame) -> DataFrame:
    """Estimate the distinct page count (``union_pages``) and Jaccard similarity (``overlap``) of each pair of crawls.

    Pairs are built from one sketch per crawl, which avoids a page-level join.
    """
    pages = with_urlkey(captures).filter("urlkey IS NOT NULL")
    sketches = pages.groupBy("crawl_id").agg(
        theta_sketch_agg(xxhash64("urlkey"), _SKETCH_BITS).alias("sketch")
    )
    exploded = sketches.withColumn("crawls", sorted_crawl_ids(captures)).withColumn(
        "other", explode("crawls")
    )
    pairs = exploded.groupBy(
        least("crawl_id", "other").alias("crawl_a"),
        greatest("crawl_id", "other").alias("crawl_b"),
    ).agg(
        count("*").alias("sides"),
        theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "union_pages"
        ),
        theta_sketch_estimate(theta_intersection_agg("sketch")).alias("shared_pages"),
    )
    return pairs.filter("sides = 2").selectExpr(
        "crawl_a",
        "crawl_b",
        "union_pages",
        "least(shared_pages / union_pages, 1D) AS overlap",
    )
