"""Compare coverage between the two archives and measure churn between consecutive crawls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, min_by, when

from capturelake.functions.digests import is_known_digest
from capturelake.functions.urls import site_of
from capturelake.operators.crawls import sorted_crawl_ids
from capturelake.operators.relational import group_by_hashed, newest, sort_key
from capturelake.operators.selection import is_success, with_urlkey
from capturelake.schemas import HISTORY_COLUMNS


def combine_archives(history: DataFrame, crawls: DataFrame) -> DataFrame:
    """Union both archives on their shared columns, adding ``archive`` and ``crawl_id`` (null for history rows)."""
    return history.selectExpr(
        "'history' AS archive", "string(NULL) AS crawl_id", *HISTORY_COLUMNS
    ).unionByName(
        with_urlkey(crawls).selectExpr(
            "'crawl' AS archive", "crawl_id", *HISTORY_COLUMNS
        )
    )


def coverage_by_site(history: DataFrame, crawls: DataFrame) -> DataFrame:
    """Count the pages per site that appear only in the history, only in the crawls, or in both."""
    pages = (
        combine_archives(history, crawls)
        .filter("urlkey IS NOT NULL")
        .groupBy("urlkey")
        .agg(
            expr("any(archive = 'history') AS in_history"),
            expr("any(archive = 'crawl') AS in_crawls"),
        )
    )
    return pages.groupBy(site_of("urlkey").alias("site")).agg(
        expr("count_if(NOT in_crawls) AS history_only"),
        expr("count_if(NOT in_history) AS crawl_only"),
        expr("count_if(in_history AND in_crawls) AS in_both"),
    )


def churn_by_site(captures: DataFrame) -> DataFrame:
    """Count pages ``added``, ``dropped``, ``changed`` and ``unchanged`` since the previous crawl, per crawl and site.

    Each capture is exploded into two comparisons, for its own crawl and the next, which avoids a self-join.
    """
    pages = with_urlkey(
        captures.filter(is_success() & is_known_digest("digest"))
    ).filter("urlkey IS NOT NULL")
    with_crawl_index = pages.withColumn(
        "crawls", sorted_crawl_ids(captures)
    ).selectExpr("*", "int(array_position(crawls, crawl_id)) - 1 AS place")
    crawl_pairs_expr = """inline(array(
        struct(crawl_id AS later_crawl, get(crawls, place - 1) AS previous_crawl_id),
        struct(get(crawls, place + 1) AS later_crawl, crawl_id AS previous_crawl_id)))"""
    exploded = with_crawl_index.selectExpr(
        "urlkey", "crawl_id", "captured_at", "digest", crawl_pairs_expr
    )

    def latest_digest(crawl_column: str) -> Column:
        return min_by(
            "digest",
            when(col("crawl_id") == col(crawl_column), sort_key(newest(), "digest")),
        )

    crawl_pair_columns = ["later_crawl", "previous_crawl_id"]
    digests = group_by_hashed(
        exploded.dropna(subset=crawl_pair_columns), ["urlkey", *crawl_pair_columns]
    ).agg(
        latest_digest("later_crawl").alias("now"),
        latest_digest("previous_crawl_id").alias("before"),
    )
    return digests.groupBy(
        expr("later_crawl AS crawl_id"),
        site_of("urlkey").alias("site"),
        "previous_crawl_id",
    ).agg(
        expr("count_if(before IS NULL) AS added"),
        expr("count_if(now IS NULL) AS dropped"),
        expr("count_if(now != before) AS changed"),
        expr("count_if(now = before) AS unchanged"),
    )
