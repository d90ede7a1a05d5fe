"""Build manifests of index requests from lookups. No requests are sent."""

from pyspark.sql import DataFrame

from capturelake.functions.requests import (
    CRAWL_SERVICE,
    HISTORY_SERVICE,
    crawl_request_query,
    crawl_request_url,
    history_request_url,
)
from capturelake.operators.crawls import with_resolved_crawls
from capturelake.operators.relational import with_column_once
from capturelake.operators.validation import (
    filter_valid_lookups,
    check_crawl_lookups,
    check_history_lookups,
)


def history_manifest(lookups: DataFrame, service: str = HISTORY_SERVICE) -> DataFrame:
    """Build one ``request_url`` per valid history lookup."""
    valid_lookups = filter_valid_lookups(check_history_lookups(lookups))
    return valid_lookups.select(
        "lookup_id", history_request_url(service).alias("request_url")
    )


def crawl_manifest(
    lookups: DataFrame, catalog: DataFrame, service: str = CRAWL_SERVICE
) -> DataFrame:
    """Build one ``request_url`` per valid crawl lookup and selected crawl."""
    valid_lookups = with_column_once(
        filter_valid_lookups(check_crawl_lookups(lookups)),
        "query",
        crawl_request_query(),
    )
    per_crawl = with_resolved_crawls(valid_lookups, catalog).selectExpr(
        "lookup_id", "query", "explode(crawl_ids) AS crawl_id"
    )
    return per_crawl.select(
        "lookup_id",
        "crawl_id",
        crawl_request_url("crawl_id", "query", service).alias("request_url"),
    )
