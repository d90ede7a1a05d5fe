"""Queries that scan captures and filter them by URL, time, status code, media type and crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from capturelake.functions.patterns import contains_regex, glob, like, matches_regex
from capturelake.functions.urls import site_of, without_scheme
from capturelake.operators.comparison import combine_archives
from capturelake.operators.crawls import select_crawls
from capturelake.operators.selection import (
    captured_in_period,
    is_html_page,
    is_success,
    on_host,
    status_category,
    url_matches,
    with_calendar,
    with_urlkey,
)
from capturelake.schemas import CRAWL_COLUMNS, HISTORY_COLUMNS, INDEX_ORDER
from capturelake.sources.catalog import read_catalog_from_data_dir
from capturelake.sources.datasets import load

_CRAWL_SUMMARY_COLUMNS = ("crawl_id", "url", "captured_at", "statuscode")


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "history_captures").select(*HISTORY_COLUMNS)


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all history captures with year, month and 14-digit timestamp columns, without reading any content."""
    columns = (
        "url",
        "captured_at",
        "urlkey",
        "mimetype",
        "statuscode",
        "digest",
        "length",
    )
    return with_calendar(_load_history(spark, data_dir).select(*columns))


def latest_crawl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures of the first crawl listed in the catalog, the default when no crawl or time range is set."""
    catalog = read_catalog_from_data_dir(spark, data_dir)
    return select_crawls(load(spark, data_dir, "crawl_captures"), catalog).select(
        *CRAWL_COLUMNS
    )


def crawl_period_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crawl captures from May to October 2024, using the catalog to prune crawls outside that range."""
    catalog = read_catalog_from_data_dir(spark, data_dir)
    captures_df = load(spark, data_dir, "crawl_captures")
    return select_crawls(
        captures_df, catalog, since="2024-05-01", until="2024-10-31T23:59:59"
    ).select(*CRAWL_COLUMNS)


def canonical_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical URL key and site of each distinct URL in the ``crawl_captures`` and ``pages`` tables."""
    urls_df = (
        load(spark, data_dir, "crawl_captures")
        .select("url")
        .union(load(spark, data_dir, "pages").select("url"))
    )
    return with_urlkey(urls_df.dropna().distinct()).withColumn(
        "site", site_of("urlkey")
    )


def url_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captures of one page, matched by canonical URL, after the start of 2018 and up to the start of 2025."""
    url_filter = url_matches("https://www.Portal.example/about/")
    return _load_history(spark, data_dir).filter(
        url_filter & captured_in_period(after="2018-01-01", until="2025-01-01")
    )


def url_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful captures under a URL path prefix, excluding PDF files."""
    prefix_filter = url_matches("portal.example/docs/*")
    return _load_history(spark, data_dir).filter(
        prefix_filter & is_success() & (col("mimetype") != "application/pdf")
    )


def url_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful HTML captures of a domain and its subdomains from two crawls selected by ID."""
    captures_df = select_crawls(
        load(spark, data_dir, "crawl_captures"),
        crawl_ids=["CRAWL-2024-31", "CRAWL-2024-44"],
    )
    return (
        with_urlkey(captures_df)
        .filter(is_html_page() & url_matches("*.portal.example"))
        .select(*CRAWL_COLUMNS)
    )


def url_host_one_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captures of one host, excluding subdomains and URLs more than one path level deep."""
    return _load_history(spark, data_dir).filter(
        on_host("portal.example") & ~like("url", "%://%/%/%")
    )


def url_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crawl captures of HTML files under any ``docs`` directory, which no host or prefix filter can express."""
    predicate = like(without_scheme("url"), "%/docs/%.htm_")
    return (
        load(spark, data_dir, "crawl_captures")
        .filter(predicate)
        .select(*_CRAWL_SUMMARY_COLUMNS)
    )


def url_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crawl captures of home pages whose URL has no ``www`` label."""
    predicate = matches_regex("url", "https?://[^/]+/") & ~matches_regex(
        "url", r".*://www[0-9]*\..*"
    )
    return (
        load(spark, data_dir, "crawl_captures")
        .filter(predicate)
        .select(*_CRAWL_SUMMARY_COLUMNS)
    )


def urlkey_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captures of application pages for numbered job postings, excluding query-string URLs and test postings."""
    urlkey = col("urlkey")
    predicate = (
        urlkey.endswith("apply")
        & contains_regex(urlkey, "/jobs/[^/]*[0-9]")
        & ~urlkey.contains("?")
        & ~glob(urlkey, "*/test-*")
    )
    return _load_history(spark, data_dir).filter(predicate).select(*INDEX_ORDER)


def status_type_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HTML, plain text and JSON captures with status 200, 301 or 302."""
    mimetype_filter = col("mimetype").isin(
        "text/html", "text/plain", "application/json"
    )
    return _load_history(spark, data_dir).filter(
        col("statuscode").isin(200, 301, 302) & mimetype_filter
    )


def media_type_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captures with a 2xx status and a text-based media type other than HTML."""
    is_text = like("mimetype", "text/%") | matches_regex(
        "mimetype", r"application/(.*\+)?(xml|json)"
    )
    predicate = (
        col("statuscode").between(200, 299) & ~like("mimetype", "%html%") & is_text
    )
    return _load_history(spark, data_dir).filter(predicate)


def status_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each crawl capture's status as success, error or other."""
    return load(spark, data_dir, "crawl_captures").select(
        *_CRAWL_SUMMARY_COLUMNS, status_category().alias("status_category")
    )


def union_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the 404 captures and plain HTTP captures of all crawls; a capture matching both filters appears twice."""
    captures_df = load(spark, data_dir, "crawl_captures")
    not_found_df = captures_df.filter("statuscode = 404").selectExpr(
        "'missing' AS selection", *_CRAWL_SUMMARY_COLUMNS
    )
    plain_http_df = captures_df.filter("startswith(url, 'http://')").selectExpr(
        "'plain_http' AS selection", *_CRAWL_SUMMARY_COLUMNS
    )
    return not_found_df.unionByName(plain_http_df)


def union_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the captures of both archives into a single DataFrame."""
    return combine_archives(
        load(spark, data_dir, "history_captures"),
        load(spark, data_dir, "crawl_captures"),
    )
