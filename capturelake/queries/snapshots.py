"""Deduplication, ranking and pagination queries over the capture indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from capturelake.operators.ordering import result_pages, take_ordered
from capturelake.operators.selection import (
    has_time,
    is_success,
    url_matches,
    with_calendar,
)
from capturelake.operators.thinning import (
    collapse,
    distinct_on,
    latest_per_page,
    quota_per_crawl,
)
from capturelake.schemas import INDEX_ORDER
from capturelake.sources.datasets import load


def _load_index(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return load(spark, data_dir, "history_captures").select(
        *INDEX_ORDER, *extra_columns
    )


def first_per_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first capture for each content digest across the full history."""
    return distinct_on(_load_index(spark, data_dir), "digest").select(
        "digest", "urlkey", "captured_at", "url"
    )


def first_per_digest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first capture for each combination of content digest and status code."""
    deduplicated_df = distinct_on(
        _load_index(spark, data_dir, "statuscode"), "digest", "statuscode"
    )
    return deduplicated_df.select(
        "digest", "statuscode", "urlkey", "captured_at", "url"
    )


def first_per_key_prefix(
    spark: SparkSession, data_dir: str, prefix_length: int = 6
) -> DataFrame:
    """Return the first capture for each URL key prefix."""
    deduplicated_df = distinct_on(
        _load_index(spark, data_dir), f"urlkey:{prefix_length}"
    )
    return deduplicated_df.select(
        substring("urlkey", 1, prefix_length).alias("key_prefix"), *INDEX_ORDER
    )


def yearly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one capture per year across an entire domain."""
    domain_df = _load_index(spark, data_dir).filter(url_matches("*.portal.example"))
    return with_calendar(distinct_on(domain_df, "year")).select("year", *INDEX_ORDER)


def monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first capture per page and calendar month."""
    deduplicated_df = distinct_on(
        _load_index(spark, data_dir).filter(has_time()), "urlkey", "year", "month"
    )
    return with_calendar(deduplicated_df).select(
        "urlkey", "year", "month", "captured_at", "url", "digest"
    )


def site_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, length and digest of the first successful capture per page and year."""
    successful_df = (
        _load_index(spark, data_dir, "length", "statuscode")
        .filter(is_success() & has_time())
        .drop("statuscode")
    )
    deduplicated_df = distinct_on(successful_df, "urlkey", "year")
    return with_calendar(deduplicated_df).select(
        "urlkey", "year", "captured_at", "length", "digest"
    )


def collapse_within_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one capture per page and day, then drop consecutive duplicate digests within each page."""
    return collapse(
        _load_index(spark, data_dir), "timestamp:8", "digest", within_pages=True
    )


def collapse_index_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop consecutive duplicate digests across the whole index, including runs that cross page boundaries."""
    return collapse(_load_index(spark, data_dir), "digest")


def index_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of each 100-row result page, so clients can paginate the sorted index."""
    return result_pages(_load_index(spark, data_dir), page_size=100)


def result_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third 100-row result page for a domain, using limit and offset in index order."""
    domain_df = _load_index(spark, data_dir).filter(url_matches("*.portal.example"))
    return take_ordered(domain_df, limit=100, skip=200).select("row_no", *INDEX_ORDER)


def latest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest successful snapshots of each page."""
    successful_df = (
        _load_index(spark, data_dir, "statuscode")
        .filter(is_success() & has_time())
        .drop("statuscode")
    )
    return latest_per_page(successful_df, 5).select(
        "urlkey", "recency", "captured_at", "url", "digest"
    )


def largest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest captures in the history index."""
    known_length_df = _load_index(spark, data_dir, "length").filter(
        "length IS NOT NULL"
    )
    largest_df = take_ordered(known_length_df, 100, ["~length", *INDEX_ORDER])
    return largest_df.selectExpr("int(row_no) AS place", "length", *INDEX_ORDER)


def per_crawl_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select captures with a limit of 100 split evenly across all crawls."""
    captures_df = load(spark, data_dir, "crawl_captures")
    return quota_per_crawl(captures_df, 100).select(
        "crawl_id", "row_no", "url", "captured_at", "digest"
    )
