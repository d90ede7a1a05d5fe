"""Queries that fetch, decode and inspect page bodies and WARC records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, length, map_entries, sort_array

from capturelake.functions.html import select_texts
from capturelake.functions.requests import REPLAY_SERVICE, WARC_SERVICE
from capturelake.operators import content, page_content
from capturelake.operators.content import size_and_sha256
from capturelake.operators.crawls import select_crawls
from capturelake.operators.downloads import download_outcomes
from capturelake.operators.selection import (
    in_years,
    is_html_page,
    is_success,
    on_host,
    url_matches,
    with_urlkey,
)
from capturelake.operators.warc_files import list_members
from capturelake.plans import downloads, stores
from capturelake.schemas import RECORD_KEY_COLUMNS, SNAPSHOT_KEY_COLUMNS
from capturelake.session import scratch_location
from capturelake.sinks.tables import overwrite_table
from capturelake.sources.bodies import BodyTable
from capturelake.sources.catalog import read_catalog_from_data_dir
from capturelake.sources.datasets import (
    load,
    get_table_locations,
    repartition_small_input,
)
from capturelake.sources.http import DEFAULT_TIMEOUT_SECONDS
from capturelake.sources.warc import WarcTable

PAGE_SELECTORS = {
    "title": "title",
    "heading": "article h1",
    "first_link": "nav a",
    "advert": 'div[class="ad"]',
    "footer": "footer",
}

_CRAWL_CAPTURE_KEYS = ("crawl_id", "url", "captured_at")
_VERSION_COLUMNS = ("warc.version AS warc_version", "response.http_version")
_FETCH_RESULT_COLUMNS = ("body_size", "body_sha256", "response.error")
_BODY_SIZE = "bigint(length(response.body))"


def _load_crawls_and_warcs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WarcTable]:
    return load(spark, data_dir, "crawl_captures"), WarcTable(
        load(spark, data_dir, "warc_files")
    )


def decode_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding of each stored body and the size and hash of its decoded content."""
    decoded_df = content.with_decoded_bodies(load(spark, data_dir, "replay_bodies"))
    # Deduplicate after dropping the body so that only the summary columns are shuffled.
    return decoded_df.withColumns(size_and_sha256("body")).drop("body").distinct()


def snapshot_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history capture with the size and hash of its archived body, or the fetch error."""
    inputs = get_table_locations(data_dir, "history_captures", "replay_bodies")
    fetched_df = downloads.fetch_snapshots(
        spark, *inputs, scratch_location(spark, "snapshots")
    )
    return fetched_df.select("urlkey", *SNAPSHOT_KEY_COLUMNS, *_FETCH_RESULT_COLUMNS)


def bucketed_snapshot_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bucketed body store and read it in place, returning the same rows as ``snapshot_fetch``."""
    (index_path, bodies_path), output = get_table_locations(
        data_dir, "history_captures", "replay_bodies"
    ), scratch_location(spark, "store")
    stores.store_bodies(spark, bodies_path, output)
    fetched_df = downloads.fetch_snapshots(
        spark, index_path, f"{output}/bodies", output
    )
    return fetched_df.select("urlkey", *SNAPSHOT_KEY_COLUMNS, *_FETCH_RESULT_COLUMNS)


def historic_snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display URL, date and body size of successful snapshots from 1997, 2000, 2010 and 2020."""
    year_filter = (
        in_years(1997, 1997)
        | in_years(2000, 2000)
        | in_years(2010, 2010)
        | in_years(2020, 2020)
    )
    snapshots_df = load(spark, data_dir, "history_captures").filter(
        is_success() & year_filter
    )
    body_table = BodyTable(
        load(spark, data_dir, "replay_bodies").filter(year_filter), selective=False
    )
    sizes_df = content.with_snapshot_fields(
        snapshots_df, body_table, size_bytes=length("body").cast("bigint")
    )
    return page_content.with_display_columns(sizes_df).select(
        "year", "display_url", "captured_at", "capture_date", "size_bytes"
    )


def fetch_retry_outcomes(
    spark: SparkSession, data_dir: str, timeout: int = DEFAULT_TIMEOUT_SECONDS
) -> DataFrame:
    """Return the final outcome of each logged download under the retry and timeout policy."""
    return download_outcomes(load(spark, data_dir, "fetch_attempts"), timeout)


def resume_snapshot_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful captures whose body is still missing and whose download can be retried."""
    inputs = get_table_locations(
        data_dir, "history_captures", "replay_bodies", "fetch_attempts"
    )
    return downloads.plan_remaining_downloads(
        spark, *inputs, scratch_location(spark, "remaining")
    )


def live_content_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download a blog's snapshots and a domain's records in the latest crawl, using recorded service responses."""
    output, (recordings_path,) = scratch_location(
        spark, "downloads"
    ), get_table_locations(data_dir, "content_answers")
    latest_crawl_df = with_urlkey(
        select_crawls(
            load(spark, data_dir, "crawl_captures"),
            read_catalog_from_data_dir(spark, data_dir),
        )
    )
    overwrite_table(
        load(spark, data_dir, "history_captures").filter(
            on_host("blog.portal.example")
        ),
        f"{output}/pages",
    )
    overwrite_table(
        latest_crawl_df.filter(url_matches("*.portal.example")), f"{output}/records"
    )

    history_df = downloads.fetch_snapshots(
        spark,
        f"{output}/pages",
        REPLAY_SERVICE,
        f"{output}/history",
        recordings=recordings_path,
    )
    crawl_df = downloads.fetch_records(
        spark,
        f"{output}/records",
        WARC_SERVICE,
        f"{output}/crawl",
        recordings=recordings_path,
    )
    columns = (*SNAPSHOT_KEY_COLUMNS, *_FETCH_RESULT_COLUMNS)
    return history_df.selectExpr("'history' AS archive", *columns).union(
        crawl_df.selectExpr("'crawl'", *columns)
    )


def warc_range_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl capture with a summary of the WARC record in its byte range, or the read error."""
    inputs = get_table_locations(data_dir, "crawl_captures", "warc_files")
    fetched_df = downloads.fetch_records(
        spark, *inputs, scratch_location(spark, "records")
    )
    return fetched_df.selectExpr(
        *_CRAWL_CAPTURE_KEYS, "record_size", *_VERSION_COLUMNS, *_FETCH_RESULT_COLUMNS
    )


def warc_block_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a WARC block store and read it in place, returning the same rows as ``warc_range_fetch``."""
    (index_path, warcs_path), output = get_table_locations(
        data_dir, "crawl_captures", "warc_files"
    ), scratch_location(spark, "store")
    stores.store_warc_blocks(spark, warcs_path, output)
    fetched_df = downloads.fetch_records(spark, index_path, f"{output}/blocks", output)
    return fetched_df.selectExpr(
        *_CRAWL_CAPTURE_KEYS, "record_size", *_VERSION_COLUMNS, *_FETCH_RESULT_COLUMNS
    )


def shared_content_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a content store shared by both archives and report whether each capture is in it or needs downloading."""
    inputs = get_table_locations(
        data_dir, "history_captures", "replay_bodies", "crawl_captures", "warc_files"
    )
    return stores.store_shared_content(spark, *inputs, scratch_location(spark, "store"))


def warc_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the WARC and HTTP versions, HTTP status, body size and body hash of each readable record."""
    summary_columns = size_and_sha256("response.body")
    records_df = content.read_records(
        *_load_crawls_and_warcs(spark, data_dir)
    ).withColumns(summary_columns)
    return records_df.selectExpr(
        *RECORD_KEY_COLUMNS, *_VERSION_COLUMNS, "http_status", *summary_columns
    )


def header_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the WARC and HTTP headers of each readable record into one row per header."""
    records_df = content.read_records(*_load_crawls_and_warcs(spark, data_dir))
    unpivot_expr = (
        "stack(2, 'warc', warc.headers, 'http', response.headers) AS (block, headers)"
    )
    header_blocks_df = records_df.selectExpr(*RECORD_KEY_COLUMNS, unpivot_expr)
    return header_blocks_df.selectExpr(
        *RECORD_KEY_COLUMNS, "block", "explode(headers) AS (header_name, header_value)"
    )


def header_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, names and values of each readable record's HTTP headers, sorted by header name."""
    records_df = content.read_records(*_load_crawls_and_warcs(spark, data_dir))
    return records_df.withColumn(
        "sorted", sort_array(map_entries("response.headers"))
    ).selectExpr(
        *RECORD_KEY_COLUMNS,
        "size(sorted) AS header_count",
        "sorted.key AS header_names",
        "sorted.value AS header_values",
    )


def response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten selected WARC and HTTP fields of each readable crawl capture into top-level columns."""
    fields = {
        "warc_version": col("warc.version"),
        "record_id": expr("warc.headers['WARC-Record-ID']"),
        "http_version": col("response.http_version"),
        "content_type": expr("response.headers['Content-Type']"),
        "content_length": expr("response.headers['Content-Length']"),
        "body_size": expr(_BODY_SIZE),
    }
    return content.readable_with_fields(
        *_load_crawls_and_warcs(spark, data_dir), **fields
    ).select(*_CRAWL_CAPTURE_KEYS, *fields)


def content_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful crawl captures served as HTML with a body larger than 1000 bytes.

    The actual content type and body size are only available from the WARC record.
    """
    captures_df, warc_table = _load_crawls_and_warcs(spark, data_dir)
    fields = {
        "content_type": expr("response.headers['Content-Type']"),
        "body_size": expr(_BODY_SIZE),
    }
    readable_df = content.readable_with_fields(
        captures_df.filter(is_success()), warc_table, **fields
    )
    return readable_df.filter(
        "contains(content_type, 'text/html') AND body_size > 1000"
    ).select(*_CRAWL_CAPTURE_KEYS, *fields)


def body_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the actual body sizes of successful HTML captures per crawl."""
    captures_df, warc_table = _load_crawls_and_warcs(spark, data_dir)
    sizes_df = content.with_record_fields(
        captures_df.filter(is_html_page()), warc_table, size=expr(_BODY_SIZE)
    )
    return sizes_df.groupBy("crawl_id").agg(
        count("*").alias("captures"),
        count("size").alias("readable"),
        avg("size").alias("avg_size"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
    )


def warc_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records in all stored WARC files, including unindexed records and corrupt byte ranges."""
    captures_df, warc_table = _load_crawls_and_warcs(spark, data_dir)
    return list_members(warc_table, captures_df)


def digest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captures from both archives whose stored content does not match their digest."""
    body_table = BodyTable(load(spark, data_dir, "replay_bodies"), selective=False)
    history_df = load(spark, data_dir, "history_captures")
    return page_content.digest_mismatches(
        history_df, body_table, *_load_crawls_and_warcs(spark, data_dir)
    )


def extract_html_fields(
    spark: SparkSession, data_dir: str, selectors: Mapping[str, str] = PAGE_SELECTORS
) -> DataFrame:
    """Extract one text column per CSS selector from each page.

    The default selectors match the title, heading, first link, advert and footer.
    """
    pages_df = repartition_small_input(load(spark, data_dir, "pages"), "page_id")
    return pages_df.select(
        "page_id", select_texts("html", selectors).alias("texts")
    ).select("page_id", "texts.*")
