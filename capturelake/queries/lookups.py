"""User lookups against the indexes, submitted as table rows or as SQL."""

from pyspark.sql import DataFrame, SparkSession

from capturelake.functions.requests import CRAWL_SERVICE, HISTORY_SERVICE
from capturelake.operators.content import size_and_sha256
from capturelake.operators.crawls import crawls_in_period
from capturelake.operators.matching import count_matches
from capturelake.plans import harvests, lookups
from capturelake.plans.sql_functions import register_data_folder
from capturelake.session import scratch_location
from capturelake.sources.catalog import read_catalog_from_data_dir
from capturelake.sources.datasets import load, get_table_location, get_table_locations

_HISTORY_INPUTS = ("history_lookups", "history_captures")
_CRAWL_INPUTS = ("crawl_lookups", "crawl_captures", "catalog_fetches")


def lookup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lookups for both archives and return each one's rejection reason, or null if it is valid."""
    inputs = get_table_locations(data_dir, "history_lookups", "crawl_lookups")
    validated_df = lookups.validate_lookups(
        spark, *inputs, scratch_location(spark, "lookups")
    )
    return validated_df.select("archive", "lookup_id", "problem")


def lookup_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches in the history index for each lookup's URL pattern."""
    return count_matches(
        load(spark, data_dir, "history_lookups"),
        load(spark, data_dir, "history_captures"),
    )


def crawls_for_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawls that overlap each crawl lookup's time range."""
    catalog = read_catalog_from_data_dir(spark, data_dir)
    return crawls_in_period(load(spark, data_dir, "crawl_lookups"), catalog).select(
        "lookup_id", "crawl_id"
    )


def history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index request for each valid history lookup."""
    inputs = get_table_locations(data_dir, "history_lookups")
    return lookups.write_history_requests(
        spark, *inputs, scratch_location(spark, "requests")
    )


def crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one index request per valid crawl lookup and selected crawl."""
    inputs = get_table_locations(data_dir, "crawl_lookups", "catalog_fetches")
    return lookups.write_crawl_requests(
        spark, *inputs, scratch_location(spark, "requests")
    )


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all history lookups."""
    return lookups.look_up_history(
        spark,
        *get_table_locations(data_dir, *_HISTORY_INPUTS),
        scratch_location(spark, "answers"),
    )


def crawl_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all crawl lookups."""
    return lookups.look_up_crawls(
        spark,
        *get_table_locations(data_dir, *_CRAWL_INPUTS),
        scratch_location(spark, "answers"),
    )


def live_index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all lookups against the index services of both archives, using recorded responses."""
    output = scratch_location(spark, "answers")
    recordings_path = get_table_location(data_dir, "index_answers")
    history_inputs = get_table_location(data_dir, "history_lookups"), HISTORY_SERVICE
    crawl_inputs = (
        *get_table_locations(data_dir, "crawl_lookups", "catalog_fetches"),
        CRAWL_SERVICE,
    )
    history_df = lookups.look_up_history_live(
        spark, *history_inputs, f"{output}/history", recordings=recordings_path
    )
    crawl_df = lookups.look_up_crawls_live(
        spark, *crawl_inputs, f"{output}/crawl", recordings=recordings_path
    )
    return history_df.selectExpr("'history' AS archive", "*").unionByName(
        crawl_df.selectExpr("'crawl' AS archive", "*"), allowMissingColumns=True
    )


def history_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync remote captures missing from the local history index and return the outcome of each download."""
    inputs = get_table_locations(data_dir, *_HISTORY_INPUTS)
    output = scratch_location(spark, "sync")
    index_recordings_path, content_recordings_path = get_table_locations(
        data_dir, "index_answers", "content_answers"
    )
    synced_df = lookups.sync_history(
        spark,
        *inputs,
        output,
        index_recordings=index_recordings_path,
        content_recordings=content_recordings_path,
    )
    return synced_df.selectExpr(
        "url",
        "captured_at",
        "lookups",
        "tries AS attempts",
        "body_size",
        "body_sha256",
        "error",
    )


def history_index_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through recorded history service responses and return each lookup's progress and resume point."""
    lookups_path, recordings_path = get_table_locations(
        data_dir, "history_lookups", "index_answers"
    )
    return harvests.harvest_history(
        spark,
        lookups_path,
        scratch_location(spark, "harvest"),
        recordings=recordings_path,
    )


def lookup_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookups that request content from either archive and return the results with body size and hash."""
    output = scratch_location(spark, "content")
    history_inputs = get_table_locations(data_dir, *_HISTORY_INPUTS, "replay_bodies")
    history_df = lookups.look_up_history_content(
        spark, *history_inputs, f"{output}/history"
    )
    crawl_df = lookups.look_up_crawl_content(
        spark,
        *get_table_locations(data_dir, *_CRAWL_INPUTS, "warc_files"),
        f"{output}/crawl",
    )

    common_columns = ("row_no", "url", "captured_at", "response.body", "response.error")
    combined_df = history_df.selectExpr(
        "'history' AS archive", "lookup_id", "string(NULL) AS crawl_id", *common_columns
    ).unionByName(
        crawl_df.selectExpr(
            "'crawl' AS archive", "lookup_id", "crawl_id", *common_columns
        )
    )
    summary_columns = size_and_sha256("body")
    return combined_df.withColumns(summary_columns).select(
        *combined_df.drop("body", "error").columns, *summary_columns, "error"
    )


def latest_record_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the most recent matching record in the latest crawl for each crawl lookup's URL pattern."""
    inputs = get_table_locations(data_dir, *_CRAWL_INPUTS, "warc_files")
    records_df = lookups.download_latest_records(
        spark, *inputs, scratch_location(spark, "records")
    )
    summary_columns = size_and_sha256("record", name="record")
    return records_df.withColumns(summary_columns).select(
        "lookup_id", "url", "captured_at", *summary_columns, "error"
    )


def sql_table_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union a page's yearly history snapshots with a domain's captures in the latest crawl, in one SQL statement."""
    register_data_folder(spark, data_dir)
    return spark.sql("""
        SELECT 'history' AS archive, url, captured_at, statuscode, bigint(length(response.body)) AS body_size
        FROM history_index(url_pattern => 'portal.example/about', collapse => 'timestamp:4', max_results => 25)
        UNION ALL
        SELECT 'crawl', url, captured_at, statuscode, length(response.body)
        FROM crawl_index(url_pattern => '*.portal.example')
        """)


def sql_filtered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union three SQL table function calls that use filters, collapses and an offset, including their request URLs."""
    register_data_folder(spark, data_dir)
    columns = "url, captured_at, statuscode, request_url"
    common_args = (
        "debug => true, field_names => array('url', 'timestamp', 'statuscode')"
    )
    return spark.sql(rf"""
        SELECT 'missing' AS call_name, {columns}
        FROM history_index('*.example', filters => array(('statuscode', 'eq', '404')), max_results => 10, {common_args})
        UNION ALL
        SELECT 'versions', {columns}
        FROM history_index(
            '*.portal.example',
            filters => array(('statuscode', 'regex', '(200|301|302)'), ('mimetype', 'ne', 'application/pdf'),
                             ('urlkey', 'not_regex', r'.*\?.*')),
            collapses => array('timestamp:8', 'digest'), skip_rows => 50, max_results => 1000000000, {common_args})
        UNION ALL
        SELECT 'crawled', {columns}
        FROM crawl_index(
            '*.example',
            filters => array(('statuscode', 'ne', '404'), ('mimetype', 'regex', 'text/.*'),
                             ('url', 'not_regex', '.*/docs/.*')),
            max_results => 1000000000, {common_args})
        """)
