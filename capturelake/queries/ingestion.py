"""Queries that ingest and merge raw index lines."""

from pyspark.sql import DataFrame, SparkSession

from capturelake.plans import ingest
from capturelake.schemas import CRAWL_COLUMNS, HISTORY_COLUMNS
from capturelake.session import scratch_location
from capturelake.sinks.published_index import PublishedIndex
from capturelake.sources.datasets import load, get_table_location, get_table_locations
from capturelake.sources.index_lines import repair_lines


def history_index_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw history index lines into typed captures."""
    captures_df = ingest.ingest_history(
        spark,
        get_table_location(data_dir, "history_lines"),
        scratch_location(spark, "history"),
    )
    return captures_df.select("line_id", *HISTORY_COLUMNS, "year", "month")


def crawl_index_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw crawl index lines into typed captures and write them partitioned by crawl."""
    captures_df = ingest.ingest_crawls(
        spark,
        get_table_location(data_dir, "crawl_lines"),
        scratch_location(spark, "crawls"),
    )
    return captures_df.select("line_id", *CRAWL_COLUMNS)


def crawl_index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a missing or unreliable crawl index using only the stored WARC files."""
    warcs_path = get_table_location(data_dir, "warc_files")
    output = scratch_location(spark, "crawls")
    return ingest.index_warc_files(
        spark, warcs_path, output, crawl_pattern="^crawls/([^/]*)/"
    ).select(*CRAWL_COLUMNS)


def crawl_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load crawls and their time ranges from the most recent catalog download, flagging the latest crawl."""
    return ingest.load_catalog(
        spark,
        get_table_location(data_dir, "catalog_fetches"),
        scratch_location(spark, "catalog"),
    )


def history_index_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new lines into the history index and return each capture with its merge action."""
    inputs = get_table_locations(data_dir, "history_captures", "history_lines")
    merged_df = ingest.merge_history_lines(
        spark, *inputs, scratch_location(spark, "history")
    )
    return merged_df.select(*HISTORY_COLUMNS, "action")


def history_range_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition the history index by key, then upsert in place, rewriting only the changed partitions."""
    (index_path, lines_path), output = get_table_locations(
        data_dir, "history_captures", "history_lines"
    ), scratch_location(spark, "ranges")
    ingest.range_history(spark, index_path, output)
    return ingest.merge_history_lines(
        spark, f"{output}/captures", lines_path, output
    ).select(*HISTORY_COLUMNS, "action")


def crawl_index_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new lines into the crawl index and return each capture with its merge action."""
    inputs = get_table_locations(data_dir, "crawl_captures", "crawl_lines")
    return ingest.merge_crawl_lines(
        spark, *inputs, scratch_location(spark, "crawls")
    ).select(*CRAWL_COLUMNS, "action")


def repair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw lines of both archives to valid UTF-8 and count the replaced bytes."""
    history_df, crawl_df = (
        load(spark, data_dir, f"{archive}_lines").selectExpr(
            f"'{archive}' AS archive", "line_id", "raw_line"
        )
        for archive in ("history", "crawl")
    )
    return repair_lines(history_df.unionByName(crawl_df)).drop("raw_line")


def history_index_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history index as sorted files, merge in the new lines, and return each line with its block."""
    (index_path, lines_path), output = get_table_locations(
        data_dir, "history_captures", "history_lines"
    ), scratch_location(spark, "cdx")
    ingest.publish_history(spark, index_path, output)
    block_index_df = ingest.update_published_history(spark, lines_path, output)
    blocks_df = block_index_df.select(
        "filename", "block_offset", "block_length", "first_key", "last_key"
    )
    return PublishedIndex(spark, output).lines(blocks_df)
