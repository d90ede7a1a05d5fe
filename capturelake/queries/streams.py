"""Streaming queries that run until all available input in a data directory has been processed."""

from pyspark.sql import DataFrame, SparkSession

from capturelake.schemas import CRAWL_COLUMNS
from capturelake.session import scratch_location
from capturelake.sources.datasets import get_table_location
from capturelake.streaming.crawl_lines import stream_crawl_lines
from capturelake.streaming.history import (
    stream_change_alerts,
    stream_latest_snapshots,
    stream_site_counts,
)


def stream_index_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the available crawl lines and return the deduplicated captures."""
    captures_df = stream_crawl_lines(
        spark,
        get_table_location(data_dir, "crawl_lines"),
        scratch_location(spark, "crawls"),
    )
    return captures_df.select(*CRAWL_COLUMNS)


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful snapshot of each page among the captures ingested so far."""
    return stream_latest_snapshots(
        spark,
        get_table_location(data_dir, "history_captures"),
        scratch_location(spark, "latest"),
    )


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of captures, errors and bytes per site and month."""
    return stream_site_counts(
        spark,
        get_table_location(data_dir, "history_captures"),
        scratch_location(spark, "counts"),
    )


def stream_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all page content change alerts raised by incoming captures."""
    return stream_change_alerts(
        spark,
        get_table_location(data_dir, "history_captures"),
        scratch_location(spark, "alerts"),
    )
