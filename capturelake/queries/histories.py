"""Queries that track page changes over time."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from capturelake.functions.times import Instant
from capturelake.operators import forecasts, histories, page_content
from capturelake.operators.selection import with_urlkey
from capturelake.operators.survival import survival_by_cohort
from capturelake.plans.searches import index_page_words
from capturelake.session import scratch_location
from capturelake.sources.bodies import BodyTable
from capturelake.sources.datasets import load, get_table_locations

PROJECT_COUNTER_SELECTORS = {
    "stars": "#stars",
    "forks": "#forks",
    "releases": 'a[rel="releases"] span',
    "contributors": 'a[rel="contributors"] span',
}


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "history_captures")


def page_metric_history(
    spark: SparkSession,
    data_dir: str,
    url_pattern: str = "forge.example/*",
    after: Instant = "2018-01-01",
    selectors: Mapping[str, str] = PROJECT_COUNTER_SELECTORS,
) -> DataFrame:
    """Extract project page metrics over time, using one snapshot per page and year."""
    body_table = BodyTable(load(spark, data_dir, "replay_bodies"))
    return page_content.track_page_values(
        _load_history(spark, data_dir), body_table, url_pattern, selectors, after
    )


def metric_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's numeric star count and its change between consecutive tracked years."""
    growth_df = page_content.counter_growth(
        page_metric_history(spark, data_dir), "stars"
    )
    return growth_df.withColumnsRenamed({"count": "star_count", "gain": "star_gain"})


def snapshot_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines added and removed between consecutive stored snapshots of each page."""
    return page_content.line_differences(
        _load_history(spark, data_dir), load(spark, data_dir, "replay_bodies")
    )


def next_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time gap between each capture and the next capture of the same page."""
    return histories.capture_gaps(_load_history(spark, data_dir))


def page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's content versions with their validity intervals."""
    return histories.content_versions(_load_history(spark, data_dir))


def pages_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's last known state as of the start of 2015, 2020 and 2025."""
    columns = ("urlkey", "captured_at", "url", "statuscode", "digest")
    as_of_dates = ("2015-01-01", "2020-01-01", "2025-01-01")
    return histories.states_as_of(
        _load_history(spark, data_dir).select(*columns), as_of_dates
    ).select("as_of", *columns)


def nearest_history_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each crawl capture to the history snapshot of the same page with the nearest timestamp."""
    crawl_df = with_urlkey(load(spark, data_dir, "crawl_captures")).select(
        "crawl_id", "url", "captured_at", "urlkey"
    )
    return histories.nearest_captures(
        crawl_df.distinct(), _load_history(spark, data_dir)
    ).drop("urlkey")


def revisit_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each revisit record to the earlier capture that stores its content."""
    return histories.resolve_revisits(_load_history(spark, data_dir))


def dead_page_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that are no longer online, with the URL of their last successful snapshot."""
    return histories.vanished_pages(_load_history(spark, data_dir))


def page_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate of each yearly cohort of new pages, by age in years."""
    return survival_by_cohort(_load_history(spark, data_dir))


def page_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full-text index of stored snapshots, mapping each word to the pages and time ranges it appears in."""
    inputs = get_table_locations(data_dir, "history_captures", "replay_bodies")
    return index_page_words(spark, *inputs, scratch_location(spark, "words"))


def page_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a page change at each visit from 2024 onward, training on earlier visits."""
    return forecasts.forecast_changes(
        _load_history(spark, data_dir), learn_before="2024-01-01"
    )


def media_type_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the media type of new and untyped pages, training on the URLs of pages seen before 2023."""
    return forecasts.predict_media_types(
        _load_history(spark, data_dir), learn_before="2023-01-01"
    )
