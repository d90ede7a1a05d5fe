"""Reporting queries over the indexes: counts, listings and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, regexp_extract, sequence

from capturelake.functions.times import utc_year
from capturelake.functions.urls import site_of
from capturelake.operators import comparison, estimates
from capturelake.operators.endpoints import endpoint_inventory
from capturelake.operators.ordering import take_ordered
from capturelake.operators.relational import newest, splittable_join
from capturelake.operators.selection import has_time, in_years, is_success, url_matches
from capturelake.sources.datasets import load


def counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful captures per page and year."""
    successful_df = load(spark, data_dir, "history_captures").filter(is_success())
    return successful_df.groupBy("urlkey", utc_year("captured_at").alias("year")).agg(
        count("*").alias("snapshot_count")
    )


def capture_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's captures by status code and media type, alongside the crawl total."""
    captures_df = load(spark, data_dir, "crawl_captures")
    counts_df = captures_df.groupBy("crawl_id", "statuscode", "mimetype").agg(
        count("*").alias("captures")
    )
    totals_df = counts_df.groupBy("crawl_id").agg(
        F.sum("captures").alias("crawl_total")
    )
    return splittable_join(counts_df, totals_df, ["crawl_id"])


def distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, unnormalized hosts captured successfully under the top-level domain ``test``."""
    filtered_df = load(spark, data_dir, "history_captures").filter(
        is_success() & url_matches("*.test")
    )
    return filtered_df.select(
        regexp_extract("url", "https?://([^/]+)", 1).alias("domain")
    ).distinct()


def archived_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's distinct URLs that were archived successfully from 2020 to 2024."""
    filtered_df = load(spark, data_dir, "history_captures").filter(
        is_success() & in_years(2020, 2024)
    )
    return filtered_df.select(site_of("urlkey").alias("site"), "url").distinct()


def recent_capture_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 100 most recent successful captures by media type."""
    successful_df = load(spark, data_dir, "history_captures").filter(
        is_success() & has_time()
    )
    recent_df = take_ordered(
        successful_df, 100, [newest(), "urlkey", "url", "mimetype"]
    )
    return recent_df.groupBy("mimetype").agg(count("*").alias("captures"))


def capture_pairs(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Return the Cartesian product of the first ``size`` HTTP 200 and first ``size`` HTTP 404 crawl captures by URL.

    Both sides are limited before an equi-join on row number, so the result has at most ``size ** 2`` rows.
    """
    if not 1 <= size <= 1000:
        raise ValueError(
            f"From 1 to 1000 captures of each kind can be paired, not {size}"
        )
    captures_df = load(spark, data_dir, "crawl_captures")

    def take_by_status(status_code: int, prefix: str) -> DataFrame:
        limited_df = take_ordered(
            captures_df.filter(col("statuscode") == status_code), size, ["url"]
        )
        return limited_df.selectExpr(
            f"int(row_no) AS {prefix}_no", f"url AS {prefix}_url"
        )

    exploded_df = take_by_status(200, "ok").withColumn(
        "missing_no", explode(sequence(lit(1), lit(size)))
    )
    return exploded_df.join(take_by_status(404, "missing"), "missing_no").select(
        *exploded_df.columns, "missing_url"
    )


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the page coverage of the two archives per site."""
    history_df = load(spark, data_dir, "history_captures")
    crawl_df = load(spark, data_dir, "crawl_captures")
    return comparison.coverage_by_site(history_df, crawl_df)


def crawl_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages added, removed and changed per site between consecutive crawls."""
    return comparison.churn_by_site(load(spark, data_dir, "crawl_captures"))


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages and content digests in the history index, per year and overall."""
    return estimates.distinct_counts_by_year(load(spark, data_dir, "history_captures"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 record lengths per media type, for planning download volume."""
    return estimates.length_quantiles(
        load(spark, data_dir, "history_captures"), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_frequent_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which digests occur in at least 0.2% of captures, such as default error pages and parked domains."""
    return estimates.frequent_digests(
        load(spark, data_dir, "history_captures"), share=0.002
    )


def approx_crawl_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise page overlap between crawls, to help choose those that add the most coverage."""
    return estimates.crawl_overlaps(load(spark, data_dir, "crawl_captures"))


def site_endpoint_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's URLs from both archives into path templates, with their parameters and a working example."""
    return endpoint_inventory(
        load(spark, data_dir, "history_captures"),
        load(spark, data_dir, "crawl_captures"),
    )
