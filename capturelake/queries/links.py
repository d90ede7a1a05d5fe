"""Queries over links, redirects and duplicate content across pages and sites."""

from pyspark.sql import DataFrame, SparkSession

from capturelake.operators import links
from capturelake.operators.graphs import page_rank
from capturelake.sources.datasets import load
from capturelake.sources.warc import WarcTable


def _load_crawls_and_warcs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WarcTable]:
    return load(spark, data_dir, "crawl_captures"), WarcTable(
        load(spark, data_dir, "warc_files")
    )


def site_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site-level link graph from the archived HTML of all crawls."""
    return links.site_links(*_load_crawls_and_warcs(spark, data_dir))


def site_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the site link graph to prioritize sites for archiving."""
    ranks_df = page_rank(
        site_link_graph(spark, data_dir).selectExpr(
            "from_site AS source", "to_site AS target"
        )
    )
    return ranks_df.selectExpr(
        "node AS site", "in_degree AS in_sites", "out_degree AS out_sites", "score"
    )


def link_rot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead links on crawled pages, each with a replacement snapshot."""
    return links.repair_dead_links(
        *_load_crawls_and_warcs(spark, data_dir),
        load(spark, data_dir, "history_captures")
    )


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived redirect to its final target within its crawl, reporting loops and broken chains."""
    return links.follow_redirects(*_load_crawls_and_warcs(spark, data_dir))


def mirror_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that served identical pages to detect mirrors and domain parking networks."""
    return links.mirror_groups(load(spark, data_dir, "history_captures"))
