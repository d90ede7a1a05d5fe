"""Restore archived snapshots as site mirrors that can be browsed offline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr

from capturelake.functions.html import link_targets
from capturelake.functions.hyperlinks import link_url, rewrite_links
from capturelake.functions.text import repair_utf8
from capturelake.functions.times import Instant
from capturelake.functions.urls import site_of, url_key
from capturelake.operators.content import HAS_ADDRESS, with_snapshot_fields
from capturelake.operators.relational import (
    first_per_key,
    newest,
    splittable_join,
    with_column_once,
)
from capturelake.operators.selection import captured_in_period, is_success
from capturelake.schemas import SNAPSHOT_KEY_COLUMNS
from capturelake.sources.bodies import BodyTable

_IS_HTML = "mimetype <=> 'text/html'"


def restorable_pages(
    captures: DataFrame, bodies: DataFrame, as_of: Instant
) -> DataFrame:
    """Return each page's latest successful capture up to ``as_of`` that has a stored body, with its ``file_path``."""
    join_keys = list(SNAPSHOT_KEY_COLUMNS)
    eligible = captures.filter(is_success() & captured_in_period(until=as_of)).filter(
        HAS_ADDRESS
    )
    stored = splittable_join(
        eligible.select("urlkey", *join_keys, "mimetype"),
        bodies.select(*join_keys).distinct(),
        join_keys,
    )
    return first_per_key(stored, ["urlkey"], [newest(), "url", "mimetype"]).withColumn(
        "file_path", _file_path()
    )


def internal_links(pages: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return each ``href`` from a page to another ``target`` on the same site, with its ``target_path`` if restored."""
    hrefs = link_targets(repair_utf8("body"))
    parsed = with_snapshot_fields(
        pages.filter(_IS_HTML), BodyTable(bodies), hrefs=hrefs
    )
    links = parsed.select("urlkey", "url", explode("hrefs").alias("href"))
    resolved = with_column_once(
        links.withColumn("link", link_url("url", "href")), "target", url_key("link")
    )
    internal = resolved.filter(
        (col("target") != col("urlkey")) & (site_of("target") == site_of("urlkey"))
    )
    target_paths = pages.selectExpr("urlkey AS target", "file_path AS target_path")
    return splittable_join(
        internal.select("urlkey", "href", "target"), target_paths, ["target"], "left"
    )


def with_restored_content(
    pages: DataFrame, links: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Add ``content`` with links to restored pages rewritten, plus counts of local and missing link targets."""
    # Every file is one directory below its site's root.
    relative_path = "regexp_replace(target_path, '^[^/]*', '..')"
    links_by_page = links.groupBy("urlkey").agg(
        expr(
            f"collect_list(nvl2(target_path, struct(href, {relative_path} AS path), NULL)) AS rewrites"
        ),
        expr(
            "bigint(size(collect_set(nvl2(target_path, target, NULL)))) AS local_targets"
        ),
        expr(
            "bigint(size(collect_set(nvl2(target_path, NULL, target)))) AS missing_targets"
        ),
    )
    with_links = pages.join(links_by_page, "urlkey", "left").fillna(
        0, ["local_targets", "missing_targets"]
    )
    with_content = with_snapshot_fields(
        with_links, BodyTable(bodies), content=col("body")
    )
    return with_content.withColumn(
        "content", rewrite_links("content", "rewrites")
    ).drop("rewrites", "error")


def _file_path() -> Column:
    """Build a path from readable slugs and hashes, so that names are safe on any file system and never collide."""

    def slugify(text: str) -> str:
        return f"left(regexp_replace({text}, '[^a-z0-9]+', '_'), 60)"

    site = site_of.sql("urlkey")
    page_hash = "left(sha2(urlkey, 256), 32)"
    site_dir = f"""{slugify(f"array_join(reverse(split({site}, ',')), '.')")} || '_' || left(sha2({site}, 256), 32)"""
    filename = f"{slugify(f'substr(urlkey, length({site}) + 3)')} || '_' || {page_hash} || if({_IS_HTML}, '.html', '')"
    return expr(f"concat_ws('/', {site_dir}, left({page_hash}, 2), {filename})")
