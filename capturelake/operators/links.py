"""Link extraction, redirect resolution and mirror detection for archived pages and sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from capturelake.functions.digests import is_known_digest
from capturelake.functions.html import link_targets
from capturelake.functions.hyperlinks import link_url
from capturelake.functions.requests import REPLAY_SERVICE, replay_url
from capturelake.functions.urls import resolve_url, site_of, url_key
from capturelake.operators.content import readable_with_fields
from capturelake.operators.graphs import resolve_chains, connected_components
from capturelake.operators.histories import nearest_captures, vanished_pages
from capturelake.operators.relational import (
    first_per_key,
    maybe_matching,
    splittable_join,
    with_column_once,
)
from capturelake.operators.selection import (
    has_time,
    is_html_page,
    is_success,
    with_urlkey,
)
from capturelake.schemas import RECORD_KEY_COLUMNS
from capturelake.session import materialize
from capturelake.sources.warc import WarcStore

REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def page_links(captures: DataFrame, store: WarcStore) -> DataFrame:
    """Extract distinct absolute links from archived HTML pages as ``source`` and ``target`` URL keys."""
    pages = (
        captures.filter(is_html_page())
        .select("url", *RECORD_KEY_COLUMNS, "length")
        .distinct()
    )
    hrefs = F.filter(
        link_targets("response.body"), lambda href: href.rlike("(?i)^(https?:)?//")
    )
    parsed = readable_with_fields(pages, store, hrefs=hrefs)
    links = with_urlkey(parsed.filter("size(hrefs) > 0")).selectExpr(
        "urlkey AS source", "explode(hrefs) AS href"
    )
    absolute_links = links.withColumn(
        "href", expr("if(startswith(href, '//'), 'https:' || href, href)")
    )
    return (
        with_column_once(absolute_links, "target", url_key("href"))
        .select("source", "target")
        .dropna()
        .distinct()
    )


def site_links(captures: DataFrame, store: WarcStore) -> DataFrame:
    """Count distinct page ``links`` per source and target site, excluding links within a site."""
    site_edges = page_links(captures, store).select(
        site_of("source").alias("from_site"), site_of("target").alias("to_site")
    )
    return (
        site_edges.filter("from_site != to_site")
        .groupBy("from_site", "to_site")
        .agg(count("*").alias("links"))
    )


def repair_dead_links(
    captures: DataFrame,
    store: WarcStore,
    history: DataFrame,
    service: str = REPLAY_SERVICE,
) -> DataFrame:
    """Find absolute and relative links in crawled pages whose targets are gone according to ``history``.

    Each link is returned with the successful snapshot of its target nearest to when the link was first seen.
    """
    grouped_pages = captures.filter(is_html_page() & has_time()).groupBy(
        "url", *RECORD_KEY_COLUMNS, "length"
    )
    first_seen = grouped_pages.agg(F.min("captured_at").alias("captured_at"))
    parsed = readable_with_fields(
        first_seen, store, hrefs=link_targets("response.body")
    )
    hrefs = with_urlkey(parsed).selectExpr(
        "urlkey AS from_urlkey", "url", "captured_at", "explode(hrefs) AS href"
    )
    links = with_column_once(
        hrefs.withColumn("link", link_url("url", "href")), "urlkey", url_key("link")
    )

    gone_pages = materialize(vanished_pages(history).select("urlkey", "gone_since"))
    candidate_links = maybe_matching(
        links.filter("urlkey != from_urlkey"), gone_pages, ["urlkey"]
    ).groupBy("from_urlkey", "urlkey")
    dead_links = splittable_join(
        candidate_links.agg(F.min("captured_at").alias("captured_at")),
        gone_pages,
        ["urlkey"],
    )
    return nearest_captures(
        dead_links, maybe_matching(history.filter(is_success()), gone_pages, ["urlkey"])
    ).selectExpr(
        "from_urlkey",
        "urlkey AS to_urlkey",
        "captured_at AS linked_at",
        "gone_since",
        "nearest_at AS snapshot_at",
        f"{replay_url.sql('nearest_url', 'nearest_at', service)} AS replay_url",
    )


def follow_redirects(captures: DataFrame, store: WarcStore) -> DataFrame:
    """Resolve each redirecting page in a crawl to its final target, following any number of hops.

    The ``outcome`` is ``resolved`` if the chain ends at a non-redirecting page, ``dangling`` if it ends at a page
    missing from the crawl, or ``loop``. Each page is represented by its earliest readable capture.
    """
    location = expr(
        "coalesce(response.headers['Location'], response.headers['location'])"
    )
    readable = with_urlkey(
        readable_with_fields(captures, store, location=location)
    ).filter("urlkey IS NOT NULL")
    order = ["captured_at", "url", *RECORD_KEY_COLUMNS, "statuscode"]
    earliest = first_per_key(
        readable.select("crawl_id", "urlkey", "location", *order),
        ["crawl_id", "urlkey"],
        order,
    )
    redirect_location = when(
        col("statuscode").isin(*REDIRECT_STATUSES), col("location")
    )
    resolved = earliest.withColumns(
        {
            "redirects": redirect_location.isNotNull(),
            "location": resolve_url(col("url"), redirect_location),
        }
    )
    target = url_key("location").alias("target")
    pages = materialize(
        resolved.select("crawl_id", "urlkey", "statuscode", "redirects", target)
    )

    edges = pages.filter("redirects").selectExpr("crawl_id", "urlkey AS node", "target")
    final_pages = pages.selectExpr(
        "crawl_id", "urlkey AS target", "statuscode AS final_status", "true AS held"
    )
    destinations = splittable_join(
        resolve_chains(edges, within=["crawl_id"]),
        final_pages,
        ["crawl_id", "target"],
        "left",
    )
    return destinations.selectExpr(
        "crawl_id",
        "node AS urlkey",
        "CASE WHEN hops IS NULL THEN 'loop' WHEN held THEN 'resolved' ELSE 'dangling' END AS outcome",
        "target AS final_urlkey",
        "int(hops) AS hops",
        "final_status",
    )


def mirror_groups(captures: DataFrame) -> DataFrame:
    """Group sites into connected components, where two sites are connected if they served an identical HTML page.

    For each digest, sites get an edge only to the lexicographically smallest site. This keeps the edge count linear
    rather than quadratic when many sites serve the same boilerplate page.
    """
    pages = captures.filter(is_html_page() & is_known_digest("digest"))
    site_digests = pages.select(site_of("urlkey").alias("site"), "digest").distinct()
    shared_digests = (
        site_digests.groupBy("digest")
        .agg(F.min("site").alias("least"), count("*").alias("sites"))
        .filter("sites > 1")
    )
    edges = splittable_join(site_digests, shared_digests, ["digest"]).selectExpr(
        "site AS source", "least AS target"
    )

    members = connected_components(edges).selectExpr(
        "node AS site", "component AS group_site"
    )
    group_sizes = members.groupBy("group_site").agg(count("*").alias("group_size"))
    sites = pages.select(site_of("urlkey").alias("site")).distinct()
    return sites.join(
        splittable_join(members, group_sizes, ["group_site"]), "site", "left"
    ).selectExpr(
        "site",
        "coalesce(group_site, site) AS group_site",
        "coalesce(group_size, 1) AS group_size",
    )
