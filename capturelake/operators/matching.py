"""Match a table of URL patterns against an index using an equi-join.

Each pattern has one join key (``_anchor``), the prefix shared by all URL keys it matches. Each page is exploded into
its candidate join keys: its URL key, its enclosing domains, and its prefixes at the lengths used by prefix patterns on
its site. The cost therefore scales with the number of matches rather than with patterns times pages per site.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, expr, length

from capturelake.functions.urls import (
    enclosing_domains,
    in_scope,
    names_a_url,
    pattern_scope,
    pattern_stem,
    site_of,
)
from capturelake.operators.relational import (
    first_per_key,
    newest,
    splittable_join,
    with_column_once,
)
from capturelake.operators.selection import with_urlkey

_SCOPE_COLUMNS = ["scope", "stem"]
_SCOPE_KIND = "if(scope = 'folder', 'prefix', scope)"


def with_scope(lookups: DataFrame) -> DataFrame:
    """Keep the lookups that have a ``url_pattern``, and add its ``scope`` and ``stem``."""
    scoped = lookups.filter(names_a_url("url_pattern")).withColumn(
        "scope", pattern_scope("url_pattern")
    )
    return with_column_once(scoped, "stem", pattern_stem("url_pattern"))


def match_pages(scopes: DataFrame, pages: DataFrame) -> DataFrame:
    """Join rows with a ``scope`` and ``stem`` to the rows of ``pages`` whose ``urlkey`` is in that scope."""
    prefix_lengths = (
        scopes.filter(f"{_SCOPE_KIND} = 'prefix'")
        .groupBy(site_of("stem").alias("_site"))
        .agg(collect_set(length("stem")).alias("_lengths"))
    )
    join_keys_expr = f"""concat(
        array('exact ' || urlkey),
        transform({enclosing_domains.sql("_site")}, domain -> 'domain ' || domain),
        transform(filter(coalesce(_lengths, array()), n -> n <= length(urlkey)), n -> 'prefix ' || left(urlkey, n)))"""
    keyed_pages = (
        splittable_join(
            pages.withColumn("_site", site_of("urlkey")),
            prefix_lengths,
            ["_site"],
            "left",
        )
        .withColumn("_anchor", explode(expr(join_keys_expr)))
        .drop("_site", "_lengths")
    )
    keyed_scopes = scopes.withColumn("_anchor", expr(f"{_SCOPE_KIND} || ' ' || stem"))
    return (
        splittable_join(keyed_pages, keyed_scopes, ["_anchor"])
        .filter(in_scope("urlkey", *_SCOPE_COLUMNS))
        .drop("_anchor")
    )


def count_matches(lookups: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the scope, capture and page counts, and first and last capture time for each lookup with a URL pattern."""
    scoped = with_scope(lookups.select("lookup_id", "url_pattern"))
    page_stats = (
        with_urlkey(captures)
        .groupBy("urlkey")
        .agg(
            count("*").alias("rows"),
            F.min("captured_at").alias("first"),
            F.max("captured_at").alias("last"),
        )
    )
    scope_stats = (
        match_pages(scoped.select(*_SCOPE_COLUMNS).distinct(), page_stats)
        .groupBy(*_SCOPE_COLUMNS)
        .agg(
            F.sum("rows").alias("captures"),
            count("*").alias("pages"),
            F.min("first").alias("first_at"),
            F.max("last").alias("last_at"),
        )
    )
    return splittable_join(scoped, scope_stats, _SCOPE_COLUMNS, "left").selectExpr(
        "lookup_id",
        f"{_SCOPE_KIND} AS scope",
        "coalesce(captures, 0) AS captures",
        "coalesce(pages, 0) AS pages",
        "first_at",
        "last_at",
    )


def latest_matches(lookups: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the latest matching crawl capture for each lookup with a URL pattern, or nulls if nothing matches."""
    scoped = with_scope(lookups.select("lookup_id", "url_pattern"))
    order = [newest(), "url", "filename", "byte_offset", "length"]
    latest_per_page = first_per_key(with_urlkey(captures), ["urlkey"], order)
    latest_per_scope = first_per_key(
        match_pages(scoped.select(*_SCOPE_COLUMNS).distinct(), latest_per_page),
        _SCOPE_COLUMNS,
        order,
    )
    return splittable_join(scoped, latest_per_scope, _SCOPE_COLUMNS, "left").select(
        "lookup_id", *captures.columns
    )
