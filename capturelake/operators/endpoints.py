"""Summarize each site's URLs as path templates, such as ``/users/{id}/posts``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when

from capturelake.operators.relational import group_by_hashed, newest, sort_key
from capturelake.operators.selection import is_success, with_urlkey


def endpoint_inventory(history: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return query parameters, page count, first and last capture times and a successful example URL per endpoint.

    An endpoint is a ``site`` and ``template``: a path with every segment that contains a digit replaced by ``{id}``.
    Captures are pre-aggregated by page.
    """
    columns = ("urlkey", "url", "captured_at", "statuscode")
    captures = (
        history.select(*columns)
        .union(with_urlkey(crawls).select(*columns))
        .filter("contains(urlkey, ')')")
    )
    example = when(is_success(), struct(sort_key(newest()).alias("age"), "url"))
    pages = group_by_hashed(captures, ["urlkey"]).agg(
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
        F.min(example).alias("example"),
    )
    param_names = (
        "transform(split(get(parts, 1), '&'), part -> substring_index(part, '=', 1))"
    )
    parsed = pages.selectExpr(
        "*", "split(substr(urlkey, instr(urlkey, ')') + 1), '[?]', 2) AS parts"
    ).selectExpr(
        "*",
        "substring_index(urlkey, ')', 1) AS site",
        "regexp_replace(parts[0], '(?<![^/])[^/0-9]*+[0-9][^/]*+', '{id}') AS template",
        f"posexplode_outer({param_names}) AS (place, name)",
    )
    return parsed.groupBy("site", "template").agg(
        expr("sort_array(collect_set(nullif(name, ''))) AS parameters"),
        expr("count_if(zeroifnull(place) = 0) AS pages"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("example")["url"].alias("example_url"),
    )
