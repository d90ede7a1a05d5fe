"""Readers for the crawl catalog, a JSON array with the newest crawl first."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from capturelake.functions.expression import quote
from capturelake.functions.text import strict_json
from capturelake.functions.times import parse_iso_seconds
from capturelake.session import materialize
from capturelake.sinks.tables import Table
from capturelake.sources.datasets import get_table_location, read_table
from capturelake.sources.http import Client, is_http_url

_CATALOG_SCHEMA = "pos int, crawl_id string, name string, from_ts timestamp, to_ts timestamp, is_latest boolean"
_ENTRY_SCHEMA = "id string, name string, `from` string, `to` string"
_INVALID_CATALOG_ERROR = "The newest download of the crawl catalog is empty, is not a JSON array or has no entry with an id"


def parse_catalog(fetches_df: DataFrame) -> DataFrame:
    """Parse the latest download into one row per crawl with a zero-based ``pos``, flagging the first ``is_latest``.

    Fail the job if it has no crawls: falling back to an older download would silently report the wrong latest crawl.
    """
    entries_expr = strict_json.sql("max_by(catalog_json, fetched_at)", "array<string>")
    crawls_expr = f"filter(transform(texts, text -> from_json(text, {quote(_ENTRY_SCHEMA)})), entry -> entry.id != '')"
    return (
        fetches_df.selectExpr(f"{entries_expr} AS texts")
        .selectExpr(
            f"posexplode(if(size({crawls_expr}) > 0, {crawls_expr}, raise_error({quote(_INVALID_CATALOG_ERROR)}))) AS (pos, entry)"
        )
        .selectExpr(
            "pos",
            "entry.id AS crawl_id",
            "coalesce(entry.name, '') AS name",
            f"{parse_iso_seconds.sql('entry.from')} AS from_ts",
            f"{parse_iso_seconds.sql('entry.to')} AS to_ts",
            "pos = 0 AS is_latest",
        )
    )


def read_catalog(
    spark: SparkSession, location: str, client: Client = Client()
) -> DataFrame:
    """Read the catalog from an HTTP URL, a ``.json`` file, a table of downloads or a previously loaded catalog."""
    if is_http_url(location):
        return parse_catalog(_download_catalog(spark, location, client))
    if location.endswith(".json"):
        files_df = spark.read.text(location, wholetext=True)
        return parse_catalog(
            files_df.selectExpr(
                "_metadata.file_modification_time fetched_at", "value catalog_json"
            )
        )
    catalog_table = Table(spark, location, _CATALOG_SCHEMA)
    return (
        catalog_table.read()
        if catalog_table.was_started()
        else parse_catalog(read_table(spark, location, "catalog_fetches"))
    )


def read_catalog_from_data_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog stored in a data directory."""
    return read_catalog(spark, get_table_location(data_dir, "catalog_fetches"))


def _download_catalog(spark: SparkSession, url: str, client: Client) -> DataFrame:
    """Download the catalog once and materialize it, so that all steps of a job see the same version."""

    def fetch(request: dict) -> Iterator[tuple]:
        yield request["fetched_at"], client.require(url).decode("utf-8", "replace")

    request_df = spark.sql("SELECT current_timestamp() AS fetched_at")
    return materialize(
        client.for_each(request_df, fetch, "fetched_at timestamp, catalog_json string")
    )
