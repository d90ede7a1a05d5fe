"""Content-addressed storage: captures with the same indexed digest share one body, across pages and archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, sha1

from capturelake.functions.digests import is_known_digest, sha1_to_base32
from capturelake.functions.expression import quote
from capturelake.functions.requests import replay_url
from capturelake.operators.content import (
    HAS_ADDRESS,
    HAS_POINTER,
    decoded_body,
    read_records,
)
from capturelake.operators.relational import first_per_key, newest, with_column_once
from capturelake.sources.warc import WarcStore

CONTENT_REFERENCE_COLUMNS = ("archive", "url", "captured_at", "digest")

_NULL_POINTER = "struct(string(NULL) AS filename, bigint(NULL) AS byte_offset, bigint(NULL) AS length)"


def available_content(
    bodies: DataFrame, crawls: DataFrame, warcs: WarcStore
) -> DataFrame:
    """Return the computed ``digest`` and ``body`` of all decoded replay bodies and readable records, keeping duplicates."""
    combined = bodies.select(decoded_body("body").alias("body")).union(
        read_records(crawls, warcs).select("response.body")
    )
    return with_column_once(combined, "sha1", sha1("body")).select(
        sha1_to_base32("sha1").alias("digest"), "body"
    )


def content_references(history: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return the distinct captures from both archives, each with a ``source`` if any of its rows can be downloaded.

    The source is the ``filename``, ``byte_offset`` and ``length`` of a WARC record, or three nulls for a replayed page.
    """
    source_sql = (
        f"if({HAS_POINTER}, struct(filename, byte_offset, length), NULL) AS source"
    )
    combined = crawls.selectExpr(
        "'crawl' AS archive", *CONTENT_REFERENCE_COLUMNS[1:], source_sql
    ).union(
        history.selectExpr(
            "'history'",
            *CONTENT_REFERENCE_COLUMNS[1:],
            f"if({HAS_ADDRESS}, {_NULL_POINTER}, NULL)",
        )
    )
    return combined.groupBy(*CONTENT_REFERENCE_COLUMNS).agg(
        F.max("source").alias("source")
    )


def plan_downloads(
    references: DataFrame, stored: DataFrame, replay_service: str, warc_service: str
) -> DataFrame:
    """Select one reference per known digest missing from ``stored``, with its ``request_url`` and any byte range.

    The latest capture is chosen, since an archive is most likely to still serve it.
    """
    fetchable = references.filter(is_known_digest("digest") & isnotnull("source"))
    latest = first_per_key(fetchable, ["digest"], [newest(), "archive", "url"])
    page_url = replay_url.sql("url", "captured_at", replay_service)
    warc_prefix = quote(f"{warc_service.rstrip('/')}/")
    return latest.join(stored.select("digest"), "digest", "left_anti").selectExpr(
        *CONTENT_REFERENCE_COLUMNS,
        f"if(archive = 'history', {page_url}, {warc_prefix} || source.filename) AS request_url",
        "source.*",
    )
