"""Export capture lists, page bodies, WARC records and whole sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from capturelake.operators.content import required_byte_ranges, with_snapshot_fields
from capturelake.operators.crawls import select_crawls
from capturelake.operators.restoring import (
    internal_links,
    restorable_pages,
    with_restored_content,
)
from capturelake.operators.selection import is_success, url_matches, with_urlkey
from capturelake.operators.thinning import latest_snapshots
from capturelake.operators.warc_records import plan_records, with_members
from capturelake.schemas import SNAPSHOT_KEY_COLUMNS
from capturelake.session import materialize
from capturelake.sinks.files import (
    WARC_FILE_BYTES,
    read_csv,
    write_body_files,
    write_csv,
    write_named_files,
    write_warc_files,
)
from capturelake.sinks.tables import overwrite_table
from capturelake.sources.catalog import read_catalog
from capturelake.sources.datasets import read_table
from capturelake.sources.http import Client
from capturelake.sources.stores import open_bodies, open_warcs


def export_urls(
    spark: SparkSession, index: str, catalog: str, url_pattern: str, output: str
) -> DataFrame:
    """Write the URL and timestamp of the latest crawl's successful captures matching a pattern to ``urls``, as CSV."""
    latest_crawl = select_crawls(
        read_table(spark, index, "crawl_captures"), read_catalog(spark, catalog)
    )
    urls = (
        with_urlkey(latest_crawl)
        .filter(is_success() & url_matches(url_pattern))
        .select("url", "captured_at")
    )
    write_csv(urls, f"{output}/urls")
    return read_csv(spark, f"{output}/urls", urls.schema)


def export_bodies(
    spark: SparkSession,
    index: str,
    bodies: str,
    output: str,
    as_files: bool = False,
    client: Client = Client(),
) -> DataFrame:
    """Write the decoded body of every page's latest successful snapshot to ``bodies``; list failures in ``missing``.

    With ``as_files``, each body is also saved as a separate file, and the ``files`` table records its path.
    """
    captures = read_table(spark, index, "history_captures").select(
        "urlkey", "url", "captured_at", "statuscode"
    )
    pages = materialize(latest_snapshots(captures).drop("statuscode"))
    fetched = with_snapshot_fields(
        pages, open_bodies(spark, bodies, client), body=col("body")
    )
    exported = overwrite_table(
        fetched.filter("error IS NULL").drop("error"), f"{output}/bodies"
    )
    overwrite_table(pages.join(exported, "urlkey", "left_anti"), f"{output}/missing")
    if as_files:
        overwrite_table(write_body_files(exported, output), f"{output}/files")
    return exported


def export_warc_subset(
    spark: SparkSession,
    index: str,
    warcs: str,
    url_pattern: str,
    output: str,
    file_bytes: int = WARC_FILE_BYTES,
    client: Client = Client(),
) -> DataFrame:
    """Copy the distinct readable records matching a pattern into new WARC files, listed in the ``index`` table."""
    captures = with_urlkey(read_table(spark, index, "crawl_captures")).filter(
        url_matches(url_pattern)
    )
    members = open_warcs(spark, warcs, client).read(
        materialize(required_byte_ranges(captures)), inflate=False
    )
    readable = members.filter("error IS NULL").selectExpr(
        "filename AS source_filename",
        "byte_offset AS source_offset",
        "member_length",
        "data AS member",
    )
    warc_index = write_warc_files(
        materialize(readable), ["source_filename", "source_offset"], output, file_bytes
    )
    return overwrite_table(warc_index, f"{output}/index")


def pack_snapshots(
    spark: SparkSession,
    index: str,
    bodies: str,
    output: str,
    file_bytes: int = WARC_FILE_BYTES,
) -> DataFrame:
    """Pack stored history snapshots into WARC files, listed in the ``index`` table.

    Each distinct payload is stored in one response record; duplicates become revisit records that reference it.
    """
    stored_bodies = read_table(spark, bodies, "replay_bodies")
    planned = materialize(
        plan_records(read_table(spark, index, "history_captures"), stored_bodies)
    )
    members = materialize(
        with_members(planned, stored_bodies).withColumn(
            "member_length", length("member")
        )
    )
    return overwrite_table(
        write_warc_files(members, SNAPSHOT_KEY_COLUMNS, output, file_bytes),
        f"{output}/index",
    )


def restore_sites(
    spark: SparkSession,
    index: str,
    bodies: str,
    moment: str,
    output: str,
    url_pattern: str = "",
    as_files: bool = False,
) -> DataFrame:
    """Restore all sites, or the URLs matching ``url_pattern``, as of ``moment`` into ``pages`` for offline browsing.

    Internal links are rewritten to point to the restored files, and links to pages that could not be restored are
    listed in ``missing``. With ``as_files``, the pages are also saved under ``sites``, in one directory per site.
    """
    captures = read_table(spark, index, "history_captures")
    stored_bodies = read_table(spark, bodies, "replay_bodies")
    selected = captures.filter(url_matches(url_pattern)) if url_pattern else captures
    pages = materialize(restorable_pages(selected, stored_bodies, moment))
    links = materialize(internal_links(pages, stored_bodies))
    overwrite_table(
        links.filter("target_path IS NULL").select("urlkey", "target").distinct(),
        f"{output}/missing",
    )
    restored = overwrite_table(
        with_restored_content(pages, links, stored_bodies), f"{output}/pages"
    )
    if as_files:
        write_named_files(restored.filter("content IS NOT NULL"), f"{output}/sites")
    return restored
