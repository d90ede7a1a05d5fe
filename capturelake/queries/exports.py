"""Export queries. Each one writes its output files and returns the result of reading them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from capturelake.operators.content import size_and_sha256, with_record_fields
from capturelake.operators.relational import splittable_join
from capturelake.plans import exports
from capturelake.plans.takedowns import take_down
from capturelake.session import scratch_location
from capturelake.sources.datasets import load, get_table_locations
from capturelake.sources.warc import WarcFolder, WarcTable


def export_capture_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a domain's successful captures in the latest crawl to CSV."""
    inputs = get_table_locations(data_dir, "crawl_captures", "catalog_fetches")
    return exports.export_urls(
        spark, *inputs, "*.portal.example", scratch_location(spark, "export")
    )


def export_latest_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the body of each page's latest successful snapshot and return its size and hash."""
    inputs = get_table_locations(data_dir, "history_captures", "replay_bodies")
    exported_df = exports.export_bodies(
        spark, *inputs, scratch_location(spark, "export")
    )
    summary_columns = size_and_sha256("body")
    return exported_df.withColumns(summary_columns).select(
        "urlkey", "url", "captured_at", *summary_columns
    )


def warc_subset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a domain's records to new WARC files.

    Return each record's old and new location, with its size and hash as read from the new file.
    """
    output = scratch_location(spark, "export")
    inputs = get_table_locations(data_dir, "crawl_captures", "warc_files")
    index_df = exports.export_warc_subset(spark, *inputs, "*.portal.example", output)

    summary_columns = size_and_sha256("record", name="record")
    return with_record_fields(
        index_df, WarcFolder(spark, output), **summary_columns
    ).selectExpr(
        "source_filename AS filename",
        "source_offset AS byte_offset",
        "filename AS new_filename",
        "byte_offset AS new_offset",
        "length AS new_length",
        *summary_columns,
    )


def snapshot_warc_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all stored snapshots into WARC files.

    Return each snapshot's record metadata, with its body size and hash as read from the new files.
    """
    output = scratch_location(spark, "export")
    index_df = exports.pack_snapshots(
        spark,
        *get_table_locations(data_dir, "history_captures", "replay_bodies"),
        output,
    )

    summary_columns = size_and_sha256("response.body")
    responses_df = with_record_fields(
        index_df.filter("record_type = 'response'"),
        WarcFolder(spark, output),
        **summary_columns,
    )
    return splittable_join(
        index_df,
        responses_df.select("payload_digest", *summary_columns),
        ["payload_digest"],
    ).select(
        "url",
        "captured_at",
        "record_type",
        "payload_digest",
        "refers_to_url",
        "refers_to_at",
        *summary_columns,
        "filename",
        "byte_offset",
        "length",
    )


def site_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all sites as of 2025-01-01 and return each page's file path and local and missing link target counts."""
    inputs = get_table_locations(data_dir, "history_captures", "replay_bodies")
    pages_df = exports.restore_sites(
        spark, *inputs, "2025-01-01", scratch_location(spark, "export")
    )
    return pages_df.select(
        "urlkey", "url", "captured_at", "file_path", "local_targets", "missing_targets"
    )


def archive_takedown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a takedown of a top-level domain, a host and a page, and return the remaining rows with content hashes."""
    url_patterns = ("*.invalid", "blog.portal.example/*", "portal.example/about")
    cleaned_dir = take_down(
        spark, data_dir, scratch_location(spark, "takedown"), url_patterns
    )
    warc_table = WarcTable(load(spark, cleaned_dir, "warc_files"))
    record_hash = sha2("record", 256)
    remaining_df = with_record_fields(
        load(spark, cleaned_dir, "crawl_captures"),
        warc_table,
        content_sha256=record_hash,
    ).selectExpr(
        "'crawl_captures' AS source",
        "url",
        "captured_at",
        "filename",
        "byte_offset",
        "length",
        "content_sha256",
    )
    for table_name, hash_expr in (
        ("history_captures", "NULL"),
        ("replay_bodies", "sha2(body, 256)"),
    ):
        columns = (
            f"'{table_name}' AS source",
            "url",
            "captured_at",
            f"{hash_expr} AS content_sha256",
        )
        remaining_df = remaining_df.unionByName(
            load(spark, cleaned_dir, table_name).selectExpr(*columns),
            allowMissingColumns=True,
        )
    return remaining_df
