"""Scan entire WARC files, either to validate them against an index or to build one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from capturelake.functions.compression import TOO_LARGE
from capturelake.functions.digests import sha1_to_base32
from capturelake.functions.expression import quote
from capturelake.functions.times import parse_iso_seconds
from capturelake.operators.content import parse_records
from capturelake.schemas import RECORD_KEY_COLUMNS
from capturelake.sources.warc import BAD_GZIP, WarcFolder, WarcTable


def list_members(files: WarcTable | WarcFolder, captures: DataFrame) -> DataFrame:
    """List each gzip member's byte range, size and record type, with ``broken`` and ``indexed`` flags."""
    members = parse_records(files.scan()).selectExpr(
        *RECORD_KEY_COLUMNS,
        "length",
        "record_size",
        "warc.headers['WARC-Type'] AS record_type",
        "record_size IS NULL AS broken",
    )
    indexed = (
        captures.select(*RECORD_KEY_COLUMNS).distinct().withColumn("indexed", lit(True))
    )
    return members.join(indexed, list(RECORD_KEY_COLUMNS), "left").fillna(
        False, "indexed"
    )


def describe_ranges(files: WarcTable | WarcFolder) -> DataFrame:
    """Return byte ranges that fully cover the files, each with its record's index fields or a ``problem`` code."""
    content_type = "get(map_values(map_filter(response.headers, (name, value) -> lower(name) = 'content-type')), 0)"
    index_fields = f"""struct(
        warc.headers['WARC-Type'] AS record_type,
        warc.headers['WARC-Target-URI'] AS url,
        warc.headers['WARC-Date'] AS written_at,
        lower(trim(substring_index(coalesce({content_type}, ''), ';', 1))) AS mimetype,
        sha1(response.body) AS sha1,
        CASE WHEN record_size IS NULL THEN '{BAD_GZIP}' WHEN record IS NULL THEN '{TOO_LARGE}' END AS problem)"""
    records = parse_records(files.scan(past_damage=True))
    return records.selectExpr(
        *RECORD_KEY_COLUMNS, "length", "http_status", f"inline(array({index_fields}))"
    )


def unreadable_ranges(ranges: DataFrame) -> DataFrame:
    """Return the ranges from :func:`describe_ranges` that could not be read and may contain records."""
    return ranges.filter("problem IS NOT NULL").select(
        *RECORD_KEY_COLUMNS, "length", "problem"
    )


def index_responses(ranges: DataFrame, crawl_pattern: str) -> DataFrame:
    """Build one crawl capture for each response record from :func:`describe_ranges` that has a URL.

    The crawl ID is the first group of ``crawl_pattern`` in the filename. As in any crawl index, missing text is ``''``.
    """
    return ranges.filter("record_type = 'response' AND url != ''").selectExpr(
        "url",
        f"{parse_iso_seconds.sql('written_at')} AS captured_at",
        "mimetype",
        "http_status AS statuscode",
        f"{sha1_to_base32.sql('sha1')} AS digest",
        *RECORD_KEY_COLUMNS,
        "length",
        f"regexp_extract(filename, {quote(crawl_pattern)}) AS crawl_id",
    )
