"""Build WARC records from history snapshots, deduplicating identical payloads."""

import gzip

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, expr, lit, sha1, when
from pyspark.sql.types import BinaryType

from capturelake.functions.digests import sha1_to_base32
from capturelake.functions.expression import quote
from capturelake.functions.times import time_digits
from capturelake.operators.content import decoded_body
from capturelake.operators.relational import (
    first_per_key,
    join_large_deduplicated,
    maybe_matching,
    splittable_join,
)
from capturelake.schemas import SNAPSHOT_KEY_COLUMNS

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = quote("\r\n")


def plan_records(captures: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return one row per snapshot key that has a body, with the ``payload_digest`` of its decoded content.

    The earliest snapshot of each payload becomes a ``response`` record. The rest are ``revisit`` records referencing it.
    """
    key_cols = list(SNAPSHOT_KEY_COLUMNS)
    metadata = captures.groupBy(*key_cols).agg(
        expr("min(if(statuscode > 0, statuscode, NULL)) AS statuscode"),
        expr(
            "min(if(mimetype IN ('', '-', 'unk', 'warc/revisit'), NULL, mimetype)) AS mimetype"
        ),
    )
    hashes = bodies.select(
        *key_cols, sha1(decoded_body("body")).alias("sha1")
    ).dropDuplicates(key_cols)
    snapshots = (
        metadata.join(hashes, key_cols)
        .withColumn("payload_digest", sha1_to_base32("sha1"))
        .drop("sha1")
    )
    originals = first_per_key(
        snapshots.select("payload_digest", *key_cols),
        ["payload_digest"],
        ["captured_at", "url"],
    )
    original_keys = originals.selectExpr(
        "payload_digest", "struct(url, captured_at) AS first"
    )
    return splittable_join(snapshots, original_keys, ["payload_digest"]).selectExpr(
        *snapshots.columns,
        "if(first = struct(url, captured_at), 'response', 'revisit') AS record_type",
        "if(record_type = 'revisit', first.url, NULL) AS refers_to_url",
        "if(record_type = 'revisit', first.captured_at, NULL) AS refers_to_at",
    )


def with_members(planned: DataFrame, bodies: DataFrame) -> DataFrame:
    """Add a ``member`` column with the gzipped WARC record for each row from :func:`plan_records`."""
    candidate_bodies = maybe_matching(
        bodies, planned.filter("record_type = 'response'"), SNAPSHOT_KEY_COLUMNS
    )
    joined = join_large_deduplicated(
        planned,
        candidate_bodies.select(*SNAPSHOT_KEY_COLUMNS, "body"),
        SNAPSHOT_KEY_COLUMNS,
    )
    payload = when(col("record_type") == "response", decoded_body("body")).otherwise(
        lit(b"")
    )
    # Default to 200 when the index rows have no status, since the body was served successfully.
    http_header = _header_block(
        "'HTTP/1.1 ' || nvl(statuscode, 200) || ' '",
        f"'Content-Type: ' || {_escape_newlines('mimetype')}",
    )
    blocks = joined.withColumn("block", concat(http_header, payload))
    return blocks.select(
        *planned.columns,
        _gzip(concat(_warc_header(), "block", lit(b"\r\n\r\n"))).alias("member"),
    )


def _warc_header() -> Column:
    return _header_block(
        "'WARC/1.1'",
        "'WARC-Type: ' || record_type",
        f"'WARC-Record-ID: ' || {_record_id('url', 'captured_at')}",
        f"'WARC-Target-URI: ' || {_escape_newlines('url')}",
        f"'WARC-Date: ' || {_warc_date('captured_at')}",
        "'WARC-Payload-Digest: sha1:' || payload_digest",
        f"nvl2(refers_to_at, 'WARC-Profile: {_REVISIT_PROFILE}', NULL)",
        f"'WARC-Refers-To: ' || {_record_id('refers_to_url', 'refers_to_at')}",
        f"'WARC-Refers-To-Target-URI: ' || {_escape_newlines('refers_to_url')}",
        f"'WARC-Refers-To-Date: ' || {_warc_date('refers_to_at')}",
        "'Content-Type: application/http; msgtype=response'",
        "'Content-Length: ' || length(block)",
    )


def _header_block(*lines: str) -> Column:
    """Join the non-null lines with CRLF and terminate the block with a blank line."""
    return expr(f"binary(concat_ws({_CRLF}, {', '.join(lines)}, {_CRLF}))")


def _escape_newlines(text: str) -> str:
    return rf"replace(replace({text}, '\r', '%0D'), '\n', '%0A')"


def _record_id(url: str, timestamp: str) -> str:
    return (
        f"'<urn:sha256:' || sha2(unix_micros({timestamp}) || ' ' || {url}, 256) || '>'"
    )


def _warc_date(timestamp: str) -> str:
    seconds = f"regexp_replace({time_digits.sql(timestamp)}, '(....)(..)(..)(..)(..)(..)', '$1-$2-$3T$4:$5:$6')"
    fraction = f"nvl('.' || lpad(string(nullif(pmod(unix_micros({timestamp}), 1000000), 0)), 6, '0'), '')"
    return f"{seconds} || {fraction} || 'Z'"


@arrow_udf(BinaryType())
def _gzip(records: pa.Array) -> pa.Array:
    return pa.array(
        [
            gzip.compress(record, compresslevel=6, mtime=0)
            for record in records.to_pylist()
        ],
        pa.binary(),
    )
