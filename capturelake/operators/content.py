"""Join archived content to captures.

Apply these operators last, after filtering, collapsing and limiting: each remaining page or record is read exactly
once. The ``with_..._fields`` functions compute the requested fields at read time, which keeps bodies out of the join
back to the captures. If the bytes themselves are requested, they are joined as stored and decompressed afterwards.
Decompressed content is never shuffled, and with a bucketed store only the captures are shuffled.

Captures whose content is unavailable are retained with null fields and an ``error``. A field may reference earlier
fields; those with a leading underscore are intermediate values and are excluded from the output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, sha2, struct, when

from capturelake.functions.compression import (
    TOO_LARGE,
    compression_of,
    inflate_body,
    inflate_member,
)
from capturelake.functions.records import parse_record_fields
from capturelake.operators.relational import (
    join_large_deduplicated,
    splittable_join,
    with_column_once,
)
from capturelake.schemas import RECORD_KEY_COLUMNS, SNAPSHOT_KEY_COLUMNS
from capturelake.sources.bodies import BucketedBodyStore, BodyStore
from capturelake.sources.http import MISSING_SNAPSHOT_KEY_ERROR
from capturelake.sources.warc import WarcStore, WarcTable
from capturelake.sources.warc_blocks import BAD_GZIP, WarcBlockStore

NOT_STORED = "Not stored"
BAD_POINTER = "bad_pointer"
MISSING_FILE = "missing_file"

HAS_ADDRESS = "(url != '' AND captured_at IS NOT NULL) IS TRUE"
HAS_POINTER = "(filename != '' AND byte_offset >= 0 AND length >= 1) IS TRUE"


def _decompress_if_needed(body: str) -> Column:
    # Only compressed bodies are sent to Python.
    return inflate_body(when(compression_of(body).isNotNull(), col(body)))


def _is_too_large(inflated: Column) -> Column:
    return inflated["size"].isNotNull() & inflated["content"].isNull()


def decoded_body(body: str) -> Column:
    """Decompress the body once, returning it unchanged if it is uncompressed or cannot be decompressed."""
    return coalesce(_decompress_if_needed(body)["content"], col(body))


def with_decoded_bodies(bodies: DataFrame) -> DataFrame:
    """Replace ``body`` with its decoded bytes, and add ``stored_size`` and ``encoding``.

    The encoding is ``gzip`` or ``zlib`` for valid compressed bodies, ``broken`` for corrupt ones, otherwise ``plain``.
    Valid bodies too large to fit in a row once decompressed are left as stored, with the encoding ``too_large``.
    """
    compression = compression_of("body")
    inflated = _decompress_if_needed("body")
    encoding = (
        when(compression.isNull(), "plain")
        .when(inflated["size"].isNull(), "broken")
        .when(_is_too_large(inflated), TOO_LARGE)
        .otherwise(compression)
    )
    stored_size = length("body").cast("bigint")
    return bodies.withColumns(
        {"encoding": encoding, "stored_size": stored_size, "body": decoded_body("body")}
    )


def size_and_sha256(content: Column | str, name: str = "body") -> dict[str, Column]:
    """Return the ``<name>_size`` and ``<name>_sha256`` columns, used in reports instead of the raw bytes."""
    return {
        f"{name}_size": length(content).cast("bigint"),
        f"{name}_sha256": sha2(content, 256),
    }


def _public_field_names(fields: dict[str, Column]) -> list[str]:
    return [name for name in fields if not name.startswith("_")]


def _with_outcome(
    content: DataFrame, fields: dict[str, Column], *extra_columns: str
) -> DataFrame:
    """Add an ``_outcome`` struct containing the error, ``extra_columns`` and ``fields`` to fetched content."""
    for name, value in fields.items():
        content = content.withColumn(name, value)
    return with_column_once(
        content,
        "_outcome",
        struct("error", *extra_columns, *_public_field_names(fields)),
    )


def _has_binary_outcome(outcomes: DataFrame) -> bool:
    return "binary" in outcomes.schema["_outcome"].simpleString()


def _join_then_compute_outcome(
    captures: DataFrame,
    join_keys: tuple[str, ...],
    join_content: Callable[[DataFrame], DataFrame],
    with_outcome: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join content to the captures, then compute ``_outcome``, which is null where no content is stored."""
    joined = join_content(captures.select(*join_keys, struct("*").alias("_capture")))
    return with_outcome(joined).selectExpr(
        "_capture.*", "if(_is_stored, _outcome, NULL) AS _outcome"
    )


def _shuffle_join_stored(
    df: DataFrame, stored: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    return join_large_deduplicated(
        df, stored.withColumn("_is_stored", lit(True)), join_keys
    )


def _unpack_outcome(
    joined: DataFrame, error_sql: str, fields: dict[str, Column]
) -> DataFrame:
    values = {
        name: expr(f"if(({error_sql}) IS NULL, _outcome.{name}, NULL)")
        for name in _public_field_names(fields)
    }
    return joined.withColumns({**values, "error": expr(error_sql)}).drop("_outcome")


def with_snapshot_fields(
    captures: DataFrame, store: BodyStore, **fields: Column
) -> DataFrame:
    """Add ``fields`` (expressions over the decoded ``body``) and ``error`` to history captures."""

    def with_outcome(responses: DataFrame) -> DataFrame:
        error = coalesce(
            "error", when(_is_too_large(_decompress_if_needed("body")), TOO_LARGE)
        )
        return _with_outcome(
            responses.withColumns({"body": decoded_body("body"), "error": error}),
            fields,
        )

    def join_content(df: DataFrame) -> DataFrame:
        if isinstance(store, BucketedBodyStore):
            return store.attach_to(df)
        return _shuffle_join_stored(
            df, store.fetch(snapshot_keys), SNAPSHOT_KEY_COLUMNS
        )

    snapshot_keys = (
        captures.filter(HAS_ADDRESS).select(*SNAPSHOT_KEY_COLUMNS).distinct()
    )
    if _has_binary_outcome(
        _with_outcome(
            snapshot_keys.selectExpr("*", "X'' AS body", "'' AS error"), fields
        )
    ):
        joined = _join_then_compute_outcome(
            captures, SNAPSHOT_KEY_COLUMNS, join_content, with_outcome
        )
    else:
        outcomes = with_outcome(store.fetch(snapshot_keys)).select(
            *SNAPSHOT_KEY_COLUMNS, "_outcome"
        )
        joined = splittable_join(
            captures,
            outcomes.dropDuplicates(list(SNAPSHOT_KEY_COLUMNS)),
            SNAPSHOT_KEY_COLUMNS,
            "left",
        )
    error_sql = f"""CASE WHEN NOT {HAS_ADDRESS} THEN '{MISSING_SNAPSHOT_KEY_ERROR}'
                     WHEN _outcome IS NULL THEN '{NOT_STORED}'
                     ELSE _outcome.error END"""
    return _unpack_outcome(joined, error_sql, fields)


def attach_snapshots(
    captures: DataFrame, store: BodyStore, **fields: Column
) -> DataFrame:
    """Add ``response`` (body, error) and any additional ``fields`` to history captures."""
    fetched = with_snapshot_fields(captures, store, body=col("body"), **fields)
    return fetched.withColumn("response", struct("body", "error")).drop("body", "error")


def required_byte_ranges(captures: DataFrame) -> DataFrame:
    """Return one byte range per record referenced by the crawl captures.

    The longest range works for every capture of a record, because only its first gzip member is used.
    """
    return (
        captures.filter(HAS_POINTER)
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(F.max("length").alias("length"))
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``record`` into ``warc`` (version, headers), ``response`` (body, headers, http_version) and ``http_status``."""
    parsed = records.selectExpr("*", *parse_record_fields("record"))
    return parsed.select(*records.columns, "warc", "response", "http_status")


def _read_and_parse(captures: DataFrame, store: WarcStore) -> DataFrame:
    return parse_records(
        store.read(required_byte_ranges(captures)).withColumnRenamed("data", "record")
    )


def read_records(captures: DataFrame, store: WarcStore) -> DataFrame:
    """Return one parsed row per readable record referenced by the crawl captures; see :func:`parse_records`."""
    return (
        _read_and_parse(captures, store)
        .filter("error IS NULL")
        .drop("error", "member_length")
    )


def with_record_fields(
    captures: DataFrame, store: WarcStore, **fields: Column
) -> DataFrame:
    """Add ``fields`` (expressions over the columns of :func:`parse_records`) and ``error`` to captures."""

    def with_outcome(members: DataFrame) -> DataFrame:
        inflated = inflate_member("data")
        error = coalesce("error", when(_is_too_large(inflated), TOO_LARGE))
        records = members.withColumns({"record": inflated["content"], "error": error})
        return _with_outcome(parse_records(records), fields, "member_length")

    def join_content(df: DataFrame) -> DataFrame:
        ranges = required_byte_ranges(captures)
        prepared_store = (
            store.prepared_for(ranges) if isinstance(store, WarcTable) else store
        )
        if isinstance(prepared_store, WarcBlockStore):
            return prepared_store.attach_to(df)
        return _shuffle_join_stored(
            df, prepared_store.read(ranges, inflate=False), RECORD_KEY_COLUMNS
        )

    placeholder_members = captures.selectExpr(
        *RECORD_KEY_COLUMNS, "0L AS member_length", "X'' AS data", "'' AS error"
    )
    if _has_binary_outcome(with_outcome(placeholder_members)):
        joined = _join_then_compute_outcome(
            captures, RECORD_KEY_COLUMNS, join_content, with_outcome
        )
    else:
        outcomes = _with_outcome(
            _read_and_parse(captures, store), fields, "member_length"
        )
        joined = splittable_join(
            captures,
            outcomes.select(*RECORD_KEY_COLUMNS, "_outcome"),
            RECORD_KEY_COLUMNS,
            "left",
        )
    error_sql = f"""CASE WHEN NOT {HAS_POINTER} THEN '{BAD_POINTER}'
                     WHEN _outcome IS NULL THEN '{MISSING_FILE}'
                     WHEN _outcome.member_length > length THEN '{BAD_GZIP}'
                     ELSE _outcome.error END"""
    return _unpack_outcome(joined, error_sql, fields)


def readable_with_fields(
    captures: DataFrame, store: WarcStore, **fields: Column
) -> DataFrame:
    """Apply :func:`with_record_fields` and keep only captures with a readable record."""
    return (
        with_record_fields(captures, store, **fields)
        .filter("error IS NULL")
        .drop("error")
    )


def attach_records(
    captures: DataFrame, store: WarcStore, **fields: Column
) -> DataFrame:
    """Add ``warc`` (version, headers) and ``response`` (body, headers, http_version, error) from a single read."""
    fetched = with_record_fields(
        captures, store, warc=col("warc"), response=col("response"), **fields
    )
    response = struct(
        "response.body", "response.headers", "response.http_version", "error"
    )
    return fetched.withColumn("response", response).drop("error")
