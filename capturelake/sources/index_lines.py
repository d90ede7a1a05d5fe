"""Parse raw index lines into typed captures: CDX text for the history archive, JSON for the crawl archive.

Parsing keeps every line. Invalid lines have a non-null ``problem``, so they can be quarantined and counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from capturelake.functions.expression import quote, quote_all, sql_expression
from capturelake.functions.text import (
    index_number,
    repair_utf8,
    repaired_byte_count,
    strict_json,
)
from capturelake.functions.times import parse_time_digits
from capturelake.operators.relational import with_column_once
from capturelake.schemas import CDX_FIELDS
from capturelake.storage import SOURCE_FILE_EXPR

# Numbers may be quoted, so they are read as strings. The URL is read as a variant so non-strings can be rejected.
_CRAWL_LINE_SCHEMA = (
    "url: variant, timestamp: string, mime: string, status: string, "
    "digest: string, filename: string, offset: string, length: string"
)
_TOKEN_PATTERN = r"\S+"


def _read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines of plain or compressed text files as bytes."""
    return spark.read.text(location, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_modification_time AS received_at",
        "binary(value) AS raw_line",
        f"{SOURCE_FILE_EXPR} AS source_file",
    )


def read_history_files(
    spark: SparkSession, location: str, field_names: Sequence[str] = tuple(CDX_FIELDS)
) -> DataFrame:
    """Read CDX text files with the given ``field_names`` into the ``history_lines`` schema."""
    if unknown_fields := set(field_names) - set(CDX_FIELDS):
        raise ValueError(f"Unknown CDX fields: {', '.join(sorted(unknown_fields))}")
    return _read_lines(spark, location).withColumn(
        "field_names", lit(list(field_names))
    )


def read_crawl_files(spark: SparkSession, location: str) -> DataFrame:
    """Read JSON index files as ``crawl_lines`` from per-crawl directories named ``<id>`` or ``crawl_id=<id>``."""
    crawl_id = expr(
        "regexp_replace(split_part(source_file, '/', -2), '^crawl_id=', '')"
    )
    return _read_lines(spark, location).withColumn("crawl_id", crawl_id)


@sql_expression
def split_history_line(raw: str, field_names: str) -> str:
    """Split a CDX line into a struct of ``tokens`` and their corresponding ``fields``."""
    return f"""struct(regexp_extract_all({repair_utf8.sql(raw)}, {quote(_TOKEN_PATTERN)}, 0) AS tokens,
                      array_intersect(array({quote_all(CDX_FIELDS)}), {field_names}) AS fields)"""


def build_history_field_exprs(parts: str) -> list[str]:
    """Build select expressions for the history columns and ``problem`` from :func:`split_history_line` output."""

    def build_token_expr(field: str) -> str:
        return (
            f"get({parts}.tokens, int(array_position({parts}.fields, '{field}')) - 1)"
        )

    def build_number_expr(field: str, sql_type: str) -> str:
        return f"nvl2({build_token_expr(field)}, {index_number.sql(build_token_expr(field), sql_type)}, NULL)"

    return [
        f"{build_token_expr('urlkey')} AS urlkey",
        f"{parse_time_digits.sql(build_token_expr('timestamp'))} AS captured_at",
        f"{build_token_expr('original')} AS url",
        f"{build_token_expr('mimetype')} AS mimetype",
        f"{build_number_expr('statuscode', 'int')} AS statuscode",
        f"{build_token_expr('digest')} AS digest",
        f"{build_number_expr('length', 'bigint')} AS length",
        f"""CASE WHEN size({parts}.tokens) = 0 THEN 'blank'
                 WHEN size({parts}.tokens) < size({parts}.fields) THEN 'too_few_fields' END AS problem""",
    ]


def parse_history_lines(lines_df: DataFrame) -> DataFrame:
    """Add the history columns and ``problem`` to each line. Missing fields are null."""
    split_df = with_column_once(
        lines_df, "_parts", split_history_line("raw_line", "field_names")
    )
    return split_df.selectExpr("*", *build_history_field_exprs("_parts")).drop("_parts")


@sql_expression
def split_crawl_line(raw: str) -> str:
    """Parse a JSON line into a struct, or null if the line is not exactly one object."""
    return strict_json.sql(repair_utf8.sql(raw), f"struct<{_CRAWL_LINE_SCHEMA}>")


def build_crawl_field_exprs(entry: str) -> list[str]:
    """Build select expressions for the crawl columns and ``problem``.

    ``entry`` is the result of applying :func:`split_crawl_line` to the ``raw_line`` column.
    """
    url_expr = f"if(schema_of_variant({entry}.url) = 'STRING', string({entry}.url), '')"
    return [
        f"{url_expr} AS url",
        f"{parse_time_digits.sql(f'{entry}.timestamp')} AS captured_at",
        f"coalesce({entry}.mime, '') AS mimetype",
        f"{index_number.sql(f'{entry}.status', 'int')} AS statuscode",
        f"coalesce({entry}.digest, '') AS digest",
        f"coalesce({entry}.filename, '') AS filename",
        f"{index_number.sql(f'{entry}.offset', 'bigint')} AS byte_offset",
        f"{index_number.sql(f'{entry}.length', 'bigint')} AS length",
        f"""CASE WHEN substring(raw_line, 1, 1) != binary('{{') THEN 'not_an_object'
                 WHEN {entry} IS NULL THEN 'malformed_json'
                 WHEN {url_expr} = '' THEN 'no_url' END AS problem""",
    ]


def parse_crawl_lines(lines_df: DataFrame) -> DataFrame:
    """Add the crawl columns and ``problem`` to each line. Missing keys default to ``''`` or 0."""
    split_df = with_column_once(lines_df, "_parts", split_crawl_line("raw_line"))
    return split_df.selectExpr("*", *build_crawl_field_exprs("_parts")).drop("_parts")


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that parsed into a valid capture."""
    return parsed_df.filter("problem IS NULL").drop(
        "problem", "raw_line", "field_names", "source_file"
    )


def skipped(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines in their raw form, with their ``problem``."""
    source_columns = [
        name
        for name in ("crawl_id", "field_names", "source_file")
        if name in parsed_df.columns
    ]
    return parsed_df.filter("problem IS NOT NULL").select(
        "line_id", "received_at", *source_columns, "raw_line", "problem"
    )


def repair_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``clean_line`` (``raw_line`` repaired to valid UTF-8) and ``bad_bytes`` (the number of bytes replaced)."""
    repaired_df = lines_df.withColumn("clean_line", repair_utf8("raw_line"))
    bad_bytes_expr = f"if(binary(clean_line) = raw_line, 0, {repaired_byte_count.sql('raw_line', 'clean_line')})"
    return repaired_df.withColumn("bad_bytes", expr(bad_bytes_expr))
