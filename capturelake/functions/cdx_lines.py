"""Serialize captures to the lines of a sorted CDX file, and parse them back.

A line contains the URL key, 14-digit timestamp, URL, MIME type, status, digest and length, separated by single spaces.
Its *head* is the first three fields, which uniquely identify a capture. Heads sort in the same order as full lines.
"""

from functools import reduce

from capturelake.functions.expression import quote, sql_expression
from capturelake.functions.times import parse_time_digits, time_digits

_WHITESPACE = r"\s"


@sql_expression
def as_field(text: str) -> str:
    """Format a value as a CDX field, percent-encoding ASCII whitespace. Null and empty values become ``-``."""
    encoded = reduce(
        lambda acc, code: f"replace({acc}, char({code}), '%{code:02X}')",
        b"\t\n\v\f\r ",
        text,
    )
    return f"CASE WHEN {text} RLIKE {quote(_WHITESPACE)} THEN {encoded} WHEN {text} != '' THEN {text} ELSE '-' END"


@sql_expression
def line_head(urlkey: str = "urlkey") -> str:
    """Build the head of a capture's CDX line, using ``urlkey`` as its key."""
    fields = as_field.sql(urlkey), time_digits.sql("captured_at"), as_field.sql("url")
    return f"make_valid_utf8(concat_ws(' ', {', '.join(fields)}, ''))"


@sql_expression
def cdx_line() -> str:
    """Format a capture as a CDX line. Requires a key, URL and timestamp; a status or length of 0 becomes ``-``."""
    status, length = (
        f"if({name} != 0, string({name}), '-')" for name in ("statuscode", "length")
    )
    values = as_field.sql("mimetype"), status, as_field.sql("digest"), length
    return f"{line_head.sql()} || make_valid_utf8(concat_ws(' ', {', '.join(values)}))"


@sql_expression
def head_of(line: str) -> str:
    """Extract the first three fields of a CDX line, including the trailing space."""
    return f"substring_index({line}, ' ', 3) || ' '"


def parse_cdx_line(line: str) -> list[str]:
    """Return select expressions that parse a line into history columns. ``-`` is a null MIME type or digest, or a 0."""
    key, timestamp, url, mimetype, status, digest, length = (
        f"split({line}, ' ')[{index}]" for index in range(7)
    )
    return [
        f"{key} AS urlkey",
        f"{parse_time_digits.sql(timestamp)} AS captured_at",
        f"{url} AS url",
        f"nullif({mimetype}, '-') AS mimetype",
        f"coalesce(try_cast({status} AS int), 0) AS statuscode",
        f"nullif({digest}, '-') AS digest",
        f"coalesce(try_cast({length} AS bigint), 0) AS length",
    ]


@sql_expression
def line_prefixes(scope: str, stem: str) -> str:
    """Return three prefixes, possibly repeated. A line is in scope if and only if it starts with one of them."""
    suffixes = {
        "exact": (" ", " ", " "),
        "domain": (")", ",", ":"),
        "prefix": ("", "", ""),
        "folder": (" ", "/", "/"),
    }
    prefixes = {
        name: ", ".join(f"{stem} || {quote(suffix)}" for suffix in values)
        for name, values in suffixes.items()
    }
    cases = (
        f"WHEN '{name}' THEN array({prefixes_sql})"
        for name, prefixes_sql in prefixes.items()
    )
    return f"CASE if({scope} = 'folder' AND endswith({stem}, '/'), 'prefix', {scope}) {' '.join(cases)} END"
