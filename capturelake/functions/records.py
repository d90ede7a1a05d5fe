"""WARC record parsing with built-in functions, so that Spark evaluates only the fields that a query selects.

A record is a WARC header block, a blank line, an HTTP header block, a blank line and the body. Malformed records never
raise errors: a block with no terminating blank line is parsed as empty, as is everything after it.
"""

from capturelake.functions.expression import quote, sql_expression
from capturelake.functions.text import plain_number, repair_utf8

# Header block terminators, in order of precedence.
_BLANK_LINES = ("\r\n\r\n", "\n\n")
_LINE_END = quote(r"\r?\n")
_REST_OF_LINE = r"((?:[^\r\n]++|\r(?!\n))*+)"
_WARC_VERSION = quote(rf"\AWARC/{_REST_OF_LINE}")
_HTTP_VERSION = quote(r"\AHTTP/([^ \n]*+) ")
_HTTP_STATUS = quote(r"\AHTTP/[^ \n]*+ ++([0-9]{3})(?: |\r?\n|\z)")


def _bytes_before(data: str, separator: str) -> str:
    return f"octet_length(substring_index(string({data}), {quote(separator)}, 1))"


def _split_at_blank_line(data: str, slice_exprs: list[str]) -> str:
    """Select the slice expression for the highest-precedence terminator in ``data``, or empty bytes if it has none."""
    cases = (
        f"WHEN contains(string({data}), {quote(sep)}) THEN {expr}"
        for sep, expr in zip(_BLANK_LINES, slice_exprs)
    )
    return f"CASE {' '.join(cases)} WHEN {data} IS NOT NULL THEN X'' END"


@sql_expression
def before_blank_line(data: str) -> str:
    """Return the leading header block of ``data``."""
    return _split_at_blank_line(
        data,
        [f"substring({data}, 1, {_bytes_before(data, sep)})" for sep in _BLANK_LINES],
    )


@sql_expression
def after_blank_line(data: str) -> str:
    """Return all bytes after the first header block and its terminating blank line."""
    slice_exprs = [
        f"substring({data}, {_bytes_before(data, sep)} + {len(sep) + 1})"
        for sep in _BLANK_LINES
    ]
    return _split_at_blank_line(data, slice_exprs)


def _merge_duplicate_headers(headers: str) -> str:
    """Merge headers by name, in order of first occurrence. Sorting makes duplicates adjacent, avoiding quadratic time."""
    sorted_headers = f"sort_array(transform({headers}, (h, place) -> struct(h.name AS name, place, h.value AS value)))"
    group_starts = "filter(sequence(0, size(by_name)), i -> NOT get(by_name, i - 1).name <=> get(by_name, i).name)"
    values = "array_join(transform(sequence(starts[run], starts[run + 1] - 1), i -> by_name[i].value), ', ')"
    entry = f"struct(by_name[starts[run]].place, struct(by_name[starts[run]].name AS name, {values} AS value) AS entry)"
    entries = (
        f"sort_array(transform(sequence(0, size(starts) - 2), run -> {entry})).entry"
    )
    return f"transform(array({sorted_headers}), by_name -> transform(array({group_starts}), starts -> {entries})[0])[0]"


@sql_expression
def header_map(block: str) -> str:
    """Parse the ``Name: value`` lines after the first line into a map, preserving case and comma-joining duplicates."""
    lines = f"filter(split({block}, {_LINE_END}), (line, n) -> n > 0 AND contains(line, ': '))"
    header = "struct(substring_index(line, ': ', 1) AS name, substr(line, instr(line, ': ') + 2) AS value)"
    entries = f"if(size(array_distinct(headers.name)) = size(headers), headers, {_merge_duplicate_headers('headers')})"
    # The single-element array binds the parsed headers to a lambda variable, so the block is split only once.
    return f"transform(array(transform({lines}, line -> {header})), headers -> map_from_entries({entries}))[0]"


@sql_expression
def declared_length(block: str) -> str:
    """The block's ``Content-Length`` if it is plain digits, found without building the header map."""
    header_pattern = quote(rf"\nContent-Length: {_REST_OF_LINE}")
    return plain_number.sql(
        f"array_join(regexp_extract_all({block}, {header_pattern}), ', ')", "bigint"
    )


def parse_record_fields(record: str) -> list[str]:
    """Return select expressions that parse the binary column ``record``, chained through lateral column aliases.

    They produce ``warc`` (version, headers), ``response`` (body, headers, http_version) and ``http_status``.
    Columns prefixed with an underscore are intermediate results.
    """
    body_limit = (
        f"{declared_length.sql('_warc_block')} - (length(_payload) - length(_content))"
    )
    return [
        f"{before_blank_line.sql(record)} AS _warc_bytes",
        f"{after_blank_line.sql(record)} AS _payload",
        f"{before_blank_line.sql('_payload')} AS _http_bytes",
        f"{after_blank_line.sql('_payload')} AS _content",
        f"{repair_utf8.sql('_warc_bytes')} AS _warc_block",
        f"{repair_utf8.sql('_http_bytes')} AS _http_block",
        f"""struct(regexp_extract(_warc_block, {_WARC_VERSION}) AS version,
                   {header_map.sql("_warc_block")} AS headers) AS warc""",
        f"""struct(substring(_content, 1, int(least({body_limit}, length(_content)))) AS body,
                   {header_map.sql("_http_block")} AS headers,
                   regexp_extract(_http_block, {_HTTP_VERSION}) AS http_version) AS response""",
        f"int('0' || regexp_extract(_http_block, {_HTTP_STATUS})) AS http_status",
    ]
