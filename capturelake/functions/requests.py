"""Build request URLs for archive index and replay services."""

from capturelake.functions.expression import quote, quote_all, sql_expression
from capturelake.functions.times import time_digits
from capturelake.schemas import CDX_FIELDS

HISTORY_SERVICE = "https://history.example/search"
CRAWL_SERVICE = "https://index.example"
REPLAY_SERVICE = "https://history.example/web"
WARC_SERVICE = "https://data.example"

DEFAULT_MAX_RESULTS = 100

# History API fields in request order, mapped to the columns that depend on them.
_HISTORY_FIELDS = {
    "urlkey": ("urlkey",),
    "timestamp": ("timestamp", "year", "month", "response"),
    "original": ("url", "response"),
    "mimetype": ("mimetype",),
    "statuscode": ("statuscode",),
    "digest": ("digest",),
    "length": ("length",),
}
# Field names and filter operators, mapped to their crawl index API equivalents.
_CRAWL_FIELDS = {"mimetype": "mime", "statuscode": "status"}
_CRAWL_FILTER_OPERATORS = {"eq": "=", "ne": "!", "regex": "~", "not_regex": "!~"}


def _map_values(value: str, mapping: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN {quote(source)} THEN {quote(target)}"
        for source, target in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {value} END"


def _build_query_string(*params: str) -> str:
    """Join query parameters, or arrays of them, with ``&``, skipping nulls."""
    return f"concat_ws('&', {', '.join(params)})"


def _time_range_params() -> tuple[str, str]:
    return (
        f"'from=' || {time_digits.sql('from_ts')}",
        f"'to=' || {time_digits.sql('to_ts')}",
    )


@sql_expression
def history_request_url(service: str) -> str:
    """Build the request URL for ``service`` from a history lookup row."""
    fields = (
        f"if(arrays_overlap(field_names, array({quote_all(columns)})), {quote(field)}, NULL)"
        for field, columns in _HISTORY_FIELDS.items()
    )
    negation = "if(f.op IN ('ne', 'not_regex'), '!', '')"
    condition = f"concat({negation}, {_map_values('f.field', {'url': 'original'})}, ':', f.operand)"
    return f"{quote(service)} || '?' || " + _build_query_string(
        "'url=' || url_encode(url_pattern)",
        "'output=csv'",
        f"'fl=' || nullif(concat_ws(',', {', '.join(fields)}), '')",
        *_time_range_params(),
        f"if(latest, 'fastLatest=true&limit=-', 'limit=') || coalesce(max_results, {DEFAULT_MAX_RESULTS})",
        "'offset=' || nullif(skip_rows, 0)",
        f"transform(filters, f -> 'filter=' || url_encode({condition}))",
        "transform(collapses, entry -> 'collapse=' || entry)",
    )


@sql_expression
def requested_fields(request_url: str) -> str:
    """Return the response fields selected by a history request URL, defaulting to all CDX fields."""
    field_list = f"nullif(regexp_extract({request_url}, '&fl=([^&]*)'), '')"
    return f"coalesce(split({field_list}, ','), array({quote_all(CDX_FIELDS)}))"


@sql_expression
def crawl_request_query() -> str:
    """Build the query string for a crawl lookup row. It is the same for every crawl in the lookup."""
    location_fields = "'filename', 'offset', 'length'"
    requested = "array_except(coalesce(field_names, array()), array('crawl_id', 'warc', 'response'))"
    required = f"if(arrays_overlap(field_names, array({location_fields}, 'warc', 'response')), array({location_fields}), array())"
    names = f"array_distinct(concat({requested}, {required}, array('url')))"
    condition = f"concat({_map_values('f.op', _CRAWL_FILTER_OPERATORS)}, {_map_values('f.field', _CRAWL_FIELDS)}, ':', f.operand)"
    return _build_query_string(
        "'url=' || url_encode(url_pattern)",
        "'output=json'",
        f"'fl=' || array_join(transform({names}, name -> {_map_values('name', _CRAWL_FIELDS)}), ',')",
        f"'limit=' || coalesce(max_results, {DEFAULT_MAX_RESULTS})",
        *_time_range_params(),
        f"transform(filters, f -> 'filter=' || url_encode({condition}))",
    )


@sql_expression
def crawl_request_url(crawl_id: str, query: str, service: str) -> str:
    """Build the request URL for querying a single crawl's index."""
    return f"concat({quote(service.rstrip('/'))}, '/', {crawl_id}, '-index?', {query})"


@sql_expression
def replay_url(url: str, time: str, service: str = REPLAY_SERVICE) -> str:
    """Build the URL at which ``service`` replays a capture's original, unmodified bytes."""
    return f"concat({quote(service.rstrip('/'))}, '/', {time_digits.sql(time)}, 'id_/', {url})"
