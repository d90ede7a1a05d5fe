import json
import re
from functools import cache
from itertools import groupby
from urllib.parse import quote_plus

from tests.support.brute_force.content import record, read_snapshot
from tests.support.brute_force.ingestion import CDX_FIELDS
from tests.support.brute_force.parsing import (
    make_key_matcher,
    parse_time,
    summary,
    url_key,
)
from tests.support.brute_force.tables import (
    CRAWL,
    HISTORY_COLUMN_NAMES,
    by,
    group_rows,
    newest_first,
    select_fields,
    table,
)
from tests.support.rows import utc

_FIELD_NAMES = {
    "history": "url timestamp mimetype statuscode digest length response urlkey year month".split(),
    "crawl": "url timestamp mimetype statuscode digest length response filename offset crawl_id warc".split(),
}


def _get_list_field(lookup, name):
    return lookup.get(name) or []


def _get_limit(lookup):
    return 100 if lookup.get("max_results") is None else lookup["max_results"]


def _is_valid_filter(entry):
    if (
        not entry
        or entry["field"] not in ("url", "urlkey", "mimetype", "statuscode")
        or entry["operand"] is None
    ):
        return False
    try:
        return (
            entry["op"] in ("eq", "ne")
            or entry["op"] in ("regex", "not_regex")
            and re.compile(entry["operand"])
        )
    except re.error:
        return False


def _is_valid_collapse(entry):
    name, colon, prefix_length = (entry or "").partition(":")
    return name in CDX_FIELDS and (
        not colon
        or re.fullmatch("[0-9]{1,9}", prefix_length)
        and int(prefix_length) > 0
    )


def _get_validation_error(lookup, archive):
    checks = {
        "no_url": lookup["url_pattern"] in (None, "", "*"),
        "bad_limit": min(_get_limit(lookup), lookup.get("skip_rows") or 0) < 0,
        "bad_field": not set(_get_list_field(lookup, "field_names"))
        <= set(_FIELD_NAMES[archive]),
        "bad_filter": not all(
            map(_is_valid_filter, _get_list_field(lookup, "filters"))
        ),
        "bad_collapse": not all(
            map(_is_valid_collapse, _get_list_field(lookup, "collapses"))
        ),
    }
    return next((error for error, failed in checks.items() if failed), None)


def _load_valid_lookups(data_dir, archive):
    return [
        lookup
        for lookup in table(data_dir, f"{archive}_lookups")
        if not _get_validation_error(lookup, archive)
    ]


def lookup_validation(data_dir):
    for archive in _FIELD_NAMES:
        yield from (
            (archive, row["lookup_id"], _get_validation_error(row, archive))
            for row in table(data_dir, f"{archive}_lookups")
        )


@cache
def _load_catalog(data_dir):
    def parse_iso_time(text):
        return parse_time(re.sub("[-T:]", "", (text or "")[:19])) or utc("1970-01-01")

    entries = json.loads(
        max(table(data_dir, "catalog_fetches"), key=by("fetched_at"))["catalog_json"]
    )
    return [
        (
            entry["id"],
            parse_iso_time(entry.get("from")),
            parse_iso_time(entry.get("to")),
        )
        for entry in entries
        if entry.get("id")
    ]


def _select_crawls(data_dir, lookup):
    from_ts = lookup.get("from_ts")
    to_ts = lookup.get("to_ts")
    requested_ids = set(_get_list_field(lookup, "crawl_ids")) - {None}
    overlapping_ids = {
        crawl_id
        for crawl_id, start, end in _load_catalog(data_dir)
        if end >= (from_ts or end) and start <= (to_ts or start)
    }
    return (
        requested_ids
        or (from_ts or to_ts)
        and overlapping_ids
        or {_load_catalog(data_dir)[0][0]}
    )


@cache
def _group_captures_by_urlkey(data_dir, archive):
    keyed_rows = (
        {"urlkey": url_key(row["url"])} | row
        for row in table(data_dir, f"{archive}_captures")
    )
    return {
        key: rows
        for (key,), rows in group_rows(keyed_rows, "urlkey").items()
        if key is not None
    }


def _matches_filter(row, entry):
    if row[entry["field"]] is None:
        return False
    text = str(row[entry["field"]])
    is_match = (
        text == entry["operand"]
        if entry["op"] in ("eq", "ne")
        else bool(re.fullmatch(_emulate_java_regex(entry["operand"]), text))
    )
    return is_match == (entry["op"] in ("eq", "regex"))


def _emulate_java_regex(pattern):
    """Rewrite ``.*`` to follow Java, where ``.`` matches neither a carriage return nor a line feed."""
    return pattern.replace(".*", r"[^\r\n]*")


def _select_captures(data_dir, archive, lookup):
    captures_by_key = _group_captures_by_urlkey(data_dir, archive)
    for row in (
        row
        for key in filter(make_key_matcher(lookup["url_pattern"]), captures_by_key)
        for row in captures_by_key[key]
    ):
        ts = row["captured_at"]
        from_ts = lookup.get("from_ts")
        to_ts = lookup.get("to_ts")
        in_time_range = (not from_ts or ts and ts >= from_ts) and (
            not to_ts or ts and ts <= to_ts
        )
        if in_time_range and all(
            _matches_filter(row, entry) for entry in _get_list_field(lookup, "filters")
        ):
            yield row


def _collapse_rows(rows, collapse):
    name, _, prefix_length = collapse.partition(":")

    def get_collapse_key(row):
        value = row[HISTORY_COLUMN_NAMES.split()[CDX_FIELDS.index(name)]]
        text = f"{value:%Y%m%d%H%M%S}" if name == "timestamp" and value else str(value)
        return (
            None
            if value is None
            else text[: int(prefix_length) if prefix_length else None]
        )

    return [next(run) for _, run in groupby(rows, get_collapse_key)]


def history_answer(data_dir, lookup):
    rows = sorted(
        _select_captures(data_dir, "history", lookup),
        key=by("urlkey captured_at url digest mimetype statuscode length"),
    )
    for collapse in _get_list_field(lookup, "collapses"):
        rows = _collapse_rows(rows, collapse)
    if lookup.get("latest"):
        rows.sort(key=newest_first)
    rows = rows[lookup.get("skip_rows") or 0 :][: _get_limit(lookup)]
    return [row | {"row_no": row_no} for row_no, row in enumerate(rows, 1)]


def crawl_answer(data_dir, lookup):
    sort_key = by(
        "urlkey captured_at url digest filename byte_offset length mimetype statuscode"
    )
    captures_by_crawl = group_rows(
        sorted(_select_captures(data_dir, "crawl", lookup), key=sort_key), "crawl_id"
    )
    for crawl_id in _select_crawls(data_dir, lookup):
        yield from (
            row | {"row_no": row_no}
            for row_no, row in enumerate(
                captures_by_crawl.get((crawl_id,), [])[: _get_limit(lookup)], 1
            )
        )


def history_lookup(data_dir):
    for lookup in _load_valid_lookups(data_dir, "history"):
        yield from (
            (lookup["lookup_id"], *select_fields(row, f"row_no {HISTORY_COLUMN_NAMES}"))
            for row in history_answer(data_dir, lookup)
        )


def crawl_lookup(data_dir):
    for lookup in _load_valid_lookups(data_dir, "crawl"):
        yield from (
            (lookup["lookup_id"], *select_fields(row, f"row_no {CRAWL}"))
            for row in crawl_answer(data_dir, lookup)
        )


def lookup_content(data_dir):
    for lookup in _load_valid_lookups(data_dir, "history"):
        for row in (
            history_answer(data_dir, lookup)
            if "response" in _get_list_field(lookup, "field_names")
            else ()
        ):
            body, error = read_snapshot(data_dir, row)
            yield "history", lookup["lookup_id"], None, *select_fields(
                row, "row_no url captured_at"
            ), *summary(body), error
    for lookup in _load_valid_lookups(data_dir, "crawl"):
        for row in (
            crawl_answer(data_dir, lookup)
            if {"response", "warc"} & set(_get_list_field(lookup, "field_names"))
            else ()
        ):
            parsed, error = record(data_dir, row)
            capture = select_fields(row, "crawl_id row_no url captured_at")
            yield "crawl", lookup["lookup_id"], *capture, *summary(
                parsed.get("body")
            ), error


def _find_latest_crawl_captures(data_dir, pattern):
    rows = _select_captures(data_dir, "crawl", {"url_pattern": pattern})
    return [row for row in rows if row["crawl_id"] == _load_catalog(data_dir)[0][0]]


def latest_record_download(data_dir):
    for lookup in table(data_dir, "crawl_lookups"):
        if lookup["url_pattern"] in (None, "", "*"):
            continue
        if rows := _find_latest_crawl_captures(data_dir, lookup["url_pattern"]):
            row = min(
                rows,
                key=lambda row: (
                    newest_first(row),
                    by("url filename byte_offset length")(row),
                ),
            )
            parsed, error = record(data_dir, row)
            yield lookup["lookup_id"], *select_fields(row, "url captured_at"), *summary(
                parsed.get("record")
            ), error
        else:
            yield lookup["lookup_id"], None, None, None, None, "no_capture"


def export_capture_urls(data_dir):
    rows = _find_latest_crawl_captures(data_dir, "*.portal.example")
    return [
        select_fields(row, "url captured_at")
        for row in rows
        if row["statuscode"] == 200
    ]


def sql_table_functions(data_dir):
    output_columns = "url captured_at statuscode"
    yearly_lookup = {
        "url_pattern": "portal.example/about",
        "collapses": ["timestamp:4"],
        "max_results": 25,
    }
    for row in history_answer(data_dir, yearly_lookup):
        yield "history", *select_fields(row, output_columns), summary(
            read_snapshot(data_dir, row)[0]
        )[0]
    for row in crawl_answer(data_dir, {"url_pattern": "*.portal.example"}):
        yield "crawl", *select_fields(row, output_columns), summary(
            record(data_dir, row)[0].get("body")
        )[0]


def _url_encode(text):
    return quote_plus(text, safe="*").replace("~", "%7E")


def _build_time_range_params(lookup):
    return [
        f"{name}={lookup[f'{name}_ts']:%Y%m%d%H%M%S}"
        for name in ("from", "to")
        if lookup[f"{name}_ts"]
    ]


def history_requests(data_dir, lookups=None):
    field_mapping = {
        "url": ["original"],
        "year": ["timestamp"],
        "month": ["timestamp"],
        "response": ["timestamp", "original"],
    }
    for lookup in lookups or _load_valid_lookups(data_dir, "history"):
        required_fields = {
            field
            for name in _get_list_field(lookup, "field_names")
            for field in field_mapping.get(name, [name])
        }
        params = [f"url={_url_encode(lookup['url_pattern'])}", "output=csv"]
        params += [
            "fl=" + ",".join(sorted(required_fields, key=CDX_FIELDS.index))
        ] * bool(required_fields) + _build_time_range_params(lookup)
        params.append(
            f"fastLatest=true&limit=-{_get_limit(lookup)}"
            if lookup["latest"]
            else f"limit={_get_limit(lookup)}"
        )
        params += [f"offset={lookup['skip_rows']}"] * bool(lookup["skip_rows"])
        for field, op, operand in map(dict.values, _get_list_field(lookup, "filters")):
            op_prefix = "!" if op in ("ne", "not_regex") else ""
            params.append(
                "filter="
                + _url_encode(
                    f"{op_prefix}{'original' if field == 'url' else field}:{operand}"
                )
            )
        params += [
            f"collapse={entry}" for entry in _get_list_field(lookup, "collapses")
        ]
        yield lookup["lookup_id"], "https://history.example/search?" + "&".join(params)


def crawl_requests(data_dir, lookups=None):
    field_mapping = {"mimetype": "mime", "statuscode": "status"}
    op_prefixes = {"eq": "=", "ne": "!", "regex": "~", "not_regex": "!~"}
    for lookup in lookups or _load_valid_lookups(data_dir, "crawl"):
        requested_fields, pointer_fields = _get_list_field(lookup, "field_names"), [
            "filename",
            "offset",
            "length",
        ]
        required_fields = [
            name
            for name in requested_fields
            if name not in ("crawl_id", "warc", "response")
        ]
        required_fields += pointer_fields * bool(
            {*pointer_fields, "warc", "response"} & set(requested_fields)
        ) + ["url"]
        fields = ",".join(
            dict.fromkeys(field_mapping.get(name, name) for name in required_fields)
        )
        params = [
            f"url={_url_encode(lookup['url_pattern'])}",
            "output=json",
            f"fl={fields}",
            f"limit={_get_limit(lookup)}",
        ]
        params += _build_time_range_params(lookup)
        for field, op, operand in map(dict.values, _get_list_field(lookup, "filters")):
            params.append(
                "filter="
                + _url_encode(
                    f"{op_prefixes[op]}{field_mapping.get(field, field)}:{operand}"
                )
            )
        for crawl_id in _select_crawls(data_dir, lookup):
            yield lookup[
                "lookup_id"
            ], crawl_id, f"https://index.example/{crawl_id}-index?" + "&".join(params)


def sql_filtered_lookups(data_dir):
    def build_lookup(pattern, filters, **overrides):
        null_fields = dict.fromkeys(
            ("lookup_id", "from_ts", "to_ts", "latest", "skip_rows")
        )
        defaults = {
            "field_names": ["url", "timestamp", "statuscode"],
            "max_results": 10**9,
            "url_pattern": pattern,
        }
        parsed_filters = [
            dict(zip(("field", "op", "operand"), text.split())) for text in filters
        ]
        return null_fields | defaults | overrides | {"filters": parsed_filters}

    version_filters = [
        "statuscode regex (200|301|302)",
        "mimetype ne application/pdf",
        r"urlkey not_regex .*\?.*",
    ]
    lookups = {
        "missing": build_lookup("*.example", ["statuscode eq 404"], max_results=10),
        "versions": build_lookup(
            "*.portal.example",
            version_filters,
            collapses=["timestamp:8", "digest"],
            skip_rows=50,
        ),
        "crawled": build_lookup(
            "*.example",
            ["statuscode ne 404", "mimetype regex text/.*", "url not_regex .*/docs/.*"],
        ),
    }
    for name, lookup in lookups.items():
        run_lookup, build_requests = (
            (crawl_answer, crawl_requests)
            if name == "crawled"
            else (history_answer, history_requests)
        )
        ((*_, request_url),) = build_requests(data_dir, [lookup])
        yield from (
            (name, *select_fields(row, "url captured_at statuscode"), request_url)
            for row in run_lookup(data_dir, lookup)
        )
