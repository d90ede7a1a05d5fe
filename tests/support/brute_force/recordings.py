import re
from collections import defaultdict
from urllib.parse import unquote_plus

from tests.support.brute_force import lookups
from tests.support.brute_force.content import apply_retry_policy
from tests.support.brute_force.ingestion import (
    CDX_FIELDS,
    read_crawl_lines,
    read_history_lines,
)
from tests.support.brute_force.parsing import (
    decode_body,
    inflated,
    parse_record,
    summary,
)
from tests.support.brute_force.tables import (
    HISTORY_COLUMN_NAMES,
    by,
    group_rows,
    select_fields,
    table,
)


def get_recording_key(request_url):
    endpoint, _, query = request_url.partition("?")
    return endpoint, tuple(
        sorted(
            map(unquote_plus, query.split("&")),
            key=lambda param: param.partition("=")[0],
        )
    )


def build_page_request(capture):
    return (
        f"https://history.example/web/{capture['captured_at']:%Y%m%d%H%M%S}id_/{capture['url']}",
        "",
    )


def build_range_request(capture):
    filename, offset, length = select_fields(capture, "filename byte_offset length")
    return f"https://data.example/{filename}", f"bytes={offset}-{offset + length - 1}"


def has_pointer(capture):
    filename, offset, length = select_fields(capture, "filename byte_offset length")
    return bool(filename) and offset is not None and offset >= 0 and (length or 0) >= 1


def _lines(data_dir, requests):
    recordings = sorted(table(data_dir, "index_answers"), key=by("answer_id"))
    responses = {(row["endpoint"], tuple(row["params"])): row for row in recordings}
    for lookup_id, *crawl_ids, url in requests:
        response = responses.get(get_recording_key(url))
        field_lists = [
            param[3:].split(",")
            for param in get_recording_key(url)[1]
            if param.startswith("fl=")
        ]
        metadata = {
            "lookup_id": lookup_id,
            "crawl_id": "".join(crawl_ids),
            "field_names": [*field_lists, CDX_FIELDS][0],
        }
        if response and response["failure"] is None:
            for line_no, line in enumerate(response["body"].split(b"\n"), 1):
                yield metadata | {"line_no": line_no, "raw_line": line}


def _make_downloader(data_dir):
    logs = group_rows(table(data_dir, "content_answers"), "request_url byte_range")

    def download(request):
        log = {row["attempt"]: row for row in logs.get(request, ())}
        attempts, _, error = apply_retry_policy(log)
        return attempts, log[attempts]["body"] if error is None else None, error

    return download


def live_index_lookup(data_dir):
    for row in read_history_lines(_lines(data_dir, lookups.history_requests(data_dir))):
        yield "history", *select_fields(
            row, f"lookup_id line_no {HISTORY_COLUMN_NAMES}"
        ), None, None, None
    for row in read_crawl_lines(_lines(data_dir, lookups.crawl_requests(data_dir))):
        yield "crawl", *select_fields(
            row | {"urlkey": None},
            f"lookup_id line_no {HISTORY_COLUMN_NAMES} filename byte_offset crawl_id",
        )


def history_sync(data_dir):
    existing_keys = {
        select_fields(row, "url captured_at")
        for row in table(data_dir, "history_captures")
    }
    lookup_ids_by_capture = defaultdict(set)
    for row in read_history_lines(_lines(data_dir, lookups.history_requests(data_dir))):
        if (
            None not in (capture_key := select_fields(row, "url captured_at"))
            and capture_key not in existing_keys
        ):
            lookup_ids_by_capture[capture_key].add(row["lookup_id"])
    download = _make_downloader(data_dir)
    for (url, captured_at), lookup_ids in lookup_ids_by_capture.items():
        attempts, body, error = download(
            build_page_request({"url": url, "captured_at": captured_at})
        )
        yield url, captured_at, len(lookup_ids), attempts, *summary(
            body and decode_body(body)[1]
        ), error


def history_index_harvest(data_dir):
    recordings = sorted(table(data_dir, "index_answers"), key=by("answer_id"))
    responses = {(row["endpoint"], tuple(row["params"])): row for row in recordings}
    for lookup_id, first_url in lookups.history_requests(data_dir):
        url_prefix, page_size, start_offset, url_suffix = re.fullmatch(
            r"(.*&limit=-?(\d+))(?:&offset=(\d+))?(.*)", first_url
        ).groups()
        field_lists = [
            param[3:].split(",")
            for param in get_recording_key(first_url)[1]
            if param.startswith("fl=")
        ]
        page_count, lines, outcome = 0, [], None
        while int(page_size) and not outcome:
            offset = int(start_offset or 0) + page_count * int(page_size)
            url = (
                f"{url_prefix}&offset={offset}{url_suffix}"
                if offset
                else url_prefix + url_suffix
            )
            response = responses.get(get_recording_key(url))
            if not response or response["failure"] is not None:
                outcome = "failed" if response else "unanswered"
            else:
                page = re.findall(rb"([^\n]*)\n|([^\n]+)", response["body"])
                page_count, lines = page_count + 1, lines + list(map(b"".join, page))
                outcome, url = (
                    ("complete", None) if len(page) < int(page_size) else (None, url)
                )
        parsed = list(
            read_history_lines(
                {"raw_line": line, "field_names": [*field_lists, CDX_FIELDS][0]}
                for line in lines
            )
        )
        if outcome:
            yield lookup_id, outcome, page_count, len(parsed), len(lines) - len(
                parsed
            ), url


def live_content_fetch(data_dir):
    download = _make_downloader(data_dir)
    for row in table(data_dir, "history_captures"):
        if row["urlkey"].startswith("example,portal,blog)"):
            has_capture_key = row["url"] and row["captured_at"]
            _, body, error = (
                download(build_page_request(row))
                if has_capture_key
                else (0, None, "Missing timestamp or URL")
            )
            yield "history", *select_fields(row, "url captured_at"), *summary(
                body and decode_body(body)[1]
            ), error

    captures = list(
        lookups.crawl_answer(
            data_dir, {"url_pattern": "*.portal.example", "max_results": 10**9}
        )
    )
    ranges = group_rows(filter(has_pointer, captures), "filename byte_offset")
    for row in captures:
        body, error = None, "bad_pointer"
        if has_pointer(row):
            _, payload, error = download(
                build_range_request(
                    max(
                        ranges[select_fields(row, "filename byte_offset")],
                        key=by("length"),
                    )
                )
            )
            if error is None and (member := inflated(payload[: row["length"]])):
                body = parse_record(member[0])["body"]
            elif error is None:
                error = "bad_gzip" if payload else "no_data"
        yield "crawl", *select_fields(row, "url captured_at"), *summary(body), error
