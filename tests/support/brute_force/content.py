import re
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from html import unescape
from itertools import groupby, pairwise
from urllib.parse import urljoin

from capturelake.queries import equivalent_sql
from tests.support.brute_force.parsing import (
    Document,
    decode_body,
    digest_of,
    inflated,
    parse_record,
    parse_time,
    repaired,
    extract_site,
    summary,
    url_key,
)
from tests.support.brute_force.tables import (
    UNKNOWN_DIGESTS,
    by,
    group_rows,
    is_html_page,
    newest_first,
    select_fields,
    table,
)
from tests.support.rows import run_sql, utc

TRANSIENT_ERROR_MARKERS = (
    "503",
    "504",
    "Service Unavailable",
    "Gateway Timeout",
    "connection",
    "timeout",
)


@cache
def _load_bodies(data_dir):
    return {
        select_fields(row, "url captured_at"): row["body"]
        for row in table(data_dir, "replay_bodies")
    }


@cache
def _load_warc_files(data_dir):
    return dict(
        select_fields(row, "filename file_bytes")
        for row in table(data_dir, "warc_files")
    )


def read_snapshot(data_dir, capture):
    """Return ``(decoded_body, error)`` for a history capture."""
    if not capture["url"] or capture["captured_at"] is None:
        return None, "Missing timestamp or URL"
    body = _load_bodies(data_dir).get(select_fields(capture, "url captured_at"))
    return (None, "Not stored") if body is None else (decode_body(body)[1], None)


def record(data_dir, capture):
    """Return ``(parsed_record, error)`` for a crawl capture. The record is an empty dict on error."""
    filename, offset, length = select_fields(capture, "filename byte_offset length")
    if not filename or offset is None or offset < 0 or length is None or length < 1:
        return {}, "bad_pointer"
    if filename not in _load_warc_files(data_dir):
        return {}, "missing_file"
    data = _load_warc_files(data_dir)[filename][offset : offset + length]
    member = inflated(data)
    return (
        (parse_record(member[0]), None)
        if member
        else ({}, "bad_gzip" if data else "no_data")
    )


@cache
def readable_captures(data_dir):
    captures = (
        capture | record(data_dir, capture)[0]
        for capture in table(data_dir, "crawl_captures")
    )
    return [capture for capture in captures if "record" in capture]


def _load_records(data_dir):
    return {
        select_fields(capture, "filename byte_offset"): capture
        for capture in readable_captures(data_dir)
    }.items()


def decode_bodies(data_dir):
    for capture_key, raw_body in _load_bodies(data_dir).items():
        encoding, body = decode_body(raw_body)
        yield *capture_key, encoding, len(raw_body), *summary(body)


def snapshot_fetch(data_dir):
    for capture in table(data_dir, "history_captures"):
        body, error = read_snapshot(data_dir, capture)
        yield *select_fields(capture, "urlkey url captured_at"), *summary(body), error


def _strip_scheme(url):
    return re.sub("^https?://", "", url)


def historic_snapshot_sizes(data_dir):
    for capture in table(data_dir, "history_captures"):
        captured_at = capture["captured_at"]
        if (
            capture["statuscode"] == 200
            and captured_at
            and captured_at.year in (1997, 2000, 2010, 2020)
        ):
            size = summary(read_snapshot(data_dir, capture)[0])[0]
            yield captured_at.year, _strip_scheme(
                capture["url"]
            ), captured_at, f"{captured_at:%Y-%m-%d}", size


def export_latest_bodies(data_dir):
    ok_captures = (
        row
        for row in table(data_dir, "history_captures")
        if row["statuscode"] == 200 and row["captured_at"]
    )
    for captures in group_rows(ok_captures, "urlkey").values():
        latest = min(captures, key=lambda row: (newest_first(row), row["url"]))
        if (
            raw_body := _load_bodies(data_dir).get(
                select_fields(latest, "url captured_at")
            )
        ) is not None:
            yield *select_fields(latest, "urlkey url captured_at"), *summary(
                decode_body(raw_body)[1]
            )


def warc_range_fetch(data_dir):
    for capture in table(data_dir, "crawl_captures"):
        parsed, error = record(data_dir, capture)
        versions = parsed.get("warc_version"), parsed.get("http_version")
        size = summary(parsed.get("record"))[0]
        yield *select_fields(
            capture, "crawl_id url captured_at"
        ), size, *versions, *summary(parsed.get("body")), error


def warc_to_table(data_dir):
    for record_key, row in _load_records(data_dir):
        yield *record_key, *select_fields(
            row, "warc_version http_version http_status"
        ), *summary(row["body"])


def header_maps(data_dir):
    for record_key, row in _load_records(data_dir):
        yield from (
            (*record_key, block, *header)
            for block in ("warc", "http")
            for header in row[block].items()
        )


def header_profile(data_dir):
    for record_key, row in _load_records(data_dir):
        header_names = tuple(sorted(row["http"]))
        yield *record_key, len(header_names), header_names, tuple(
            map(row["http"].get, header_names)
        )


def response_fields(data_dir):
    for row in readable_captures(data_dir):
        warc_fields = *select_fields(row, "crawl_id url captured_at warc_version"), row[
            "warc"
        ].get("WARC-Record-ID")
        yield *warc_fields, row["http_version"], *map(
            row["http"].get, ("Content-Type", "Content-Length")
        ), len(row["body"])


def content_filter(data_dir):
    for row in readable_captures(data_dir):
        content_type = row["http"].get("Content-Type", "")
        if (
            row["statuscode"] == 200
            and "text/html" in content_type
            and len(row["body"]) > 1000
        ):
            yield *select_fields(row, "crawl_id url captured_at"), content_type, len(
                row["body"]
            )


def body_size_stats(data_dir):
    for crawl_key, captures in group_rows(
        filter(is_html_page, table(data_dir, "crawl_captures")), "crawl_id"
    ).items():
        sizes = [
            len(parsed["body"])
            for capture in captures
            if (parsed := record(data_dir, capture)[0])
        ]
        statistics = (
            (sum(sizes) / len(sizes), min(sizes), max(sizes))
            if sizes
            else (None, None, None)
        )
        yield *crawl_key, len(captures), len(sizes), *statistics


def warc_file_scan(data_dir):
    indexed_keys = {
        select_fields(row, "filename byte_offset")
        for row in table(data_dir, "crawl_captures")
    }
    for filename, data in _load_warc_files(data_dir).items():
        offset = 0
        while offset < len(data) and (member := inflated(data[offset:])):
            warc_type = parse_record(member[0])["warc"].get("WARC-Type")
            yield filename, offset, member[1], len(member[0]), warc_type, False, (
                filename,
                offset,
            ) in indexed_keys
            offset += member[1]
        if offset < len(data):
            yield filename, offset, None, None, None, True, (
                filename,
                offset,
            ) in indexed_keys


def find_valid_members(data_dir):
    """Yield ``(filename, offset, length)`` for each valid gzip member, scanning byte by byte between members."""
    for filename, data in _load_warc_files(data_dir).items():
        offset, view = 0, memoryview(data)
        while offset < len(data):
            if member := data[offset] == 0x1F and inflated(view[offset:]):
                yield filename, offset, member[1]
            offset += member[1] if member else 1


def crawl_index_rebuild(data_dir):
    for filename, offset, length in find_valid_members(data_dir):
        row = record(
            data_dir, {"filename": filename, "byte_offset": offset, "length": length}
        )[0]
        if row["warc"].get("WARC-Type") == "response" and (
            url := row["warc"].get("WARC-Target-URI")
        ):
            captured_at = parse_time(
                re.sub("[-T:]", "", row["warc"].get("WARC-Date", "")[:19])
            )
            content_type = next(
                (
                    value
                    for header, value in row["http"].items()
                    if header.lower() == "content-type"
                ),
                "",
            )
            metadata = (
                content_type.split(";")[0].strip(" ").lower(),
                row["http_status"],
                digest_of(row["body"]),
            )
            yield url, captured_at, *metadata, filename, offset, length, (
                filename.split("/")[1] if filename.startswith("crawls/") else ""
            )


def digest_audit(data_dir):
    capture_bodies = [
        ("history", row, read_snapshot(data_dir, row)[0])
        for row in table(data_dir, "history_captures")
    ]
    capture_bodies += [
        ("crawl", row, row["body"]) for row in readable_captures(data_dir)
    ]
    digest_rows = {
        (archive, *select_fields(row, "url captured_at digest"), digest_of(body))
        for archive, row, body in capture_bodies
        if body is not None and row["digest"] not in UNKNOWN_DIGESTS
    }
    return [row for row in digest_rows if row[-2] != row[-1]]


def _outcome(log):
    first_attempt = log[min(log)]
    if not first_attempt["url"] or first_attempt["captured_at"] is None:
        return 0, 0, "Missing timestamp or URL"
    return apply_retry_policy(log)


def apply_retry_policy(log):
    total_ms = 0
    for attempts, backoff_ms in enumerate((0, 100, 200, 400, 800)):
        if total_ms // 1000 >= 180:
            return (
                attempts,
                total_ms,
                f"Timeout after {total_ms // 1000}s (limit: 180s)",
            )
        if attempts + 1 not in log:
            return attempts, total_ms, "Unfinished"
        elapsed_ms, failure = select_fields(log[attempts + 1], "elapsed_ms failure")
        total_ms += backoff_ms + (elapsed_ms or 0)
        if (
            failure is None
            or attempts == 0
            and not any(marker in failure for marker in TRANSIENT_ERROR_MARKERS)
        ):
            return attempts + 1, total_ms, failure
    return 5, total_ms, f"Failed after 5 retries: {failure}"


def fetch_retry_outcomes(data_dir):
    for fetch_key, rows in group_rows(
        table(data_dir, "fetch_attempts"), "fetch_id"
    ).items():
        yield *fetch_key, *_outcome({row["attempt"]: row for row in rows})


def extract_html_fields(data_dir):
    for page in table(data_dir, "pages"):
        get_text = Document(page["html"] or "").text
        yield (
            page["page_id"],
            get_text({"tag": "title"}),
            get_text({"tag": "h1"}, inside={"tag": "article"}),
            get_text({"tag": "a"}, inside={"tag": "nav"}),
            get_text({"tag": "div", "class": "ad"}),
            get_text({"tag": "footer"}),
        )


def page_metric_history(data_dir):
    selected = (
        row | {"year": row["captured_at"].year}
        for row in filter(is_html_page, table(data_dir, "history_captures"))
        if row["urlkey"].startswith("example,forge)/")
        and row["captured_at"]
        and row["captured_at"] > utc("2018-01-01")
    )
    for page_year, captures in group_rows(selected, "urlkey year").items():
        earliest = min(captures, key=by("captured_at url"))
        body, error = read_snapshot(data_dir, earliest)
        get_text = Document(repaired(body or b"")).text
        metrics = [get_text({"id": name}) for name in ("stars", "forks")]
        metrics += [
            get_text({"tag": "span"}, inside={"tag": "a", "rel": name})
            for name in ("releases", "contributors")
        ]
        yield *page_year, _strip_scheme(
            earliest["url"]
        ), f"{earliest['captured_at']:%Y-%m-%d}", error is None, *metrics


def metric_growth(data_dir):
    previous = {}
    for urlkey, year, _, _, _, stars, *_ in sorted(
        page_metric_history(data_dir), key=lambda row: row[:2]
    ):
        if match := re.fullmatch(
            r"([0-9]{1,12}(?:\.[0-9]+)?)([kKmM]?)", (stars or "").replace(",", "")
        ):
            unrounded = (
                Decimal(match[1]) * {"": 1, "k": 1000, "m": 10**6}[match[2].lower()]
            )
            count = int(unrounded.to_integral_value(ROUND_HALF_UP))
            yield urlkey, year, count, *(
                (previous[urlkey][0], count - previous[urlkey][1])
                if urlkey in previous
                else (None, None)
            )
            previous[urlkey] = year, count


def snapshot_diffs(data_dir):
    pages = filter(is_html_page, table(data_dir, "history_captures"))
    stored_captures = (
        row | {"body": body}
        for row in pages
        if (body := read_snapshot(data_dir, row)[0]) is not None
    )
    for page_key, captures in group_rows(stored_captures, "urlkey").items():
        snapshots = [
            min(rows, key=by("url"))
            for _, rows in sorted(group_rows(captures, "captured_at").items())
        ]
        for previous, current in pairwise(snapshots):
            if previous["body"] != current["body"]:
                old_lines, new_lines = (
                    Counter(filter(None, row["body"].split(b"\n")))
                    for row in (previous, current)
                )
                size_delta = len(current["body"]) - len(previous["body"])
                timestamps = current["captured_at"], previous["captured_at"]
                yield *page_key, *timestamps, (new_lines - old_lines).total(), (
                    old_lines - new_lines
                ).total(), size_delta


def _extract_visible_words(body):
    html = body.decode(
        "utf-8" if body.decode(errors="replace").encode() == body else "latin-1"
    )
    tag_pattern = r"""<[/]?[a-z](?:[^>=]|=\s*"[^"]*"?|=\s*'[^']*'?|=)*+>?"""
    markup_pattern = rf"<!--(?:-?>|.*?(?:--!?>|\Z))|(?=<(script|style)[\s/>]){tag_pattern}.*?(?=</\1[\s/>]|\Z)|{tag_pattern}|<[!?/][^>]*>?"
    text = unescape(
        re.sub(markup_pattern, " ", html, flags=re.DOTALL | re.IGNORECASE | re.ASCII)
    )
    runs = groupby(
        text, lambda char: unicodedata.category(char).startswith(("L", "M", "Nd"))
    )
    return {"".join(run).lower() for is_word, run in runs if is_word}


def _is_stored(data_dir, capture):
    return read_snapshot(data_dir, capture)[1] is None


def page_text_index(data_dir):
    stored_captures = (
        row
        for row in filter(is_html_page, table(data_dir, "history_captures"))
        if _is_stored(data_dir, row)
    )
    for (urlkey,), rows in group_rows(
        sorted(stored_captures, key=by("captured_at url")), "urlkey"
    ).items():
        bodies = (
            (ts, read_snapshot(data_dir, captures[0])[0])
            for (ts,), captures in group_rows(rows, "captured_at").items()
        )
        word_sets = [
            (ts, _extract_visible_words(body))
            for ts, body in bodies
            if not re.search(b"[\0-\x08\x0e-\x1f]", body)
        ]
        timestamps = [*(ts for ts, _ in word_sets), None]
        for word in set().union(*(words for _, words in word_sets)):
            for has_word, (*run,) in groupby(
                range(len(word_sets)), lambda i: word in word_sets[i][1]
            ):
                if has_word:
                    yield word, urlkey, timestamps[run[0]], timestamps[
                        run[-1]
                    ], timestamps[run[-1] + 1], len(run)


def site_link_graph(data_dir):
    links = set()
    for row in filter(is_html_page, readable_captures(data_dir)):
        for element in Document(repaired(decode_body(row["body"])[1])).elements:
            href = (element.attributes.get("href") or "").strip(" \t\n\v\f\r")
            if element.tag == "a" and href.lower().startswith(
                ("http://", "https://", "//")
            ):
                links.add(
                    (
                        url_key(row["url"]),
                        url_key("https:" + href if href.startswith("//") else href),
                    )
                )
    edge_counts = Counter(
        (extract_site(source), extract_site(target))
        for source, target in links
        if source and target
    )
    return [(*edge, count) for edge, count in edge_counts.items() if edge[0] != edge[1]]


def extract_link_keys(url, body):
    """Yield the URL keys of a page's links.

    A dummy host and a placeholder in empty path segments keep ``urljoin`` compliant with RFC 3986.
    """
    base = re.fullmatch("(https?://[^/?#]*)(.*)", url, re.IGNORECASE | re.DOTALL)
    for element in Document(repaired(body)).elements:
        if element.tag == "a" and "href" in element.attributes:
            href = (element.attributes["href"] or "").strip(" \t\n\v\f\r")
            if href.lower().startswith(("http://", "https://", "//")):
                yield url_key("https:" + href if href.startswith("//") else href)
            elif base and not re.match("[a-z][a-z0-9+.-]*:", href, re.IGNORECASE):
                path, href = (
                    re.sub("/(?=/)", "/\ue000", text) for text in (base[2], href)
                )
                yield url_key(
                    base[1] + urljoin("http://x" + path, href)[8:].replace("\ue000", "")
                )


def link_rot_repair(data_dir):
    dead_pages = {
        row[0]: row[3]
        for row in run_sql(equivalent_sql("dead_page_recovery"), data_dir)
    }
    ok_captures = [
        row
        for row in table(data_dir, "history_captures")
        if row["statuscode"] == 200 and row["captured_at"]
    ]
    snapshots = group_rows(ok_captures, "urlkey")
    first_seen = {}
    for row in sorted(
        filter(is_html_page, readable_captures(data_dir)), key=by("captured_at")
    ):
        for target in (
            extract_link_keys(row["url"], decode_body(row["body"])[1])
            if row["captured_at"]
            else ()
        ):
            if target in dead_pages and url_key(row["url"]) not in (None, target):
                first_seen.setdefault((url_key(row["url"]), target), row["captured_at"])
    for (source, target), first_seen_at in first_seen.items():
        candidates = (
            select_fields(row, "captured_at url") for row in snapshots[target,]
        )
        _, ts, url = min((abs(ts - first_seen_at), ts, url) for ts, url in candidates)
        yield source, target, first_seen_at, dead_pages[
            target
        ], ts, f"https://history.example/web/{ts:%Y%m%d%H%M%S}id_/{url}"


def redirect_chains(data_dir):
    keyed_rows = (
        row | {"urlkey": url_key(row["url"])}
        for row in readable_captures(data_dir)
        if url_key(row["url"])
    )
    sort_key = by("captured_at url filename byte_offset statuscode")
    pages = {
        page_key: min(rows, key=sort_key)
        for page_key, rows in group_rows(keyed_rows, "crawl_id urlkey").items()
    }
    redirects = {}
    for page_key, row in pages.items():
        location = row["http"].get("Location", row["http"].get("location"))
        if row["statuscode"] in (301, 302, 303, 307, 308) and location is not None:
            redirects[page_key] = page_key[0], url_key(
                location
                if re.match(r"\w+://", location)
                else urljoin(row["url"], location)
            )
    for start_key in redirects:
        page_key, visited = start_key, set()
        while page_key in redirects and page_key not in visited:
            visited.add(page_key)
            page_key = redirects[page_key]
        if page_key in visited:
            yield *start_key, "loop", None, None, None
        elif page_key in pages:
            yield *start_key, "resolved", page_key[1], len(visited), pages[page_key][
                "statuscode"
            ]
        else:
            yield *start_key, "dangling", page_key[1], len(visited), None


bucketed_snapshot_fetch = snapshot_fetch
warc_block_fetch = warc_range_fetch
