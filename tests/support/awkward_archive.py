"""Generate a small edge-case archive with nulls, ties, duplicates, corruption and a hot key holding a third of all rows.

All hosts, pages, headers and corrupted bytes are synthetic test data.
"""

import gzip
import json
import zlib
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support.brute_force.parsing import digest_of, url_key
from tests.support.rows import utc, write_parquet

HOT_URLS = (
    "http://portal.example/",
    "https://WWW.Portal.example:443",
    "http://guest@www2.portal.example/#top",
)
HOSTS = (
    "portal.example",
    "blog.portal.example",
    "portal.example:8080",
    "portals.example",
    "portal.example.test",
    "forge.example",
    "shop.test",
    "test",
    "émile.test",
    "a.b.invalid",
    "",
)
PATHS = (
    "",
    "/about",
    "/about/",
    "/about/team",
    "/docs",
    "/Docs/",
    "/docs-old",
    "/docs?lang=fr",
    "/docs/a.html",
    "/docs/b.pdf",
    "/jobs/x1/apply",
    "/jobs/test-1/apply",
    "/p?z=1&b=2",
    "/p?b=2&z=1#f",
    '/q,"x" \\y',
    "/～",
    "/\U0001f600",
    "//",
    "/line\nbreak ",
    "/cr\rlf\r\n",
)
CRAWLS = ("CRAWL-2024-31", "CRAWL-2024-44", "CRAWL-2025-05", "odd id/=%[*]", "")
DIGESTS = ("AAAA", "AAAA", "BBBB", "BBBB", "CCCC", "DDDD", "", "-")
CDX_FIELDS = (
    "urlkey",
    "timestamp",
    "original",
    "mimetype",
    "statuscode",
    "digest",
    "length",
)

EDGE_CASE_MIME_TYPES = (
    "warc/revisit",
    "warc/revisit",
    "TEXT/HTML",
    "text/plain",
    "application/pdf",
    "application/ld+json",
    "",
)
EDGE_CASE_STATUSES = (0, 100, 204, 301, 404, 404, 410, 503, None)
EDGE_CASE_NUMBERS = (
    "-",
    "007",
    "+5",
    "-1",
    "1.0",
    "n/a",
    "2147483648",
    "9223372036854775808",
    "٣",
)
INVALID_TIMESTAMPS = (
    "-",
    "20241301000000",
    "20230229000000",
    "20240101240000",
    "202401010000",
    "202401010000000",
)
EDGE_CASE_BYTES = (
    b"\xff",
    b"\xe2\x82",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xf4\x90\x80\x80",
    b"?",
    "é�".encode(),
)

URL_PATTERNS = (
    "portal.example",
    "*.portal.example",
    "*.portal.example/*",
    "*.example",
    "*.test/*",
    "portal.example/*",
    "portal.example*",
    "portal.example/docs/*",
    "portal.example/docs*",
    "portal.example/docs?*",
    "*.",
    "https://www.Portal.example/about/",
    "portal.example:8080/*",
    "*.portal.example:8080",
    "forge.example//*",
    "forge.example/p?z=1&b=2",
    "*.ÉMILE.test",
    "portal.example/*/team",
    "never.invalid/a b~*",
    "/x*",
    None,
    "",
    "*",
)
VALID_FILTERS = (
    ("statuscode", "eq", "200"),
    ("statuscode", "ne", "0200"),
    ("statuscode", "not_regex", "[45].."),
    ("mimetype", "ne", "text/html"),
    ("mimetype", "regex", "text|text/.*"),
    ("mimetype", "not_regex", ""),
    ("url", "regex", "https://.*"),
    ("url", "ne", "a&b=(é"),
    ("urlkey", "not_regex", r".*\?.*"),
)
INVALID_FILTERS = (
    ("size", "eq", "1"),
    ("url", "EQ", "x"),
    ("url", "eq", None),
    ("url", "regex", "(a"),
    None,
)
VALID_COLLAPSES = (
    *CDX_FIELDS,
    "digest:1",
    "timestamp:4",
    "timestamp:8",
    "urlkey:014",
    "length:999999999",
)
INVALID_COLLAPSES = (
    "month",
    "digest:0",
    "digest:",
    "digest:1234567890",
    "digest\n",
    None,
)

MALFORMED_PAGES = (
    None,
    "",
    "<title></title><footer>cut &amp",
    "<footer> &am & <b>bold</b><br>next</FOOTER>after",
    '<div class="ad x">no</div><DIV Class=ad><p>one<p>two</div>three',
    "<h1>no</h1><article><div><h1>yes</article>!",
    "<nav></nav><a>no</a><nav><style>a{}</style><a title='>'>a<!-- b -->c<script>d</script></a></nav></stray>",
)
CATALOG = (
    {"id": "", "name": "announced"},
    {"name": "no id"},
    {
        "id": CRAWLS[1],
        "name": None,
        "from": "2024-07-01T00:00:00Z",
        "to": "2025-01-01T00:00:00+09:00",
        "more": [1],
    },
    {
        "id": CRAWLS[2],
        "name": "newer, but not first",
        "from": "2025-01-01T00:00:01",
        "to": "2025-02-30T00:00:00",
    },
    {
        "id": CRAWLS[0],
        "name": "listed twice",
        "from": "2024-01-01",
        "to": "2021-01-01T00:00:00",
    },
    {
        "id": CRAWLS[0],
        "name": "listed twice",
        "from": "2020-01-01T00:00:00",
        "to": "2024-01-01T00:00:00",
    },
)


def build_warc_record(
    body: bytes = b"",
    headers: tuple[bytes, ...] = (),
    status: bytes = b"HTTP/1.1 200 OK",
    eol: bytes = b"\r\n",
) -> bytes:
    payload = eol.join([status, *headers, b"", body])
    warc_headers = (
        b"WARC/1.0",
        b"WARC-Type: response",
        b"Content-Length: %d" % len(payload),
        b"WARC-Target-URI: http://shop.test/",
        b"WARC-Date: 2024-01-02T03:04:05Z",
        b"WARC-Record-ID: <urn:test>",
    )
    return eol.join([*warc_headers, b"", payload, b"", b""])


def member(record: bytes) -> bytes:
    return gzip.compress(record, mtime=0)


class _ArchiveGenerator(Random):
    """Random data generator for the archive's input tables."""

    def one_of(self, *options):
        return self.choice(options)

    def usually(self, default, alternatives, default_probability: float = 0.6):
        return (
            default
            if self.random() < default_probability
            else self.choice(alternatives)
        )

    def some_of(self, options, fewest: int = 0) -> list:
        return self.sample(options, self.randint(fewest, len(options)))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 5)
        )
        return self.sample(rows, len(rows))

    def url(self) -> str:
        scheme = self.usually(
            "http://", ("https://", "https://www.", "HTTP://", ""), 0.4
        )
        host = self.one_of(
            "portal.example", "forge.example", self.choice(HOSTS), self.choice(HOSTS)
        )
        return self.usually(scheme + host + self.choice(PATHS), HOT_URLS, 2 / 3)

    def time(self) -> datetime | None:
        """Return a timestamp at or around a year boundary, or occasionally None. Low cardinality makes ties common."""
        year_start = utc(
            f"{self.one_of(1969, 1997, 2000, 2015, 2018, 2020, 2021, 2023, 2024, 2024, 2025)}-01-01"
        )
        seconds = self.one_of(
            -1, 0, 0, 0.25, 1, 2, 86399, 86400, 200 * 86400, 201 * 86400
        )
        return self.usually(year_start + timedelta(seconds=seconds), [None], 0.95)

    def page(self) -> bytes:
        count = self.one_of(
            "12",
            "1,204",
            " 4.1k ",
            "2.0005K",
            "1.23456749m",
            "n/a",
            "",
            "1.",
            "1234567890123",
        )
        prefix = self.one_of("https://", "HTTP://", "//", "/", " http://")
        link = prefix + self.choice(HOSTS) + self.one_of("/", "/a?x&amp;y")
        lines = (
            f"<SPAN ID=stars><b>{count}</b></SPAN>",
            "<span id='forks'>&lt;3&nbsp;",
            '<!-- <i id="stars">0</i> -->',
            '<script>\'<a href="http://no.test" id="forks">\'</script>',
            '<a rel="releases"><em><span>4</span></em></a>',
            '<a rel="contributors x"><span>9</span></a>',
            f'<A HREF="{link}">x</A>',
            *("<p>same", "<p>same", "", "text\r"),
        )
        return "\n".join(self.some_of(lines, fewest=4)).encode()

    def served(self, body: bytes) -> bytes:
        gzipped = member(body)
        valid_gzip = (
            gzipped,
            gzipped + b"tail",
            gzipped + gzipped,
            member(gzipped),
            member(b""),
        )
        deflated = (zlib.compress(body, level) for level in (1, 3, 9))
        corrupted = (
            gzipped[:-3],
            gzipped[:-8] + bytes(8),
            b"",
            b"\x1f",
            body + b"\xe9",
        )
        return self.usually(body, (*valid_gzip, *deflated, *corrupted), 0.3)

    def history(self) -> tuple[list[dict], list[dict]]:
        captures, bodies = [], {}
        for _ in range(900):
            url = self.url()
            captured_at = self.time()
            digest = self.one_of(*DIGESTS, None)
            if captured_at and (url, captured_at) not in bodies and self.random() < 0.6:
                body = self.page()
                bodies[url, captured_at] = {
                    "url": url,
                    "captured_at": captured_at,
                    "body": self.served(body),
                }
                digest = self.usually(digest, [digest_of(body)], 0.7)
            captures.append(
                {
                    "urlkey": url_key(url) or self.one_of("", "nohost", "test"),
                    "captured_at": captured_at,
                    "url": url,
                    "mimetype": self.usually(
                        "text/html", (*EDGE_CASE_MIME_TYPES, "unk", None), 0.5
                    ),
                    "statuscode": self.usually(200, EDGE_CASE_STATUSES, 0.5),
                    "digest": digest,
                    "length": self.one_of(None, 0, -3, 10, 11, 500, 2**40),
                    "loaded_at": (captured_at or utc("2020-01-01"))
                    + timedelta(days=self.usually(0, (1, 900))),
                }
            )
        return self.with_copies(captures), self.with_copies(list(bodies.values()))

    def headers(self) -> tuple[bytes, ...]:
        content_type = self.usually(
            b"Content-Type: text/html; charset=x",
            (b"content-type: text/html", b"Content-Type: HTML"),
        )
        repeated = (b"Set-Cookie: a=1", b"Set-Cookie: b: 2", b"Vary: ", b"vary:  y ")
        malformed = (
            b"Tight:value",
            b" folded: on",
            b": nameless",
            b"Server: caf" + self.choice(EDGE_CASE_BYTES),
        )
        return tuple(
            self.some_of((content_type, b"Content-Length: 5", *repeated, *malformed))
        )

    def record(self, body: bytes) -> bytes:
        status = self.usually(
            b"HTTP/1.1 200 OK",
            (b"HTTP/2 404", b"HTTP/1.0 2000 x", b"HTTP/1.1", b"ICY 200 OK"),
        )
        record = build_warc_record(
            body, self.headers(), status, self.usually(b"\r\n", [b"\n"], 0.75)
        )
        truncated = (b"", record[:30], record[:180], record[:-9])
        bad_length = (
            record.replace(b"Length: ", b"Length: " + prefix, 1)
            for prefix in (b"x", b"9" * 30, b"1\r\nWas: ")
        )
        return self.usually(
            record, (*truncated, *bad_length, record.replace(b"WARC/1.0", b"ARC"))
        )

    def redirects(self) -> dict[str, str]:
        """Map URLs to redirect targets, covering a 22-hop chain, a redirect into a cycle and edge-case targets."""
        chain = {
            f"go/{n}": self.one_of(f"{n + 1}", f"/go/{n + 1}", f"../go/./{n + 1}#f")
            for n in range(21)
        }
        loop = {f"loop/{n}": f"//www.shop.test/loop/{n % 3 + 1}" for n in range(4)}
        edge_cases = {
            "go/21": "https://portal.example",
            "go/self": "",
            "go/none": "http:///x",
            "go/query": "?a=1",
        }
        return {
            f"http://shop.test/{path}": target
            for path, target in (chain | loop | edge_cases).items()
        }

    def with_faulty_range(self, capture: dict) -> dict:
        offset = capture["byte_offset"]
        length = capture["length"]
        return capture | self.one_of(
            {"filename": self.one_of("", "absent", "empty")},
            {"byte_offset": self.one_of(None, -1, offset + 1, 2**62)},
            {"length": self.one_of(None, 0, length - 1, length + 50, 2**63 - 1)},
        )

    def crawls(self) -> tuple[list[dict], list[dict]]:
        warcinfo = member(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n\r\n")
        files = {f"warc/{n} a+b.warc.gz": warcinfo if n % 2 else b"" for n in range(6)}

        def archive_record(
            url: str, status: int | None, crawl_id: str, record: bytes, digest: str
        ) -> dict:
            name = self.choice(list(files))
            gzipped = member(record)
            pointer = {
                "filename": name,
                "byte_offset": len(files[name]),
                "length": len(gzipped),
                "crawl_id": crawl_id,
            }
            files[name] += gzipped
            mimetype = self.usually("text/html", EDGE_CASE_MIME_TYPES)
            return pointer | dict(
                url=url,
                captured_at=self.time(),
                mimetype=mimetype,
                statuscode=status,
                digest=digest,
            )

        captures = []
        for url, target in self.redirects().items():
            record = build_warc_record(
                b"",
                (
                    *self.headers(),
                    self.one_of(b"Location: ", b"location: ") + target.encode(),
                ),
            )
            captures.append(
                archive_record(
                    url, self.one_of(301, 302, 303, 307, 308), CRAWLS[1], record, "-"
                )
            )
        for _ in range(400):
            body = self.one_of(
                self.page(), self.page() * 9, member(self.page()), b"a\r\n\r\nb"
            )
            status, digest = self.usually(200, EDGE_CASE_STATUSES), self.one_of(
                *DIGESTS, digest_of(body)
            )
            capture = archive_record(
                self.url(), status, self.choice(CRAWLS), self.record(body), digest
            )
            invalid_capture = self.with_faulty_range(capture)
            captures += self.usually(
                [capture], ([invalid_capture], [capture, invalid_capture]), 0.7
            )

        truncated_file, corrupt_file = list(files)[:2]
        files[truncated_file] = files[truncated_file][:-10]
        files[corrupt_file] = (
            files[corrupt_file][:-700] + b"damage" + files[corrupt_file][-694:]
        )
        files["empty"] = b""
        return self.with_copies(captures), [
            {"filename": name, "file_bytes": data} for name, data in files.items()
        ]

    def as_sent(self, value: datetime | int | None, edge_cases: tuple[str, ...]) -> str:
        text = f"{value:%Y%m%d%H%M%S}" if isinstance(value, datetime) else str(value)
        return self.usually(text, edge_cases, 0 if value is None else 0.9)

    def history_line(self, capture: dict) -> dict:
        tokens = {
            "urlkey": capture["urlkey"],
            "timestamp": self.as_sent(capture["captured_at"], INVALID_TIMESTAMPS),
            "original": capture["url"],
            "mimetype": capture["mimetype"] or "-",
            "statuscode": self.as_sent(capture["statuscode"], EDGE_CASE_NUMBERS),
            "digest": capture["digest"] or "-",
            "length": self.as_sent(capture["length"], EDGE_CASE_NUMBERS),
        }
        fields = self.usually(
            CDX_FIELDS,
            (
                ("original", "urlkey", "timestamp", "urlkey"),
                ("length", "size", None),
                (),
            ),
        )
        line = (
            self.usually(" ", ("\t", " \v\f"))
            .join(tokens[name] for name in CDX_FIELDS if name in fields)
            .encode()
        )
        suffixes = (b" extra\r", self.choice(EDGE_CASE_BYTES), "\xa0x".encode())
        malformed = (
            b"",
            b" \r",
            line[:20],
            b" " + line,
            *(line + suffix for suffix in suffixes),
        )
        return {"field_names": list(fields), "raw_line": self.usually(line, malformed)}

    def crawl_line(self, capture: dict) -> dict:
        entry = {
            "url": self.usually(capture["url"], (12, None, ""), 0.9),
            "timestamp": self.as_sent(capture["captured_at"], INVALID_TIMESTAMPS),
            "mime": self.usually(capture["mimetype"], [None], 0.9),
            "status": self.usually(
                self.as_sent(capture["statuscode"], EDGE_CASE_NUMBERS), (True, 2.5), 0.9
            ),
            "digest": capture["digest"],
            "filename": capture["filename"],
            "offset": self.as_sent(capture["byte_offset"], ("",)),
            "length": capture["length"],
            **self.usually({}, [{"URL": "x", "more": {"url": [1]}}]),
        }
        keys = self.sample(list(entry), self.usually(len(entry), [len(entry) - 1], 0.8))
        line = json.dumps(
            {key: entry[key] for key in keys}, ensure_ascii=self.one_of(True, False)
        ).encode()
        suffixed = (line + suffix for suffix in (b" \r", b"x", b"]", b"," + line))
        mutated = (
            line.replace(b'"', b"'"),
            line.replace(b"://", b"://" + self.choice(EDGE_CASE_BYTES)),
            line[:-1] + b",}",
        )
        malformed = (
            b"",
            b"{}",
            b" " + line,
            line[:-1],
            b"[" + line + b"]",
            *suffixed,
            *mutated,
        )
        return {
            "crawl_id": capture["crawl_id"],
            "raw_line": self.usually(line, malformed),
        }

    def lines(
        self, build_line: Callable[[dict], dict], captures: list[dict]
    ) -> list[dict]:
        return [
            {
                "line_id": line_id,
                "received_at": utc("2026-01-01") + timedelta(hours=self.randrange(3)),
                **build_line(capture),
            }
            for line_id, capture in enumerate(self.choices(captures, k=400))
        ]

    def lookup(self, lookup_id: int) -> dict:
        filters = self.sample(VALID_FILTERS, self.one_of(0, 0, 1, 2))
        return {
            "lookup_id": lookup_id,
            "url_pattern": self.choice(URL_PATTERNS),
            "filters": self.usually(
                filters, (None, [*filters, self.choice(INVALID_FILTERS)]), 0.85
            ),
            "from_ts": self.usually(None, [self.time()], 0.7),
            "to_ts": self.usually(None, [self.time()], 0.7),
            "max_results": self.usually(
                self.one_of(None, 1, 3, 20, 1000), (0, -1), 0.9
            ),
        }

    def history_lookup(self, lookup_id: int) -> dict:
        fields = self.one_of(
            None,
            [],
            ["url", "response"],
            ["month", "response", "month"],
            ["length", "urlkey", "year"],
        )
        collapses = self.choices(VALID_COLLAPSES, k=self.randrange(4))
        return self.lookup(lookup_id) | {
            "field_names": self.usually(fields, (["warc"], [None]), 0.95),
            "skip_rows": self.usually(None, (0, 2, 2, 30, -1)),
            "latest": self.one_of(None, False, True),
            "collapses": self.usually(
                collapses, (None, [self.choice(INVALID_COLLAPSES)]), 0.8
            ),
        }

    def crawl_lookup(self, lookup_id: int) -> dict:
        fields = self.one_of(
            [],
            ["mimetype", "warc", "url"],
            ["length", "statuscode"] * 2,
            ["crawl_id", "response"],
        )
        return self.lookup(lookup_id) | {
            "field_names": self.usually(fields, (None, ["year"]), 0.9),
            "crawl_ids": self.one_of(
                None,
                None,
                [],
                [None],
                ["unknown"],
                [CRAWLS[0], None, CRAWLS[0], CRAWLS[3], ""],
            ),
        }

    def lookups(self, build_lookup: Callable[[int], dict]) -> list[dict]:
        rows = [build_lookup(lookup_id) for lookup_id in range(200)]
        return rows + [
            row | {"lookup_id": row["lookup_id"] + 1000} for row in rows[:40]
        ]

    def attempts(self, captures: list[dict]) -> list[dict]:
        transient_errors = (
            "HTTP 503",
            "read timeout",
            "connection reset",
            "Gateway Timeout %s",
        )
        rows = [
            {
                "fetch_id": fetch_id,
                "attempt": attempt,
                "url": self.usually(capture["url"], (None, ""), 0.9),
                "captured_at": capture["captured_at"],
                "started_at": utc("2026-01-01"),
                "elapsed_ms": self.usually(10, (None, 89_950, 179_999, 2**31 - 1), 0.7),
                "failure": self.usually(
                    self.choice(transient_errors),
                    ("HTTP 404", "Connection refused", "", None, None),
                ),
            }
            for fetch_id, capture in enumerate(self.choices(captures, k=300))
            for attempt in self.one_of(
                range(1, 2),
                range(1, 4),
                range(1, 6),
                range(1, 8),
                (2, 3),
                (1, 3),
                (0, 1),
            )
        ]
        return self.with_copies(rows)


def write_edge_case_archive(output_dir: Path, seed: int = 1) -> None:
    """Write each input table as a directory of Parquet part files."""
    generator = _ArchiveGenerator(seed)
    history, bodies = generator.history()
    crawls, files = generator.crawls()
    tables = {
        "history_captures": history,
        "replay_bodies": bodies,
        "crawl_captures": crawls,
        "warc_files": files,
        "history_lines": generator.lines(generator.history_line, history),
        "crawl_lines": generator.lines(
            generator.crawl_line,
            [row for row in crawls if row["crawl_id"] != CRAWLS[2]],
        ),
        "history_lookups": generator.lookups(generator.history_lookup),
        "crawl_lookups": generator.lookups(generator.crawl_lookup),
        "fetch_attempts": generator.attempts(history),
        "catalog_fetches": [
            (utc("2025-01-01"), "<h1>Busy</h1>"),
            (utc("2025-03-01"), json.dumps(CATALOG, indent=1)),
            (utc("2025-02-01"), '[{"id": "older"}]'),
        ],
        "pages": [
            (page_id, html and generator.url(), html)
            for page_id, html in enumerate(MALFORMED_PAGES)
        ],
    }
    for name, rows in tables.items():
        for part in range(3):
            write_parquet(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                rows[part::3],
                name,
            )
