"""Edge case tests for column functions, and fuzz tests against their brute-force reference implementations."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from capturelake.functions import patterns, times, urls
from capturelake.functions.compression import decompress_first_stream
from capturelake.functions.digests import sha1_to_base32
from capturelake.functions.expression import quote
from capturelake.functions.html import link_targets, select_texts
from capturelake.functions.text import counter_value, repair_utf8
from capturelake.operators.content import parse_records
from tests.support.awkward_archive import member, build_warc_record
from tests.support.brute_force import parsing
from tests.support.rows import create_df, collect_tuples, utc, values


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression over column ``x`` for each input value."""
    return lambda column, inputs, data_type="string": values(
        create_df(spark, zip(inputs), f"x {data_type}").select(column)
    )


def generate_fuzz_inputs(fragments, count: int, max_fragments: int) -> list:
    rng = Random(7)
    return [
        fragments[0][:0].join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_url_keys(apply):
    cases = {
        "http://www.Portal.example:80": "example,portal)/",
        "https://blog.Portal.example:8080/a/?z=1&b=2#top": "example,portal,blog:8080)/a?b=2&z=1",
        "https://portal.example:80/": "example,portal:80)/",
        "portal.example:443/a//": "example,portal:443)/a/",
        "ftp://me@home@www12.www.portal.example?x@y/z": "example,portal,www)/?x@y/z",
        "wwwx.example/É?": "example,wwwx)/é",
        "portal.example/go?to=http://other.test/": "example,portal)/go?to=http://other.test/",
        "http:///path": None,
        "http://www./": None,
        "": None,
        None: None,
    }
    assert apply(urls.url_key("x"), cases) == list(cases.values())


URL_PIECES = (
    "http://",
    "HTTPS://",
    "www",
    "1",
    "a",
    "É",
    ".",
    ".",
    ":",
    ":80",
    ":443",
    "/",
    "/",
    *"?&#@),* \n",
)


def test_url_key_matches_brute_force_on_random_text(apply):
    texts = generate_fuzz_inputs(URL_PIECES, 5000, 9)
    assert apply(urls.url_key("x"), texts) == list(map(parsing.url_key, texts))


def test_url_key_does_not_truncate_long_urls(apply):
    url = (
        "http://"
        + "me@" * 20_000
        + "a." * 20_000
        + "test"
        + "/b" * 50_000
        + "?"
        + "z=1&y=2&" * 20_000
    )
    assert apply(urls.url_key("x"), [url]) == [parsing.url_key(url)]


def test_relative_urls_are_resolved(apply):
    cases = {
        "../c?x": "https://portal.example/c?x",
        "//other.test/": "https://other.test/",
        "": "https://portal.example/a/b",
        "http:///no-host": "http:///no-host",
        "//[broken": None,
        None: None,
    }
    base_url = lit("https://portal.example/a/b")
    assert apply(urls.resolve_url(base_url, col("x")), cases) == list(cases.values())


def test_timestamp_parse_and_format_round_trip(apply):
    # The third value falls in the session time zone's DST gap, and the fourth in its DST overlap.
    timestamps = [
        "20240120000000",
        "19691231235959",
        "20240310023000",
        "20241103040000",
        "00010101000000",
        "99991231235959",
    ]
    assert (
        apply(times.time_digits(times.parse_time_digits.sql("x")), timestamps)
        == timestamps
    )
    assert apply(times.parse_time_digits("x"), timestamps[:1]) == [utc("2024-01-20")]


def test_invalid_timestamps_parse_to_null(apply):
    texts = [
        "20230229000000",
        "20240101240000",
        "20240101000060",
        "00000101000000",
        "2024010100000",
        "20240101000000\n",
    ]
    assert apply(times.parse_time_digits("x"), texts) == [None] * len(texts)


def test_repair_utf8_matches_brute_force_on_random_bytes(apply):
    # Synthetic corrupt text: the boundary bytes of every UTF-8 range, plus one very long value.
    fragments = [
        bytes([byte])
        for byte in bytes.fromhex(
            "00 3F 61 7F 80 8F 90 9F A0 BF C0 C2 DF E0 E1 ED EF F0 F4 F5 FF"
        )
    ]
    inputs = [
        *generate_fuzz_inputs(fragments, 5000, 7),
        "aé€".encode() * 100_000 + b"\xff",
    ]
    assert apply(repair_utf8("x"), inputs, "binary") == list(
        map(parsing.repaired, inputs)
    )


def test_decompression_never_returns_partial_output(monkeypatch):
    monkeypatch.setattr("capturelake.functions.compression._STEP_BYTES", 100)
    compressed = member(bytes(1000))
    blocks = [compressed[:15], compressed[15:] + b"next member"]
    assert decompress_first_stream(blocks) == (bytes(1000), 1000, len(compressed))
    assert decompress_first_stream(blocks[:1]) is None

    monkeypatch.setattr("capturelake.functions.compression._ROW_BYTES", 999)
    assert decompress_first_stream(blocks) == (None, 1000, len(compressed))
    assert decompress_first_stream([compressed[:-8] + bytes(8)]) is None


def test_large_header_list_with_duplicates_preserves_order(spark):
    headers = [b"H%d: %d" % (i % 30_000, i) for i in range(32_000)]
    records_df = create_df(
        spark, [(build_warc_record(headers=tuple(headers)),)], "record binary"
    )
    expected = [
        (f"H{i}", ", ".join(map(str, range(i, 32_000, 30_000)))) for i in range(30_000)
    ]
    assert values(parse_records(records_df).select("response.headers")) == [
        tuple(expected)
    ]


def test_counter_values(apply):
    cases = {
        "4.1k": 4100,
        "1,204": 1204,
        "2M": 2_000_000,
        "0.5": 1,
        "0.49999999999": 0,
        "1.0000005m": 1_000_001,
        "999999999999.9999999m": 10**18,
        "1234567890123": None,
        "1.": None,
        ".5": None,
        "1 k": None,
        "": None,
    }
    assert apply(counter_value("x"), cases) == list(cases.values())


def test_digests_are_standard_base32(apply):
    bodies = generate_fuzz_inputs([b"a", b"\0", b"\xff"], 300, 12)
    assert apply(sha1_to_base32("sha1(x)"), bodies, "binary") == list(
        map(parsing.digest_of, bodies)
    )


def test_quote_escapes_special_characters(spark):
    text = "it's \\n ${env:HOME} \\u0041 %_\n\0"
    assert values(spark.sql(f"SELECT {quote(text)}")) == [text]


@pytest.mark.parametrize(
    ("test", "pattern", "fitting", "other"),
    [
        (patterns.like, "a_c\\%", "abc\\\nd", "ac\\d"),
        (patterns.glob, "*_?%", "x_?%", "xa?b"),
        (patterns.contains_regex, "[0-9]", "a1b", "ab"),
        (patterns.matches_regex, "a|ab", "ab", "ab\n"),
        (patterns.matches_regex, r"\Qa.b", "a.b", "axb"),
        (patterns.matches_regex, "(?x) a b # comment", "ab", "a b"),
    ],
)
def test_text_patterns(apply, test, pattern, fitting, other):
    assert apply(test("x", pattern), [fitting, other, None]) == [True, False, None]


@pytest.mark.parametrize("pattern", ["(a", "a)(b", "*", "a\\"])
def test_malformed_regex_fails_fast(spark, pattern):
    with pytest.raises(ValueError, match="Malformed regular expression"):
        patterns.matches_regex("url", pattern)


def test_parse_records_matches_brute_force_on_random_records(spark):
    # Synthetic corrupt records.
    fragments = (
        b"WARC/1.0",
        b"HTTP/1.1 ",
        b"200",
        b"\r\n",
        b"\r\n",
        b"\n",
        b"\r",
        b"A: b",
        b"Content-Length: 9",
        b"\xe9",
    )
    records = [
        *generate_fuzz_inputs(fragments, 3000, 16),
        build_warc_record(b"x" * 500_000, (b"Long: " + b"\r-" * 100_000,)),
    ]
    parsed_df = parse_records(
        create_df(spark, zip(records), "record binary")
    ).selectExpr(
        "record",
        "warc.*",
        "response.http_version",
        "http_status",
        "response.headers AS http",
        "response.body",
    )
    expected = [
        tuple(
            tuple(field.items()) if isinstance(field, dict) else field
            for field in parsing.parse_record(record).values()
        )
        for record in records
    ]
    assert collect_tuples(parsed_df) == expected


@pytest.mark.parametrize(
    ("selector", "html", "text"),
    [
        ("#a", "<p ID=a> one <b>two</b>\n</p>three", "one two"),
        ("#a", "<p id=A>case matters in values", None),
        ("p", "<div><p>ends with its parent</div>more", "ends with its parent"),
        ("p", "<p>a</i>b<br>c</p>", "abc"),
        ("br", "<br>void elements hold nothing", ""),
        (
            "p",
            "<!-- <p>no --><script>'<p>no</p>'</SCRIPT ><p>1 < 2<style>p{}</style>",
            "1 < 2",
        ),
        ("p", "<p>&amp;lt; &#x41;&nbsp;", "&lt; A\xa0"),
        pytest.param(
            "p",
            f"<p>&#{'0' * 5000}65;&#{'9' * 5000};",
            "A\ufffd",
            id="very long numbers",
        ),
        ("p", '<p>cut off<a href="x>y', "cut off"),
        ("div div p", "<div><p>no</p></div><div><ul><div><i><p>yes", "yes"),
        (
            "a[href='/x?a&b c'][rel=up] span",
            '<a rel=up href="/x?a&amp;b c" rel=no><span>7</span></a>',
            "7",
        ),
    ],
)
def test_extracts_text_by_css_selector(apply, selector, html, text):
    assert apply(select_texts("x", {"text": selector}).text, [html, None]) == [
        text,
        None,
    ]


@pytest.mark.parametrize(
    "selector", ["", ".ad", "a > b", "a, b", "a[href]", "p:first-child"]
)
def test_unsupported_selectors_are_rejected(spark, selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        select_texts("html", {"text": selector})


def test_link_targets(apply):
    html = "<A HREF=' /a?x=1&amp;y=2&region=3 '><a name=b><link href=c><!--<a href=d>--><a title='>' href=e><a href=e>"
    assert apply(link_targets("x"), [html]) == [("/a?x=1&y=2&region=3", "e")]
