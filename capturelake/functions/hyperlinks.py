"""Resolve and rewrite the links in archived pages."""

from collections.abc import Iterator, Mapping
from urllib.parse import quote as percent_encoded

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from capturelake.functions.expression import quote, sql_expression
from capturelake.functions.html import (
    ATTRIBUTE,
    INVALID_BYTE,
    WHITESPACE,
    parse_attributes,
    scan_markup,
)

_WEB_URL = quote("(?i)^https?://")
_SCHEME = quote("^[A-Za-z][A-Za-z0-9+.-]*+:")
_BASE_PARTS = quote(r"^([^/]*//[^/?#]*)(([^?#]*/)?[^?#]*)(\?[^#]*)?")
_REFERENCE_PARTS = quote(r"^([^?#]*)(\?[^#]*)?")
_DOT_STEP = quote(r"/\.\.?(/|\z)")
_LAST_DOT_STEP = quote(r"/\.\.?\z")


@sql_expression
def link_url(page_url: str, href: str) -> str:
    """Resolve ``href`` against ``page_url`` per RFC 3986, without percent-encoding. Returns null for non-HTTP(S) links."""
    origin, base_path, base_dir, base_query = (
        f"regexp_extract({page_url}, {_BASE_PARTS}, {n})" for n in range(1, 5)
    )
    path, query = (f"regexp_extract({href}, {_REFERENCE_PARTS}, {n})" for n in (1, 2))
    merged_path = (
        f"if(startswith({href}, '/'), '', '/' || substr({base_dir}, 2)) || {path}"
    )
    return f"""CASE
        WHEN {href} RLIKE {_WEB_URL} THEN {href}
        WHEN startswith({href}, '//') THEN 'https:' || {href}
        WHEN {href} RLIKE {_SCHEME} OR NOT {page_url} RLIKE {_WEB_URL} THEN NULL
        WHEN {path} = '' THEN {origin} || {base_path} || if({query} = '', {base_query}, {query})
        ELSE {origin} || {_remove_dot_segments(f"({merged_path})")} || {query} END"""


def _remove_dot_segments(path: str) -> str:
    segments = f"split(substr(regexp_replace({path}, {_LAST_DOT_STEP}, '$0/'), 2), '/')"
    reducer = """(kept, step) -> CASE step
        WHEN '.' THEN kept WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0)) ELSE kept || array(step) END"""
    normalized_segments = (
        f"aggregate({segments}, CAST(array() AS array<string>), {reducer})"
    )
    return f"if({path} RLIKE {_DOT_STEP}, '/' || array_join({normalized_segments}, '/'), {path})"


def _iter_rewritten_chunks(html: str, targets: Mapping[str, str]) -> Iterator[str]:
    position = 0
    for _, tag, markup in scan_markup(html):
        if tag != "a" or markup[1]:
            continue
        attributes = ATTRIBUTE.finditer(html, *markup.span(3))
        if href_match := next(
            (attribute for attribute in attributes if attribute[1].lower() == "href"),
            None,
        ):
            href = parse_attributes(INVALID_BYTE.sub("?", href_match[0]))["href"].strip(
                WHITESPACE
            )
            if href in targets and href_match.lastindex > 1:
                _, separator, fragment = href.partition("#")
                yield html[position : href_match.start(href_match.lastindex)]
                yield targets[href] + separator + percent_encoded(fragment, "%")
                position = href_match.end(href_match.lastindex)
    yield html[position:]


def _rewrite_page_links(page: bytes | None, targets: list[dict] | None) -> bytes | None:
    if not (page and targets):
        return page
    chunks = _iter_rewritten_chunks(
        page.decode("utf-8", "surrogateescape"), dict(map(dict.values, targets))
    )
    return "".join(chunks).encode("utf-8", "surrogateescape")


@arrow_udf(BinaryType())
def rewrite_links(pages: pa.Array, targets: pa.Array) -> pa.Array:
    """Rewrite each page's links using its (href, path) structs, preserving fragments and all other bytes."""
    return pa.array(
        map(_rewrite_page_links, pages.to_pylist(), targets.to_pylist()), pa.binary()
    )
