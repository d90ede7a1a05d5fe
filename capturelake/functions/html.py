"""Extract text and links from archived HTML, which is often too malformed for Spark's XML functions.

Markup inside comments, scripts and styles is ignored, and an unclosed element ends with its parent.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from capturelake.functions.compression import decompress_body
from capturelake.storage import iter_python_values

# One step of a selector: the required tag name (empty for any tag) and the required attribute values.
SelectorStep = tuple[str, dict[str, str]]

WHITESPACE = " \t\n\v\f\r"
_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*))*+)(>?)"""
    r"|<(?:[!?]|/(?!\Z))[^>]*>?",
    _FLAGS,
)
ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
INVALID_BYTE = re.compile("[\udc80-\udcff]")
_ENTITY = re.compile(r"&(#\w+;?|[a-z0-9]++(?:;|(?!=)))", _FLAGS)
_NUMERIC_ENTITY = re.compile("&#0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", _FLAGS) for tag in ("script", "style")
}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_SELECTOR_CONDITION = r"""#([\w-]+)|\[([\w:-]+)=(?:"([^"]*)"|'([^']*)'|([\w-]+))\]"""
_SELECTOR_STEP = re.compile(
    rf"(?=\S)([A-Za-z][\w-]*+)?((?:{_SELECTOR_CONDITION})*+)(?:\s+|\Z)"
)


def scan_markup(html: str) -> Iterator[tuple[str, str, re.Match | None]]:
    """Yield (preceding text, tag, match). Match groups are slash, name and attribute text; trailing text has no match."""
    position = 0
    while markup := _MARKUP.search(html, position):
        tag = markup[2].lower() if markup[4] else ""
        yield html[position : markup.start()], tag, markup
        position = markup.end()
        if tag in _RAW_TEXT_END_PATTERNS and not markup[1]:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield html[position:], "", None


def tokenize_markup(html: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield (preceding text, tag, attribute text). Only start tags have attribute text; non-tag markup has an empty tag."""
    return (
        (text, tag, markup[3] if tag and not markup[1] else None)
        for text, tag, markup in scan_markup(html)
    )


def decode_text(text: str) -> str:
    """Decode character references. Oversized numeric ones are truncated first, as ``unescape`` could fail on them."""
    return unescape(_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text


def _decode_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute value. Names must match in full, which keeps ``?a=1&region=2`` intact."""
    return (
        decode_text(entity[0])
        if entity[1][0] == "#" or entity[1] in html5
        else entity[0]
    )


def parse_attributes(text: str) -> dict[str, str]:
    """Parse attribute text into decoded values keyed by lowercase name, keeping the first of any duplicates."""
    attributes: dict[str, str] = {}
    for name, *value_groups in ATTRIBUTE.findall(text):
        attributes.setdefault(
            name.lower(), _ENTITY.sub(_decode_entity, "".join(value_groups))
        )
    return attributes


def _parse_selector(selector: str) -> list[SelectorStep]:
    steps = list(_SELECTOR_STEP.finditer(selector.strip()))
    if not steps or "".join(step[0] for step in steps) != selector.strip():
        raise ValueError(
            f'Unsupported selector {selector!r}: use tag, #id and [name="value"], separated by spaces'
        )
    return [
        (
            (step[1] or "").lower(),
            {
                name.lower() or "id": element_id + "".join(values)
                for element_id, name, *values in re.findall(
                    _SELECTOR_CONDITION, step[2]
                )
            },
        )
        for step in steps
    ]


def _matches_step(step: SelectorStep, tag: str, attributes: str) -> bool:
    required_tag, required_attrs = step
    return required_tag in ("", tag) and (
        not required_attrs
        or required_attrs.items() <= parse_attributes(attributes).items()
    )


def _extract_first_match_texts(
    html: str, selectors: Sequence[list[SelectorStep]]
) -> list[str | None]:
    results: list[str | None] = [None] * len(selectors)
    # State per pending selector: its steps, the depths of the open elements that matched them, and the collected text.
    pending = {index: (steps, [], []) for index, steps in enumerate(selectors)}
    open_tags: list[str] = []
    open_counts: Counter[str] = Counter()

    def unwind_matches(depth: int) -> None:
        for index, (steps, matched_depths, chunks) in list(pending.items()):
            if len(matched_depths) == len(steps) and matched_depths[-1] >= depth:
                results[index] = "".join(map(decode_text, chunks)).strip(WHITESPACE)
                del pending[index]
            while matched_depths and matched_depths[-1] >= depth:
                matched_depths.pop()

    for text, tag, attributes in tokenize_markup(html):
        is_start_tag = tag and attributes is not None
        for steps, matched_depths, chunks in pending.values():
            if len(matched_depths) == len(steps):
                chunks.append(text)
            elif is_start_tag and _matches_step(
                steps[len(matched_depths)], tag, attributes
            ):
                matched_depths.append(len(open_tags))
        if is_start_tag:
            open_tags.append(tag)
            open_counts[tag] += 1
        if open_counts[tag] and (not is_start_tag or tag in VOID_TAGS):
            closed_tag = None
            while closed_tag != tag:
                closed_tag = open_tags.pop()
                open_counts[closed_tag] -= 1
            unwind_matches(len(open_tags))
            if not pending:
                break
    unwind_matches(0)
    return results


def select_texts(html: Column | str, selectors: Mapping[str, str]) -> Column:
    """Return a struct with the text of each selector's first match (null if none), using a single pass over the page.

    Selectors support ``tag``, ``#id`` and ``[name="value"]``, with a space as the descendant combinator.
    """
    if not selectors:
        raise ValueError("At least one selector is needed")
    names = list(selectors)
    parsed_selectors = [_parse_selector(selector) for selector in selectors.values()]

    @arrow_udf(StructType([StructField(name, StringType()) for name in names]))
    def extract_texts(pages: pa.Array) -> pa.Array:
        rows = [
            tuple(_extract_first_match_texts(page or "", parsed_selectors))
            for page in pages.to_pylist()
        ]
        return pa.array(rows, pa.struct([(name, pa.string()) for name in names]))

    return extract_texts(html)


def _extract_hrefs(html: str) -> list[str]:
    anchors = (
        parse_attributes(attributes)
        for _, tag, attributes in tokenize_markup(html)
        if tag == "a" and attributes
    )
    return list(
        dict.fromkeys(
            anchor["href"].strip(WHITESPACE) for anchor in anchors if "href" in anchor
        )
    )


def _page_to_str(page: str | bytes | None) -> str:
    if isinstance(page, bytes):
        return INVALID_BYTE.sub(
            "?", decompress_body(page).decode("utf-8", "surrogateescape")
        )
    return page or ""


@arrow_udf(ArrayType(StringType()))
def link_targets(pages: pa.Array) -> pa.Array:
    """Extract the distinct ``href`` values of each page's ``a`` elements, in document order.

    Pages are strings or raw response bodies. Bodies are decompressed and decoded here, with one ``?`` per invalid byte,
    because a separate UDF would need another Python worker per task and transfer whole batches of decompressed pages.
    """
    return pa.array(
        [_extract_hrefs(_page_to_str(page)) for page in iter_python_values(pages)],
        pa.list_(pa.string()),
    )
