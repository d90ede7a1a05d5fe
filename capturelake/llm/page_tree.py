"""Parse a web page into a tree of blocks, with the character, tag and link counts used to compute densities.

No visible text is removed here. Boilerplate markup only down-weights a block by counting a fraction of its characters
and tags as links: all of them if the markup clearly identifies a menu, an advert or similar, and most of them if it is
only a weak signal.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from capturelake.functions.html import (
    VOID_TAGS,
    decode_text,
    tokenize_markup,
    parse_attributes,
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
PROSE = HEADINGS | frozenset("p blockquote pre ul ol dl table figure section".split())

_TEXT = "#text"
_LANDMARKS = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_BLOCK_TAGS = (
    PROSE
    | _LANDMARKS
    | _BOILERPLATE_TAGS
    | frozenset(
        """address br caption center dd details div dt fieldset figcaption form hr li summary
    tbody td tfoot th thead tr""".split()
    )
)
# Elements whose content is not rendered as part of the body text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe label noframes noscript object select svg template textarea title
    video""".split()
)
# Open elements that each start tag implicitly closes. Block tags also close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Attributes that name an element, and the keywords matched in them: boilerplate indicators, neutral layout words,
# and words that show the name describes a state instead (e.g. "has-sidebar").
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop", "aria-label"})
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply respond
    share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons container global icons inner item left links list main outer page
    panel post posts primary reader right secondary section site slot stories top unit user wrap wrapper""".split()
)
_STATE_WORDS = frozenset("category has is no tag with without".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Headings of comment and related-article sections. A bare "Comments" or "Replies" could also be a content heading.
_TRAILING_SECTION_HEADING = re.compile(
    r"""(?: (?:\d+|one|no|reader|readers'?|user) \s (?:comment|repl(?:y|ie)|response)s? | (?P<bare>comments|replies)
    | (?:leave|add|post) \s a \s (?:comment|reply) | (?:related|more|recent) \s (?:articles|posts|stories)
    ) [\s:()\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
_NAMED, _HINTED = 1.0, 0.75


@dataclass(eq=False, repr=False)
class Node:
    """A block element, or a run of ``text`` and inline elements between blocks.

    Counts include all descendants. ``discount`` is the fraction of the content that counts as links even if unlinked.
    """

    tag: str
    parent: "Node | None"
    text: str = ""
    discount: float = 0
    chars: int = 0
    link_chars: float = 0
    tags: int = 0
    links: float = 0
    has_title: bool = False
    holds: set[str] = field(default_factory=set)


def parse_page(html: str) -> list[Node]:
    """Parse HTML and return the body node, followed by all nodes that contain text in document order."""
    builder = _TreeBuilder()
    for text, tag, attribute_text in tokenize_markup(html):
        if text:
            builder.add_text(text)
        if tag in ("", "html", "head", "body", "script", "style"):
            continue
        if attribute_text is None:
            builder.end(tag)
        else:
            builder.start(tag, attribute_text)
    builder.end_run()

    _discount_trailing_sections(builder.nodes)
    _aggregate_sizes(builder.nodes)
    _propagate_discounts(builder.nodes)
    _aggregate_weights(builder.nodes)
    return [node for node in builder.nodes if node.chars or not node.parent]


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    in_link: bool = False
    in_article: bool = False
    is_unread: bool = False


class _TreeBuilder:
    """Collects the nodes of a page, parents before their children. An unclosed element ends with its parent."""

    def __init__(self) -> None:
        self.nodes = [Node("body", None)]
        self._open = [_OpenElement("", self.nodes[0])]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = self._links = 0
        self._has_own_words = False

    def add_text(self, text: str) -> None:
        if not self._open[-1].is_unread:
            self._parts.append(decode_text(text))
            if self._open[-1].in_link:
                self._link_chars += len(self._parts[-1].strip())
            elif not self._has_own_words:
                self._has_own_words = any(map(str.isalnum, self._parts[-1]))

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
            while tag != "br" and (
                (parent_tag := self._open[-1].block.tag) == "p"
                or parent_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.end(parent_tag)
        else:
            self._tags += 1
        if tag in VOID_TAGS or (tag in _SKIPPED_TAGS and attribute_text.endswith("/")):
            return

        _, block, in_link, in_article, is_skipped = self._open[-1]
        attributes = parse_attributes(attribute_text) if attribute_text else {}
        is_link = tag == "a" and "href" in attributes
        is_skipped = is_skipped or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            block = Node(
                tag, block, discount=_boilerplate_discount(tag, attributes, in_article)
            )
            self.nodes.append(block)
        self._links += is_link
        self._open.append(
            _OpenElement(
                tag,
                block,
                in_link or is_link,
                in_article or tag in _LANDMARKS,
                is_skipped,
            )
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_run()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def end_run(self) -> None:
        if not (self._parts or self._tags):
            return
        block = self._open[-1].block
        if text := " ".join("".join(self._parts).split()):
            run = Node(
                _TEXT, block, text, chars=len(text), tags=self._tags, links=self._links
            )
            if self._has_own_words:
                run.link_chars = min(self._link_chars, len(text) - 1)
            elif self._link_chars:
                # Count separators between menu links as link text. Discount headings less, as they often self-link.
                run.discount = _HINTED if block.tag in HEADINGS else _NAMED
            self.nodes.append(run)
        else:
            block.tags += self._tags
            block.links += self._links
        self._parts, self._link_chars, self._tags, self._links, self._has_own_words = (
            [],
            0,
            0,
            0,
            False,
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_INVISIBLE.search(attributes["style"]))
    )


def _boilerplate_discount(
    tag: str, attributes: dict[str, str], in_article: bool
) -> float:
    """Compute an element's boilerplate discount from its tag and attributes.

    ``ad-slot`` is a strong signal and ``social-policy`` a weak one. Article headers are exempt, as they hold the title.
    """
    keywords = (
        _BOILERPLATE_WORDS - {"header"}
        if in_article and attributes
        else _BOILERPLATE_WORDS
    )
    discount = _NAMED * (
        tag == "form"
        or tag in _BOILERPLATE_TAGS
        and not (in_article and tag == "header")
    )
    for attribute in attributes.keys() & _NAMING_ATTRIBUTES if tag != "main" else ():
        # Require an exact match for labels (free text) and for heading or section ids (usually title slugs).
        is_slug = attribute == "id" and tag in HEADINGS | {"section"}
        if (
            not (is_slug or attribute == "aria-label")
            or attributes[attribute].lower() in keywords
        ):
            for name in attributes[attribute].split():
                words = {word.lower() for word in _NAME_WORD.findall(name)}
                if words & keywords and not words & _STATE_WORDS:
                    is_strong_match = words - keywords <= _LAYOUT_WORDS and not (
                        is_slug and in_article
                    )
                    discount = max(discount, _NAMED if is_strong_match else _HINTED)
    return discount


def _discount_trailing_sections(nodes: list[Node]) -> None:
    """Discount comment and related-article headings together with their following siblings.

    A section is not discounted if an ordinary sibling heading of the same or higher rank follows it.
    """
    sections: dict[Node, tuple[float, list[Node]]] = {}
    for node, next_node in zip(nodes, [*nodes[1:], nodes[0]]):
        if node.tag in HEADINGS:
            if (
                node.tag != "h1"
                and next_node.parent is node
                and (match := _TRAILING_SECTION_HEADING.fullmatch(next_node.text))
            ):
                sections.setdefault(
                    node.parent, (_HINTED if match["bare"] == match[0] else _NAMED, [])
                )
            elif (
                node.parent in sections and node.tag <= sections[node.parent][1][0].tag
            ):
                del sections[node.parent]
        if node.parent in sections:
            sections[node.parent][1].append(node)
    for discount, section in sections.values():
        for node in section:
            node.discount = max(node.discount, discount)


def _aggregate_sizes(nodes: list[Node]) -> None:
    page_chars = sum(
        (node.chars - node.link_chars) * (1 - node.discount) for node in nodes
    )
    for node in nodes[:0:-1]:
        # A form or a layout class such as "sidebar-left" may wrap the whole page.
        if node.discount and node.tag not in _BOILERPLATE_TAGS:
            node.discount *= not (
                "main" in node.holds
                or {"h1", "p"} <= node.holds
                and 2 * node.chars > page_chars
            )
        node.parent.chars += node.chars
        if node.discount < _NAMED:
            node.parent.has_title |= node.tag == "h1"
            node.parent.holds |= node.holds | {node.tag} & {"h1", "p", "main"}


def _propagate_discounts(nodes: list[Node]) -> None:
    """Propagate discounts from parents to their descendants.

    If an ``article`` contains paragraphs and the page's only title, text outside it is treated as likely boilerplate.
    """
    for node in nodes[1:]:
        node.discount = max(node.discount, node.parent.discount)
    titles = {
        node.parent
        for node in nodes
        if node.text and node.parent.tag == "h1" and not node.discount
    }
    article = titles.pop() if len(titles) == 1 else None
    while article and not (article.tag == "article" and "p" in article.holds):
        article = article.parent
    article_nodes = {article}
    for node in nodes if article else ():
        if node.parent in article_nodes:
            article_nodes.add(node)
        elif node.text:
            node.discount = max(node.discount, _HINTED)


def _aggregate_weights(nodes: list[Node]) -> None:
    for node in nodes:
        node.links += node.discount * (node.tags - node.links)
        node.link_chars += node.discount * (len(node.text) - node.link_chars)
    for node in nodes[:0:-1]:
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + (node.tag != _TEXT)
        node.parent.links += node.links + (node.tag != _TEXT) * node.discount
