"""Main text extraction from web pages using composite text density.

Implements Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Content has many characters per
tag and little link text. The subtree with the highest sum of child densities is treated as content, and the minimum
density on its path from the body is the threshold that any other subtree must meet.

Within the content, only zero-density text is dropped: text that consists entirely of links or is weighted as links.
Markup affects the result only through those weights; see :mod:`capturelake.llm.page_tree`.
"""

import math

import pyarrow as pa
from pyspark.sql import Column

from capturelake.llm.batches import map_texts
from capturelake.llm.page_tree import HEADINGS, PROSE, Node, parse_page

# On pages with few links the threshold is so low that any line of text passes, so additional subtrees must also reach
# this fraction of the best subtree's density sum.
_MIN_SHARE = 0.25
# A node that is too short to qualify by text density must have a link density below this value.
_MAX_LINK_DENSITY = 0.25


def extract_main_text(html: Column | str) -> Column:
    """Extract the main content blocks in document order, one per line, with entities decoded and whitespace collapsed.

    Returns an empty string if the page is null or has no content. Malformed HTML is repaired much as in a browser, and
    there is no limit on page size or nesting depth. Ties between equally dense subtrees go to the outer one.
    """
    return map_texts(html, lambda: _extract_batch, "string")


def _extract_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(_extract_page, pages.to_pylist()), pa.string())


def _extract_page(html: str) -> str:
    nodes = parse_page(html)
    density = {node: _composite_density(node, nodes[0]) for node in nodes}
    content = _expand_content(_find_dense_subtrees(nodes, density), nodes)
    for node in nodes:
        if node.parent in content:
            content.add(node)
    return "\n".join(
        node.text
        for node in nodes
        if node.text and node in content and density[node] > 0
    )


def _composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted by how few links the node has relative to the page; 0 if it is all links."""
    chars = node.chars
    link_chars = node.link_chars
    tags = max(node.tags, 1)
    if link_chars >= chars:
        return 0.0
    base = math.log(
        chars / (chars - link_chars) * link_chars
        + max(body.link_chars, 1) / body.chars * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 0.5) * tags / max(node.links, 1), base)
    )


def _find_dense_subtrees(nodes: list[Node], density: dict[Node, float]) -> set[Node]:
    """Walk down through nodes that meet the threshold, selecting each one's subtree with the highest density sum."""
    density_sum = dict.fromkeys(nodes, 0.0)
    best_subtree = {node: node for node in nodes}
    for node in nodes[1:]:
        density_sum[node.parent] += density[node]
    for node in nodes[:0:-1]:
        if density_sum[best_subtree[node]] > density_sum[best_subtree[node.parent]]:
            best_subtree[node.parent] = best_subtree[node]

    path = [best_subtree[nodes[0]]]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(density[node] for node in path)
    reachable = {nodes[0]}
    for node in nodes:
        if node.parent in reachable and density[node] >= threshold:
            reachable.add(node)
    subtrees = {best_subtree[node] for node in reachable}
    return {
        node
        for node in subtrees
        if density_sum[node] >= _MIN_SHARE * density_sum[path[0]]
    }


def _expand_content(subtrees: set[Node], nodes: list[Node]) -> set[Node]:
    """Extend the content with neighbouring headings and prose that are too short to qualify by density."""
    ancestors_or_self = set(subtrees)
    for node in nodes[:0:-1]:
        if node in ancestors_or_self:
            ancestors_or_self.add(node.parent)
    siblings = {
        node
        for node in nodes
        if node.parent in ancestors_or_self and (node.text or node.tag in PROSE)
    } - ancestors_or_self
    prose = {
        node
        for node in siblings
        if _is_expansion_candidate(node)
        and (node.parent.parent or node.tag in HEADINGS)
    }
    return subtrees | prose | _find_related_wrappers(ancestors_or_self, nodes)


def _is_expansion_candidate(node: Node) -> bool:
    """Return whether the node is less than half link text or is a sibling of the title."""
    return 2 * node.link_chars < node.chars or node.parent.has_title


def _find_related_wrappers(
    ancestors_or_self: set[Node], nodes: list[Node]
) -> set[Node]:
    """Return wrappers of the title and extra paragraphs in the innermost block containing both title and content."""
    title_containers = {node for node in ancestors_or_self if "h1" in node.holds}
    innermost = (
        title_containers - {node.parent for node in title_containers} - {nodes[0]}
    )
    candidates = (
        node
        for node in nodes
        if node.parent in innermost and node not in ancestors_or_self
    )
    return {
        node
        for node in candidates
        if node.holds & {"h1", "p"} and node.link_chars < _MAX_LINK_DENSITY * node.chars
    }
