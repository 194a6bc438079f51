"""Separate main content from page chrome ("furniture") by combining markup hints with text variation across pages.

Tags and class names are only hints that an element is chrome: a `form` may wrap the whole page, and a post may have the
class `comments-open`. Each such element is therefore a *zone* that is scored against its parent zone to decide which
contains the article. It starts with a penalty, which its own headline or text that varies across the host's pages can
outweigh. All other zones are dropped.
"""

from collections.abc import Container, Mapping
from dataclasses import dataclass, field

from shelfline.llm.page_tree import HEADLINE_TAGS, PROSE_TAGS, Node

# Score multiplier for text next to a headline or in a marked-up article, and score divisor for text in page chrome.
ARTICLE_BONUS, FURNITURE_HANDICAP = 3, 8


def measure_variable_prose(
    page: Node, constant_nodes: Container[Node] = ()
) -> dict[Node, int]:
    """Return the character count of the longest run of sibling texts at or below each node.

    Links and constant leaves are excluded. Runs are not summed, so a long list of comments or teasers cannot outweigh
    an article. Chrome nodes get their own count but do not contribute to their ancestors.
    """
    lengths = {}
    for node in reversed(page.walk()):
        run_length = 0
        max_length = node.prose if node.digest and node not in constant_nodes else 0
        for child in node.children:
            if not child.furniture:
                run_length += (
                    lengths[child] if child.digest or child.tag in PROSE_TAGS else 0
                )
                max_length = max(max_length, run_length, lengths[child])
        lengths[node] = max_length
    return lengths


def measure_headline_prose(
    page: Node, headline_tags: Container[str] = HEADLINE_TAGS
) -> int:
    """Return the length of the longest text run, constant or not, in a non-chrome block that contains a headline."""
    lengths = measure_variable_prose(page)
    headline_blocks = (
        node
        for node in page.walk(furniture=())
        if any(child.tag in headline_tags for child in node.children)
    )
    return max(map(lengths.get, headline_blocks), default=0)


@dataclass(eq=False)
class _Zone:
    """The page root or a chrome element, excluding nested chrome. `tags` holds the tags that contain variable text."""

    node: Node
    around: "_Zone | None"
    tags: set[str] = field(default_factory=set)
    has_body: bool = False
    challengers: list["_Zone"] = field(default_factory=list)

    def is_main(self) -> bool:
        return (
            "main" in self.tags
            or "h1" in self.tags
            and (self.has_body or "article" in self.tags)
        )

    def is_article_like(self) -> bool:
        return (
            self.is_main()
            or "article" in self.tags
            or "h2" in self.tags
            and self.has_body
        )


def find_article_containers(
    page: Node,
    constant_nodes: Container[Node] = (),
    host_lengths: Mapping[Node, int] | None = None,
) -> set[Node]:
    """Return the nodes that look like page chrome but contain the article.

    `host_lengths` is the amount of variable text per node across all of the host's pages.
    """
    page_lengths, host_lengths = (
        measure_variable_prose(page, constant_nodes),
        host_lengths or {},
    )
    zones = [_Zone(page, None)]
    for zone in zones:
        for node in zone.node.walk(furniture=()):
            if page_lengths[node]:
                zone.tags.add(node.tag)
                zone.has_body |= bool(node.digest) and node.tag not in HEADLINE_TAGS
            zones += [_Zone(child, zone) for child in node.children if child.furniture]

    def score(zone: _Zone, lengths: Mapping[Node, int] = page_lengths) -> float:
        return lengths.get(zone.node, 0) / (1 if zone.is_main() else FURNITURE_HANDICAP)

    def outscores(zone: _Zone, ancestor: _Zone) -> bool:
        bonus = (
            1
            if ancestor.tags.isdisjoint(("article", "main", *HEADLINE_TAGS))
            else ARTICLE_BONUS
        )
        has_article_markup = (
            zone.is_main() or zone.is_article_like() and not ancestor.is_main()
        )
        if has_article_markup and score(zone) > bonus * page_lengths[ancestor.node]:
            return True
        # An article served at several URLs counts as constant text, but must not be outscored by the ads around it.
        return score(zone, host_lengths) > bonus * host_lengths.get(
            ancestor.node, 0
        ) and (
            zone.is_article_like()
            or page_lengths[zone.node] > measure_headline_prose(ancestor.node)
        )

    for zone in reversed(zones):
        best_zone = max(
            (candidate for candidate in zone.challengers if outscores(candidate, zone)),
            key=score,
            default=zone,
        )
        if zone.around:
            zone.around.challengers.append(best_zone)
    containers = set()
    while best_zone.around:
        containers.add(best_zone.node)
        best_zone = best_zone.around
    return containers


def remove_page_chrome(page: Node, article_containers: Container[Node]) -> Node:
    """Remove page chrome from the tree in place, keeping `article_containers` as ordinary blocks."""
    for node in reversed(page.walk(furniture=article_containers)):
        node.furniture = False
        if node.children:
            node.children = [
                child
                for child in node.children
                if not child.furniture and (child.text or child.children)
            ]
            node.count_below()
    return page
