"""Parse an HTML page into a tree of blocks. The implementation is iterative, so nesting depth is unlimited."""

import html
import re
from collections import Counter
from collections.abc import Container

from xxhash import xxh32_intdigest

# Tag groups: prose elements, other block elements, elements whose content is not rendered as text, and void elements.
PROSE_TAGS = frozenset(
    "#text blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    "address article caption center dd details div dt figcaption header li main section summary table td th tr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
HEADLINE_TAGS = ("h1", "h2")
# Tags, and words in class names, ids and roles, that suggest an element is boilerplate rather than main content.
_CHROME_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select video".split()
)
_CHROME_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related share sharing sidebar social sponsor sponsored subscribe""".split()
)
# Boilerplate words that can also be an article's topic. Article sections often use their headings as ids.
_TOPIC_WORDS = frozenset(
    "advertising banner consent cookie cookies dialog menu modal navigation notice sharing social sponsor".split()
)
# Class name prefixes that describe page state rather than identify a component, as in `has-sidebar`.
_STATE_WORDS = frozenset("category has hljs is no tag with without".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_LETTERS = re.compile("[a-z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<![a-z0-9])[0-9]+|[0-9]{3,}")
_OVERLONG_REFERENCE_PATTERN = re.compile("&#[0-9]{100,};?")


class Node:
    """A block in the page tree. Leaves hold `text` and its `digest`. `furniture` flags likely boilerplate markup.

    `links` counts links and `prose` counts non-link characters in the subtree, excluding boilerplate descendants.
    """

    def __init__(
        self,
        label: str,
        digest: int = 0,
        prose: int = 0,
        furniture: bool = False,
        text: str = "",
    ):
        self.label = label
        self.digest = digest
        self.prose = prose
        self.furniture = furniture
        self.text = text
        self.tag, self.links = label.partition(".")[0], 0
        self.children: list[Node] = []

    def walk(self, furniture: Container["Node"] | None = None) -> list["Node"]:
        """Return this subtree in document order. If `furniture` is given, skip boilerplate descendants not in it."""
        nodes, stack = [], [self]
        while stack:
            node = stack.pop()
            if (
                furniture is None
                or not node.furniture
                or node in furniture
                or node is self
            ):
                nodes.append(node)
                if node.children:
                    stack += node.children[::-1]
        return nodes

    def count_below(self) -> None:
        """Recompute `prose` and `links` as sums over the non-boilerplate children."""
        self.prose = self.links = 0
        for child in self.children:
            if not child.furniture:
                self.prose += child.prose
                self.links += child.links

    def skeleton(self) -> list[list]:
        """Serialize the tree without text: one record per node in document order, ending with its child count."""
        return [
            [
                node.label,
                node.digest,
                node.prose,
                int(node.furniture),
                len(node.children),
            ]
            for node in self.walk()
        ]

    @classmethod
    def of_skeleton(cls, skeleton: list[list]) -> "Node":
        stack = []
        for *fields, num_children in reversed(skeleton):
            node = cls(*fields)
            node.children = [stack.pop() for _ in range(num_children)]
            stack.append(node)
        return stack.pop()


def _classify_element(
    tag: str, attribute_text: str, in_article: bool
) -> tuple[str, bool]:
    """Return an element's label (tag plus first class or id, minus serial numbers) and its boilerplate flag."""
    if not attribute_text:
        return tag, tag in _CHROME_TAGS
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    class_words = [
        words
        for name in attributes.get("class", "").split()
        if (words := _LETTERS.findall(name))
    ]
    id_words = [] if tag[1:].isdigit() else _LETTERS.findall(attributes.get("id", ""))
    if tag == "section" and in_article and not _TOPIC_WORDS.isdisjoint(id_words[-1:]):
        id_words = []
    class_hints = [
        word
        for words in class_words
        if words[0] not in _STATE_WORDS
        for word in (words[0], words[-1])
    ]
    is_boilerplate = (
        tag in _CHROME_TAGS
        or not _CHROME_WORDS.isdisjoint(
            [*class_hints, *id_words[-1:], attributes.get("role")]
        )
        or "hidden" in attributes
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )
    names = attributes.get("class", "").split() or attributes.get("id", "").split()
    return (
        ".".join([tag, *[_SERIAL_NUMBER_PATTERN.sub("", name) for name in names[:1]]]),
        is_boilerplate,
    )


class _TreeBuilder:
    """Builds the tree one tag at a time, recovering from missing and unmatched end tags."""

    def __init__(self) -> None:
        self.open = [Node("#page")]
        self.with_prose: set[Node] = set()
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.links, self.prose, self.link_depth = 0, 0, 0

    def add_text(self, raw_text: str) -> None:
        text = (
            html.unescape(
                _OVERLONG_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            if "&" in raw_text
            else raw_text
        )
        self.pieces.append(text)
        # Neither link text nor separators between links, as in a menu, count as prose.
        if not self.link_depth and (not self.links or any(map(str.isalnum, text))):
            self.prose += len(text.strip())

    def start(self, tag: str, attribute_text: str) -> None:
        if tag == "a":
            self.link_depth = len(self.open) if "href" in attribute_text.lower() else 0
            self.links += bool(self.link_depth)
            return
        in_article = bool(self.open_tags["article"] or self.open_tags["main"])
        label, is_boilerplate = _classify_element(tag, attribute_text, in_article)
        if tag in BLOCK_TAGS:
            self.end_run()
            while self.open[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.close()
        elif is_boilerplate and not self.open_tags["pre"]:
            self.end_run()
        else:
            return
        if tag == "header" or label.endswith((".header", ".site-header")):
            is_boilerplate = is_boilerplate or not in_article
        self.open.append(Node(label, furniture=is_boilerplate))
        self.open_tags[self.open[-1].tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif self.open_tags[tag]:
            self.end_run()
            while self.close().tag != tag:
                pass
        elif tag in BLOCK_TAGS:
            self.end_run()

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                leaf = Node(
                    "#text",
                    xxh32_intdigest(text.encode()),
                    min(self.prose, len(text)),
                    text=text,
                )
                leaf.links = self.links
                self.open[-1].children.append(leaf)
            self.pieces, self.links, self.prose = [], 0, 0

    def close(self) -> Node:
        node = self.open.pop()
        self.open_tags[node.tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        node.count_below()
        if node.prose or not self.with_prose.isdisjoint(node.children):
            self.with_prose.add(node)
        # Drop link-only boilerplate, since it cannot contain the main content.
        if (
            self.open
            and node.children
            and (not node.furniture or node in self.with_prose)
        ):
            self.open[-1].children.append(node)
        if len(node.children) == 1 and node.children[0].tag == "#text":
            node.text, node.digest, node.children = (
                node.children[0].text,
                node.children[0].digest,
                [],
            )
        return node


def parse_page(markup: str) -> Node:
    """Parse HTML into a tree of text-bearing blocks. Likely boilerplate is flagged, and dropped only if link-only."""
    builder = _TreeBuilder()
    pos = int(markup.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP_PATTERN.search(markup, pos):
        if match.start() > pos:
            builder.add_text(markup[pos : match.start()])
        pos, (closing_slash, tag, attribute_text) = match.end(), match.groups()
        if not tag or (tag := tag.lower()) in _VOID_TAGS:
            continue
        if tag in ("br", "hr"):
            builder.add_text(" ")
        elif closing_slash:
            builder.end(tag)
        elif tag not in _END_TAG_PATTERNS:
            builder.start(tag, attribute_text)
        elif not attribute_text.endswith("/"):
            pos = _END_TAG_PATTERNS[tag].search(markup, pos).end()
    builder.add_text(markup[pos:])
    builder.end_run()
    while len(builder.open) > 1:
        builder.close()
    return builder.close()
