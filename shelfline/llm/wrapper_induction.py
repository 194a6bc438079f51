"""Extract the main text of web pages using per-host wrapper induction.

The smallest page of a host's most common layout is the model tree, and every distinct page of the host is aligned to it.
For each node, Spark aggregates the number of pages that contain it, the number with identical text, and the amount of
variable text. Constant nodes form the template; the main content is the region with the most variable text.

A host may use several templates, so each layout with two or more distinct pages also gets its own wrapper, built from
its smallest page and its own node statistics. Text that either wrapper marks as constant is removed as boilerplate.

No step collects all of a host's pages: they are joined to the model, and statistics are pre-aggregated before the shuffle.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from shelfline.llm.batches import with_batch_columns
from shelfline.llm.columns import null_to_empty, unique_column_name, to_utf8_bytes
from shelfline.llm.furniture import (
    ARTICLE_BONUS,
    find_article_containers,
    remove_page_chrome,
    measure_headline_prose,
    measure_variable_prose,
)
from shelfline.llm.page_tree import (
    BLOCK_TAGS,
    HEADLINE_TAGS,
    PROSE_TAGS,
    Node,
    parse_page,
)
from shelfline.llm.tree_matching import NodePairs, align_trees
from shelfline.sources.storage import materialized

# Pages count as versions of one article when their constant headline and prose exceed the variable text by this factor.
_VERSION_RATIO = 8
# Matches the opening tag of a non-prose block through its first class name, excluding any serial number.
_BLOCK_START_PATTERN = (
    rf"(?i)<(?:{'|'.join(sorted(BLOCK_TAGS - PROSE_TAGS | set(HEADLINE_TAGS)))})\b"
    r"""(?:[^<>]*?\bclass=["']?(?:[a-z][0-9]{0,2}(?![0-9])|[_-])*+)?"""
)
_NUMBER_PATTERN = re.compile(r"[0-9][0-9.,:]*")


@dataclass(frozen=True)
class TemplateThresholds:
    """Template text must appear in `min_share` of the pages that contain its parent block, and in at least two pages.

    Among variable paragraphs it must also appear in `min_pages_in_prose` pages, since a few articles may share a sentence.
    """

    min_share: float = 0.8
    min_pages_in_prose: int = 3


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host, or an empty string if the URL is null or has no host."""
    return lower(
        regexp_extract(
            null_to_empty(url),
            r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )


def layout_digest(html: Column | str) -> Column:
    """Hash the distinct bigrams of opening block tags, which distinguishes templates without parsing the page."""
    block_tags = regexp_extract_all(null_to_empty(html), lit(_BLOCK_START_PATTERN), 0)
    return xxhash64(
        sort_array(
            array_distinct(
                zip_with(array_prepend(block_tags, ""), block_tags, _concat_strings)
            )
        )
    )


def _concat_strings(one: Column, other: Column) -> Column:
    return concat_ws("", one, other)


def _near_duplicate_digest(page: Node) -> int:
    """Hash a page for near-duplicate detection, ignoring links and any numbers outside headlines and the longest text."""
    leaves = [
        node
        for node in page.walk()
        if node.text and (node.prose or node.tag in HEADLINE_TAGS)
    ]
    longest_leaf = max(leaves, key=lambda leaf: leaf.prose, default=None)
    verbatim_leaves = {
        leaf for leaf in leaves if leaf is longest_leaf or leaf.tag in HEADLINE_TAGS
    }
    texts = (
        leaf.text if leaf in verbatim_leaves else _NUMBER_PATTERN.sub("", leaf.text)
        for leaf in leaves
    )
    return xxh3_64_intdigest("\n".join(texts).encode()) >> 1


def _build_skeletons(markups: pa.Array) -> list[tuple]:
    pages = (parse_page(markup.decode()) for markup in markups.to_pylist())
    rows = (
        (
            _near_duplicate_digest(page),
            json.dumps(page.skeleton(), separators=(",", ":")),
        )
        for page in pages
    )
    return list(zip(*rows))


def _parse_skeleton(skeleton: str) -> Node:
    return Node.of_skeleton(json.loads(skeleton))


def _match_page_to_model(page: Node, model: Node) -> list[tuple[int, int, int]]:
    """Return (node index, same-text flag, variable prose length) for each model node matched in the page."""
    pairs = align_trees(page, model)[1]
    same_text_nodes = {
        page_node
        for page_node, model_node in pairs
        if page_node.digest == model_node.digest != 0
    }
    variable_prose = measure_variable_prose(page, same_text_nodes)
    node_indexes = {node: index for index, node in enumerate(model.walk())}
    return [
        (
            node_indexes[model_node],
            int(page_node in same_text_nodes),
            variable_prose[page_node],
        )
        for page_node, model_node in pairs
    ]


def _match_pages_batch(skeletons: pa.Array, models: pa.Array) -> list[list]:
    parse_model = cache(_parse_skeleton)
    return [
        [
            _match_page_to_model(_parse_skeleton(page), parse_model(model))
            for page, model in zip(skeletons.to_pylist(), models.to_pylist())
        ]
    ]


def induce_wrappers(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Materialize a wrapper (`model` tree and `slots`) for each `host` and `layout` with two or more distinct pages.

    A null `layout` marks the host-level wrapper, which covers all pages and uses the model of the most common layout.

    Each slot holds the `node` index in document order, the number of `pages` containing the node, the number with the
    `same` text, and their total `varying` prose. Pages that differ only in links, counters or dates are deduplicated.
    """
    keyed_pages = pages.select(
        extract_host(url), layout_digest(html), to_utf8_bytes(html)
    ).toDF("host", "layout", "markup")
    pages_with_host = keyed_pages.filter(col("host") != "")
    parsed = with_batch_columns(
        pages_with_host,
        "likeness long, skeleton string",
        _build_skeletons,
        col("markup"),
    )
    deduplicated = parsed.groupBy("host", "likeness").agg(
        F.min(struct("layout", "skeleton")).alias("page")
    )
    skeletons = materialized(deduplicated.select("host", "page.*"))
    layouts = skeletons.groupBy("host", "layout").agg(
        count("*").alias("pages"),
        F.min(struct(F.length("skeleton"), "skeleton")).alias("smallest"),
    )
    hosts = layouts.groupBy("host").agg(
        max_by("smallest", struct("pages", "smallest")).alias("smallest"),
        F.sum("pages").alias("pages"),
    )
    layout_wrappers = _aggregate_slot_stats(skeletons, layouts, ["host", "layout"])
    host_wrappers = _aggregate_slot_stats(skeletons, hosts, ["host"])
    return materialized(
        layout_wrappers.unionByName(host_wrappers, allowMissingColumns=True)
    )


def _aggregate_slot_stats(
    skeletons: DataFrame, groups: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the `model` and aggregated `slots` for each group with more than one page."""
    # Both join sides are materialized, so Spark can broadcast the models if they are small, or else split skewed partitions.
    models = materialized(
        groups.filter(col("pages") > 1).select(
            *keys, col("smallest.skeleton").alias("model")
        )
    )
    schema = "tallies array<struct<node: int, same: int, varying: long>>"
    slots = (
        with_batch_columns(
            skeletons.join(models, keys),
            schema,
            _match_pages_batch,
            col("skeleton"),
            col("model"),
        )
        .select(*keys, inline("tallies"))
        .groupBy(*keys, "node")
        .agg(
            count("*").alias("pages"),
            F.sum("same").alias("same"),
            F.sum("varying").alias("varying"),
        )
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("node", "pages", "same", "varying"))).alias(
                "slots"
            )
        )
    )
    return models.join(slots, keys)


def _find_with_ancestors(page: Node, predicate: Callable[[Node], object]) -> set[Node]:
    """Return the nodes matching the predicate and their ancestors, without propagating past page chrome."""
    matches = set()
    for node in reversed(page.walk()):
        if (
            predicate(node)
            or matches
            and any(child in matches and not child.furniture for child in node.children)
        ):
            matches.add(node)
    return matches


class _Wrapper:
    """A model tree with `support` counts for its constant leaves, its `headlines`, and the `varying` prose per subtree."""

    def __init__(self, constancy: TemplateThresholds, description: str):
        fields = json.loads(description)
        self.model = _parse_skeleton(fields["model"])
        slots = dict(zip(self.model.walk(), fields["slots"], strict=True))
        self.varying = {node: slot["varying"] for node, slot in slots.items()}
        self.support = {
            child: slots[child]["same"]
            for node, slot in slots.items()
            for child in node.children
            if slots[child]["same"] >= max(2, constancy.min_share * slot["pages"])
        }
        self.headlines = {
            node
            for node, slot in slots.items()
            if node.tag in HEADLINE_TAGS and 2 * slot["same"] < slot["pages"]
        }

    def constants(self, pairs: NodePairs) -> Counter[Node]:
        """Return the support count of each aligned page leaf that matches constant text in the model."""
        support = {
            page_node: self.support[model_node]
            for page_node, model_node in pairs
            if model_node in self.support and page_node.digest == model_node.digest
        }
        # A constant headline inside an <article> means the pages are versions of that article, so it is not template text.
        if any(node.tag == "h1" for node in support):
            stack = [pairs[0][0]]
            headline_ancestors = _find_with_ancestors(
                stack[0], lambda node: node.tag == "h1" and node in support
            )
            while stack:
                node = stack.pop()
                if node.tag == "article" and node in headline_ancestors:
                    for descendant in node.walk():
                        support.pop(descendant, None)
                else:
                    stack += node.children
        return Counter(support)


def _block_signature(varying: dict[Node, int], box: Node) -> tuple[set[str], str]:
    """Return the labels of a container's children and the label of its leaf with the most variable text."""
    longest_leaf = max((node for node in box.walk() if node.text), key=varying.get)
    return {child.label for child in box.children} or {""}, longest_leaf.label


def _is_article_variant(
    page: Node, constant_nodes: Container[Node], same_headline: bool
) -> bool:
    """Check whether a layout's pages are versions of one article: either all prose or all headings are constant."""

    def is_variant(article_containers: Container[Node]) -> bool:
        variable_leaves = [
            node
            for node in page.walk(article_containers)
            if node.text and node.prose and node not in constant_nodes
        ]
        return (
            not variable_leaves
            or same_headline
            and not any(node.tag in HEADLINE_TAGS for node in variable_leaves)
        )

    return is_variant(()) and is_variant(find_article_containers(page, constant_nodes))


def _is_single_article(page: Node, constant_nodes: Counter[Node]) -> bool:
    """Check whether a wrapper's pages share one headline and body, with little variable text and no variable headings."""
    if not any(node.tag == "h1" for node in constant_nodes):
        return False
    variable_prose = measure_variable_prose(page, constant_nodes)
    if any(
        length and node.tag in HEADLINE_TAGS for node, length in variable_prose.items()
    ):
        return False
    return measure_headline_prose(page, ["h1"]) > max(
        _VERSION_RATIO * variable_prose[page], *variable_prose.values()
    )


class _PageExtractor:
    """Extracts a page's main text using its host and layout wrappers. With no wrapper, all text is treated as variable."""

    def __init__(
        self,
        constancy: TemplateThresholds,
        page: Node,
        wrapper: _Wrapper | None,
        layout_wrapper: _Wrapper | None,
    ):
        pairs = align_trees(page, wrapper.model)[1] if wrapper else []
        self.constancy, self.page = constancy, page
        self.support = wrapper.constants(pairs) if wrapper else Counter()
        if layout_wrapper:
            layout_pairs = align_trees(page, layout_wrapper.model)[1]
            layout_constants = layout_wrapper.constants(layout_pairs)
            same_headline = any(
                page_node in layout_constants and model_node in wrapper.headlines
                for page_node, model_node in pairs
            )
            if not _is_article_variant(page, layout_constants, same_headline):
                wrapper, pairs, self.support = (
                    layout_wrapper,
                    layout_pairs,
                    self.support | layout_constants,
                )
        if _is_single_article(page, self.support):
            pairs, self.support = [], Counter()
        self.on_host = Counter(
            {page_node: wrapper.varying[model_node] for page_node, model_node in pairs}
        )

        article_containers = find_article_containers(page, self.support, self.on_host)
        remove_page_chrome(page, article_containers)
        if article_containers:
            max_container_prose = max(
                self.on_host[container] for container in article_containers
            )
            self.on_host |= Counter(
                dict.fromkeys(
                    _find_with_ancestors(page, article_containers.__contains__),
                    max_container_prose,
                )
            )
        self.on_page = measure_variable_prose(page, self.support)
        self.marked = _find_with_ancestors(
            page,
            lambda node: node.tag in ("article", "main", "h1") and self.on_page[node],
        )
        self.make_up = cache(partial(_block_signature, self.on_page))

    def text(self) -> str:
        return " ".join(
            text for region in self._regions() for text in self._texts(region)
        )

    def _regions(self) -> list[Node]:
        """Find the content regions by descending into the child with the most variable text until prose dominates."""
        node, before, after = self.page, [], []
        while True:
            variable_children = [
                child for child in node.children if self.on_page[child]
            ]
            containers = [
                child for child in variable_children if child.tag not in PROSE_TAGS
            ]
            main = max(containers, key=self._promise, default=None)
            prose_length = sum(
                self.on_page[child]
                for child in variable_children
                if child.tag in PROSE_TAGS
            )
            if (
                main is None
                or node.tag == "article"
                or 2 * prose_length >= self.on_page[main]
            ):
                return [*before, node, *reversed(after)]
            sections, main_index = {
                box
                for box in containers
                if box is not main and self._continues(box, main)
            }, variable_children.index(main)
            for child in variable_children[:main_index]:
                before += (
                    [child]
                    if child in sections or child.tag in PROSE_TAGS
                    else self._headlines(child)
                )
            after += [
                child
                for child in variable_children[:main_index:-1]
                if child in sections or child.tag in PROSE_TAGS
            ]
            if sections:
                return [*before, main, *reversed(after)]
            node = main

    def _promise(self, box: Node) -> tuple[int, int]:
        bonus = ARTICLE_BONUS if box in self.marked else 1
        return bonus * self.on_host[box], bonus * self.on_page[box]

    def _continues(self, box: Node, main: Node) -> bool:
        """Check whether `box` is a sibling section of `main`. Without a shared specific label, their leaf labels must match."""
        are_sections = box.tag == main.tag == "section"
        same_label = box.label == main.label
        if not (same_label or are_sections):
            return False
        (box_child_labels, box_leaf_label), (main_child_labels, main_leaf_label) = (
            self.make_up(box),
            self.make_up(main),
        )
        same_specific_label = same_label and (are_sections or box.label != box.tag)
        return (
            same_specific_label or box_leaf_label == main_leaf_label
        ) and not box_child_labels.isdisjoint(main_child_labels)

    def _headlines(self, box: Node) -> list[Node]:
        """Return the article's headline nodes from a container outside the article body."""
        leaves = [node for node in box.walk() if node.text]
        is_standalone_title = len(leaves) == 1 and (
            leaves[0].tag == "h2" or leaves[0].label.endswith(("title", "headline"))
        )
        return [
            leaf
            for leaf in leaves
            if self.on_page[leaf] and (leaf.tag == "h1" or is_standalone_title)
        ]

    def _texts(self, region: Node) -> Iterator[str]:
        """Yield a region's text, skipping template text and menus. Link lists inside an <article> are kept."""
        stack = [(region, self.page, False)]
        while stack:
            node, parent, in_article = stack.pop()
            in_variable_prose = node.tag in PROSE_TAGS and self.on_page[parent]
            is_template = self.support.get(node, 0) >= (
                self.constancy.min_pages_in_prose if in_variable_prose else 1
            )
            is_menu = not node.prose and (
                node.tag == "div" or node.links >= 3 and not in_article
            )
            if is_template or is_menu:
                continue
            if node.text:
                yield node.text
            stack += [
                (child, node, in_article or node.tag == "article")
                for child in reversed(node.children)
            ]


def _extract_main_text_batch(
    constancy: TemplateThresholds, markups: pa.Array, *descriptions: pa.Array
) -> list[list[str]]:
    load_wrapper = cache(partial(_Wrapper, constancy))
    pages = (parse_page(markup.decode()) for markup in markups.to_pylist())
    wrappers = (
        [
            description and load_wrapper(description)
            for description in column.to_pylist()
        ]
        for column in descriptions
    )
    return [[_PageExtractor(constancy, *args).text() for args in zip(pages, *wrappers)]]


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    constancy: TemplateThresholds = TemplateThresholds(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a `text` column: the article's blocks in document order, with entities decoded and whitespace collapsed.

    `wrappers` takes the output of `induce_wrappers` and is induced from `pages` by default. Elements marked up as
    menus, ads, comments and similar are removed even if their text varies, unless they contain the article.
    A page with no host or wrapper is extracted using only its own text, and ties between regions go to the first.
    There is no limit on page length or depth. Null or empty HTML yields an empty string. No rows are dropped.
    """
    wrappers = induce_wrappers(pages, url, html) if wrappers is None else wrappers
    temp_cols = [
        unique_column_name(pages, name)
        for name in ("_host", "_layout", "_wrapper", "_layout_wrapper")
    ]
    host_col, layout_col, wrapper_col, layout_wrapper_col = temp_cols
    wrapper_lookup = wrappers.select(
        "host", "layout", to_json(struct("model", "slots"))
    ).toDF(host_col, layout_col, wrapper_col)
    joined = (
        pages.withColumns(
            {host_col: extract_host(url), layout_col: layout_digest(html)}
        )
        .join(
            wrapper_lookup.filter(col(layout_col).isNull()).drop(layout_col),
            host_col,
            "left",
        )
        .join(
            wrapper_lookup.withColumnRenamed(wrapper_col, layout_wrapper_col),
            [host_col, layout_col],
            "left",
        )
    )
    inputs = to_utf8_bytes(html), col(wrapper_col), col(layout_wrapper_col)
    return with_batch_columns(
        joined, "text string", partial(_extract_main_text_batch, constancy), *inputs
    ).drop(*temp_cols)
