import html
import random
import re
import time
from itertools import product

import pytest

from shelfline.llm import queries
from shelfline.llm.furniture import find_article_containers, remove_page_chrome
from shelfline.llm.page_tree import Node, parse_page
from shelfline.llm.tree_matching import align_trees
from shelfline.llm.wrapper_induction import extract_main_text, induce_wrappers
from tests.llm.corpus import (
    to_multiset,
    make_data_dir,
    make_corpus_df,
    prose,
    read_table_rows,
    with_extra_columns,
)


def extract_content_texts(markup: str) -> list[str]:
    page = parse_page(markup)
    return [
        node.text
        for node in remove_page_chrome(page, find_article_containers(page)).walk()
        if node.text
    ]


def extract_article_text(markup: str) -> str:
    article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]+>", " ", article)).split())


def make_unlabelled_page(page_id: int) -> tuple[str, str]:
    """Return (markup, article text) for a page with no semantic hints and a legal notice longer than its article."""
    paragraphs = [prose((page_id, i), 12) for i in range(2 + page_id % 3)]
    if page_id % 4 == 0:
        paragraphs.append("A sentence that some of the articles share.")
    offer = (
        f"<div><div>{prose(('offer', page_id), 3)}</div></div>" if page_id % 2 else ""
    )
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    markup = f"""<body><div><ul><li><a href=/>Home</a><li><a href=/{page_id}>Page {page_id}</a></ul></div>{offer}
        <div><h2>Title {page_id}</h2>{body}<p>Tell your friends about this site.</div>
        <div class=c2><p>{prose("legal", 300)}</p></div><div class=c3>Viewed {page_id} times</div>"""
    return markup, " ".join([f"Title {page_id}", *paragraphs])


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>un<b>break</b>able &amp;amp; &#x41;\n\t a<br>b<p>1 < 2",
            ["unbreakable &amp; A a b", "1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p><p>y"</script><!-- <p>no --><P title="a>b">yes</P></div>',
            ["yes"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>tail",
            ["a", "b", "c", "d", "e", "tail"],
        ),
        (
            "<header>site</header><article><header><h1>t</h1></header><aside>x</aside></article><footer>f",
            ["t"],
        ),
        (
            '<div class="has-sidebar">a<span class=ad>x</span></div><div id="comments">y</div><p hidden>z',
            ["a"],
        ),
        (
            "<form><nav>m</nav><main><p>framed</main></form><form><p>Your name</form>",
            ["framed"],
        ),
        (
            "<div>" * 5_000 + "deep &#" + "9" * 5_000 + ";",
            ["deep \N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=[
        "inline",
        "unshown",
        "implied ends",
        "landmarks",
        "hints",
        "framing form",
        "extremes",
    ],
)
def test_extracts_text_blocks_from_malformed_html(markup, expected):
    assert extract_content_texts(markup) == expected


def test_alignment_preserves_order_and_matches_on_structure_and_text():
    left_tree = parse_page("<div><h1>a</h1><p>b<p>c<p>same</div>")
    right_tree = parse_page("<div><ul><li>x</ul></div><div><h1>d</h1><p>e<p>same</div>")
    score, pairs = align_trees(left_tree, right_tree)
    assert score == 6
    assert {left.text: right.text for left, right in pairs if left.text} == {
        "a": "d",
        "b": "e",
        "same": "same",
    }


@pytest.mark.parametrize(
    ("paragraphs", "replies"), [(2, 2), (5, 100), (150, 30), (200, 200)]
)
def test_alignment_matches_nodes_in_middle_of_long_sibling_lists(paragraphs, replies):
    def make_page(name: str, num_paragraphs: int, num_replies: int):
        body = "".join(f"<p>{name} {i}</p>" for i in range(num_paragraphs))
        comments = "".join(
            f"<div><p>{name} {i}<p>Reply</div>" for i in range(num_replies)
        )
        return parse_page(f"{body}<p>Tell your friends.</p>{comments}")

    score, pairs = align_trees(
        make_page("one", 70, 70), make_page("other", paragraphs, replies)
    )
    assert ("Tell your friends.",) * 2 in [
        (left.text, right.text) for left, right in pairs
    ]
    assert score == 1 + min(70, paragraphs) + 2 + 4 * min(70, replies)


def test_wrapper_removes_template_without_hints_and_generalizes_to_unseen_pages(
    spark, as_on_a_cluster
):
    rows = [
        (
            page_id,
            f"https://Plain.example:443/{page_id}",
            make_unlabelled_page(page_id)[0],
        )
        for page_id in range(16)
    ]
    wrappers = induce_wrappers(
        make_corpus_df(spark, rows[:12] + rows[:1] * 100, "pages")
    )
    actual = extract_main_text(make_corpus_df(spark, rows, "pages"), wrappers).collect()
    assert {row.page_id: row.text for row in actual} == {
        page_id: make_unlabelled_page(page_id)[1] for page_id in range(16)
    }


def test_extracts_articles_from_legacy_and_modern_layouts(spark):
    layouts = [
        "<table><tr><td>Site<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{teaser}{links}<tr><td>Since 1999</table>",
        "<div>{menu}</div><div><div><h1>{title}</h1>{body}</div><div>{talk}</div></div><div><p>{teaser}</div>",
        "<div class=c1><p>{teaser}</div><div class=c2><h1>{title}</h1>{body}</div><div class=c3>{talk}</div>",
        "<p>{menu}<hr><h1>{title}</h1>{body}{links}<p>All pages end with this line.",
        "<div class=post-{number}><div class=title>{title}</div><div>{text}</div></div><div id=z>{teaser}</div>",
        "<div><div class=top><h2>{title}</h2></div><div class=in>{body}<p class=ad>{teaser}</div></div><section>{talk}",
        "<div class=content-sidebar><div><h1>{title}</h1>{body}</div><div class=sidebar>{teaser}</div></div>",
    ]
    rows, expected = [], {}
    for page_id in range(4 * len(layouts)):
        paragraphs = [prose((page_id, i), 30) for i in range(1 + page_id % 3)]
        parts = {
            "title": f"Title {page_id}",
            "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            "text": "<br>".join(paragraphs),
            "menu": " | ".join(f"<a href=/{name}>{name}</a>" for name in "abc"),
            "links": "<ul>"
            + "".join(
                f"<li><a href=/>{prose((page_id, name), 5)}</a>" for name in "abc"
            )
            + "</ul>",
            "talk": "".join(
                f"<div><b>{name}</b><p>{prose((page_id, name), 25)}</div>"
                for name in "abcdefghij"
            ),
            "teaser": prose((page_id, "teaser"), 8),
        }
        host_index = page_id % len(layouts)
        rows.append(
            (
                page_id,
                f"http://host{host_index}.example/",
                layouts[host_index].format(number=page_id, **parts),
            )
        )
        expected[page_id] = " ".join([parts["title"], *paragraphs])
    assert (
        dict(
            extract_main_text(make_corpus_df(spark, rows, "pages"))
            .select("page_id", "text")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("hints", [True, False])
def test_extracts_sample_articles_with_or_without_semantic_markup(
    spark, data_root, tmp_path, hints
):
    rows = read_table_rows(data_root / "sf0.1", "pages")
    expected = {page_id: extract_article_text(markup) for page_id, _, markup in rows}
    if not hints:
        for i, tag in enumerate(["nav", "article", "footer", 'div class="ad"']):
            replacements = (f"<{tag}>", f'<div class="{"wxyz"[i]}">'), (
                f"</{tag}>",
                "</div>",
            )
            rows = [
                (*row[:2], row[2].replace(*replacements[0]).replace(*replacements[1]))
                for row in rows
            ]
    actual = queries.page_texts(spark, make_data_dir(tmp_path, rows, "pages")).collect()
    assert len(actual) == len(rows)
    assert not [
        row.page_id
        for row in actual
        if (row.text, row.n_chars) != (expected[row.page_id], len(row.text))
    ]


def test_handles_edge_case_pages(spark):
    def make_long_page(name: str, num_paragraphs: int) -> tuple[str, str]:
        lines = [f"{name} {i}." for i in range(num_paragraphs)]
        return "<div><p>" + "<p>".join(lines) + "<div>The end.</div></div>", " ".join(
            lines
        )

    standalone_page = f"<div class=a>Offer of the day</div><div class=b><h1>Title</h1><div><p>{prose(1)}<p>{prose(2)}</div></div>"
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (None, None, "bare text", "bare text"),
        (4, "no url", standalone_page, f"Title {prose(1)} {prose(2)}"),
        *[(5, "http://twice.example/", "<p>The same page.", "The same page.")] * 2,
        (
            8,
            "http://versions.example/",
            "<article><h1>Title</h1><p>Told.</article>",
            "Title Told.",
        ),
        (
            9,
            "http://versions.example/",
            "<article><h1>Title</h1><p>Told.<p>Added.</article>",
            "Title Told. Added.",
        ),
        (6, "http://long.example/6", *make_long_page("six", 20_000)),
        (7, "http://long.example/7", *make_long_page("seven", 300)),
    ]
    pages_df = with_extra_columns(
        make_corpus_df(spark, [case[:3] for case in cases], "pages"),
        "host",
        "_host",
        "_wrapper",
        "Text",
    )
    actual = (
        extract_main_text(pages_df)
        .select("page_id", "url", "html", "text", "_host")
        .collect()
    )
    assert to_multiset(actual) == to_multiset((*case, "_host") for case in cases)


def test_learns_multiple_templates_per_host_and_preserves_articles_in_rare_layouts(
    spark, as_on_a_cluster
):
    cases = [make_unlabelled_page(i) for i in range(12)]
    for i in range(3):
        title = f"Product {i}"
        body = prose(("product", i), 30)
        markup = (
            f"<section><h1>{title}</h1><p>{body}<p>All prices include tax.</section>"
        )
        cases.append((markup, f"{title} {body}"))
    # Add one page with a unique layout, then two versions of one article whose layout no other page uses.
    for i, extra_markup in (
        (21, "<div class=y>Old</div>"),
        *[(22, f"<div class=z>Copy {name}</div>") for name in "ab"],
    ):
        markup, article = make_unlabelled_page(i)
        cases.append((markup + extra_markup, article))
    rows = [
        (page_id, f"http://mixed.example/{page_id}", markup)
        for page_id, (markup, _) in enumerate(cases)
    ]
    result_df = extract_main_text(make_corpus_df(spark, rows, "pages"))
    assert result_df.columns == ["page_id", "url", "html", "text"]
    assert [row.text for row in result_df.orderBy("page_id").collect()] == [
        article for _, article in cases
    ]


def extract_texts_by_host(
    spark, pages_by_host: dict[str, list[str]]
) -> dict[str, list[str]]:
    rows = [
        (n, f"http://{host}/{n}", markup)
        for host, markups in pages_by_host.items()
        for n, markup in enumerate(markups)
    ]
    extracted = (
        extract_main_text(make_corpus_df(spark, rows, "pages"))
        .select("page_id", "url", "text")
        .collect()
    )
    return {
        host: [row.text for row in sorted(extracted) if f"//{host}/" in row.url]
        for host in pages_by_host
    }


def test_preserves_article_regardless_of_tag_class_depth_or_length(spark):
    page_template = "<div class=name>Site name</div><nav>{teaser}</nav>%s<div class=ad>{teaser}</div>"
    comments = "<div id=comments><h2>Replies to {title}</h2><div><p>{reply}</div><div><p>{teaser}</div></div>"
    layouts = {
        "classed": '<div class="post comments-open"><h2>{title}</h2><p>{one}<p>{two}</div>',
        "classed-with-replies": '<div class="post comments-open"><h1>{title}</h1><p>{one}<p>{two}</div>'
        + comments,
        "classed-untitled": '<div class="post comments-open"><p>{title}<p>{one}<p>{two}</div>',
        "misnamed": "<div class=sidebar><div>{title}</div><p>{one}<p>{two}</div>",
        "anchored": '<article><h1>{title}</h1><p>{one}<section id="the-menu"><p>{two}</section>'
        + comments
        + "</article>",
    }
    layouts = {host: page_template % layout for host, layout in layouts.items()}
    for tag in ("h1", "h2"):
        layouts[f"form-{tag}"] = (
            "<form>"
            + page_template
            % f"<div><{tag}>{{title}}</{tag}><p>{{one}}<p>{{two}}</div>{comments}"
        )
    for depth in (90, 100, 1_500):
        layouts[f"deep-{depth}"] = (
            "<div>" * depth
            + page_template % "<div><h1>{title}</h1><p>{one}<p>{two}</div>"
        )
    pages_by_host, expected = {}, {}
    for (name, layout), num_words, num_pages in product(
        layouts.items(), (8, 13, 60), (1, 6)
    ):
        # Without a heading, distinguishing the article from page chrome requires other pages from the same host.
        if num_pages == 1 and name in ("classed-untitled", "misnamed"):
            continue
        parts = [
            {
                part: prose((n, part), num_words)
                for part in ("one", "two", "teaser", "reply")
            }
            for n in range(num_pages)
        ]
        host = f"{name}.{num_words}.{num_pages}"
        pages_by_host[host] = [
            layout.format(title=f"Title {n}", **part) for n, part in enumerate(parts)
        ]
        expected[host] = [
            f"Title {n} {part['one']} {part['two']}" for n, part in enumerate(parts)
        ]
    assert extract_texts_by_host(spark, pages_by_host) == expected


def test_article_duplicated_across_urls_is_not_treated_as_template(spark):
    body = f"<p>{prose(1)}<p>{prose(2)}"
    text = f"Title {prose(1)} {prose(2)}"
    pages_by_host = {
        "counter": [
            f"<div><h2>Title</h2>{body}</div><div class=x>Viewed {n * 999} times</div>"
            for n in range(3)
        ],
        "teaser": [
            f"<div><h1>Title</h1>{body}</div><div class=x>{prose(n, 4)}</div>"
            for n in range(3)
        ],
        "advert": [
            f"<div><h1>Title</h1>{body}</div><div class=ad>{prose(n, 40)}</div>"
            for n in range(3)
        ],
    }
    assert extract_texts_by_host(spark, pages_by_host) == dict.fromkeys(
        pages_by_host, [text] * 3
    )


def reference_match_score(left: Node, right: Node) -> int:
    if left.label != right.label:
        return 0
    row = [0] * (len(right.children) + 1)
    for left_child in left.children:
        prev_row, row = row, [0]
        for j, right_child in enumerate(right.children):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + reference_match_score(left_child, right_child),
                )
            )
    return 1 + (left.digest == right.digest != 0) + row[-1]


def make_random_tree(rng: random.Random, size: int) -> Node:
    nodes = [Node("root")]
    for _ in range(size):
        parent = rng.choice(nodes[: rng.randint(1, len(nodes))])
        nodes.append(
            Node(rng.choice("aaabc"), rng.choice([0, 0, 1, 2, rng.randrange(99)]))
        )
        parent.children.append(nodes[-1])
    return nodes[0]


def test_random_tree_alignments_are_valid_and_match_reference_score():
    rng = random.Random(0)
    for _ in range(500):
        trees = [make_random_tree(rng, rng.randrange(60)) for _ in range(2)]
        score, pairs = align_trees(*trees)
        matches = dict(pairs)
        assert score == reference_match_score(*trees) and len(
            set(matches.values())
        ) == len(pairs)
        for left, right in pairs:
            indices = [
                right.children.index(matches[child])
                for child in left.children
                if child in matches
            ]
            assert indices == sorted(indices)


def test_aligns_500_mixed_blocks_within_time_limit():
    def make_page(seed: int) -> Node:
        rng = random.Random(seed)
        blocks = [
            rng.choices(["p", "h3", "div", "blockquote", "pre"], k=5)
            for _ in range(500)
        ]
        texts = (
            "".join(f"<{tag}>{rng.randrange(50)}</{tag}>" for tag in block)
            for block in blocks
        )
        return parse_page("".join(f"<div>{text}</div>" for text in texts))

    pages = (make_page(1), make_page(2))
    start_time = time.process_time()
    assert align_trees(*pages)[0] > 1_500 and time.process_time() - start_time < 2
