import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shelfline.llm import line_quality, queries
from shelfline.llm.boilerplate import learn_boilerplate, with_boilerplate_digests
from tests.llm.corpus import (
    to_multiset,
    make_data_dir,
    make_corpus_df,
    prose,
    read_table_rows,
    with_extra_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n \n",
    "a a a a",
    "a b c\na b c\r\na b c",
    "é😀\xa0x <#> \x1c",
]
EDGE_CASE_TEXTS += [prose(0, num_words) for num_words in (49, 50, 100_000)]


def expected_base_metrics(doc_id, text, *_) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * repeated_word_count > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_base_metrics_match_brute_force(spark, sample_dir, tmp_path):
    rows = [
        *read_table_rows(sample_dir),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x y z"),
        (None, "x y z"),
    ]
    results = queries.quality_verdicts(spark, make_data_dir(tmp_path, rows)).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        expected_base_metrics(*row) for row in rows
    )
    assert not any(row.kept for row in results if row.base_failed)


def test_each_rule_removes_only_matching_lines(spark):
    cases = [
        ("Home | News | Sport | Contact.", "navigation"),
        (prose(1, 300), None),
        ("", None),
        ("We use cookies to improve this site.", "boilerplate"),
        (f"The privacy policy {prose(2)}", None),
        ("read more", "punctuation"),
        ("BUY!! NOW!! CHEAP!!", "punctuation"),
        ('She asked: "Is 3 > 2?"\r', None),
        ("これは文です。", None),
    ]
    documents_df = with_extra_columns(
        make_corpus_df(spark, [(1, "\n".join(line for line, _ in cases))]),
        "Kept",
        "_lines",
        "n_words",
    )
    row = line_quality.judge_quality(documents_df).first()
    assert row.removed_lines == [(i, rule) for i, (_, rule) in enumerate(cases) if rule]
    assert row.clean_text == "\n".join(line for line, rule in cases if not rule)
    assert row.kept is True and row["_lines"] == "_lines"


def test_document_is_rejected_only_above_max_lost_share(spark):
    body = prose(3, 400)[:749] + "."
    documents_df = make_corpus_df(
        spark, [(1, f"{body}\n{'x' * 249}"), (2, f"{body}\n{'x' * 250}")]
    )
    rules = {"crosses": lambda line: line.startswith("x")}
    results = line_quality.judge_quality(
        documents_df, rules, max_lost_share=0.25
    ).collect()
    assert [(row.lost_share, row.kept) for row in results] == [
        (0.25, True),
        (pytest.approx(251 / 1001), False),
    ]


def test_filter_decisions_agree_with_quality_labels(spark, data_root):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(data_root / "sf0.01/labels.parquet").to_pylist()
    }
    results = (
        queries.quality_verdicts(spark, str(data_root / "sf0.01"))
        .filter("n_words >= 50")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in results if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )


def test_line_rules_ignore_line_length_and_trailing_whitespace(spark):
    banners = [
        f"We use cookies {prose(0)}"[: length - 1] + "."
        for length in (40, 200, 202, 400)
    ]
    sentences = [
        "A sentence." + whitespace * count
        for whitespace in "\t\r\xa0"
        for count in (7, 8, 500)
    ]
    row = line_quality.clean_lines(
        make_corpus_df(spark, [(1, "\n".join(banners + sentences))])
    ).first()
    assert row.clean_text == "\n".join(sentences) and {
        line.rule for line in row.removed_lines
    } == {"boilerplate"}


def test_removes_learned_boilerplate_in_any_language_but_keeps_duplicate_article_text(
    spark, as_on_a_cluster
):
    article = "\n".join(prose(("article", n), 6 + 20 * (n % 3)) for n in range(9))
    rng = random.Random(0)

    def make_near_duplicate() -> str:
        words = article.split(" ")
        return " ".join(
            f"{rng.random()}" if "." not in word and rng.random() < 0.02 else word
            for word in words
        )

    bodies = [(prose(n), f"source{n % 5}") for n in range(100)] + [
        (prose(-n - 1), "one site") for n in range(90)
    ]
    bodies += [
        (text, f"source{n % 5}")
        for n in range(600)
        for text in (article, make_near_duplicate())
    ]
    rows, expected = [], {}
    for doc_id, (body, source) in enumerate(bodies):
        expected[doc_id] = body + "\nFive texts quote this." * (doc_id < 5)
        footer = (
            "Click here to sign in."
            if source == "one site"
            else " Alle Rechte vorbehalten." + "\r" * (doc_id % 2)
        )
        rows.append((doc_id, f"{expected[doc_id]}\n{footer}", None, source))
    documents_df = with_extra_columns(
        make_corpus_df(spark, rows), "digest", "_known", "_further", "_text_hash"
    )
    boilerplate_df = learn_boilerplate(documents_df)
    cleaned_df = line_quality.clean_lines(documents_df, learned=boilerplate_df)
    assert (
        boilerplate_df.count() == 2
        and dict(cleaned_df.select("doc_id", "clean_text").collect()) == expected
    )

    broadcast_df, joined_df = (
        with_boilerplate_digests(
            documents_df, boilerplate_df, "known", broadcast_lines=limit
        )
        for limit in (2, 1)
    )
    assert broadcast_df.columns == joined_df.columns
    assert dict(broadcast_df.select("doc_id", "known").collect()) == dict(
        joined_df.select("doc_id", "known").collect()
    )


def violates_static_rule(line: str) -> bool:
    match_counts = (
        len(re.findall(pattern, line)) for pattern in (r"[!?#*$%&]{2,}", " [|>›•·] ")
    )
    return (
        line.rstrip()[-1] not in ".!?…:;\"'”’»)]"
        or any(
            count >= 2 and 5 * count > len(WORD_PATTERN.findall(line))
            for count in match_counts
        )
        or any(phrase in line.lower() for phrase in line_quality.BOILERPLATE_PHRASES)
    )


def test_cleaning_and_filter_decisions_match_reference_implementation(spark, data_root):
    rows = read_table_rows(data_root / "sf0.01")
    texts_by_line = defaultdict(set)
    for _, text, *_ in rows:
        for line in text.split("\n"):
            texts_by_line[line.strip()].add(text)
    results = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, str(data_root / "sf0.01")).collect()
    }
    remaining_lines = {
        line.strip() for row in results.values() for line in row.clean_text.split("\n")
    }
    learned_lines = {
        line
        for line in texts_by_line.keys() - remaining_lines
        if line and not violates_static_rule(line)
    }
    # Between these two frequency thresholds, whether a line is learned depends on how many of its texts are near-duplicates.
    required_lines, allowed_lines = (
        {line for line, texts in texts_by_line.items() if line and len(texts) >= n}
        for n in (20, 10)
    )
    assert required_lines and required_lines <= learned_lines <= allowed_lines

    for doc_id, text, *_ in rows:
        lines = text.split("\n")
        removed_lines = {
            line
            for line in lines
            if line.strip()
            and (line.strip() in learned_lines or violates_static_rule(line))
        }
        expected_text = "\n".join(line for line in lines if line not in removed_lines)
        expected_kept = (
            not expected_base_metrics(doc_id, text)[-1]
            and 1 - len(expected_text) / len(text) <= 0.3
        )
        assert (results[doc_id].clean_text, results[doc_id].kept) == (
            expected_text,
            expected_kept,
        )
