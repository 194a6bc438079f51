import random
import re
import string

import numpy as np
import pytest

from shelfline.llm import chunk_dedup, queries
from shelfline.llm.chunk_dedup import (
    ChunkingConfig,
    chain_digests,
    chain_bounds,
    chunk_bounds,
    chunk_digests,
    chunk_documents,
    gear_hashes,
    remove_duplicate_passages,
    find_duplicate_pieces,
)
from shelfline.sources.storage import materialized
from tests.llm.corpus import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    make_corpus_df,
    max_partition_size,
    prose,
    read_table_rows,
    with_extra_columns,
)

PASSAGES = [prose(("passage", i), 51) for i in range(100)]
UNSPACED_TEXT = prose("unspaced", 120, "zh").replace(" ", "")
LONG_TEXT = prose("long", 100_000)
ROWS = [
    *[
        (doc_id, f"{prose(doc_id)} {PASSAGES[doc_id % 100]} {prose(-doc_id - 1)}")
        for doc_id in range(200)
    ],
    (300, prose("clean") + "\nA short line that many documents end with."),
    (301, prose("clean too") + "\nA short line that many documents end with."),
    (302, f"{prose('inner')} {prose('between')} {prose('inner')}"),
    (303, "ю" + UNSPACED_TEXT + "ф" * 50),
    (304, "яэ" + UNSPACED_TEXT + "ц" * 50),
    (305, LONG_TEXT),
    (306, LONG_TEXT),
    (307, None),
    (308, ""),
    (309, prose("twice")),
    (309, prose("twice")),
    (310, prose("named")),
    (None, prose("named")),
]


def split_into_chunks(text: str) -> list[bytes]:
    bounds = chunk_bounds(text.encode(), ChunkingConfig.window)
    return [text.encode()[start:end] for start, end in zip(bounds, bounds[1:])]


@pytest.fixture(scope="module")
def rows(spark):
    documents_df = with_extra_columns(
        make_corpus_df(spark, ROWS), "digest", "place", "_found", "Clean_Text"
    )
    return remove_duplicate_passages(documents_df).collect()


@pytest.fixture(scope="module")
def by_id(rows):
    return {row.doc_id: row for row in rows}


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(prose(0).encode(), np.uint8)
    expected = [0]
    for i in range(len(data)):
        expected.append(
            (expected[-1] * 4 + int(gear_hashes(data[i : i + 1])[0])) % 2**32
        )
    assert gear_hashes(data).tolist() == expected[1:]


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2_000)
    before = split_into_chunks(text)
    after = split_into_chunks(text[:5_000] + "inserted" + text[5_000:])
    assert b"".join(before) == text.encode()
    assert len(before) > 300 and len(set(before) - set(after)) <= 5


def test_repeated_byte_run_is_not_split_at_every_position():
    assert len(split_into_chunks("a" * 10_000)) <= 16


def test_keeps_only_first_occurrence_of_passages_over_fifty_words(by_id):
    for i, passage in enumerate(PASSAGES):
        original, duplicate = by_id[i], by_id[i + 100]
        assert original.clean_text == original.text and original.repeated_chars > 0
        [(start, end)] = duplicate.removed_spans
        assert passage not in duplicate.clean_text and end - start > len(passage) / 3
        assert (
            duplicate.text.index(passage) - 8 <= start
            and end <= duplicate.text.index(passage) + len(passage) + 8
        )


def test_removed_spans_account_for_all_removed_text(rows):
    assert len(rows) == len(ROWS)
    for row in rows:
        text = row.text or ""
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert (text, len(row.text or "") - len(text)) == (
            row.clean_text,
            row.removed_chars,
        )
        assert (row.digest, row.place, row["_found"]) == ("digest", "place", "_found")


def test_clean_texts_null_texts_and_rows_sharing_an_id_are_not_flagged(by_id):
    assert [by_id[doc_id].repeated_chars for doc_id in (300, 301, 307, 308, 309)] == [
        0
    ] * 5


def test_detects_duplicates_within_a_document_and_in_unspaced_text(by_id):
    assert by_id[302].clean_text.count(prose("inner")) == 1 and by_id[
        302
    ].clean_text.startswith(prose("inner"))
    assert by_id[303].removed_chars == 0 and by_id[304].removed_chars > 0.8 * len(
        UNSPACED_TEXT
    )


def test_later_exact_duplicates_are_emptied_and_null_ids_sort_last(by_id):
    assert (by_id[305].clean_text, by_id[306].clean_text) == (LONG_TEXT, "")
    assert (by_id[310].removed_chars, by_id[None].clean_text) == (0, "")


def test_pieces_collected_per_document_do_not_grow_with_duplicate_rows(spark):
    text = prose("copied")
    documents_df = make_corpus_df(spark, [(1, text), *[(2, text), (None, text)] * 200])
    actual = (
        find_duplicate_pieces(chunk_documents(documents_df))
        .orderBy("document")
        .collect()
    )
    all_indices = list(
        range(
            len(
                chain_bounds(
                    chunk_bounds(text.encode(), ChunkingConfig.window),
                    ChunkingConfig.min_span,
                )[0]
            )
        )
    )
    assert [(row.shared, row.seen_before) for row in actual] == [
        (all_indices, []),
        *[(all_indices, all_indices)] * 2,
    ]


def test_chain_digests_are_equal_iff_chunk_sequences_are_equal():
    rng = np.random.default_rng(0)
    digests = rng.choice(rng.integers(-(2**63), 2**63, 3), 5_000)
    starts = np.arange(4_990)
    stops = starts + rng.integers(1, 10, len(starts))
    sequences = [tuple(digests[start:stop]) for start, stop in zip(starts, stops)]
    actual = chain_digests(digests, starts, stops).tolist()
    assert (
        len(set(sequences))
        == len(set(actual))
        == len(set(zip(sequences, actual)))
        < 3_000
    )


def test_keeps_short_common_lines_combined_into_a_new_sequence(spark):
    lines = [prose(("stock", i), 30)[:49] + "\n" for i in range(12)]
    # Every pair of adjacent lines occurs in an earlier text, so nearly all individual chunks of the last text do too.
    texts = [
        f"{prose(i)}{i}{lines[i]}{lines[i + 1]}{i}{prose(-i - 1)}" for i in range(11)
    ] + ["".join(lines)]
    actual = remove_duplicate_passages(
        make_corpus_df(spark, enumerate(texts))
    ).collect()
    assert [(row.clean_text == row.text, row.repeated_chars) for row in actual] == [
        (True, 0)
    ] * 12


def test_randomly_spliced_texts_lose_all_long_duplicates_and_no_unique_text(spark):
    rng, texts = random.Random(0), []
    for _ in range(400):
        word_length = rng.randrange(1, 8)
        words = [
            "".join(rng.choices("abcdefghijklmnop", k=word_length))
            + rng.choice("   \n")
            for _ in range(150)
        ]
        for source in rng.choices(texts, k=rng.randrange(3)) if texts else ():
            start = rng.randrange(len(source))
            words.insert(
                rng.randrange(151), source[start : start + rng.randrange(60, 700)]
            )
        texts.append("".join(words))
    actual = (
        remove_duplicate_passages(make_corpus_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    seen, docs_with_duplicates = set(), 0
    for text, row in zip(texts, actual, strict=True):
        words = [match.span() for match in re.finditer(r"\S+", text)]
        must_remove, may_remove, removed = np.zeros((3, len(text)), bool)
        for (start, _), (_, end) in zip(words, words[50:]):
            if ("phrase", text[start:end]) in seen:
                must_remove[start:end] = may_remove[start : end + 1] = True
            seen.add(("phrase", text[start:end]))
        for start in range(len(text) - 119):
            may_remove[start : start + 120] |= text[start : start + 120] in seen
            seen.add(text[start : start + 120])
        for start, end in row.removed_spans:
            removed[start:end] = True
        assert (must_remove <= removed).all() and (removed <= may_remove).all()
        docs_with_duplicates += must_remove.any()
    assert docs_with_duplicates > 100


@pytest.mark.parametrize("unit", ["spam ", "Click here to read much more\n", "="])
def test_removes_duplicate_periodic_runs_regardless_of_length_and_context(spark, unit):
    def make_text_with_run(seed: int, length: int) -> str:
        return f"{prose(('before', seed))} {unit * (length // len(unit))} {prose(('after', seed))}"

    texts = [
        make_text_with_run(0, 1_500),
        make_text_with_run(1, 1_200),
        make_text_with_run(2, 1_800),
    ]
    actual = (
        remove_duplicate_passages(make_corpus_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert unit in actual[0].clean_text
    for row in actual[1:]:
        assert row.clean_text.count(unit) * len(unit) < 150
        assert all(
            prose((side, row.doc_id)) in row.clean_text for side in ("before", "after")
        )
    [concatenated_row] = remove_duplicate_passages(
        make_corpus_df(spark, [(0, " ".join(texts[:2]))])
    ).collect()
    assert concatenated_row.removed_chars > 1_050


def test_fully_removes_duplicate_passages_over_fifty_words_regardless_of_word_length(
    spark,
):
    def random_words(seed: object, count: int, word_length: int) -> str:
        rng = random.Random(str(seed))
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase + "ёж", k=word_length))
            for _ in range(count)
        )

    rows, expected = [], {}
    for doc_id in range(0, 180, 3):
        passage, inner = (
            random_words((name, doc_id), 51 + doc_id % 2, 1 + doc_id % 7)
            for name in ("passage", "inner")
        )
        a, b, c, d, e, f, g = (f"{i}{prose((doc_id, i), 30)}{i}" for i in range(7))
        rows += [
            (doc_id, f"{a} {passage} {b}"),
            (doc_id + 1, f"{c} {passage} {d}"),
            (doc_id + 2, f"{e} {inner} {f} {inner} {g}"),
        ]
        expected |= {
            doc_id: f"{a} {passage} {b}",
            doc_id + 1: f"{c} {d}",
            doc_id + 2: f"{e} {inner} {f} {g}",
        }
    for doc_id in (200, 201):
        expected[doc_id] = (
            f"{prose(doc_id)}{doc_id} {random_words('fifty', 50, 1)} {doc_id}{prose(-doc_id)}"
        )
        rows.append((doc_id, expected[doc_id]))
    actual = remove_duplicate_passages(make_corpus_df(spark, rows)).collect()
    assert {row.doc_id: row.clean_text for row in actual} == expected
    assert all((row.repeated_chars > 100) == (row.doc_id < 200) for row in actual)


@pytest.mark.parametrize("length", [40, 64, 65, 500])
def test_chunk_digests_match_only_for_equal_chunks_or_runs_of_the_same_byte(length):
    def last_digest(text: bytes) -> int:
        return chunk_digests(text, np.array([0, 16, len(text)]))[-1]

    run = b"=" * (16 + length)
    assert (
        last_digest(run)
        == last_digest(run + b"==")
        != last_digest(run.replace(b"=", b"-"))
    )
    assert last_digest(run + b"a") != last_digest(run + b"b")


def test_removes_every_duplicate_found_by_brute_force_window_search(spark, data_root):
    actual = queries.repeated_passages(spark, str(data_root / "sf0.01")).collect()
    removed_spans_by_id = {row.doc_id: row.removed_spans for row in actual}
    seen = set()
    duplicate_count = 0
    for doc_id, text, *_ in sorted(read_table_rows(data_root / "sf0.01")):
        word_spans = [match.span() for match in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        for (start, _), (_, end) in zip(word_spans, word_spans[50:]):
            if text[start:end] in seen:
                duplicate_count += 1
                assert any(
                    span.start <= start and end <= span.end
                    for span in removed_spans_by_id[doc_id]
                )
            seen.add(text[start:end])
    assert duplicate_count > 1_000


def test_skewed_document_is_searched_once_and_cleaned_across_partitions(
    spark, configure, monkeypatch
):
    def spy_materialized(df):
        materialized_dfs.append(materialized(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    monkeypatch.setattr(chunk_dedup, "materialized", spy_materialized)
    ids_df = spark.range(8_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS doc_id", "md5(string(id))"
    )
    documents_df = ids_df.selectExpr(
        "*", "repeat(sha2(string(doc_id), 256), 8) AS text"
    )
    assert max_partition_size(remove_duplicate_passages(documents_df)) < 2_000
    assert [df.count() for df in materialized_dfs if "runs" in df.columns] == [4_001]
