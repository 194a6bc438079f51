import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import bpe, queries
from shelfline.llm.perfect_hash import PerfectHash
from shelfline.llm.pretokens import SPLIT_PATTERN, make_splitter
from tests.llm.corpus import (
    to_multiset,
    make_data_dir,
    make_corpus_df,
    requires_tokenizer,
    prose,
    read_table_rows,
    with_extra_columns,
)

PRE_TOKENIZER = make_splitter()
EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\xa0\x1c 'stremvld1½é漢.!\x00😀", max_size=24)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  we'll\n\n 'tis ''s",
    "<|endoftext|>",
    "a" * 20_000,
    prose(0, 60_000),
    "漢字 😀\x00",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.Vocabulary.load(spark)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_batch_pre_tokenization_matches_regex_split(texts):
    pretokens, offsets = PRE_TOKENIZER(pa.array(texts))
    actual = [
        [pretoken.decode() for pretoken in pretokens[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize("size", [1, 2, 3, 5_000])
def test_perfect_hash_uses_each_slot_once(size):
    keys = [b"key %d" % i for i in range(size)]
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(size))


def test_merge_prefers_lowest_rank_then_leftmost_pair():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert bpe.merge_bytes(b"aaa", ranks) == (3, 0)
    assert bpe.merge_bytes(b"aab", ranks) == (0, 2)


@requires_tokenizer
def test_token_ids_match_tiktoken_and_round_trip(spark, library, sample_dir, tmp_path):
    rows = [
        *read_table_rows(sample_dir),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]

    def expected_row(doc_id, text, *_):
        token_ids = library.encode_ordinary(text or "")
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text or "")
        ]
        return doc_id, len(token_ids), *digests

    actual = queries.bpe_round_trip(spark, make_data_dir(tmp_path, rows)).collect()
    assert to_multiset(actual) == to_multiset(expected_row(*row) for row in rows)


def test_encode_supports_custom_pattern_and_replaces_conflicting_columns(spark):
    digit_split_vocabulary = bpe.Vocabulary(
        {**{bytes([byte]): byte for byte in range(256)}, b"12": 256, b"ab": 257},
        r"\d|\D+",
    )
    documents_df = with_extra_columns(
        make_corpus_df(spark, [(1, "ab12"), (2, None)]), "Token_Ids", "_record"
    )
    rows = bpe.encode(documents_df, digit_split_vocabulary).collect()
    assert [(row.token_ids, row["_record"], row["odd.name"]) for row in rows] == [
        ([257, 49, 50], "_record", "odd.name"),
        ([], "_record", "odd.name"),
    ]


@requires_tokenizer
def test_null_and_unknown_ids_decode_to_null(spark, vocabulary, library):
    token_id_lists = [
        library.encode_ordinary("fine"),
        None,
        [],
        [1, None],
        [-1],
        [10**6],
        library.encode_ordinary("too"),
    ]
    encoded_df = spark.createDataFrame(
        [(token_ids,) for token_ids in token_id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in bpe.decode(encoded_df, vocabulary).collect()]
    assert decoded == [b"fine", None, b"", None, None, None, b"too"]


def test_vocabulary_rejects_incomplete_byte_coverage_and_missing_file(spark, tmp_path):
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary({b"a": 0})
    with pytest.raises(FileNotFoundError):
        bpe.Vocabulary.load(spark, str(tmp_path / "missing"))
