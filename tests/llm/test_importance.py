import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import struct

from shelfline.llm import queries
from shelfline.llm.importance import (
    SamplingConfig,
    FeatureConfig,
    get_sampled_documents,
    resample,
)
from shelfline.llm.quickselect import kth_smallest
from tests.comparison import assert_matches_sql
from tests.llm.corpus import to_multiset, make_corpus_df, prose, with_extra_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " ,;_ ",
    "ÉCOLE École école İ K",
    "a_b`c{d@e[f/0:9\x00g\x7fh\xa0i 😀",
    prose("long", 100_000),
]
ROWS = [
    *[
        (doc_id, prose(doc_id, 15 + doc_id % 12, "ka" if doc_id % 5 == 0 else "th"))
        for doc_id in range(-20, 100)
    ],
    *enumerate(EDGE_CASE_TEXTS, 200),
    *[(None, prose("nameless", 30, "ka"))] * 2,
    *[(300, prose("repeated", 30, "ka"))] * 3,
]
TARGET_ROWS = [(1, prose("target", 2_000, "ka")), (2, None), (2, "")]


def brute_force_sample(
    rows, target_rows, sampling_config: SamplingConfig, feature_config: FeatureConfig
) -> Counter:
    def tokenize(text) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text) -> list[int]:
        words = tokenize(text)
        lengths = range(1, feature_config.longest_run + 1)
        ngrams = [
            b" ".join(words[i : i + n])
            for n in lengths
            for i in range(len(words) - n + 1)
        ]
        return [zlib.crc32(ngram) % feature_config.buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(bucket for _, text in corpus for bucket in hash_ngrams(text))
        for corpus in (rows, target_rows)
    )
    source_total = source_counts.total() + feature_config.buckets
    target_total = target_counts.total() + feature_config.buckets
    scored = []
    for doc_id, text in rows:
        ratios = [
            (target_counts[bucket] + 1)
            * source_total
            / ((source_counts[bucket] + 1) * target_total)
            for bucket in hash_ngrams(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        hash_key = (
            f"{sampling_config.seed}"
            if doc_id is None
            else f"{sampling_config.seed}:{doc_id}"
        )
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            (
                len(tokenize(text)) < sampling_config.min_words,
                doc_id,
                len(ratios),
                weight,
                score,
            )
        )
    scored.sort(key=lambda row: (row[0], -row[4], row[1] is None, row[1]))
    sample_size = sum(not row[0] for row in scored) * sampling_config.percent // 100
    return to_multiset(
        (*row[1:], rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    )


def test_sample_data_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.importance_sample(spark, data_dir),
        queries.IMPORTANCE_SAMPLE_SQL,
        data_dir,
    )


@pytest.mark.parametrize(
    ("target", "draw", "features"),
    [
        (TARGET_ROWS, SamplingConfig(), FeatureConfig()),
        (
            TARGET_ROWS,
            SamplingConfig(100, min_words=0, seed=7),
            FeatureConfig(longest_run=3, buckets=97),
        ),
        ([], SamplingConfig(0), FeatureConfig(longest_run=2)),
    ],
    ids=["default", "everything", "nothing, for no target"],
)
def test_edge_cases_match_brute_force(spark, as_on_a_cluster, target, draw, features):
    documents_df = with_extra_columns(
        make_corpus_df(spark, ROWS), "weight", "Score", "rank", "digest", "serial"
    ).repartition(7)
    result_df = resample(
        documents_df, make_corpus_df(spark, target, "benchmark"), draw, features
    )
    assert to_multiset(row[:5] for row in result_df.collect()) == brute_force_sample(
        ROWS, target, draw, features
    )


def test_sample_size_is_exact_with_ties_at_cutoff(spark):
    documents_df = make_corpus_df(spark, [(1, prose(1))] * 50)
    rank_counts = Counter(
        row.rank for row in resample(documents_df, documents_df).collect()
    )
    assert rank_counts == {None: 45, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1}


def test_sampled_documents_keep_all_columns_and_resemble_target(spark):
    documents_df = with_extra_columns(
        make_corpus_df(spark, ROWS), "position", "_rank", "rank"
    )
    sampled_df = get_sampled_documents(
        documents_df,
        resample(documents_df, make_corpus_df(spark, TARGET_ROWS, "benchmark")),
    )
    rows = sampled_df.orderBy("rank").collect()
    assert sampled_df.columns == documents_df.columns and [
        row.rank for row in rows
    ] == list(range(1, 8))
    assert all(
        (row.doc_id or 0) % 5 == 0 and (row.doc_id, row.text) in ROWS for row in rows
    )


@pytest.mark.parametrize(("k", "pivots"), [(1, 31), (150, 1), (401, 4), (600, 31)])
def test_quickselect_matches_sort_with_many_duplicate_keys(spark, k, pivots):
    rng = random.Random(0)
    keys = [(5, "e")] * 200 + [
        (rng.randrange(20), rng.choice("abcdefgh")) for _ in range(400)
    ]
    keys_df = spark.createDataFrame(keys, "number long, letter string")
    kth_key = kth_smallest(keys_df, struct("number", "letter"), k, pivots)
    assert tuple(spark.range(1).select(kth_key).first()[0]) == sorted(keys)[k - 1]


@pytest.mark.parametrize("k", [0, 4])
def test_quickselect_rejects_out_of_range_k(spark, k):
    with pytest.raises(ValueError, match="between 1 and"):
        kth_smallest(spark.range(3), struct("id"), k)
