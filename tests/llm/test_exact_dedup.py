from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit

from shelfline.llm import queries
from shelfline.llm.exact_dedup import (
    FingerprintConfig,
    drop_duplicates,
    mark_duplicates,
    find_duplicate_fingerprints,
)
from shelfline.llm.quotient_filter import QuotientFilter
from shelfline.llm.sieve import DEFAULT_MAX_WORDS
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    to_multiset,
    make_corpus_df,
    max_partition_size,
    prose,
    with_extra_columns,
)

LONG_TEXT = prose("long", 200_000)
ROWS = [
    *[(doc_id, prose(doc_id % 140, 5)) for doc_id in range(200)],
    *enumerate(
        [
            None,
            "",
            " ",
            "a",
            "A",
            "a ",
            "é",
            "e\N{COMBINING ACUTE ACCENT}",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + ".",
        ],
        300,
    ),
    *[(400, "a repeated row")] * 3,
    *[
        (None, "a"),
        (None, "nameless"),
        (None, "nameless"),
        (-1, "one id"),
        (-1, "two texts"),
    ],
]


def build_quotient_filter(counts: dict[int, int], bits: int) -> QuotientFilter:
    return QuotientFilter.build(*np.array(sorted(counts.items())).T, bits)


def expected_dedup_groups(rows) -> dict[str, tuple]:
    """Map each text to the doc_id to keep and the size of its duplicate group."""
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max(set(doc_ids) - {None}, default=None), len(doc_ids))
        for text, doc_ids in ids_by_text.items()
    }


@given(st.data(), st.sampled_from([1, 2, 5, 9, 33, 63]))
def test_quotient_filters_of_any_size_merge_losslessly(data, bits):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.integers(1, 3) | st.integers(1, 10**12),
        min_size=1,
    )
    partial_counts = data.draw(st.lists(counts_strategy, min_size=1, max_size=5))
    merged = QuotientFilter.merge(
        [
            QuotientFilter.from_bytes(build_quotient_filter(counts, bits).to_bytes())
            for counts in partial_counts
        ]
    )
    assert list(zip(*merged.entries())) == sorted(
        sum(map(Counter, partial_counts), Counter()).items()
    )


def test_quotient_filter_shifts_overlapping_runs_and_stores_counts_after_remainders():
    quotient_filter = build_quotient_filter(
        {0x41: 1, 0x47: 1 + 3 + 2 * 64, 0x85: 1}, bits=8
    )
    assert (quotient_filter.quotient_bits, quotient_filter.slots.tolist()) == (
        2,
        [0, 1, 7, 3, 2, 5],
    )
    set_bits = [
        np.flatnonzero(bitmap).tolist()
        for bitmap in (
            quotient_filter.occupied,
            quotient_filter.run_ends,
            quotient_filter.is_digit,
        )
    ]
    assert set_bits == [[1, 2], [4, 5], [3, 4]]


def test_sample_data_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir),
        queries.EXACT_DUPLICATES_SQL,
        data_dir,
    )


def test_merged_filter_counts_match_group_by_and_exclude_unique_texts(spark):
    documents_df = make_corpus_df(spark, ROWS).repartition(9)
    small_batch_config = FingerprintConfig(rows_at_once=10)
    expected_df = (
        documents_df.groupBy(small_batch_config.of(coalesce("text", lit(""))))
        .count()
        .filter("count > 1")
    )
    assert to_multiset(
        find_duplicate_fingerprints(documents_df, small_batch_config).collect()
    ) == to_multiset(expected_df.collect())


@pytest.mark.parametrize(
    ("bits", "sieve_words"),
    [(63, DEFAULT_MAX_WORDS), (63, 1), (7, DEFAULT_MAX_WORDS), (1, DEFAULT_MAX_WORDS)],
    ids=["no collisions", "a full sieve", "some collisions", "nothing but collisions"],
)
def test_edge_cases_match_brute_force_regardless_of_fingerprint_collisions(
    spark, as_on_a_cluster, bits, sieve_words
):
    documents_df = with_extra_columns(
        make_corpus_df(spark, ROWS),
        "fingerprint",
        "_fingerprint",
        "_key",
        "content",
        "row",
        "Kept",
    )
    groups = expected_dedup_groups(ROWS)
    config = FingerprintConfig(bits, rows_at_once=50, sieve_words=sieve_words)
    marked_df = mark_duplicates(documents_df, config).select(
        "doc_id", "keep_id", "group_size", "kept", "_key"
    )
    expected_rows = [(doc_id, *groups[text or ""]) for doc_id, text in ROWS]
    assert to_multiset(marked_df.collect()) == to_multiset(
        (*row, row[0] == row[1], "_key") for row in expected_rows
    )

    deduplicated_df = drop_duplicates(documents_df, config)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(
        (row.text or "", row.doc_id) for row in deduplicated_df.collect()
    ) == to_multiset((t, g[0]) for t, g in groups.items())


def test_duplicates_of_skewed_text_are_marked_across_partitions(spark, configure):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    columns = "id AS doc_id", "if(id % 2 = 0, 'hot', string(id)) AS text"
    marked_df = mark_duplicates(
        spark.range(40_000, numPartitions=16).selectExpr(*columns)
    )
    assert marked_df.filter("keep_id = 39998 AND group_size = 20000").count() == 20_000
    assert max_partition_size(marked_df) < 5_000
