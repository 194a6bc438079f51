import random
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql.functions import when

from shelfline.llm import queries
from shelfline.llm.filter_audit import (
    TEXT_FILTERS,
    audit_filters,
    compute_failure_masks,
)
from shelfline.llm.shapley import shapley_coefficients
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    make_data_dir,
    make_corpus_df,
    max_partition_size,
    prose,
    with_extra_columns,
)


def numbered(num_words: int, num_distinct: int) -> str:
    return " ".join(f"w{i % num_distinct}" for i in range(num_words))


# Texts on either side of each threshold, paired with the filters they fail.
BOUNDARY_CASES = [
    (numbered(100, 100), ""),
    (numbered(99, 99), "A"),
    (numbered(100, 80), ""),
    (numbered(100, 79), "B"),
    ("A😀😀😀😀ÉÉÉÉÉ", "A"),
    ("A😀😀😀😀ÉÉÉÉ", "AC"),
    (numbered(100, 100) + "|", "D"),
    (numbered(100, 100).replace(" ", "\xa0"), "A"),
    (None, "A"),
    ("", "AE"),
    (numbered(100, 100), "E"),
    (prose("long", 100_000), "B"),
]


@pytest.mark.parametrize("players", [1, 2, 3, 5, 6])
def test_least_squares_shapley_values_match_mean_marginal_contributions(players):
    values = [0, *random.Random(players).choices(range(10**15), k=2**players - 1)]
    orders = list(permutations(range(players)))
    totals = [0] * players
    for order in orders:
        for step, player in enumerate(order):
            coalition_mask = sum(2**predecessor for predecessor in order[:step])
            totals[player] += (
                values[coalition_mask + 2**player] - values[coalition_mask]
            )
    shapley_values = [
        sum(coefficient * value for coefficient, value in zip(row, values))
        for row in shapley_coefficients(players)
    ]
    assert shapley_values == [Fraction(total, len(orders)) for total in totals]


def test_filters_at_threshold_boundaries(spark):
    documents_df = make_corpus_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(BOUNDARY_CASES)]
    )
    mask_rows = (
        compute_failure_masks(documents_df, list(TEXT_FILTERS.values()))
        .orderBy("doc_id")
        .collect()
    )
    failed_filters = [
        "".join(letter for bit, letter in enumerate("ABCDE") if row.fails >> bit & 1)
        for row in mask_rows
    ]
    assert failed_filters == [expected for _, expected in BOUNDARY_CASES]


def test_sample_data_matches_brute_force_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.filter_interactions(spark, data_dir),
        queries.FILTER_INTERACTIONS_SQL,
        data_dir,
    )


def test_edge_case_rows_and_labels_match_brute_force_sql(
    spark, tmp_path, as_on_a_cluster
):
    rows = [
        (doc_id, text, [None, "", "xx"][doc_id % 3])
        for doc_id, (text, _) in enumerate(BOUNDARY_CASES * 2)
    ]
    rows += [rows[0], (None, rows[0][1], "yy"), (None, None, None)]
    labels = [
        (1, 1, 0),
        (1, 1, 1),
        (3, None, 1),
        (6, 1, None),
        (None, 1, 1),
        (999, 1, 1),
        (10, 0, 0),
    ]
    make_data_dir(tmp_path, labels, "labels")
    documents_df = with_extra_columns(
        make_corpus_df(spark, rows), "part", "fails", "digest", "good", "toxic", "step"
    )
    audit_df = audit_filters(
        documents_df,
        with_extra_columns(make_corpus_df(spark, labels, "labels"), "part", "good"),
    )
    assert_matches_sql(
        audit_df, queries.FILTER_INTERACTIONS_SQL, make_data_dir(tmp_path, rows)
    )


def test_supports_custom_filters_and_grouping_column(spark):
    documents_df = make_corpus_df(
        spark,
        [
            (doc_id, text, None, "web")
            for doc_id, text in enumerate(["x", "x", "y", "y", "z"])
        ],
    )
    filters = {"crosses": lambda text: when(text == "x", True)}
    audit_df = audit_filters(
        documents_df,
        make_corpus_df(spark, [], "labels"),
        filters,
        "copies",
        part="source",
    )
    assert sorted(
        audit_df.select(
            "filter_order", "step", "kept", "redundant", "unique_fails", "shapley"
        ).collect()
    ) == [
        ("copies>crosses", 1, 3, 0, 1, 3),
        ("copies>crosses", 2, 2, 1, 1, 3),
        ("crosses>copies", 1, 3, 0, 1, 3),
        ("crosses>copies", 2, 2, 1, 1, 3),
    ]


def test_duplicates_of_skewed_text_are_evaluated_across_partitions(spark, configure):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    columns = (
        "id AS doc_id",
        "if(id % 2 = 0, 'hot', string(id % 9)) AS text",
        "'xx' AS lang",
    )
    documents_df = spark.range(40_000, numPartitions=16).selectExpr(*columns)
    assert max_partition_size(compute_failure_masks(documents_df, [])) < 10_000
