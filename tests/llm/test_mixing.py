import heapq
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    spark_partition_id,
    timestamp_micros,
    when,
    xxhash64,
)

from shelfline.llm.columns import row_digest
from shelfline.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    join_documents,
    with_mix_order,
)
from tests.llm.corpus import to_multiset, make_corpus_df, prose, with_extra_columns

SOURCES = ["hot"] * 7 + [
    "Zed",
    "a",
    "a",
    "a",
    "a",
    "b",
    "é",
    "😀",
    "\uffff",
    "",
    None,
    None,
]
ROWS = [
    *[
        (doc_id, prose(doc_id, 5 + doc_id % 11), None, SOURCES[doc_id % len(SOURCES)])
        for doc_id in range(1_500)
    ],
    *[(None, "two words", None, "a")] * 3,
    (2_000, None, None, "a"),
    (2_001, " ", None, "blank"),
]


def expected_redistributed_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def count_words_by_source(rows, column: str) -> dict:
    totals = defaultdict(int)
    for row in rows:
        totals[row.source] += row[column]
    return totals


@pytest.fixture(scope="module")
def documents(spark):
    return with_extra_columns(
        make_corpus_df(spark, ROWS), "size", "row", "target", "_digest", "_position"
    )


@pytest.fixture(scope="module")
def plan(documents):
    return plan_mix(documents).collect()


def test_targets_match_iterative_redistribution(plan):
    sizes = count_words_by_source(plan, "size")
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        (row[0], len((row[1] or "").split())) for row in ROWS
    )
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(
        expected_redistributed_targets(sizes)
    )


def test_each_source_approximates_target_within_budget(plan):
    sampled_words = count_words_by_source(plan, "taken")
    budget = 1.5 * sum(row.size for row in plan)
    assert sampled_words == pytest.approx(
        {row.source: row.target for row in plan}, abs=30
    )
    assert budget - 15 < sum(sampled_words.values()) <= budget
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)


def test_mix_matches_plan_after_repartition_and_interleaves_sources(
    documents, plan, as_on_a_cluster
):
    mixed_df = mix_documents(documents.repartition(5))
    rows = mixed_df.collect()
    assert mixed_df.columns == documents.columns and {
        row["_position"] for row in rows
    } == {"_position"}
    planned_counts = Counter(
        row.doc_id for row in plan if row.size for _ in range(row.taken // row.size)
    )
    assert Counter(row.doc_id for row in rows) == planned_counts
    first_decile_words = Counter(
        row.source for row in rows[: len(rows) // 10] for _ in row.text.split()
    )
    assert first_decile_words == pytest.approx(
        {row.source: row.target / 10 for row in plan if row.target}, rel=0.1, abs=20
    )


def test_explicit_weights_exclude_unlisted_sources_and_long_text_is_not_truncated(
    spark,
):
    rows = [
        (1, "word " * 200_000, None, "book"),
        (2, "a b c", None, "note"),
        (3, "x y", None, "spam"),
    ]
    actual = plan_mix(
        make_corpus_df(spark, rows),
        MixConfig({"book": 1, "note": 1}, budget=5, max_passes=3),
    ).collect()
    assert {row.doc_id: (row.target, row.taken) for row in actual} == {
        1: (600_000, 600_000),
        2: (9, 9),
        3: (0, 0),
    }


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_rows_one_microsecond_apart_are_not_duplicates(spark, kind):
    fetches_df = make_corpus_df(spark, ROWS[:1]).withColumn(
        "fetch", explode(lit([1, 2]))
    )
    documents = fetches_df.withColumn("fetch", timestamp_micros("fetch").cast(kind))
    assert to_multiset(
        mix_documents(documents, MixConfig(budget=1)).collect()
    ) == to_multiset(documents.collect())


def test_join_spreads_heavily_duplicated_row_across_partitions(spark, as_on_a_cluster):
    indexed_df = spark.range(4_000).withColumn(
        "doc_id", when(col("id") % 2 == 0, col("id"))
    )
    documents = indexed_df.select("doc_id")
    entries_df = indexed_df.select(
        row_digest(documents).alias("digest"), col("id").alias("position")
    )
    joined_df = join_documents(entries_df, documents, rows_per_lane=20)
    rows = joined_df.select(
        "position", "document.doc_id", spark_partition_id().alias("task")
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(indexed_df.collect())
    assert max(Counter(row.task for row in rows).values()) < 4_000 / 4


def test_mix_order_is_recovered_from_multiple_parquet_files(
    spark, documents, tmp_path, as_on_a_cluster
):
    mixed_df = mix_documents(documents)
    mixed_df.write.option("maxRecordsPerFile", 100).parquet(str(tmp_path / "mix"))
    expected = [
        row.doc_id for row in with_mix_order(mixed_df).orderBy("mix_order").collect()
    ]
    stored_rows = with_mix_order(spark.read.parquet(str(tmp_path / "mix"))).collect()
    assert [
        row.doc_id for row in sorted(stored_rows, key=lambda row: row.mix_order)
    ] == expected
    assert [row.doc_id for row in stored_rows] != expected and len(
        {row.mix_order for row in stored_rows}
    ) == len(stored_rows)


def test_order_matches_heap_merge_with_uneven_sizes_and_tied_finish_times(spark):
    sizes = {
        "a": [7] * 30,
        "b": [900, 3, 2],
        "c": [n * n % 311 + 1 for n in range(60)],
        "d": [7] * 30,
        "e": [4_000, 5],
    }
    doc_specs = [(size, source) for source in sizes for size in sizes[source]]
    documents = make_corpus_df(
        spark,
        [(n, "w " * size, None, source) for n, (size, source) in enumerate(doc_specs)],
    )
    targets = expected_redistributed_targets(
        {source: sum(sizes[source]) for source in sizes}
    )
    shuffle_keys = documents.select(
        *[xxhash64(row_digest(documents), lit(epoch), lit(0)) for epoch in (1, 2)]
    ).collect()

    def build_source_queue(source: str) -> list[tuple]:
        doc_ids = [
            n for n, (_, doc_source) in enumerate(doc_specs) if doc_source == source
        ]
        ordered_ids = [
            n
            for epoch in (0, 1)
            for n in sorted(doc_ids, key=lambda n: shuffle_keys[n][epoch])
        ]
        cumulative_words = accumulate(doc_specs[n][0] for n in ordered_ids)
        return [
            (words / targets[source], source, n)
            for words, n in zip(cumulative_words, ordered_ids)
        ]

    merged_ids = [n for *_, n in heapq.merge(*map(build_source_queue, sizes))]
    end_offsets = accumulate(doc_specs[n][0] for n in merged_ids)
    expected = [
        n for n, end in zip(merged_ids, end_offsets) if end <= sum(targets.values())
    ]
    assert [row.doc_id for row in mix_documents(documents).collect()] == expected
    for source, target in targets.items():
        assert sum(
            doc_specs[n][0] for n in expected if doc_specs[n][1] == source
        ) >= target - max(sizes[source])
