from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shelfline.llm import queries
from shelfline.sources.storage import join, glob_paths, materialized, get_scratch_dir
from tests.llm.corpus import (
    SCHEMAS,
    SYLLABLES,
    make_data_dir,
    make_corpus_df,
    requires_tokenizer,
    prose,
    with_extra_columns,
)

pytestmark = requires_tokenizer

CLEAN_ROWS = [
    (100 * language_index + i, prose(i, 300, language), language, f"source{i % 2}")
    for language_index, language in enumerate(SYLLABLES)
    for i in range(12)
]
# The password is a fake test value.
ROW_WITH_SECRET = (
    900,
    f"{prose('leak')} password = 'Zq81vTw0pLx4' {prose('after')}",
    "th",
    "a rare source",
)
EDGE_CASE_ROWS = [
    (901, None, "th", "source0"),
    (902, "", None, None),
    (903, "12 34", "ka", "source0"),
    (904, CLEAN_ROWS[0][1].upper(), "ka", "source1"),
    CLEAN_ROWS[1],
    (None, prose("nameless"), None, None),
    (905, prose("long", 50_000), "th", "tome"),
]


def test_each_stage_handles_edge_cases_and_preserves_columns(spark):
    conflicting_columns = (
        "score",
        "fingerprint",
        "findings",
        "size",
        "_digest",
        "n_tokens",
        "round_trip",
        "decoded",
        "_metadata",
    )
    docs = with_extra_columns(
        make_corpus_df(spark, [*CLEAN_ROWS, ROW_WITH_SECRET, *EDGE_CASE_ROWS]),
        *conflicting_columns,
    )
    docs = docs.withColumn("n_chars", length("text"))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialized(stage(spark, results[-1] if results else docs, "")))
    assert [result.columns for result in results[:-1]] == [docs.columns] * 4
    identified, deduplicated, redacted, mixed, tokenized = (
        result.collect() for result in results
    )

    def count_ids(rows) -> Counter:
        return Counter(row[0] for row in rows)

    assert count_ids(identified) == count_ids(
        [*CLEAN_ROWS, ROW_WITH_SECRET, *EDGE_CASE_ROWS[3:]]
    )
    assert (
        count_ids(deduplicated)
        == count_ids(redacted)
        == count_ids([*CLEAN_ROWS, ROW_WITH_SECRET, *EDGE_CASE_ROWS[5:]])
    )
    changed_texts = {row.text for row in redacted} - {row.text for row in deduplicated}
    assert changed_texts == {ROW_WITH_SECRET[1].replace("Zq81vTw0pLx4", "[SECRET]")}
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert count_ids(mixed)[900] == max(count_ids(mixed).values()) == 2
    assert count_ids(tokenized) == count_ids(mixed) and all(
        row.round_trip and row.n_tokens for row in tokenized
    )
    assert all(
        (row.n_tokens, row.decoded) == (len(row.token_ids), "decoded")
        for row in tokenized
    )


def test_first_decile_in_mix_order_matches_overall_source_distribution(
    spark, tmp_path, as_on_a_cluster
):
    rows = [
        (doc_id, prose(doc_id, 20), "th", f"source{doc_id % 3}")
        for doc_id in range(600)
    ]
    result_df = corpus_pipeline.run(spark, make_data_dir(tmp_path, rows))
    sources = [row.source for row in result_df.orderBy("mix_order").collect()]
    assert len(result_df.inputFiles()) > 1
    assert Counter(sources) == pytest.approx(
        {"source0": 400, "source1": 333, "source2": 167}, abs=1
    )
    assert Counter(sources[:90]) == pytest.approx(
        {"source0": 40, "source1": 33, "source2": 17}, abs=1
    )


def test_pipeline_writes_output_and_cleans_up_scratch_files(
    spark, sample_dir, tmp_path
):
    scratch_glob = join(get_scratch_dir(spark), "*")
    paths_before = glob_paths(spark, scratch_glob)
    corpus_pipeline.main([sample_dir, str(tmp_path / "tokens")])
    result_df = spark.read.parquet(str(tmp_path / "tokens"))
    assert glob_paths(spark, scratch_glob) == paths_before
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "mix_order",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert result_df.filter("round_trip").count() == result_df.count() > 200


@pytest.mark.parametrize(
    "query",
    [
        queries.warc_round_trip,
        queries.bpe_round_trip,
        queries.repeated_passages,
        queries.language_predictions,
        queries.embedding_neighbours,
        queries.secret_findings,
        queries.page_texts,
        queries.source_mix,
        queries.quality_verdicts,
        queries.simhash_groups,
        queries.importance_sample,
        queries.exact_duplicates,
        queries.filter_interactions,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    for table_name in SCHEMAS:
        make_data_dir(tmp_path, [], table_name)
    assert query(spark, str(tmp_path)).collect() == []
