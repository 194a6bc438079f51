import random
import re
import zlib
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from shelfline.llm import language_id, queries
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    make_data_dir,
    make_corpus_df,
    prose,
    read_table_rows,
    with_extra_columns,
)

TRAINING_ROWS = [
    (doc_id, prose(doc_id, 60, language), language)
    for language in SYLLABLES
    for doc_id in range(30)
]
HELD_OUT_ROWS = [
    (1, prose("new", 5, "lo").upper()),
    (2, prose("new", 100, "th") + prose("new", 80_000, "ka")),
    (
        3,
        prose("mixed", 1_000, "ka")[:3_000] + " " + prose("mixed", 1_000, "th")[:3_000],
    ),
    (4, "漢字だけの文章です"),
    (5, None),
    (6, ""),
    (7, "12 + 34 = ?"),
    (None, prose("twice", 40, "zh")),
    (None, prose("twice", 40, "zh")),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (1, "123", "xx"), (2, prose(0), None)]
    return language_id.train(
        make_corpus_df(spark, TRAINING_ROWS + invalid_rows), examples_per_language=20
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_differ_in_over_half_their_bits_and_have_no_constant_bit(languages):
    codewords = language_id.make_codewords(languages)
    assert (
        len(codewords) == languages
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) > 0.5


def test_decoding_corrects_any_single_bit_error(model):
    for language_index, codeword in enumerate(model.codewords):
        flipped = codeword * (1 - 2 * np.eye(len(codeword)))
        assert set(model.distances(flipped).argmin(axis=1)) == {language_index}


def test_identifies_and_filters_edge_case_texts(spark, model):
    documents_df = with_extra_columns(
        make_corpus_df(spark, HELD_OUT_ROWS), "Score", "_row"
    )
    predictions = {
        row.doc_id: row
        for row in language_id.identify_language(documents_df, model).collect()
    }
    assert model.languages == tuple(sorted(SYLLABLES))
    assert [
        (predictions[doc_id].lang_pred, predictions[doc_id].ambiguous)
        for doc_id in (1, 2, None)
    ] == [
        ("lo", False),
        ("ka", False),
        ("zh", False),
    ]
    assert (
        predictions[3].ambiguous
        and {predictions[3].lang_pred, predictions[3].runner_up} == {"ka", "th"}
        and predictions[4].ambiguous
    )
    assert {
        (predictions[doc_id].lang_pred, predictions[doc_id].score)
        for doc_id in (5, 6, 7)
    } == {("und", 0.0)}
    identified_df = language_id.filter_identified(documents_df, model)
    assert identified_df.collect() == [
        row for row in documents_df.collect() if row.doc_id in (1, 2, None)
    ]
    assert identified_df.columns == documents_df.columns


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    retrained = language_id.train(
        make_corpus_df(spark, TRAINING_ROWS[::-1] + TRAINING_ROWS[:5]).repartition(3),
        examples_per_language=20,
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_training_is_unaffected_when_duplicates_or_numeric_texts_dominate_a_language(
    spark, model
):
    noisy_rows = (
        TRAINING_ROWS
        + TRAINING_ROWS[:1] * 3_000
        + [(doc_id, str(doc_id), "lo") for doc_id in range(3_000)]
    )
    retrained = language_id.train(
        make_corpus_df(spark, noisy_rows), examples_per_language=20
    )
    assert retrained.languages == model.languages and np.array_equal(
        retrained.weights, model.weights
    )


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0.0)), (TRAINING_ROWS[:1], ("ka", 1.0))]
)
def test_predictions_are_unambiguous_with_fewer_than_two_languages(
    spark, labelled, expected
):
    model = language_id.train(make_corpus_df(spark, labelled))
    row = language_id.identify_language(
        make_corpus_df(spark, HELD_OUT_ROWS[:1]), model
    ).first()
    assert (row.lang_pred, row.score, row.ambiguous) == (*expected, False)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    rows = read_table_rows(data_root / "sf0.01")
    held_out_labels = {
        doc_id: lang
        for doc_id, _, lang, _ in rows
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    predictions = queries.language_predictions(
        spark, str(data_root / "sf0.01")
    ).collect()
    assert {row.doc_id for row in predictions if row.held_out} == set(held_out_labels)
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    mislabelled_rows = [
        (doc_id, text, "wrong" if doc_id in held_out_labels else lang)
        for doc_id, text, lang, _ in rows
    ]
    assert to_multiset(
        queries.language_predictions(
            spark, make_data_dir(tmp_path, mislabelled_rows)
        ).collect()
    ) == to_multiset(predictions)


@pytest.mark.parametrize("languages", [129, 512, 513, 3_000])
def test_codewords_for_many_languages_are_short_with_large_hamming_distance(languages):
    codewords = language_id.make_codewords(languages)
    num_bits = codewords.shape[1]
    hamming_distances = (num_bits - codewords @ codewords.T)[
        np.triu_indices(languages, 1)
    ] / 2
    assert (
        num_bits <= 20 * np.ceil(np.log2(languages))
        and hamming_distances.min() > num_bits / 3
    )
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_supports_over_five_hundred_languages(spark):
    def make_text(language: int, seed: int) -> str:
        alphabet = [
            chr(code_point)
            for code_point in random.Random(language).sample(range(0x4E00, 0x9F00), 4)
        ]
        return "".join(random.Random(seed).choices(alphabet, k=300))

    model = language_id.train(
        make_corpus_df(spark, [(n, make_text(n, 0), f"lang{n}") for n in range(513)])
    )
    held_out_df = make_corpus_df(
        spark, [(n, make_text(n, 1), f"lang{n}") for n in range(513)]
    ).coalesce(1)
    assert (
        language_id.identify_language(held_out_df, model)
        .filter("lang_pred = lang")
        .count()
        == 513
    )


def test_predictions_match_reference_loss_weighted_decoding(spark, model):
    def hash_ngrams(text: str) -> list[int]:
        data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
        ngrams = [
            data[max(end - length, 0) : end]
            for end in range(1, len(data) + 1)
            for length in range(1, 5)
        ]
        return [
            int.from_bytes(ngram, "big") * 0x9E3779B1 % 2**32 >> 15 for ngram in ngrams
        ]

    texts = [
        f"{prose(n, n, lang_a)} {prose(n, 3, lang_b)}"
        for lang_a, lang_b in combinations(SYLLABLES, 2)
        for n in (1, 3, 9)
    ]
    reweighted_model = replace(
        model, reliability=np.random.default_rng(0).dirichlet(np.ones(7), 4)
    )
    for row in language_id.identify_language(
        make_corpus_df(spark, enumerate(texts)), reweighted_model
    ).collect():
        buckets = hash_ngrams(row.text)
        outputs = [
            sum(float(weights[bucket]) for bucket in buckets) / (len(buckets) + 8)
            for weights in model.weights
        ]
        (best_loss, best_language), (runner_up_loss, runner_up_language), *_ = sorted(
            (
                sum(
                    reliability * max(1 - bit * output, 0)
                    for reliability, bit, output in zip(
                        reliabilities, codeword, outputs
                    )
                ),
                language,
            )
            for language, codeword, reliabilities in zip(
                model.languages, model.codewords, reweighted_model.reliability
            )
        )
        assert (row.lang_pred, row.runner_up, row.ambiguous) == (
            best_language,
            runner_up_language,
            best_loss > 0.8 * runner_up_loss,
        )
        assert row.score == pytest.approx(1 - best_loss / runner_up_loss, abs=1e-4)
