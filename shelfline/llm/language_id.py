"""Language identification with error-correcting output codes.

Each language is assigned a binary codeword, and each bit has a binary classifier over hashed byte n-grams that
separates the languages with a 1 from those with a 0. A text is assigned to the codeword nearest to the classifier
outputs, with each bit's loss weighted by its reliability for that language (Escalera, Pujol and Radeva, 2010).
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    floor,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from shelfline.llm.batches import (
    arrow_schema,
    flatten_to_bytes,
    limit_arrow_batch_size,
    with_batch_columns,
)
from shelfline.llm.columns import null_to_empty, unique_column_name, to_utf8_bytes
from shelfline.sources.storage import materialized

UNDETERMINED = "und"

_LONGEST_NGRAM, _BUCKET_BITS = 4, 17
_BUCKETS = 1 << _BUCKET_BITS
_BUCKETS_AT_ONCE = 1 << 10
# Codeword length is capped at this many bits times ceil(log2(number of languages)).
_BITS_PER_DOUBLING = 20
# Weight of the all-language background distribution when smoothing each language's n-gram distribution.
_SMOOTHING = 0.02
# Pseudo-count of neutral n-grams added when averaging, which shrinks the outputs of very short texts toward zero.
_NEUTRAL_NGRAMS = 8
# Every classifier reads the same n-grams, so hash texts in batches small enough to stay in the CPU cache.
_TEXT_BATCH_SIZE = 64
# Map ASCII digits, punctuation and whitespace to a space.
_LETTER_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """Trained model. `codewords` (1 or -1) and `reliability` have shape (languages, bits), `weights` (bits, buckets)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's output per text. Typical monolingual text scores near its language's codeword."""
        batch_starts = range(0, len(texts), _TEXT_BATCH_SIZE)
        return np.vstack(
            [
                self._mean_weights(texts[start : start + _TEXT_BATCH_SIZE])
                for start in batch_starts
            ]
        )

    def _mean_weights(self, texts: pa.Array) -> np.ndarray:
        buckets, starts = _hash_ngrams(texts)
        ngram_counts = np.diff(starts, append=len(buckets)) + _NEUTRAL_NGRAMS
        sums = [
            np.add.reduceat(weights.take(buckets), starts) for weights in self.weights
        ]
        return (
            np.reshape(sums, (len(self.weights), len(texts))).T / ngram_counts[:, None]
        )

    def distances(self, outputs: np.ndarray) -> np.ndarray:
        """Return the weighted hinge loss of each row of outputs against each codeword."""
        pairs = zip(self.codewords, self.reliability)
        return np.stack(
            [
                (np.maximum(1 - outputs * codeword, 0) * reliability).sum(axis=1)
                for codeword, reliability in pairs
            ],
            axis=1,
        )


def make_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to five languages, otherwise a Hadamard code (parities of the language index).

    With all Hadamard columns, codewords differ in over half their bits. That is too many columns for hundreds of
    languages, so a seeded random subset keeps the length logarithmic; codewords still differ in about a third.
    """
    if num_languages <= 5:
        splits = [
            (1, *others)
            for others in product((1, -1), repeat=max(num_languages - 1, 0))
        ][1:]
        return np.reshape(splits, (len(splits), num_languages)).T
    index_bits = (num_languages - 1).bit_length()
    masks = np.random.default_rng(0).permutation(np.arange(1, 1 << index_bits))
    # Put single-bit masks first to guarantee that codewords are unique.
    masks = masks[np.argsort(np.bitwise_count(masks) > 1, kind="stable")][
        : _BITS_PER_DOUBLING * index_bits
    ]
    return 1.0 - 2 * (
        np.bitwise_count(np.arange(num_languages)[:, None] & np.sort(masks)) % 2
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all byte n-grams in the lowercased texts, and each text's start offset in them."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(" ", lowercased, " ", "")
    )
    data = _LETTER_BYTE_TABLE.take(data)
    keep_mask = np.append(True, (data[1:] != 32) | (data[:-1] != 32))
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    data = data.take(positions).astype(np.uint32)
    starts = np.searchsorted(positions, offsets[:-1])

    buckets = np.empty((len(data), _LONGEST_NGRAM), np.intp)
    prefixes = np.zeros(len(data), np.uint32)
    for length in range(_LONGEST_NGRAM):
        ngrams = prefixes << np.uint32(8) | data
        buckets[:, length] = ngrams * np.uint32(0x9E3779B1) >> np.uint32(
            32 - _BUCKET_BITS
        )
        prefixes[1:] = ngrams[:-1]
        prefixes[starts] = 0
    return buckets.ravel(), starts * _LONGEST_NGRAM


def _has_letter(text: Column | str) -> Column:
    return null_to_empty(text).rlike(r"\p{L}")


def _count_by_language(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("lang").count().collect())


def _sample_by_lowest_hash(
    labelled: DataFrame, thresholds: dict[str, float], examples_per_language: int
) -> DataFrame:
    """Return each language's lowest-hash distinct texts, among those whose hash in [0, 1) is below its threshold."""
    hash_fraction = pmod(xxhash64("text"), lit(2**52)) / 2**52
    threshold_table = pa.table(
        [list(thresholds), list(thresholds.values())],
        schema=arrow_schema("lang string, cut double"),
    )
    # Safe to broadcast: like the model itself, the table has one entry per language.
    with_thresholds = labelled.join(
        broadcast(labelled.sparkSession.createDataFrame(threshold_table)), "lang"
    )
    return materialized(
        with_thresholds.filter((hash_fraction < col("cut")) & _has_letter("text"))
        .distinct()
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("lang").orderBy(hash_fraction, "text")
            ),
        )
        .filter(col("place") <= examples_per_language)
        .select("lang", to_utf8_bytes("text").alias("text"))
    )


def _build_training_sample(
    labelled: DataFrame, examples_per_language: int
) -> DataFrame:
    """Sample distinct texts per language by hash, pre-filtering on a hash threshold to keep the shuffle small.

    The threshold is estimated from the row count. If too few texts pass because most rows are duplicates or contain
    no letters, it is raised and the sampling is retried.
    """
    thresholds = {
        language: 2 * examples_per_language / row_count
        for language, row_count in _count_by_language(labelled).items()
    }
    while True:
        sample = _sample_by_lowest_hash(labelled, thresholds, examples_per_language)
        sample_counts = Counter(_count_by_language(sample))
        undersampled = [
            language
            for language, threshold in thresholds.items()
            if threshold < 1 and sample_counts[language] < examples_per_language
        ]
        if not undersampled:
            return sample
        thresholds |= {
            language: thresholds[language]
            * 2
            * examples_per_language
            / (sample_counts[language] + 1)
            for language in undersampled
        }


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_BUCKETS, np.int64)
            for start in range(0, len(texts), _TEXT_BATCH_SIZE):
                np.add.at(
                    counts, _hash_ngrams(texts[start : start + _TEXT_BATCH_SIZE])[0], 1
                )
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )


def _compute_log_odds(
    totals: dict[str, int], codewords: np.ndarray, counts: pa.Table
) -> pa.Table:
    """Compute each bit's Naive Bayes log-odds for one bucket range, plus their frequency-weighted sums per class."""
    buckets, col_idx = np.unique(counts["bucket"].to_numpy(), return_inverse=True)
    ngram_totals = np.array(list(totals.values()))
    row_idx = pc.index_in(counts["lang"], pa.array(list(totals))).to_numpy()
    frequencies = np.zeros((len(ngram_totals), len(buckets)))
    frequencies[row_idx, col_idx] = counts["n"].to_numpy() / ngram_totals[row_idx]
    smoothing = _SMOOTHING * frequencies.mean(axis=0) + 0.5 / ngram_totals.sum()
    pos_freqs, neg_freqs = (
        (mask / mask.sum(axis=0)).T @ frequencies
        for mask in (codewords > 0, codewords < 0)
    )
    log_odds = np.log((pos_freqs + smoothing) / (neg_freqs + smoothing))
    pos_sum, neg_sum = (
        (class_freqs * log_odds).sum(axis=1) for class_freqs in (pos_freqs, neg_freqs)
    )
    return pa.table(
        {
            "buckets": [buckets],
            "odds": [log_odds.astype(np.float32).ravel()],
            "high": [pos_sum],
            "low": [neg_sum],
        }
    )


def _compute_bit_weights(
    counts: DataFrame, totals: dict[str, int], codewords: np.ndarray
) -> np.ndarray:
    """Return each bit's log-odds, shifted and scaled so that its positive and negative classes average 1 and -1.

    Executors compute them by bucket range, so the driver holds one row per bit rather than one per language.
    """

    def fit_range(range_counts: pa.Table) -> pa.Table:
        return _compute_log_odds(totals, codewords, range_counts)

    schema = (
        "buckets array<long>, odds array<float>, high array<double>, low array<double>"
    )
    by_range = counts.withColumn(
        "range", floor(col("bucket") / _BUCKETS_AT_ONCE)
    ).groupBy("range")
    table = by_range.applyInArrow(fit_range, schema).toArrow()
    parts = sorted(
        ([cell.values.to_numpy() for cell in row] for row in zip(*table.columns)),
        key=lambda p: p[0][0],
    )
    pos_mean, neg_mean = (
        sum(part[col_idx] for part in parts)[:, None] for col_idx in (2, 3)
    )
    weights = np.zeros((codewords.shape[1], _BUCKETS), np.float32)
    margins = np.where(pos_mean > neg_mean, pos_mean - neg_mean, np.inf)
    for buckets, log_odds, *_ in parts:
        weights[:, buckets] = (
            2 * log_odds.reshape(len(weights), -1) - pos_mean - neg_mean
        ) / margins
    return weights


def _estimate_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate how often each bit is predicted correctly for each language, normalized to sum to 1 per language."""
    outputs = with_batch_columns(
        sample,
        "bits array<double>",
        lambda texts: [list(model.outputs(texts))],
        sample.text,
    )
    sign_counts = (
        outputs.select("lang", posexplode("bits").alias("bit", "output"))
        .groupBy("lang", "bit")
        .agg(count_if(col("output") > 0), count_if(col("output") < 0))
    )
    correct_counts = np.ones(model.codewords.shape)
    language_to_idx = {name: idx for idx, name in enumerate(model.languages)}
    for language, bit, num_positive, num_negative in sign_counts.collect():
        cell = language_to_idx[language], bit
        correct_counts[cell] += (
            num_positive if model.codewords[cell] > 0 else num_negative
        )
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def train(
    labelled: DataFrame,
    examples_per_language: int = 2_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit the classifiers on at most `examples_per_language` untruncated texts per language.

    Rows with no label or no letters are ignored, and texts are deduplicated. Training is deterministic and supports
    any number of languages, including zero.
    """
    rows = labelled.select(
        col(lang).cast("string").alias("lang"), col(text).alias("text")
    )
    sample = _build_training_sample(
        rows.filter(col("lang").isNotNull()), examples_per_language
    )
    limit_arrow_batch_size(sample.sparkSession)
    partial_counts = sample.mapInArrow(
        _count_ngrams, "lang string, bucket long, n long"
    )
    counts = materialized(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    totals = dict(sorted(counts.groupBy("lang").agg(F.sum("n")).collect()))
    languages = tuple(totals)
    codewords = make_codewords(len(totals))
    model = LanguageModel(
        languages, codewords, np.zeros((0, _BUCKETS)), np.ones(codewords.shape)
    )
    if len(languages) < 2:
        return model
    model = replace(model, weights=_compute_bit_weights(counts, totals, codewords))
    return replace(model, reliability=_estimate_reliability(sample, model))


def _predict_batch(
    model: LanguageModel, min_score: float, texts: pa.Array, has_letter: pa.Array
) -> list[np.ndarray]:
    is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(model.languages)
    if len(model.languages) < 2:
        best = (*model.languages, UNDETERMINED)[0]
        runner_up = None
        scores = 1.0
    else:
        distances = model.distances(model.outputs(texts))
        top_two = np.argsort(distances, axis=1, kind="stable")[:, :2]
        best, runner_up = np.array(model.languages, object)[top_two].T
        best_distance, runner_up_distance = np.take_along_axis(
            distances, top_two, axis=1
        ).T
        scores = 1 - best_distance / runner_up_distance
    return [
        np.where(is_classifiable, best, UNDETERMINED),
        np.where(is_classifiable, scores, 0.0),
        np.where(is_classifiable, runner_up, None),
        is_classifiable & (scores < min_score),
    ]


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.2,
    text: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `score`, `runner_up` and `ambiguous`, using only the full text as input.

    The score is 1 minus the ratio of the two smallest distances: 0 for a tie (broken by language name) and 1 for a
    perfect match. Texts scoring below `min_score`, such as evenly mixed languages and unknown scripts, are ambiguous.
    Null texts and texts without letters get `und` with score 0, as does every text if the model has no languages.
    """
    return with_batch_columns(
        documents,
        _PREDICTION_SCHEMA,
        partial(_predict_batch, model, min_score),
        to_utf8_bytes(text),
        _has_letter(text),
    )


def filter_identified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.2,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose text contains a letter and is not ambiguous, with their columns unchanged."""
    row_col = unique_column_name(documents, "_row")
    predictions = identify_language(
        documents.select(struct("*").alias(row_col), col(text).alias("text")),
        model,
        min_score,
    )
    return predictions.filter(_has_letter("text") & ~col("ambiguous")).select(
        f"{row_col}.*"
    )
