"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's gain is the log ratio of its frequency in the target to its frequency
in the corpus, and a document's weight is the sum of its n-grams' gains, looked up in a single array. Adding Gumbel
noise and taking the top scores samples without replacement, in proportion to the likelihood ratios. Logarithms are
stored as fixed-point integers (thousandths), so sums do not depend on the order of their terms.

The cutoff score is found with quickselect, and only the selected rows are sorted. Texts are scanned twice rather than
shuffled.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
)

from shelfline.llm.batches import (
    split_bytes,
    flatten_to_bytes,
    limit_arrow_batch_size,
    with_batch_columns,
)
from shelfline.llm.columns import row_digest, unique_column_name, to_utf8_bytes
from shelfline.llm.mixing import join_documents
from shelfline.llm.quickselect import kth_smallest
from shelfline.operators.ranking import add_row_numbers
from shelfline.sources.storage import materialized

_SCALE = 1000
# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map every other byte to a space.
_WORD_BYTE_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: space-joined n-grams of 1 to `longest_run` words are bucketed by their CRC-32."""

    longest_run: int = 1
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket and text index of every n-gram, one n-gram size at a time, starting with unigrams."""
        data, offsets = flatten_to_bytes(texts)
        tokens = pc.ascii_split_whitespace(
            split_bytes(_WORD_BYTE_TABLE.take(data), offsets).cast(pa.string())
        )
        non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        words = tokens.flatten().filter(non_empty)
        text_idx = pc.list_parent_indices(tokens).to_numpy()[non_empty]
        ngrams = words
        for shift in range(self.longest_run):
            if shift:
                ngrams = pc.binary_join_element_wise(ngrams[:-1], words[shift:], " ")
            encoded = ngrams.cast(pa.binary()).dictionary_encode()
            buckets = np.fromiter(
                map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            in_same_text = text_idx[: len(ngrams)] == text_idx[shift:]
            yield (buckets % self.buckets)[
                encoded.indices.to_numpy()[in_same_text]
            ], text_idx[shift:][in_same_text]


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling settings: select `percent` of the documents with at least `min_words` words, rounded down."""

    percent: float = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("The percentage to draw must lie between 0 and 100")


def count_bucket_features(
    documents: DataFrame, features: FeatureConfig = FeatureConfig(), text: str = "text"
) -> np.ndarray:
    """Count the features in each bucket across all texts. Each task pre-aggregates its counts before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for buckets, _ in features.of(batch[0]):
                totals += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    limit_arrow_batch_size(documents.sparkSession)
    by_bucket = (
        documents.select(to_utf8_bytes(text).alias("text"))
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
    )
    buckets, sums = (
        column.to_numpy() for column in by_bucket.agg(F.sum("n")).toArrow().columns
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets] = sums
    return counts


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log-likelihood ratio with add-one smoothing, in thousandths and rounded down."""
    corpus = corpus_counts + 1.0
    target = target_counts + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array(
        [math.floor(_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def _compute_weights(
    features: FeatureConfig, gains: np.ndarray, texts: pa.Array
) -> list[np.ndarray]:
    counts = []
    weights = np.zeros(len(texts), np.int64)
    for buckets, text_idx in features.of(texts):
        offsets = text_idx.searchsorted(np.arange(len(texts) + 1))
        counts.append(np.diff(offsets))
        weights += np.diff(np.append(0, gains[buckets].cumsum())[offsets])
    return [counts[0], sum(counts), weights]


def with_importance_weights(
    documents: DataFrame,
    gains: np.ndarray,
    features: FeatureConfig = FeatureConfig(),
    text: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the sum of the features' gains. All are 0 for a null or empty text."""
    schema = "n_words long, n_features long, weight long"
    return with_batch_columns(
        documents,
        schema,
        partial(_compute_weights, features, gains),
        to_utf8_bytes(text),
    )


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, derived only from the seed and id so retries are deterministic."""
    digest = sha2(concat_ws(":", lit(seed), doc_id), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_SCALE * log(-log(uniform)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    features: FeatureConfig = FeatureConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every row, returning only `doc_id`, `n_features`, `weight`, `score`, `rank`, `n_words` and `digest`.

    Sampled rows are ranked from 1 by descending score; all others have a null rank. Ties are broken by ascending id,
    nulls last. Null texts are treated as empty in both inputs, and texts are never truncated. Duplicate rows are
    counted and sampled individually, so the sample size is always exact. An empty target is treated as a uniform
    distribution over buckets, and an empty `documents` input returns no rows.
    """
    gains = compute_bucket_log_ratios(
        count_bucket_features(documents, features, text),
        count_bucket_features(target, features, text),
    )
    rows = documents.select(doc_id, text, row_digest(documents)).toDF(
        "doc_id", "text", "digest"
    )
    score = col("weight") + gumbel_noise(col("doc_id"), sampling.seed)
    weighted = with_importance_weights(rows, gains, features).drop("text")
    scored = materialized(
        weighted.withColumns({"score": score, "serial": monotonically_increasing_id()})
    )

    is_eligible = col("n_words") >= sampling.min_words
    sort_columns = [
        (-col("score")).alias("deficit"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
        "digest",
        "serial",
    ]
    sort_key = struct(*sort_columns)
    ranked = scored.withColumn("rank", lit(None).cast("long"))
    if (
        sample_size := scored.filter(is_eligible).count()
        * Fraction(str(sampling.percent))
        // 100
    ):
        is_sampled = is_eligible & (
            sort_key <= kth_smallest(scored.filter(is_eligible), sort_key, sample_size)
        )
        ranked = ranked.filter(~is_sampled).unionByName(
            add_row_numbers(scored.filter(is_sampled), "rank", sort_columns)
        )
    return ranked.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words", "digest"
    )


def get_sampled_documents(documents: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the full sampled rows with their `rank`. `ranked` is the output of `resample` on the same documents."""
    rank_col = unique_column_name(documents, "_rank")
    entries = ranked.filter(col("rank").isNotNull()).select(
        "digest", col("rank").alias("position")
    )
    sampled = join_documents(materialized(entries), documents).select(
        "document.*", col("position").alias(rank_col)
    )
    return sampled.withColumn("rank", col(rank_col)).drop(rank_col)
