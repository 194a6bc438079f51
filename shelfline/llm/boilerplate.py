"""Corpus-level detection of boilerplate: lines that appear in many otherwise different documents.

Duplicates and near-duplicates of an article also share lines, so they must count as one document. Each text gets a few
MinHashes, and the documents containing a line are deduplicated on each MinHash in turn. A near-duplicate is counted
separately only if its edits changed all of them.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    split,
    transform,
    xxhash64,
)

from shelfline.llm.batches import with_batch_columns
from shelfline.llm.chunk_dedup import gear_hashes
from shelfline.llm.columns import (
    null_to_empty,
    trim_whitespace,
    unique_column_name,
    to_utf8_bytes,
)
from shelfline.sources.storage import materialized

# Each odd multiplier defines a different permutation of a text's rolling hashes.
_MINHASH_MULTIPLIERS = {
    "min_a": 0x9E3779B1,
    "min_b": 0x85EBCA77,
    "min_c": 0xC2B2AE3D,
    "min_d": 0x27D4EB2F,
}


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for classifying a line as boilerplate.

    A line must appear in at least `min_documents` distinct documents across at least `min_sources` sources, or in at
    least `sure_documents` distinct documents regardless of source.

    The distinct document count must also be at least `min_share` of the count after the first deduplication pass,
    because in a very large cluster of near-duplicates a few survive every pass by chance.
    """

    min_documents: int = 10
    min_sources: int = 3
    sure_documents: int = 50
    min_share: float = 0.05


def line_digest(line: Column) -> Column:
    """Hash a line, ignoring leading and trailing whitespace."""
    return xxhash64(trim_whitespace(line))


def _line_digests(text: str) -> Column:
    digests = array_distinct(transform(split(null_to_empty(text), "\n"), line_digest))
    return array_remove(digests, line_digest(lit("")))


def _compute_minhashes(texts: pa.Array) -> list[np.ndarray]:
    multipliers = np.array(list(_MINHASH_MULTIPLIERS.values()), np.uint32)
    signatures = np.zeros((len(texts), len(_MINHASH_MULTIPLIERS)), np.uint32)
    for i, text in enumerate(texts.to_pylist()):
        if text:
            signatures[i] = (
                multipliers[:, None] * gear_hashes(np.frombuffer(text, np.uint8))
            ).min(axis=1)
    return list(signatures.view(np.int32).T)


def learn_boilerplate(
    documents_df: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    text: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return a materialized table of each boilerplate line's `digest` and its distinct `documents` and `sources` counts.

    Every line of every text is counted, using partial aggregation before the shuffle. A null source counts as its own
    source. If the source column is missing, all documents are treated as coming from a single source.
    """
    source_hash = xxhash64(source_col) if source_col in documents_df.columns else lit(0)
    digests_df = documents_df.select(
        _line_digests(text).alias("digests"),
        source_hash.alias("source"),
        to_utf8_bytes(text).alias("data"),
    )
    minhashes_df = with_batch_columns(
        digests_df,
        ", ".join(f"{name} int" for name in _MINHASH_MULTIPLIERS),
        _compute_minhashes,
        col("data"),
    )
    lines_df = materialized(minhashes_df.drop("data")).select(
        explode("digests").alias("digest"), "source", *_MINHASH_MULTIPLIERS
    )
    min_count = min(thresholds.min_documents, thresholds.sure_documents)
    # Materializing makes this side a plain scan, so Spark can split skewed join partitions for very common lines.
    frequent_df = materialized(
        lines_df.groupBy("digest")
        .count()
        .filter(col("count") >= min_count)
        .select("digest")
    )
    occurrences_df = materialized(lines_df.join(frequent_df, "digest", "left_semi"))

    deduped_df = occurrences_df
    variant_count = lit(1)
    minhash_cols = list(_MINHASH_MULTIPLIERS)
    while minhash_cols:
        dedup_key = minhash_cols.pop()
        deduped_df = deduped_df.groupBy("digest", dedup_key).agg(
            variant_count.alias("variants"), *[F.min(c).alias(c) for c in minhash_cols]
        )
        variant_count = F.sum("variants")
    document_count = col("documents")
    is_widespread = (document_count >= thresholds.min_documents) & (
        col("sources") >= thresholds.min_sources
    )
    return materialized(
        deduped_df.groupBy("digest")
        .agg(count("*").alias("documents"), variant_count.alias("variants"))
        .join(
            occurrences_df.groupBy("digest").agg(
                count_distinct("source").alias("sources")
            ),
            "digest",
        )
        .filter(is_widespread | (document_count >= thresholds.sure_documents))
        .filter(document_count >= thresholds.min_share * col("variants"))
        .drop("variants")
    )


def _filter_common_digests(common: Broadcast, digests: pa.Array) -> list[pa.Array]:
    values = digests.flatten().to_numpy()
    row_indices = pc.list_parent_indices(digests).to_numpy()
    is_common = common.value.searchsorted(values) < common.value.searchsorted(
        values, "right"
    )
    return [
        pa.ListArray.from_arrays(
            row_indices[is_common].searchsorted(np.arange(len(digests) + 1)),
            values[is_common],
        )
    ]


def with_boilerplate_digests(
    documents_df: DataFrame,
    boilerplate_df: DataFrame,
    output_col: str,
    text: str = "text",
    broadcast_lines: int = 1_000_000,
) -> DataFrame:
    """Add `output_col` with the digests of the text's lines found in `boilerplate_df`, from `learn_boilerplate`.

    The `broadcast_lines` most frequent digests are broadcast (8 bytes each) and looked up locally, which keeps hot keys
    out of the join. Any remaining digests are matched with a join, which may shuffle the texts once.
    """
    common_df = boilerplate_df.orderBy(desc("documents"), "digest").limit(
        broadcast_lines
    )
    digest_count = boilerplate_df.count()
    common_digests = (
        (boilerplate_df if digest_count <= broadcast_lines else common_df)
        .select("digest")
        .toArrow()["digest"]
        .to_numpy()
    )
    lookup_fn = partial(
        _filter_common_digests,
        documents_df.sparkSession.sparkContext.broadcast(np.sort(common_digests)),
    )
    annotated_df = with_batch_columns(
        documents_df, f"{output_col} array<long>", lookup_fn, _line_digests(text)
    )
    if digest_count <= broadcast_lines:
        return annotated_df
    join_key, overflow_col = (
        unique_column_name(annotated_df, base_name)
        for base_name in ("_text_hash", "_further")
    )
    overflow_df = materialized(
        documents_df.select(
            xxhash64(text).alias(join_key), explode(_line_digests(text)).alias("digest")
        )
        .join(
            materialized(boilerplate_df.join(common_df, "digest", "left_anti")),
            "digest",
            "left_semi",
        )
        .groupBy(join_key)
        .agg(collect_set("digest").alias(overflow_col))
    )
    joined_df = annotated_df.join(overflow_df, xxhash64(text) == col(join_key), "left")
    return joined_df.withColumn(
        output_col, coalesce(concat(output_col, overflow_col), output_col)
    ).drop(join_key, overflow_col)
