"""Exact (byte-for-byte) text deduplication using counting quotient filters.

Each partition counts its text fingerprints in one filter per shard, where a shard is a range of fingerprints.
A shard's filters are shuffled to a single task and merged. Texts whose fingerprint occurs once are unique and need no
further processing. The rest are grouped by content, so a fingerprint collision never produces a false duplicate.
A bitmap filter of bounded size selects them, so no text is shuffled twice and unique texts only as false positives.

A text takes one filter entry regardless of its number of copies, and copies are aggregated map-side before grouping.
The lookup side of every join is materialized, so Spark broadcasts it when small and otherwise splits skewed keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shelfline.llm.columns import (
    all_columns,
    null_to_empty,
    row_digest,
    unique_column_name,
)
from shelfline.llm.quotient_filter import QuotientFilter
from shelfline.llm.sieve import DEFAULT_MAX_WORDS, BitmapFilter
from shelfline.sources.storage import materialized


@dataclass(frozen=True)
class FingerprintConfig:
    """Tuning parameters for fingerprinting. None of them affects the deduplication result.

    `bits` is the fingerprint width, and `rows_at_once` is roughly how many fingerprints a task holds in memory.
    `sieve_words` caps the size, in 64-bit words, of the broadcast bitmap of duplicate fingerprints.
    """

    bits: int = 63
    rows_at_once: int = 1_000_000
    sieve_words: int = DEFAULT_MAX_WORDS

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 63:
            raise ValueError("A fingerprint must have 1 to 63 bits")

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of a string or binary column."""
        return shiftrightunsigned(xxhash64(text), 64 - self.bits)


def _to_binary(text: str) -> Column:
    return null_to_empty(text).cast("binary")


def _rebatch_fingerprints(
    batches: Iterable[pa.RecordBatch], rows_at_once: int
) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch[0].to_numpy())
        num_rows += len(batch)
        if num_rows >= rows_at_once:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)


def _build_filters(
    bits: int, rows_at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a partition's filters over the low `bits` bits of each fingerprint. The high bits are the shard id."""
    for batch in _rebatch_fingerprints(batches, rows_at_once):
        fingerprints, counts = np.unique(batch, return_counts=True)
        shards, starts = np.unique(fingerprints >> bits, return_index=True)
        shard_entries = zip(
            np.split(fingerprints & (1 << bits) - 1, starts[1:]),
            np.split(counts, starts[1:]),
        )
        filters = [
            QuotientFilter.build(*entries, bits).to_bytes() for entries in shard_entries
        ]
        yield pa.record_batch({"shard": shards, "filter": filters})


def _merge_filters(filters: Iterator[QuotientFilter]) -> QuotientFilter:
    """Merge filters whenever the pending ones reach the size of the result, so memory scales with distinct entries."""
    merged = next(filters)
    pending = []
    pending_slots = 0
    for quotient_filter in filters:
        pending.append(quotient_filter)
        pending_slots += len(quotient_filter.slots)
        if pending_slots >= len(merged.slots):
            merged = QuotientFilter.merge([merged, *pending])
            pending = []
            pending_slots = 0
    return QuotientFilter.merge([merged, *pending]) if pending else merged


def _find_duplicates_in_shards(
    bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        fingerprints, counts = _merge_filters(
            QuotientFilter.from_bytes(data) for _, data in shard_rows
        ).entries()
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[counts > 1] | shard << bits,
                "rows": counts[counts > 1],
            }
        )


def find_duplicate_fingerprints(
    documents: DataFrame,
    config: FingerprintConfig = FingerprintConfig(),
    text: str = "text",
) -> DataFrame:
    """Return a materialized table of each `fingerprint` shared by multiple rows, with the row count as `rows`."""
    shard_bits = (documents.count() // config.rows_at_once).bit_length()
    bits = max(config.bits - shard_bits, 1)
    return materialized(
        documents.select(config.of(_to_binary(text)).alias("fingerprint"))
        .mapInArrow(
            partial(_build_filters, bits, config.rows_at_once),
            "shard long, filter binary",
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_find_duplicates_in_shards, bits), "fingerprint long, rows long"
        )
    )


def find_duplicate_groups(
    documents: DataFrame,
    duplicate_fingerprints: DataFrame,
    config: FingerprintConfig = FingerprintConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return a materialized table of duplicated texts: `content` (bytes), `keep_id`, `group_size` and `fingerprint`.

    `duplicate_fingerprints` is the output of `find_duplicate_fingerprints` for the same documents.
    """
    texts = documents.select(
        col(doc_id).alias("doc_id"), _to_binary(text).alias("content")
    )
    return materialized(
        BitmapFilter(duplicate_fingerprints, col("fingerprint"), config.sieve_words)
        .passing(texts, config.of("content"))
        .groupBy("content")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
        .withColumn("fingerprint", config.of("content"))
    )


def mark_duplicates(
    documents: DataFrame,
    config: FingerprintConfig = FingerprintConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `keep_id` (the largest id among rows with identical text), `group_size` (their count) and a `kept` flag.

    All rows are preserved, and empty input yields empty output. Null text equals empty text; nothing else is
    normalised, and texts are compared in full regardless of length. Null ids sort lowest. A row is kept if its id
    equals `keep_id`, so duplicates of that row all count towards `group_size` and are all flagged as kept. Use
    `drop_duplicates` to keep exactly one.
    """
    duplicate_fingerprints = find_duplicate_fingerprints(documents, config, text)
    groups = find_duplicate_groups(
        documents, duplicate_fingerprints, config, doc_id, text
    )
    group_counts = materialized(
        groups.drop("content").join(duplicate_fingerprints, "fingerprint")
    )
    # A fingerprint that maps to a single text is a safe join key. Only the rare collisions need a join on content.
    has_one_text = col("group_size") == col("rows")
    collision_free = group_counts.filter(has_one_text)
    collisions = group_counts.filter(~has_one_text)

    temp_cols = [
        unique_column_name(documents, name)
        for name in ("_fingerprint", "_key", "_contested", "_settled")
    ]
    fingerprint_col, content_col, content_match_col, fingerprint_match_col = temp_cols
    group_info = struct("keep_id", "group_size")
    singleton_group = struct(
        col(doc_id).alias("keep_id"), lit(1).cast("long").alias("group_size")
    )
    group = coalesce(content_match_col, fingerprint_match_col, singleton_group)
    # Joining with an empty table could still shuffle all texts, and would not split skewed keys.
    if collisions.isEmpty():
        df = documents.withColumn(content_match_col, lit(None))
    else:
        collision_groups = materialized(
            groups.join(collisions, "fingerprint", "left_semi")
        )
        content_lookup = collision_groups.select("content", group_info).toDF(
            content_col, content_match_col
        )
        df = documents.join(
            content_lookup, _to_binary(text) == col(content_col), "left"
        )
    return (
        df.withColumn(fingerprint_col, config.of(_to_binary(text)))
        .join(
            collision_free.select("fingerprint", group_info).toDF(
                fingerprint_col, fingerprint_match_col
            ),
            fingerprint_col,
            "left",
        )
        .withColumns({"keep_id": group["keep_id"], "group_size": group["group_size"]})
        .withColumn("kept", col(doc_id).eqNullSafe(col("keep_id")))
        .drop(*temp_cols)
    )


def drop_duplicates(
    documents: DataFrame,
    config: FingerprintConfig = FingerprintConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unmodified row per distinct text, choosing the largest id and breaking ties deterministically."""
    duplicate_fingerprints = find_duplicate_fingerprints(documents, config, text)
    fingerprint = config.of(_to_binary(text))
    bitmap_filter = BitmapFilter(
        duplicate_fingerprints, col("fingerprint"), config.sieve_words
    )
    deduplicated = (
        bitmap_filter.passing(documents, fingerprint)
        .groupBy(_to_binary(text))
        .agg(
            max_by(
                struct(*all_columns(documents)), struct(doc_id, row_digest(documents))
            ).alias("row")
        )
    )
    return bitmap_filter.held_back(documents, fingerprint).union(
        deduplicated.select("row.*")
    )
