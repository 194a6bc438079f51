"""Detect near-duplicate documents using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so any number of copies costs the same as a single document.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from shelfline.llm.batches import with_batch_columns
from shelfline.llm.columns import row_digest, unique_column_name, to_utf8_bytes
from shelfline.llm.components import find_component_roots
from shelfline.llm.trie_join import find_hamming_edges
from shelfline.operators.frames import salted_join
from shelfline.sources.storage import materialized

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> list[list[int]]:
    return [[_fingerprint(text, shingle_words) for text in texts.to_pylist()]]


def with_fingerprints(
    documents: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a bigint `fingerprint` column with the bits that are set in more than half of the shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces; duplicate shingles all count.
    A shorter text forms a single shingle. A text that is null or has no words gets fingerprint 0.
    """
    return with_batch_columns(
        documents,
        "fingerprint long",
        partial(_fingerprint_batch, shingle_words),
        to_utf8_bytes(text),
    )


def _find_representatives(
    documents: DataFrame,
    row_key: Column,
    shingle_words: int,
    max_distance: int,
    text: str,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key (`name`) and `fingerprint`, and the minimum key (`leader`) in each fingerprint's component."""
    rows = documents.select(row_key.alias("name"), col(text).alias("text"))
    rows = materialized(with_fingerprints(rows, shingle_words).drop("text"))
    vertices = materialized(
        rows.groupBy("fingerprint").agg(F.min("name").alias("name"))
    )
    roots = find_component_roots(
        find_hamming_edges(vertices.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    vertices = vertices.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = vertices.groupBy("root").agg(F.min("name").alias("leader"))
    return rows, salted_join(
        vertices, representatives, ["root"], salt_by="fingerprint"
    ).select("fingerprint", "leader")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest ID in the
    connected component. Texts with no words are connected like any other, and duplicate rows are preserved. A row with
    a null ID can connect other rows but never supplies the component ID, so a component of only such rows has a null
    `component_id`. Empty input produces empty output.
    """
    rows, representatives = _find_representatives(
        documents, col(doc_id), shingle_words, max_distance, text
    )
    labeled_df = salted_join(rows, representatives, ["fingerprint"], salt_by="name")
    return labeled_df.select("name", "fingerprint", "leader").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per component: the smallest ID, nulls last, with ties broken by row digest."""
    digest_col = unique_column_name(documents, "_digest")
    row_key = struct(
        isnull(doc_id).alias("unnamed"),
        col(doc_id).alias("id"),
        row_digest(documents).alias("digest"),
    )
    _, representatives = _find_representatives(
        documents, row_key, shingle_words, max_distance, text
    )
    retained_digests = representatives.select(
        col("leader.digest").alias(digest_col)
    ).distinct()
    # Exact deduplication and the semi join use the same key, so the texts are shuffled only once.
    deduplicated_df = documents.withColumn(
        digest_col, row_digest(documents)
    ).dropDuplicates([digest_col])
    return deduplicated_df.join(retained_digests, digest_col, "left_semi").drop(
        digest_col
    )
