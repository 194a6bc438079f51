"""Approximate nearest neighbour search by inner product, using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes vectors to random-hyperplane bit strings and is sorted by them, so vectors with a common prefix form a
contiguous range. Every tree is built once and range-partitioned into shards, and queries are routed to the shards:

1. A query descends to its longest matching prefixes. The k-th best score there is a lower bound for its true top k.
2. All trees ascend synchronously to the prefix that a vector above this bound shares in at least one tree with the
   target probability (Aumueller et al., 2019). The query probes only the shards covering these ranges, and scores
   every vector in the ranges.

Vectors are first bucketed into bands by norm. Each band has its own search depth, or is pruned if its norms are too
small to affect the result (Yan et al., 2018). Recall therefore needs neither a tuned candidate count nor equal norms.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    hypot,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfline.llm.batches import limit_arrow_batch_size
from shelfline.llm.hash_trees import (
    BANDS_PER_DIMENSION,
    LSHForest,
    group_by_dimension,
    sort_keys,
)
from shelfline.operators.frames import repartition_by_key
from shelfline.sources.storage import materialized, persisted

_BANDS_PER_DOUBLING = 8
_SAMPLES_PER_SHARD = 16
_ROUTING_BATCH_SIZE = 512


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. `recall` is the minimum probability of finding each true neighbour; 1 means exact search.

    Each of the `trees` shuffles the vectors once, and more trees mean fewer pairs to score. A task holds about
    `shard_rows` vectors and `block_rows` queries. Shard boundaries come from a sample of 16 rows per shard, for at most
    `max_shards` shards per tree. This bounds driver memory; past the limit, shards grow and no rows are dropped.
    """

    trees: int = 12
    recall: float = 0.93
    shard_rows: int = 32_768
    block_rows: int = 8_192
    max_shards: int = 32_768
    seed: int = 0


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Drop rows with a null id or an invalid vector, and deduplicate by id."""
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    # array_contains returns null rather than false if the vector has a null element, so those rows are dropped too.
    is_complete = ~array_contains("vector", float("nan"))
    return (
        df.select(col(id_col).cast("long").alias("id"), col(vector_col).alias("vector"))
        .filter(
            col("id").isNotNull()
            & is_complete
            & (max_abs > 0)
            & (max_abs < float("inf"))
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _with_norm_bands(df: DataFrame, k: int) -> DataFrame:
    """Add `length` (L2 norm) and `band`. Among identical vectors, keep the `k` smallest ids, which win every tie."""
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    # Rounding centres unit vectors within a band.
    band_offset = (
        F.round(log2("length") * _BANDS_PER_DOUBLING).cast("long")
        + BANDS_PER_DIMENSION // 2
    )
    return (
        df.withColumn(
            "copy", row_number().over(Window.partitionBy("vector").orderBy("id"))
        )
        .filter(col("copy") <= k)
        .select("id", "vector", norm.alias("length"))
        .withColumn(
            "band", size("vector").cast("long") * BANDS_PER_DIMENSION + band_offset
        )
    )


def _assign_shards(
    forest: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indices, vectors in group_by_dimension(batch["vector"]):
            rows = batch.take(indices)
            for tree in range(forest.value.trees):
                hashes = forest.value.strings(tree, vectors)
                shards = forest.value.shard(
                    tree, rows["band"].to_numpy(), hashes, rows["id"].to_numpy()
                )
                yield rows.append_column("string", pa.array(hashes)).append_column(
                    "shard", pa.array(shards)
                )


def _build_index_entries(df: DataFrame, forest: Broadcast) -> DataFrame:
    """Return one row per vector and tree, with the vector's hash (`string`) and `shard` in that tree."""
    df = df.select("id", "vector", "band")
    return df.mapInArrow(
        partial(_assign_shards, forest), f"{df.schema.toDDL()}, string long, shard long"
    )


def _plan_forest(df: DataFrame, settings: ForestSettings) -> Broadcast:
    """Collect band statistics and sample shard boundaries, so that shards are balanced even if hashes are skewed."""
    band_stats = (
        df.groupBy("band")
        .agg(F.min("length"), F.max("length"), count("*"))
        .toArrow()
        .sort_by("band")
    )
    *band_columns, band_sizes = (column.to_numpy() for column in band_stats.columns)
    forest = LSHForest(
        settings.trees,
        settings.recall,
        settings.seed,
        *band_columns,
        [np.empty(0, "S24")] * settings.trees,
    )
    broadcast = df.sparkSession.sparkContext.broadcast
    num_rows = int(band_sizes.sum())
    num_shards = min(math.ceil(num_rows / settings.shard_rows), settings.max_shards)
    if num_shards > 1:
        sample_df = df.filter(
            pmod(xxhash64("id"), lit(num_rows)) < num_shards * _SAMPLES_PER_SHARD
        )
        # Until boundaries are set, each tree has a single shard, so the shard id equals the tree id.
        entries = (
            _build_index_entries(sample_df, broadcast(forest))
            .select("shard", "band", "string", "id")
            .toArrow()
        )
        tree_ids, *key_columns = (column.to_numpy() for column in entries.columns)
        keys = sort_keys(*key_columns)
        step = len(tree_ids) // settings.trees // num_shards + 1
        forest = replace(
            forest,
            cuts=[
                np.sort(keys[tree_ids == tree])[step::step]
                for tree in range(settings.trees)
            ],
        )
    return broadcast(forest)


def _route_queries(
    forest: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, _ROUTING_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _ROUTING_BATCH_SIZE)
    )
    for chunk in chunks:
        for indices, vectors in group_by_dimension(chunk["vector"]):
            queries = chunk.take(indices)
            lower_bounds = (
                queries["floor"].to_numpy() if "floor" in queries.column_names else None
            )
            yield queries.append_column(
                "shards",
                forest.value.routes(queries["id"].to_numpy(), vectors, lower_bounds),
            )


def _search_shard(
    forest: Broadcast,
    k: int,
    tally: Accumulator | None,
    shard: pa.Table,
    visitors: pa.Table,
) -> pa.Table:
    candidates, num_scored = forest.value.search(shard, visitors, k)
    if tally is not None:
        tally.add(num_scored)
    return candidates


def _query_index(
    index: DataFrame,
    forest: Broadcast,
    k: int,
    block_rows: int,
    tally: Accumulator | None,
    queries: DataFrame,
) -> DataFrame:
    """Route queries to their shards and return the top `k` candidates per query and shard.

    The index is not reshuffled. Only hot shards, with more than `block_rows` queries, are replicated, and their
    queries are salted across the replicas.
    """

    def search_cogroups(
        shards: DataFrame, visitors: DataFrame, *keys: str
    ) -> DataFrame:
        cogrouped = shards.groupBy(*keys).cogroup(
            repartition_by_key(visitors, *keys).groupBy(*keys)
        )
        return cogrouped.applyInArrow(
            partial(_search_shard, forest, k, tally),
            "query_id long, vec_id long, score double",
        )

    routed = materialized(
        queries.mapInArrow(
            partial(_route_queries, forest),
            f"{queries.schema.toDDL()}, shards array<long>",
        )
    )
    probes = routed.select(*queries.columns, explode("shards").alias("shard"))
    num_salts = ceil(count("*") / block_rows).alias("lanes")
    salt = col("lane")
    hot_shards = materialized(
        probes.groupBy("shard").agg(num_salts).filter(col("lanes") > 1)
    )
    if hot_shards.isEmpty():
        return search_cogroups(index, probes, "shard")
    query_salt = pmod(xxhash64("id"), coalesce("lanes", lit(1)))
    probes = (
        probes.join(hot_shards, "shard", "left")
        .withColumn("lane", query_salt)
        .drop("lanes")
    )
    replicas = index.join(hot_shards, "shard").withColumn(
        "lane", explode(sequence(lit(1), col("lanes") - 1))
    )
    replica_results = search_cogroups(
        repartition_by_key(replicas, "shard", "lane"),
        probes.filter(salt > 0),
        "shard",
        "lane",
    )
    return search_cogroups(index, probes.filter(salt == 0), "shard").union(
        replica_results
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    deduplicated = candidates.repartition("query_id").distinct()
    return deduplicated.withColumn("place", row_number().over(window)).filter(
        col("place") <= k
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: ForestSettings = ForestSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scored_pairs: Accumulator | None = None,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as just `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller id. A
    query is compared with vectors of the same dimension, excluding its own id, and returns all of them if there are
    fewer than `k`. If either input is empty, so is the result. Rows are ignored if their id is null, or their vector
    is null, zero, or has a null or non-finite element. Rows are deduplicated by id, keeping the minimum vector.

    `scored_pairs` accumulates the number of pairs scored, which is useful for tuning the number of trees.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    limit_arrow_batch_size(vectors.sparkSession)
    # Identical queries are searched once. Fetch one extra neighbour, since each query may match itself.
    search_k = k + 1
    banded_vectors = materialized(
        _with_norm_bands(_select_valid_vectors(vectors, id_col, vector_col), search_k)
    )
    valid_queries = materialized(_select_valid_vectors(queries, id_col, vector_col))
    distinct_queries = materialized(
        valid_queries.groupBy("vector").agg(F.min("id").alias("id"))
    )
    forest = _plan_forest(banded_vectors, settings)

    with persisted(
        repartition_by_key(
            _build_index_entries(banded_vectors, forest), "shard"
        ).sortWithinPartitions("shard")
    ) as index:
        search = partial(
            _query_index, index, forest, search_k, settings.block_rows, scored_pairs
        )
        descent_results = materialized(_rank_top_k(search(distinct_queries), search_k))
        lower_bounds = (
            descent_results.filter(col("place") == search_k)
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        ascent_results = search(
            distinct_queries.join(lower_bounds, "id", "left").fillna(-math.inf, "floor")
        )
        neighbours = materialized(
            _rank_top_k(descent_results.drop("place").union(ascent_results), search_k)
            .groupBy(col("query_id").alias("id"))
            .agg(
                sort_array(collect_list(struct("place", "vec_id", "score"))).alias(
                    "nearest"
                )
            )
            .join(distinct_queries, "id")
            .drop("id")
        )
    top_k_excluding_self = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["vec_id"] != col("id")), 1, k
    )
    return (
        valid_queries.join(neighbours, "vector")
        .select("id", posexplode(top_k_excluding_self))
        .select(
            col("id").alias("query_id"),
            (col("pos") + 1).alias("rank"),
            "col.vec_id",
            "col.score",
        )
    )
