"""Shared DataFrame helpers for unions, joins and repartitioning."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_LANE = 50_000
# Sorting or hashing this many fact rows takes a few hundred MB.
ROWS_PER_TASK = 2_000_000

_MAX_HOT_KEYS = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of the given DataFrames into a single row. Each input must have at most one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def inner_join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Add dimension columns with an inner join, dropping unmatched fact rows.

    No join hint is set: Spark broadcasts the dimension if its measured size is small enough, and otherwise
    shuffles both sides and splits skewed partitions.
    """
    return facts.join(dimension.select(key, *columns), key)


def left_join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Like `inner_join_dimension`, but keep unmatched fact rows with null dimension columns."""
    return facts.join(dimension.select(key, *columns), key, "left")


def find_hot_keys(
    facts: DataFrame, keys: Sequence[str], rows_per_lane: int = ROWS_PER_LANE
) -> DataFrame:
    """Return a capped, broadcast set of keys with over `rows_per_lane` rows and their salt bucket counts (`_lanes`)."""
    return broadcast(
        facts.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_lane).alias("_lanes"))
        .filter(col("_lanes") > 1)
        # A key cut off by the limit holds at most 1 / _MAX_HOT_KEYS of the rows and is joined unsalted.
        .orderBy(desc("_lanes"), *keys)
        .limit(_MAX_HOT_KEYS)
    )


def salted_join(
    facts: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    rows_per_lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Left-join facts to a DataFrame with one row per key, salting hot keys with a hash of `salt_by`.

    Use this when the right side is aggregated on the join key, because Spark's skew join optimization does not
    apply to such joins. Only right-side rows for hot keys are replicated, once per salt bucket.
    """
    keys = list(keys)
    num_buckets = coalesce("_lanes", lit(1))
    hot_keys = find_hot_keys(facts, keys, rows_per_lane)
    salted = facts.join(hot_keys, keys, "left").withColumn(
        "_lane", pmod(xxhash64(salt_by), num_buckets)
    )
    replicated = summary.join(hot_keys, keys, "left").withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_lane"], "left").drop("_lane", "_lanes")


def compute_num_partitions(df: DataFrame, rows: int = 0) -> int:
    """Return the session's shuffle partition count, raised if needed to average at most ROWS_PER_TASK rows each."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(rows / ROWS_PER_TASK),
    )


def repartition_by_key(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Hash-partition by key across all shuffle partitions, ahead of a step with high fan-out.

    Adaptive query execution sizes partitions by a stage's input bytes, so it would coalesce a small DataFrame
    into a few tasks even if it is about to expand to hundreds of rows per key. Pass the step's expected row count
    as `rows` to scale the number of partitions with it.
    """
    return df.repartition(compute_num_partitions(df, rows), *keys)
