"""Distributed quickselect: find the k-th smallest key of a DataFrame without sorting it (Hoare, 1961).

Each round samples random pivots from the candidate keys and counts exactly how many keys fall below, on and above each
pivot. This either finds the k-th key or narrows the candidates to the range between two adjacent pivots. No input rows
are shuffled, and only pivots and counts are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64


def _pivot_bucket(key: Column, pivots: Sequence[Column], offset: int = 0) -> Column:
    """Build a binary search expression giving 2i + 1 for a key equal to pivot i, and 2i for one in the gap below it."""
    if not pivots:
        return lit(2 * offset)
    mid = len(pivots) // 2
    left = _pivot_bucket(key, pivots[:mid], offset)
    right = _pivot_bucket(key, pivots[mid + 1 :], offset + mid + 1)
    return (
        when(key < pivots[mid], left)
        .when(key > pivots[mid], right)
        .otherwise(2 * (offset + mid) + 1)
    )


def kth_smallest(
    df: DataFrame, key: Column, k: int, pivots_per_round: int = 31
) -> Column:
    """Return the `k`-th smallest value of the struct `key` as a literal. `k` is 1-based and counts duplicates.

    Null fields sort first. The input is scanned twice per round, so it should be materialized. Each round retains
    about 2 / `pivots_per_round` of the candidates; with the default, a billion keys take seven rounds.
    """
    keys = candidates = df.select(key.alias("key"))
    key_type = keys.schema["key"].dataType
    key = col("key")
    iteration = 0
    while k >= 1:
        iteration += 1
        pivot_rows = (
            candidates.orderBy(xxhash64(lit(iteration), key))
            .limit(pivots_per_round)
            .orderBy(key)
            .collect()
        )
        pivots = [struct(*map(lit, row.key)).cast(key_type) for row in pivot_rows]
        for bucket, size in sorted(
            candidates.groupBy(_pivot_bucket(key, pivots).alias("part"))
            .count()
            .collect()
        ):
            if k <= size:
                break
            k -= size
        else:
            break
        pivot_index, is_pivot = divmod(bucket, 2)
        if is_pivot:
            return pivots[pivot_index]
        if pivot_index > 0:
            candidates = candidates.filter(key > pivots[pivot_index - 1])
        if pivot_index < len(pivots):
            candidates = candidates.filter(key < pivots[pivot_index])
    raise ValueError("k must lie between 1 and the number of rows")
