"""Connect 64-bit fingerprints within a small Hamming distance by self-joining a binary trie.

Pairs of nodes at the same depth are traversed together. Each pair tracks the Hamming distance between its prefixes and
is pruned as soon as that exceeds the budget. Spark expands the top of the trie until each pair has few enough
fingerprints for one task, and that task continues the traversal to the leaves.

Two fingerprints within the budget differ by at most half of it in one of their 32-bit halves. Two tries are therefore
used, one keyed on the high half first and one on the low half, each allowing only half the budget in its first 32
levels. No edges are lost, and at distance 3 each node is paired with about `depth` nodes, compared with
`depth ** 3 / 6` for a single trie.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
)

from shelfline.llm.components import union_sets
from shelfline.operators.frames import repartition_by_key, union_by_name
from shelfline.sources.storage import materialized

_BITS, _HALF = 64, 32
_LEVELS_PER_JOB = 4
_PAIR_BATCH_SIZE = 1 << 17


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance if depth > _HALF else max_distance // 2


def _build_trie_levels(
    keys: np.ndarray, depth: int
) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Build a trie from sorted keys. Each level stores, per node, the index of its first key, whether that is its
    only key, and the indices of its two children in the next level (-1 for a missing child).
    """
    levels, child_starts = {}, None
    for level in range(_BITS, depth - 1, -1):
        prefixes = keys >> np.uint64(_BITS - level)
        is_node_start = np.append(True, prefixes[1:] != prefixes[:-1])
        starts = np.flatnonzero(is_node_start).astype(np.int32)
        children = np.full((2, len(starts)), -1, np.int32)
        if child_starts is not None:
            next_bits = keys[child_starts] >> np.uint64(_BITS - level - 1) & np.uint64(
                1
            )
            children[next_bits, np.cumsum(is_node_start)[child_starts] - 1] = np.arange(
                len(child_starts)
            )
        levels[level], child_starts = (
            starts,
            np.diff(starts, append=len(keys)) == 1,
            children,
        ), starts
    return levels


def walk_node_pair(
    keys: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of matching key pairs, given the sorted distinct keys under one or two nodes at `depth`."""
    levels = _build_trie_levels(keys, depth)
    distance = (int(keys[0] ^ keys[-1]) >> (_BITS - depth)).bit_count()
    stack = [(depth, np.array([[0], [min(distance, 1)], [distance]], np.int32))]
    while stack:
        level, pairs = stack.pop()
        starts, is_singleton, children = levels[level]
        # When both nodes contain a single key, compare the full keys directly instead of descending further.
        both_singletons = is_singleton[pairs[0]] & is_singleton[pairs[1]]
        left, right = starts[pairs[:2, both_singletons]]
        is_match = (np.bitwise_count(keys[left] ^ keys[right]) <= max_distance) & (
            left != right
        )
        yield left[is_match], right[is_match]

        left, right, distance = pairs[:, ~both_singletons]
        child_pairs = []
        for left_bit, right_bit in product((0, 1), repeat=2):
            branch = np.stack(
                [
                    children[left_bit][left],
                    children[right_bit][right],
                    distance + (left_bit ^ right_bit),
                ]
            )
            child_pairs.append(
                branch[
                    :,
                    (branch[0] >= 0)
                    & (branch[0] <= branch[1])
                    & (branch[2] <= _distance_budget(level + 1, max_distance)),
                ]
            )
        pairs = np.hstack(child_pairs)
        stack += [
            (level + 1, pairs[:, i : i + _PAIR_BATCH_SIZE])
            for i in range(0, pairs.shape[1], _PAIR_BATCH_SIZE)
        ]


def _spanning_edges(members: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of a node pair's matches: the same connectivity, with at most one edge per fingerprint."""
    keys = members["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    roots = np.arange(len(keys))
    for left, right in walk_node_pair(
        keys[order], members["depth"][0].as_py(), max_distance
    ):
        union_sets(roots, left, right)
    fingerprints = members["fingerprint"].to_numpy()[order]
    has_parent = roots != np.arange(len(keys))
    return pa.table(
        {"one": fingerprints[has_parent], "other": fingerprints[roots[has_parent]]}
    )


def _prefix(depth: int) -> Column:
    return shiftrightunsigned("key", _BITS - depth)


def _expand_child_pairs(
    pairs: DataFrame, keys: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Expand `pairs` to their descendant pairs at `depth` within the distance budget, with key counts in `size`."""
    nodes = keys.groupBy("trie", _prefix(depth).alias("node")).count()
    for side in ("left", "right"):
        children = nodes.select(
            "trie", shiftrightunsigned("node", _LEVELS_PER_JOB), "node", "count"
        )
        pairs = pairs.withColumnRenamed(side, "above")
        pairs = pairs.join(
            children.toDF("trie", "above", side, f"{side}_size"), ["trie", "above"]
        ).drop("above")
    left, right = col("left"), col("right")
    # A node paired with itself produces each child pair in both orders, so keep only one.
    is_canonical = (left <= right) | (
        shiftrightunsigned(left.bitwiseXOR(right), _LEVELS_PER_JOB) != 0
    )
    within_budget = bit_count(left.bitwiseXOR(right)) <= _distance_budget(
        depth, max_distance
    )
    size = col("left_size") + when(left != right, col("right_size")).otherwise(0)
    return pairs.filter(is_canonical & within_budget & (size > 1)).select(
        "trie", "left", "right", size.alias("size")
    )


def _explode_by_node(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("node", explode(array_distinct(array("left", "right"))))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, task_size: int = 100_000
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have a unique bigint `fingerprint` column, and is scanned several times. Regardless of skew, no
    group exceeds `task_size` fingerprints: an oversized node pair is split into its child pairs.
    """
    fingerprint = col("fingerprint")
    swapped = shiftleft(fingerprint, _HALF).bitwiseOR(
        shiftrightunsigned(fingerprint, _HALF)
    )
    keys = fingerprints.select(
        fingerprint, posexplode(array(fingerprint, swapped)).alias("trie", "key")
    )
    oversized_pairs = fingerprints.sparkSession.range(2).selectExpr(
        "int(id) AS trie", "0L AS left", "0L AS right"
    )
    member_dfs = []
    for depth in range(_LEVELS_PER_JOB, _BITS + 1, _LEVELS_PER_JOB):
        pairs = materialized(
            _expand_child_pairs(oversized_pairs, keys, depth, max_distance)
        )
        fits_in_task = col("size") <= max(task_size, 2)
        keys = keys.withColumns({"node": _prefix(depth), "depth": lit(depth)})
        member_dfs.append(
            keys.join(_explode_by_node(pairs.filter(fits_in_task)), ["trie", "node"])
        )
        oversized_pairs = pairs.filter(~fits_in_task).drop("size")
        if oversized_pairs.isEmpty():
            break
        keys = materialized(
            keys.join(_explode_by_node(oversized_pairs), ["trie", "node"], "left_semi")
        )

    def find_group_edges(group: pa.Table) -> pa.Table:
        return _spanning_edges(group, max_distance)

    group_cols = "trie", "depth", "left", "right"
    groups = repartition_by_key(
        union_by_name(member_dfs).select(*group_cols, "key", "fingerprint"), *group_cols
    ).groupBy(*group_cols)
    return groups.applyInArrow(find_group_edges, "one long, other long")
