"""LSH forest over hash prefixes: vector hashing and sharding, query routing, and per-shard search.

A *band* groups vectors with the same dimension and a similar norm. Each tree is sorted by band, hash and id, and is
range-partitioned into *shards* at fixed keys. Shard ids are interleaved across trees, so a shard's tree is its id
modulo the number of trees.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.batches import expand_ranges

# Band id = dimension * BANDS_PER_DIMENSION + index of the norm range.
BANDS_PER_DIMENSION = 1 << 16

_HASH_BITS = 62
_MAX_ID = 2**63 - 1
# The top-down search scores about twice this many rows around the query's position in each tree and band.
_LEAF_ROWS = 32
_SCORES_AT_ONCE, _PAIRS_AT_ONCE = 1 << 19, 1 << 10


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each dimension, the indices of its vectors and a float64 matrix with one vector per row."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, pc.list_flatten(vectors.take(indices)).to_numpy().reshape(
            len(indices), -1
        ).astype(np.float64)


def sort_keys(
    bands: np.ndarray, hashes: np.ndarray, ids: np.ndarray | int
) -> np.ndarray:
    """Encode (band, hash, id) as sortable byte strings. Including the id lets equal hashes span multiple shards."""
    parts = np.stack(np.broadcast_arrays(bands, hashes, ids & _MAX_ID), axis=1)
    return parts.astype(">i8").view("S24").ravel()


@dataclass(frozen=True)
class LSHForest:
    """Forest layout: `bands`, their norm bounds (`shortest`, `longest`), and each tree's shard boundaries (`cuts`)."""

    trees: int
    recall: float
    seed: int
    bands: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    cuts: list[np.ndarray]

    def strings(self, tree: int, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's hash in a tree, with one sign bit per random hyperplane."""
        planes = np.random.default_rng([self.seed, tree]).standard_normal(
            (vectors.shape[1], 64)
        )
        return (
            np.packbits(vectors @ planes > 0).view(">u8") >> 64 - _HASH_BITS
        ).astype(np.int64)

    def shard(
        self, tree: int, bands: np.ndarray, hashes: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        """Return the shard id of each (band, hash, id) key in a tree."""
        return (
            self.cuts[tree].searchsorted(sort_keys(bands, hashes, ids), "right")
            * self.trees
            + tree
        )

    def depths(
        self, band: int, queries: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return the hash prefix length to search for each query in a band.

        This is the longest prefix that a vector reaching the query's minimum score shares with it in at least one
        tree, with probability `recall`. The depth is -1 if the band's norms are too small to reach that score.
        """
        band_idx = self.bands.searchsorted(band)
        cosines = min_scores / (
            np.linalg.norm(queries, axis=1)
            * np.where(min_scores > 0, self.longest[band_idx], self.shortest[band_idx])
        )
        collision_prob = np.clip(
            1 - np.arccos(np.clip(np.nan_to_num(cosines, nan=-1), -1, 1)) / np.pi,
            1e-9,
            1 - 1e-9,
        )
        depths = np.log(1 - (1 - self.recall) ** (1 / self.trees)) / np.log(
            collision_prob
        )
        return np.where(cosines > 1 + 1e-9, -1, np.minimum(depths, _HASH_BITS)).astype(
            np.int64
        )

    def routes(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray | None
    ) -> pa.Array:
        """Return each query's shards: those containing its key or, given `min_scores`, overlapping its prefixes."""
        bands = self.bands[self.bands // BANDS_PER_DIMENSION == queries.shape[1]]
        depths = [
            None if min_scores is None else self.depths(band, queries, min_scores)
            for band in bands
        ]
        packed_routes = [np.empty(0, np.int64)]
        for tree in range(self.trees):
            hashes = self.strings(tree, queries)
            for band, depth in zip(bands, depths):
                if depth is None:
                    packed_routes.append(
                        np.arange(len(ids)) << 32 | self.shard(tree, band, hashes, ids)
                    )
                    continue
                active_idx = np.flatnonzero(depth >= 0)
                low, high = _prefix_bounds(hashes[active_idx], depth[active_idx])
                first, last = (
                    self.shard(tree, band, *key) // self.trees
                    for key in ((low, 0), (high, _MAX_ID))
                )
                shards = expand_ranges(first, last + 1) * self.trees + tree
                packed_routes.append(
                    np.repeat(active_idx, last + 1 - first) << 32 | shards
                )
        query_idx, shards = np.divmod(np.unique(np.concatenate(packed_routes)), 1 << 32)
        return pa.ListArray.from_arrays(
            query_idx.searchsorted(np.arange(len(ids) + 1)), shards
        )

    def search(
        self, shard: pa.Table, query_table: pa.Table, k: int
    ) -> tuple[pa.Table, int]:
        """Return the top `k` matches in a shard for each query routed to it, and the number of pairs scored.

        Without a `floor` (minimum score) column, queries search top-down for their longest prefix matches. With one,
        they scan every row that shares their prefix.
        """
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        num_scored = 0
        shard = shard.sort_by(
            [("band", "ascending"), ("string", "ascending"), ("id", "ascending")]
        )
        bands, starts, sizes = np.unique(
            shard["band"].to_numpy(), return_index=True, return_counts=True
        )
        has_min_scores = "floor" in query_table.column_names
        for indices, queries in (
            group_by_dimension(query_table["vector"]) if len(shard) else ()
        ):
            shard_id = shard["shard"][0].as_py()
            query_ids = query_table["id"].to_numpy()[indices]
            query_hashes = self.strings(shard_id % self.trees, queries)
            min_scores = (
                query_table["floor"].to_numpy()[indices]
                if has_min_scores
                else np.full(len(indices), -np.inf)
            )
            for band_idx in np.flatnonzero(
                bands // BANDS_PER_DIMENSION == queries.shape[1]
            ):
                rows = shard.slice(starts[band_idx], sizes[band_idx])
                ids = rows["id"].to_numpy()
                hashes = rows["string"].to_numpy()
                [(_, vectors)] = group_by_dimension(rows["vector"])
                if has_min_scores:
                    ranges = _prefix_ranges(
                        hashes,
                        query_hashes,
                        self.depths(bands[band_idx], queries, min_scores),
                    )
                else:
                    in_shard = (
                        self.shard(
                            shard_id % self.trees,
                            bands[band_idx],
                            query_hashes,
                            query_ids,
                        )
                        == shard_id
                    )
                    ranges = np.where(
                        in_shard,
                        _longest_prefix_matches(
                            hashes, query_hashes, max(k, _LEAF_ROWS)
                        ),
                        0,
                    )
                for block, row_slice in _iter_query_blocks(*ranges):
                    query_idx, vector_idx, scores = _score_candidates(
                        queries[block], vectors[row_slice], min_scores[block], k
                    )
                    results.append(
                        _select_top_k(
                            query_ids[block[query_idx]],
                            ids[row_slice][vector_idx],
                            scores,
                            k,
                        )
                    )
                    num_scored += len(block) * (row_slice.stop - row_slice.start)
        return (
            pa.table(
                list(_select_top_k(*map(np.concatenate, zip(*results)), k)),
                ["query_id", "vec_id", "score"],
            ),
            num_scored,
        )


def _prefix_bounds(
    hashes: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest and largest hash that share the first `depths` bits of each hash."""
    suffix_mask = (1 << _HASH_BITS - np.maximum(depths, 0)) - 1
    return hashes & ~suffix_mask, hashes | suffix_mask


def _prefix_ranges(
    hashes: np.ndarray, query_hashes: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    low, high = _prefix_bounds(query_hashes, depths)
    return hashes.searchsorted(low), np.where(
        depths < 0, 0, hashes.searchsorted(high, "right")
    )


def _longest_prefix_matches(
    hashes: np.ndarray, query_hashes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row range around each query's insertion point, rounded so that nearby queries share a range."""
    positions = (hashes.searchsorted(query_hashes) + radius // 2) // radius * radius
    return np.maximum(positions - radius, 0), np.minimum(
        positions + radius, len(hashes)
    )


def _iter_query_blocks(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield blocks of query indices with their shared row range, sized so that the scores fit in the CPU cache."""
    order = np.lexsort((ends, starts))
    order = order[starts[order] < ends[order]]
    group_starts = np.flatnonzero(
        np.diff(starts[order], prepend=-1) | np.diff(ends[order], prepend=-1)
    )
    for group in np.split(order, group_starts)[1:]:
        row_slice = slice(int(starts[group[0]]), int(ends[group[0]]))
        block_size = _SCORES_AT_ONCE // (row_slice.stop - row_slice.start) + 1
        for offset in range(0, len(group), block_size):
            yield group[offset : offset + block_size], row_slice


def _score_candidates(
    queries: np.ndarray, vectors: np.ndarray, min_scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and scores of pairs that may reach their query's minimum score and rank in its top `k`.

    Matrix multiplication can round identical pairs differently, so it is only used to select candidates, with a
    tolerance for that error. The candidates are then rescored.
    """
    approx_scores = queries @ vectors.T
    tolerances = (
        np.abs(queries).sum(axis=1)
        * max(vectors.max(), -vectors.min())
        * queries.shape[1]
        * 2.0**-50
    )
    is_candidate = approx_scores >= (min_scores - tolerances)[:, None]
    if len(over_k := np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)):
        is_candidate[over_k] = (
            approx_scores[over_k]
            >= (np.partition(approx_scores[over_k], -k)[:, -k] - tolerances[over_k])[
                :, None
            ]
        )
    query_idx, vector_idx = np.divmod(np.flatnonzero(is_candidate), len(vectors))
    scores = np.empty(len(query_idx))
    for offset in range(0, len(scores), _PAIRS_AT_ONCE):
        batch = slice(offset, offset + _PAIRS_AT_ONCE)
        scores[batch] = (queries[query_idx[batch]] * vectors[vector_idx[batch]]).sum(
            axis=1
        )
    return query_idx, vector_idx, scores


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, -scores, query_ids))
    order = order[
        np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order]) < k
    ]
    return query_ids[order], ids[order], scores[order]
