"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, repeat

import numpy as np
from xxhash import xxh3_64_intdigest

_KEYS_PER_BUCKET = 2
_DISPLACEMENT_BATCH_SIZE = 64


def _hash_keys(keys: Sequence[bytes], seed: int) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys, repeat(seed)), np.uint64, len(keys))


def _compute_slots(
    hashes: np.ndarray, displacements: np.ndarray, size: int
) -> np.ndarray:
    # The two odd multipliers come from SplitMix64 and mix each displacement into all bits.
    mixed = (hashes ^ (displacements * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(
        0xBF58476D1CE4E5B9
    )
    return (mixed >> np.uint64(32)).astype(np.int64) % size


@dataclass(frozen=True)
class PerfectHash:
    """Maps `size` known keys to slots 0 to size - 1 without collisions. Unknown keys map to an arbitrary slot."""

    size: int
    seed: int
    displacements: np.ndarray

    @classmethod
    def of(cls, keys: Sequence[bytes]) -> "PerfectHash":
        """Build the hash by bucketing the keys and finding a collision-free displacement per bucket, largest first."""
        size = len(keys)
        if not size or len(set(keys)) < size:
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        seed = next(
            seed for seed in count() if len(np.unique(_hash_keys(keys, seed))) == size
        )
        hashes = _hash_keys(keys, seed)
        displacements = np.zeros(size // _KEYS_PER_BUCKET + 1, np.uint64)
        bucket_ids = hashes % np.uint64(len(displacements))
        order = np.argsort(bucket_ids)
        buckets, starts = np.unique(bucket_ids[order], return_index=True)
        occupied = np.zeros(size, bool)
        for bucket, bucket_hashes in sorted(
            zip(buckets, np.split(hashes[order], starts[1:])), key=lambda b: -len(b[1])
        ):
            for batch_start in count(0, _DISPLACEMENT_BATCH_SIZE):
                candidates = np.arange(
                    batch_start, batch_start + _DISPLACEMENT_BATCH_SIZE, dtype=np.uint64
                )
                slots = _compute_slots(bucket_hashes, candidates[:, None], size)
                free_rows = np.flatnonzero(~occupied[slots].any(axis=1))
                valid_row = next(
                    (
                        row
                        for row in free_rows
                        if len(set(slots[row].tolist())) == len(bucket_hashes)
                    ),
                    None,
                )
                if valid_row is not None:
                    displacements[bucket], occupied[slots[valid_row]] = (
                        candidates[valid_row],
                        True,
                    )
                    break
        return cls(size, seed, displacements)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot index of each key."""
        hashes = _hash_keys(keys, self.seed)
        return _compute_slots(
            hashes,
            self.displacements[hashes % np.uint64(len(self.displacements))],
            self.size,
        )
