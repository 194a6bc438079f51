"""A counting quotient filter (Pandey et al., 2017) with bulk build and merge.

A fingerprint's high bits (the quotient) select its home slot, and only its low bits (the remainder) are stored.
Remainders with the same quotient form a sorted run, which starts at the home slot or directly after the previous run.
Counts above one are stored as variable-length counters in the slots after the remainder, so even a billion duplicates
need very little extra space.

Scanning the slots yields every fingerprint in sorted order. Filters of any size can therefore be merged losslessly,
like sorted lists: a larger filter just moves bits from the remainder to the quotient.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfline.llm.batches import expand_ranges

# Minimum number of home slots per distinct fingerprint. Capping the load factor keeps runs close to their home slots.
_SLOTS_PER_ENTRY = 1.05


@dataclass(frozen=True)
class QuotientFilter:
    """`occupied` marks quotients that have a run, `run_ends` each run's last slot, and `is_digit` the counter slots."""

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    is_digit: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        """Build a filter from one or more sorted, distinct fingerprints and their counts. `bits` must be 1 to 63."""
        quotient_bits = min(
            int(len(fingerprints) * _SLOTS_PER_ENTRY).bit_length(), bits - 1
        )
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        remainder_mask = (1 << remainder_bits) - 1
        extra_counts = counts - 1
        shifts = range(0, int(extra_counts.max()).bit_length(), remainder_bits)
        widths = sum(
            ((extra_counts >> shift) > 0 for shift in shifts),
            np.ones_like(extra_counts),
        )
        packed_offsets = widths.cumsum() - widths
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        size = positions[-1] + widths[-1]
        slots, (occupied, run_ends, is_digit) = np.zeros(size, np.int64), np.zeros(
            (3, size), bool
        )
        slots[positions], occupied[quotients] = fingerprints & remainder_mask, True
        run_ends[(positions + widths - 1)[np.diff(quotients, append=-1) != 0]] = True
        for digit, shift in enumerate(shifts, 1):
            digit_slots = positions[widths > digit] + digit
            slots[digit_slots], is_digit[digit_slots] = (
                extra_counts[widths > digit] >> shift & remainder_mask,
                True,
            )
        return cls(quotient_bits, remainder_bits, occupied, run_ends, is_digit, slots)

    @classmethod
    def merge(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters by summing their counts. All filters must use the same fingerprint width."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # The stable sort detects the presorted runs and merges them.
        order = fingerprints.argsort(kind="stable")
        group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.build(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
            bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and their counts. The n-th run belongs to the n-th occupied quotient."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends[:-1]))
        used_slots = expand_ranges(starts, ends)
        values = self.slots[used_slots]
        is_digit = self.is_digit[used_slots]
        remainder_idx = np.flatnonzero(~is_digit)
        digit_idx = np.flatnonzero(is_digit)
        entry_idx = remainder_idx.searchsorted(digit_idx) - 1
        counts = np.ones(len(remainder_idx), np.int64)
        np.add.at(
            counts,
            entry_idx,
            values[digit_idx]
            << (digit_idx - remainder_idx[entry_idx] - 1) * self.remainder_bits,
        )
        return (
            np.repeat(quotients, ends - starts)[remainder_idx] << self.remainder_bits
            | values[remainder_idx],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize the two bit widths and slot count, each slot in the fewest whole bytes, then the three bitmaps."""
        slots = (
            self.slots.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : -(-self.remainder_bits // 8)]
        )
        bitmaps = np.packbits([self.occupied, self.run_ends, self.is_digit])
        header = bytes([self.quotient_bits, self.remainder_bits]) + len(slots).to_bytes(
            4, "little"
        )
        return header + slots.tobytes() + bitmaps.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        size = int.from_bytes(data[2:6], "little")
        width = -(-data[1] // 8)
        body = np.frombuffer(data, np.uint8)[6:]
        slots = np.zeros((size, 8), np.uint8)
        slots[:, :width] = body[: size * width].reshape(size, width)
        bitmaps = (
            np.unpackbits(body[size * width :], count=3 * size)
            .view(bool)
            .reshape(3, size)
        )
        return cls(data[0], data[1], *bitmaps, slots.view("<i8").ravel())
