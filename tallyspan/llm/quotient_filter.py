"""A counting quotient filter: a compact multiset of fingerprints that supports lossless merging.

A fingerprint's high bits, the quotient, index its home slot, and only the low bits, the remainder,
are stored. Remainders with the same quotient form a sorted run that starts at the home slot, or is
shifted right by earlier runs. Two bitmaps mark the occupied quotients and the last slot of each
run, so all fingerprints can be reconstructed in order (Pandey et al., SIGMOD 2017).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

SCHEMA = (
    "bits int, quotient_bits int, occupieds binary, run_ends binary, remainders binary,"
    " counts binary"
)

_MAX_LOAD = 0.95


class QuotientFilter(NamedTuple):
    """Counts of ``bits``-bit fingerprints. A slot whose count is 0 is free."""

    bits: int
    quotient_bits: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_ends = _unpack_bits(self.run_ends)
        counts = _unpack_integers(self.counts, len(run_ends))
        used = counts > 0
        run_indices = np.cumsum(run_ends[used]) - run_ends[used]
        quotients = np.flatnonzero(_unpack_bits(self.occupieds)).astype(np.uint64)[
            run_indices
        ]
        remainders = _unpack_integers(self.remainders, len(run_ends))[used]
        return quotients << (self.bits - self.quotient_bits) | remainders, counts[used]


def build(fingerprints: np.ndarray, bits: int) -> QuotientFilter:
    """Build a filter from unsigned fingerprints, counting duplicates."""
    return _build_filter(*np.unique(fingerprints, return_counts=True), bits)


def merge(filters: Iterable[QuotientFilter], bits: int) -> QuotientFilter:
    """Merge filters of any size. Equivalent to calling ``build`` on all their fingerprints."""
    fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
    # A stable sort detects the already sorted runs and merges them.
    order = np.argsort(fingerprints, kind="stable")
    distinct, starts = np.unique(fingerprints[order], return_index=True)
    return _build_filter(distinct, np.add.reduceat(counts[order], starts), bits)


def _build_filter(
    fingerprints: np.ndarray, counts: np.ndarray, bits: int
) -> QuotientFilter:
    quotient_bits = min(bits, int(len(fingerprints) / _MAX_LOAD).bit_length())
    remainder_bits = bits - quotient_bits
    home_slots = (fingerprints >> remainder_bits).astype(np.int64)
    ranks = np.arange(len(home_slots))
    slots = ranks + np.maximum.accumulate(home_slots - ranks)
    n_slots = 8 * (slots.max(initial=0) // 8 + 1)

    occupieds = np.zeros(1 << quotient_bits, bool)
    run_ends = np.zeros(n_slots, bool)
    occupieds[home_slots] = True
    run_ends[slots[np.diff(home_slots, append=-1) != 0]] = True
    remainders, slot_counts = np.zeros((2, n_slots), "<u8")
    remainders[slots] = fingerprints & ((1 << remainder_bits) - 1)
    slot_counts[slots] = counts
    bitmaps = [np.packbits(bitmap).tobytes() for bitmap in (occupieds, run_ends)]
    return QuotientFilter(
        bits,
        quotient_bits,
        *bitmaps,
        _pack_integers(remainders),
        _pack_integers(slot_counts)
    )


def _unpack_bits(bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8))


def _pack_integers(values: np.ndarray) -> bytes:
    """Pack the values at the smallest fixed byte width that fits the largest one."""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    return values.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack_integers(data: bytes, n: int) -> np.ndarray:
    values = np.zeros((n, 8), np.uint8)
    values[:, : len(data) // n] = np.frombuffer(data, np.uint8).reshape(n, -1)
    return values.view("<u8").ravel()
