"""Compressed integer sequences that support vectorized lookups without decompression."""

from __future__ import annotations

from functools import cached_property

import numpy as np

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Lookup table: entry 256 * n + byte is the position of that byte's nth set bit.
_SET_BITS = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").T.ravel()


class PackedInts:
    """Bit-packed integers with a fixed width of up to 56 bits, stored in ``data[0]``."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.width = int(data[0])
        self._words = np.ndarray(len(data) - 8, "<i8", data, offset=1, strides=(1,))

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> PackedInts:
        """Pack the lowest ``width`` bits of each value."""
        value_bytes = (
            values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : width // 8 + 1]
        )
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        packed = np.packbits(bits, bitorder="little")
        return cls(np.concatenate([np.uint8([width]), packed, np.zeros(8, np.uint8)]))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (self._words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


class EliasFano:
    """A non-decreasing sequence encoded in about 2 + log2(max value / length) bits per value.

    The low bits of each value are bit-packed in ``low``. The high bits identify a bucket, and
    ``high`` encodes the buckets in unary: a zero starts each bucket, followed by a one per value.
    """

    def __init__(self, low: PackedInts, high: np.ndarray):
        self.low, self.high = low, high

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_positions = (values >> width) + np.arange(1, len(values) + 1)
        # A trailing empty bucket acts as a sentinel for searches beyond the maximum value.
        bits = np.zeros(set_positions[-1] + 3, bool)
        bits[set_positions] = True
        return cls(PackedInts.of(values, width), np.packbits(bits, bitorder="little"))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        buckets = self._select(self._ones_before, indices, 0x00) - indices - 1
        return (buckets << self.low.width) | self.low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self.low.width, self._zeros_before[-1] - 2)
        indices = self._select(self._zeros_before, buckets, 0xFF) - buckets
        bucket_ends = self._select(self._zeros_before, buckets + 1, 0xFF) - buckets - 1
        target_low_bits = targets & ((1 << self.low.width) - 1)
        active = np.flatnonzero(indices < bucket_ends)
        lower = indices[active]
        upper = bucket_ends[active]
        while len(active):
            middle = (lower + upper) >> 1
            is_below = self.low[middle] < target_low_bits[active]
            lower = np.where(is_below, middle + 1, lower)
            upper = np.where(is_below, upper, middle)
            indices[active] = lower
            unresolved = np.flatnonzero(lower < upper)
            active = active[unresolved]
            lower = lower[unresolved]
            upper = upper[unresolved]
        return indices, (indices < bucket_ends) & (self.low[indices] == target_low_bits)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.append(0, np.cumsum(np.bitwise_count(self.high), dtype=np.int64))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 8 * np.arange(len(self.high) + 1) - self._ones_before

    def _select(
        self, prefix_counts: np.ndarray, ranks: np.ndarray, xor_mask: int
    ) -> np.ndarray:
        """Return the positions of the ones with the given ranks (zeros if ``xor_mask`` is 0xFF)."""
        byte_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        ranks_in_byte = ranks - prefix_counts[byte_indices]
        return 8 * byte_indices + _SET_BITS.take(
            (ranks_in_byte << 8) | (self.high[byte_indices] ^ xor_mask)
        )
