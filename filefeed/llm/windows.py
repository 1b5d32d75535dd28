"""Sliding-window hashes, minimizers and ranks, computed by prefix doubling."""

from __future__ import annotations

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` values."""
    hashes = values.astype(np.uint64)
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        hashes *= _HASH_MULTIPLIER
    return mix64(hashes)


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` hashes (leftmost on ties).

    Selection depends only on the window's content, so identical windows select the same offset and
    adjacent windows usually share a minimizer (Schleimer, Wilkerson and Aiken, 2003).
    """
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & _POSITION_MASK).view(np.int64)


def window_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """Return the lexicographic rank of each ``width``-byte window. Only identical windows tie."""
    ranks, prefix_len = data.astype(np.int64), 1
    while prefix_len < width:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        next_len = min(width, prefix_len * (63 // rank_bits))
        keys = np.zeros(len(data) - next_len + 1, np.int64)
        for offset in (
            *range(0, next_len - prefix_len, prefix_len),
            next_len - prefix_len,
        ):
            keys <<= rank_bits
            keys |= ranks[offset : offset + len(keys)]
        ranks = np.unique(keys, return_inverse=True)[1]
        prefix_len = next_len
    return ranks


def _doubling_steps(width: int) -> list[int]:
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]
