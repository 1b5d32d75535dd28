"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4096
codewords. Decoding a word and its 23 single-bit neighbours gives one or six codewords. Two words
within Hamming distance 2 have overlapping neighbourhoods, so they always share a codeword.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_MAX_CODEWORDS = 6


def find_nearby_codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in ``words`` and their nearby codeword indices."""
    corrections = _build_correction_table()[_compute_syndromes(words)]
    positions, columns = np.nonzero(corrections >= 0)
    return (
        positions,
        (words[positions] >> _CHECK_BITS) ^ corrections[positions, columns],
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to XOR masks that turn a word's leading bits into nearby codeword indices.

    Rows are padded with -1.
    """
    bits = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(subset) for count in range(4) for subset in combinations(bits, count)]
    )
    error_patterns = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    flip_masks = np.array([0, *bits])
    correction_masks = (
        flip_masks
        ^ error_patterns[_compute_syndromes(error_patterns[:, None] ^ flip_masks)]
    )
    table = np.full((len(error_patterns), _MAX_CODEWORDS), -1)
    for row, corrections in zip(table, correction_masks >> _CHECK_BITS):
        unique_corrections = sorted(set(corrections.tolist()))
        row[: len(unique_corrections)] = unique_corrections
    return table
