"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword, so decoding usually hashes nearby words to the
same 12-bit index. Generating several keys per fingerprint guarantees a collision:

1. A fingerprint is split into three segments. If two fingerprints differ in at most d bits, then the two segments with
   the fewest bit errors have at most 2d // 3 in total: two errors for d = 4.
2. Flipping half of these bits in one fingerprint and the rest in the other makes both segments equal. So for each pair
   of segments, the keys are the decoded indices of every variant with up to that many flips: one flip for d = 4.

Most variants decode to the same indices, which leaves at most 33 distinct keys out of 130 for d = 4.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from boxledger.llm.arrays import bit_flip_masks

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _build_parity_table() -> np.ndarray:
    """Compute the parity bits that extend each index to a multiple of the generator polynomial."""
    remainders = np.arange(1 << _INDEX_BITS, dtype=np.int32) << _CHECK_BITS
    for shift in reversed(range(_INDEX_BITS)):
        remainders ^= (remainders >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    return _PARITY_TABLE[words >> _CHECK_BITS] ^ (words & ((1 << _CHECK_BITS) - 1))


def _build_syndrome_table() -> np.ndarray:
    error_patterns = bit_flip_masks(_WORD_BITS, 3).astype(np.int32)
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]


_PARITY_TABLE = _build_parity_table()
_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    return (words ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel (fingerprint index, key) arrays. Fingerprints within `max_distance` bits always share a key."""
    max_flips = (2 * max_distance // 3 + 1) // 2
    segments = [
        ((fingerprints[:, None] >> offset) & ((1 << width) - 1), width)
        for offset, width in _SEGMENTS
    ]
    keys = []
    for pair_idx, ((left, left_width), (right, right_width)) in enumerate(
        combinations(segments, 2)
    ):
        right_flips, left_flips = np.divmod(
            bit_flip_masks(left_width + right_width, max_flips), 1 << left_width
        )
        keys.append(
            (pair_idx << _INDEX_BITS | decode(left ^ left_flips)) << _INDEX_BITS
            | decode(right ^ right_flips)
        )
    keys = np.sort(np.hstack(keys).astype(np.int32))
    is_first = np.diff(keys, prepend=-1) != 0
    return np.nonzero(is_first)[0], keys[is_first]
