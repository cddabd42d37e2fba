"""Hash-based suffix sorting, vectorized across many small groups of suffixes.

A binary search over polynomial prefix hashes finds the longest common prefix (LCP) of two suffixes, and the next byte
determines their order. Each comparison takes logarithmic time, and a merge sort builds the suffix array. Hashes can
collide, so the order and LCP of every adjacent pair are verified against the raw bytes. If verification fails, the sort
falls back to byte comparison, so the result is always exact.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np

from boxledger.llm.arrays import run_bounds, run_start_mask

# The odd number nearest to 2^64 divided by the golden ratio; hashes are computed modulo 2^64.
BASE = 0x9E3779B97F4A7C15

# Takes two arrays of suffix indices and returns the LCP length of each pair.
LcpFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def compute_powers(base: int, count: int) -> np.ndarray:
    """Return base^1 through base^count, modulo 2^64."""
    return np.full(count, base, np.uint64).cumprod()


def sort_suffixes(
    suffixes: np.ndarray, groups: np.ndarray, base: int = BASE
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within runs of equal `groups`. Each row is a suffix truncated to a fixed depth.

    Returns the suffix array and the LCP array, which holds the number of leading bytes each entry shares with the
    previous one (-1 at the start of a group). The sort is stable.
    """
    byte_lcp_fn = partial(_compute_lcp_by_bytes, suffixes)
    non_first = np.flatnonzero(~run_start_mask(groups))
    lcp = np.full(len(suffixes), -1)
    for lcp_fn in (_build_hash_lcp(suffixes, base), byte_lcp_fn):
        order = _mergesort(suffixes, groups, lcp_fn)
        previous = order[non_first - 1]
        current = order[non_first]
        lcp[non_first] = lcp_fn(previous, current)
        exact_lcp = byte_lcp_fn(previous, current)
        if (
            np.array_equal(lcp[non_first], exact_lcp)
            and _is_ordered(suffixes, previous, current, exact_lcp).all()
        ):
            break
    return order, lcp


def _build_hash_lcp(suffixes: np.ndarray, base: int) -> LcpFunction:
    depth = suffixes.shape[1]
    prefix_hashes = suffixes * compute_powers(base, depth)
    prefix_hashes = np.cumsum(prefix_hashes, axis=1, out=prefix_hashes).ravel()

    def compute_lcp(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        one, other, lcp = one * depth - 1, other * depth - 1, np.zeros_like(one)
        for bit in reversed(range(depth.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), depth)
            lcp = np.where(
                prefix_hashes[one + candidate] == prefix_hashes[other + candidate],
                candidate,
                lcp,
            )
        return lcp

    return compute_lcp


def _compute_lcp_by_bytes(
    suffixes: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    return np.pad(
        suffixes[one] != suffixes[other], ((0, 0), (0, 1)), constant_values=True
    ).argmax(axis=1)


def _is_ordered(
    suffixes: np.ndarray, one: np.ndarray, other: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Return whether suffix `one` is less than or equal to suffix `other`, given their LCP length."""
    compare_pos = np.minimum(lcp, suffixes.shape[1] - 1)
    return suffixes[one, compare_pos] <= suffixes[other, compare_pos]


def _mergesort(
    suffixes: np.ndarray, groups: np.ndarray, lcp_fn: LcpFunction
) -> np.ndarray:
    """Merge sort all groups at once, bottom-up. Each suffix in a right run is ranked in the left run by binary search."""
    positions = np.arange(len(suffixes))
    order = positions.copy()
    pos_in_group = positions - run_bounds(groups)[0]
    for level in range(int(pos_in_group.max(initial=0)).bit_length()):
        width = 1 << level
        right_pos = np.flatnonzero(pos_in_group & width)
        left_start, ranks = right_pos - pos_in_group[right_pos] % (2 * width), np.full(
            len(right_pos), width
        )

        def has_rank_at_least(
            active: np.ndarray, min_rank: np.ndarray | int
        ) -> np.ndarray:
            left = order[left_start[active] + min_rank - 1]
            right = order[right_pos[active]]
            return _is_ordered(suffixes, left, right, lcp_fn(left, right))

        active = np.flatnonzero(~has_rank_at_least(np.arange(len(right_pos)), width))
        ranks[active] = 0
        for bit in reversed(range(level)):
            ranks[active] += has_rank_at_least(active, ranks[active] + (1 << bit)) * (
                1 << bit
            )

        # Ranks can decrease within a run only on a hash collision. The running maximum keeps the result a permutation.
        targets = (
            np.maximum.accumulate(left_start + ranks) + right_pos - left_start - width
        )
        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        order[targets], order[is_free] = order[right_pos], np.delete(order, right_pos)
    return order
