"""Sliding-window SimHash fingerprints and multi-index Hamming search (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import iadd

import numpy as np

from boxledger.llm.arrays import bit_flip_masks, ranges

_BLOCKS, _BLOCK_BITS = 4, 16

# Bit-sliced counters. Bit j of planes[p][i] is bit p of the number of hashes in window i that have bit j set, so one
# machine operation works on all 64 counters of a window.
BitPlanes = list[np.ndarray]


def window_fingerprints(
    hashes: np.ndarray, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (length, SimHash of `hashes[i:i + length]` for every i) for each length that fits, in ascending order.

    Bits are counted only for core windows, which have even length and start at an odd index. Every other window is a
    core window plus the preceding hash, the following hash, or both, so four fingerprints share one count.
    """
    valid_lengths = {length for length in lengths if length <= len(hashes)}
    if 1 in valid_lengths:
        yield 1, hashes
    if 2 in valid_lengths:
        yield 2, hashes[:-1] & hashes[1:]
    evens, odds = (
        np.append(hashes, np.zeros(2 - len(hashes) % 2, np.uint64))
        .reshape(-1, 2)
        .T.copy()
    )
    pair_counts, planes, covered, masks_by_size = (
        _add([odds], [evens[1:]], 2),
        [],
        0,
        {},
    )
    for length in sorted(valid_lengths - {1, 2}):
        half, core_size = length // 2, (length - 1) // 2
        for size in range(max(core_size, covered + 1), half + 1):
            extension = _sliding_bit_counts(
                [plane[covered:] for plane in pair_counts], size - covered
            )
            planes, covered = (
                _add(planes, extension, 2 * size) if planes else extension
            ), size
            masks_by_size = {
                size - 1: masks_by_size.get(size - 1),
                size: _majority_masks(planes, size),
            }
        at_least_half, majority, majority_plus_one = masks_by_size[core_size]
        before = evens[: len(at_least_half)]
        after = odds[core_size:]
        fingerprints = np.empty(2 * len(at_least_half), np.uint64)
        with_after = _or_and(majority, at_least_half, after)
        if length % 2:
            fingerprints[::2], fingerprints[1::2] = (
                _or_and(majority, at_least_half, before),
                with_after,
            )
        else:
            fingerprints[::2] = _or_and(
                _or_and(majority_plus_one, majority, after), with_after, before
            )
            fingerprints[1:-1:2] = masks_by_size[half][1]
        yield length, fingerprints[: len(hashes) - length + 1]


def span_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the SimHash of `hashes[start:start + length]` for each span. Lengths must be positive."""
    span_hashes = hashes[ranges(starts, lengths)]
    fingerprints = np.zeros(len(starts), np.uint64)
    for bit in range(64 if len(starts) else 0):
        bit_counts = np.add.reduceat(span_hashes >> bit & 1, lengths.cumsum() - lengths)
        fingerprints[2 * bit_counts > lengths] |= np.uint64(1 << bit)
    return fingerprints


class HammingIndex:
    """Finds all stored fingerprints within Hamming distance `radius` of a query.

    Fingerprints are split into four blocks, with error tolerances chosen so that exceeding all of them takes
    radius + 1 bit errors. A fingerprint is indexed under every block value within tolerance, so a query needs one
    lookup per block. Each block also stores every value's minimum distance to a stored one, to prune most queries early.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        self._least_errors = [
            _least_errors(values) for values in _split_into_blocks(fingerprints)
        ]
        for block, values in enumerate(_split_into_blocks(fingerprints)):
            flips = bit_flip_masks(_BLOCK_BITS, (radius - block) // _BLOCKS)
            keys = (values[:, None] ^ flips).ravel()
            counts = np.bincount(keys, minlength=1 << _BLOCK_BITS)
            starts = np.append(0, counts.cumsum()).astype(np.min_scalar_type(len(keys)))
            postings = (np.argsort(keys) // max(len(flips), 1)).astype(
                np.min_scalar_type(len(fingerprints))
            )
            self._tables.append((counts > 0, starts, postings))

    def in_reach(self, queries: np.ndarray) -> np.ndarray:
        """Prefilter for `search`: return indices of queries whose minimum block distances sum to at most the radius."""
        # Alternating between indexes evicts the tables from the CPU cache. A copy reloads one faster than lookups do.
        tables = map(np.copy, self._least_errors)
        distances = (
            table.take(values, mode="wrap")
            for table, values in zip(tables, _split_into_blocks(queries))
        )
        return (reduce(iadd, distances) <= self._radius).nonzero()[0]

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return (query index, stored fingerprint index) for every pair within the radius."""
        return set(map(tuple, self.pairs(queries).tolist()))

    def pairs(self, queries: np.ndarray) -> np.ndarray:
        """Return the same pairs as `search`, as the sorted rows of an array."""
        matches, size = [], len(self._fingerprints)
        for values, (occupied, starts, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_idx = occupied.take(values).nonzero()[0]
            buckets = values.take(query_idx).astype(np.intp)
            bucket_starts = starts.take(buckets).astype(np.intp)
            counts = starts.take(buckets + 1) - bucket_starts
            query_idx = query_idx.repeat(counts)
            stored_idx = postings.take(ranges(bucket_starts, counts))
            is_match = (
                np.bitwise_count(
                    queries.take(query_idx) ^ self._fingerprints.take(stored_idx)
                )
                <= self._radius
            )
            matches.append(query_idx[is_match] * size + stored_idx[is_match])
        return np.column_stack(np.divmod(np.unique(np.concatenate(matches)), size))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _least_errors(values: np.ndarray) -> np.ndarray:
    """Return the minimum Hamming distance from every 16-bit value to any of `values`."""
    all_bytes = np.arange(256, dtype=np.uint8)
    minima = np.full((256, 256), _BLOCK_BITS, np.uint8)
    for high, low in zip(*np.divmod(np.unique(values), 256)):
        np.minimum(
            minima,
            np.bitwise_count(all_bytes ^ high)[:, None]
            + np.bitwise_count(all_bytes ^ low),
            out=minima,
        )
    return minima.ravel()


def _sliding_bit_counts(pair_counts: BitPlanes, size: int) -> BitPlanes:
    """Sum the bit counts of every `size` consecutive hash pairs by recursive doubling."""
    if size == 1:
        return pair_counts
    half = size // 2
    planes = _sliding_bit_counts(pair_counts, half)
    planes = _add(planes, [plane[half:] for plane in planes], 4 * half)
    return (
        _add(planes, [plane[2 * half :] for plane in pair_counts], 2 * size)
        if size % 2
        else planes
    )


def _add(heads: BitPlanes, tails: BitPlanes, length: int) -> BitPlanes:
    """Add each window's head and tail counters with a ripple-carry adder. Together they cover `length` hashes."""
    n_windows, total, carry = len(tails[0]), [], []
    for level in range(length.bit_length()):
        acc, *addends = (
            [plane[:n_windows] for plane in heads[level : level + 1]]
            + tails[level : level + 1]
            + carry
        )
        carry = []
        if addends:
            carry = [acc & addends[0]] if level + 1 < length.bit_length() else []
            acc = acc ^ addends[0]
        if addends[1:]:
            carry = [_or_and(plane, acc, addends[1]) for plane in carry]
            acc ^= addends[1]
        total.append(acc)
    return total


def _majority_masks(planes: BitPlanes, half: int) -> list[np.ndarray]:
    """Return masks of the bits set in at least `half`, `half + 1` and `half + 2` of each window's hashes."""
    return [_threshold_mask(planes, half + margin) for margin in range(3)]


def _threshold_mask(planes: BitPlanes, threshold: int) -> np.ndarray:
    lowest_set_bit = (threshold & -threshold).bit_length() - 1
    mask, buffer = planes[lowest_set_bit], None
    for level in range(lowest_set_bit + 1, len(planes)):
        combine = np.bitwise_and if threshold >> level & 1 else np.bitwise_or
        mask = buffer = combine(planes[level], mask, out=buffer)
    return mask


def _or_and(bits: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute `bits | one & other` without allocating an intermediate array."""
    result = one & other
    result |= bits
    return result
