"""Set similarity join filters (Xiao, Wang, Lin and Yu, WWW 2008), applied to two size-bounded blocks of sets.

All sets sort their shingles in the same global order. If two sets meet the overlap threshold, their first common
shingle must be followed by enough shingles in both; the shingles that satisfy this form a set's prefix. Each pair is
evaluated exactly once, with the smaller set on the index side (`hosts`) and the larger on the probe side (`guests`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from boxledger.llm.arrays import ranges, run_start_mask

_SUFFIX_DEPTH = 2
_CELLS_PER_BATCH = 1 << 19


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Return whether the sizes and overlap give a Jaccard similarity of at least `percent`. Accepts arrays or Columns."""
    return overlap * (100 + percent) >= (size + other_size) * percent


def in_guest_prefix(rest, size, percent: int):
    """Return whether a shingle is in the probe prefix, i.e. can be the first one shared with a similar set.

    `rest` is the number of shingles from this one to the end of the set, inclusive.
    """
    return rest * 100 >= size * percent


def in_host_prefix(rest, size, percent: int):
    """Return whether a shingle is in the index prefix, which is shorter because the other set is at least as large."""
    return meets_jaccard_threshold(rest, size, size, percent)


class SetBlock:
    """A block of sets as (node, size, copies, shingles). `shingles` omits those unique to one set, which sort first."""

    def __init__(self, sets: pa.RecordBatch):
        self.node, self.size, self.copies = (
            sets[name].to_numpy() for name in ("node", "size", "copies")
        )
        lengths = sets["shingles"].value_lengths().to_numpy()
        self.shingles = sets["shingles"].flatten().to_numpy()
        self.owner = np.arange(len(sets)).repeat(lengths)
        self.end = lengths.cumsum()

    def prefixes(self, in_prefix, percent: int) -> np.ndarray:
        """Return the positions of all shingles that are in their set's prefix."""
        remaining = self.end[self.owner] - np.arange(len(self.owner))
        return np.flatnonzero(in_prefix(remaining, self.size[self.owner], percent))


class CandidatePairs(NamedTuple):
    """Candidate set pairs, with their prefix `overlap` and the positions just after the last matching shingle."""

    guest: np.ndarray
    host: np.ndarray
    overlap: np.ndarray
    guest_place: np.ndarray
    host_place: np.ndarray

    def where(self, mask: np.ndarray) -> CandidatePairs:
        return CandidatePairs(*(column[mask] for column in self))


class BlockJoin:
    """A similarity join between a probe block (`guests`) and an index block (`hosts`)."""

    def __init__(self, probe_block: SetBlock, index_block: SetBlock, percent: int):
        self.guests = probe_block
        self.hosts = index_block
        self._percent = percent
        self._vocabulary, self._host_ranks = np.unique(
            index_block.shingles, return_inverse=True
        )

    def similar_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (probe sets, index sets, intersection sizes) for the pairs that meet the threshold."""
        for pairs in self.prefix_matches():
            for filter_fn in (
                self.length_filter,
                self.positional_filter,
                self.suffix_filter,
            ):
                pairs = pairs.where(filter_fn(pairs))
            if len(pairs.guest):
                overlap = self.intersections(pairs)
                is_similar = self._is_enough(pairs, overlap)
                yield pairs.guest[is_similar], pairs.host[is_similar], overlap[
                    is_similar
                ]

    def prefix_matches(self) -> Iterator[CandidatePairs]:
        """Join the probe and index prefixes on shingle and yield the matching pairs in batches, without duplicates."""
        probe_block, index_block = self.guests, self.hosts
        index = index_block.prefixes(in_host_prefix, self._percent)
        index = index[np.argsort(index_block.shingles[index])]
        probes = probe_block.prefixes(in_guest_prefix, self._percent)
        start, end = (
            np.searchsorted(
                index_block.shingles[index], probe_block.shingles[probes], side
            )
            for side in ("left", "right")
        )
        matches_per_set = np.bincount(probe_block.owner[probes], end - start).astype(
            np.int64
        )
        batch_starts = np.flatnonzero(
            run_start_mask(
                (matches_per_set.cumsum() // _CELLS_PER_BATCH)[
                    probe_block.owner[probes]
                ]
            )
        )
        for batch in np.split(np.arange(len(probes)), batch_starts[1:]):
            counts = end[batch] - start[batch]
            probe_pos = probes[batch].repeat(counts)
            index_pos = index[ranges(start[batch], counts)]
            pair_ids = (
                probe_block.owner[probe_pos] * len(index_block.node)
                + index_block.owner[index_pos]
            )
            overlap = np.bincount(pair_ids)
            last_match = np.empty_like(overlap)
            last_match[pair_ids] = np.arange(len(pair_ids))
            matched_ids = np.flatnonzero(overlap)
            suffix_starts = (
                probe_pos[last_match[matched_ids]] + 1,
                index_pos[last_match[matched_ids]] + 1,
            )
            yield CandidatePairs(
                *np.divmod(matched_ids, len(index_block.node)),
                overlap[matched_ids],
                *suffix_starts,
            )

    def length_filter(self, pairs: CandidatePairs) -> np.ndarray:
        """Require the index set to be the smaller one (ties broken by `node`) but large enough to meet the threshold."""
        probe_size = self.guests.size[pairs.guest]
        index_size = self.hosts.size[pairs.host]
        is_earlier = self.hosts.node[pairs.host] < self.guests.node[pairs.guest]
        return (index_size < probe_size + is_earlier) & (
            100 * index_size >= self._percent * probe_size
        )

    def positional_filter(self, pairs: CandidatePairs) -> np.ndarray:
        """Filter pairs using the shorter suffix length as an upper bound on the overlap after the last match."""
        return self.suffix_filter(pairs, depth=0)

    def suffix_filter(
        self, pairs: CandidatePairs, depth: int = _SUFFIX_DEPTH
    ) -> np.ndarray:
        """Filter pairs by recursively splitting both suffixes at the index side's median shingle, `depth` levels deep.

        Only corresponding parts can match, which gives an upper bound on the overlap.
        """

        def max_overlap(
            probe_start, probe_end, index_start, index_end, depth: int
        ) -> np.ndarray:
            if not depth:
                return np.minimum(probe_end - probe_start, index_end - index_start)
            middle = (index_start + index_end) // 2
            pivot = (
                pairs.guest << 32 | 2 * self._host_ranks.take(middle, mode="clip") + 1
            )
            split = np.searchsorted(self._guest_keys, pivot).clip(
                probe_start, probe_end
            )
            found = (
                (middle < index_end)
                & (split < probe_end)
                & (self._guest_keys.take(split, mode="clip") == pivot)
            )
            left_bound = max_overlap(probe_start, split, index_start, middle, depth - 1)
            return (
                left_bound
                + found
                + max_overlap(
                    split + found,
                    probe_end,
                    np.minimum(middle + 1, index_end),
                    index_end,
                    depth - 1,
                )
            )

        suffix_bounds = (
            pairs.guest_place,
            self.guests.end[pairs.guest],
            pairs.host_place,
            self.hosts.end[pairs.host],
        )
        return self._is_enough(
            pairs, pairs.overlap + max_overlap(*suffix_bounds, depth)
        )

    def intersections(self, pairs: CandidatePairs) -> np.ndarray:
        """Return the exact intersection size of each pair."""
        probe_bits, index_bits = self._bitmaps
        batch_size = max(_CELLS_PER_BATCH // index_bits.shape[1], 1)
        counts = []
        for start in range(0, len(pairs.guest), batch_size):
            common_bits = (
                probe_bits[pairs.guest[start : start + batch_size]]
                & index_bits[pairs.host[start : start + batch_size]]
            )
            counts.append(np.bitwise_count(common_bits).sum(axis=1, dtype=np.int64))
        return np.concatenate(counts)

    def _is_enough(self, pairs: CandidatePairs, overlap: np.ndarray) -> np.ndarray:
        return meets_jaccard_threshold(
            overlap,
            self.guests.size[pairs.guest],
            self.hosts.size[pairs.host],
            self._percent,
        )

    @cached_property
    def _guest_keys(self) -> np.ndarray:
        """Probe shingles encoded as sorted keys.

        The high 32 bits hold the set index. The low bits hold twice the shingle's rank in the index block's vocabulary,
        plus 1 if the vocabulary contains it.
        """
        ranks = np.searchsorted(self._vocabulary, self.guests.shingles)
        return self.guests.owner << 32 | 2 * ranks + (
            self._vocabulary.take(ranks, mode="clip") == self.guests.shingles
        )

    @cached_property
    def _bitmaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Probe and index bitmaps, with one row per set and one bit per shingle in the index block's vocabulary."""

        def build_bitmap(
            block: SetBlock, set_indices: np.ndarray, ranks: np.ndarray
        ) -> np.ndarray:
            words = np.zeros(
                (len(block.node), len(self._vocabulary) // 64 + 1), np.uint64
            )
            np.add.at(
                words.ravel(),
                set_indices * words.shape[1] + ranks // 64,
                1 << (ranks % 64).astype(np.uint64),
            )
            return words

        matched_keys = self._guest_keys[self._guest_keys & 1 == 1]
        probe_bits = build_bitmap(
            self.guests, matched_keys >> 32, (matched_keys & 0xFFFFFFFF) >> 1
        )
        return probe_bits, build_bitmap(self.hosts, self.hosts.owner, self._host_ranks)
