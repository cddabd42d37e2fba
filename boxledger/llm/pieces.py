"""Split texts into pieces around anchors, and find repeated windows among pieces that share an anchor.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the short substring in it with the
lowest hash, taking the leftmost on ties (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal
anchors at equal offsets, so only suffixes that start at anchors need sorting: about one in 38 for 100-byte windows. A
piece is a span of text whose windows all have the same anchor. Every window belongs to exactly one piece.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from boxledger.llm.arrays import get_data_and_offsets, run_bounds, run_start_mask
from boxledger.llm.suffix_sort import BASE, compute_powers, sort_suffixes

_WINDOWS_PER_BATCH = 1 << 14


class PieceBounds(NamedTuple):
    """Piece locations: piece k is `texts[text[k]][start[k]:end[k]]`, with its anchor at byte offset `lead[k]`."""

    key: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead: np.ndarray

    def numbers(self) -> np.ndarray:
        """Return each piece's zero-based index within its text."""
        return np.arange(len(self.text)) - run_bounds(self.text)[0]

    def take(self, selection: np.ndarray) -> PieceBounds:
        return PieceBounds(*(column[selection] for column in self))


class PieceSplitter:
    """Splits texts into pieces for windows of `window` bytes. A text's boundaries are independent of adjacent texts."""

    def __init__(self, window: int):
        self._window = window
        self._anchor = max(window // 4, 1)
        max_block_size = _WINDOWS_PER_BATCH + window
        self._powers = compute_powers(BASE, max_block_size) * np.uint64(BASE)
        self._inverse_powers = compute_powers(pow(BASE, -1, 1 << 64), max_block_size)
        self._places = np.arange(max_block_size, dtype=np.uint64)
        self._place_mask = np.uint64((1 << max_block_size.bit_length()) - 1)

    def cut(self, texts: pa.Array) -> PieceBounds:
        data, offsets = get_data_and_offsets(texts)
        num_windows = len(data) - self._window + 1
        anchor_batches = [
            self._anchors(data, offset)
            for offset in range(0, num_windows, _WINDOWS_PER_BATCH)
        ]
        anchors = np.hstack([np.empty((3, 0), np.int64), *anchor_batches])
        first_window, anchor_pos, anchor_hash = anchors[:, run_start_mask(anchors[1])]

        text_ids = np.searchsorted(offsets, anchor_pos, "right") - 1
        start = np.maximum(first_window, offsets[text_ids])
        end = np.minimum(
            np.append(first_window, num_windows)[1:] + self._window - 1,
            offsets[text_ids + 1],
        )
        bounds = PieceBounds(
            anchor_hash,
            text_ids,
            start - offsets[text_ids],
            end - offsets[text_ids],
            anchor_pos - start,
        )
        return bounds.take(end - start >= self._window)

    def _anchors(self, data: np.ndarray, offset: int) -> np.ndarray:
        """Return one column of (first window, position, hash) per anchor in the batch of windows at `offset`."""
        block = data[offset : offset + _WINDOWS_PER_BATCH + self._window - 1]
        prefix_hashes = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=prefix_hashes[1:])
        hashes = prefix_hashes[self._anchor :] - prefix_hashes[: -self._anchor]
        hashes *= self._inverse_powers[: len(hashes)]

        rolling_min = hashes & ~self._place_mask | self._places[: len(hashes)]
        width = 1
        while step := min(width, self._window - self._anchor + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        first_window = np.flatnonzero(run_start_mask(rolling_min))
        anchor_pos = (rolling_min[first_window] & self._place_mask).astype(np.int64)
        return np.stack(
            [
                first_window + offset,
                anchor_pos + offset,
                hashes[anchor_pos].view(np.int64),
            ]
        )


def extract_piece_bytes(texts: pa.Array, bounds: PieceBounds) -> pa.Array:
    """Return the bytes of each piece as a binary array."""
    data, offsets = get_data_and_offsets(texts)
    spans = zip(
        (offsets[bounds.text] + bounds.start).tolist(),
        (offsets[bounds.text] + bounds.end).tolist(),
    )
    view = memoryview(data)
    return pa.array([view[start:end].tobytes() for start, end in spans], pa.binary())


def repeated_window_mask(
    pieces: pa.Array, anchor_offsets: np.ndarray, groups: np.ndarray, window: int
) -> np.ndarray:
    """Return a boolean matrix where (k, i) is true if window i of piece k also occurs in an earlier piece of its group.

    Two windows that start `left_len` bytes before their anchors are equal if the texts match for `left_len` bytes to
    the left and for the remaining bytes to the right. With one suffix array per direction, both kinds of match appear
    as runs of adjacent entries.
    """
    is_repeated = np.zeros((len(pieces), window), bool)
    group_start, group_end = run_bounds(groups)
    candidates = np.flatnonzero(group_end - group_start > 1)
    if not len(candidates):
        return is_repeated
    data, offsets = get_data_and_offsets(pieces)
    anchor_offsets = anchor_offsets[candidates]
    lengths = np.diff(offsets)[candidates]
    groups = groups[candidates]
    context = sliding_window_view(np.pad(data, window), 2 * window)[
        offsets[candidates] + anchor_offsets
    ]
    positions = np.arange(window)
    left_order, left_lcp = sort_suffixes(
        context[:, window - 1 :: -1] * (positions < anchor_offsets[:, None]), groups
    )
    right_order, right_lcp = sort_suffixes(
        context[:, window:] * (positions < (lengths - anchor_offsets)[:, None]), groups
    )
    left_rank = np.argsort(left_order)
    right_rank = np.argsort(right_order)

    min_left_len = anchor_offsets - (lengths - window)
    for left_len in range(anchor_offsets.max() + 1):
        eligible = np.flatnonzero(
            (min_left_len <= left_len) & (left_len <= anchor_offsets)
        )
        left_run = np.cumsum(left_lcp < left_len)[left_rank[eligible]]
        right_run = np.cumsum(right_lcp < window - left_len)[right_rank[eligible]]
        content_ids = left_run * (len(candidates) + 1) + right_run
        sort_order = np.argsort(content_ids, kind="stable")
        duplicates = eligible[sort_order[~run_start_mask(content_ids[sort_order])]]
        is_repeated[candidates[duplicates], anchor_offsets[duplicates] - left_len] = (
            True
        )
    return is_repeated
