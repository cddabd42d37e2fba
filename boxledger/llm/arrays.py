"""NumPy and Arrow helpers for the work that operators do inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array, end to end and not copied, and the n + 1 offsets that bound its values."""
    _, offsets, data = values.buffers()
    width = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets, width, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunk_slices(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Consecutive slices of a binary array with about `chunk_bytes` each. No value is cut, however long."""
    if len(values):
        starts = np.flatnonzero(
            run_start_mask(get_data_and_offsets(values)[1][:-1] // chunk_bytes)
        ).tolist()
        yield from (
            slice(start, end) for start, end in pairwise([*starts, len(values)])
        )


def batch_by_size[Item](
    items: Iterable[Item], least: int, size: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Consecutive items in lists that end as soon as their sizes add up to `least`."""
    waiting, total = [], 0
    for item in items:
        waiting.append(item)
        total += size(item)
        if total >= least:
            yield waiting
            waiting, total = [], 0
    if waiting:
        yield waiting


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """For each position, whether it is the first or any key differs from the position before."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Each run of rows with the same integer `key` as one batch. The caller makes sure that runs are bounded."""

    def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(run_start_mask(batch[key].to_numpy())).tolist()
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    for _, run in groupby(
        chain.from_iterable(map(pieces, batches)), lambda piece: piece[key][0].as_py()
    ):
        yield pa.concat_batches(list(run))


def run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, where its run of equal keys starts and ends (exclusive)."""
    edges = np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))
    return np.repeat(edges[:-1], np.diff(edges)), np.repeat(edges[1:], np.diff(edges))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of start, start + 1, ..., start + length - 1, for one range after another."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that makes every bit depend on all others."""
    # The constants of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` consecutive hashes, which depends on their order."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for place, factor in enumerate(
        mix_bits(np.arange(1, width + 1, dtype=np.uint64)) | 1
    ):
        windows += hashes[place : place + len(windows)] * factor
    return mix_bits(windows)


def bit_flip_masks(width: int, most: int) -> np.ndarray:
    """Every mask of `width` bits in which at most `most` are set."""
    chosen = (
        bits
        for count in range(most + 1)
        for bits in combinations([1 << bit for bit in range(width)], count)
    )
    return np.fromiter(map(sum, chosen), np.uint64).view(np.int64)


def spanning_forest(links: np.ndarray) -> pa.RecordBatch:
    """Replace links, a 2 x n array, by one from each node to the smallest that it reaches."""
    nodes = np.unique(links)
    ends = np.searchsorted(nodes, links)
    roots = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
        ends = roots[ends]
        ends = ends[:, ends[0] != ends[1]]
    moved = roots != np.arange(len(nodes))
    return pa.record_batch({"one": nodes[roots[moved]], "other": nodes[moved]})
