"""Benchmark decontamination: detect benchmark items inside documents.

For each distinct item length, every sliding window of that many words in every document gets a SimHash fingerprint. A
multi-index over the item fingerprints returns all items within a Hamming radius of a window, and each candidate is
verified with the exact weighted Jaccard similarity of the shingles. Both steps weight shingles by occurrence count.
The benchmark is broadcast in blocks of bounded size, so the search does not shuffle document text.

Words are case-insensitive runs of letters and digits; in scripts without spaces, each character is a word. An exact
copy of an item's words is therefore always found, regardless of spacing, capitalisation or punctuation. An edited copy
that meets the similarity threshold is found if its fingerprint stays within the radius: at the default radius, recall
is about 98% at similarity 0.8 and 99.9% at 0.86 and above.

Changing one word changes every shingle that contains it, which would push a short item below the threshold. Short
items therefore use narrower shingles (see `choose_shingle_width`).
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.frames import union_all
from boxledger.llm.arrays import ranges, mix_bits, rolling_hashes
from boxledger.llm.columns import join_lookup, unused_column_name
from boxledger.llm.hamming import HammingIndex, span_fingerprints, window_fingerprints
from boxledger.llm.texts import (
    ASCII_SEPARATORS,
    TokenizedTexts,
    compute_text_metrics,
    text_bytes,
)
from boxledger.workspace import materialize

# Limits for one broadcast block of the benchmark, whose index takes up to about 100 MB. Each block costs one pass.
ITEMS_PER_PASS = 10_000
WORDS_PER_PASS = 1_000_000
LENGTHS_PER_PASS = 64

_MATCH_ARROW_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("similarity", pa.float64()),
        ("start_word", pa.int64()),
        ("end_word", pa.int64()),
    ]
)
_MATCHES_TYPE = (
    "array<struct<item_id: long, similarity: double, start_word: long, end_word: long>>"
)
_NON_ASCII_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")
# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
_UNSPACED_SCRIPTS = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f"
    r"\U00020000-\U0003ffff]"
)
# In UTF-8, every character in those scripts has a lead byte of 0xE0 or higher.
_BYTES_BELOW_3_BYTE_LEAD = bytes(range(0xE0))
_WINDOWS_PER_BATCH = 24_000
_CHUNK_BYTES = _SHINGLES_AT_ONCE = 1 << 20


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 15,
    items_per_pass: int = ITEMS_PER_PASS,
    name: str = "matches",
    edits: int = 1,
) -> DataFrame:
    """Add a `matches` column with the best window for each benchmark item found, sorted by item_id.

    Each match is (item_id, similarity, start_word, end_word). `benchmark` has an integer `item_id` and `text`. Ties go
    to the earliest window, and a document shorter than an item is treated as one window. An item shorter than a shingle
    must occur in full. Items without words, and null or empty documents, never match. Benchmark rows are deduplicated.
    Documents are processed independently, so null ids and duplicate rows need no special handling. Either table may be
    empty, and an existing column called `name` is replaced. Long texts are not truncated. `edits` is the number of
    changed words to tolerate in short items.
    """

    def build_matches_column(items: list[tuple[int, bytes]]) -> Column:
        items_bc = docs.sparkSession.sparkContext.broadcast(items)

        def search(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                _BenchmarkMatcher(
                    items_bc.value, shingle_words, min_similarity, radius, edits
                ).match,
                chunks,
            )

        return compute_text_metrics(search, _MATCHES_TYPE, _CHUNK_BYTES)

    blocks = _iter_item_blocks(benchmark, items_per_pass)
    matches = build_matches_column(next(blocks))
    digest = F.sha2(text_bytes(), 256)
    # The first block is searched inline. Each additional block takes a pass that materializes only its matches.
    extra_dfs = [
        materialize(
            docs.select(
                digest.alias("digest"),
                F.explode(build_matches_column(items)).alias("match"),
            ).distinct()
        )
        for items in blocks
    ]
    extra_col = unused_column_name(docs) + "noted"
    if extra_dfs:
        by_digest = materialize(
            union_all(extra_dfs)
            .groupBy("digest")
            .agg(F.collect_list("match").alias(extra_col))
        )
        docs = join_lookup(docs, by_digest, {"digest": digest})
        matches = F.concat(matches, F.coalesce(extra_col, F.array()))
    return docs.withColumn(name, F.sort_array(matches)).drop(extra_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows in which `find_benchmark_items` finds no match, with their columns unchanged."""
    name = unused_column_name(docs)
    return (
        find_benchmark_items(docs, benchmark, name=name, **options)
        .where(F.size(name) == 0)
        .drop(name)
    )


def choose_shingle_width(
    item_words: int, shingle_words: int, min_similarity: float, edits: int
) -> int:
    """Return the largest shingle width, up to `shingle_words`, at which an item tolerates `edits` changed words.

    With the defaults, widths 1 to 5 require at least 9, 19, 29, 39 and 49 words; width 1 ignores word order. An item
    that is too short for any width falls back to the smaller of `shingle_words` and its own length.
    """
    for width in range(shingle_words, 0, -1):
        count = item_words - width + 1
        changed = edits * width
        if count > 0 and (count - changed) / (count + changed) >= min_similarity:
            return width
    return min(item_words, shingle_words)


def _iter_item_blocks(
    benchmark: DataFrame, items_per_pass: int
) -> Iterator[list[tuple[int, bytes]]]:
    """Yield the items in one or more blocks, sorted by length because each distinct length costs a scan."""

    def count_words(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(_normalize_and_tokenize(texts.to_pylist()).counts())
            for texts in chunks
        )

    items = benchmark.select(
        F.col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    ordered = items.withColumn(
        "length", compute_text_metrics(count_words, "long")
    ).orderBy("length", "item_id", "text")
    block, lengths, word_count = [], set(), 0
    for item_id, text, length in ordered.toLocalIterator():
        is_full = len(block) >= items_per_pass or word_count + length > WORDS_PER_PASS
        if block and (is_full or len(lengths | {length}) > LENGTHS_PER_PASS):
            yield block
            block, lengths, word_count = [], set(), 0
        block.append((item_id, bytes(text)))
        lengths.add(length)
        word_count += length
    yield block


def _normalize_and_tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    def normalize(text: bytes) -> bytes:
        if text.isascii():
            return text.lower()
        normalized = _NON_ASCII_SEPARATORS.sub(
            " ", text.decode(errors="replace").casefold()
        )
        if text.translate(None, _BYTES_BELOW_3_BYTE_LEAD):
            normalized = _UNSPACED_SCRIPTS.sub(r" \g<0> ", normalized)
        return normalized.encode()

    return TokenizedTexts([normalize(text) for text in texts], ASCII_SEPARATORS)


def _weighted_jaccard(left: list[bytes], right: list[bytes], width: int) -> float:
    """Return the weighted Jaccard similarity of two word lists' shingles: sum of min counts / sum of max counts."""
    left, right = (
        Counter(zip(*(words[offset:] for offset in range(width))))
        for words in (left, right)
    )
    overlap = (left & right).total()
    return overlap / (left.total() + right.total() - overlap)


class _ItemShingleFilter:
    """Bloom-style filter over the shingle multisets of equal-sized items. Has false positives, no false negatives."""

    def __init__(self, rows: np.ndarray, min_similarity: float):
        self._flags = np.zeros(8 << rows.size.bit_length(), bool)
        self._min_similarity = min_similarity
        self._flags[self._slots(_rehash_duplicates(rows), np.arange(len(rows)))] = True

    def plausible(self, rows: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the indices of shingle rows that may match their items. A prefilter limits how many are sorted."""
        candidates = np.flatnonzero(self._share_enough(rows, items))
        return candidates[
            self._share_enough(_rehash_duplicates(rows[candidates]), items[candidates])
        ]

    def _share_enough(self, rows: np.ndarray, items: np.ndarray) -> np.ndarray:
        overlap = self._flags.take(self._slots(rows, items)).sum(axis=1)
        return overlap / (2 * rows.shape[1] - overlap) >= self._min_similarity

    def _slots(self, rows: np.ndarray, items: np.ndarray) -> np.ndarray:
        return (rows ^ mix_bits(items.astype(np.uint64))[:, None]).view(np.int64) & (
            len(self._flags) - 1
        )


def _rehash_duplicates(rows: np.ndarray) -> np.ndarray:
    """Sort each row of hashes and give every occurrence of a hash after the first a distinct value."""
    rows, positions = np.sort(rows), np.arange(rows.shape[1], dtype=np.uint64)
    run_starts = np.maximum.accumulate(
        positions * (rows != np.roll(rows, 1, axis=1)), axis=1
    )
    return rows + mix_bits(positions - run_starts)


class _BenchmarkMatcher:
    """Indexes one block of benchmark items and matches texts against it within a task."""

    def __init__(
        self,
        items: list[tuple[int, bytes]],
        shingle_words: int,
        min_similarity: float,
        radius: int,
        edits: int,
    ):
        self._ids = [item_id for item_id, _ in items]
        self._words = _normalize_and_tokenize([text for _, text in items])
        self._lengths = self._words.counts()
        self._min_similarity = min_similarity

        def choose_radius(count: int) -> int:
            """Return the search radius, or 0 if losing a single shingle would put the item below the threshold."""
            return radius if (count - 1) / count >= min_similarity else 0

        # Shingle width -> shingle count -> (positions of the items of that size, their Hamming index).
        self._indexes: dict[int, dict[int, tuple[np.ndarray, HammingIndex]]] = {}
        self._shingles: dict[tuple[int, int], _ItemShingleFilter] = {}
        widths = np.array(
            [
                choose_shingle_width(n, shingle_words, min_similarity, edits)
                for n in self._lengths.tolist()
            ]
        )
        for width in set(widths.tolist()) - {0}:
            members = np.flatnonzero(widths == width)
            shingles, counts = (
                rolling_hashes(self._words.hashes(), width),
                self._lengths[members] - width + 1,
            )
            fingerprints = span_fingerprints(
                shingles, self._words.bounds[members], counts
            )
            self._indexes[width] = {
                count: (
                    members[counts == count],
                    HammingIndex(fingerprints[counts == count], choose_radius(count)),
                )
                for count in set(counts.tolist())
            }
            for count, (same_size_items, _) in self._indexes[width].items():
                rows = sliding_window_view(shingles, count)[
                    self._words.bounds[same_size_items]
                ]
                self._shingles[width, count] = _ItemShingleFilter(rows, min_similarity)

    def match(self, texts: pa.Array) -> pa.Array:
        """Verify the (start word, word count, item) candidates and return each text's best match per item."""
        words = _normalize_and_tokenize(texts.to_pylist())
        best = [{} for _ in range(len(texts))]
        hashes = words.hashes()
        for width in self._indexes:
            for start, length, item in chain(
                self._near_windows(hashes, width),
                self._near_texts(words, hashes, width),
            ):
                text_idx = words.bounds.searchsorted(start, "right") - 1
                best_similarity = (
                    best[text_idx][item][1] if item in best[text_idx] else 0
                )
                if start + length <= words.bounds[text_idx + 1] and best_similarity < 1:
                    item_words = self._words.spelled(
                        self._words.bounds[item], self._lengths[item]
                    )
                    similarity = _weighted_jaccard(
                        words.spelled(start, length), item_words, width
                    )
                    if (
                        similarity >= self._min_similarity
                        and similarity > best_similarity
                    ):
                        start_word = start - words.bounds[text_idx]
                        best[text_idx][item] = (
                            self._ids[item],
                            similarity,
                            start_word,
                            start_word + length,
                        )
        return pa.array(
            [list(matches.values()) for matches in best], pa.list_(_MATCH_ARROW_TYPE)
        )

    def _near_windows(
        self, hashes: np.ndarray, width: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the windows within the Hamming radius of an item of the same size, left to right for each item.

        Most hits are false positives, so windows that cannot share enough shingles with their item are pruned in bulk.
        """
        indexes = self._indexes[width]
        pending = defaultdict(list)
        shingles = rolling_hashes(hashes, width)
        step = max(_WINDOWS_PER_BATCH, *indexes)

        def search(count: int) -> Iterator[tuple[int, int, int]]:
            (items, index), (starts, fingerprints) = indexes[count], map(
                np.concatenate, zip(*pending.pop(count))
            )
            pairs = index.pairs(fingerprints)
            for batch in np.array_split(
                pairs, len(pairs) * count // _SHINGLES_AT_ONCE + 1
            ):
                start, member = starts[batch[:, 0]], batch[:, 1]
                for i in self._shingles[width, count].plausible(
                    sliding_window_view(shingles, count)[start], member
                ):
                    yield start[i], count + width - 1, items[member[i]]

        for offset in range(0, len(hashes), step):
            for count, fingerprints in window_fingerprints(
                shingles[offset : offset + step + max(indexes)], indexes
            ):
                if len(windows := indexes[count][1].in_reach(fingerprints[:step])):
                    pending[count].append((offset + windows, fingerprints[windows]))
                    if (
                        sum(len(starts) for starts, _ in pending[count])
                        >= _WINDOWS_PER_BATCH
                    ):
                        yield from search(count)
        for count in list(pending):
            yield from search(count)

    def _near_texts(
        self, words: TokenizedTexts, hashes: np.ndarray, width: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield whole texts within the Hamming radius of a longer item, if their lengths allow a match."""
        indexes = self._indexes[width]
        lengths = words.counts()
        short_texts = np.flatnonzero(
            (width <= lengths) & (lengths < max(indexes) + width - 1)
        )
        starts, lengths, counts = (
            words.bounds[short_texts],
            lengths[short_texts],
            lengths[short_texts] - width + 1,
        )
        shingles = rolling_hashes(hashes[ranges(starts, lengths)], width)
        fingerprints = span_fingerprints(shingles, lengths.cumsum() - lengths, counts)
        for count, (items, index) in indexes.items():
            texts = index.in_reach(fingerprints)
            if len(
                texts := texts[
                    (counts[texts] < count)
                    & (counts[texts] / count >= self._min_similarity)
                ]
            ):
                for i, member in index.search(fingerprints[texts]):
                    yield starts[texts[i]], lengths[texts[i]], items[member]
