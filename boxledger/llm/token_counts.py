"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a doubly linked list with one symbol per byte. A heap selects the adjacent pair with the lowest
merge rank until no mergeable pair remains; the token count is the initial symbol count minus the number of merges.
Words come from the tokenizer file's own normalizer and pre-tokenizer, so Unicode handling matches training exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from boxledger.llm.texts import compute_text_metrics

# Limits for each token count cache in a worker process: the number of entries and the length of a cached text.
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_LENGTH = 64
_CHUNK_BYTES = 1 << 22


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, the token count of each text under a byte-level BPE tokenizer in the `tokenizers` JSON format.

    No BOS or EOS token is added, and a special token that appears in a text counts as one token. Null or empty texts
    have 0 tokens. Texts and words are never truncated; a word of n bytes takes O(n log n) time. Invalid UTF-8 bytes
    are treated as U+FFFD. Rows are processed independently, so null IDs and duplicate rows need no special handling.
    Empty input returns an empty result, and an existing `n_tokens` column is overwritten. The tokenizer file is read
    only on the driver.
    """
    # Workers reuse broadcast values across tasks, so the caches stored here persist between tasks too.
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        {**read_vocabulary(tokenizer_file), "memory": ({}, {})}
    )

    def count_chunk_tokens(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(TokenCounter(**vocabulary.value).count_texts, chunks)

    return docs.withColumn(
        "n_tokens", compute_text_metrics(count_chunk_tokens, "long", _CHUNK_BYTES)
    )


def read_vocabulary(tokenizer_file: str) -> dict:
    """Read a tokenizer file and return `TokenCounter` keyword arguments as plain values. Token IDs are omitted."""
    config = json.loads(Path(tokenizer_file).read_text("utf-8"))
    model = config["model"]
    special_tokens = config["added_tokens"]
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in special_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer.")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "ranks": {tuple(pair): rank for rank, pair in enumerate(pairs)},
        "word_end": model.get("end_of_word_suffix") or "",
        "specials": [token["content"] for token in special_tokens],
        "front_end": json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        ),
    }


def count_merges(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Merge `symbols` in place, lowest rank first and leftmost on ties, and return the number of merges."""
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    # A single sentinel, reachable as both index n and index -1, terminates the list at both ends.
    symbols.append(None)
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols)))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        num_merges += 1
        if (rank := ranks.get((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks.get((merged, symbols[next_index[left]]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class TokenCounter:
    """Counts tokens within one task. `memory` holds two token count caches, for text segments and for words."""

    def __init__(
        self,
        ranks: Mapping,
        word_end: str,
        specials: list[str],
        front_end: str,
        memory: tuple[dict, dict],
    ):
        self._ranks, self._word_end = ranks, word_end
        self._specials = re.compile(
            "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or "(?!)"
        )
        tokenizer = tokenizers.Tokenizer.from_str(front_end)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._known_stretches, self._known_words = memory
        self._drops_white_space = [
            word for word, _ in self._split(self._normalize(" a b\t\n\v\f\r"))
        ] == ["a", "b"]

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text.

        If the tokenizer discards whitespace, texts are split on it and each distinct segment is tokenized only once.
        """
        if not self._drops_white_space:
            return pa.array(map(self._count_stretch, texts.to_pylist()), pa.int64())
        segments = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        encoded = segments.flatten().view(pa.large_binary()).dictionary_encode()
        get_cached_count = self._known_stretches.get
        distinct_segments = encoded.dictionary.to_pylist()
        counts = np.array(
            [
                get_cached_count(segment) or self._count_stretch(segment)
                for segment in distinct_segments
            ],
            np.int64,
        )
        cumulative_counts = np.concatenate(
            [[0], counts[encoded.indices.to_numpy()].cumsum()]
        )
        return pa.array(np.diff(cumulative_counts[segments.offsets.to_numpy()]))

    def _count_stretch(self, segment: bytes) -> int:
        parts = self._specials.split(segment.decode(errors="replace"))
        count = len(parts) - 1
        for part in parts:
            for word, _ in self._split(self._normalize(part)):
                count += self._known_words.get(word) or self._count_word(word)
        return _cache_count(self._known_stretches, segment, count)

    def _count_word(self, word: str) -> int:
        num_merges = count_merges([*word[:-1], word[-1:] + self._word_end], self._ranks)
        return _cache_count(self._known_words, word, len(word) - num_merges)


def _cache_count(cache: dict, text: str | bytes, count: int) -> int:
    if len(text) <= _MAX_CACHE_KEY_LENGTH:
        if len(cache) >= _MAX_CACHE_ENTRIES:
            cache.clear()
        cache[text] = count
    return count
