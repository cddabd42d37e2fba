"""Helpers for passing whole texts to Arrow UDFs in small chunks and tokenizing them into words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from boxledger.llm.arrays import iter_chunk_slices, mix_bits

WHITESPACE = b" \t\n\v\f\r"
ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Small enough for the arrays derived from one chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_MULTI_SPACE_PATTERN = re.compile(b"   *")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, with nulls replaced by empty bytes."""
    return F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))


def compute_text_metrics(
    metric_fn: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a column from `text` with a map-side Arrow UDF, so that no text is shuffled and no join is needed.

    `metric_fn` is called once per task. It takes chunks of texts as binary arrays and returns one value per text.
    """

    def measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from metric_fn(
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch, chunk_bytes)
        )

    return F.arrow_udf(measure_batches, return_type)(text_bytes())


class TokenizedTexts:
    """Texts split into words. Word k is `data[starts[k]:ends[k]]`, and text t spans words `bounds[t]:bounds[t + 1]`.

    All separators are replaced by spaces in `data`. With `single_spaced`, runs of spaces in a text collapse to one.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        single_spaced: bool = False,
    ):
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        texts = [text.translate(translation_table) for text in texts]
        if single_spaced:
            texts = [_MULTI_SPACE_PATTERN.sub(b" ", text) for text in texts]
        # The padding lets `hashes` read 16 bytes from the start of any word.
        self.data = b" ".join([b"", *texts, b" " * 16])
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def spelled(self, start: int, count: int) -> list[bytes]:
        """Return `count` consecutive words beginning at word index `start`. `count` must be at least 1."""
        return self.data[self.starts[start] : self.ends[start + count - 1]].split()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        hashes = uint64_view[self.starts] & masks.take(lengths, mode="clip")
        over_8_bytes = np.flatnonzero(lengths > 8)
        tails = uint64_view[self.starts[over_8_bytes] + 8] & masks.take(
            lengths[over_8_bytes] - 8, mode="clip"
        )
        hashes[over_8_bytes] += mix_bits(tails)
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.ends[over_16_bytes].tolist()
        )
        hashes[over_16_bytes] = np.fromiter(
            (xxhash.xxh64_intdigest(self.data[start:end]) for start, end in spans),
            np.uint64,
        )
        return mix_bits(hashes)
