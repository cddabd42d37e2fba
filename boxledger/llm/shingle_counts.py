"""Compute each document's shingle set and each shingle's document frequency.

A corpus has about as many shingles as words, and most occur only once. One row per shingle would take more space than
the text itself, so each task packs them into binary packets, one per hash bucket, at just over four bytes per shingle.
Shingles repeated within a task are pre-aggregated and shuffled once with a count, so common phrases do not cause skew.

Counting uses only the leading bits of a hash, its `key`. Key collisions overestimate the frequency of about one shingle
in several thousand, but never underestimate it: a shingle with a count of one appears in no other document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boxledger.frames import get_shuffle_partitions
from boxledger.llm.arrays import (
    batch_by_size,
    iter_chunk_slices,
    ranges,
    run_start_mask,
    rolling_hashes,
)
from boxledger.llm.texts import (
    CHUNK_BYTES,
    TokenizedTexts,
    compute_text_metrics,
    text_bytes,
)
from boxledger.workspace import materialize, release

# Width of a shingle hash. The remaining high bits are reserved for the shingle's frequency class.
HASH_BITS = 57
_KEY_BITS_IN_BUCKET = 32
_TEXT_BYTES_PER_BUCKET = 16 << 20
_BYTES_PER_BATCH = 6 << 20

# Each step emits two row types in one schema; columns that belong to the other type are null.
_SETS_AND_PACKETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "set_id": pa.binary(),
        "n_shingles": pa.int64(),
        "shared": pa.int64(),
    }
    | {
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "owners": pa.binary(),
        "counts": pa.binary(),
    }
)
_SHINGLE_COUNTS_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "frequency": pa.int64(),
        "owner": pa.int64(),
        "shared": pa.int64(),
    }
)


class ShingleSets(NamedTuple):
    """Concatenated shingle sets of several documents. `hashes` holds `sizes[k]` sorted values for document k."""

    hashes: np.ndarray
    sizes: np.ndarray

    def set_ids(self) -> pa.Array:
        """Return a 128-bit digest of each set, or null for an empty set so that it never matches another."""
        sets = np.split(self.hashes, self.sizes.cumsum()[:-1])
        return pa.array(
            [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ],
            pa.binary(),
        )


@dataclass(frozen=True)
class ShingleCounts:
    """The result of `count_shingles`.

    Attributes:
        members: (doc_id, set_id, n_shingles) for every input row.
        frequencies: (key, frequency) for every key that occurs more than once.
        shared: (owner, shared), the number of shingles per `owner_id` whose key occurs more than once.
    """

    members: DataFrame
    frequencies: DataFrame
    shared: DataFrame
    bucket_bits: int

    def key_of(self, shingle: Column) -> Column:
        return F.shiftright(shingle, HASH_BITS - _KEY_BITS_IN_BUCKET - self.bucket_bits)


def owner_id() -> Column:
    """Return the grouping key for a row's shared shingle count. Duplicate IDs can only overestimate the count."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))


def count_shingles(docs: DataFrame, shingle_words: int) -> ShingleCounts:
    """Count shingles across all documents without shuffling the text."""
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    total_bytes = texts.select(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = max(
        total_bytes // _TEXT_BYTES_PER_BUCKET,
        4 * get_shuffle_partitions(docs.sparkSession),
    )
    bucket_bits = min(num_buckets.bit_length(), HASH_BITS - _KEY_BITS_IN_BUCKET)

    # Map-side aggregation depends on row order. Materialize it first so that task retries cannot mix two orderings.
    pack_keys = partial(
        _pack_shingle_keys, shingle_words=shingle_words, bucket_bits=bucket_bits
    )
    packed = materialize(
        texts.mapInArrow(pack_keys, from_arrow_schema(_SETS_AND_PACKETS_SCHEMA))
    )
    members = materialize(
        packed.where("bucket IS NULL").select(
            "doc_id", "set_id", "n_shingles", "shared"
        )
    )
    packets = packed.where("bucket IS NOT NULL").select(
        "bucket", "keys", "owners", "counts"
    )
    packets_by_bucket = packets.repartition(
        get_shuffle_partitions(docs.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    counts = materialize(
        packets_by_bucket.mapInArrow(
            _count_packed_keys, from_arrow_schema(_SHINGLE_COUNTS_SCHEMA)
        )
    )
    release(packed)

    shared_counts = (
        counts.select("owner", "shared")
        .union(members.select(owner_id(), "shared"))
        .where("shared > 0")
    )
    return ShingleCounts(
        members.drop("shared"),
        counts.where("key IS NOT NULL").select("key", "frequency"),
        shared_counts.groupBy("owner").agg(F.sum("shared").alias("shared")),
        bucket_bits,
    )


def shingle_set(shingle_words: int) -> Column:
    """Return a struct column with the `set_id` and hashed `shingles` of `text`.

    The text is split on ASCII whitespace, and A-Z are lowercased. A shingle is `shingle_words` consecutive words, or
    all the words if the text is shorter.
    """

    def compute_shingles(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in (_build_shingle_sets(texts, shingle_words) for texts in chunks):
            shingles = pa.ListArray.from_arrays(
                np.append(0, sets.sizes.cumsum()), sets.hashes
            )
            yield pa.StructArray.from_arrays(
                [sets.set_ids(), shingles], ["set_id", "shingles"]
            )

    return compute_text_metrics(compute_shingles, "set_id binary, shingles array<long>")


def _build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    words = TokenizedTexts([text.lower() for text in texts.to_pylist()])
    word_counts = words.counts()
    # Zero-pad after each text so that a text shorter than `width` still produces one shingle.
    offsets = words.bounds[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(words.bounds[-1] + len(texts) * width, np.uint64)
    padded[ranges(offsets, word_counts)] = words.hashes() + (
        words.ends - words.starts
    ).astype(np.uint64)

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    hashes = (
        rolling_hashes(padded, width)[ranges(offsets, shingle_counts)]
        >> (64 - HASH_BITS)
    ).view(np.int64)
    for text_hashes in np.split(hashes, shingle_counts.cumsum()[:-1]):
        text_hashes.sort()
    text_indices = np.arange(len(texts)).repeat(shingle_counts)
    is_first = run_start_mask(text_indices, hashes)
    return ShingleSets(
        hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))
    )


def _pack_shingle_keys(
    batches: Iterator[pa.RecordBatch], shingle_words: int, bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per document and one packet per bucket for each size-bounded batch of documents.

    A packet holds the keys that occur once in the batch, with their `owners`, then the repeated keys, with `counts`.
    """
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], CHUNK_BYTES)
    )
    for chunk_group in batch_by_size(
        chunks, _BYTES_PER_BATCH, lambda docs: docs.nbytes
    ):
        doc_ids = pa.concat_arrays([docs["doc_id"] for docs in chunk_group])
        sets = ShingleSets(
            *map(
                np.concatenate,
                zip(
                    *(
                        _build_shingle_sets(docs["text"], shingle_words)
                        for docs in chunk_group
                    )
                ),
            )
        )
        keys = sets.hashes >> (HASH_BITS - _KEY_BITS_IN_BUCKET - bucket_bits)
        row_indices = np.arange(len(sets.sizes)).repeat(sets.sizes)
        distinct_keys, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        singleton_indices = np.flatnonzero(counts[inverse] == 1)
        shared_counts = sets.sizes - np.bincount(
            row_indices[singleton_indices], minlength=len(sets.sizes)
        )
        yield _build_record_batch(
            _SETS_AND_PACKETS_SCHEMA,
            doc_id=doc_ids,
            set_id=sets.set_ids(),
            n_shingles=sets.sizes,
            shared=shared_counts,
        )

        # Preserve row order within each bucket so that the delta-encoded IDs compress well.
        singleton_indices = (
            np.sort(
                keys[singleton_indices] >> _KEY_BITS_IN_BUCKET << 32 | singleton_indices
            )
            & 0xFFFFFFFF
        )
        owner_ids = doc_ids.fill_null(0).to_numpy()[row_indices[singleton_indices]]
        buckets = np.unique(distinct_keys >> _KEY_BITS_IN_BUCKET)
        singletons = _split_by_bucket(buckets, keys[singleton_indices], owner_ids)
        repeats = _split_by_bucket(
            buckets, distinct_keys[counts > 1], counts[counts > 1].astype(np.uint32)
        )
        yield _build_record_batch(
            _SETS_AND_PACKETS_SCHEMA,
            bucket=buckets,
            keys=[
                singleton_keys + repeat_keys
                for (singleton_keys, _), (repeat_keys, _) in zip(singletons, repeats)
            ],
            owners=[zlib.compress(np.diff(ids, prepend=0), 1) for _, ids in singletons],
            counts=[repeat_counts.tobytes() for _, repeat_counts in repeats],
        )


def _split_by_bucket(
    buckets: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> list[tuple[bytes, np.ndarray]]:
    """Return (low 32 bits of the keys, values) for each bucket. `keys` must be sorted by bucket."""
    bounds = [
        *np.searchsorted(keys >> _KEY_BITS_IN_BUCKET, buckets).tolist(),
        len(keys),
    ]
    low_bits = keys.astype(np.uint32)
    return [
        (low_bits[start:end].tobytes(), values[start:end])
        for start, end in zip(bounds, bounds[1:])
    ]


def _count_packed_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packets = (
        packet
        for batch in batches
        for packet in zip(*(column.to_pylist() for column in batch.columns))
    )
    for bucket, bucket_packets in groupby(packets, itemgetter(0)):
        _, keys, owner_ids, counts = zip(*bucket_packets)
        owner_ids = np.concatenate(
            [
                np.frombuffer(zlib.decompress(deltas), np.int64).cumsum()
                for deltas in owner_ids
            ]
        )
        section_sizes = (
            np.array(
                [
                    (len(key_bytes) - len(count_bytes), len(count_bytes))
                    for key_bytes, count_bytes in zip(keys, counts)
                ]
            )
            // 4
        )
        is_singleton = np.tile([True, False], len(keys)).repeat(section_sizes.ravel())
        weights = np.ones(len(is_singleton))
        weights[~is_singleton] = np.frombuffer(b"".join(counts), np.uint32)

        distinct_keys, inverse = np.unique(
            np.frombuffer(b"".join(keys), np.uint32), return_inverse=True
        )
        frequency = np.bincount(inverse, weights).astype(np.int64)
        shared_keys = bucket << _KEY_BITS_IN_BUCKET | distinct_keys[
            frequency > 1
        ].astype(np.int64)
        yield _build_record_batch(
            _SHINGLE_COUNTS_SCHEMA, key=shared_keys, frequency=frequency[frequency > 1]
        )
        shared_owner_ids, shared_counts = np.unique(
            owner_ids[frequency[inverse[is_singleton]] > 1], return_counts=True
        )
        yield _build_record_batch(
            _SHINGLE_COUNTS_SCHEMA, owner=shared_owner_ids, shared=shared_counts
        )


def _build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )
