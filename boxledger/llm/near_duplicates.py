"""Near-duplicate detection using SimHash (Charikar, 2002), with candidates from Golay-code fuzzy hashing.

Texts are fingerprinted in the scan stage. Distinct fingerprints are bucketed by `golay.fuzzy_keys`, candidate pairs are
verified by Hamming distance, and the resulting edges are grouped into connected components. No matching pair is missed.

Exact duplicates collapse to one fingerprint before the search. Large buckets are split into blocks that are joined
pairwise across many tasks, and each task emits only a spanning forest of its edges, so no step outputs all pairs of a
group. Two unrelated fingerprints share a bucket about once in 15,000 pairs, which costs one XOR and produces no row.

Buckets too large even for blocks are re-keyed by midpoint: for a distance of four, the 2,081 values within two bits of
each fingerprint. This fallback is also exact, and bounds the work per fingerprint regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.frames import get_shuffle_partitions, union_all
from boxledger.llm import golay
from boxledger.llm.arrays import bit_flip_masks, ranges, spanning_forest
from boxledger.llm.columns import unused_column_name
from boxledger.llm.texts import TokenizedTexts, compute_text_metrics
from boxledger.operators.components import connected_components
from boxledger.operators.screening import split_by_prefilter
from boxledger.workspace import materialize, materialize_with_metrics, release

# Approximate number of fingerprints collected into one row. Larger buckets are split into several such blocks.
BLOCK_SIZE = 4096
# Above this many blocks per bucket, pairwise comparison costs more than enumerating each fingerprint's midpoints.
MAX_BLOCKS = 128
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_FINGERPRINTS_PER_BATCH = 1 << 10
_COMPARISONS_PER_BATCH = 1 << 18


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return doc_id, fingerprint (see `simhash`) and component_id for each input row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id` is the smallest id
    in the connected component. Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows
    are preserved. Rows with a null id are included but never supply the component id. Other columns are ignored. Empty
    input returns an empty result.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    min_ids = _min_id_per_component(
        fingerprints.select("fingerprint", F.col("doc_id").alias("first")),
        max_distance,
        block_size,
    )
    return fingerprints.join(min_ids, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Null ids sort last. Ties on id are broken by text hash, and rows with the same id and text are deduplicated to one.
    Null and empty texts form a single group. Empty input returns an empty result.
    """
    doc_id = F.col("doc_id")
    row_key = F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text_hash")
    )
    fingerprints = materialize(
        docs.select(simhash(shingle_words).alias("fingerprint"), row_key.alias("first"))
    )
    canonical_keys = _min_id_per_component(
        fingerprints, max_distance, block_size
    ).selectExpr("first", "0 AS copies")
    grouped = (
        fingerprints.selectExpr("first", "1 AS copies")
        .union(canonical_keys)
        .groupBy("first")
    )
    key_stats = grouped.agg(
        F.sum("copies").alias("copies"), (F.min("copies") == 0).alias("stays")
    )
    affected_keys = materialize(key_stats.where("copies > 1 OR NOT stays"))
    # Only dropped or duplicated rows, plus a few prefilter false positives, are shuffled.
    candidates_df, unaffected_df = split_by_prefilter(
        docs, doc_id, affected_keys, F.col("first.doc_id")
    )
    # Deduplicate before the join so each task shuffles at most one copy of a row. Casting the row key to string gives
    # it the same type on both sides, which lets the join reuse that shuffle.
    key_col = unused_column_name(docs)
    deduplicated_df = candidates_df.withColumn(
        key_col, row_key.cast("string")
    ).dropDuplicates([key_col])
    keys_to_drop = affected_keys.where("NOT stays").selectExpr(
        f"string(first) AS {key_col}", f"true AS {key_col}goes"
    )
    retained_df = (
        deduplicated_df.join(keys_to_drop, key_col, "left")
        .where(F.isnull(f"{key_col}goes"))
        .drop(key_col, f"{key_col}goes")
    )
    return unaffected_df.union(retained_df)


def simhash(shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of `text`: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` consecutive words joined by
    spaces, or all words of a shorter text. Shingles are weighted by frequency.
    """
    return compute_text_metrics(
        partial(map, partial(_fingerprints, shingle_words=shingle_words)), "long"
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int = BLOCK_SIZE,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return edges (one, other) that transitively connect all distinct `fingerprint` values within `max_distance`."""
    keyed_df = _with_blocking_keys(
        fingerprints, partial(golay.fuzzy_keys, max_distance=max_distance)
    )
    block_counts = keyed_df.groupBy("key").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    large_buckets, metrics = materialize_with_metrics(
        block_counts.where("blocks > 1"), blocks=F.max("blocks")
    )
    keyed_df = keyed_df.join(large_buckets, "key", "left")
    is_oversized = F.coalesce(F.col("blocks") > max_blocks, F.lit(False))

    # `block` is null for buckets that are not split.
    grouped = keyed_df.where(~is_oversized).groupBy(
        "key", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block")
    )
    members = F.collect_list("fingerprint").alias("ones")
    blocks = materialize(
        grouped.agg(members).where("size(ones) > 1 OR block IS NOT NULL")
    )
    replicated_blocks = blocks.where("block > 0").select(
        "key", "ones", F.expr("explode(sequence(0, block - 1))").alias("block")
    )
    block_pairs = replicated_blocks.join(
        blocks.withColumnRenamed("ones", "others").hint("merge"), ["key", "block"]
    )
    # Block pairs are small but CPU-intensive, so distribute them evenly instead of sizing partitions by bytes.
    tiles = [
        blocks,
        block_pairs.repartition(
            get_shuffle_partitions(blocks.sparkSession), "ones", "others"
        ),
    ]
    if (metrics["blocks"] or 0) > max_blocks:
        oversized_df = keyed_df.where(is_oversized).select("fingerprint").distinct()
        midpoints = _with_blocking_keys(
            oversized_df,
            partial(
                _bit_flip_variants, flips=bit_flip_masks(64, (max_distance + 1) // 2)
            ),
        )
        tiles.append(midpoints.groupBy("key").agg(members).where("size(ones) > 1"))

    tiles = union_all(tiles).select(
        "ones", F.coalesce("others", "ones").alias("others")
    )
    # A spanning forest depends on row order, so materialize before any shuffle to keep retries from mixing forests.
    forests = materialize(
        tiles.mapInArrow(
            partial(_verify_candidates, max_distance=max_distance),
            "one long, other long",
        )
    )
    release(large_buckets, blocks)
    return forests.distinct()


def _min_id_per_component(
    df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return (fingerprint, first) per distinct fingerprint, where `first` is the minimum over its component."""
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("first").alias("first"))
    )
    components = connected_components(
        link_fingerprints(distinct_df, max_distance, block_size)
    )
    linked_df = materialize(
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    component_min_ids = materialize(
        linked_df.groupBy("component").agg(F.min("first").alias("reached"))
    )
    fingerprint_min_ids = linked_df.join(component_min_ids, "component").select(
        "fingerprint", "reached"
    )
    joined_df = distinct_df.join(fingerprint_min_ids, "fingerprint", "left")
    return materialize(
        joined_df.select("fingerprint", F.coalesce("reached", "first").alias("first"))
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(
        [text.lower() for text in texts.to_pylist()], single_spaced=True
    )
    word_counts = words.counts()
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingle_starts = ranges(words.bounds[:-1], shingle_counts)
    text_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    data, hash_fn = words.data, xxhash.xxh64_intdigest

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        first_word = shingle_starts[offset : offset + _SHINGLES_PER_BATCH]
        batch_text_ids = text_ids[offset : offset + _SHINGLES_PER_BATCH]
        last_word = (
            first_word + np.minimum(word_counts[batch_text_ids], shingle_words) - 1
        )
        spans = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
        hashes = np.array(
            [hash_fn(data[start:end], _HASH_SEED) for start, end in spans], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        unique_text_ids, starts = np.unique(batch_text_ids, return_index=True)
        for text_id, text_bits in zip(unique_text_ids, np.split(bits, starts[1:])):
            bit_counts[text_id] += text_bits.sum(axis=0, dtype=np.int32)
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _with_blocking_keys(
    fingerprints: DataFrame,
    key_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
                values = (
                    batch["fingerprint"]
                    .slice(offset, _FINGERPRINTS_PER_BATCH)
                    .to_numpy()
                )
                row_indices, keys = key_fn(values)
                yield pa.record_batch(
                    {"key": keys.astype(np.int64), "fingerprint": values[row_indices]}
                )

    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    repartitioned_df = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    return repartitioned_df.mapInArrow(generate_keys, "key long, fingerprint long")


def _bit_flip_variants(
    fingerprints: np.ndarray, flips: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.arange(len(fingerprints)).repeat(len(flips)),
        (fingerprints[:, None] ^ flips).ravel(),
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, buffer_size = [], 0
    for batch in batches:
        for edges in _find_close_pairs(batch["ones"], batch["others"], max_distance):
            edge_buffer.append(edges)
            buffer_size += edges.shape[1] + 1
            if buffer_size >= _COMPARISONS_PER_BATCH:
                yield spanning_forest(np.hstack(edge_buffer))
                edge_buffer, buffer_size = [], 0
    if edge_buffer:
        yield spanning_forest(np.hstack(edge_buffer))


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs within `max_distance` from corresponding `left` and `right` lists, batching tiles of equal width."""
    widths = right.value_lengths().to_numpy()
    for width in np.unique(widths):
        tile_indices = np.flatnonzero(widths == width)
        right_matrix = right.take(tile_indices).flatten().to_numpy().reshape(-1, width)
        left_lists = left.take(tile_indices)
        left_values = left_lists.flatten().to_numpy()
        parent_indices = left_lists.value_parent_indices().to_numpy()
        batch_size = max(_COMPARISONS_PER_BATCH // width, 1)
        for offset in range(0, len(left_values), batch_size):
            left_batch = left_values[offset : offset + batch_size]
            diff_bits = (
                left_batch[:, None]
                ^ right_matrix[parent_indices[offset : offset + batch_size]]
            )
            distances = np.bitwise_count(diff_bits.view(np.uint64))
            row, column = np.divmod(
                np.flatnonzero((distances <= max_distance) & (distances > 0)), width
            )
            yield np.stack([left_batch[row], left_batch[row] ^ diff_bits[row, column]])
