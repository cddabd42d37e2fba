"""Exact substring deduplication: remove long strings that occur earlier in the corpus, using a sparse suffix array.

Identical texts are indexed once, under their smallest id. The array is partitioned by the hash of each suffix's leading
bytes, which is the `key` of a piece (see `pieces`):

1. Only the keys are sorted at first. A piece with a unique key contains no repeats, so its bytes are never shuffled.
2. The remaining pieces are extracted and suffix-sorted (see `suffix_sort`), first map-side, which handles repeats
   within a document and runs of one word, and then with all pieces that share their key.
3. The spans of repeated windows are joined back to their documents and removed from the text.

A hot key is split into parts of bounded size, which are sorted in different tasks. The first occurrence of each window
in a part is then sorted again, keyed by all its bytes, and is compared with at most one copy from each other part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.frames import has_rows, get_shuffle_partitions
from boxledger.llm.arrays import iter_chunk_slices, run_bounds, run_start_mask, mix_bits
from boxledger.llm.pieces import (
    PieceBounds,
    PieceSplitter,
    extract_piece_bytes,
    repeated_window_mask,
)
from boxledger.llm.texts import text_bytes
from boxledger.operators.ordering import number_rows

PIECES_PER_PART = 2048
_CHUNK_BYTES = 1 << 20
_SEGMENT_BYTES = 1 << 18
_KEYS_PER_BATCH = 1 << 18
_PIECES_PER_BATCH = 1 << 13

# Pieces and finished spans share one schema, so that each sort runs once. `extent` is a piece's lead or a span's length,
# and `bytes` is null for spans. `part` is 0 when the key is not split, so all its pieces are sorted together.
_FINDINGS_SCHEMA = (
    "key long, part int, doc_id long, start int, extent int, bytes binary"
)
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, pieces_per_part: int = PIECES_PER_PART
) -> DataFrame:
    """Return one row per document: doc_id, n_bytes, removed (maximal byte spans, end exclusive) and kept (the rest).

    A byte is removed if it is covered by a substring of `min_bytes` that also occurs earlier: in a document with a
    smaller id, or at a lower offset in the same one. Substrings may overlap, are matched against the original input and
    never cross documents. `kept` is binary, since a span can end inside a multi-byte character.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Rows with the same id and
    text are deduplicated. Different texts with the same id are separate documents, ordered by their bytes, and null ids
    sort last. Other columns are ignored, and empty input gives an empty result.
    """
    if min_bytes < 1 or pieces_per_part < 1:
        raise ValueError("min_bytes and pieces_per_part must be positive.")
    rows = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    if not has_rows(
        rows.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    ):
        return _remove_in_id_order(rows, min_bytes, pieces_per_part)
    numbered = number_rows(
        rows.distinct(), [F.asc_nulls_last("doc_id"), "text"], "number"
    )
    cleaned = _remove_in_id_order(
        numbered.selectExpr("number AS doc_id", "text"), min_bytes, pieces_per_part
    )
    return (
        cleaned.withColumnRenamed("doc_id", "number")
        .join(numbered.drop("text"), "number")
        .select(cleaned.columns)
    )


def _remove_in_id_order(
    rows: DataFrame, min_bytes: int, pieces_per_part: int
) -> DataFrame:
    """Implement `remove_repeats` for rows of (doc_id, text as bytes) with unique, non-null ids."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Every use of the texts reuses this shuffle, and everything joined to them is co-partitioned by doc_id.
    texts = rows.groupBy("doc_id").agg(F.max("text").alias("text"))

    def collect_and_join_to_texts(
        df: DataFrame, output_column: str, *fields: str
    ) -> DataFrame:
        return texts.join(
            df.groupBy("doc_id").agg(
                F.collect_list(F.struct(*fields)).alias(output_column)
            ),
            "doc_id",
            "left",
        )

    originals = texts.groupBy(F.sha2("text", 256)).agg(F.min("doc_id").alias("doc_id"))
    originals = originals.select(
        "doc_id", F.lit(True).alias("is_original")
    ).repartition(num_partitions, "doc_id")
    texts_to_index = texts.join(originals, "doc_id", "left").selectExpr(
        "doc_id", "if(is_original, text, X'') AS text"
    )
    keys = texts_to_index.mapInArrow(
        partial(_emit_piece_keys, window=min_bytes), "key long, doc_id long, number int"
    )
    keys = keys.repartitionByRange(num_partitions, *keys.columns).sortWithinPartitions(
        *keys.columns
    )
    filter_candidates = partial(_filter_duplicate_keys, pieces_per_part=pieces_per_part)
    candidates = keys.mapInArrow(filter_candidates, "doc_id long, number int, part int")

    # Pack the candidate piece numbers into 64-bit bitmaps before joining them back to their texts.
    bitmaps = candidates.repartition(num_partitions, "doc_id").groupBy(
        "doc_id", "part", F.expr("number & -64").alias("first")
    )
    bitmaps = bitmaps.agg(F.expr("bit_or(shiftleft(1L, number & 63))").alias("bits"))
    texts_with_bitmaps = collect_and_join_to_texts(
        bitmaps, "wanted", "part", "first", "bits"
    )
    findings = texts_with_bitmaps.mapInArrow(
        partial(_extract_and_deduplicate_pieces, window=min_bytes), _FINDINGS_SCHEMA
    )
    for _ in ("by anchor", "by whole window"):
        sorted_findings = findings.repartition(
            num_partitions, "key", "part"
        ).sortWithinPartitions("key", "part", "doc_id", "start")
        findings = sorted_findings.mapInArrow(
            partial(_find_repeats_by_key, window=min_bytes), _FINDINGS_SCHEMA
        )

    texts_with_spans = collect_and_join_to_texts(
        findings.repartition(num_partitions, "doc_id"), "spans", "start", "extent"
    )
    texts_with_spans = texts_with_spans.join(originals, "doc_id", "left")
    is_exact_duplicate = F.isnull("is_original") & (F.length("text") >= min_bytes)
    full_text_span = F.expr("array(struct(0 AS start, length(text) AS extent))")
    spans = F.when(is_exact_duplicate, full_text_span).otherwise(F.col("spans"))
    return texts_with_spans.select("doc_id", "text", spans.alias("spans")).mapInArrow(
        _remove_spans, _CLEANED_SCHEMA
    )


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    )


def _iter_segments(docs: pa.RecordBatch, window: int) -> Iterator[tuple[int, pa.Array]]:
    """Yield (offset, slice of each text) for bounded segments that overlap so that each window is in exactly one.

    A piece's number is its segment's offset plus its index within the segment.
    """
    for offset in range(
        0, pc.max(pc.binary_length(docs["text"])).as_py(), _SEGMENT_BYTES
    ):
        yield offset, pc.binary_slice(
            docs["text"], offset, offset + _SEGMENT_BYTES + window - 1
        )


def _emit_piece_keys(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    splitter = PieceSplitter(window)
    for docs in _iter_text_chunks(batches):
        for offset, texts in _iter_segments(docs, window):
            bounds = splitter.cut(texts)
            piece_numbers = (offset + bounds.numbers()).astype(np.int32)
            yield pa.record_batch(
                {
                    "key": bounds.key,
                    "doc_id": docs["doc_id"].take(bounds.text),
                    "number": piece_numbers,
                }
            )


def _filter_duplicate_keys(
    batches: Iterator[pa.RecordBatch], pieces_per_part: int
) -> Iterator[pa.RecordBatch]:
    """Keep the pieces with duplicate keys, and derive an id for each part of a split key from its first piece.

    The first and last keys of a batch may continue in another batch or partition, so they are treated as split.
    """
    for batch in _rebatch(batches, _KEYS_PER_BATCH):
        key, doc_id, number = (column.to_numpy() for column in batch.columns)
        run_start, run_end = run_bounds(key)
        is_split = (
            (run_start == 0)
            | (run_end == len(key))
            | (run_end - run_start > pieces_per_part)
        )
        keep_idx = np.flatnonzero(is_split | (run_end - run_start > 1))
        part_start = keep_idx - (keep_idx - run_start[keep_idx]) % pieces_per_part
        part_hash = mix_bits(
            mix_bits(doc_id[part_start].view(np.uint64))
            + number[part_start].astype(np.uint64)
        )
        part_id = part_hash.astype(np.int32) | 1
        yield pa.record_batch(
            {
                "doc_id": doc_id[keep_idx],
                "number": number[keep_idx],
                "part": part_id * is_split[keep_idx],
            }
        )


def _rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _extract_and_deduplicate_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the candidate pieces. If all of a piece's windows are repeats within its batch, shuffle only its span."""
    splitter = PieceSplitter(window)
    for docs in _iter_text_chunks(
        batch.filter(batch["wanted"].is_valid()) for batch in batches
    ):
        for offset, texts in _iter_segments(docs, window):
            for pieces in _extract_candidate_pieces(
                docs, offset, texts, splitter.cut(texts)
            ):
                pieces = pieces.sort_by(
                    [(name, "ascending") for name in ("key", "doc_id", "start")]
                )
                repeat_mask = _find_repeated_windows(
                    pieces, pieces["key"].to_numpy(), window
                )
                is_unresolved = _first_occurrence_mask(pieces, repeat_mask).any(axis=1)
                yield pieces.filter(is_unresolved)
                yield _build_repeated_spans(
                    pieces.filter(~is_unresolved), repeat_mask[~is_unresolved]
                )


def _extract_candidate_pieces(
    docs: pa.RecordBatch, offset: int, texts: pa.Array, all_bounds: PieceBounds
) -> Iterator[pa.RecordBatch]:
    part, base_number, bitmaps = (
        column.to_numpy() for column in docs["wanted"].flatten().flatten()
    )
    text_idx = np.repeat(
        np.arange(len(docs)), docs["wanted"].value_lengths().to_numpy()
    )
    in_segment = np.flatnonzero(
        (offset <= base_number) & (base_number < offset + _SEGMENT_BYTES)
    )
    bitmap_idx, bit = np.divmod(
        np.flatnonzero(
            np.unpackbits(bitmaps[in_segment].view(np.uint8), bitorder="little")
        ),
        64,
    )
    bitmap_idx = in_segment[bitmap_idx]
    piece_idx = (
        np.searchsorted(all_bounds.text, text_idx[bitmap_idx])
        + base_number[bitmap_idx]
        - offset
        + bit
    )
    sort_order = np.argsort(piece_idx)
    for batch_start in range(0, len(piece_idx), _PIECES_PER_BATCH):
        batch_idx = sort_order[batch_start : batch_start + _PIECES_PER_BATCH]
        bounds = all_bounds.take(piece_idx[batch_idx])
        doc_id = docs["doc_id"].take(bounds.text)
        yield _build_findings_batch(
            bounds.key,
            part[bitmap_idx[batch_idx]],
            doc_id,
            offset + bounds.start,
            bounds.lead,
            extract_piece_bytes(texts, bounds),
        )


def _find_repeats_by_key(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Convert sorted pieces into spans of repeated bytes.

    A batch's last group may continue in the next batch, so its pieces that contain a first occurrence are carried over.
    """
    carryover, carryover_mask = [], None
    for batch in batches:
        yield batch.filter(batch["bytes"].is_null())
        pieces = pa.concat_batches(
            [*carryover, batch.filter(batch["bytes"].is_valid())]
        )
        if not len(pieces):
            continue
        group_ids = np.cumsum(
            run_start_mask(pieces["key"].to_numpy(), pieces["part"].to_numpy())
        )
        repeat_mask = _find_repeated_windows(pieces, group_ids, window)
        first_mask = _first_occurrence_mask(pieces, repeat_mask)
        is_carried_over = (group_ids == group_ids[-1]) & first_mask.any(axis=1)
        yield _build_repeated_spans(pieces, repeat_mask)
        yield from _explode_windows(pieces, first_mask & ~is_carried_over[:, None])
        carryover = [pieces.filter(is_carried_over)]
        carryover_mask = first_mask[is_carried_over]
    for pieces in carryover:
        yield from _explode_windows(pieces, carryover_mask)


def _find_repeated_windows(
    pieces: pa.RecordBatch, group_ids: np.ndarray, window: int
) -> np.ndarray:
    return repeated_window_mask(
        pieces["bytes"], pieces["extent"].to_numpy(), group_ids, window
    )


def _first_occurrence_mask(
    pieces: pa.RecordBatch, repeat_mask: np.ndarray
) -> np.ndarray:
    window = repeat_mask.shape[1]
    return (
        np.arange(window)
        <= pc.binary_length(pieces["bytes"]).to_numpy()[:, None] - window
    ) & ~repeat_mask


def _explode_windows(
    pieces: pa.RecordBatch, first_mask: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit each selected window of a split key as a separate piece, keyed by the hash of all its bytes."""
    window = first_mask.shape[1]
    flat_idx = np.flatnonzero(first_mask & (pieces["part"].to_numpy() != 0)[:, None])
    for offset in range(0, len(flat_idx), _PIECES_PER_BATCH):
        piece_idx, window_start = np.divmod(
            flat_idx[offset : offset + _PIECES_PER_BATCH], window
        )
        zeros = np.zeros_like(piece_idx)
        contents = extract_piece_bytes(
            pieces["bytes"],
            PieceBounds(zeros, piece_idx, window_start, window_start + window, zeros),
        )
        keys = np.fromiter(
            map(xxhash.xxh64_intdigest, contents.to_pylist()), np.uint64
        ).view(np.int64)
        doc_id = pieces["doc_id"].to_numpy()[piece_idx]
        start = pieces["start"].to_numpy()[piece_idx] + window_start
        yield _build_findings_batch(keys, zeros, doc_id, start, zeros, contents)


def _build_repeated_spans(
    pieces: pa.RecordBatch, repeat_mask: np.ndarray
) -> pa.RecordBatch:
    """Return the spans covered by repeated windows. A piece's windows all overlap, so they form a single span."""
    window = repeat_mask.shape[1]
    piece_idx = np.flatnonzero(repeat_mask.any(axis=1))
    repeat_mask = repeat_mask[piece_idx]
    start = pieces["start"].to_numpy()[piece_idx].astype(np.int64)
    first = repeat_mask.argmax(axis=1)
    last = window - 1 - repeat_mask[:, ::-1].argmax(axis=1)
    doc_id, start, end = _merge_spans(
        pieces["doc_id"].to_numpy()[piece_idx], start + first, start + last + window
    )
    return _build_findings_batch(
        doc_id,
        np.zeros_like(start),
        doc_id,
        start,
        end - start,
        pa.nulls(len(start), pa.binary()),
    )


def _build_findings_batch(
    key, part, doc_id, start, extent, contents: pa.Array
) -> pa.RecordBatch:
    part, start, extent = (column.astype(np.int32) for column in (part, start, extent))
    return pa.record_batch(
        [key, part, doc_id, start, extent, contents],
        [field.split()[0] for field in _FINDINGS_SCHEMA.split(",")],
    )


def _merge_spans(
    owner: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per document (`owner`), and return them in sorted order."""
    unique_owners, rank = np.unique(owner, return_inverse=True)
    # Shift each document's spans into a disjoint range so that a single sweep can merge them all.
    start = np.sort(start + (rank << 32))
    end = np.sort(end + (rank << 32))
    is_run_start = start > np.append(-1, end)[:-1]
    start = start[is_run_start]
    end = end[np.roll(is_run_start, -1)]
    return unique_owners[start >> 32], start % (1 << 32), end % (1 << 32)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in _iter_text_chunks(batches):
        start, extent = (
            column.to_numpy().astype(np.int64)
            for column in docs["spans"].flatten().flatten()
        )
        doc_idx = np.repeat(
            np.arange(len(docs)), docs["spans"].value_lengths().fill_null(0).to_numpy()
        )
        doc_idx, start, end = _merge_spans(doc_idx, start, start + extent)
        list_offsets = np.searchsorted(doc_idx, np.arange(len(docs) + 1)).tolist()
        removed_spans = pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays([start, end], ["start", "end"])
        )
        texts, starts, ends = docs["text"].to_pylist(), start.tolist(), end.tolist()
        cleaned_texts = [
            b"".join(
                text[left:right]
                for left, right in zip([0, *ends[low:high]], [*starts[low:high], None])
            )
            for text, low, high in zip(texts, list_offsets, list_offsets[1:])
        ]
        sizes = pa.array(map(len, texts), pa.int64())
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": sizes,
                "removed": removed_spans,
                "kept": pa.array(cleaned_texts),
            }
        )
