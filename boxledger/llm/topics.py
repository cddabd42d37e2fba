"""Topic modeling with spherical k-means on hashed TF-IDF vectors (Dhillon and Modha, 2001).

Document frequencies and centroids are sums over all texts. Each task computes partial sums and Spark aggregates them,
so no text is shuffled, and the data collected to the driver is bounded by topics times terms. The sums are integers,
so they do not depend on partitioning. Only the initial centroids are computed from a sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.llm.arrays import iter_chunk_slices, run_bounds
from boxledger.llm.texts import (
    ASCII_SEPARATORS,
    CHUNK_BYTES,
    TokenizedTexts,
    compute_text_metrics,
    text_bytes,
)

NUM_FEATURES = 1 << 16
# Each sampled text is truncated to this many of its highest-weighted terms before it is collected to the driver.
SAMPLED_TERMS = 1024

_FIXED_POINT_SCALE = 1 << 20
_CLUSTERS_PER_TOPIC, _SAMPLE_PASSES = 4, 8


class SparseVectors(NamedTuple):
    """Sparse vectors of `count` texts in COO format: text `owners[i]` has weight `weights[i]` for term `terms[i]`."""

    count: int
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of the most similar centroid for each text. Ties go to the lowest index."""
        similarities = [
            np.bincount(self.owners, self.weights * row.take(self.terms), self.count)
            for row in centroids
        ]
        return np.argmax(similarities, axis=0).astype(np.int32)

    def sums(self, labels: np.ndarray, num_clusters: int) -> np.ndarray:
        """Return the sum of the vectors in each cluster."""
        flat_indices = labels[self.owners] * NUM_FEATURES + self.terms
        return np.bincount(
            flat_indices, self.weights, num_clusters * NUM_FEATURES
        ).reshape(-1, NUM_FEATURES)


class TopicModel(NamedTuple):
    """Per-term IDF weights (`rarity`) and a unit-length centroid for each topic (zero if the topic is unused)."""

    rarity: np.ndarray
    centroids: np.ndarray

    def assign(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict each full text's topic. Texts that share no word with any topic, such as empty ones, get topic 0."""
        return _compute_tfidf_vectors(texts, self.rarity).nearest(self.centroids)


def fit(
    docs: DataFrame,
    topics: int = 8,
    passes: int = 1,
    sample_rows: int = 2000,
    seed: int = 0,
) -> TopicModel:
    """Fit a model with `topics` topics on the `text` column.

    Centroids are initialized by clustering at most `sample_rows` distinct texts, sampled by hash. Each of the `passes`
    then moves every centroid to the mean of the texts assigned to it across the full corpus. Null texts are treated as
    empty, long texts are not truncated, duplicate rows all count, and other columns are ignored. Some topics remain
    unused if the corpus is empty or has too few distinct texts.
    """
    if topics < 1:
        raise ValueError("There must be at least one topic.")
    texts = docs.select(text_bytes().alias("text"))
    num_docs, idf = _compute_idf(texts)
    model = TopicModel(
        idf,
        _init_centroids(
            _sample_vectors(texts, idf, num_docs, sample_rows, seed), topics
        ),
    )
    for _ in range(passes):
        model = _update_centroids(texts, model)
    return model


def _count_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies as (text index, term, count) arrays. A term is the hash of a lowercased word."""
    tokens = TokenizedTexts([text.lower() for text in texts], ASCII_SEPARATORS)
    pairs, counts = np.unique(
        tokens.owners() * NUM_FEATURES
        + (tokens.hashes() % NUM_FEATURES).astype(np.int64),
        return_counts=True,
    )
    return *np.divmod(pairs, NUM_FEATURES), counts


def _compute_tfidf_vectors(texts: Sequence[bytes], idf: np.ndarray) -> SparseVectors:
    doc_indices, terms, counts = _count_terms(texts)
    weights = (1 + np.log(counts)) * idf[terms]
    norms = np.sqrt(np.bincount(doc_indices, weights**2, len(texts)))
    return SparseVectors(
        len(texts),
        doc_indices,
        terms,
        weights / np.where(norms > 0, norms, 1)[doc_indices],
    )


def _compute_idf(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Return the text count and per-term IDF. A term found in only one text cannot relate texts, so its weight is 0."""

    def accumulate(totals: np.ndarray, chunk: list[bytes]) -> None:
        np.add.at(totals, _count_terms(chunk)[1], 1)
        totals[NUM_FEATURES] += len(chunk)

    totals = _aggregate_chunks(texts, NUM_FEATURES + 1, accumulate)
    num_docs = int(totals[NUM_FEATURES])
    doc_freqs = totals[:NUM_FEATURES]
    return num_docs, np.where(
        doc_freqs > 1, np.log((1 + num_docs) / (1 + doc_freqs)), 0
    )


def _update_centroids(texts: DataFrame, model: TopicModel) -> TopicModel:
    def accumulate(totals: np.ndarray, chunk: list[bytes]) -> None:
        vectors = _compute_tfidf_vectors(chunk, model.rarity)
        flat_indices = (
            vectors.nearest(model.centroids)[vectors.owners] * NUM_FEATURES
            + vectors.terms
        )
        np.add.at(
            totals,
            flat_indices,
            np.rint(vectors.weights * _FIXED_POINT_SCALE).astype(np.int64),
        )

    return model._replace(
        centroids=_l2_normalize(
            _aggregate_chunks(texts, model.centroids.size, accumulate).reshape(
                -1, NUM_FEATURES
            )
        )
    )


def _aggregate_chunks(
    texts: DataFrame, size: int, accumulate: Callable[[np.ndarray, list[bytes]], None]
) -> np.ndarray:
    """Sum all chunks of texts into a zero-initialized array of `size` integers, which `accumulate` updates in place."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_totals = np.zeros(size, np.int64)
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                accumulate(partition_totals, batch["text"][chunk_slice].to_pylist())
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partition_totals),
                "amount": partition_totals[partition_totals != 0],
            }
        )

    partial_sums = texts.mapInArrow(sum_partition, "cell long, amount long")
    aggregated = partial_sums.groupBy("cell").agg(F.sum("amount")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return totals


def _sample_vectors(
    texts: DataFrame, idf: np.ndarray, num_docs: int, sample_size: int, seed: int
) -> SparseVectors:
    def select_top_terms(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            size, doc_indices, terms, weights = _compute_tfidf_vectors(
                chunk.to_pylist(), idf
            )
            top_indices = np.lexsort((-weights, doc_indices))[
                np.arange(len(doc_indices)) - run_bounds(doc_indices)[0] < SAMPLED_TERMS
            ]
            entries = pa.StructArray.from_arrays(
                [terms[top_indices], weights[top_indices]], ["term", "weight"]
            )
            yield pa.ListArray.from_arrays(
                doc_indices[top_indices].searchsorted(np.arange(size + 1)), entries
            )

    # Prefilter so that only about twice the sample size is shuffled for ranking.
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"topics {seed}"), "text"), 11) / 2.0**53
    )
    vector = compute_text_metrics(
        select_top_terms, "array<struct<term: long, weight: double>>"
    )
    candidates = texts.where(sample_key * num_docs < 2 * sample_size + 100).select(
        sample_key.alias("draw"), vector.alias("vector")
    )
    sample = (
        candidates.dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    terms, weights = (field.to_numpy() for field in sample.flatten().flatten())
    return SparseVectors(
        len(sample), sample.value_parent_indices().to_numpy(), terms, weights
    )


def _init_centroids(sample: SparseVectors, topics: int) -> np.ndarray:
    """Build several clusters per topic and merge the closest pairs, so that no topic is likely to be left unseeded."""
    num_clusters = _CLUSTERS_PER_TOPIC * topics
    sums = sample.sums(
        np.minimum(np.arange(sample.count), num_clusters), num_clusters + 1
    )[:num_clusters]
    sums = _run_kmeans(sample, sums)
    while len(sums) > topics:
        gram = sums @ sums.T
        sq_norms = gram.diagonal()
        # The norm of a cluster's sum equals the total similarity of its texts to its centroid.
        merge_costs = (
            np.sqrt(sq_norms)
            + np.sqrt(sq_norms)[:, None]
            - np.sqrt(sq_norms + sq_norms[:, None] + 2 * gram)
        )
        left, right = np.triu_indices(len(sums), 1)
        best_pair = merge_costs[left, right].argmin()
        sums[left[best_pair]] += sums[right[best_pair]]
        sums = np.delete(sums, right[best_pair], axis=0)
    return _l2_normalize(_run_kmeans(sample, sums))


def _run_kmeans(sample: SparseVectors, sums: np.ndarray) -> np.ndarray:
    for _ in range(_SAMPLE_PASSES):
        sums = sample.sums(sample.nearest(_l2_normalize(sums)), len(sums))
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)
