"""Score document quality with a byte-level convolutional network (see `byte_network`).

The network is trained on a bounded sample of labelled documents. Its weights, about 400 KB, are then serialized with
the tasks that scan the corpus, and every text is scored in full without a shuffle. A score depends only on the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.llm import byte_network
from boxledger.llm.byte_network import Weights
from boxledger.llm.columns import deterministic_uniform
from boxledger.llm.texts import compute_text_metrics, text_bytes
from boxledger.workspace import materialize, materialize_with_count

DEFAULT_THRESHOLD = 0.3


def is_held_out(folds: int = 5) -> Column:
    """Return whether a row's `doc_id` is in the held-out evaluation fold. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 2000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> Weights:
    """Train on `labels.quality` (0 or 1, keyed by doc_id) using a random sample of the documents that are not held out.

    The sample has at most `max_rows` untruncated texts and `max_bytes` in total; a text that exceeds the remaining
    budget is skipped. Sampling depends only on the seed and the rows. Null labels and ids are ignored, multiple labels
    for an id are averaged, and duplicate ids use the maximum text in byte order. With no training data, every score
    is 0.5.
    """
    train_labels = labels.where(~is_held_out() & F.col("quality").isNotNull()).select(
        "doc_id", "quality"
    )
    train_labels = train_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    label = F.avg(F.col("quality").cast("double")).alias("label")
    train_labels, label_count = materialize_with_count(
        train_labels.groupBy("doc_id").agg(label)
    )
    # Pre-filter so that only about twice the requested rows are shuffled for ranking.
    sample_key = deterministic_uniform(f"quality {seed}")
    candidates = train_labels.where(sample_key * label_count < 2 * max_rows + 100)
    sampled_labels = F.broadcast(
        candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = materialize(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )

    skipped_ids, remaining_bytes = [], max_bytes
    for _, doc_id, size in sorted(
        sample.select(sample_key, "doc_id", F.length("text")).collect()
    ):
        if size > remaining_bytes:
            skipped_ids.append(doc_id)
        else:
            remaining_bytes -= size
    rows = sorted(sample.where(~F.col("doc_id").isin(skipped_ids)).collect())
    return byte_network.train(
        [bytes(row.text) for row in rows],
        np.array([row.label for row in rows]),
        seed=seed,
    )


def score(weights: Weights) -> Column:
    """Return the probability, from 0 to 1, that `text` is high quality."""

    def predict(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(byte_network.predict(weights, texts)) for texts in chunks)

    return compute_text_metrics(predict, "double")


def classify(
    docs: DataFrame, weights: Weights, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted`, which is 1 where the score is at or above `threshold`, else 0.

    A null text is scored as an empty one (a single chunk of padding), and a long text is scored on all its chunks. Rows
    are scored independently, so null ids and duplicate rows need no special handling. Empty input gives an empty
    result, and existing `score` or `predicted` columns are overwritten.
    """
    return docs.withColumn("score", score(weights)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, weights: Weights, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that `classify` predicts to be high quality, leaving the schema unchanged."""
    return docs.where(score(weights) >= threshold)
