"""Test the topic model against known topics and a reference k-means iteration. All texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from boxledger.llm import topics
from boxledger.llm.texts import TokenizedTexts
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def generate_topic_texts(
    count: int, weights: tuple[int, ...] = (10, 5, 3, 2)
) -> tuple[list[int], list[bytes]]:
    """Return topic labels and texts. A third of each text is topic words; the rest is common and text-specific words."""
    rng = random.Random(1)
    common_words = random_text(0, 300).split()
    vocabularies = [
        random_text(10 + topic, 150).split() for topic in range(len(weights))
    ]
    labels = rng.choices(range(len(weights)), weights, k=count)
    texts = [
        " ".join(
            [
                *rng.choices(vocabularies[topic], k=30),
                *rng.choices(common_words, k=50),
                random_text(100 + i, 10),
            ]
        )
        for i, topic in enumerate(labels)
    ]
    return labels, [text.encode() for text in texts]


def make_corpus_df(spark, texts: list[bytes]):
    return make_documents_df(
        spark, [(doc_id, text.decode()) for doc_id, text in enumerate(texts)]
    )


def test_recovers_known_topics_from_small_sample(spark):
    labels, texts = generate_topic_texts(3000)
    predicted = (
        topics.fit(make_corpus_df(spark, texts), topics=4, sample_rows=300)
        .assign(texts)
        .tolist()
    )
    assert len(set(zip(labels, predicted))) == len(set(predicted)) == 4


def test_kmeans_pass_updates_centroids_to_cluster_means_regardless_of_partitioning(
    spark,
):
    _, texts = generate_topic_texts(200)
    term_counts = [
        Counter((TokenizedTexts([text]).hashes() % topics.NUM_FEATURES).tolist())
        for text in texts
    ]
    doc_frequencies = Counter(term for terms in term_counts for term in terms)
    idf = {
        term: math.log(201 / (1 + n)) if n > 1 else 0
        for term, n in doc_frequencies.items()
    }
    docs_df = make_corpus_df(spark, texts)
    options = {"topics": 3, "sample_rows": 20}
    initial_centroids = topics.fit(docs_df, passes=0, **options).centroids
    sums = np.zeros((3, topics.NUM_FEATURES))
    for terms in term_counts:
        vector = np.zeros(topics.NUM_FEATURES)
        for term, n in terms.items():
            vector[term] = (1 + math.log(n)) * idf[term]
        sums[np.argmax(initial_centroids @ vector)] += vector / np.linalg.norm(vector)

    updated_centroids = topics.fit(docs_df, **options).centroids
    assert np.allclose(
        updated_centroids, sums / np.linalg.norm(sums, axis=1, keepdims=True), atol=1e-5
    )
    assert np.array_equal(
        updated_centroids, topics.fit(docs_df.repartition(7), **options).centroids
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "")], edge_case_rows()],
    ids=["no rows", "no words", "odd rows"],
)
def test_assigns_topic_to_every_text_with_empty_or_edge_case_training_data(spark, rows):
    model = topics.fit(with_conflicting_columns(make_documents_df(spark, rows)))
    empty_text_topic, *row_topics = model.assign(
        [b"", *((row[1] or "").encode() for row in rows)]
    )
    assert (
        empty_text_topic == 0
        and len(row_topics) == len(rows)
        and set(row_topics) <= set(range(8))
    )
    assert np.isfinite(model.centroids).all()
