"""Tests for the quality classifier's gradients, input coverage and held-out accuracy. Low-quality texts are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from boxledger.llm import byte_network, plans
from boxledger.llm.quality_classifier import classify, drop_low_quality, fit
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    edge_case_rows,
    random_text,
    sample_data_dir,
    sample_rows,
    with_conflicting_columns,
)

TEXTS = [
    (
        doc_id,
        (
            random_text(doc_id, 50)
            if doc_id % 3
            else random_text(doc_id, 50).replace(" ", "### ")
        ),
    )
    for doc_id in range(90)
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


def random_weights() -> dict:
    rng = np.random.default_rng(1)
    return {
        name: rng.normal(0, 0.2, values.shape)
        for name, values in byte_network.init_weights(rng).items()
    }


def test_gradients_match_finite_differences():
    weights = random_weights()
    labels = np.array([1, 0, 1])
    texts = pa.array([b"", random_text(1, 5).encode(), random_text(2, 150).encode()])

    def loss(name: str, delta: np.ndarray) -> float:
        probability = byte_network.predict(
            {**weights, name: weights[name] + delta}, texts
        )
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in byte_network.compute_gradients(
        weights, texts, labels
    ).items():
        step = np.random.default_rng(2).normal(0, 1e-7, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )


@pytest.mark.parametrize("length", [0, 5, 256, 257, 700])
def test_scores_match_naive_forward_pass(length):
    weights = random_weights()
    text = random_text(3, 200).encode()[:length]
    taps = weights["filters"]
    last_start = max(length - 256, 0)
    chunk_features = []
    for start in [*range(0, last_start, 240), last_start]:
        symbols = [
            text[start + pos] if pos < length else 256 + pos for pos in range(256)
        ]
        windows = (symbols[pos : pos + len(taps)] for pos in range(257 - len(taps)))
        pooled = np.max(
            [
                sum(tap[symbol] for tap, symbol in zip(taps, window))
                for window in windows
            ],
            axis=0,
        )
        chunk_features.append(
            np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
        )
    logit = (
        np.append(np.mean(chunk_features, 0), np.max(chunk_features, 0))
        @ weights["output"]
        + weights["output_bias"]
    )
    assert byte_network.predict(weights, pa.array([text])) == pytest.approx(
        1 / (1 + np.exp(-logit))
    )


def test_detects_pattern_at_any_offset():
    weights = {**random_weights(), "filters": np.zeros((4, 512, 16))}
    weights["filters"][range(4), list(b"JUNK")] = 0.1
    weights["hidden"], weights["output"] = np.eye(16), np.repeat([0.0, 0.1], 16)
    texts = [b"." * offset + b"JUNK" + b"." * (1000 - offset) for offset in range(1001)]
    baseline_score, *pattern_scores = byte_network.predict(
        weights, pa.array([b"." * 1004, *texts])
    )
    assert (
        np.allclose(pattern_scores, pattern_scores[0])
        and pattern_scores[0] > baseline_score
    )


def test_plan_is_accurate_on_held_out_documents(spark):
    rows = plans.quality_scores(spark, sample_data_dir()).collect()
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_training_sample_respects_limits_and_excludes_held_out_rows(spark, monkeypatch):
    monkeypatch.setattr(byte_network, "train", lambda texts, labels, seed: texts)
    docs = make_documents_df(spark, TEXTS)
    labels = make_documents_df(
        spark, [(doc_id, 1) for doc_id in range(500)], LABELS_SCHEMA
    )
    assert set(fit(docs, labels)) == {
        text.encode() for doc_id, text in TEXTS if not is_held_out(doc_id)
    }
    assert len(fit(docs, labels, max_rows=10)) == 10
    assert 1500 < sum(map(len, fit(docs, labels, max_bytes=2000))) <= 2000


def test_training_and_scoring_handle_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*((n + 200, text) for n, text in TEXTS), *edge_case_rows()]
        )
    )
    labels = [(n + 200, int(n % 3 > 0)) for n, _ in TEXTS]
    labels += [(-3, 0), (-2, 0), (100, 1), (100, 1), (None, 0), (1, None)]
    weights = fit(docs, make_documents_df(spark, labels, LABELS_SCHEMA))
    rows = classify(docs, weights).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.predicted == ("###" not in row.text)
        for row in rows
        if row.doc_id in range(200, 300)
    )
    filtered_rows = drop_low_quality(docs, weights).collect()
    assert [row.score for row in filtered_rows] == ["extra"] * sum(
        row.predicted for row in rows
    )


def test_scores_default_to_one_half_without_labels(spark):
    weights = fit(
        make_documents_df(spark, []), make_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert [
        row.score
        for row in classify(
            make_documents_df(spark, [(1, None), (2, "text")]), weights
        ).collect()
    ] == [0.5, 0.5]
    assert classify(make_documents_df(spark, []), weights).collect() == []
