"""Tests for raking (iterative proportional fitting) to target marginals and for mixture sampling."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from boxledger.llm import plans
from boxledger.llm.mixing import (
    TemperatureTarget,
    _has_converged,
    calibrate_probabilities,
    sample_mixture,
    with_tokens_and_topic,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sample_data_dir,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": TemperatureTarget(0),
}


@pytest.fixture
def corpus(spark):
    """Return a skewed corpus: one source has half the rows, and language and topic correlate with source."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "array('web', 'web', 'web', 'books', null, 'spam')[id % 6] AS source",
        "if(pmod(hash(id), 10) < 3 + id % 6, 'en', 'de') AS lang",
        "int(pmod(hash(id, 1), 3 + id % 2) % 3) AS topic",
        "10 + pmod(hash(id, 2), 90) AS n_tokens",
    )


def test_expected_and_sampled_token_shares_match_target_marginals(corpus):
    rows = sample_mixture(corpus, TARGETS, token_share=0.3).collect()
    token_budget = 0.3 * sum(row.n_tokens for row in rows)
    marginals = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25, "spam": 0},
        "lang": TARGETS["lang"],
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for column, target_shares in marginals.items():
        expected_shares = Counter()
        sampled_shares = Counter()
        for row in rows:
            expected_shares[row[column]] += (
                row.n_tokens * row.probability / token_budget
            )
            sampled_shares[row[column]] += row.n_tokens * row.sampled / token_budget
        assert dict(expected_shares) == pytest.approx(target_shares, abs=1e-5)
        assert dict(sampled_shares) == pytest.approx(target_shares, abs=0.025)


def test_distributed_raking_matches_in_memory_raking(corpus):
    options = {"token_share": 0.6, "max_sweeps": 2}
    assert_same_rows(
        calibrate_probabilities(corpus, TARGETS, cells_in_memory=0, **options),
        calibrate_probabilities(corpus, TARGETS, **options),
    )


def test_slowly_converging_targets_match_reference_raking(spark, caplog):
    token_counts = {("a", "x"): 1000, ("a", "y"): 1000, ("b", "y"): 1000}
    targets = {"source": {"a": 0.501, "b": 0.499}, "lang": {"x": 0.5, "y": 0.5}}
    fitted = dict(token_counts)
    for _ in range(10_000):
        for axis, shares in enumerate(targets.values()):
            totals = {
                value: sum(n for cell, n in fitted.items() if cell[axis] == value)
                for value in shares
            }
            fitted = {
                cell: n * 600 * shares[cell[axis]] / totals[cell[axis]]
                for cell, n in fitted.items()
            }
    docs = spark.createDataFrame(
        [(*cell, n) for cell, n in token_counts.items()], ["source", "lang", "n_tokens"]
    )
    cells = calibrate_probabilities(docs, targets, token_share=0.2).collect()
    assert {row[:2]: 1000 * row.probability for row in cells} == pytest.approx(
        fitted, abs=0.01
    )
    assert cells[0].target_miss <= 1e-6 and not caplog.text


def test_raking_stops_on_plateau_or_oscillation_but_not_on_transient_error_increase():
    def should_stop(errors: list[int]) -> bool:
        return _has_converged(errors, allowed_miss=1, max_sweeps=None)

    assert not should_stop([*range(1700, 800, -100), *range(800, 1025, 25)])
    assert should_stop([900] * 16) and should_stop([900, 1000] * 256)


def test_sample_depends_on_seed_but_not_on_partitioning(corpus):
    def sample_doc_ids(docs, seed):
        return {
            row.doc_id
            for row in sample_mixture(docs.where("doc_id < 600"), TARGETS, 0.3, seed)
            .where("sampled")
            .collect()
        }

    assert (
        sample_doc_ids(corpus, 1)
        == sample_doc_ids(corpus.repartition(5), 1)
        != sample_doc_ids(corpus, 2)
    )


def test_infeasible_target_caps_probability_at_one_and_is_logged(corpus, caplog):
    cells = calibrate_probabilities(corpus, {"source": {"books": 9, "web": 1}})
    assert cells.where(F.col("source") == "books").first().probability == 1
    assert cells.first().target_miss == pytest.approx(0.9 - 1 / 3, abs=0.01)
    assert "cannot all be met" in caplog.text


def test_temperature_target_fully_samples_rare_values_and_fills_budget(spark, caplog):
    token_counts = [("rare", 10), ("small", 190), ("large", 400), ("huge", 600)]
    docs = spark.createDataFrame(token_counts, "source string, n_tokens long")
    cells = calibrate_probabilities(docs, {"source": TemperatureTarget(0)})
    expected = [
        ("rare", 10, 1.0),
        ("small", 190, 1.0),
        ("large", 400, 1 / 2),
        ("huge", 600, 1 / 3),
    ]
    assert_same_rows(cells, [(*row, 0.0) for row in expected])
    assert not caplog.text


@pytest.mark.parametrize("cells_in_memory", [0, 100])
def test_temperature_target_flattens_topics_within_each_language(
    spark, cells_in_memory
):
    token_counts = [("en", 0, 6400), ("en", 1, 1600), ("de", 2, 2000)]
    docs = spark.createDataFrame(token_counts, "lang string, topic int, n_tokens long")
    targets = {
        "topic": TemperatureTarget(0.5, within="lang"),
        "lang": {"en": 0.6, "de": 0.4},
    }
    cells = calibrate_probabilities(
        docs, targets, token_share=0.2, cells_in_memory=cells_in_memory
    ).collect()
    assert {
        row.topic: row.n_tokens * row.probability for row in cells
    } == pytest.approx({0: 800, 1: 400, 2: 800})
    assert cells[0].target_miss <= 1e-6
    with pytest.raises(ValueError, match="within"):
        calibrate_probabilities(docs, {"topic": targets["topic"]})


def test_assigns_probability_to_all_edge_case_rows(spark):
    rows = sample_mixture(
        with_tokens_and_topic(
            with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
        )
    ).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= row.probability <= 1 and row.sampled is not None and row.value_0 == "extra"
        for row in rows
    )
    assert all(
        row.n_tokens == len((row.text or "").encode().split()) and row.topic in range(8)
        for row in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_falls_back_to_overall_token_share(spark, rows):
    mixture = sample_mixture(with_tokens_and_topic(make_documents_df(spark, rows)))
    assert [row.probability for row in mixture.collect()] == [0.5] * len(rows)


def test_plan_covers_all_documents_and_targets_half_of_tokens(spark):
    rows = plans.source_mix(spark, sample_data_dir()).collect()
    assert_same_rows([row[:1] for row in rows], sample_rows("documents", "doc_id"))
    assert rows[0].target_miss < 1e-3
    assert sum(r.n_tokens * r.probability for r in rows) == pytest.approx(
        sum(r.n_tokens for r in rows) / 2, rel=0.01
    )
