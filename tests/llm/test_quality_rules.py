"""Tests for quality rule counts (against reference SQL), sketches (against exact quantiles) and per-group thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from boxledger.llm import plans, sketches
from boxledger.llm.quality_rules import (
    QualityRule,
    apply_rules,
    apply_thresholds,
    sketch_ratios,
    compute_thresholds,
)
from boxledger.llm.statements import RULE_COUNTS_SQL
from tests.llm import corpus
from tests.llm.corpus import make_documents_df
from tests.support.tables import assert_same_rows


def test_plan_matches_reference_sql_and_separates_quality_labels(spark):
    verdicts = plans.rule_verdicts(spark, corpus.sample_data_dir())
    expected = corpus.run_reference_sql(RULE_COUNTS_SQL, "documents")
    assert_same_rows(verdicts.select(expected.column_names), expected)
    labels = dict(corpus.sample_rows("labels", "doc_id", "quality"))
    base_passed_rows = verdicts.where("NOT base_failed").collect()
    assert (
        np.mean([row.kept for row in base_passed_rows if labels.get(row.doc_id) == 1])
        > 0.98
    )
    assert (
        np.mean([row.kept for row in base_passed_rows if labels.get(row.doc_id) == 0])
        < 0.1
    )


def test_edge_case_text_counts_match_reference_sql(spark):
    rows = list(
        enumerate(
            [*corpus.EDGE_CASE_TEXTS, "a a a", "a a a a", "x a b c y a b c d b c d"]
        )
    )
    expected = corpus.run_reference_sql(
        RULE_COUNTS_SQL, "documents", corpus.table(corpus.DOCUMENTS_SCHEMA, rows)
    )
    assert_same_rows(
        apply_rules(make_documents_df(spark, rows)).select(expected.column_names),
        expected,
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 4, 9000), np.zeros(1000))
    df = spark.createDataFrame(
        pa.table({"all": [1] * 10_000, "part": np.arange(10_000) % 7, "value": values})
    )
    merged = sketches.merge(
        sketches.build_quantile_sketch(df, ["all", "part"], "value"), ["all"]
    )
    assert_same_rows(merged, sketches.build_quantile_sketch(df, ["all"], "value"))
    probabilities = [0.05, 0.25, 0.5, 1.0]
    estimated = sketches.quantiles(merged, ["all"], probabilities)
    exact = np.quantile(values, probabilities, method="inverted_cdf")
    assert estimated.first().quantiles == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_group_thresholds_match_exact_quantiles_and_are_stable_when_adding_a_document(
    spark, like_a_cluster
):
    def estimate_center_and_spread(
        ratios: np.ndarray, prior: np.ndarray | None = None
    ) -> np.ndarray:
        percentiles = np.quantile(
            ratios, (np.arange(100) + 0.5) / 100, method="inverted_cdf"
        )
        center = percentiles[25:75].mean()
        group_stats = np.array([center, np.sqrt(abs(percentiles - center)).mean() ** 2])
        return (
            group_stats
            if prior is None
            else (len(ratios) * group_stats + 20 * prior) / (len(ratios) + 20)
        )

    # Symbol counts per 1,000-word document, by (lang, source). Each group also gets a final document with 500 symbols.
    groups = {
        ("en", "news"): np.arange(1000) % 7,
        ("en", "tiny"): [],
        ("md", "tiny"): [],
        (None, None): [],
    }
    groups |= {
        ("en", f"code of {size}"): np.linspace(300, 600, size - 1) for size in (99, 100)
    }
    groups["md", "wiki"] = np.linspace(400, 700, 200)
    rows = [
        (*group, 1000, int(n_symbols), 0)
        for group, counts in groups.items()
        for n_symbols in [*counts, 500]
    ]
    counts_df = spark.createDataFrame(
        rows,
        "lang string, source string, n_words int, n_symbols int, n_repeat_words int",
    )
    rules = [QualityRule("symbols", "n_symbols", "n_words")]
    thresholds = compute_thresholds(sketch_ratios(counts_df, rules), rules)
    upper_bounds = {(row.lang, row.source): row.high for row in thresholds.collect()}

    def get_ratios(*key) -> np.ndarray:
        return np.array([row[3] / 1000 for row in rows if row[: len(key)] == key])

    exact_bounds = {
        group: estimate_center_and_spread(
            get_ratios(*group),
            estimate_center_and_spread(
                get_ratios(group[0]), estimate_center_and_spread(get_ratios())
            ),
        )
        @ [1, 4]
        for group in groups
    }
    assert upper_bounds == pytest.approx(exact_bounds, rel=0.03)
    assert upper_bounds["en", "code of 99"] == pytest.approx(
        upper_bounds["en", "code of 100"], rel=0.02
    )
    expected_rejected = [
        row for row in rows if row[3] / 1000 > exact_bounds[row[:2]] + 1.5 / 1000**0.5
    ]
    assert_same_rows(
        apply_thresholds(counts_df, thresholds, rules)
        .where("NOT kept")
        .select(counts_df.columns),
        expected_rejected,
    )
    assert [row[:2] for row in expected_rejected] == [
        ("en", "news"),
        ("en", "tiny"),
        (None, None),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = apply_rules(
        corpus.with_conflicting_columns(
            make_documents_df(spark, corpus.edge_case_rows())
        )
    ).collect()
    assert len(rows) == len(corpus.edge_case_rows())
    assert [row.kept for row in rows if row.doc_id in (100, None)] == [True] * 4
    assert all(row.kept is False for row in rows if row.base_failed)
    assert apply_rules(make_documents_df(spark, [])).count() == 0
