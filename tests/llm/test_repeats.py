"""Tests for suffix sorting (against the built-in sort) and repeated substring removal (against brute force)."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from boxledger.llm import plans, repeats
from boxledger.llm.repeats import remove_repeats
from boxledger.llm.suffix_sort import BASE, sort_suffixes
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    sample_data_dir,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, physical_plan


def brute_force_remove_repeats(rows, window: int) -> list[tuple]:
    texts = sorted({(row[0] is None, row[0], (row[1] or "").encode()) for row in rows})
    seen, results = set(), []
    for _, doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(text[start : start + window])
        cleaned_text = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", removal_mask)],
                cleaned_text,
            )
        )
    return sorted(results, key=repr)


def collect_cleaned_rows(docs, *args) -> list[tuple]:
    rows = remove_repeats(docs, *args).collect()
    results = (
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in rows
    )
    return sorted(results, key=repr)


# Bases 1 and 0 force frequent hash collisions, so a correct result depends on the verification step.
@pytest.mark.parametrize("base", [BASE, 1, 0])
def test_suffix_sort_is_stable_within_groups_despite_hash_collisions(base):
    rng = np.random.default_rng(1)
    suffixes = rng.choice(
        np.array([0, 1, 255], np.uint8), (1500, 21), p=[0.9, 0.05, 0.05]
    )
    groups = np.sort(rng.geometric(0.3, 1500))
    order, lcp_array = sort_suffixes(suffixes, groups, base)
    assert order.tolist() == sorted(
        range(1500), key=lambda i: (groups[i], suffixes[i].tobytes())
    )
    for prev, curr, lcp in zip(order, order[1:], lcp_array[1:]):
        expected_lcp = [*(suffixes[prev] == suffixes[curr]), False].index(False)
        assert lcp == (expected_lcp if groups[prev] == groups[curr] else -1)


@pytest.mark.parametrize(
    ("window", "pieces_per_part"), [(1, 2048), (13, 3), (16, 20_000)]
)
def test_removal_matches_brute_force_on_two_letter_alphabet(
    spark, like_a_cluster, window, pieces_per_part
):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(1200))))
        for doc_id in rng.sample(range(999), 200)
    ]
    assert collect_cleaned_rows(
        make_documents_df(spark, rows), window, pieces_per_part
    ) == brute_force_remove_repeats(rows, window)


@pytest.mark.parametrize("pieces_per_part", [5, 2048])
def test_removal_matches_brute_force_on_edge_cases_duplicates_and_frequent_passage(
    spark, pieces_per_part
):
    passage = random_text(7, 60)
    boundary_text = random_text(8, 60).replace("é", "e")
    rows = [
        (
            1000 - n,
            f"{random_text(100 + n, n % 30)} {passage} {random_text(500 + n, n % 11)}",
        )
        for n in range(300)
    ]
    rows += [
        (200, boundary_text),
        (201, f"1{boundary_text[:99]}1"),
        (202, f"2{boundary_text[:100]}2"),
        (203, boundary_text[100:160]),
        (204, boundary_text[160:220]),
    ]
    rows += [
        *edge_case_rows(),
        (300, random_text(1, 120_000)[5000:]),
        (301, "x" * 40_000),
    ]
    assert collect_cleaned_rows(
        with_conflicting_columns(make_documents_df(spark, rows)), 100, pieces_per_part
    ) == brute_force_remove_repeats(rows, 100)


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(
    spark, like_a_cluster, monkeypatch
):
    captured_dfs = []
    original_number_rows = repeats.number_rows
    monkeypatch.setattr(
        repeats,
        "number_rows",
        lambda df, *args: captured_dfs.append(df) or original_number_rows(df, *args),
    )
    result = remove_repeats(corpus.make_skewed_documents(spark))
    assert corpus.has_partial_aggregate_before_shuffle(*captured_dfs)
    assert sorted(row[:3] for row in result.collect()) == [
        (doc_id, 128, []) for doc_id in range(10)
    ]


def test_plan_matches_brute_force_and_has_single_file_scan(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned_text),
            len(spans),
            hashlib.sha256(cleaned_text).hexdigest(),
        )
        for doc_id, size, spans, cleaned_text in brute_force_remove_repeats(
            sample_rows("documents", "doc_id", "text"), 100
        )
    ]
    result = plans.repeated_strings(spark, sample_data_dir())
    assert_same_rows(result, expected)
    assert (
        physical_plan(result).partition("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_cleaned_rows(make_documents_df(spark, [])) == []
