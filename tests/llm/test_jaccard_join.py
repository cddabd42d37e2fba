"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boxledger.llm import jaccard_join, plans
from boxledger.llm.jaccard_join import similar_pairs, similarity_groups
from boxledger.llm.set_filters import SetBlock, BlockJoin
from boxledger.llm.shingle_counts import count_shingles, shingle_set
from boxledger.llm.statements import JACCARD_GROUPS_SQL
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, random_text
from tests.support.tables import assert_same_rows


def make_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets: list, percent: int) -> dict[tuple[int, int], int]:
    """Return the intersection size of each pair of sets that meets the Jaccard threshold, keyed by index pair."""
    overlaps = {
        (i, j): len(sets[i] & sets[j]) for i, j in combinations(range(len(sets)), 2)
    }
    sizes = [len(members) for members in sets]
    return {
        pair: n
        for pair, n in overlaps.items()
        if n and 100 * n >= percent * (sizes[pair[0]] + sizes[pair[1]] - n)
    }


def expected_groups(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    sets = [make_shingles(row[1], width) for row in rows]
    edges = brute_force_similar_pairs(sets, percent)
    groups = [{i} for i in range(len(rows))]
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        for member in merged:
            groups[member] = merged
    degrees = Counter(node for edge in edges for node in edge)
    min_doc_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(sets[i]), min_doc_ids[i], degrees[i]) for i, row in enumerate(rows)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices(
            ["one", "two", "six"], k=rng.randrange(3)
        )
    return " ".join(words)


def make_block(sets: list) -> SetBlock:
    rows = [
        {"node": n, "size": len(shingles), "copies": 1, "shingles": sorted(shingles)}
        for n, shingles in enumerate(sets)
    ]
    return SetBlock(pa.RecordBatch.from_pylist(rows))


@pytest.mark.parametrize("percent", [30, 60, 80, 100])
def test_each_filter_prunes_candidates_without_false_negatives(percent):
    rng = random.Random(percent)
    base_sets = [set(rng.sample(range(90), rng.randint(1, 50))) for _ in range(25)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(90), rng.randrange(6))) or {0}
        for _ in range(400)
    ]
    block_join = BlockJoin(make_block(sets), make_block(sets), percent)
    actual = [
        (*sorted(pair), overlap)
        for batch in block_join.similar_pairs()
        for *pair, overlap in np.stack(batch).T.tolist()
    ]
    assert sorted(actual) == [
        (*pair, overlap)
        for pair, overlap in brute_force_similar_pairs(sets, percent).items()
    ]

    candidates = next(block_join.prefix_matches())
    for filter_fn in (
        block_join.length_filter,
        block_join.positional_filter,
        block_join.suffix_filter,
    ):
        assert percent == 100 or not filter_fn(candidates).all()
        candidates = candidates.where(filter_fn(candidates))


def test_counts_shingle_frequencies_across_all_documents(spark):
    rng = random.Random(1)
    rows = [(doc_id, " ".join(rng.choices("abcdefgh", k=30))) for doc_id in range(300)]
    docs = make_documents_df(spark, rows)
    frequency = Counter(
        shingle for _, text in rows for shingle in make_shingles(text, 4)
    )
    counts = count_shingles(docs, 4)
    assert_same_rows(
        counts.frequencies.select("frequency"),
        [(n,) for n in frequency.values() if n > 1],
    )
    expected_shared = [
        (doc_id, sum(frequency[shingle] > 1 for shingle in make_shingles(text, 4)))
        for doc_id, text in rows
    ]
    assert_same_rows(counts.shared, expected_shared)
    keys = docs.select(F.explode(shingle_set(4)["shingles"]).alias("hash")).select(
        counts.key_of(F.col("hash"))
    )
    assert_same_rows(
        keys.toDF("key").groupBy("key").count().where("count > 1"), counts.frequencies
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(5, 80, 1000), (2, 50, 1 << 18)]
)
def test_groups_and_degrees_match_brute_force(
    spark, like_a_cluster, width, percent, block_shingles
):
    rng = random.Random(width)
    passage = random_text(1, 60)
    chain_words = random_text(2, 400).split()
    texts = [
        apply_random_edits(rng, random_text(3, 120), rng.randrange(5))
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(
            rng, random_text(10 + n // 3, 20 + n // 3 * 5), rng.randrange(4)
        )
        for n in range(150)
    ]
    texts += [f"{passage} {random_text(200 + n, n % 16)}" for n in range(80)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(rng.choices(["a", "A", "b", "a\0"], k=rng.randrange(8)))
        for _ in range(120)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = similarity_groups(
        make_documents_df(spark, rows), width, percent, block_shingles
    )
    assert_same_rows(actual, expected_groups(rows, width, percent))


def test_returns_unique_pairs_with_similarity_and_threshold_is_inclusive(spark):
    word_counts = {1: 104, 2: 84, 3: 83, 4: 104}
    members, pairs = similar_pairs(
        make_documents_df(
            spark,
            [
                (doc_id, random_text(1, n_words))
                for doc_id, n_words in word_counts.items()
            ],
        )
    )
    sizes = {bytes(row.set_id): row.n_shingles for row in members.collect()}
    assert sorted(sizes.values()) == [79, 80, 100] and members.count() == 4
    actual = [
        (sizes[bytes(left)], sizes[bytes(right)], similarity)
        for left, right, similarity in pairs.collect()
    ]
    assert_same_rows(actual, [(80, 100, 0.8), (79, 80, 79 / 80)])


def test_large_near_duplicate_group_does_not_materialize_all_pairs(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = jaccard_join.materialize
    monkeypatch.setattr(
        jaccard_join,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    monkeypatch.setattr(jaccard_join, "release", lambda *_: None)
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", f"'{random_text(1, 40)} ' || id AS text"
    )
    assert_same_rows(similarity_groups(docs).drop("doc_id").distinct(), [(37, 0, 2999)])
    assert max(df.count() for df in materialized_dfs) < 0.02 * math.comb(3000, 2)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *corpus.edge_case_rows(),
        (0, random_text(4, 81)),
        (None, random_text(6, 9)),
        (500, random_text(1, 119_000).replace("e", "E")),
    ]
    assert_same_rows(
        similarity_groups(
            corpus.with_conflicting_columns(make_documents_df(spark, rows))
        ),
        expected_groups(rows),
    )
    assert similarity_groups(make_documents_df(spark, [])).count() == 0


def test_plan_matches_reference_sql(spark):
    groups = plans.jaccard_groups(spark, corpus.sample_data_dir())
    assert_same_rows(groups, corpus.run_reference_sql(JACCARD_GROUPS_SQL, "documents"))
