"""Tests for the Merkle accumulator and manifest, checked against reference trees built level by level."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boxledger.llm import plans
from boxledger.llm.merkle import (
    MerkleAccumulator,
    audit_copy,
    build_manifest,
    compute_root_from_witness,
    leaf_hash,
    witness_digest,
)
from tests.llm import corpus
from tests.llm.trees import expected_manifest_rows, build_merkle_tree, sha256
from tests.support.tables import assert_same_rows, physical_plan

SIZED_DOCUMENTS_SCHEMA = corpus.DOCUMENTS_SCHEMA.append(pa.field("n_chars", pa.int64()))


def collect_manifest_rows(manifest) -> list[tuple]:
    return [
        (*row[:5], [tuple(step) for step in row.witness]) for row in manifest.collect()
    ]


@pytest.mark.parametrize(
    ("arity", "sizes"),
    [(2, range(1, 40)), (3, range(1, 90)), (16, (1, 16, 17, 256, 257, 273))],
)
def test_accumulator_root_and_witnesses_match_reference_tree(arity, sizes):
    for size in sizes:
        leaves, accumulator = [sha256(str(i)) for i in range(size)], MerkleAccumulator(
            arity
        )
        witnesses = [[] for _ in leaves]
        for leaf, witness in zip(leaves, witnesses):
            accumulator.append(leaf, [witness])
        root = accumulator.finish()
        assert (
            root,
            [[tuple(step.values()) for step in steps] for steps in witnesses],
        ) == build_merkle_tree(leaves, arity)


def test_witness_is_extended_as_sibling_subtrees_complete():
    accumulator, witness = MerkleAccumulator(2), []
    accumulator.append("a", [witness])
    accumulator.append("b")
    accumulator.append("c")
    assert [step["right"] for step in witness] == ["b", ""]
    accumulator.append("d")
    assert [step["right"] for step in witness] == ["b", sha256("cd"), ""]


@pytest.mark.parametrize(("arity", "block_height"), [(3, 1), (2, 3), (16, 2)])
def test_manifest_with_edge_case_rows_matches_reference_for_any_block_height(
    spark, like_a_cluster, arity, block_height
):
    rng = random.Random(arity)
    source_sizes = {
        "": 1,
        "a": 2,
        "B": 8,
        "é": 9,
        "￿": 16,
        "🐕": 17,
        "hot": 257,
        **{f"s{n}": n for n in range(1, 12)},
    }
    rows = [
        (rng.randrange(-300, 300), "text", "en", source, 4)
        for source, size in source_sizes.items()
        for _ in range(size)
    ]
    rows += [(*row, *[None] * (5 - len(row))) for row in corpus.edge_case_rows()]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows, SIZED_DOCUMENTS_SCHEMA)
    )
    assert_same_rows(
        collect_manifest_rows(
            build_manifest(docs, arity=arity, block_height=block_height)
        ),
        expected_manifest_rows(rows, arity),
    )


def test_only_unchanged_rows_verify_against_root(spark):
    rows = [(i, ("text", "", None)[i % 3], "en", f"s{i % 2}", 4) for i in range(40)]
    docs = corpus.make_documents_df(spark, rows, SIZED_DOCUMENTS_SCHEMA).withColumn(
        "emptied", leaf_hash(text=F.lit(""))
    )
    witness, root = F.col("witness"), F.col("root")
    root_checks = (
        compute_root_from_witness(F.col(name), witness) == root
        for name in ("leaf", "emptied")
    )
    actual = build_manifest(docs, keep=["emptied"]).select(
        "doc_id", *root_checks, witness_digest(witness)
    )
    digests = {
        row[0]: sha256("".join(map("".join, row[5])))
        for row in expected_manifest_rows(rows)
    }
    assert_same_rows(
        actual,
        [(doc_id, True, text == "", digests[doc_id]) for doc_id, text, *_ in rows],
    )


def test_audit_reports_verdict_for_every_doc_id(spark, output):
    def make_docs(rows):
        return corpus.with_conflicting_columns(
            corpus.make_documents_df(spark, rows, SIZED_DOCUMENTS_SCHEMA)
        )

    unchanged_rows = [
        (None, "no id"),
        (1, None),
        (2, "twice"),
        (2, "twice"),
        (3, "long " * 200_000),
    ]
    build_manifest(
        make_docs([*unchanged_rows, (4, None), (5, "lost"), (6, "once"), (7, "true")])
    ).write.parquet(output)
    manifest = spark.read.parquet(output)
    root = manifest.first().root
    # The corrupted rows and the forged leaf are synthetic test data.
    corrupted_copy = make_docs(
        [*unchanged_rows, (4, ""), (6, "once"), (6, "once"), (7, "forged"), (8, "new")]
    )
    forged_leaf = F.when(F.col("doc_id") == 7, sha256("1:7---6:forged")).otherwise(
        F.col("leaf")
    )
    expected_intact = [
        (None, 1, 1, "intact"),
        (1, 1, 1, "intact"),
        (2, 2, 2, "intact"),
        (3, 1, 1, "intact"),
    ]
    expected_corrupted = [
        (4, 1, 1, "changed"),
        (5, 1, 0, "missing"),
        (6, 1, 2, "changed"),
        (7, 1, 1, "unproven"),
    ]
    audit = audit_copy(corrupted_copy, manifest.withColumn("leaf", forged_leaf), root)
    assert_same_rows(audit, [*expected_intact, *expected_corrupted, (8, 0, 1, "added")])
    assert {
        row.verdict for row in audit_copy(make_docs([]), manifest, root).collect()
    } == {"missing"}
    assert {
        row.verdict
        for row in audit_copy(corrupted_copy, manifest.limit(0), root).collect()
    } == {"added"}


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    (row,) = build_manifest(
        corpus.make_documents_df(spark, [(7, "é")], SIZED_DOCUMENTS_SCHEMA)
    ).collect()
    assert (
        row.leaf == row.subroot == row.root == sha256("1:7---2:é") and row.witness == []
    )
    assert (
        build_manifest(
            corpus.make_documents_df(spark, [], SIZED_DOCUMENTS_SCHEMA)
        ).count()
        == 0
    )


def test_plan_covers_all_documents_and_builds_witnesses_after_last_shuffle(spark):
    manifest = plans.corpus_manifest(spark, corpus.sample_data_dir())
    assert "Exchange" not in physical_plan(manifest).partition("MapInArrow")[0]
    assert_same_rows(
        collect_manifest_rows(manifest),
        expected_manifest_rows(
            corpus.sample_rows("documents", *SIZED_DOCUMENTS_SCHEMA.names)
        ),
    )
