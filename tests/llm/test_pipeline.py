"""Per-stage tests on crafted and edge-case rows, plus an end-to-end run on the sample data. Low-quality texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from boxledger.llm import mixing, quality_classifier
from boxledger.llm.plans import read
from boxledger.workspace import materialize
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, random_text

CLEAN_DOCS = [
    (
        1000 + n,
        random_text(1000 + n, 70),
        ("en", "de")[n % 2],
        ("web", "web", "books")[n % 3],
    )
    for n in range(240)
]
LOW_QUALITY_DOCS = [
    (2000 + n, random_text(2000 + n, 70).replace(" ", "$$$ "), "en", "web")
    for n in range(40)
]
DUPLICATE_DOCS = [(3000 + n, CLEAN_DOCS[n % 2][1], "en", "web") for n in range(30)]
BENCHMARK_TEXT = random_text(77, 25)
CONTAMINATED_DOCS = [
    (4000 + n, f"{random_text(4000 + n, 90)} {BENCHMARK_TEXT}", "de", "books")
    for n in range(5)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN_DOCS] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS
    ]
    pq.write_table(
        corpus.table(corpus.DOCUMENTS_SCHEMA, CLEAN_DOCS + LOW_QUALITY_DOCS),
        path / "documents.parquet",
    )
    pq.write_table(corpus.table(corpus.LABELS_SCHEMA, labels), path / "labels.parquet")
    pq.write_table(
        corpus.table(corpus.BENCHMARK_SCHEMA, [(1, BENCHMARK_TEXT)]),
        path / "benchmark.parquet",
    )
    return str(path)


def test_each_stage_removes_only_targeted_documents(spark, folder):
    docs, stage_outputs = (
        make_documents_df(
            spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        stage_outputs.append(sorted(row[:4] for row in docs.collect()))
    assert stage_outputs[:3] == [
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS,
    ]
    assert (
        set(stage_outputs[3]) < set(CLEAN_DOCS)
        and 90 < len(stage_outputs[3]) < 150
        and stage_outputs[4] == stage_outputs[3]
    )


def expected_edge_case_rows(name: str, spark, data_dir: str) -> list[tuple]:
    """Return the edge-case rows a stage should keep according to its underlying operator. Rows start with (doc_id, text)."""
    rows = corpus.edge_case_rows()
    docs = make_documents_df(spark, rows)
    if name == "quality_classifier":
        weights = quality_classifier.fit(
            read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
        )
        return (
            quality_classifier.classify(docs, weights).where("predicted = 1").collect()
        )
    if name == "simhash_near_dedup":
        return [row for row in set(rows) if row[1] is None or row[1].strip()]
    if name == "source_mixing":
        return (
            mixing.sample_mixture(mixing.with_tokens_and_topic(docs))
            .where("sampled")
            .collect()
        )
    return rows


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, folder, name, stage
):
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, corpus.edge_case_rows())
    )
    result = stage(spark, docs, folder)
    overwritten_columns = ("slot", "shard") if name == "sharding" else ()
    assert result.columns == docs.columns
    assert (
        set()
        < set(result.drop(*overwritten_columns).collect())
        <= set(docs.drop(*overwritten_columns).collect())
    )
    assert Counter(row[:2] for row in result.collect()) == Counter(
        row[:2] for row in expected_edge_case_rows(name, spark, folder)
    )
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []


def test_end_to_end_run_writes_sharded_subset_of_documents(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, corpus.sample_data_dir(), str(tmp_path / "shards")
    )
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={row.shard}" for row in result.collect()
    }
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "slot",
        "shard",
    ]
    texts = [row.text for row in result.collect()]
    assert 300 < len(texts) == len(set(texts)) < 500
