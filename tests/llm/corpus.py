"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import physical_plan

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n\v\f\r",
        "a",
        "Two words",
        "Three little\twords",
        "\0",
        "x" * 5000,
        "ab " * 3000,
    ),
    "ÀÉÎ straße İstanbul ΟΔΟΣ é   \u0085\x1c 日本語の文 🐕🐩 \U0010ffff " * 20,
    "line one\nline one\r\n\n \nline one\n<|endoftext|> it's 1984!!! #$%&|<>*",
]
# Column names that collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "slot",
        "shard",
        "score",
        "predicted",
        "probability",
        "sampled",
        "n_tokens",
        "topic",
        "fingerprint",
        "first",
    ),
    *(
        "component_id",
        "matches",
        "secrets",
        "key",
        "id",
        "names",
        "block",
        "count",
        "kept",
        "n_words",
        "digest",
    ),
    *(
        "document",
        "quality",
        "label",
        "item_id",
        "value_0",
        "_own",
        "_OWN_slot",
        "with.dot",
        "with space",
    ),
    *(
        "set_id",
        "node",
        "size",
        "owner",
        "place",
        "number",
        "depth",
        "leaf",
        "root",
        "entry",
        "bitmap_word",
    ),
)


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def table(schema: pa.Schema, rows) -> pa.Table:
    """Build an Arrow table from tuples. Omitted trailing columns are filled with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(
    spark: SparkSession, rows, schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(schema, rows)).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows with unusual texts, a very long text, a duplicate row, a reused id and nulls in every column."""
    rows = [
        (i - 3, text, "en", "web")
        for i, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 120_000)])
    ]
    duplicate_row = (100, random_text(2, 80), "de", None)
    rows += [duplicate_row, duplicate_row, (100, random_text(3, 80), None, "web")]
    return [*rows, (None, random_text(4, 80)), (2**63 - 1, random_text(5, 60))]


def make_skewed_documents(spark: SparkSession) -> DataFrame:
    """Build documents 0 to 9 with unrelated texts, where document 9 appears 5,000 times."""
    return spark.range(5009).selectExpr(
        "least(id, 9) AS doc_id", "sha2(string(least(id, 9)), 512) AS text"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def has_partial_aggregate_before_shuffle(df: DataFrame) -> bool:
    """Return whether every plan branch that starts at `spark.range` has a partial aggregate before any exchange."""
    *branches, _ = physical_plan(df).split("Range (")
    return bool(branches) and all(
        "Aggregate(" in branch.rpartition("Exchange")[2] for branch in branches
    )


def find_text_shuffles(df: DataFrame) -> list[str]:
    """Return the child plan of each shuffle whose subtree references the `text` column."""

    def visit(node) -> list[str]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        subplans = (
            [children[0].toString()]
            if node.nodeName() == "Exchange" and "text#" in children[0].toString()
            else []
        )
        return subplans + [subplan for child in children for subplan in visit(child)]

    return visit(df._jdf.queryExecution().executedPlan().initialPlan())


def text_shuffle_prefilter_flags(df: DataFrame) -> list[bool]:
    """Return, for each shuffle from `find_text_shuffles`, whether its input is prefiltered by a broadcast bitmap."""
    return [
        bool(re.search("BroadcastHashJoin .*bitmap_word.*LeftSemi", plan))
        for plan in find_text_shuffles(df)
    ]


def sample_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def sample_rows(name: str, *columns: str) -> list[tuple]:
    sample_table = pq.read_table(
        f"{sample_data_dir()}/{name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in sample_table.to_pylist()]


def run_reference_sql(sql: str, name: str, rows: pa.Table | None = None) -> pa.Table:
    """Run `sql` in DuckDB with `rows` registered as `name`, defaulting to the sample table of that name."""
    with duckdb.connect() as connection:
        connection.register(
            name,
            (
                pq.read_table(f"{sample_data_dir()}/{name}.parquet")
                if rows is None
                else rows
            ),
        )
        return pa.table(connection.sql(sql))
