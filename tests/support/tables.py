"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections import namedtuple
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from boxledger.catalog import Catalog
from boxledger.schema import STAGED_NAMES, TABLES

_NUMBER = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_CATALOG_COLUMN_TYPES = {
    table.name: {
        name: _TEXT if table.is_text(name) else _NUMBER for name in table.columns
    }
    for table in TABLES
}

COLUMN_TYPES = {
    "annotation_files": {
        "file_path": _TEXT,
        "class_folder": _TEXT,
        "xml_text": _TEXT,
        "modified_at": _TIME,
    },
    "list_files": {"volume_id": _NUMBER, "file_name": _TEXT, "content": pa.binary()},
    "list_entries": {
        "shard_id": _NUMBER,
        "split": _TEXT,
        "pos": _NUMBER,
        "raw_path": _TEXT,
        "label": _NUMBER,
        "listed_at": _TIME,
    },
    "load_manifests": {"shard_id": _NUMBER, "manifest_json": _TEXT},
    **_CATALOG_COLUMN_TYPES,
    **{STAGED_NAMES[name]: columns for name, columns in _CATALOG_COLUMN_TYPES.items()},
}


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. Omitted trailing columns are filled with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(COLUMN_TYPES[name], row)) for row in rows],
        pa.schema(COLUMN_TYPES[name]),
    )


def make_df(spark: SparkSession, name: str, rows) -> DataFrame:
    schema = pa.schema(COLUMN_TYPES[name])
    sql_types = {
        _NUMBER: "BIGINT",
        _TEXT: "STRING",
        _TIME: "TIMESTAMP_NTZ",
        pa.binary(): "BINARY",
    }
    return spark.createDataFrame(
        make_arrow_table(name, rows),
        ", ".join(f"{f.name} {sql_types[f.type]}" for f in schema),
    )


def make_catalog(
    spark: SparkSession, breeds=(), images=(), splits=(), boxes=()
) -> Catalog:
    return Catalog(
        *(
            make_df(spark, table.name, rows)
            for table, rows in zip(TABLES, (breeds, images, splits, boxes))
        )
    )


def numbered_path(number: int) -> str:
    return f"n{number % 10}-breed/{number}.jpg"


def make_numbered_catalog(spark: SparkSession, images: int) -> Catalog:
    """Build a catalog with ten classes, where image n has ID 10 * n, path `numbered_path(n)`, a split and two boxes."""
    path_expr = "'n' || id % 10 || '-breed/' || id || '.jpg'"
    dfs = (
        spark.range(10).selectExpr("id", "id AS label", "'n' || id", "'breed'"),
        spark.range(images).selectExpr(
            "10 * id", "id % 10", path_expr, "id || '.jpg'", "8L", "6L"
        ),
        spark.range(images).selectExpr("10 * id", "'train'", "id % 10"),
        spark.range(2 * images).selectExpr(
            "id", "id div 2 * 10", "0L", "0L AS y", "id % 2 + 1", "1L", "'annotation'"
        ),
    )
    return Catalog(*(df.toDF(*table.columns) for table, df in zip(TABLES, dfs)))


def write_data_folder(folder: Path, **tables) -> str:
    """Write the given tables to `folder` as Parquet and return its path. All other tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in COLUMN_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list:
    row_type = namedtuple(name, COLUMN_TYPES[name])
    return [
        row_type(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, ignoring order and comparing floats to nine significant digits."""

    def sort_rows(rows) -> list[tuple]:
        rows = (
            collect_tuples(rows)
            if isinstance(rows, DataFrame | pa.Table)
            else map(tuple, rows)
        )
        return sorted(
            rows,
            key=lambda row: [
                f"{cell:.6e}" if isinstance(cell, float) else repr(cell) for cell in row
            ],
        )

    def is_close(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def as_if_large(spark: SparkSession):
    """Temporarily disable AQE partition coalescing and automatic broadcast joins so small inputs run like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
