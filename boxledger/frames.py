"""Small DataFrame helpers shared across the library."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def has_rows(df: DataFrame) -> bool:
    """Return whether `df` has any rows. Unlike `isEmpty`, this launches no further tasks once a row is found."""
    return bool(df.selectExpr("1").take(1))


def has_row_positions(df: DataFrame) -> bool:
    """Return whether `df` reads directly from Parquet, so `_metadata` exposes each row's file and `row_index`."""
    metadata_columns = df._jdf.queryExecution().analyzed().metadataOutput()
    return (
        metadata_columns.size() == 1
        and "row_index" in metadata_columns.head().dataType().catalogString()
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input with at least one partition per core is returned unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *df.columns)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected to the driver for broadcast.

    Spark broadcasts tables that are small on disk, but ids and paths take many times that space in a hash table.
    """
    return df.hint("merge")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for shuffles that adaptive query execution must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
