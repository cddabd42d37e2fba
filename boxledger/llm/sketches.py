"""Mergeable quantile sketches stored as DataFrames, based on DDSketch (Masson, Rim and Lee, VLDB 2019).

A sketch counts non-negative values in buckets with geometrically growing bounds. It has at most a few thousand rows
regardless of input size, and every quantile estimate is within `RELATIVE_ERROR`. Merging sums the bucket counts and is
exact, so results are independent of partitioning and stored sketches from several loads can be combined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.llm.columns import let, prefix_sums

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build one sketch per key from the non-null values, as (keys..., bucket, count)."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Estimate quantiles per key, as (keys..., count, quantiles).

    Each quantile is the smallest value with at least the given fraction of values at or below it.
    """
    buckets = F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets")
    histograms = sketches.groupBy(*keys).agg(F.sum("count").alias("count"), buckets)

    def estimate_quantiles(cumulative_counts: Column) -> Column:
        def estimate_quantile(fraction: Column) -> Column:
            bucket_index = F.size(
                F.filter(
                    cumulative_counts, lambda count: count < fraction * F.col("count")
                )
            )
            return F.pow(
                F.lit(_BUCKET_GROWTH_FACTOR), F.col("buckets")[bucket_index]["bucket"]
            ) * (2 / (1 + _BUCKET_GROWTH_FACTOR))

        return F.transform(
            F.expr(
                f"array({', '.join(f'{float(fraction)}D' for fraction in fractions)})"
            ),
            estimate_quantile,
        )

    return histograms.select(
        *keys,
        "count",
        let(prefix_sums(F.col("buckets.count")), estimate_quantiles).alias("quantiles"),
    )
