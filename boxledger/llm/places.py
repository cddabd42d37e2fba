"""Skew-tolerant row numbering within groups that may be far too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.llm.columns import join_lookup
from boxledger.operators.ordering import number_rows

_ROWS_PER_SALT_BUCKET = 1024


def with_group_positions(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add `place` (zero-based index in the group by `order_by`), `group_start` and `group_size`. Nulls form a group."""
    numbered_df = number_rows(df, [group_col, *order_by], "number")
    joined_df = join_group_attributes(
        numbered_df, compute_group_extents(numbered_df, group_col), group_col
    )
    return joined_df.withColumn("place", F.col("number") - F.col("group_start")).drop(
        "number"
    )


def compute_group_extents(numbered_df: DataFrame, group_col: str) -> DataFrame:
    """Return (group_col, group_start, group_size) per group. `number` must be contiguous within each group."""
    return numbered_df.groupBy(group_col).agg(
        F.min("number").alias("group_start"), F.count("*").alias("group_size")
    )


def join_group_attributes(
    numbered_df: DataFrame, attributes_df: DataFrame, group_col: str
) -> DataFrame:
    """Join `attributes_df`, which must include the columns from `compute_group_extents`, to each group's rows.

    The join is salted to avoid skew: a group's attributes are replicated for each bucket of its row numbers, so no join
    key has more than `_ROWS_PER_SALT_BUCKET` rows.
    """
    salt_buckets = F.expr(
        f"sequence(group_start div {_ROWS_PER_SALT_BUCKET}, (group_start + group_size - 1) div {_ROWS_PER_SALT_BUCKET})"
    )
    join_keys = {
        group_col: F.col(group_col),
        "stretch": F.expr(f"number div {_ROWS_PER_SALT_BUCKET}"),
    }
    return join_lookup(
        numbered_df,
        attributes_df.withColumn("stretch", F.explode(salt_buckets)),
        join_keys,
    )
