"""Isolate skewed keys whose groups are too large to process in one piece."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.workspace import materialize_with_count

# Maximum number of boxes to compare pairwise or collect into a single row.
SKEW_THRESHOLD = 1024


def split_skewed_keys(
    df: DataFrame, key_cols: Sequence[str], threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into (non-skewed, skewed or None). A key is skewed if it has more than `threshold` rows."""
    skewed_keys_df, skewed_key_count = materialize_with_count(
        df.groupBy(*key_cols).count().where(F.col("count") > threshold)
    )
    if not skewed_key_count:
        return df, None
    return df.join(skewed_keys_df, list(key_cols), "left_anti"), df.join(
        skewed_keys_df, list(key_cols), "left_semi"
    )
