"""Row numbers and running totals over a global sort order.

An unpartitioned window, or one partitioned by a skewed key, would run in a single task. Instead, rows are
range-partitioned into consecutive blocks; each is processed independently and offset by the preceding blocks' totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxledger.workspace import materialize_with_metrics

# `monotonically_increasing_id` stores the position within a partition in this many low bits, and the partition id above.
_POSITION_BITS = 33


def with_ordered_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `block`, an id that is non-decreasing along `order` and covers roughly one partition of rows."""
    return _assign_block_positions(rows, order)[0].drop("position")


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. If `order` has no ties, they are independent of partitioning."""
    positioned, has_multiple_blocks = _assign_block_positions(rows, order)
    offsets = [1]
    if has_multiple_blocks:
        # Collects only one count per shuffle partition, regardless of the number of rows.
        block_sizes = dict(positioned.groupBy("block").count().collect())
        offsets = list(
            accumulate(
                (block_sizes.get(block, 0) for block in range(max(block_sizes))),
                initial=1,
            )
        )
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        F.col("block")
    ]
    return positioned.select(*rows.columns, (offset + F.col("position")).alias(name))


def with_running_totals(
    rows: DataFrame, group_by: Sequence[str], order: str, measures: Mapping[str, str]
) -> DataFrame:
    """For each `name: column` in `measures`, add `running_<name>` and `total_<name>`.

    These are the column's cumulative sum within the group, including the current row, and its total for the group.
    `rows` must have a `block` column that is non-decreasing along `order` within each group.
    """
    block_keys = [*group_by, "block"]
    preceding_blocks = (
        Window.partitionBy(*group_by)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    all_blocks = preceding_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_block = (
        Window.partitionBy(*block_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    block_sums = rows.groupBy(*block_keys).agg(
        *(F.sum(column).alias(column) for column in measures.values())
    )
    block_offsets = block_sums.select(
        *block_keys,
        *(
            F.sum(column).over(preceding_blocks).alias(f"running_{name}")
            for name, column in measures.items()
        ),
        *(
            F.sum(column).over(all_blocks).alias(f"total_{name}")
            for name, column in measures.items()
        ),
    )
    return rows.join(block_offsets, block_keys).withColumns(
        {
            f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
            + F.sum(column).over(within_block)
            for name, column in measures.items()
        }
    )


def with_previous(
    rows: DataFrame, group_by: Sequence[str], order: str, column: str
) -> DataFrame:
    """Add `previous_<column>`, the lag of the non-null `column` within each group. `rows` must have a `block` column."""
    block_keys = [*group_by, "block"]
    lag_column = f"previous_{column}"
    last_values = rows.groupBy(*block_keys).agg(
        F.max(F.struct(order, column))[column].alias(column)
    )
    block_lags = last_values.select(
        *block_keys,
        F.lag(column)
        .over(Window.partitionBy(*group_by).orderBy("block"))
        .alias(lag_column),
    )
    lag_within_block = F.lag(column).over(
        Window.partitionBy(*block_keys).orderBy(order)
    )
    return rows.join(block_lags, block_keys).withColumn(
        lag_column, F.coalesce(lag_within_block, lag_column)
    )


def _assign_block_positions(
    rows: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, bool]:
    """Return the rows with their `block` and `position` within it, and whether any row is beyond the first block.

    Range boundaries are sampled and may change on recomputation, so the assignment is materialized before use.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = sorted_rows.withColumn("slot", F.monotonically_increasing_id())
    materialized, metrics = materialize_with_metrics(indexed, last=F.max("slot"))
    block = F.shiftright("slot", _POSITION_BITS)
    position = F.col("slot") % (1 << _POSITION_BITS)
    has_multiple_blocks = (metrics["last"] or 0) >> _POSITION_BITS > 0
    return (
        materialized.select(
            *rows.columns, block.alias("block"), position.alias("position")
        ),
        has_multiple_blocks,
    )
