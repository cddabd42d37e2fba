"""Generic keyed merges and surrogate key assignment. These return the new state without modifying any table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.frames import disable_broadcast
from boxledger.operators.ordering import number_rows
from boxledger.session import run_concurrently

Transform = Callable[[DataFrame], DataFrame]


def highest_id(stored: DataFrame, id_column: str) -> int:
    """Return the maximum stored id, or 0 if the table is empty. New ids start after this value."""
    max_row = stored.select(id_column).orderBy(F.desc(id_column)).first()
    return max_row[0] if max_row else 0


def assign_surrogate_ids(
    df: DataFrame, order_by: list, stored: DataFrame, id_column: str
) -> DataFrame:
    """Add sequential ids as `id_column`, sorted by `order_by`, after the maximum in `stored`. Gaps are not reused."""
    numbered, max_id = run_concurrently(
        df.sparkSession,
        lambda: number_rows(df, order_by, id_column),
        lambda: highest_id(stored, id_column),
    )
    return numbered.withColumn(id_column, F.col(id_column) + max_id)


def resolve_ids(
    incoming: DataFrame,
    stored: DataFrame,
    natural_key: str,
    id_column: str,
    max_id: int | None = None,
) -> DataFrame:
    """Look up each incoming row's stored id, or assign the next one in `first_seen` order and flag it with `is_new`.

    `incoming` must have one row per natural key, and is evaluated and materialized once. If `stored` is filtered to
    those keys, pass the maximum id of the full table as `max_id`.
    """
    joined = incoming.join(
        disable_broadcast(stored.select(natural_key, id_column)), natural_key, "left"
    )
    is_new = F.isnull(id_column)
    numbered, max_id = run_concurrently(
        incoming.sparkSession,
        lambda: number_rows(joined, [~is_new, "first_seen"], "turn"),
        lambda: highest_id(stored, id_column) if max_id is None else max_id,
    )
    resolved_id = F.coalesce(id_column, F.col("turn") + max_id).alias(id_column)
    return numbered.select(resolved_id, *incoming.columns, is_new.alias("is_new"))


def upsert(
    stored: DataFrame, incoming: DataFrame, key: str, has_all_stored_keys: bool = False
) -> DataFrame:
    """Update stored rows from the incoming rows with the same key, and insert the unmatched incoming rows.

    Only columns present on both sides are updated; other stored columns are preserved, and are null in inserted rows.
    `action` is `inserted`, `updated` or `unchanged`. Both sides must have at most one row per non-null key.
    Set `has_all_stored_keys` if `incoming` has a row for every stored key, so a later join on it needs no shuffle.
    """
    update_columns = [
        name for name in stored.columns if name in incoming.columns and name != key
    ]
    target = stored.withColumn("is_stored", F.lit(True))
    source = incoming.select(key, F.struct(*update_columns).alias("incoming"))
    in_source = F.isnotnull("incoming")
    action = (
        F.when(F.isnull("is_stored"), "inserted")
        .when(
            in_source & ~F.col("incoming").eqNullSafe(F.struct(*update_columns)),
            "updated",
        )
        .otherwise("unchanged")
    )
    merged_columns = (
        (
            F.when(in_source, F.col("incoming")[name])
            .otherwise(F.col(name))
            .alias(name)
            if name in update_columns
            else name
        )
        for name in stored.columns
    )
    joined = disable_broadcast(target).join(
        source, key, "right" if has_all_stored_keys else "full"
    )
    return joined.select(*merged_columns, action.alias("action"))


def append_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append `incoming` to `stored`, flagging appended rows with `is_new`. Columns missing from `incoming` are null."""
    common_columns = [name for name in stored.columns if name in incoming.columns]
    new_rows = incoming.select(*common_columns).withColumn("is_new", F.lit(True))
    return stored.withColumn("is_new", F.lit(False)).unionByName(
        new_rows, allowMissingColumns=True
    )


def insert_absent(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Insert the incoming rows whose key is not in `stored`, leaving existing rows unchanged."""
    return append_rows(
        stored, incoming.join(disable_broadcast(stored.select(key)), key, "left_anti")
    )


def keep_max_per_key(key_columns: Sequence[str], by: str) -> Transform:
    """Return a transform that keeps the row per key that maximizes the SQL expression `by`. Nulls rank lowest."""

    def deduplicate(df: DataFrame) -> DataFrame:
        ranked = F.struct(
            F.expr(by).alias("merge_rank"),
            *(name for name in df.columns if name not in key_columns),
        )
        return (
            df.groupBy(*key_columns)
            .agg(F.max(ranked).alias("best"))
            .select(*key_columns, "best.*")
            .select(*df.columns)
        )

    return deduplicate


def sum_per_key(key_columns: Sequence[str]) -> Transform:
    """Return a transform that groups by `key_columns` and sums all other columns."""
    return lambda df: df.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in key_columns)
    )
