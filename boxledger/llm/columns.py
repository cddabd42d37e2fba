"""Column and join helpers that work regardless of a DataFrame's other columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name. No column of `df` starts with it, so it is also safe to use as a prefix."""
    name = "_own"
    while any(column.lower().startswith(name) for column in df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and add each of its fields as a column."""
    tmp = unused_column_name(df)
    struct_df = df.withColumn(tmp, struct)
    return struct_df.withColumns(
        {field: F.col(tmp)[field] for field in struct_df.schema[tmp].dataType.names}
    ).drop(tmp)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str] | Mapping[str, Column]
) -> DataFrame:
    """Add the non-key columns of `lookup_df` to `df` with a null-safe left join.

    `on` lists the join keys that both sides share, or maps each key of `lookup_df` to an expression over `df`.
    """
    join_keys = on if isinstance(on, Mapping) else {name: F.col(name) for name in on}
    aliases = {name: unused_column_name(df) + name for name in lookup_df.columns}
    join_conditions = [
        expr.eqNullSafe(F.col(aliases[name])) for name, expr in join_keys.items()
    ]
    joined_df = df.join(lookup_df.toDF(*aliases.values()), join_conditions, "left")
    value_columns = {
        name: F.col(alias) for name, alias in aliases.items() if name not in join_keys
    }
    return joined_df.withColumns(value_columns).drop(*aliases.values())


def deterministic_uniform(salt: str) -> Column:
    """Return a uniform value in [0, 1) that depends only on `doc_id` and `salt`, so it is stable across task retries."""
    return (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(salt), F.col("doc_id").cast("string")), 11
        )
        / 2.0**53
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's running totals in log2(n) doubling passes, avoiding n appends that each copy the array."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values, scan_step)

    return let(numbers.cast("array<bigint>"), scan)
