"""Table-level validation of schema constraints.

Key constraints are evaluated with a single aggregation that counts the occurrences of each key value in each table.
Partial aggregation runs before the shuffle, so key skew does not affect the run time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.functions.numbers import sum_or_zero
from boxledger.schema import TABLES, Table
from boxledger.workspace import materialize

UNIQUE = "unique"
NOT_NULL = "not_null"
DOMAIN = "domain"
FOREIGN_KEY = "foreign_key"
LENGTH = "length"

# Rules that every catalog must satisfy. Length limits apply only when writing to a database.
SCHEMA_RULES = (UNIQUE, NOT_NULL, DOMAIN, FOREIGN_KEY)
ALL_RULES = (*SCHEMA_RULES, LENGTH)

# Rules that cannot be evaluated on a single row.
_KEY_RULES = (UNIQUE, FOREIGN_KEY)

# Row-level validity is encoded as an extra key column that maps to bitmap word 0 (valid) or 1 (invalid).
_VERDICT, _SOUND, _FAULTY = "verdict", 0, 1

_VIOLATIONS_TYPE = (
    "ARRAY<STRUCT<rule_name: STRING, column_name: STRING, value: STRING>>"
)


class Check(NamedTuple):
    """A validation rule applied to one column of a table."""

    table: Table
    rule: str
    column: str

    @property
    def failure(self) -> str:
        """SQL predicate for a violation, evaluated on `_count_key_usage` rows for key rules and table rows otherwise."""
        table, rule, column = self
        if rule == UNIQUE:
            return f"column_name = '{column}' AND {table.name} > 1"
        if rule == FOREIGN_KEY:
            return f"column_name = '{column}' AND {table.name} > 0 AND {table.parent.name} = 0"
        if rule == NOT_NULL:
            return f"{column} IS NULL"
        if rule == DOMAIN:
            return f"{column} NOT IN ({', '.join(map(repr, table.domains[column]))})"
        return f"char_length({column}) > {table.max_chars[column]}"

    @property
    def labels(self) -> str:
        """SQL select list that identifies this check in a result."""
        return f"'{self.table.name}' AS table_name, '{self.rule}' AS rule_name, '{self.column}' AS column_name"


class ValidationStats(NamedTuple):
    """Validation results from a single scan of each table. Row counts are keyed by table name."""

    sound_rows: dict[str, int]
    faulty_rows: dict[str, int]
    has_suspect_keys: bool


def build_checks(rules: Sequence[str], tables: Sequence[Table] = TABLES) -> list[Check]:
    """Expand the given rules into one check per applicable column of each table."""

    def get_columns_by_rule(table: Table) -> dict[str, Collection[str]]:
        return {
            UNIQUE: table.unique,
            NOT_NULL: table.required,
            DOMAIN: table.domains,
            FOREIGN_KEY: [table.parent.key] if table.parent else [],
            LENGTH: table.max_chars,
        }

    return [
        Check(table, rule, column)
        for table in tables
        for rule in rules
        for column in get_columns_by_rule(table)[rule]
    ]


def violates_row_rule(table: Table, rule: str) -> Column:
    """Return a predicate for rows of `table` that violate `rule` (`not_null`, `domain` or `length`) in any column."""
    return _any_check_fails(build_checks([rule], [table]))


def find_key_violations(
    catalog: Catalog, rules: Sequence[str] = SCHEMA_RULES
) -> DataFrame:
    """Return duplicate and orphaned key values, with their row count in each table."""
    checks = build_checks([rule for rule in rules if rule in _KEY_RULES])
    return _count_key_usage(catalog, checks).where(_any_check_fails(checks))


def collect_validation_stats(
    catalog: Catalog, rules: Sequence[str] = SCHEMA_RULES, among: Catalog | None = None
) -> ValidationStats:
    """Run row-level checks and screen for key violations in the same scan. Keys are read from `among` if given."""
    key_checks = build_checks([rule for rule in rules if rule in _KEY_RULES])
    row_rules = [rule for rule in rules if rule not in _KEY_RULES]

    def flag_rows(table: Table) -> DataFrame:
        df = catalog.tables()[table]
        keys_df = (among or catalog).tables()[table]
        word_index = F.when(
            _any_check_fails(build_checks(row_rules, [table])), _FAULTY
        ).otherwise(_SOUND)
        flagged_df = df.withColumn(_VERDICT, word_index.cast("long") * 64)
        return (
            flagged_df
            if keys_df is df
            else union_all([flagged_df.select(_VERDICT), keys_df])
        )

    def count_rows(status: int) -> Column:
        has_status = (F.col("column_name") == _VERDICT) & (F.col("word") == status)
        return F.struct(
            *(
                sum_or_zero(F.when(has_status, F.col(table.name))).alias(table.name)
                for table in TABLES
            )
        )

    bitmap_df = _flag_suspect_bitmap_words(
        Catalog.build(flag_rows), key_checks, _VERDICT
    )
    valid_counts, invalid_counts, suspect_count = bitmap_df.agg(
        count_rows(_SOUND), count_rows(_FAULTY), F.count_if("is_suspect")
    ).first()
    return ValidationStats(
        valid_counts.asDict(), invalid_counts.asDict(), suspect_count > 0
    )


def has_key_violations(
    catalog: Catalog,
    rules: Sequence[str] = SCHEMA_RULES,
    stats: ValidationStats | None = None,
) -> bool:
    """Return whether any key constraint is violated. The exact check runs only if the stats report suspect keys."""
    return (
        stats or collect_validation_stats(catalog, rules)
    ).has_suspect_keys and find_key_violations(catalog, rules).count() > 0


def get_invalid_row_counts(stats: ValidationStats) -> list[Row]:
    """Return each table's `row_count` and `faulty_rows`, the number of rows that fail a row-level check."""
    return [
        Row(
            table_name=name,
            row_count=stats.sound_rows[name] + invalid_count,
            faulty_rows=invalid_count,
        )
        for name, invalid_count in stats.faulty_rows.items()
    ]


def with_violations(catalog: Catalog, rules: Sequence[str] = SCHEMA_RULES) -> Catalog:
    """Add a `faults` array to every row, with a (rule_name, column_name, value) struct for each failed check.

    Nulls violate only `not_null`. A parent row satisfies a foreign key even if it fails other checks.
    """
    key_checks = build_checks([rule for rule in rules if rule in _KEY_RULES])
    key_violations_df = (
        materialize(find_key_violations(catalog, rules)) if key_checks else None
    )

    def add_violations(table: Table) -> DataFrame:
        df = flagged_df = catalog.tables()[table]
        flag_cols = {
            check: f"fails_{check.rule}_{check.column}"
            for check in key_checks
            if check.table is table
        }
        for column in dict.fromkeys(check.column for check in flag_cols):
            column_checks = [check for check in flag_cols if check.column == column]
            invalid_keys_df = key_violations_df.where(
                _any_check_fails(column_checks)
            ).selectExpr(
                f"{'text' if table.is_text(column) else 'number'} AS {column}",
                *(f"{check.failure} AS {flag_cols[check]}" for check in column_checks),
            )
            flagged_df = flagged_df.join(invalid_keys_df, column, "left")
        violation_exprs = (
            f"if({flag_cols.get(c, c.failure)}, struct('{c.rule}', '{c.column}', string({c.column})), NULL)"
            for c in build_checks(rules, [table])
        )
        violations_sql = f"array_compact(CAST(array({', '.join(violation_exprs)}) AS {_VIOLATIONS_TYPE}))"
        return flagged_df.selectExpr(*df.columns, f"{violations_sql} AS faults")

    return Catalog.build(add_violations)


def find_violating_rows(
    catalog: Catalog, rules: Sequence[str] = SCHEMA_RULES
) -> DataFrame:
    """Union the rows with violations from all tables, tagged with `table_name`. Columns from other tables are null."""
    return union_all(
        df.where("size(faults) > 0").selectExpr(f"'{table.name}' AS table_name", "*")
        for table, df in with_violations(catalog, rules).tables().items()
        if build_checks(rules, [table])
    )


def count_row_violations(catalog: Catalog, rules: Sequence[str]) -> DataFrame:
    """Return the number of `violations` for each row-level check, along with its table's `row_count`."""
    result_dfs = []
    for table, df in catalog.tables().items():
        if checks := build_checks(
            [rule for rule in rules if rule not in _KEY_RULES], [table]
        ):
            result_exprs = (
                f"({c.labels}, count(*) AS row_count, count_if({c.failure}) AS violations)"
                for c in checks
            )
            result_dfs.append(
                df.selectExpr(f"array({', '.join(result_exprs)}) AS results")
            )
    return union_all(result_dfs).selectExpr("inline(results)")


def count_key_violations(catalog: Catalog) -> DataFrame:
    """Return `violations`, the number of affected rows, for each uniqueness and foreign key check."""
    checks = build_checks(_KEY_RULES)
    result_exprs = (
        f"({c.labels}, coalesce(sum(if({c.failure}, {c.table.name}, 0)), 0) AS violations)"
        for c in checks
    )
    totals_df = _count_key_usage(catalog, checks).selectExpr(
        f"array({', '.join(result_exprs)}) AS results"
    )
    return totals_df.selectExpr("inline(results)")


def find_duplicate_keys(violations_df: DataFrame) -> DataFrame:
    """Return each duplicate key in the output of `find_violating_rows`, with its total and distinct row counts."""
    row_struct = F.struct(
        *(
            name
            for name in violations_df.columns
            if name not in ("table_name", "faults")
        )
    )
    return (
        _explode_violations(violations_df, UNIQUE)
        .groupBy("table_name", "column_name", F.col("value").alias("key_value"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(row_struct).alias("version_count"),
        )
    )


def find_missing_parents(violations_df: DataFrame) -> DataFrame:
    """Return each orphaned foreign key in the output of `find_violating_rows`, with its row count."""
    return (
        _explode_violations(violations_df, FOREIGN_KEY)
        .groupBy(
            "table_name", F.col("value").cast("long").alias("missing_id"), "column_name"
        )
        .agg(F.count("*").alias("row_count"))
    )


def find_overlong_values(catalog: Catalog) -> DataFrame:
    """Find values that exceed their database column's length limit, measured in code points."""

    def unpivot_lengths(table: Table, df: DataFrame) -> DataFrame:
        stack_args = (
            f"'{name}', {table.key}, char_length({name}), {limit}"
            for name, limit in table.max_chars.items()
        )
        stack_sql = f"stack({len(table.max_chars)}, {', '.join(stack_args)}) AS (column_name, row_id, char_count, max_chars)"
        return df.where(violates_row_rule(table, LENGTH)).selectExpr(
            f"'{table.name}' AS table_name", stack_sql
        )

    lengths_df = union_all(
        unpivot_lengths(table, df)
        for table, df in catalog.tables().items()
        if table.max_chars
    )
    return lengths_df.where("char_count > max_chars")


def summarize_integrity(
    catalog: Catalog, rules: Sequence[str] = ALL_RULES
) -> DataFrame:
    """Count violating rows per table and rule, including zero counts. A row is counted once per rule."""
    count_exprs = [
        F.count_if(F.array_contains("faults.rule_name", rule)).alias(rule)
        for rule in rules
    ]
    table_counts_df = union_all(
        df.agg(F.lit(table.name).alias("table_name"), *count_exprs)
        for table, df in with_violations(catalog, rules).tables().items()
    )
    return table_counts_df.unpivot("table_name", list(rules), "rule_name", "violations")


def unpivot_table(table: Table, df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Unpivot `columns` to (table_name, column_name, number, text), with each value in the column matching its type.

    Columns that `table` doesn't declare must be numeric.
    """
    text_cols = set(filter(table.is_text, table.columns))
    stack_args = (
        f"'{c}', bigint(NULL), {c}" if c in text_cols else f"'{c}', {c}, string(NULL)"
        for c in columns
    )
    stack_sql = (
        f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, number, text)"
    )
    return df.selectExpr(f"'{table.name}' AS table_name", stack_sql)


def _any_check_fails(checks: Sequence[Check]) -> Column:
    return F.expr(" OR ".join(check.failure for check in checks) or "false")


def _unpivot_key_columns(
    catalog: Catalog, checks: Sequence[Check], *extra_columns: str
) -> DataFrame:
    """Unpivot the checked key columns, the parent keys they reference and `extra_columns`, dropping nulls."""
    columns_by_table = {table: set(extra_columns) for table in TABLES}
    for table, rule, column in checks:
        columns_by_table[table].add(column)
        if rule == FOREIGN_KEY:
            columns_by_table[table.parent].add(column)
    unpivoted_dfs = (
        unpivot_table(table, df, sorted(columns_by_table[table]))
        for table, df in catalog.tables().items()
        if columns_by_table[table]
    )
    return union_all(unpivoted_dfs).where("number IS NOT NULL OR text IS NOT NULL")


def _count_key_usage(catalog: Catalog, checks: Sequence[Check]) -> DataFrame:
    """Count the rows for each key value from `_unpivot_key_columns`, with one count column named after each table."""
    count_exprs = (
        F.expr(f"count_if(table_name = '{table.name}') AS {table.name}")
        for table in TABLES
    )
    return (
        _unpivot_key_columns(catalog, checks)
        .groupBy("number", "text", "column_name")
        .agg(*count_exprs)
    )


def _flag_suspect_bitmap_words(
    catalog: Catalog, checks: Sequence[Check], *extra_columns: str
) -> DataFrame:
    """Group keys into 64-bit bitmap words with per-table row counts, and set `is_suspect` where a check fails.

    A word contains a duplicate key if it has more rows than set bits, and an orphaned key if one of its bits is unset
    in the parent table. String keys are hashed and only checked for uniqueness, so they are the only source of false
    positives. Each task shuffles one row per word.
    """

    def bitmap_sql(table: Table) -> str:
        return (
            f"bit_or(if(table_name = '{table.name}', shiftleft(1L, int(key & 63)), 0L))"
        )

    def violation_sql(table: Table, rule: str, column: str) -> str:
        if rule == UNIQUE:
            return f"column_name = '{column}' AND count_if(table_name = '{table.name}') > bit_count({bitmap_sql(table)})"
        return f"column_name = '{column}' AND ({bitmap_sql(table)} & ~{bitmap_sql(table.parent)}) <> 0"

    keys_df = _unpivot_key_columns(catalog, checks, *extra_columns).withColumn(
        "key", F.coalesce("number", F.xxhash64("text"))
    )
    is_suspect = F.expr(
        " OR ".join(violation_sql(*check) for check in checks) or "false"
    ).alias("is_suspect")
    count_exprs = (
        F.expr(f"count_if(table_name = '{table.name}') AS {table.name}")
        for table in TABLES
    )
    return keys_df.groupBy(F.shiftright("key", 6).alias("word"), "column_name").agg(
        is_suspect, *count_exprs
    )


def _explode_violations(violations_df: DataFrame, rule: str) -> DataFrame:
    return violations_df.select("*", F.inline("faults")).where(
        F.col("rule_name") == rule
    )
