"""Export the diff between two catalog versions as a SQL script, for a database loaded from an earlier export.

    <output>/changes-<before>-<after>/step=<number>/part-*     UTF-8 text, to be executed in path order

Each statement targets a single row by primary key, so database work is proportional to the number of changes. The
steps are ordered so that no constraint is ever violated, and part files within a step can run in parallel:

1. Clear any natural key (path, synset or label) that is reassigned to another row. This lets two rows swap keys.
2. Insert and update rows, parent tables first.
3. Delete rows, child tables first.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.filesystem import HadoopDirectory
from boxledger.frames import union_all
from boxledger.schema import TABLES, Table
from boxledger.session import run_concurrently
from boxledger.sinks.insert_script import (
    STATEMENTS_PER_PART,
    build_insert_statement,
    sql_literal,
)
from boxledger.workspace import materialize, release

# Prefixed to the row id to form a temporary value for a non-nullable natural key while it is being reassigned.
PLACEHOLDER = "vacated by a change script: "

# Matches from a statement's first letter to the first unquoted semicolon.
_STATEMENT_PATTERN = r"[DIU](?:[^';]++|'[^']*+')*+;"


def write_change_script(changes: dict[Table, DataFrame], output: str, name: str) -> str:
    """Atomically write the script to the directory `name` under `output`, and return its path.

    `changes` maps each table to its changed rows as (row_id, old, new); `old` is null for inserts and `new` is null for
    deletes. An existing script with the same name is left in place, so retries are idempotent.
    """
    spark = changes[TABLES[0]].sparkSession
    output_dir = HadoopDirectory(spark, output)
    staging_name = f"pending-{uuid.uuid4().hex}"
    if not output_dir.exists(name):
        materialized_dfs = run_concurrently(
            spark, *(partial(materialize, changes[table]) for table in TABLES)
        )
        writer = union_all(
            map(_build_statements, TABLES, materialized_dfs)
        ).write.option("maxRecordsPerFile", STATEMENTS_PER_PART)
        writer.partitionBy("step").text(output_dir.path(staging_name))
        release(*materialized_dfs)
        if not output_dir.rename_if_free(staging_name, name):
            raise FileExistsError(output_dir.path(name))
    return output_dir.path(name)


def read_change_script(spark: SparkSession, script_path: str) -> DataFrame:
    """Return (step, statement) for each statement. Files are read whole because string literals may contain newlines."""
    parts_df = spark.read.text(script_path, wholetext=True, recursiveFileLookup=True)
    step = (
        F.regexp_extract("_metadata.file_path", r"(\d+)/[^/]+$", 1)
        .cast("long")
        .alias("step")
    )
    return parts_df.select(
        step,
        F.explode(F.regexp_extract_all("value", F.lit(_STATEMENT_PATTERN), 0)).alias(
            "statement"
        ),
    )


def _build_statements(table: Table, changed: DataFrame) -> DataFrame:
    def build_step(step_number: int, df: DataFrame, statement: Column) -> DataFrame:
        return df.select(F.lit(step_number).alias("step"), statement.alias("statement"))

    def build_update(
        values: dict[str, Column], should_set: dict[str, Column]
    ) -> Column:
        set_clauses = {
            name: F.concat(F.lit(f"{name} = "), sql_literal(table, name, values[name]))
            for name in values
        }
        assignments = F.concat_ws(
            ", ", *(F.when(should_set[name], set_clauses[name]) for name in values)
        )
        return F.concat(F.lit(f"UPDATE {table.name} SET "), assignments, where_clause)

    table_index = TABLES.index(table)
    where_clause = F.concat(F.lit(f" WHERE {table.key} = "), "row_id", F.lit(";"))
    is_changed = {
        name: ~F.equal_null(f"old.{name}", f"new.{name}") for name in table.columns
    }
    steps = [
        build_step(
            2 + table_index,
            changed.where("old IS NULL").select("new.*"),
            build_insert_statement(table),
        ),
        build_step(
            2 + table_index,
            changed.dropna(),
            build_update(
                {name: F.col(f"new.{name}") for name in table.columns}, is_changed
            ),
        ),
        build_step(
            9 - table_index,
            changed.where("new IS NULL"),
            F.concat(F.lit(f"DELETE FROM {table.name}"), where_clause),
        ),
    ]
    for name in table.natural_keys:
        key_changes_df = changed.where(is_changed[name])
        reassigned_df = key_changes_df.join(
            key_changes_df.selectExpr(f"new.{name} AS taken"),
            F.expr(f"old.{name} = taken"),
            "left_semi",
        )
        temp_value = (
            F.lit(None)
            if name in table.optional
            else F.concat(F.lit(PLACEHOLDER), "row_id")
        )
        steps.append(
            build_step(1, reassigned_df, build_update({name: temp_value}, is_changed))
        )
    return union_all(steps)
