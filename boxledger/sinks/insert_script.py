"""Export the catalog as a SQL INSERT script, for a database that the job cannot connect to.

    <output>/export-<number>/manifest.json                     train_rows, test_rows, total_rows and sql_file
    <output>/export-<number>/inserts/<step>-<table>/part-*     UTF-8 text, to be executed in path order

Parent tables are in earlier steps than their children, so part files within a step can run in parallel. Rows are
rendered as SQL in the scan stage, without a shuffle. A completed export is committed with a single rename.
"""

from __future__ import annotations

import json
import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.filesystem import HadoopDirectory
from boxledger.schema import SPLITS, TABLES, Table
from boxledger.session import run_concurrently

MANIFEST, SCRIPT = "manifest.json", "inserts"
STATEMENTS_PER_PART = 100_000

# Matches from a statement's first letter to the first unquoted semicolon.
_STATEMENT_PATTERN = r"I(?:[^';]++|'[^']*+')*+;"


class ScriptManifest(NamedTuple):
    """The split row counts of a script and the directory containing its part files."""

    train_rows: int
    test_rows: int
    total_rows: int
    sql_file: str


def sql_literal(table: Table, column: str, value: Column) -> Column:
    """Render a value as a standard SQL literal. Only single quotes are escaped, so MySQL needs `NO_BACKSLASH_ESCAPES`."""
    quote, value = F.lit("'"), value.cast("string")
    literal = (
        F.concat(quote, F.replace(value, quote, F.lit("''")), quote)
        if table.is_text(column)
        else value
    )
    return F.coalesce(literal, F.lit("NULL"))


def build_insert_statement(table: Table) -> Column:
    """Return a column expression that renders each row as an INSERT statement."""
    literals = (sql_literal(table, name, F.col(name)) for name in table.columns)
    prefix = f"INSERT INTO {table.name} ({', '.join(table.columns)}) VALUES ("
    return F.concat(F.lit(prefix), F.concat_ws(", ", *literals), F.lit(");"))


def write_insert_script(
    catalog: Catalog, output: str, statements_per_part: int = STATEMENTS_PER_PART
) -> ScriptManifest:
    """Atomically write the script and its manifest as the next numbered export under `output`.

    Row counts are observed during the write, so the manifest and the script reflect the same catalog snapshot.
    """
    output_dir = HadoopDirectory(catalog.spark, output)
    staging_name = f"pending-{uuid.uuid4().hex}"
    observation = Observation()
    counts = (
        F.count_if(F.col("split") == name).alias(f"{name}_rows") for name in SPLITS
    )
    observed_catalog = catalog._replace(
        splits=catalog.splits.observe(observation, *counts)
    )

    def write_table(step: int, table: Table) -> None:
        statements_df = observed_catalog.tables()[table].select(
            build_insert_statement(table)
        )
        writer = statements_df.write.option("maxRecordsPerFile", statements_per_part)
        writer.text(output_dir.path(f"{staging_name}/{SCRIPT}/{step}-{table.name}"))

    run_concurrently(
        catalog.spark,
        *(
            partial(write_table, step, table)
            for step, table in enumerate(TABLES, start=1)
        ),
    )

    name = f"export-{max((int(export.removeprefix('export-')) for export in _list_exports(output_dir)), default=0) + 1:06d}"
    script_path = f"{output_dir.absolute()}/{name}/{SCRIPT}"
    manifest = ScriptManifest(
        **observation.get,
        total_rows=sum(observation.get.values()),
        sql_file=script_path,
    )
    output_dir.create_text(
        f"{staging_name}/{MANIFEST}", json.dumps(manifest._asdict(), indent=2)
    )
    if not output_dir.rename_if_free(staging_name, name):
        raise FileExistsError(output_dir.path(name))
    return manifest


def read_latest_manifest(spark: SparkSession, output: str) -> ScriptManifest:
    """Return the manifest of the latest completed export under `output`."""
    output_dir = HadoopDirectory(spark, output)
    if not (exports := _list_exports(output_dir)):
        raise FileNotFoundError(f"No script has been exported to {output}.")
    return ScriptManifest(
        **json.loads(output_dir.read_text(f"{exports[-1]}/{MANIFEST}"))
    )


def read_statements(spark: SparkSession, manifest: ScriptManifest) -> DataFrame:
    """Return (table_name, row_id, statement) for each statement in a script.

    String literals may contain newlines and semicolons, so each file is read whole and split on unquoted semicolons.
    """
    parts_df = spark.read.text(
        manifest.sql_file, wholetext=True, recursiveFileLookup=True
    )
    statements_df = parts_df.select(
        F.explode(F.regexp_extract_all("value", F.lit(_STATEMENT_PATTERN), 0)).alias(
            "statement"
        )
    )
    return statements_df.select(
        F.regexp_extract("statement", r"INTO (\w+)", 1).alias("table_name"),
        F.regexp_extract("statement", r"VALUES \(([^,]+)", 1)
        .try_cast("long")
        .alias("row_id"),
        "statement",
    )


def _list_exports(output_dir: HadoopDirectory) -> list[str]:
    return [name for name in output_dir.names() if name.startswith("export-")]
