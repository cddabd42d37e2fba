"""Register a published catalog in the Spark catalog, so that sessions can query it without this library.

    <database>.<table>_files          an external table with a partition for every folder that the table has had
    <database>.current_version        a one-row view that lists the folders of the latest version
    <database>.<table>                a view of the rows in those folders
    <database>.vw_breed_dataset_summary

No data is copied. A load adds its folders as partitions, which no query reads yet, and then alters `current_version`.
A query resolves that view once, so it sees a consistent snapshot of all four tables from before or after the load.
The tables and views persist with a Hive metastore; otherwise they are available to all sessions of the application
until it ends.
"""

from __future__ import annotations

import hashlib
import re
from itertools import batched

from pyspark.sql import SparkSession

from boxledger.filesystem import HadoopDirectory
from boxledger.operators.reports import SUMMARY_VIEW
from boxledger.schema import TABLES
from boxledger.sinks.summary_view import build_summary_query, summary_cast_expressions
from boxledger.sinks.versions import VersionedTableStore

# Version metadata key for the name of the Spark database to keep in sync.
DATABASE_METADATA_KEY = "spark_database"

_PARTITIONS_PER_STATEMENT = 500


def register_latest_version(
    spark: SparkSession, location: str, replace_view: bool = False
) -> None:
    """Point the Spark tables and views at the latest version at `location`, creating any that are missing.

    Does nothing unless the version's metadata has a `DATABASE_METADATA_KEY` entry. An existing summary view is kept,
    regardless of its definition, unless `replace_view` is set.
    """
    location = HadoopDirectory(spark, location).absolute()
    version = VersionedTableStore(spark, location).current()
    if not (database := version.notes.get(DATABASE_METADATA_KEY)):
        return
    prefix = f"{quote_database_name(database)}."
    version_view = f"{quote_database_name(database)}.current_version"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_database_name(database)} LOCATION {_sql_string_literal(f'{location}/spark_database')}"
    )
    previous_row = (
        spark.table(version_view).first()
        if spark.catalog.tableExists(version_view)
        else None
    )

    select_exprs = [f"{version.number}L AS version"]
    for table in TABLES:
        files_table, folders_by_id = f"{table.name}_files", {
            _hash_path(path): path for path in version.folders(table.name)
        }
        columns_ddl = ", ".join(
            f"{name} {data_type.simpleString()}"
            for name, data_type in table.columns.items()
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {prefix}{files_table} ({columns_ddl}, folder_id STRING) USING parquet "
            f"PARTITIONED BY (folder_id) LOCATION {_sql_string_literal(f'{location}/spark_database/{files_table}')}"
        )
        registered_ids = previous_row[table.name].split(",") if previous_row else ()
        for id_batch in batched(
            folders_by_id.keys() - registered_ids, _PARTITIONS_PER_STATEMENT
        ):
            partition_specs = " ".join(
                f"PARTITION (folder_id = '{folder_id}') LOCATION {_sql_string_literal(folders_by_id[folder_id])}"
                for folder_id in id_batch
            )
            spark.sql(
                f"ALTER TABLE {prefix}{files_table} ADD IF NOT EXISTS {partition_specs}"
            )
        select_exprs.append(f"'{','.join(folders_by_id)}' AS {table.name}")
    spark.sql(
        f"{'ALTER' if previous_row else 'CREATE'} VIEW {version_view} AS SELECT {', '.join(select_exprs)}"
    )

    for table in TABLES:
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {prefix}{table.name} AS SELECT {', '.join(table.columns)} "
            f"FROM {prefix}{table.name}_files "
            f"WHERE array_contains(split((SELECT {table.name} FROM {version_view}), ','), folder_id)"
        )
    create_clause = (
        "CREATE OR REPLACE VIEW" if replace_view else "CREATE VIEW IF NOT EXISTS"
    )
    query = build_summary_query(prefix, sum_type="DECIMAL(20, 0)")
    spark.sql(
        f"{create_clause} {prefix}{SUMMARY_VIEW} AS SELECT {', '.join(summary_cast_expressions())} FROM ({query})"
    )


def check_table_name_conflicts(spark: SparkSession, database: str) -> None:
    """Raise `ValueError` if a catalog table name is already used by a table that this module didn't create."""
    existing_tables = [
        table.name
        for table in TABLES
        if spark.catalog.tableExists(f"{quote_database_name(database)}.{table.name}")
    ]
    if existing_tables and not spark.catalog.tableExists(
        f"{quote_database_name(database)}.current_version"
    ):
        raise ValueError(
            f"The database {database} has a table {existing_tables[0]} of its own."
        )


def quote_database_name(database: str) -> str:
    """Validate a database name and quote it as a SQL identifier."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"A database name takes only letters, digits and underscores, unlike {database!r}."
        )
    return f"`{database}`"


def _hash_path(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:16]


def _sql_string_literal(value: str) -> str:
    return "'" + re.sub(r"(['\\{])", r"\\\1", value) + "'"
