"""Read the tables in a data folder with their declared schemas.

A table is read from the latest version published in the folder, falling back to `<name>.parquet`, which may be a
single file or a folder of files. Each DataFrame is a snapshot of the files that exist when it is created, so later
loads don't affect it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from boxledger.catalog import Catalog
from boxledger.filesystem import HadoopDirectory
from boxledger.frames import empty_frame
from boxledger.operators.annotation_files import ROOT_FOLDERS
from boxledger.schema import INPUT_SCHEMAS, STAGED_NAMES, TABLES, Table
from boxledger.sinks.versions import VersionedTableStore
from boxledger.sources.folders import read_annotation_tree

_CATALOG_TABLES = {table.name: table for table in TABLES}
_SCHEMAS = {
    **INPUT_SCHEMAS,
    **{table.name: table.schema for table in TABLES},
    **{STAGED_NAMES[table.name]: table.schema for table in TABLES},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input, staged table or catalog table. `annotation_files` falls back to an annotation folder tree."""
    latest_version = (
        VersionedTableStore(spark, data_dir).latest()
        if name in _CATALOG_TABLES
        else None
    )
    if latest_version and name in latest_version.names:
        return latest_version.read_declared(_CATALOG_TABLES[name])
    if name == "annotation_files" and _is_dataset_folder(
        HadoopDirectory(spark, data_dir)
    ):
        return read_annotation_tree(spark, data_dir)
    return _read_parquet_table(spark, data_dir, name)


def read_catalog(
    spark: SparkSession, data_dir: str, missing_as_empty: bool = False
) -> Catalog:
    """Read all four catalog tables from the same version."""
    latest_version = VersionedTableStore(spark, data_dir).latest()

    def read_catalog_table(table: Table) -> DataFrame:
        if latest_version and table.name in latest_version.names:
            return latest_version.read_declared(table)
        if missing_as_empty and not HadoopDirectory(spark, data_dir).exists(
            f"{table.name}.parquet"
        ):
            return empty_frame(spark, table.schema)
        return _read_parquet_table(spark, data_dir, table.name)

    return Catalog.build(read_catalog_table)


def read_staged_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read another site's unvalidated export of the four catalog tables."""
    return Catalog.build(
        lambda table: _read_parquet_table(spark, data_dir, STAGED_NAMES[table.name])
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read `<name>.parquet` as a stream that picks up new files as they are added."""
    reader = spark.readStream.schema(_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The large maxFileAge keeps old files from being skipped. The path is a glob because a plain path must be a folder.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.option("maxFileAge", "36500d").parquet(
        f"{escaped_dir}/{{{name}.parquet}}"
    )


def _is_dataset_folder(folder: HadoopDirectory) -> bool:
    return not folder.exists("annotation_files.parquet") and any(
        map(folder.exists, ROOT_FOLDERS)
    )


def _read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.schema(_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    # Restore the declared column order, as Spark puts partition columns last regardless of the schema.
    return (
        df.selectExpr(*_CATALOG_TABLES[name].columns) if name in _CATALOG_TABLES else df
    )
