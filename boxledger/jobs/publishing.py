"""Publish a catalog as named tables, with a persistent summary view that reflects all later loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.jobs import exports, load
from boxledger.operators.reports import SUMMARY_VIEW
from boxledger.sinks import named_tables
from boxledger.sinks.database import Database
from boxledger.sinks.summary_view import build_summary_query, summary_cast_expressions
from boxledger.sinks.versions import VersionedTableStore
from boxledger.sources.annotations import AnnotationFiles


def publish_with_view(
    catalog: Catalog, output: str, database: str | Database, replace_view: bool = False
) -> None:
    """Write the four tables and create `SUMMARY_VIEW` on them. An existing view is kept unless `replace_view` is set.

    Args:
        database: either the name of a Spark database, which exposes current and future data published at `output`, or
            a SQL database to export the rows to. Rows that exceed its length limits go to `quarantine_of(output)`.
    """
    spark = catalog.spark
    if isinstance(database, Database):
        exports.export_to_database(
            catalog, database, load.quarantine_of(output), resume=True
        )
        database.define_view(
            spark,
            SUMMARY_VIEW,
            build_summary_query(column_names=database.column_names),
            replace_view,
        )
    else:
        named_tables.check_table_name_conflicts(spark, database)
        VersionedTableStore(spark, output).publish(
            catalog.named(), **{named_tables.DATABASE_METADATA_KEY: database}
        )
        named_tables.register_latest_version(spark, output, replace_view)


def read_view(spark: SparkSession, database: str | Database) -> DataFrame:
    """Read the persistent summary view, which is available to any session."""
    if isinstance(database, Database):
        return database.read_view(spark, SUMMARY_VIEW).selectExpr(
            *summary_cast_expressions()
        )
    return spark.table(f"{named_tables.quote_database_name(database)}.{SUMMARY_VIEW}")


def publish_and_reload(
    catalog: Catalog,
    annotation_files: DataFrame | AnnotationFiles,
    output: str,
    database: str | Database,
    replace_view: bool = False,
) -> DataFrame:
    """Publish a catalog with its view, load the annotations into it, and return before and after snapshots of the view.

    The `stage` column is `published` before the load and `reloaded` after it. Each snapshot is read in a new session
    and saved under `<output>/readings`.
    """
    spark = catalog.spark
    snapshots_path = f"{output}/readings"

    def snapshot_view(stage: str) -> DataFrame:
        reader_session = spark.newSession()
        VersionedTableStore(reader_session, snapshots_path).publish(
            {stage: read_view(reader_session, database)}
        )
        return (
            VersionedTableStore(spark, snapshots_path)
            .current()
            .read(stage)
            .select(F.lit(stage).alias("stage"), "*")
        )

    publish_with_view(catalog, output, database, replace_view)
    before_df = snapshot_view("published")
    sql_database = database if isinstance(database, Database) else None
    load.load_annotations(spark, annotation_files, output, database=sql_database)
    return union_all([before_df, snapshot_view("reloaded")])
