"""Plans that correct the stored catalog and derive changes by diffing its published versions.

The stored catalog is only the initial state: a rerun with the same `output` continues from the version published there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.jobs import annotation_refresh, corrections
from boxledger.jobs.indexed_catalog import IndexedCatalog
from boxledger.jobs.maintained_summary import get_current_summary
from boxledger.operators.reports import build_image_overview
from boxledger.plans.inputs import DataFolder
from boxledger.schema import BREEDS
from boxledger.sinks.change_script import read_change_script
from boxledger.sources.tables import read_catalog
from boxledger.workspace import materialize, resolve_output_location


def withdraw_leaked_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete stored images listed in both train and test, cascading to splits and boxes; return the deleted images."""
    inputs = DataFolder(spark, data_dir)
    output = resolve_output_location(spark, output, "catalog")
    in_both_splits = (F.min("split") != F.max("split")).alias("in_both")
    leaked_df = materialize(
        inputs.entries.groupBy("relative_path").agg(in_both_splits).where("in_both")
    )
    revision = corrections.remove_images(
        leaked_df, output, cascade=True, initial=inputs.catalog
    )
    return build_image_overview(
        revision.deleted()._replace(breeds=revision.before.read_declared(BREEDS))
    )


def repair_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fix breeds and file names that don't match their paths, deduplicate boxes, and return the change feed."""
    return corrections.repair(
        spark,
        resolve_output_location(spark, output, "catalog"),
        read_catalog(spark, data_dir),
    ).feed()


def sync_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply annotation files added, modified or deleted since the last sync to the catalog, and return its images."""
    inputs = DataFolder(spark, data_dir)
    output = resolve_output_location(spark, output, "catalog")
    revision = annotation_refresh.sync_annotations(
        inputs.table("annotation_files"), output, inputs.catalog
    )
    return build_image_overview(revision.after.catalog())


def repaired_breed_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the catalog and incrementally refresh its saved summary from only the changed images."""
    output = resolve_output_location(spark, output, "catalog")
    IndexedCatalog.opened(spark, output, read_catalog(spark, data_dir))
    get_current_summary(spark, output, f"{output}/summary")
    corrections.repair(spark, output)
    return get_current_summary(spark, output, f"{output}/summary")


def repair_script_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the catalog, export the changes as a SQL script for a database replica, and return its statements."""
    output = resolve_output_location(spark, output, "catalog")
    revision = corrections.repair(spark, output, read_catalog(spark, data_dir))
    return read_change_script(spark, revision.export(f"{output}/scripts"))
