"""Plans for integrity checks on the staged export and audits of the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxledger.catalog import Catalog
from boxledger.jobs import staging
from boxledger.operators import catalog_audits, constraints, labels
from boxledger.operators.reports import build_image_overview
from boxledger.plans.inputs import DataFolder, save_and_reload
from boxledger.schema import DATASET_SPLIT, IMAGES, STAGED_NAMES
from boxledger.sources.tables import read_catalog, read_staged_catalog, read_table
from boxledger.workspace import resolve_output_location


def check_unique(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the duplicate primary and natural keys in the staged export, and save the violating rows."""
    violations_df = _save_violations(
        read_staged_catalog(spark, data_dir), constraints.UNIQUE, output
    )
    return _map_to_staged_names(constraints.find_duplicate_keys(violations_df))


def check_not_null(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the nulls in each required column of the staged export, and save the violating rows."""
    staged_catalog = read_staged_catalog(spark, data_dir)
    _save_violations(staged_catalog, constraints.NOT_NULL, output)
    return _map_to_staged_names(
        constraints.count_row_violations(staged_catalog, [constraints.NOT_NULL]).drop(
            "rule_name"
        )
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged split rows whose split is neither train nor test."""
    splits_df = read_table(spark, data_dir, "staged_splits")
    return splits_df.where(
        constraints.violates_row_rule(DATASET_SPLIT, constraints.DOMAIN)
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the staged foreign key values that have no parent row, and save the orphaned rows."""
    violations_df = _save_violations(
        read_staged_catalog(spark, data_dir), constraints.FOREIGN_KEY, output
    )
    return _map_to_staged_names(constraints.find_missing_parents(violations_df))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged values that would exceed a database's column length limits."""
    return _map_to_staged_names(
        constraints.find_overlong_values(read_staged_catalog(spark, data_dir))
    )


def integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violating rows by staged table and constraint type."""
    return _map_to_staged_names(
        constraints.summarize_integrity(read_staged_catalog(spark, data_dir))
    )


def publish_staged_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the valid staged rows as a catalog, quarantine the rest, and return row counts by outcome."""
    staged_catalog = read_staged_catalog(spark, data_dir)
    version = staging.publish_staged_catalog(
        staged_catalog, resolve_output_location(spark, output, "catalog")
    )
    return _map_to_staged_names(staging.count_outcomes(version))


def merge_staged_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the staged export into the stored catalog on natural keys, inserting only new rows."""
    inputs = DataFolder(spark, data_dir)
    version = staging.merge_staged_catalog(
        inputs.catalog, inputs.staged, resolve_output_location(spark, output, "catalog")
    )
    return build_image_overview(
        version.catalog()._replace(images=version.read(IMAGES.name)), "is_new"
    )


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths for which the stored and staged images differ."""
    inputs = DataFolder(spark, data_dir)
    return catalog_audits.compare_images(
        inputs.table("images"), inputs.table("staged_images")
    )


def label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the breeds with images listed under a different label, along with the breed that owns that label."""
    return labels.find_label_mismatches(read_catalog(spark, data_dir))


def path_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored images whose breed or file name is inconsistent with their path."""
    return catalog_audits.check_path_consistency(read_catalog(spark, data_dir))


def box_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored boxes that are degenerate or extend beyond their image bounds."""
    return catalog_audits.check_box_bounds(read_catalog(spark, data_dir))


def breed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images per breed that are missing a split, size, box or annotation file."""
    inputs = DataFolder(spark, data_dir)
    return catalog_audits.compute_breed_completeness(inputs.catalog, inputs.files)


def _save_violations(
    staged_catalog: Catalog, rule: str, output: str | None
) -> DataFrame:
    return save_and_reload(
        constraints.find_violating_rows(staged_catalog, [rule]),
        f"{rule}_violations",
        output,
    )


def _map_to_staged_names(results_df: DataFrame) -> DataFrame:
    return results_df.replace(STAGED_NAMES, subset=["table_name"])
