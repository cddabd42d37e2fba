"""Plans for parsing and validating train and test lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxledger.operators import distributions, entries, labels, list_audits
from boxledger.plans.inputs import DataFolder
from boxledger.sources.list_files import DecodedLists, audit_list_files
from boxledger.sources.tables import read_table


def split_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all rows from the readable binary train and test list files."""
    return DecodedLists(read_table(spark, data_dir, "list_files")).rows


def list_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which list files are corrupt or contain rows that a load would silently drop."""
    return audit_list_files(read_table(spark, data_dir, "list_files"))


def split_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries with sequence numbers, in the order used for conflict resolution and ID assignment."""
    return entries.number_entries(DataFolder(spark, data_dir).entries)


def unusable_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered rows that cannot be loaded, with the rejection reason."""
    return (
        entries.find_unusable_rows(read_table(spark, data_dir, "list_entries"))
        .drop("listed_at")
        .distinct()
    )


def path_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the normalized path, breed, file name and stem from every listed path."""
    return entries.extract_path_attributes(read_table(spark, data_dir, "list_entries"))


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts in each delivery's manifest with the entries received."""
    inputs = DataFolder(spark, data_dir)
    return list_audits.reconcile_manifests(
        inputs.table("load_manifests"), inputs.table("list_entries")
    )


def list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the paths that are listed more than once, for example in both train and test."""
    return list_audits.find_list_conflicts(DataFolder(spark, data_dir).entries)


def list_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images per breed that are listed and new, listed and already stored, or stored but not listed."""
    inputs = DataFolder(spark, data_dir)
    return list_audits.compute_list_catalog_coverage(
        inputs.table("images"), inputs.entries
    )


def case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the paths that would collide in a case-insensitive database or file system."""
    inputs = DataFolder(spark, data_dir)
    return list_audits.find_case_collisions(inputs.table("images"), inputs.entries)


def label_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entries whose label is assigned to another breed at that point in the load order."""
    inputs = DataFolder(spark, data_dir)
    return labels.find_label_conflicts(inputs.entries, inputs.table("breeds"))


def label_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group breeds into connected components by shared labels. Each component must be repaired as a unit."""
    inputs = DataFolder(spark, data_dir)
    return labels.group_label_conflicts(inputs.table("breeds"), inputs.entries)


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of listed images, per breed and overall."""
    return distributions.estimate_distinct_images(DataFolder(spark, data_dir).entries)
