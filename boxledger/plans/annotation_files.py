"""Plans for parsing and validating annotation files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxledger.operators import annotation_audits, annotation_files
from boxledger.plans.inputs import DataFolder


def annotation_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file under the annotation root, for any supported spelling of the directory name."""
    files_df = DataFolder(spark, data_dir).files
    return files_df.selectExpr(
        "annotation_path", "root_folder", "bigint(octet_length(xml_text)) AS size_bytes"
    )


def annotation_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored image to the first of its four candidate annotation paths that exists."""
    inputs = DataFolder(spark, data_dir)
    return annotation_files.match_files(
        inputs.table("images"), inputs.files.select("annotation_path")
    )


def annotation_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw bounding box coordinates of every annotated object."""
    return annotation_files.box_texts(DataFolder(spark, data_dir).files)


def valid_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the boxes with a positive width and height, skipping broken files."""
    return annotation_files.extract_valid_boxes(DataFolder(spark, data_dir).files)


def annotation_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the image size from each document, distinguishing missing sizes from invalid ones."""
    return annotation_files.sizes(DataFolder(spark, data_dir).files)


def broken_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that would fail a strict load, and count the stored or listed images that depend on each."""
    inputs = DataFolder(spark, data_dir)
    return annotation_audits.find_broken_annotations(inputs.files, inputs.paths)


def unused_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the annotation files that no load will read."""
    inputs = DataFolder(spark, data_dir)
    return annotation_audits.find_unused_annotations(
        inputs.table("annotation_files"), inputs.paths
    )


def annotation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored images whose boxes or size no longer match their annotation file."""
    inputs = DataFolder(spark, data_dir)
    return annotation_audits.detect_annotation_drift(
        inputs.catalog.images, inputs.catalog.boxes, inputs.matched_files
    )


def object_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects whose name differs from their directory's breed. Loads ignore the object name."""
    return annotation_audits.find_object_name_mismatches(
        DataFolder(spark, data_dir).files
    )
