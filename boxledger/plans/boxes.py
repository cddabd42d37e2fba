"""Plans for statistics, geometry and lightweight models over the stored images and boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxledger.operators import (
    coverage,
    distributions,
    framing,
    overlap,
    shape_clusters,
    size_estimates,
)
from boxledger.sources.tables import read_catalog


def breed_split_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct image counts and box statistics by breed and split, with subtotals."""
    return distributions.compute_breed_split_rollup(read_catalog(spark, data_dir))


def boxes_per_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of boxes per image in each split, including images without boxes."""
    return distributions.compute_box_count_distribution(read_catalog(spark, data_dir))


def largest_boxes_per_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest boxes per breed, to expose outliers that skew its mean area."""
    return distributions.get_largest_boxes_per_breed(read_catalog(spark, data_dir))


def box_area_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box area percentiles per breed."""
    return distributions.compute_box_area_percentiles(read_catalog(spark, data_dir))


def split_area_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the box area distribution shift between train and test for each breed."""
    return distributions.compute_split_area_shift(read_catalog(spark, data_dir))


def approx_box_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box area quantiles per split."""
    return distributions.estimate_box_area_quantiles(read_catalog(spark, data_dir))


def frequent_image_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the resolutions that account for at least 1% of the images with a known size."""
    return distributions.find_frequent_image_sizes(read_catalog(spark, data_dir).images)


def box_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of boxes within an image that overlap enough to be likely annotations of the same animal."""
    return overlap.find_overlap_pairs(read_catalog(spark, data_dir).boxes)


def overlapping_box_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate duplicate (reloaded) and near-duplicate (redrawn) boxes into one record per annotated animal."""
    return overlap.find_overlap_groups(read_catalog(spark, data_dir).boxes)


def box_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each image its boxes cover, counting overlapping areas once."""
    catalog = read_catalog(spark, data_dir)
    return coverage.compute_box_coverage(catalog.images, catalog.boxes)


def box_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each box to the nearest of up to nine k-means centroids, by width and height relative to its image."""
    return shape_clusters.cluster_box_shapes(read_catalog(spark, data_dir))


def estimate_missing_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sizes of images that have boxes but no recorded size."""
    return size_estimates.estimate_missing_sizes(read_catalog(spark, data_dir))


def breed_from_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test image's breed from framing geometry alone, to measure label leakage through framing."""
    return framing.predict_breed_from_geometry(read_catalog(spark, data_dir))
