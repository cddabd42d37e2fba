"""K-means clustering of box shapes, using each box's width and height relative to its image."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.functions.geometry import has_valid_image_size, is_valid_box
from boxledger.operators.ordering import number_rows
from boxledger.workspace import materialize_with_count

_SHAPE_FEATURES = ("rel_width", "rel_height")


def cluster_box_shapes(
    catalog: Catalog, grid_size: int = 3, tolerance: float = 0.005
) -> DataFrame:
    """Assign every valid box to the nearest of at most `grid_size` squared centroids.

    Centroids are initialized to the exact means of equal-frequency bins by width, then height. Lloyd's algorithm then
    iterates over all boxes until every centroid is within `tolerance` of its cluster mean. No iteration increases the
    sum of squared distances, so the result is never worse than the initial grid.
    """
    shapes_df, row_count = materialize_with_count(
        catalog.boxes.where(is_valid_box())
        .join(catalog.images.where(has_valid_image_size()), "image_id")
        .selectExpr(
            "bbox_id",
            "(xmax - xmin) / width AS rel_width",
            "(ymax - ymin) / height AS rel_height",
        )
    )
    if not row_count:
        return _with_nearest_centroid(shapes_df, np.zeros((1, 2)))
    mean_exprs = [F.avg(feature).alias(feature) for feature in _SHAPE_FEATURES]
    centroids = _collect_matrix(
        _assign_quantile_grid(shapes_df, row_count, grid_size)
        .groupBy("cell")
        .agg(*mean_exprs)
        .drop("cell")
    )
    while True:
        assigned_df = _with_nearest_centroid(shapes_df, centroids)
        clusters = _collect_matrix(
            assigned_df.groupBy("centre_width", "centre_height").agg(*mean_exprs)
        )
        previous_centroids = clusters[:, :2]
        centroids = clusters[:, 2:]
        # rtol absorbs floating-point differences caused by summation order in clusters of very large outliers.
        if np.allclose(
            previous_centroids, centroids, rtol=1e-12, atol=tolerance / 2**0.5
        ):
            return assigned_df


def _collect_matrix(aggregate_df: DataFrame) -> np.ndarray:
    """Collect a bounded-size aggregate as a matrix, sorted so the result is independent of partitioning."""
    matrix = np.column_stack(
        [column.to_numpy() for column in aggregate_df.toArrow().columns]
    )
    return matrix[np.lexsort(matrix.T[::-1])]


def _assign_quantile_grid(
    shapes_df: DataFrame, row_count: int, grid_size: int
) -> DataFrame:
    """Add `cell`: `grid_size` quantile bins by width, each split likewise by height. Earlier bins get any extra rows."""
    bin_sizes, shapes_df = [row_count], shapes_df.withColumn("cell", F.lit(0))
    for feature in _SHAPE_FEATURES:
        bin_sizes = [
            len(range(offset, size, grid_size))
            for size in bin_sizes
            for offset in range(grid_size)
        ]
        cell_index = sum(
            (F.col("rank") > end).cast("int") for end in accumulate(bin_sizes)
        )
        shapes_df = (
            number_rows(shapes_df, ["cell", feature, "bbox_id"], "rank")
            .withColumn("cell", cell_index)
            .drop("rank")
        )
    return shapes_df


def _with_nearest_centroid(shapes_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    candidate_exprs = (
        f"struct(hypot(rel_width - {width!r}D, rel_height - {height!r}D) AS distance,"
        f" {cluster_no} AS cluster_no, {width!r}D AS centre_width, {height!r}D AS centre_height)"
        for cluster_no, (width, height) in enumerate(centroids.tolist(), start=1)
    )
    nearest_df = shapes_df.selectExpr(
        "*", f"array_min(array({', '.join(candidate_exprs)})) AS nearest"
    )
    return nearest_df.select(*shapes_df.columns, "nearest.*").drop("distance")
