"""Bounding box geometry. Boxes are treated as continuous rectangles with integer corners.

Each function reads `xmin`, `ymin`, `xmax` and `ymax` from the given struct, or from top-level columns if none is given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxledger.schema import CORNER_COLUMNS


def corner_columns(box: Column | None = None) -> list[Column]:
    return [F.col(name) if box is None else box[name] for name in CORNER_COLUMNS]


def is_valid_box(box: Column | None = None) -> Column:
    """Return whether the box has a positive width and height."""
    xmin, ymin, xmax, ymax = corner_columns(box)
    return (xmax > xmin) & (ymax > ymin)


def box_area(box: Column | None = None) -> Column:
    """Return width times height, which may be zero or negative for an invalid box."""
    xmin, ymin, xmax, ymax = corner_columns(box)
    return (xmax - xmin) * (ymax - ymin)


def intersection_area(box_a: Column, box_b: Column) -> Column:
    """Return the area of the intersection of two boxes."""

    def overlap_length(min_field: str, max_field: str) -> Column:
        return F.greatest(
            F.least(box_a[max_field], box_b[max_field])
            - F.greatest(box_a[min_field], box_b[min_field]),
            F.lit(0),
        )

    return overlap_length("xmin", "xmax") * overlap_length("ymin", "ymax")


def intersection_over_union(box_a: Column, box_b: Column) -> Column:
    """Return the intersection over union (IoU) of two valid boxes."""
    intersection = intersection_area(box_a, box_b)
    return intersection / (
        (box_area(box_a) - intersection).cast("double") + box_area(box_b)
    )


def has_iou_at_least_half(box_a: Column, box_b: Column) -> Column:
    """Return whether `intersection_over_union` is at least 0.5, using exact integer arithmetic."""
    (xmin_a, ymin_a, xmax_a, ymax_a), (xmin_b, ymin_b, xmax_b, ymax_b) = corner_columns(
        box_a
    ), corner_columns(box_b)
    overlaps = (
        (xmin_a < xmax_b) & (xmin_b < xmax_a) & (ymin_a < ymax_b) & (ymin_b < ymax_a)
    )
    return overlaps & is_intersection_at_least_half_union(
        intersection_area(box_a, box_b), box_area(box_a), box_area(box_b)
    )


def is_intersection_at_least_half_union(
    intersection: Column, area_a: Column, area_b: Column
) -> Column:
    """Return whether `intersection` is at least half the union area, using only subtraction to avoid overflow."""
    return intersection - (area_a - intersection) >= area_b - intersection


def enclosing_box(box: Column | None = None) -> Column:
    """Return an aggregate expression for the smallest box that encloses every box in a group."""
    agg_specs = zip((F.min, F.min, F.max, F.max), corner_columns(box), CORNER_COLUMNS)
    return F.struct(
        *(agg_func(corner).alias(name) for agg_func, corner, name in agg_specs)
    )


def has_valid_image_size() -> Column:
    """Return whether the row's image has a non-null, positive `width` and `height`."""
    return (F.col("width") > 0) & (F.col("height") > 0)


def full_image_box() -> Column:
    """Return a box that covers the entire image."""
    return F.expr("named_struct('xmin', 0L, 'ymin', 0L, 'xmax', width, 'ymax', height)")
