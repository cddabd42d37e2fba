"""Find boxes in the same image with an IoU of at least 0.5, which probably mark the same animal.

Images with up to `skew_threshold` boxes are processed directly, in a single shuffle. Skewed images use `box_grid`.
Both strategies are exact, and invalid boxes are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.functions.geometry import (
    enclosing_box,
    is_valid_box,
    has_iou_at_least_half,
    intersection_over_union,
)
from boxledger.operators.box_grid import (
    EdgeSampler,
    find_overlap_edges,
    find_cross_group_edges,
)
from boxledger.operators.components import connected_components
from boxledger.operators.crowding import SKEW_THRESHOLD, split_skewed_keys
from boxledger.schema import CORNER_COLUMNS
from boxledger.workspace import materialize

# Initial sample size (boxes per cell that each box is compared with) and its growth factor per edge search.
_FIRST_SHARE, _SHARE_GROWTH = 8, 32


def find_overlap_pairs(
    boxes: DataFrame, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return each overlapping pair, lower id first, with its IoU as `overlap` and a `same_source` flag."""
    valid_boxes = boxes.where(is_valid_box()).select(
        "image_id", F.struct("bbox_id", *CORNER_COLUMNS, "source").alias("box")
    )
    non_skewed, skewed = split_skewed_keys(valid_boxes, ["image_id"], skew_threshold)
    left, right = F.col("one"), F.col("other")
    edges = non_skewed.withColumnRenamed("box", "one").join(
        non_skewed.withColumnRenamed("box", "other"), "image_id"
    )
    edges = edges.where(
        (left["bbox_id"] < right["bbox_id"]) & has_iou_at_least_half(left, right)
    )
    if skewed is not None:
        edges = edges.unionByName(find_overlap_edges(materialize(skewed)))
    return edges.select(
        F.least("one.bbox_id", "other.bbox_id").alias("bbox_id_a"),
        F.greatest("one.bbox_id", "other.bbox_id").alias("bbox_id_b"),
        "image_id",
        intersection_over_union(left, right).alias("overlap"),
        (left["source"] == right["source"]).alias("same_source"),
    )


def find_overlap_groups(
    boxes: DataFrame, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return one row per connected component of overlapping boxes, with its lowest id, size and enclosing box."""
    non_skewed, skewed = split_skewed_keys(
        boxes.where(is_valid_box()), ["image_id"], skew_threshold
    )
    groups = _group_boxes_per_image(non_skewed)
    if skewed is not None:
        groups = groups.unionByName(_group_boxes_by_grid(skewed))
    return groups.select("group_id", "image_id", "box_count", *CORNER_COLUMNS)


def _group_boxes_per_image(boxes: DataFrame) -> DataFrame:
    """Collect each image's boxes into an array and fold over it, merging the groups that each box overlaps."""

    def merge_groups(groups: Column, box: Column) -> Column:
        def overlaps_box(group: Column) -> Column:
            return F.exists(group, lambda member: has_iou_at_least_half(member, box))

        merged_group = F.array_prepend(F.flatten(F.filter(groups, overlaps_box)), box)
        return F.array_append(
            F.filter(groups, lambda group: ~overlaps_box(group)), merged_group
        )

    box_schema = ", ".join(f"{name}: BIGINT" for name in ("bbox_id", *CORNER_COLUMNS))
    initial_groups = F.array().cast(f"ARRAY<ARRAY<STRUCT<{box_schema}>>>")
    per_image = boxes.groupBy("image_id").agg(
        F.collect_list(F.struct("bbox_id", *CORNER_COLUMNS)).alias("boxes")
    )
    return per_image.select(
        "image_id",
        F.explode(F.aggregate("boxes", initial_groups, merge_groups)).alias("members"),
    ).selectExpr(
        "image_id",
        "array_min(members.bbox_id) AS group_id",
        "bigint(size(members)) AS box_count",
        *(f"array_min(members.{name}) AS {name}" for name in ("xmin", "ymin")),
        *(f"array_max(members.{name}) AS {name}" for name in ("xmax", "ymax")),
    )


def _group_boxes_by_grid(boxes: DataFrame) -> DataFrame:
    """Group the boxes of skewed images without enumerating all edges, whose number can be quadratic.

    Identical boxes are deduplicated first. Passes over increasingly large samples then find most connections, and a
    final exhaustive pass finds the rest. Each pass only searches for edges between the groups found so far.
    """
    deduplicated = boxes.groupBy("image_id", *CORNER_COLUMNS).agg(
        F.min("bbox_id").alias("bbox_id"), F.count("*").alias("copies")
    )
    box = F.struct("bbox_id", *CORNER_COLUMNS, F.col("bbox_id").alias("group_id"))
    grouped_boxes = materialize(
        deduplicated.select("image_id", box.alias("box"), "copies")
    )
    sampler = EdgeSampler(grouped_boxes)
    sample_size = _FIRST_SHARE
    while sample_size < sampler.fullest_cell:
        grouped_boxes = materialize(
            _merge_connected_groups(
                grouped_boxes, sampler.some_links(grouped_boxes, sample_size)
            )
        )
        sample_size *= _SHARE_GROWTH
    return (
        _merge_connected_groups(grouped_boxes, find_cross_group_edges(grouped_boxes))
        .groupBy("image_id", F.col("box.group_id").alias("component"))
        .agg(
            F.min("box.bbox_id").alias("group_id"),
            F.sum("copies").alias("box_count"),
            enclosing_box(F.col("box")).alias("hull"),
        )
        .select("image_id", "group_id", "box_count", "hull.*")
    )


def _merge_connected_groups(grouped_boxes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same `box.group_id` to groups connected by `edges`."""
    components = connected_components(
        edges.selectExpr("one.group_id AS one", "other.group_id AS other").distinct()
    )
    joined = grouped_boxes.join(
        components, F.col("box.group_id") == F.col("node"), "left"
    )
    box = F.col("box").withField("group_id", F.coalesce("component", "box.group_id"))
    return joined.select("image_id", box.alias("box"), "copies")
