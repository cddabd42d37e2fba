"""Grid-based spatial join that finds overlapping boxes in dense images without an all-pairs comparison.

If two boxes have IoU >= 0.5, neither is more than twice as wide or tall as the other, and each contains the other's
center. Each box is therefore indexed in one cell: the one containing its center, in a grid whose cell width and height
are the next powers of two above its own. Its matches can only be in the cells it intersects, in that grid and at
adjacent grid levels. Dense cells are salted into tiles, so that even one cell's comparisons spread across many tasks.

Box DataFrames have `image_id` and a `box` struct with `bbox_id` and the corners of a valid box. Edge DataFrames have
`image_id` and two such structs, `one` and `other`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.frames import get_shuffle_partitions
from boxledger.functions.geometry import (
    box_area,
    enclosing_box,
    is_intersection_at_least_half_union,
    has_iou_at_least_half,
    intersection_area,
)
from boxledger.workspace import materialize, materialize_with_metrics

_CELL_KEY = ["image_id", "x_level", "y_level", "x_cell", "y_cell"]

# Probe a box's own grid level and four of the eight adjacent ones; the rest are covered from the other box's side.
_LEVEL_OFFSETS = "array((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))"

_BOXES_PER_TILE = 256


def find_overlap_edges(boxes: DataFrame) -> DataFrame:
    """Return each pair of boxes with IoU >= 0.5 exactly once."""
    return _join_overlapping_boxes(
        _explode_probe_cells(boxes),
        _assign_grid_cells(boxes),
        _CELL_KEY,
        across_groups=False,
    )


def find_cross_group_edges(boxes: DataFrame) -> DataFrame:
    """Return all edges between boxes with different `box.group_id`. Boxes in the same group are never compared."""
    return _join_overlapping_boxes(
        _explode_probe_cells(boxes),
        _assign_grid_cells(boxes),
        _CELL_KEY,
        across_groups=True,
    )


class EdgeSampler:
    """Samples cross-group edges at a cost that is independent of the total number of edges."""

    def __init__(self, boxes: DataFrame):
        self._cell_sizes, metrics = materialize_with_metrics(
            _assign_grid_cells(boxes).groupBy(*_CELL_KEY).count(), most=F.max("count")
        )
        self.fullest_cell: int = metrics["most"]

    def some_links(self, boxes: DataFrame, bucket_size: int) -> DataFrame:
        """Return edges from each box to one random bucket of about `bucket_size` boxes in each cell it intersects."""

        def with_bucket(df: DataFrame, box_column: str) -> DataFrame:
            box_hash = F.xxhash64(
                f"{box_column}.bbox_id", F.lit(box_column), F.lit(bucket_size)
            )
            bucket = F.pmod(box_hash, F.ceil(F.col("count") / bucket_size))
            return (
                df.join(self._cell_sizes, _CELL_KEY)
                .withColumn("share", bucket)
                .drop("count")
            )

        probe_boxes = with_bucket(_explode_probe_cells(boxes), "one")
        indexed_boxes = with_bucket(_assign_grid_cells(boxes), "other")
        return _join_overlapping_boxes(
            probe_boxes, indexed_boxes, [*_CELL_KEY, "share"], across_groups=True
        )


def _grid_level_sql(axis: str) -> str:
    return f"length(bin(box.{axis}max - box.{axis}min))"


def _assign_grid_cells(boxes: DataFrame) -> DataFrame:
    """Assign each box, aliased as `other`, to the grid cell that contains its center."""
    return boxes.selectExpr(
        "image_id",
        "box AS other",
        *(f"{_grid_level_sql(a)} AS {a}_level" for a in "xy"),
        *(
            f"shiftright(box.{a}min + (box.{a}max - box.{a}min) div 2, {_grid_level_sql(a)}) AS {a}_cell"
            for a in "xy"
        ),
    )


def _explode_probe_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box, aliased as `one`, into a row for every cell it probes for matches."""
    repartitioned = boxes.repartition(
        get_shuffle_partitions(boxes.sparkSession), "box.bbox_id"
    )
    probes = repartitioned.selectExpr(
        "*", f"inline({_LEVEL_OFFSETS}) AS (x_step, y_step)"
    )
    for a in "xy":
        cell_range_sql = f"sequence(shiftright(box.{a}min, {a}_level), shiftright(box.{a}max, {a}_level))"
        probes = probes.selectExpr("*", f"{_grid_level_sql(a)} + {a}_step AS {a}_level")
        probes = probes.selectExpr("*", f"explode({cell_range_sql}) AS {a}_cell")
    return probes.selectExpr(
        *_CELL_KEY, "box AS one", "x_step = 0 AND y_step = 0 AS is_own_grid"
    )


def _join_overlapping_boxes(
    probe_boxes: DataFrame,
    indexed_boxes: DataFrame,
    join_keys: list[str],
    across_groups: bool,
) -> DataFrame:
    """Join probe boxes to indexed boxes on `join_keys` and keep the pairs with IoU >= 0.5.

    Each probe is first checked against each group's enclosing box and minimum area, to prune groups it cannot match.
    """
    left = F.col("one")
    right = F.col("other")
    group_keys = [*join_keys, "group_id"]
    indexed_boxes = indexed_boxes.withColumn(
        "group_id", right["group_id"] if across_groups else F.lit(0)
    )
    group_stats = materialize(
        indexed_boxes.groupBy(*group_keys).agg(
            enclosing_box(right).alias("hull"),
            F.min(box_area(right)).alias("least_area"),
            F.ceil(F.count("*") / _BOXES_PER_TILE).alias("tiles"),
        )
    )
    may_match = is_intersection_at_least_half_union(
        intersection_area(left, F.col("hull")), box_area(left), F.col("least_area")
    )
    if across_groups:
        may_match = (left["group_id"] != F.col("group_id")) & may_match

    probes = probe_boxes.join(group_stats, join_keys).where(may_match)
    probes = probes.selectExpr(
        *group_keys, "one", "is_own_grid", "explode(sequence(0L, tiles - 1)) AS tile"
    )
    tiled_boxes = indexed_boxes.join(group_stats, group_keys).selectExpr(
        *group_keys, "other", "pmod(xxhash64(other.bbox_id), tiles) AS tile"
    )
    # Tiles are small in bytes but expensive to compare, so set the partition count to stop AQE from coalescing them.
    num_partitions = get_shuffle_partitions(probe_boxes.sparkSession)
    tile_keys = [*group_keys, "tile"]
    candidate_pairs = probes.repartition(num_partitions, *tile_keys).join(
        tiled_boxes.repartition(num_partitions, *tile_keys), tile_keys
    )
    is_canonical_pair = F.expr("NOT is_own_grid OR one.bbox_id < other.bbox_id")
    return candidate_pairs.where(
        is_canonical_pair & has_iou_at_least_half(left, right)
    ).select("image_id", "one", "other")
