"""Compute the area of each image covered by the union of its boxes.

Images with at most `skew_threshold` boxes are processed directly. Skewed images are recursively split into tiles until
each tile has at most that many clipped boxes or is fully covered by a single one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.frames import get_shuffle_partitions, union_all
from boxledger.functions.geometry import has_valid_image_size, is_valid_box
from boxledger.operators.crowding import SKEW_THRESHOLD, split_skewed_keys
from boxledger.schema import CORNER_COLUMNS
from boxledger.workspace import materialize, materialize_with_metrics

_TILE_KEY = ["image_id", *(f"tile_{name}" for name in CORNER_COLUMNS)]
_STRIPS_PER_AXIS = 4


def compute_box_coverage(
    images_df: DataFrame, boxes_df: DataFrame, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Compute the exact `covered_area` and `covered_share` of every image with a positive width and height."""
    image_sizes_df = images_df.where(has_valid_image_size()).select(
        "image_id", "width", "height"
    )
    non_skewed_df, skewed_df = split_skewed_keys(
        boxes_df.where(is_valid_box()), ["image_id"], skew_threshold
    )
    coverage_df = image_sizes_df.join(
        _collect_boxes_and_edges(non_skewed_df, ["image_id"]), "image_id", "left"
    )
    covered_area = F.coalesce(_union_area("width", "height"), F.lit(0))
    if skewed_df is not None:
        # The join leaves a skewed image's boxes in one partition, so repartition before tiling multiplies the rows.
        clipped_df = (
            _clip_boxes(skewed_df, image_sizes_df)
            .repartition(get_shuffle_partitions(boxes_df.sparkSession), "bbox_id")
            .drop("bbox_id")
        )
        tiled_areas_df = (
            _compute_tile_areas(clipped_df, skew_threshold)
            .groupBy("image_id")
            .agg(F.sum("area").alias("area"))
        )
        coverage_df = coverage_df.join(tiled_areas_df, "image_id", "left")
        covered_area = F.coalesce("area", covered_area)
    return coverage_df.withColumn("covered_area", covered_area).selectExpr(
        "image_id",
        "covered_area",
        "covered_area / (double(width) * height) AS covered_share",
    )


def _clip_boxes(boxes_df: DataFrame, image_sizes_df: DataFrame) -> DataFrame:
    """Clip each box to its image bounds, using the full image as the initial tile."""
    clipped_df = boxes_df.join(image_sizes_df, "image_id").selectExpr(
        *("bbox_id", "image_id"),
        *(
            "0L AS tile_xmin",
            "0L AS tile_ymin",
            "width AS tile_xmax",
            "height AS tile_ymax",
        ),
        *("greatest(xmin, 0) AS xmin", "greatest(ymin, 0) AS ymin"),
        *("least(xmax, width) AS xmax", "least(ymax, height) AS ymax"),
    )
    return clipped_df.where(is_valid_box())


def _compute_tile_areas(clipped_df: DataFrame, skew_threshold: int) -> DataFrame:
    """Subdivide the tiles until none is skewed, and return the covered `area` of each leaf tile."""
    fills_tile = F.expr(
        " AND ".join(f"{name} = tile_{name}" for name in CORNER_COLUMNS)
    )
    tile_state = (
        F.when(F.bool_or(fills_tile), "filled")
        .when(F.count("*") > skew_threshold, "crowded")
        .otherwise("sparse")
    )
    area_dfs = []
    while True:
        clipped_df = materialize(
            _split_tiles(
                _split_tiles(clipped_df, "xmin", "xmax"), "ymin", "ymax"
            ).distinct()
        )
        tiles_df, metrics = materialize_with_metrics(
            clipped_df.groupBy(*_TILE_KEY).agg(tile_state.alias("state")),
            crowded=F.count_if(F.col("state") == "crowded"),
        )
        filled_df, sparse_df, skewed_df = (
            tiles_df.where(F.col("state") == name)
            for name in ("filled", "sparse", "crowded")
        )
        grouped_df = _collect_boxes_and_edges(
            clipped_df.join(sparse_df, _TILE_KEY, "left_semi"), _TILE_KEY
        )
        area_dfs.append(
            grouped_df.select(
                "image_id", _union_area("tile_xmax", "tile_ymax").alias("area")
            )
        )
        area_dfs.append(
            filled_df.selectExpr(
                "image_id", "(tile_xmax - tile_xmin) * (tile_ymax - tile_ymin) AS area"
            )
        )
        if not metrics["crowded"]:
            return union_all(area_dfs)
        clipped_df = clipped_df.join(skewed_df, _TILE_KEY, "left_semi")


def _split_tiles(clipped_df: DataFrame, min_col: str, max_col: str) -> DataFrame:
    """Split each tile into strips along one axis, and clip its boxes to the strips they overlap."""
    step_sql = f"((tile_{max_col} - tile_{min_col} - 1) div {_STRIPS_PER_AXIS} + 1)"
    starts_sql = f"sequence({min_col} - ({min_col} - tile_{min_col}) % {step_sql}, {max_col} - 1, {step_sql})"
    strip_end = F.expr(f"start + least({step_sql}, tile_{max_col} - start)")
    strips_df = clipped_df.selectExpr("*", f"explode({starts_sql}) AS start")
    tile_bounds = {f"tile_{min_col}": F.col("start"), f"tile_{max_col}": strip_end}
    box_bounds = {
        min_col: F.greatest(min_col, "start"),
        max_col: F.least(max_col, strip_end),
    }
    return strips_df.withColumns({**tile_bounds, **box_bounds}).drop("start")


def _collect_boxes_and_edges(boxes_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Collect each key's distinct `boxes`, sorted by ymin, and the sorted x coordinates of their vertical `edges`."""
    sorted_boxes = F.sort_array(F.collect_set(F.struct("ymin", "ymax", "xmin", "xmax")))
    grouped_df = boxes_df.groupBy(*key_cols).agg(sorted_boxes.alias("boxes"))
    return grouped_df.withColumn(
        "edges", F.sort_array(F.array_union("boxes.xmin", "boxes.xmax"))
    )


def _union_area(xmax_col: str, ymax_col: str) -> Column:
    """Compute the union area of a row's `boxes` with a sweep line, clipped between the origin and the given bounds."""
    edges = F.col("edges")

    def merge_interval(acc: Column, box: Column) -> Column:
        start = F.greatest(acc["reach"], box["ymin"])
        end = F.greatest(start, F.least(box["ymax"], ymax_col))
        return F.struct(
            (acc["length"] + (end - start)).alias("length"), end.alias("reach")
        )

    def add_strip_area(area: Column, index: Column) -> Column:
        start, end = edges[index - 1], edges[index]
        active_boxes = F.filter(
            "boxes", lambda box: (box["xmin"] <= start) & (box["xmax"] >= end)
        )
        covered_height = F.aggregate(
            active_boxes, F.expr("struct(0L AS length, 0L AS reach)"), merge_interval
        )["length"]
        return (
            area
            + F.greatest(F.least(end, xmax_col) - F.greatest(start, F.lit(0)), F.lit(0))
            * covered_height
        )

    strip_indices = F.when(edges.isNotNull(), F.expr("sequence(1, size(edges) - 1)"))
    return F.aggregate(strip_indices, F.expr("0L"), add_strip_area)
