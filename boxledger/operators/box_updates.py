"""Synchronize stored image sizes and boxes with the annotation files.

`matched` always has one row per image_id with its file's `problem`, `width`, `height` and `boxes`, as returned by
`match_files(images, read_annotations(files))`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxledger.frames import disable_broadcast, union_all
from boxledger.operators.annotation_files import has_problem
from boxledger.operators.merge import append_rows, highest_id
from boxledger.operators.ordering import number_rows, with_running_totals
from boxledger.operators.screening import prefilter_by_keys
from boxledger.schema import ANNOTATION_SOURCE, BOUNDING_BOXES, CORNER_COLUMNS
from boxledger.workspace import materialize

# New box ids are allocated from this many interleaved sequences, so that a task can number each one independently.
_NUM_ID_BUCKETS = 1 << 14
_BOX_KEY = ("image_id", *CORNER_COLUMNS)


def backfill_sizes(
    images: DataFrame, matched: DataFrame, join_key: str = "image_id"
) -> DataFrame:
    """Overwrite both width and height for images whose file has a valid size. Both inputs must have `join_key`.

    `action` is `kept` (no valid size), `same`, `filled` (a stored dimension was null) or `overwritten`.
    """
    return _apply_size_updates(
        images.join(
            disable_broadcast(_select_parsed_sizes(matched, join_key)), join_key, "left"
        )
    )


def backfill_sizes_by_id_range(images: DataFrame, matched: DataFrame) -> DataFrame:
    """Like `backfill_sizes`, but range-partition by image_id in one shuffle so that adjacent ids stay together."""
    combined = union_all(
        [
            images.withColumn("is_image", F.lit(True)),
            _select_parsed_sizes(matched, "image_id"),
        ]
    )
    new_sizes = {
        name: F.max(name).over(Window.partitionBy("image_id"))
        for name in ("new_width", "new_height")
    }
    return _apply_size_updates(
        combined.repartitionByRange("image_id")
        .withColumns(new_sizes)
        .where("is_image")
        .drop("is_image")
    )


def is_resized() -> Column:
    """Return whether `backfill_sizes` changed the row."""
    return F.col("action").isin("filled", "overwritten")


def with_box_offsets(matched: DataFrame, box_count: Column) -> DataFrame:
    """Add `box_offset`, which reserves ids for each image's boxes within the id bucket for its image_id.

    This avoids a global sort, and the offsets don't depend on partitioning. The resulting ids have gaps.
    """
    bucket = F.pmod("image_id", _NUM_ID_BUCKETS)
    running_window = (
        Window.partitionBy(bucket)
        .orderBy("image_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return matched.withColumn(
        "box_offset",
        (F.sum(box_count).over(running_window) - box_count) * _NUM_ID_BUCKETS
        + bucket
        + 1,
    )


def build_new_box_rows(max_bbox_id: int, matched: DataFrame) -> DataFrame:
    """Build table rows for the valid boxes in `with_box_offsets` output, with new ids increasing in document order."""
    exploded = matched.select(
        "image_id", "box_offset", F.posexplode("boxes").alias("place", "box")
    )
    bbox_id_sql = f"{max_bbox_id}L + box_offset + place * {_NUM_ID_BUCKETS}L AS bbox_id"
    new_boxes = exploded.selectExpr(
        bbox_id_sql, "image_id", "box.*", f"'{ANNOTATION_SOURCE}' AS source"
    )
    return new_boxes.selectExpr(*BOUNDING_BOXES.columns)


def select_reloadable_boxes(stored_boxes: DataFrame, matched: DataFrame) -> DataFrame:
    """Return the previously loaded annotation boxes of images whose file can be reloaded."""
    return stored_boxes.join(
        _select_reloadable_keys(matched), ["image_id", "source"], "left_semi"
    ).select(*stored_boxes.columns)


def drop_reloadable_boxes(stored_boxes: DataFrame, matched: DataFrame) -> DataFrame:
    """Return all stored boxes except those selected by `select_reloadable_boxes`."""
    return stored_boxes.join(
        _select_reloadable_keys(matched), ["image_id", "source"], "left_anti"
    ).select(*stored_boxes.columns)


def append_boxes(stored_boxes: DataFrame, matched: DataFrame) -> DataFrame:
    """Append every valid box, flagged `is_new`. Nothing is deduplicated, so loading twice duplicates the boxes."""
    new_boxes = build_new_box_rows(
        highest_id(stored_boxes, "bbox_id"), with_box_offsets(matched, F.size("boxes"))
    )
    return append_rows(stored_boxes, new_boxes)


def replace_boxes(stored_boxes: DataFrame, matched: DataFrame) -> DataFrame:
    """Replace each reloaded image's annotation boxes with those in its file, preserving boxes from other sources."""
    matched = materialize(
        with_box_offsets(
            matched.select("image_id", "problem", "boxes"), F.size("boxes")
        )
    )
    new_boxes = build_new_box_rows(highest_id(stored_boxes, "bbox_id"), matched)
    return append_rows(drop_reloadable_boxes(stored_boxes, matched), new_boxes)


def diff_boxes(stored_boxes: DataFrame, matched: DataFrame) -> DataFrame:
    """Return (image_id, corners, stored_copies, wanted_copies) where stored annotation boxes differ from the file.

    Only matched images are compared. `oldest_id` is the lowest bbox_id among the stored copies.
    """
    stored = select_reloadable_boxes(stored_boxes, matched).select(
        *_BOX_KEY, F.lit(True).alias("is_stored"), "bbox_id"
    )
    expected = matched.select("image_id", F.inline("boxes")).select(
        *_BOX_KEY, F.lit(False), F.lit(None)
    )
    count_columns = F.count_if("is_stored").alias("stored_copies"), F.count_if(
        ~F.col("is_stored")
    ).alias("wanted_copies")
    box_counts = (
        stored.union(expected)
        .groupBy(*_BOX_KEY)
        .agg(*count_columns, F.min("bbox_id").alias("oldest_id"))
    )
    return box_counts.where("stored_copies <> wanted_copies")


def build_missing_box_rows(box_diff: DataFrame, max_bbox_id: int) -> DataFrame:
    """Build table rows for the copies that `diff_boxes` reports missing, with consecutive ids after `max_bbox_id`."""
    missing = box_diff.where("wanted_copies > stored_copies")
    copies = missing.select(
        *_BOX_KEY, F.expr("explode(sequence(stored_copies + 1, wanted_copies)) AS copy")
    )
    numbered = number_rows(copies, [*_BOX_KEY, "copy"], "bbox_id").withColumn(
        "bbox_id", F.col("bbox_id") + max_bbox_id
    )
    return numbered.withColumn("source", F.lit(ANNOTATION_SOURCE)).select(
        *BOUNDING_BOXES.columns
    )


def find_surplus_boxes(stored_boxes: DataFrame, box_diff: DataFrame) -> DataFrame:
    """Return the stored boxes that exceed the expected counts from `diff_boxes`. The oldest duplicates are retained.

    Only boxes that are stored more than once need to be looked up and ranked.
    """
    surplus = box_diff.where("stored_copies > wanted_copies").withColumn(
        "source", F.lit(ANNOTATION_SOURCE)
    )
    singletons = surplus.where("stored_copies = 1").withColumnRenamed(
        "oldest_id", "bbox_id"
    )
    duplicate_keys = surplus.where("stored_copies > 1")
    duplicates = prefilter_by_keys(
        stored_boxes, F.col("image_id"), duplicate_keys, F.col("image_id")
    ).join(duplicate_keys, [*_BOX_KEY, "source"])
    # Materialize because the running totals scan the duplicates twice.
    materialized = materialize(duplicates).withColumns(
        {"block": F.shiftright("bbox_id", 20), "one": F.lit(1)}
    )
    excess_duplicates = with_running_totals(
        materialized, _BOX_KEY, "bbox_id", {"copies": "one"}
    ).where("running_copies > wanted_copies")
    return singletons.select(*stored_boxes.columns).union(
        excess_duplicates.select(*stored_boxes.columns)
    )


def deduplicate_boxes(boxes: DataFrame) -> DataFrame:
    """Deduplicate boxes by image, corners and source, keeping the oldest and counting the rest in `copies_removed`."""
    deduplicated = boxes.groupBy("image_id", *CORNER_COLUMNS, "source").agg(
        F.min("bbox_id").alias("bbox_id"), (F.count("*") - 1).alias("copies_removed")
    )
    return deduplicated.select(*BOUNDING_BOXES.columns, "copies_removed")


def _select_parsed_sizes(matched: DataFrame, join_key: str) -> DataFrame:
    return matched.where("width IS NOT NULL").selectExpr(
        join_key, "width AS new_width", "height AS new_height"
    )


def _apply_size_updates(images: DataFrame) -> DataFrame:
    action = (
        F.when(F.isnull("new_width"), "kept")
        .when(F.expr("width = new_width AND height = new_height"), "same")
        .when(F.isnull("width") | F.isnull("height"), "filled")
        .otherwise("overwritten")
    )
    updated_sizes = {dim: F.coalesce(f"new_{dim}", dim) for dim in ("width", "height")}
    return (
        images.withColumn("action", action)
        .withColumns(updated_sizes)
        .drop("new_width", "new_height")
    )


def _select_reloadable_keys(matched: DataFrame) -> DataFrame:
    return matched.where(~has_problem()).select(
        "image_id", F.lit(ANNOTATION_SOURCE).alias("source")
    )
