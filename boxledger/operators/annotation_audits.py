"""Audits that validate annotation files against their images."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxledger.frames import ensure_min_partitions
from boxledger.functions.documents import extract_object_names
from boxledger.functions.paths import breed_name_from_folder, underscores_to_spaces
from boxledger.operators.annotation_files import (
    generate_candidate_paths,
    filter_files_under_root,
    find_root,
    has_problem,
    match_files,
    read_annotations,
)
from boxledger.schema import ANNOTATION_SOURCE, CORNER_COLUMNS


def find_broken_annotations(files: DataFrame, image_paths: DataFrame) -> DataFrame:
    """Return each file with a `problem` and the number of `image_paths` (distinct relative_path) that resolve to it."""
    invalid_files = read_annotations(files.select("annotation_path", "xml_text")).where(
        "problem IS NOT NULL"
    )
    matches = match_files(
        image_paths, files.select("annotation_path"), ["relative_path"]
    )
    image_counts = matches.groupBy("annotation_path").agg(
        F.count("*").alias("image_count")
    )
    return (
        invalid_files.select("annotation_path", "problem")
        .join(image_counts, "annotation_path", "left")
        .fillna({"image_count": 0})
    )


def find_unused_annotations(
    annotation_files: DataFrame, image_paths: DataFrame
) -> DataFrame:
    """Return files that no image uses, with a `reason`: `other_root`, `shadowed` by a better candidate, or `orphan`."""
    root = find_root(annotation_files)
    prefix = F.lit(root and f"{root}/").cast("string")
    annotation_paths = filter_files_under_root(annotation_files, root).select(
        "annotation_path"
    )
    is_best = F.col("candidate_no") == F.min("candidate_no").over(
        Window.partitionBy("relative_path")
    )
    candidates = (
        generate_candidate_paths(image_paths)
        .join(annotation_paths, "annotation_path")
        .withColumn("is_used", is_best)
    )
    file_path = F.concat(prefix, "annotation_path").alias("file_path")
    usage = candidates.groupBy(file_path).agg(F.max("is_used").alias("is_used"))
    reason = F.when(F.isnotnull("is_used"), "shadowed").when(
        F.startswith("file_path", prefix), "orphan"
    )
    return (
        annotation_files.join(usage, "file_path", "left")
        .where("is_used IS NOT TRUE")
        .select(
            "file_path", "class_folder", reason.otherwise("other_root").alias("reason")
        )
    )


def detect_annotation_drift(
    images: DataFrame, boxes: DataFrame, matched: DataFrame
) -> DataFrame:
    """Return images whose stored size or annotation boxes differ from their file, skipping files with fatal problems.

    Boxes are compared as sets of corners. `matched` holds each image's file, as parsed by `read_annotations`.
    """
    stored_sizes = images.selectExpr("image_id", "struct(width, height) AS stored_size")
    size_changed = F.expr(
        "width IS NOT NULL AND NOT struct(width, height) <=> stored_size"
    ).alias("size_changed")
    readable_files = matched.where(~has_problem()).join(stored_sizes, "image_id")
    # A file without boxes yields one row with null corners, so that its image is still compared.
    file_boxes = readable_files.select(
        "image_id", size_changed, F.inline_outer("boxes")
    )
    stored_boxes = boxes.where(F.col("source") == ANNOTATION_SOURCE).selectExpr(
        "image_id", *CORNER_COLUMNS, "true AS is_stored"
    )
    is_in_file = F.isnotnull("size_changed") & F.isnotnull("xmin")
    is_stored = F.isnotnull("is_stored")
    return (
        file_boxes.unionByName(stored_boxes, allowMissingColumns=True)
        .groupBy("image_id", *CORNER_COLUMNS)
        .agg(
            F.max("size_changed").alias("size_changed"),
            F.max("is_stored").alias("is_stored"),
        )
        .groupBy("image_id")
        .agg(
            F.count_if(is_in_file & ~is_stored).alias("boxes_added"),
            F.count_if(is_stored & ~is_in_file).alias("boxes_removed"),
            F.count_if(is_in_file & is_stored).alias("boxes_same"),
            F.max("size_changed").alias("size_changed"),
        )
        .where(
            "size_changed IS NOT NULL AND (size_changed OR boxes_added > 0 OR boxes_removed > 0)"
        )
    )


def find_object_name_mismatches(files: DataFrame) -> DataFrame:
    """Count objects and files per class folder for each object name that differs from the folder's breed name."""
    class_files = files.where("class_folder IS NOT NULL").select(
        "annotation_path", "class_folder", "xml_text"
    )
    return (
        ensure_min_partitions(class_files)
        .select(
            "annotation_path",
            "class_folder",
            F.explode(extract_object_names(F.col("xml_text"))).alias("name"),
        )
        .withColumn("object_name", underscores_to_spaces("name"))
        .where(F.col("object_name") != breed_name_from_folder("class_folder"))
        .groupBy("class_folder", "object_name")
        .agg(
            F.count("*").alias("object_count"),
            F.count_distinct("annotation_path").alias("file_count"),
        )
    )
