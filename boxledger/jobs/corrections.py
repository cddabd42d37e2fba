"""Corrections to a published catalog: removing images, changing their paths, and repairing audit findings.

Each correction is validated against only the affected rows, rewrites only their id ranges and path index partitions,
and is published atomically as one version. Jobs that preserve the layout never reuse the id of a deleted row. A catalog
that is not yet an `IndexedCatalog` is converted first; `initial` is the catalog to start from if nothing is published
at `location`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.functions.paths import (
    extract_file_name,
    normalize_separators,
    extract_synset,
)
from boxledger.jobs.destination import LoadDestination, LoadCounts
from boxledger.jobs.history import Revision
from boxledger.jobs.indexed_catalog import Changes, IndexedCatalog
from boxledger.jobs.validation import LoadRefused
from boxledger.operators.box_updates import deduplicate_boxes
from boxledger.schema import BREEDS
from boxledger.workspace import materialize


def remove_images(
    paths_df: DataFrame,
    location: str,
    cascade: bool = False,
    initial: Catalog | None = None,
) -> Revision:
    """Delete the image at each `relative_path`. Null, duplicate and unknown paths are ignored, so retries are safe.

    Raises:
        LoadRefused: an image is referenced by a split row or a box and `cascade` is false.
    """
    spark = paths_df.sparkSession
    base = IndexedCatalog.opened(spark, location, initial)
    existing = base.rows_of(base.image_ids(paths_df))
    cascade_deletes = (
        {"removed_splits": existing.splits, "removed_boxes": existing.boxes}
        if cascade
        else {}
    )
    return _publish(spark, base, location, vacated=existing.images, **cascade_deletes)


def move_images(
    moves_df: DataFrame, location: str, initial: Catalog | None = None
) -> Revision:
    """Move the image at each `relative_path` to its `new_path`, preserving its id, size, split and boxes.

    All moves are applied at once, so two images can swap paths. The file name is derived from the new path, as is the
    class if it exists in the catalog. Input rows are deduplicated, and unknown paths are ignored.

    Raises:
        LoadRefused: an image has multiple new paths or a null or empty one, or two images would share a path.
    """
    spark = moves_df.sparkSession
    new_path = F.nullif(normalize_separators("new_path"), F.lit("")).alias("new_path")
    moves_df = materialize(moves_df.select("relative_path", new_path).distinct())
    if (
        ambiguous_move := moves_df.groupBy("relative_path")
        .count()
        .where("count > 1")
        .dropna()
        .first()
    ):
        raise LoadRefused(
            "ambiguous_move",
            f"{ambiguous_move.relative_path} has {ambiguous_move['count']} new paths",
        )
    base = IndexedCatalog.opened(spark, location, initial)
    existing = base.rows_of(base.image_ids(moves_df))
    moved_df = existing.images.join(moves_df, "relative_path").withColumn(
        "relative_path", F.col("new_path")
    )
    return _publish(
        spark,
        base,
        location,
        images=_derive_columns_from_paths(moved_df, existing.breeds),
        vacated=existing.images,
    )


def repair(
    spark: SparkSession, location: str, initial: Catalog | None = None
) -> Revision:
    """Recompute file names and classes from image paths, and deduplicate boxes, keeping the oldest.

    An image keeps its current class if the class in its path is not in the catalog. Detection scans all images and
    boxes, but only the id ranges that need repair are rewritten.
    """
    base = IndexedCatalog.opened(spark, location, initial)
    stored = base.version.catalog()
    corrected_images_df = _derive_columns_from_paths(
        stored.images, stored.breeds
    ).where("was_astray")
    duplicate_boxes_df = stored.boxes.join(
        deduplicate_boxes(stored.boxes).select("bbox_id"), "bbox_id", "left_anti"
    )
    return _publish(
        spark,
        base,
        location,
        images=corrected_images_df,
        removed_boxes=duplicate_boxes_df,
    )


def _derive_columns_from_paths(images_df: DataFrame, breeds_df: DataFrame) -> DataFrame:
    """Derive `file_name` and, for known classes, `breed_id` from each path. `was_astray` flags rows that changed."""
    breed_lookup_df = breeds_df.selectExpr("synset", "breed_id AS named_breed_id")
    breed_id = F.coalesce("named_breed_id", "breed_id")
    file_name = extract_file_name("relative_path")
    is_changed = (breed_id != F.col("breed_id")) | (file_name != F.col("file_name"))
    joined_df = images_df.withColumn("synset", extract_synset("relative_path")).join(
        breed_lookup_df, "synset", "left"
    )
    return joined_df.withColumns(
        {"was_astray": is_changed, "breed_id": breed_id, "file_name": file_name}
    )


def _publish(
    spark: SparkSession, base: IndexedCatalog, location: str, **changes: DataFrame
) -> Revision:
    defaults = Catalog.empty(spark)._replace(breeds=base.version.read_declared(BREEDS))
    destination = LoadDestination(spark, location, database=None, load_id=None)
    base.apply(
        destination.draft, Changes(*defaults, defaults.boxes)._replace(**changes)
    )
    return Revision(base.version, destination.commit(LoadCounts(0, 0, 0)).version)
