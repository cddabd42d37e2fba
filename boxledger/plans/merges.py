"""Plans for the per-table steps of a load. Saved tables retain the audit columns that record each row's outcome."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.operators import box_updates, policies
from boxledger.operators.entries import deduplicate_entries
from boxledger.operators.merge import insert_absent
from boxledger.plans.inputs import DataFolder, save_and_reload
from boxledger.sources.tables import read_table

_log = logging.getLogger(__name__)

_BREED_COLUMNS = ("synset", "breed_id", "class_label", "breed_name")
_IMAGE_COLUMNS = (
    "relative_path",
    "image_id",
    "breed_id",
    "file_name",
    "width",
    "height",
)


def upsert_breeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the listed breeds, keeping the latest label and name. The result is not saved if labels conflict."""
    merge = _build_last_wins_merge(spark, data_dir)
    breeds_df = merge.breeds()
    label_conflicts_df = merge.shared_labels().withColumn("label_clash", F.lit(True))
    if label_conflicts_df.isEmpty():
        breeds_df = save_and_reload(breeds_df, "breeds", output)
    else:
        _log.warning(
            "The merged classes were not saved, because some end with the same label."
        )
    flagged_df = breeds_df.join(label_conflicts_df, "class_label", "left").fillna(
        {"label_clash": False}
    )
    return flagged_df.select(*_BREED_COLUMNS, "action", "label_clash")


def upsert_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the listed images, updating breed and file name while preserving IDs and sizes."""
    return save_and_reload(
        _build_last_wins_merge(spark, data_dir).images(), "images", output
    ).select(*_IMAGE_COLUMNS, "action")


def upsert_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the listed split assignments, keeping the latest entry for each image."""
    return save_and_reload(
        _build_last_wins_merge(spark, data_dir).splits(), "dataset_split", output
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's breed ID and image ID, assigning dense, deterministic IDs to new synsets and paths."""
    return _build_last_wins_merge(spark, data_dir).entry_ids()


def insert_new_breeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the breeds from the train lists whose synset and label are both unused."""
    return save_and_reload(
        _build_first_wins_merge(spark, data_dir).breeds(), "breeds", output
    ).select(*_BREED_COLUMNS, "is_new")


def known_breed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which entries an insert-only load keeps and which it drops because their breed is unknown."""
    return deduplicate_entries(
        _build_first_wins_merge(spark, data_dir).judged_entries,
        "relative_path",
        "synset",
        "verdict",
    )


def insert_new_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the newly listed images of known breeds, leaving stored images unchanged."""
    return save_and_reload(
        _build_first_wins_merge(spark, data_dir).images(), "images", output
    ).select(*_IMAGE_COLUMNS, "is_new")


def insert_new_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert split assignments for paths that have none. A stored or earlier assignment takes precedence."""
    merge = _build_first_wins_merge(spark, data_dir)
    existing_df = policies.get_splits_with_paths(merge.stored)
    return save_and_reload(
        insert_absent(existing_df, merge.listed_images, "image_id"),
        "dataset_split",
        output,
    ).drop("image_id")


def policy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the images whose split or label differs between the last-wins and first-wins merge policies."""
    inputs = DataFolder(spark, data_dir)
    return policies.find_policy_differences(inputs.catalog, inputs.entries)


def backfill_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored images' width and height from their annotation files."""
    inputs = DataFolder(spark, data_dir)
    updated_df = box_updates.backfill_sizes(inputs.catalog.images, inputs.matched_files)
    return save_and_reload(updated_df, "images", output).select(
        "image_id", "width", "height", "action"
    )


def append_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the boxes from each stored image's annotation file to the stored boxes, as a reload does."""
    inputs = DataFolder(spark, data_dir)
    return save_and_reload(
        box_updates.append_boxes(inputs.catalog.boxes, inputs.matched_files),
        "bounding_boxes",
        output,
    )


def replace_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload the annotation boxes without creating duplicates, preserving boxes from other sources."""
    inputs = DataFolder(spark, data_dir)
    return save_and_reload(
        box_updates.replace_boxes(inputs.catalog.boxes, inputs.matched_files),
        "bounding_boxes",
        output,
    )


def remove_reloaded_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate boxes after repeated loads, keeping the oldest of each set of identical boxes."""
    return save_and_reload(
        box_updates.deduplicate_boxes(read_table(spark, data_dir, "bounding_boxes")),
        "bounding_boxes",
        output,
    )


def _build_last_wins_merge(
    spark: SparkSession, data_dir: str
) -> policies.LastWinsMerge:
    inputs = DataFolder(spark, data_dir)
    return policies.LastWinsMerge(inputs.catalog, inputs.entries)


def _build_first_wins_merge(
    spark: SparkSession, data_dir: str
) -> policies.FirstWinsMerge:
    inputs = DataFolder(spark, data_dir)
    return policies.FirstWinsMerge(inputs.catalog, inputs.entries)
