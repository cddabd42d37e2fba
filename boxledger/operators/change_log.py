"""Field-level change log for a load: (kind, item, field, old_value, new_value), with values cast to strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from boxledger.catalog import Catalog
from boxledger.frames import empty_frame, disable_broadcast, union_all
from boxledger.schema import CORNER_COLUMNS


def build_change_log(
    before: Catalog, after: Catalog, box_diff_df: DataFrame
) -> DataFrame:
    """Return one row per changed field between two snapshots of the same breeds and images. Comparison is null-safe.

    A `breed` is identified by its synset and an `image` by its path. Each row of `box_diff_df` is logged as a field of
    its image, with the comma-separated corners as the field name and the number of copies as the value.
    """
    breeds_df, breed_changes_sql = _join_before_after(
        _select_breed_values(before), _select_breed_values(after)
    )
    images_df, image_changes_sql = _join_before_after(
        _select_image_values(before), _select_image_values(after)
    )
    # Rows with null box columns represent the image's own fields, so image and box changes share one shuffle of paths.
    boxes_df = box_diff_df.select(
        "image_id", *CORNER_COLUMNS, "stored_copies", "wanted_copies"
    )
    images_and_boxes_df = union_all(
        [after.images.select("image_id"), boxes_df]
    ).withColumnRenamed("image_id", "id")
    box_change_sql = _field_change_sql(
        f"concat_ws(',', {', '.join(CORNER_COLUMNS)})", "stored_copies", "wanted_copies"
    )
    changes_sql = (
        f"if(stored_copies IS NULL, {image_changes_sql}, array({box_change_sql}))"
    )
    image_log_df = _explode_changed_values(
        "image",
        images_df.join(disable_broadcast(images_and_boxes_df), "id"),
        changes_sql,
    )
    return _explode_changed_values("breed", breeds_df, breed_changes_sql).unionByName(
        image_log_df
    )


def empty_change_log(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the change log schema."""
    columns = ("kind", "item", "field", "old_value", "new_value")
    return empty_frame(
        spark, StructType([StructField(name, StringType()) for name in columns])
    )


def _select_breed_values(catalog: Catalog) -> DataFrame:
    return catalog.breeds.selectExpr(
        "breed_id AS id", "synset AS item", "class_label", "breed_name"
    )


def _select_image_values(catalog: Catalog) -> DataFrame:
    enriched_df = catalog.images.join(catalog.breeds, "breed_id", "left").join(
        catalog.splits, "image_id", "left"
    )
    fields = ("synset", "file_name", "split", "list_label", "width", "height")
    return enriched_df.selectExpr("image_id AS id", "relative_path AS item", *fields)


def _join_before_after(
    before_df: DataFrame, after_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join new rows to old rows on `id`. Return the result and SQL for an array of per-field change structs."""
    change_exprs = (
        _field_change_sql(f"'{name}'", f"old.{name}", f"new.{name}")
        for name in after_df.drop("id", "item").columns
    )
    old_df = disable_broadcast(before_df.drop("item")).alias("old")
    return (
        after_df.alias("new").join(old_df, "id", "left"),
        f"array({', '.join(change_exprs)})",
    )


def _field_change_sql(field_sql: str, old_sql: str, new_sql: str) -> str:
    return f"named_struct('field', {field_sql}, 'old_value', string({old_sql}), 'new_value', string({new_sql}))"


def _explode_changed_values(
    kind: str, joined_df: DataFrame, changes_sql: str
) -> DataFrame:
    """Return one row per changed field. Exploding after the join avoids shuffling individual values."""
    fields_df = joined_df.selectExpr(
        f"'{kind}' AS kind", "item", f"inline({changes_sql})"
    )
    return fields_df.where("old_value IS DISTINCT FROM new_value")
