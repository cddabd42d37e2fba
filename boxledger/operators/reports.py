"""Standard catalog reports.

Boxes are aggregated to one row per image before any join, and breeds are joined last, after aggregation. This avoids
data skew from images with many boxes and breeds with many images. Every sort uses a primary key as the final
tiebreaker, so top-N results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.functions.geometry import box_area
from boxledger.functions.numbers import exact_sum, mean, rounded_mean, sum_or_zero
from boxledger.schema import BREEDS, NO_SPLIT, TEST, TRAIN

SUMMARY_VIEW = "vw_breed_dataset_summary"

# Default row limits for rankings and previews, and the train/test difference above which a breed is imbalanced.
TOP_ROWS = 10
PREVIEW_ROWS = 100
IMBALANCE_THRESHOLD = 25

# Sort orders for the ranked reports; a leading minus means descending.
BY_IMAGE_COUNT = ("-image_count", "breed_name", "breed_id")
BY_BOX_AREA = ("-avg_bbox_area", "breed_id")
BY_DIFFERENCE = ("-difference", "breed_name", "breed_id")
BY_TOTAL_IMAGES = ("-total_images", "breed_name", "breed_id")

SUMMARY_COUNTS = ("total_images", "train_images", "test_images", "total_bounding_boxes")


def build_sort_keys(sort_order: Sequence[str]) -> list[Column]:
    return [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name) for name in sort_order
    ]


def aggregate_boxes_by_image(boxes_df: DataFrame) -> DataFrame:
    """Compute `box_count` and `box_area_sum` for each image that has boxes.

    Pre-aggregated input is returned unchanged, so several reports can reuse one aggregate as their catalog's `boxes`.
    """
    if "box_area_sum" in boxes_df.columns:
        return boxes_df
    return boxes_df.groupBy("image_id").agg(
        F.count("*").alias("box_count"), exact_sum(box_area()).alias("box_area_sum")
    )


def with_box_totals(df: DataFrame, boxes_df: DataFrame) -> DataFrame:
    """Add `box_count` and `box_area_sum` by `image_id`, defaulting to 0 for images without boxes."""
    zero_filled_cols = {
        name: F.coalesce(name, F.lit(0)) for name in ("box_count", "box_area_sum")
    }
    return df.join(aggregate_boxes_by_image(boxes_df), "image_id", "left").withColumns(
        zero_filled_cols
    )


def build_image_facts(catalog: Catalog) -> DataFrame:
    """Return every image with its split (`none` if it has no split row), `list_label` and box totals."""
    with_split_df = catalog.images.join(catalog.splits, "image_id", "left").fillna(
        {"split": NO_SPLIT}
    )
    return with_box_totals(with_split_df, catalog.boxes)


def mean_box_area() -> Column:
    """Return the `avg_bbox_area` aggregate expression over per-image totals, weighting every box equally."""
    return mean(F.sum("box_area_sum"), F.sum("box_count")).alias("avg_bbox_area")


def compute_dataset_totals(catalog: Catalog) -> DataFrame:
    """Return a single row with the breed, image and box counts."""
    tables = {
        "total_breeds": catalog.breeds,
        "total_images": catalog.images,
        "total_bounding_boxes": catalog.boxes,
    }
    tagged_df = union_all(
        df.selectExpr(f"{index} AS table_no")
        for index, df in enumerate(tables.values())
    )
    return tagged_df.selectExpr(
        *(
            f"count_if(table_no = {index}) AS {name}"
            for index, name in enumerate(tables)
        )
    )


def split_counts(catalog: Catalog) -> DataFrame:
    """Count the images in each split."""
    return (
        catalog.splits.groupBy("split")
        .agg(F.count("*").alias("image_count"))
        .orderBy("split")
    )


def top_breeds_by_images(catalog: Catalog, limit: int = TOP_ROWS) -> DataFrame:
    """Return the breeds with the most images."""
    counts_df = catalog.images.groupBy("breed_id").agg(
        F.count("*").alias("image_count")
    )
    ranked_df = counts_df.join(catalog.breeds, "breed_id").orderBy(
        build_sort_keys(BY_IMAGE_COUNT)
    )
    return ranked_df.limit(limit).select(
        "breed_id", "breed_name", "synset", "image_count"
    )


def top_breeds_by_box_area(catalog: Catalog, limit: int = TOP_ROWS) -> DataFrame:
    """Return the breeds with the largest mean box area."""
    means_df = (
        aggregate_boxes_by_image(catalog.boxes)
        .join(catalog.images, "image_id")
        .groupBy("breed_id")
        .agg(mean_box_area())
    )
    ranked_df = means_df.join(catalog.breeds, "breed_id").orderBy(
        build_sort_keys(BY_BOX_AREA)
    )
    return ranked_df.limit(limit).select("breed_id", "breed_name", "avg_bbox_area")


def split_imbalance(
    catalog: Catalog, threshold: int = IMBALANCE_THRESHOLD
) -> DataFrame:
    """Return the breeds whose train and test image counts differ by more than `threshold`."""
    train_count, test_count = (
        F.count_if(F.col("split") == name) for name in (TRAIN, TEST)
    )
    return (
        catalog.images.join(catalog.splits, "image_id")
        .groupBy("breed_id")
        .agg(
            train_count.alias("train_count"),
            test_count.alias("test_count"),
            F.abs(train_count - test_count).alias("difference"),
        )
        .where(F.col("difference") > threshold)
        .join(catalog.breeds, "breed_id")
        .select("breed_id", "breed_name", "train_count", "test_count", "difference")
        .orderBy(build_sort_keys(BY_DIFFERENCE))
    )


def preview_table(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `limit` rows of a table, ordered by its first column."""
    return df.orderBy(df.columns[0]).limit(limit)


def unpivot_previews(catalog: Catalog, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Unpivot the previews of all four tables into a single DataFrame with one row per cell."""
    return union_all(
        preview_table(table_df, limit)
        .select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            *(F.col(name).cast("string") for name in table.columns),
        )
        .unpivot(
            ["table_name", "row_id"], list(table.columns), "column_name", "value_text"
        )
        for table, table_df in catalog.tables().items()
    )


def image_listing(catalog: Catalog, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `limit` images by ID, with their breed."""
    joined_df = catalog.images.join(catalog.breeds, "breed_id")
    return preview_table(
        joined_df.select("image_id", "relative_path", "breed_name", "synset"), limit
    )


def split_summary(catalog: Catalog, distinct_images: bool = False) -> DataFrame:
    """Compute `image_count` and mean box area per split. See `summarize_breeds` for how images are counted."""
    splits_df = catalog.splits.join(catalog.images, "image_id", "left_semi")
    image_count = F.sum(_image_weight(distinct_images)).alias("image_count")
    return (
        with_box_totals(splits_df, catalog.boxes)
        .groupBy("split")
        .agg(image_count, mean_box_area())
        .orderBy("split")
    )


def summary_contributions(distinct_images: bool = False) -> dict[str, Column]:
    """Return expressions for what each `build_image_facts` row contributes to its breed's totals."""
    return {
        "total_images": F.lit(1),
        "train_images": F.when(
            F.col("split") == TRAIN, _image_weight(distinct_images)
        ).otherwise(0),
        "test_images": F.when(
            F.col("split") == TEST, _image_weight(distinct_images)
        ).otherwise(0),
        "total_bounding_boxes": F.col("box_count"),
        "box_area_sum": F.col("box_area_sum"),
    }


def compute_breed_totals(catalog: Catalog, distinct_images: bool = False) -> DataFrame:
    """Return every breed with the additive totals used to build its summary."""
    contributions = summary_contributions(distinct_images)
    totals_df = (
        build_image_facts(catalog)
        .groupBy("breed_id")
        .agg(*(sum_or_zero(c).alias(n) for n, c in contributions.items()))
    )
    return catalog.breeds.join(totals_df, "breed_id", "left").select(
        *BREEDS.columns,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in contributions),
    )


def rounded_mean_box_area() -> Column:
    """Return a breed's mean box area, rounded to two decimals, from the `compute_breed_totals` columns."""
    return rounded_mean(F.col("box_area_sum"), F.col("total_bounding_boxes"))


def summarize_breeds(catalog: Catalog, distinct_images: bool = False) -> DataFrame:
    """Return one row per breed with its image, split and box counts and its mean box area.

    `train_images` and `test_images` count an image once per box, or once if it has none, matching the fan-out of a
    left join; their sum can therefore exceed `total_images`. With `distinct_images`, each image is counted once.
    """
    return (
        compute_breed_totals(catalog, distinct_images)
        .withColumn("avg_bbox_area", rounded_mean_box_area())
        .drop("box_area_sum")
    )


def define_summary_view(catalog: Catalog, replace: bool = True) -> DataFrame:
    """Register the result of `summarize_breeds` as the temp view `SUMMARY_VIEW` and return the view.

    If `replace` is false, an existing view is left unchanged.
    """
    if replace or not catalog.spark.catalog.tableExists(SUMMARY_VIEW):
        summarize_breeds(catalog).createOrReplaceTempView(SUMMARY_VIEW)
    return catalog.spark.table(SUMMARY_VIEW)


def get_largest_breeds(summary_df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top `limit` rows of a breed summary by image count."""
    return summary_df.orderBy(build_sort_keys(BY_TOTAL_IMAGES)).limit(limit)


def build_image_overview(catalog: Catalog, *extra_cols: Column | str) -> DataFrame:
    """Denormalize the catalog to one row per image, with its breed, split, size, box totals and `extra_cols`."""
    per_image_df = with_box_totals(
        catalog.images.join(catalog.splits, "image_id", "left"), catalog.boxes
    )
    return per_image_df.join(catalog.breeds, "breed_id", "left").select(
        *(
            "relative_path",
            "image_id",
            "file_name",
            "breed_id",
            "synset",
            "breed_name",
            "class_label",
        ),
        *(
            "split",
            "list_label",
            "width",
            "height",
            "box_count",
            F.col("box_area_sum").cast("long"),
        ),
        *extra_cols,
    )


def _image_weight(distinct_images: bool) -> Column:
    return F.lit(1) if distinct_images else F.greatest("box_count", F.lit(1))
