"""Distribution statistics for images, boxes and box areas by breed and split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.functions.geometry import box_area, is_valid_box
from boxledger.functions.numbers import sum_or_zero
from boxledger.operators.ordering import with_running_totals
from boxledger.operators.reports import TOP_ROWS, build_image_facts, mean_box_area
from boxledger.schema import NO_SPLIT, SPLITS
from boxledger.workspace import materialize

# Placeholder for a rolled-up dimension in subtotal rows.
ALL = "*"


def compute_breed_split_rollup(catalog: Catalog) -> DataFrame:
    """Compute exact image counts and box metrics by breed and split, with subtotals for each and a grand total."""
    sum_exprs = [F.sum(name).alias(name) for name in ("box_count", "box_area_sum")]
    breed_split_df = (
        build_image_facts(catalog)
        .groupBy("breed_id", "split")
        .agg(F.count("*").alias("image_count"), *sum_exprs)
    )
    grain = F.lit(["breed_split", "breed", "split", "total"])[F.grouping_id()]
    return (
        breed_split_df.join(catalog.breeds, "breed_id")
        .cube("synset", "split")
        .agg(
            grain.alias("grain"),
            F.sum("image_count").alias("image_count"),
            sum_exprs[0],
            mean_box_area(),
        )
        .fillna(ALL, ["synset", "split"])
        .select("grain", "synset", "split", "image_count", "box_count", "avg_bbox_area")
    )


def compute_box_count_distribution(catalog: Catalog) -> DataFrame:
    """Compute the histogram and cumulative distribution of boxes per image for each split."""
    # n boxes yield fewer than sqrt(2n) + 1 distinct counts, so the window partitions stay small.
    split_window = Window.partitionBy("split")
    cumulative_share = F.sum("image_count").over(
        split_window.orderBy("box_count")
    ) / F.sum("image_count").over(split_window)
    histogram_df = (
        build_image_facts(catalog)
        .groupBy("split", "box_count")
        .agg(F.count("*").alias("image_count"))
    )
    return histogram_df.withColumn("cumulative_share", cumulative_share)


def get_largest_boxes_per_breed(catalog: Catalog, top_n: int = TOP_ROWS) -> DataFrame:
    """Return the `top_n` largest valid boxes per breed. Each task applies the limit locally before the shuffle."""
    area_rank = F.row_number().over(
        Window.partitionBy("breed_id").orderBy(F.desc("area"), "bbox_id")
    )
    return (
        _select_valid_areas(catalog.boxes)
        .join(catalog.images, "image_id")
        .select(
            "breed_id",
            area_rank.alias("place"),
            "bbox_id",
            "image_id",
            "relative_path",
            "area",
        )
        .where(F.col("place") <= top_n)
    )


def compute_box_area_percentiles(
    catalog: Catalog, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of valid box areas per breed."""
    areas_df = _select_valid_areas(catalog.boxes).join(catalog.images, "image_id")
    cumulative_df = _compute_cumulative_counts(areas_df, {"boxes": F.count("*")})
    return cumulative_df.groupBy("breed_id").agg(
        F.max("total_boxes").alias("box_count"),
        F.min("area").alias("min_area"),
        *(
            F.expr(
                f"min(area) FILTER (WHERE running_boxes * 100 >= total_boxes * {p}) AS p{p}"
            )
            for p in percentiles
        ),
        F.max("area").alias("max_area"),
    )


def compute_split_area_shift(catalog: Catalog) -> DataFrame:
    """Compare train and test box areas per breed by Kolmogorov-Smirnov distance (`max_gap`) and `mean_ratio`."""
    # Materialize first: AQE splits a skewed join only if both sides come directly from a shuffle, not another join.
    image_splits_df = materialize(
        catalog.images.join(catalog.splits, "image_id").select(
            "image_id", "breed_id", "split"
        )
    )
    areas_df = _select_valid_areas(catalog.boxes).join(image_splits_df, "image_id")
    cumulative_df = _compute_cumulative_counts(
        areas_df, {name: F.count_if(F.col("split") == name) for name in SPLITS}
    )
    return (
        cumulative_df.where("total_train > 0 AND total_test > 0")
        .groupBy("breed_id")
        .agg(
            F.max("total_train").alias("train_boxes"),
            F.max("total_test").alias("test_boxes"),
            F.expr(
                "max(abs(running_train / total_train - running_test / total_test)) AS max_gap"
            ),
            F.expr(
                "(sum(double(area) * test) / sum(test)) / (sum(double(area) * train) / sum(train)) AS mean_ratio"
            ),
        )
    )


def estimate_box_area_quantiles(
    catalog: Catalog, percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of valid box areas per split in one pass, with a relative rank error of at most 0.1%."""
    estimates = F.percentile_approx(
        "area", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    return (
        _select_valid_areas(catalog.boxes)
        .join(catalog.splits, "image_id", "left")
        .groupBy(F.coalesce("split", F.lit(NO_SPLIT)).alias("split"))
        .agg(
            F.count("*").alias("box_count"),
            F.lit(list(percentiles)).alias("pct"),
            estimates.alias("area_estimate"),
        )
        .select("split", "box_count", F.inline(F.arrays_zip("pct", "area_estimate")))
        .select("split", "pct", "box_count", "area_estimate")
    )


def estimate_distinct_images(entries_df: DataFrame) -> DataFrame:
    """Estimate distinct listed paths per synset and in total, using HyperLogLog with a standard error under 1%."""
    sketch = F.hll_sketch_agg("relative_path", 14).alias("sketch")
    sketches_df = entries_df.groupBy("synset").agg(
        F.count("*").alias("row_count"), sketch
    )
    # Unioning a sketch with itself switches it to the estimator that doesn't depend on row order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    total_df = sketches_df.agg(
        sum_or_zero("row_count").alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    grain_dfs = [
        sketches_df.withColumn("grain", F.lit("breed")),
        total_df.withColumn("grain", F.lit("total")),
    ]
    rollup_df = union_all(grain_dfs).fillna({"synset": ALL})
    return rollup_df.select(
        "grain", "synset", "row_count", estimate.alias("image_estimate")
    )


def find_frequent_image_sizes(
    images_df: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return resolutions shared by at least `min_percent` of the images with a known size. Counts are exact."""
    sized_df = images_df.where("width IS NOT NULL AND height IS NOT NULL")
    counts_df = sized_df.groupBy("width", "height").agg(
        F.count("*").alias("count_estimate")
    )
    total_count = counts_df.agg(F.sum("count_estimate")).scalar()
    with_total_df = counts_df.select(
        "width", "height", total_count.alias("sized_images"), "count_estimate"
    )
    return with_total_df.where(
        F.col("count_estimate") * 100 >= F.col("sized_images") * min_percent
    )


def _select_valid_areas(boxes_df: DataFrame) -> DataFrame:
    return boxes_df.where(is_valid_box()).select(
        "bbox_id", "image_id", box_area().alias("area")
    )


def _compute_cumulative_counts(
    areas_df: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate `count_exprs` by breed and area, then add per-breed totals and running totals ordered by area."""
    histogram_df = areas_df.groupBy("breed_id", "area").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    # Bucketing by square root keeps both the number and the size of the blocks on the order of sqrt(max area).
    bucketed_df = histogram_df.withColumn("block", F.floor(F.sqrt("area") / 16))
    return with_running_totals(
        bucketed_df, ["breed_id"], "area", {name: name for name in count_exprs}
    )
