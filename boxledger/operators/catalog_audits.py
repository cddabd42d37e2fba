"""Data quality checks for issues that schema constraints do not catch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.functions.geometry import (
    box_area,
    has_valid_image_size,
    full_image_box,
    is_valid_box,
    intersection_area,
)
from boxledger.functions.paths import extract_file_name, extract_synset
from boxledger.operators.annotation_files import match_files
from boxledger.operators.reports import build_image_facts
from boxledger.schema import CORNER_COLUMNS, NO_SPLIT, TABLES, Table
from boxledger.session import run_concurrently

# Target number of cells (rows x columns) per profiling task. Bounds the distinct values that one task holds.
CELLS_PER_TASK = 1 << 19


def check_path_consistency(catalog: Catalog) -> DataFrame:
    """Return images whose stored breed or file name does not match the one parsed from their path."""
    synset = extract_synset("relative_path")
    file_name = extract_file_name("relative_path")
    return (
        catalog.images.join(catalog.breeds, "breed_id", "left")
        .select(
            "image_id",
            synset.alias("path_synset"),
            file_name.alias("path_file_name"),
            (~F.equal_null(synset, "synset")).alias("wrong_breed"),
            (~F.equal_null(file_name, "file_name")).alias("wrong_file_name"),
        )
        .where("wrong_breed OR wrong_file_name")
    )


def check_box_bounds(catalog: Catalog) -> DataFrame:
    """Return boxes that are `degenerate`, `outside` their image or `crossing` its edge, with the in-bounds fraction."""
    inside_area = intersection_area(F.struct(*CORNER_COLUMNS), full_image_box())
    problem = (
        F.when(~is_valid_box(), "degenerate")
        .when(has_valid_image_size() & (inside_area == 0), "outside")
        .when(has_valid_image_size() & (inside_area < box_area()), "crossing")
    )
    inside_share = F.when(is_valid_box(), inside_area / box_area())
    return (
        catalog.boxes.join(catalog.images, "image_id", "left")
        .select(
            "bbox_id",
            "image_id",
            problem.alias("problem"),
            inside_share.alias("inside_share"),
        )
        .where("problem IS NOT NULL")
    )


def compute_breed_completeness(catalog: Catalog, files_df: DataFrame) -> DataFrame:
    """Count each breed's complete images and those missing a split, a size, a box or an annotation file."""
    missing_conditions = {
        "without_split": F.col("split") == NO_SPLIT,
        "without_size": F.isnull("width") | F.isnull("height"),
        "without_box": F.col("box_count") == 0,
        "without_file": F.isnull("candidate_no"),
    }
    metrics = {
        "image_count": F.lit(True),
        **missing_conditions,
        "complete_images": ~reduce(or_, missing_conditions.values()),
    }
    breed_counts_df = (
        build_image_facts(catalog)
        .join(
            match_files(catalog.images, files_df.select("annotation_path")),
            "image_id",
            "left",
        )
        .groupBy("breed_id")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in metrics.items())
        )
    )
    return (
        catalog.breeds.select("breed_id")
        .join(breed_counts_df, "breed_id", "left")
        .fillna(0, list(metrics))
    )


def compare_images(stored_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the paths whose image rows differ between two catalogs, ignoring their independently generated ids.

    `status` is `ambiguous` if the unvalidated `staged_df` has conflicting rows for the path, otherwise `staged_only`,
    `stored_only` or `changed`.
    """
    compare_cols = ("file_name", "width", "height")
    source_df = staged_df.where("relative_path IS NOT NULL").select(
        "relative_path", *compare_cols, F.lit(1).alias("is_staged")
    )
    target_df = stored_df.select("relative_path", *compare_cols, "image_id")
    status = (
        F.when(F.col("staged_versions") > 1, "ambiguous")
        .when(F.isnull("stored_image_id"), "staged_only")
        .when(F.col("staged_versions") == 0, "stored_only")
        .when(F.col("all_versions") > 1, "changed")
    )
    return (
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy("relative_path", *compare_cols)
        .agg(F.max("is_staged").alias("is_staged"), F.max("image_id").alias("image_id"))
        .groupBy("relative_path")
        .agg(
            F.count("is_staged").alias("staged_versions"),
            F.count("*").alias("all_versions"),
            F.max("image_id").alias("stored_image_id"),
        )
        .select(
            "relative_path",
            status.alias("status"),
            "staged_versions",
            "stored_image_id",
        )
        .where("status IS NOT NULL")
    )


def profile_columns(catalog: Catalog) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count, min and max, for comparing catalog copies.

    Scans hold one batch in memory at a time, and larger inputs get more partitions rather than larger ones.
    """
    spark, tables = catalog.spark, catalog.tables()
    row_counts = run_concurrently(spark, *(df.count for df in catalog))
    cell_count = sum(
        len(table.columns) * count for table, count in zip(tables, row_counts)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, cell_count // CELLS_PER_TASK + 1
    )
    # Add a zero-count placeholder row per column so that the columns of empty tables still appear in the result.
    values_sql = ", ".join(
        f"('{table.name}', '{column}', 0)"
        for table in TABLES
        for column in table.columns
    )
    placeholder_df = spark.sql(
        f"VALUES {values_sql} AS columns(table_name, column_name, rows)"
    )
    batch_counts_df = union_all(
        [
            *(_count_values_per_batch(table, df) for table, df in tables.items()),
            placeholder_df,
        ]
    )
    group_cols = ("number", "text", "table_name", "column_name")
    value_counts_df = (
        batch_counts_df.repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
        .agg(F.sum("rows").alias("rows"))
    )
    is_null = F.isnull("number") & F.isnull("text")
    return value_counts_df.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_null, F.col("rows"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.coalesce(F.min("number").cast("string"), F.min("text")).alias("min_value"),
        F.coalesce(F.max("number").cast("string"), F.max("text")).alias("max_value"),
    )


def _count_values_per_batch(table: Table, df: DataFrame) -> DataFrame:
    """Count each column's values, including null, per Arrow batch, so frequent values don't skew the shuffle."""
    table_name = table.name
    is_text_by_column = {column: table.is_text(column) for column in table.columns}

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column, is_text in is_text_by_column.items():
                values, counts = batch[column].value_counts().flatten()
                yield pa.record_batch(
                    {
                        "column_name": pa.repeat(column, len(values)),
                        "number": (
                            pa.nulls(len(values), pa.int64())
                            if is_text
                            else values.cast(pa.int64())
                        ),
                        "text": (
                            values.cast(pa.string())
                            if is_text
                            else pa.nulls(len(values), pa.string())
                        ),
                        "rows": counts,
                    }
                )

    counts_df = df.select(*is_text_by_column).mapInArrow(
        count_values, "column_name STRING, number BIGINT, text STRING, rows BIGINT"
    )
    return counts_df.withColumn("table_name", F.lit(table_name))
