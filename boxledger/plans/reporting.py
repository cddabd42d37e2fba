"""Plans for the standard reports, run individually or in batches."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.frames import union_all
from boxledger.jobs import publishing, reporting, summary_refresh
from boxledger.operators import reports
from boxledger.plans.inputs import DataFolder
from boxledger.sinks.database import Database
from boxledger.sources.tables import read_catalog
from boxledger.workspace import resolve_output_location

EXAMPLE_QUERIES = {
    "boxes_by_source": """
        SELECT source, coalesce(split, 'none') AS split, count(*) AS box_count
        FROM bounding_boxes LEFT JOIN dataset_split USING (image_id)
        GROUP BY ALL""",
    "portraits_by_breed": """
        SELECT synset, count_if(height > width) AS portraits, count(*) AS image_count
        FROM images JOIN breeds USING (breed_id)
        GROUP BY synset""",
    "breeds_with_extra_boxes": f"""
        SELECT synset, total_images, total_bounding_boxes
        FROM {reports.SUMMARY_VIEW}
        WHERE total_bounding_boxes > total_images""",
}


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total class, image and box counts."""
    return reports.compute_dataset_totals(read_catalog(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image count for each split."""
    return reports.split_counts(read_catalog(spark, data_dir))


def top_breeds_by_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 classes by image count."""
    return reports.top_breeds_by_images(read_catalog(spark, data_dir)).drop("breed_id")


def top_breeds_by_box_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 classes by mean box area."""
    return reports.top_breeds_by_box_area(read_catalog(spark, data_dir)).drop(
        "breed_id"
    )


def split_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes whose train and test image counts differ by more than 25."""
    return reports.split_imbalance(read_catalog(spark, data_dir)).drop("breed_id")


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of each of the four tables, unpivoted to one row per cell."""
    return reports.unpivot_previews(read_catalog(spark, data_dir))


def preview_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 classes, ordered by id."""
    return reports.preview_table(read_catalog(spark, data_dir).breeds)


def preview_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 images, ordered by id."""
    return reports.preview_table(read_catalog(spark, data_dir).images)


def preview_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 split rows, ordered by image id."""
    return reports.preview_table(read_catalog(spark, data_dir).splits)


def preview_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 boxes, ordered by id."""
    return reports.preview_table(read_catalog(spark, data_dir).boxes)


def image_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 images with their class, ordered by id."""
    return reports.image_listing(read_catalog(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box-weighted image count and mean box area for each split."""
    return reports.split_summary(read_catalog(spark, data_dir))


def breed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-class summary and register it as the session view `vw_breed_dataset_summary`."""
    return reports.define_summary_view(read_catalog(spark, data_dir))


def breed_summary_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 classes in the summary view by image count."""
    return reports.get_largest_breeds(breed_summary(spark, data_dir))


def stored_summary_view(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | Database | None = None,
    replace_view: bool = False,
) -> DataFrame:
    """Publish the tables and a persistent summary view, then query it in new sessions before and after an annotation load.

    `database` is either a Spark database name or a SQL database. It defaults to the SQL database in the session
    config, falling back to a name derived from `output`.
    """
    data = DataFolder(spark, data_dir)
    output = resolve_output_location(spark, output, "catalog")
    database = (
        database
        or Database.from_settings(spark)
        or f"catalog_{uuid.uuid5(uuid.NAMESPACE_URL, output).hex}"
    )
    return publishing.publish_and_reload(
        data.catalog, data.table("annotation_files"), output, database, replace_view
    )


def breed_summary_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the per-class summary, then refresh it with the delivered list entries."""
    data = DataFolder(spark, data_dir)
    initial = summary_refresh.save_summary(
        data.catalog, resolve_output_location(spark, output, "summary")
    )
    refreshed = summary_refresh.refresh_summary(initial, data.catalog, data.entries)
    return refreshed.read(summary_refresh.SUMMARY_TABLE).drop("box_area_sum")


def report_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the seven standard reports and return their rows. Missing tables are treated as empty."""
    catalog = read_catalog(spark, data_dir, missing_as_empty=True)
    return reporting.report_batch_digest(
        reporting.run_report_batch(
            catalog, resolve_output_location(spark, output, "reports")
        )
    )


def analysis_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the five exploratory reports and return their rows."""
    results = reporting.run_analysis_batch(
        read_catalog(spark, data_dir),
        resolve_output_location(spark, output, "analysis"),
    )
    return reporting.analysis_batch_digest(results)


def adhoc_catalog_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    queries: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run named read-only queries (default: `EXAMPLE_QUERIES`), save the results and return their rows as JSON."""
    queries = queries or EXAMPLE_QUERIES
    results = reporting.run_queries(
        read_catalog(spark, data_dir),
        queries,
        resolve_output_location(spark, output, "queries"),
    )
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
    return union_all(
        results.read(name).select(F.lit(name).alias("query_name"), row_json)
        for name in queries
    )
