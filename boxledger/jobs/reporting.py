"""Run batches of reports against a single catalog snapshot and save them in one version.

Parquet does not preserve row order, so every saved report has a 1-based `row_no` column.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.operators import reports
from boxledger.operators.ordering import number_rows
from boxledger.schema import BOUNDING_BOXES, BREEDS, DATASET_SPLIT, IMAGES
from boxledger.session import run_concurrently
from boxledger.sinks.versions import VersionedTableStore, Version
from boxledger.workspace import materialize

_PREVIEW_TABLES = {
    "preview_breeds": BREEDS,
    "preview_images": IMAGES,
    "preview_splits": DATASET_SPLIT,
    "preview_boxes": BOUNDING_BOXES,
}


def run_report_batch(
    catalog: Catalog, output: str, limit: int = reports.PREVIEW_ROWS
) -> Version:
    """Define the summary view, and save the table previews, image listing, split summary and ranked view."""
    preaggregated = catalog._replace(
        boxes=materialize(reports.aggregate_boxes_by_image(catalog.boxes))
    )
    top_breeds_df = reports.get_largest_breeds(
        reports.define_summary_view(preaggregated), limit
    )
    results = {
        **{
            name: _with_row_number(
                reports.preview_table(catalog.tables()[table], limit)
            )
            for name, table in _PREVIEW_TABLES.items()
        },
        "image_listing": _with_row_number(reports.image_listing(catalog, limit)),
        "split_summary": _with_row_number(reports.split_summary(preaggregated)),
        "breed_summary_top": _with_row_number(top_breeds_df, reports.BY_TOTAL_IMAGES),
    }
    return VersionedTableStore(catalog.spark, output).publish(results)


def report_batch_digest(version: Version) -> DataFrame:
    """Return all rows saved by `run_report_batch` as (report, row_no, subject, image_count, avg_bbox_area)."""
    select_exprs = {
        **{
            name: [f"string({table.key}) AS subject"]
            for name, table in _PREVIEW_TABLES.items()
        },
        "image_listing": ["relative_path AS subject"],
        "split_summary": ["split AS subject", "image_count", "avg_bbox_area"],
        "breed_summary_top": [
            "synset AS subject",
            "total_images AS image_count",
            "avg_bbox_area",
        ],
    }
    return _union_reports(version, select_exprs)


def run_analysis_batch(
    catalog: Catalog,
    output: str,
    limit: int = reports.TOP_ROWS,
    threshold: int = reports.IMBALANCE_THRESHOLD,
) -> Version:
    """Save the totals, split sizes, largest classes, classes with the largest boxes, and imbalanced classes."""
    draft = VersionedTableStore(catalog.spark, output).draft()
    small_reports = {
        "dataset_totals": _with_row_number(reports.compute_dataset_totals(catalog)),
        "split_counts": _with_row_number(reports.split_counts(catalog)),
        "top_breeds_by_images": _with_row_number(
            reports.top_breeds_by_images(catalog, limit), reports.BY_IMAGE_COUNT
        ),
        "top_breeds_by_box_area": _with_row_number(
            reports.top_breeds_by_box_area(catalog, limit), reports.BY_BOX_AREA
        ),
    }

    def save_imbalance() -> None:
        """Save the split imbalance report, which unlike the others has an unbounded row count."""
        imbalance_df = reports.split_imbalance(catalog, threshold)
        sort_keys = reports.build_sort_keys(reports.BY_DIFFERENCE)
        draft.write(
            replace={"split_imbalance": number_rows(imbalance_df, sort_keys, "row_no")}
        )

    run_concurrently(
        catalog.spark, save_imbalance, lambda: draft.write(replace=small_reports)
    )
    return draft.commit()


def analysis_batch_digest(version: Version) -> DataFrame:
    """Return all rows saved by `run_analysis_batch` as (report, row_no, subject, amount), with the totals unpivoted."""
    totals_df = version.read("dataset_totals").selectExpr(
        "'dataset_totals' AS report",
        """stack(3, 1L, 'breeds', total_breeds, 2L, 'images', total_images, 3L, 'bounding_boxes', total_bounding_boxes)
        AS (row_no, subject, amount)""",
    )
    select_exprs = {
        "split_counts": ["split AS subject", "image_count AS amount"],
        "top_breeds_by_images": ["breed_name AS subject", "image_count AS amount"],
        "top_breeds_by_box_area": ["breed_name AS subject", "avg_bbox_area AS amount"],
        "split_imbalance": ["breed_name AS subject", "difference AS amount"],
    }
    return totals_df.unionByName(_union_reports(version, select_exprs))


def register_tables(catalog: Catalog) -> None:
    """Register the four tables and the summary view as temporary views in the session."""
    for name, df in catalog.named().items():
        df.createOrReplaceTempView(name)
    reports.define_summary_view(catalog)


def run_queries(catalog: Catalog, queries: Mapping[str, str], output: str) -> Version:
    """Run named SQL queries on the four tables and the summary view, and save each result under its name.

    Anything other than a single read-only query is rejected before any query runs. This guards against mistakes but
    is not a sandbox, since a query can still read anything the session can access.
    """
    if invalid_names := [
        name for name in queries if not re.fullmatch(r"[^\W_][\w-]*", name)
    ]:
        raise ValueError(
            f"Names of results must be plain words, unlike {invalid_names}."
        )
    register_tables(catalog)
    results = {
        name: _run_read_only_query(catalog.spark, sql) for name, sql in queries.items()
    }
    return VersionedTableStore(catalog.spark, output).publish(results)


def _run_read_only_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run `sql` after checking that it is read-only by defining a view on it: Spark only accepts a query as the body."""
    probe_view = f"query_probe_{uuid.uuid4().hex}"
    try:
        spark.sql(f"CREATE TEMPORARY VIEW {probe_view} AS\n{sql}")
    except ParseException as error:
        raise ValueError(f"Not a single read-only query: {sql}") from error
    spark.catalog.dropTempView(probe_view)
    return spark.sql(sql)


def _with_row_number(report_df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Add `row_no` to a small report (bounded by a limit or the split count), ordered by its first column by default."""
    window = Window.orderBy(*reports.build_sort_keys(order_by or report_df.columns[:1]))
    return report_df.withColumn("row_no", F.row_number().over(window).cast("long"))


def _union_reports(
    version: Version, select_exprs: Mapping[str, Sequence[str]]
) -> DataFrame:
    return union_all(
        version.read(name).selectExpr(
            f"'{name}' AS report", "row_no", *select_exprs[name]
        )
        for name in select_exprs
    )
