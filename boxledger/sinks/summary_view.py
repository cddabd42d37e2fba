"""Portable SQL for the per-class summary view, usable in both Spark and other databases.

The query returns the same rows as `reports.summarize_breeds`. Boxes are aggregated per image before any join. The mean
is rounded with integer arithmetic, because databases differ in their handling of `ROUND` and `/` and in the precision
of `AVG`.
"""

from __future__ import annotations

from collections.abc import Mapping

from boxledger.schema import TABLES

SUMMARY_COLUMNS = {
    **{
        "breed_id": "BIGINT",
        "class_label": "BIGINT",
        "synset": "STRING",
        "breed_name": "STRING",
    },
    **dict.fromkeys(
        ("total_images", "train_images", "test_images", "total_bounding_boxes"),
        "BIGINT",
    ),
    "avg_bbox_area": "DOUBLE",
}

_SUMMARY_SQL = """
SELECT b.{breed_id} AS breed_id, b.{class_label} AS class_label, b.{synset} AS synset, b.{breed_name} AS breed_name,
    COALESCE(all_images, 0) AS total_images, COALESCE(in_train, 0) AS train_images, COALESCE(in_test, 0) AS test_images,
    COALESCE(n, 0) AS total_bounding_boxes,
    whole + (fraction - MOD(fraction, 2 * n)) / (2 * n) * 0.01 AS avg_bbox_area
FROM {prefix}breeds b LEFT JOIN (
    SELECT class_id, all_images, in_train, in_test, n, (area - MOD(area, n)) / n AS whole,
        200 * MOD(area, n) + CASE WHEN area < 0 THEN -n ELSE n END AS fraction
    FROM (
        SELECT i.{breed_id} AS class_id, COUNT(*) AS all_images, SUM(x.n) AS n, SUM(x.area) AS area,
            SUM(CASE WHEN s.{split} = 'train' THEN COALESCE(x.n, 1) ELSE 0 END) AS in_train,
            SUM(CASE WHEN s.{split} = 'test' THEN COALESCE(x.n, 1) ELSE 0 END) AS in_test
        FROM {prefix}images i
        LEFT JOIN {prefix}dataset_split s ON s.{image_id} = i.{image_id}
        LEFT JOIN (
            SELECT {image_id}, COUNT(*) AS n, SUM({area}) AS area FROM {prefix}bounding_boxes GROUP BY {image_id}
        ) x ON x.{image_id} = i.{image_id}
        GROUP BY i.{breed_id}
    ) sums
) totals ON totals.class_id = b.{breed_id}
"""


def build_summary_query(
    prefix: str = "",
    column_names: Mapping[str, str] | None = None,
    sum_type: str | None = None,
) -> str:
    """Build the view's query over tables named `<prefix><table>`.

    Pass `sum_type` to cast areas before summing on engines where `SUM` doesn't widen its result type.
    """
    column_mapping = {name: name for table in TABLES for name in table.columns} | dict(
        column_names or {}
    )
    area_expr = "({xmax} - {xmin}) * ({ymax} - {ymin})".format(**column_mapping)
    return _SUMMARY_SQL.format(
        prefix=prefix,
        area=f"CAST({area_expr} AS {sum_type})" if sum_type else area_expr,
        **column_mapping,
    )


def summary_cast_expressions() -> list[str]:
    """Return Spark SQL expressions that cast the view's columns to their declared types."""
    return [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in SUMMARY_COLUMNS.items()
    ]
