"""Publish another site's unvalidated export as a catalog that satisfies all constraints, or merge it into one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.jobs.validation import validate
from boxledger.operators.constraints import DOMAIN, NOT_NULL, UNIQUE, with_violations
from boxledger.operators.merge import (
    append_rows,
    insert_absent,
    assign_surrogate_ids,
    resolve_ids,
)
from boxledger.schema import BREEDS, IMAGES, TABLES, Table
from boxledger.session import run_concurrently
from boxledger.sinks.versions import VersionedTableStore, Version
from boxledger.workspace import materialize

QUARANTINE = "quarantine"
PUBLISHED = "published"

# Order matters: the first constraint that a row violates determines its outcome.
_OUTCOME_BY_CONSTRAINT = {
    NOT_NULL: "missing_value",
    DOMAIN: "bad_split",
    UNIQUE: "duplicate_key",
}


def publish_staged_catalog(staged: Catalog, output: str) -> Version:
    """Publish the valid rows as a catalog and write all other rows to the `QUARANTINE` table.

    Exact duplicates are deduplicated, with the extra rows quarantined as `copy`. The remaining rows can be quarantined
    as `missing_value`, `bad_split`, `duplicate_key` or, if their parent is not published, `orphan`. When different rows
    share a key, there is no way to tell which is correct, so none of them is published. Each quarantined row records
    its `table_name` and `outcome`, and represents `row_count` staged rows.
    """
    valid, quarantine_df = _split_valid_and_quarantined(staged)
    return VersionedTableStore(staged.spark, output).publish(
        {**valid.named(), QUARANTINE: quarantine_df}
    )


def merge_staged_catalog(stored: Catalog, staged: Catalog, output: str) -> Version:
    """Insert the new, valid rows of `staged` into `stored` and publish the result with a `QUARANTINE` table.

    Rows are validated as in `publish_staged_catalog`. In addition, a new class whose label belongs to a stored class
    is quarantined as `label_taken`. Classes are matched by synset and images by path. Stored rows are never updated,
    and new rows get the next available ids in staged id order. An image's staged split row and staged boxes are each
    inserted only if it has none yet, so the merge is idempotent. The published images include an `is_new` flag.

    Raises:
        LoadRefused: the result violates a constraint, which can only happen if `stored` is already invalid.
    """
    valid, quarantine_df = _split_valid_and_quarantined(staged, stored.breeds)

    def resolve_table_ids(table: Table, natural_key: str) -> DataFrame:
        incoming_df = valid.named()[table.name].withColumnRenamed(
            table.key, "first_seen"
        )
        return materialize(
            resolve_ids(incoming_df, stored.tables()[table], natural_key, table.key)
        )

    def remap_foreign_key(rows: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
        id_mapping = parent_df.selectExpr("first_seen AS staged_id", key)
        return (
            rows.withColumnRenamed(key, "staged_id")
            .join(id_mapping, "staged_id")
            .drop("staged_id")
        )

    breeds, images = run_concurrently(
        stored.spark,
        lambda: resolve_table_ids(BREEDS, "synset"),
        lambda: resolve_table_ids(IMAGES, "relative_path"),
    )
    images_without_boxes = images.join(
        stored.boxes.select("image_id").distinct(), "image_id", "left_anti"
    )
    boxes = remap_foreign_key(
        valid.boxes.withColumnRenamed("bbox_id", "first_seen"),
        images_without_boxes,
        "image_id",
    )
    merged = Catalog(
        append_rows(stored.breeds, breeds.where("is_new")),
        append_rows(
            stored.images, remap_foreign_key(images.where("is_new"), breeds, "breed_id")
        ),
        insert_absent(
            stored.splits,
            remap_foreign_key(valid.splits, images, "image_id"),
            "image_id",
        ),
        append_rows(
            stored.boxes,
            assign_surrogate_ids(boxes, ["first_seen"], stored.boxes, "bbox_id"),
        ),
    )
    draft = VersionedTableStore(stored.spark, output).draft()
    draft.write(
        replace={
            **merged.named(),
            IMAGES.name: merged.images,
            QUARANTINE: quarantine_df,
        }
    )
    validate(draft.catalog())
    return draft.commit()


def count_outcomes(version: Version) -> DataFrame:
    """Count staged rows by table and outcome in a version written by `publish_staged_catalog`."""
    published_dfs = (
        df.selectExpr(
            f"'{name}' AS table_name", f"'{PUBLISHED}' AS outcome", "1L AS row_count"
        )
        for name, df in version.catalog().named().items()
    )
    outcomes_df = union_all([*published_dfs, version.read(QUARANTINE)])
    return outcomes_df.groupBy("table_name", "outcome").agg(
        F.sum("row_count").alias("row_count")
    )


def _split_valid_and_quarantined(
    staged: Catalog, stored_breeds: DataFrame | None = None
) -> tuple[Catalog, DataFrame]:
    """Return a catalog of the valid rows and a DataFrame of the quarantined rows."""
    deduped = Catalog(
        *run_concurrently(
            staged.spark, *(partial(_deduplicate_with_counts, df) for df in staged)
        )
    )
    parent_tables = {table.parent for table in TABLES}

    classified: dict[Table, DataFrame] = {}
    for table, df in (
        with_violations(deduped, list(_OUTCOME_BY_CONSTRAINT)).tables().items()
    ):
        outcomes = [
            F.when(F.array_contains("faults.rule_name", rule), outcome)
            for rule, outcome in _OUTCOME_BY_CONSTRAINT.items()
        ]
        if table.parent:
            parent_keys = _filter_published(classified[table.parent]).selectExpr(
                table.parent.key, "true AS has_parent"
            )
            df = df.join(parent_keys, table.parent.key, "left")
            outcomes.append(F.when(F.isnull("has_parent"), "orphan"))
        elif stored_breeds is not None:
            df = df.join(
                stored_breeds.selectExpr("synset", "true AS is_known"), "synset", "left"
            )
            df = df.join(
                stored_breeds.selectExpr("class_label", "true AS is_held"),
                "class_label",
                "left",
            )
            outcomes.append(
                F.when(F.isnull("is_known") & F.col("is_held"), "label_taken")
            )
        df = df.select(
            *table.columns,
            "rows",
            F.coalesce(*outcomes, F.lit(PUBLISHED)).alias("verdict"),
        )
        classified[table] = materialize(df) if table in parent_tables else df

    quarantine_df = union_all(
        _build_quarantine_rows(table, df) for table, df in classified.items()
    )
    return (
        Catalog.build(lambda table: _filter_published(classified[table])),
        quarantine_df,
    )


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return materialize(rows.groupBy(*rows.columns).agg(F.count("*").alias("rows")))


def _build_quarantine_rows(table: Table, classified_df: DataFrame) -> DataFrame:
    outcomes_expr = "stack(2, verdict, 1L, 'copy', rows - 1) AS (outcome, row_count)"
    outcomes_df = classified_df.selectExpr(
        f"'{table.name}' AS table_name", outcomes_expr, *table.columns
    )
    return outcomes_df.where((F.col("outcome") != PUBLISHED) & (F.col("row_count") > 0))


def _filter_published(classified_df: DataFrame) -> DataFrame:
    return classified_df.where(F.col("verdict") == PUBLISHED)
