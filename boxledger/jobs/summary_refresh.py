"""Incrementally refresh a saved per-class summary without recomputing it from the full catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.functions.paths import breed_name_from_path, extract_synset
from boxledger.operators import reports
from boxledger.operators.entries import get_last_entry_per_path
from boxledger.sinks.versions import VersionedTableStore, Version
from boxledger.workspace import materialize_with_count

SUMMARY_TABLE = "breed_summary"

# Broadcast threshold: up to this many listed images, broadcast their ids to filter out unrelated boxes during the scan.
_FEW_PATHS = 1_000_000

_REPORT_COLUMNS = ("breed_name", *reports.SUMMARY_COUNTS, "avg_bbox_area")


def save_summary(catalog: Catalog, output: str) -> Version:
    """Save the summary of `catalog`, including the exact `box_area_sum` needed for incremental refreshes."""
    totals = reports.compute_breed_totals(catalog).drop("breed_id", "class_label")
    summary = totals.withColumns(
        {"avg_bbox_area": reports.rounded_mean_box_area(), "changed": F.lit(False)}
    )
    return VersionedTableStore(catalog.spark, output).publish({SUMMARY_TABLE: summary})


def refresh_summary(
    base_version: Version, catalog: Catalog, entries: DataFrame
) -> Version:
    """Update the summary of `catalog` saved in `base_version` to reflect a last-write-wins merge of `entries`.

    Each listed image's contribution is subtracted from its old class and added to its new one; other contributions
    are unchanged. `changed` flags new or modified classes. A version can be refreshed only once, so a rerun fails
    instead of double-counting the entries.
    """
    image_lookup = catalog.images.select("relative_path", "image_id", "breed_id")
    latest, count = materialize_with_count(
        get_last_entry_per_path(entries).join(image_lookup, "relative_path", "left")
    )
    matched = latest.where("image_id IS NOT NULL")
    boxes = catalog.boxes
    if count <= _FEW_PATHS:
        boxes = boxes.join(
            F.broadcast(matched.select("image_id")), "image_id", "left_semi"
        )
    updates = reports.with_box_totals(matched, boxes)
    inserts = latest.where("image_id IS NULL").withColumns(
        {"box_count": F.lit(0), "box_area_sum": F.lit(0)}
    )

    metrics = reports.summary_contributions()
    retractions = (
        updates.drop("split")
        .join(catalog.splits.select("image_id", "split"), "image_id", "left")
        .groupBy("breed_id")
        .agg(*(F.sum(-metric).alias(name) for name, metric in metrics.items()))
        .join(catalog.breeds.select("breed_id", "synset"), "breed_id")
    )
    additions = updates.unionByName(inserts).select(
        extract_synset("relative_path").alias("synset"),
        F.struct(
            "last_seen", breed_name_from_path("relative_path").alias("breed_name")
        ).alias("naming"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    previous = base_version.read(SUMMARY_TABLE).select(
        "synset", F.struct(*_REPORT_COLUMNS).alias("before"), *metrics
    )
    refreshed = (
        union_all([previous, retractions, additions])
        .groupBy("synset")
        .agg(
            *(F.max(name).alias(name) for name in ("before", "naming")),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .withColumn("breed_name", F.coalesce("naming.breed_name", "before.breed_name"))
        .withColumn("avg_bbox_area", reports.rounded_mean_box_area())
        .withColumn("changed", ~F.col("before").eqNullSafe(F.struct(*_REPORT_COLUMNS)))
    )
    draft = base_version.draft_next()
    draft.write(
        replace={
            SUMMARY_TABLE: refreshed.select(*base_version.read(SUMMARY_TABLE).columns)
        }
    )
    return draft.commit()
