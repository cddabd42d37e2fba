"""A materialized copy of the summary view that is refreshed incrementally from its catalog.

The view joins all images, split rows and boxes on every query. Its totals are sums over images, so a refresh only needs
the images whose rows differ between two versions: it subtracts their old contributions and adds their new ones. Those
images are found by diffing the versions, so it doesn't matter which jobs, or how many, made the changes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.frames import union_all
from boxledger.jobs.history import Revision
from boxledger.jobs.indexed_catalog import IndexedCatalog
from boxledger.operators import reports
from boxledger.operators.merge import sum_per_key
from boxledger.session import run_concurrently
from boxledger.sinks.versions import VersionedTableStore
from boxledger.workspace import materialize

BREED_TOTALS = "breed_totals"


def get_current_summary(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Return `reports.summarize_breeds` for the latest version at `location`, refreshing the totals at `output`.

    A full refresh only happens on the first run, or if either version is not an `IndexedCatalog`. The totals are
    committed together with their source version number, so no change is counted twice.

    Raises:
        ValueError: `output` contains anything other than the totals of this catalog.
    """
    store = VersionedTableStore(spark, location)
    draft = VersionedTableStore(spark, output).draft()
    source_path = str(location).rstrip("/")
    if draft.names and draft.notes.get("catalog") != source_path:
        raise ValueError(
            f"{output} doesn't hold the summary of {source_path}; that needs a location of its own."
        )
    latest = store.current()
    synced_version = draft.notes.get("catalog_version")
    if synced_version != latest.number:
        before = synced_version and IndexedCatalog.of(store.version(synced_version))
        after = IndexedCatalog.of(latest)
        if before and after:
            draft.write(
                {BREED_TOTALS: _update_totals(draft.read(BREED_TOTALS), before, after)}
            )
        else:
            draft.write({BREED_TOTALS: reports.compute_breed_totals(latest.catalog())})
        draft.commit(catalog=source_path, catalog_version=latest.number)
    return (
        draft.read(BREED_TOTALS)
        .withColumn("avg_bbox_area", reports.rounded_mean_box_area())
        .drop("box_area_sum")
    )


def _update_totals(
    totals_df: DataFrame, before: IndexedCatalog, after: IndexedCatalog
) -> DataFrame:
    changed_ids_df = materialize(
        Revision(before.version, after.version).touched_images()
    )
    old, new = run_concurrently(
        totals_df.sparkSession,
        *(partial(catalog.rows_of, changed_ids_df) for catalog in (before, after)),
    )

    def apply_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "breed_id",
            *(
                (F.col(name) * sign).alias(name)
                for name in reports.summary_contributions()
            ),
        )

    contributions_df = union_all(
        [
            apply_sign(totals_df, 1),
            apply_sign(reports.compute_breed_totals(old), -1),
            apply_sign(reports.compute_breed_totals(new), 1),
        ]
    )
    return new.breeds.join(sum_per_key(["breed_id"])(contributions_df), "breed_id")
