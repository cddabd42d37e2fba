"""Load deliveries into a large catalog incrementally, at a cost proportional to the size of the delivery.

Unlike a merge load, which rereads the annotation file of every stored image, an incremental load processes only the
listed paths. It looks up their rows in the catalog's index, reads only their annotation files, and writes only the
differences, so loading the same delivery again is idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.jobs.destination import LoadDestination, LoadCounts, LoadResult
from boxledger.jobs.indexed_catalog import Changes, IndexedCatalog
from boxledger.jobs.load import (
    LAST_WINS,
    Policy,
    faulty_files,
    publish_quarantine,
    refuse_lasting_clash,
)
from boxledger.operators import box_updates
from boxledger.operators.annotation_files import has_problem
from boxledger.operators.change_log import build_change_log
from boxledger.operators.entries import to_entries, find_unusable_rows
from boxledger.operators.policies import KEPT, FirstWinsMerge
from boxledger.schema import BREEDS
from boxledger.session import run_concurrently
from boxledger.sources.annotations import AnnotationFiles
from boxledger.workspace import materialize

CHANGE_LOG = "change_log"


def incremental_load(
    list_rows: DataFrame,
    annotation_files: DataFrame | AnnotationFiles,
    output: str,
    initial_catalog: Catalog | None = None,
    policy: Policy = LAST_WINS,
) -> LoadResult:
    """Merge a delivery into the catalog at `output`, and publish it with its `CHANGE_LOG`.

    A listed image's annotation file overwrites its size and replaces the boxes read by earlier loads. Retained rows
    keep their ids. Invalid list rows and files are published to `quarantine_of(output)` first. The result counts the
    inserted classes, images and boxes, and each version stores the change log of the load that created it.

    Args:
        initial_catalog: the catalog to start from if nothing is published at `output` yet. The full catalog is only
            read and rewritten when `output` has no `IndexedCatalog`, in order to build one.
        policy: with `FIRST_WINS`, existing classes and splits are preserved, as are the class and file name of an
            existing image. Entries without a matching class are quarantined, and their files are not read.

    Raises:
        LoadRefused: two classes would end up with the same label, or the catalog would violate another constraint.
    """
    spark = list_rows.sparkSession
    files = AnnotationFiles.of(annotation_files)
    entries_df = to_entries(list_rows)
    base, root = run_concurrently(
        spark,
        partial(IndexedCatalog.opened, spark, output, initial_catalog),
        partial(files.find_root, policy.root_folders),
    )
    # Resolve the listed paths to ids through the index, then fetch the stored rows by id.
    lookup_tables = {
        "breeds": base.version.read_declared(BREEDS),
        "images": base.paths.near_paths(entries_df),
    }
    merge = policy.merge(
        Catalog.empty(spark)._replace(**lookup_tables),
        entries_df,
        base.layout.highest_image_id,
    )
    before = base.rows_of(merge.listed_images.where("NOT is_new"))
    merge = merge.narrowed_to(before)
    rejected_dfs = [find_unusable_rows(list_rows)]
    if isinstance(merge, FirstWinsMerge):
        rejected_dfs.append(
            merge.judged_entries.where(F.col("verdict") != KEPT).withColumnRenamed(
                "verdict", "reason"
            )
        )
    bad_rows_df = union_all(df.select(rejected_dfs[0].columns) for df in rejected_dfs)

    merged = merge.catalog()
    is_changed = merge.is_changed()
    is_invalid = has_problem(policy.faults)
    matched_df = materialize(files.read_by_id(merge.listed_images, root))
    valid_files_df = matched_df.where(~is_invalid)
    invalid_files_df = faulty_files(matched_df.where(is_invalid), root)
    backfilled_df = box_updates.backfill_sizes_by_id_range(
        merged.images.withColumn("is_changed", is_changed), valid_files_df
    )

    breeds_df, images_df, splits_df, box_diff_df, *_ = run_concurrently(
        spark,
        partial(materialize, merged.breeds),
        partial(materialize, backfilled_df),
        partial(materialize, merged.splits),
        partial(materialize, box_updates.diff_boxes(before.boxes, valid_files_df)),
        partial(
            publish_quarantine,
            output,
            bad_rows_df,
            invalid_files_df,
            policy=policy.name,
        ),
        partial(refuse_lasting_clash, merge),
    )
    changes = Changes(
        breeds_df,
        images_df.where(F.col("is_changed") | box_updates.is_resized()),
        splits_df.where(is_changed),
        box_updates.build_missing_box_rows(box_diff_df, base.layout.highest_bbox_id),
        box_updates.find_surplus_boxes(before.boxes, box_diff_df),
    )
    change_log_df = build_change_log(
        before,
        merged._replace(breeds=breeds_df, images=images_df, splits=splits_df),
        box_diff_df,
    )

    destination = LoadDestination(spark, output, database=None, load_id=None)
    layout, new_breed_count, _ = run_concurrently(
        spark,
        partial(base.apply, destination.draft, changes, are_saved=True),
        breeds_df.join(before.breeds, "breed_id", "left_anti").count,
        partial(destination.draft.write, {CHANGE_LOG: change_log_df}),
    )
    # New boxes get consecutive ids, so the increase in the maximum id equals their count.
    new_box_count = layout.highest_bbox_id - base.layout.highest_bbox_id
    counts = LoadCounts(
        new_breed_count, layout.image_count - base.layout.image_count, new_box_count
    )
    return destination.commit(counts, policy=policy.name)
