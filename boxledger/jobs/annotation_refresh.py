"""Incrementally apply added, edited and deleted annotation files to a published catalog.

A load reads an image's annotation file when the image is listed, but files can arrive days late or be edited later.
These jobs use the path index to find the images that could use each changed file, so cost scales with the changes.
Only those images are matched to a file again, only the matched files are parsed, and only the id ranges with a
changed size or box are rewritten.
"""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.jobs.destination import LoadDestination, LoadCounts
from boxledger.jobs.history import Revision
from boxledger.jobs.indexed_catalog import Changes, IndexedCatalog
from boxledger.jobs.load import (
    LAST_WINS,
    QUARANTINED_FILES,
    faulty_files,
    quarantine_of,
)
from boxledger.operators import box_updates
from boxledger.operators.annotation_files import (
    resolve_annotation_files,
    filter_files_under_root,
    has_problem,
)
from boxledger.session import run_concurrently
from boxledger.sinks.versions import VersionedTableStore
from boxledger.sources.annotations import AnnotationFiles
from boxledger.workspace import materialize, release

SEEN_FILES = "seen_files"


def refresh_annotations(
    changed: DataFrame,
    annotation_files: DataFrame | AnnotationFiles,
    location: str,
    initial: Catalog | None = None,
    **notes: Any,
) -> Revision:
    """Resolve and reload the annotation file of every image that could use a `file_path` in `changed`.

    The resolved file overwrites the image's size and replaces the boxes from earlier loads. Unchanged boxes keep their
    ids, and boxes from other sources are not modified. An image whose file is invalid or missing keeps its current
    data; invalid files are published to `quarantine_of(location)`. Null, duplicate and unmatched paths are ignored,
    and the job is idempotent.

    Args:
        initial: the catalog to start from if nothing is published at `location` yet.
        notes: metadata to record with the published version.
    """
    files = AnnotationFiles.of(annotation_files)
    base = IndexedCatalog.opened(changed.sparkSession, location, initial)
    root = files.find_root(LAST_WINS.root_folders)
    return _apply_refresh(
        base,
        filter_files_under_root(changed.select("file_path"), root).distinct(),
        files,
        root,
        location,
        {},
        **notes,
    )


def sync_annotations(
    annotation_files: DataFrame, location: str, initial: Catalog | None = None
) -> Revision:
    """Refresh annotations for files that were added, were deleted or have a new `modified_at` since the last sync.

    The file listing is committed with the catalog as `SEEN_FILES`, so an interrupted run loses no changes. Changes are
    detected by diffing listings rather than with a watermark, because a late-arriving file may be older than all others.
    The diff covers every path but reads no file content. The first sync treats all files as new.
    """
    files = AnnotationFiles.of(annotation_files)
    base = IndexedCatalog.opened(annotation_files.sparkSession, location, initial)
    root = files.find_root(LAST_WINS.root_folders)
    listing_df = filter_files_under_root(
        annotation_files.select("file_path", "modified_at"), root
    )
    changed_df = listing_df = listing_df.withColumn(
        "root_folder", F.lit(root).cast("string")
    )
    if SEEN_FILES in base.version.names:
        changed_df = (
            listing_df.unionByName(base.version.read(SEEN_FILES))
            .groupBy(listing_df.columns)
            .count()
            .where("count = 1")
        )
    return _apply_refresh(
        base, changed_df, files, root, location, {SEEN_FILES: listing_df}
    )


def _apply_refresh(
    base: IndexedCatalog,
    changed: DataFrame,
    files: AnnotationFiles,
    root: str | None,
    location: str,
    extra_tables: dict[str, DataFrame],
    **notes: Any,
) -> Revision:
    spark = changed.sparkSession
    changed = materialize(changed.select("annotation_path"))
    affected_images_df, _ = resolve_annotation_files(
        base.paths.near_files(changed), changed
    )
    existing, matched_df = run_concurrently(
        spark,
        partial(base.rows_of, affected_images_df),
        lambda: materialize(files.read_by_id(affected_images_df, root)),
    )
    is_invalid = has_problem(LAST_WINS.faults)
    valid_df = matched_df.where(~is_invalid)
    invalid_df = faulty_files(matched_df.where(is_invalid), root)

    destination = LoadDestination(spark, location, database=None, load_id=None)
    box_diff_df, *_ = run_concurrently(
        spark,
        partial(materialize, box_updates.diff_boxes(existing.boxes, valid_df)),
        partial(
            VersionedTableStore(spark, quarantine_of(location)).publish,
            {QUARANTINED_FILES: invalid_df},
        ),
        *(
            partial(destination.draft.write, {name: df})
            for name, df in extra_tables.items()
        ),
    )
    changes = Changes(
        existing.breeds,
        box_updates.backfill_sizes(existing.images, valid_df).where(
            box_updates.is_resized()
        ),
        Catalog.empty(spark).splits,
        box_updates.build_missing_box_rows(box_diff_df, base.layout.highest_bbox_id),
        box_updates.find_surplus_boxes(existing.boxes, box_diff_df),
    )
    new_box_count = (
        base.apply(destination.draft, changes).highest_bbox_id
        - base.layout.highest_bbox_id
    )
    release(changed, affected_images_df, matched_df, box_diff_df, *existing)
    return Revision(
        base.version,
        destination.commit(LoadCounts(0, 0, new_box_count), **notes).version,
    )
