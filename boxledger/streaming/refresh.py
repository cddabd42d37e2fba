"""Refresh image sizes and boxes in the published catalog from a stream of annotation file change notifications.

A batch contains file paths, not file contents. Each affected image is refreshed from its current annotation file, and
only differences are written. The refresh is therefore idempotent: notifications may be late, duplicated or out of
order, and a batch replayed after a restart does not duplicate boxes. Each version records the `batch_id` that made it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxledger.catalog import Catalog
from boxledger.jobs.annotation_refresh import refresh_annotations
from boxledger.jobs.indexed_catalog import IndexedCatalog
from boxledger.sources.annotations import AnnotationFiles


def start_annotation_refresh(
    changed_files: DataFrame,
    load_current_files: Callable[[SparkSession], DataFrame | AnnotationFiles],
    location: str,
    initial: Catalog | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume publishing a version per batch of `file_path` rows. This must be the only writer to `location`.

    Args:
        load_current_files: returns all annotation files as of the time it is called.
        initial: the catalog to start from if nothing is published at `location` yet.
        every: a trigger interval such as `1 minute`. If omitted, the query stops once it has caught up.
    """
    IndexedCatalog.opened(changed_files.sparkSession, location, initial)

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_annotations(
            batch, load_current_files(batch.sparkSession), location, batch_id=batch_id
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = changed_files.select("file_path").writeStream.option(
        "checkpointLocation", f"{location}/refresh_checkpoint"
    )
    return writer.foreachBatch(refresh_batch).trigger(**trigger).start()
