"""A published catalog that is partitioned and indexed so that the cost of a change follows the data it touches.

Images, split rows and boxes are co-partitioned by image_id range, and a `PathIndex` maps paths to ids. A change
rewrites only the partitions in which it updates or deletes a row; inserted rows are appended as new files, and all
other files are reused by the next version. Every version has been validated, so a change is checked only against the
stored keys that it could duplicate or reference. Readers can treat these versions like any other catalog.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import empty_frame, has_rows, union_all
from boxledger.jobs.validation import LoadRefused, validate
from boxledger.operators.merge import highest_id
from boxledger.operators.screening import (
    build_id_bitmap,
    prefilter_by_keys,
    filter_by_bitmap,
    exclude_keys,
)
from boxledger.schema import BOUNDING_BOXES, BREEDS, DATASET_SPLIT, IMAGES, Table
from boxledger.session import run_concurrently
from boxledger.sinks.path_index import PathIndex, estimate_partition_count
from boxledger.sinks.versions import (
    Draft,
    VersionedTableStore,
    Version,
    is_clustered_by_partition,
)
from boxledger.sources.tables import read_catalog
from boxledger.workspace import materialize, materialize_with_metrics, release

# Compact a range partition once it has accumulated this many directories of appended rows.
FOLDERS_PER_RANGE = 8
# From this row count up, it is worth checking whether the rows are already clustered by range to avoid a shuffle.
BULK_ROWS = 10_000

_TABLES_KEYED_BY_IMAGE = (IMAGES, DATASET_SPLIT, BOUNDING_BOXES)
_IMAGE_KEYS = ["image_id", "relative_path"]


class Changes(NamedTuple):
    """The change set that a load or a correction applies to a catalog.

    Attributes:
        breeds: all classes after the change.
        images, splits: the rows to upsert by image_id.
        boxes: the boxes to insert, with ids above `IndexedCatalog.layout.highest_bbox_id`.
        removed_boxes: the bbox_id and image_id of the boxes to delete.
        removed_splits: the image_id of the split rows to delete.
        vacated: the image_id and relative_path of the stored images whose path is released. An image that also
            appears in `images` is moved to the path given there; any other is deleted.
    """

    breeds: DataFrame
    images: DataFrame
    splits: DataFrame
    boxes: DataFrame
    removed_boxes: DataFrame
    removed_splits: DataFrame | None = None
    vacated: DataFrame | None = None


class RangeLayout(NamedTuple):
    """The partition layout of `version`. Range k + 1 starts at image_id `starts[k]`. The highest ids never decrease."""

    version: int
    starts: list[int]
    image_count: int
    highest_image_id: int
    highest_bbox_id: int


class _RowsWithRanges(NamedTuple):
    """Materialized rows with their statistics. `ranges` covers all their images, `stored_ranges` only existing ones."""

    rows: DataFrame
    ranges: list[int]
    stored_ranges: list[int]
    row_count: int
    of_new_images: int
    lowest_key: int | None
    highest_key: int | None


class IndexedCatalog:
    """A range-partitioned, indexed version of a catalog."""

    def __init__(self, version: Version):
        self.version = version
        self.layout = RangeLayout(**version.notes["layout"])
        self.paths = PathIndex(version)

    @classmethod
    def of(cls, version: Version) -> IndexedCatalog | None:
        """Wrap `version`, or return None if it was written by a job that doesn't maintain the layout."""
        return (
            cls(version)
            if version.notes.get("layout", {}).get("version") == version.number
            else None
        )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> IndexedCatalog | None:
        """Return the latest version at `location`, or None if there is none or its job didn't maintain the layout."""
        latest = VersionedTableStore(spark, location).latest()
        return latest and cls.of(latest)

    @classmethod
    def opened(
        cls, spark: SparkSession, location: str, initial_catalog: Catalog | None = None
    ) -> IndexedCatalog:
        """Open the catalog at `location`, indexing it if needed. Use `initial_catalog` if nothing is published yet."""
        if indexed := cls.at(spark, location):
            return indexed
        if initial_catalog is None or VersionedTableStore(spark, location).latest():
            initial_catalog = read_catalog(spark, location, missing_as_empty=True)
        return cls.store(initial_catalog, location)

    @classmethod
    def store(cls, catalog: Catalog, location: str) -> IndexedCatalog:
        """Validate, partition and publish a full catalog. Range bounds are id quantiles, so id gaps cause no skew."""
        spark = catalog.spark
        draft = VersionedTableStore(catalog.spark, location).draft()
        image_count, highest_image_id = catalog.images.selectExpr(
            "count(*)", "coalesce(max(image_id), 0)"
        ).first()
        num_ranges = estimate_partition_count(image_count)
        quantiles = catalog.images.approxQuantile(
            "image_id", [k / num_ranges for k in range(num_ranges)], 0.1 / num_ranges
        )
        starts = sorted({min(int(value), 2**63 - 1) for value in quantiles[1:]})

        def write_table(table: Table) -> None:
            df = catalog.named()[table.name]
            draft.clear(table.name, df.schema)
            is_clustered = image_count >= BULK_ROWS and is_clustered_by_partition(
                df, _range_index(starts)
            )
            draft.write_partitions(
                table.name, df, _range_index(starts), "image_id", is_clustered
            )

        highest_bbox_id, *_ = run_concurrently(
            spark,
            partial(highest_id, catalog.boxes, "bbox_id"),
            partial(validate, catalog),
            partial(draft.write, {BREEDS.name: catalog.named()[BREEDS.name]}),
            partial(
                PathIndex(draft).rebuild,
                catalog.images.select(_IMAGE_KEYS),
                image_count,
            ),
            *(partial(write_table, table) for table in _TABLES_KEYED_BY_IMAGE),
        )
        layout = RangeLayout(
            draft.number, starts, image_count, highest_image_id, highest_bbox_id
        )
        return cls(
            draft.commit(layout=layout._asdict(), validated_version=draft.number)
        )

    def image_ids(self, paths_df: DataFrame) -> DataFrame:
        """Return (relative_path, image_id) for each distinct `relative_path` in `paths_df` that is in the catalog."""
        return self.paths.near_paths(paths_df).join(
            paths_df.select("relative_path").distinct(), "relative_path"
        )

    def rows_of(self, ids_df: DataFrame) -> Catalog:
        """Return all classes, plus the image, split row and boxes of each given image_id, using partition pruning.

        If the ids fit in a single bitmap, rows are filtered during the scan. Otherwise they are prefiltered and
        semi-joined.
        """
        ranges_agg = F.collect_set(_range_index(self.layout.starts))
        ids_df, metrics = materialize_with_metrics(
            ids_df.select("image_id"), ranges=ranges_agg, count=F.count("*")
        )
        ranges = set(metrics["ranges"])
        bitmap = build_id_bitmap(ids_df, "image_id", metrics["count"])

        def fetch_rows(table: Table) -> DataFrame:
            if bitmap is not None:
                df = filter_by_bitmap(
                    self.version.read_partitions(table.name, ranges),
                    F.col("image_id"),
                    bitmap,
                )
            else:
                df = self._near(table, ranges, ids_df).join(
                    ids_df, "image_id", "left_semi"
                )
            return materialize(df.select(*table.columns))

        table_dfs = run_concurrently(
            ids_df.sparkSession,
            *(partial(fetch_rows, table) for table in _TABLES_KEYED_BY_IMAGE),
        )
        release(ids_df)
        return Catalog(self.version.read_declared(BREEDS), *table_dfs)

    def apply(
        self, draft: Draft, changes: Changes, are_saved: bool = False
    ) -> RangeLayout:
        """Validate `changes` and write them to `draft`, which must be the next version. The caller commits it.

        Args:
            are_saved: whether the changed images, splits and boxes are read directly from materialized tables, and so
                don't need to be materialized again.

        Raises:
            LoadRefused: the catalog would violate a constraint, or an image would change a path not in `vacated`.
        """
        if draft.number != self.version.number + 1:
            raise ValueError(
                f"Changes to version {self.version.number} cannot make version {draft.number}."
            )
        spark = changes.images.sparkSession
        old_layout = self.layout
        tables = Catalog(*changes[:4]).named()
        images, splits, boxes, removed_boxes, removed_splits, vacated, _ = (
            run_concurrently(
                spark,
                *(
                    partial(self._measure, tables[table.name], table.key, are_saved)
                    for table in _TABLES_KEYED_BY_IMAGE
                ),
                partial(
                    self._measure_keys,
                    spark,
                    changes.removed_boxes,
                    BOUNDING_BOXES,
                    ["bbox_id", "image_id"],
                ),
                partial(
                    self._measure_keys,
                    spark,
                    changes.removed_splits,
                    DATASET_SPLIT,
                    ["image_id"],
                ),
                partial(
                    self._measure_keys, spark, changes.vacated, IMAGES, _IMAGE_KEYS
                ),
                partial(draft.write, {BREEDS.name: tables[BREEDS.name]}),
            )
        )
        if boxes.ranges and boxes.lowest_key <= old_layout.highest_bbox_id:
            raise LoadRefused(
                "constraint_violation",
                f"the bbox_id {boxes.lowest_key} is not above the stored ones",
            )
        changed = Catalog(
            draft.read_declared(BREEDS), images.rows, splits.rows, boxes.rows
        )
        moved_df = images.rows.join(vacated.rows, "image_id", "left_semi")
        moved_count, *_ = run_concurrently(
            spark,
            lambda: vacated.row_count and moved_df.count(),
            partial(
                self._validate,
                changed,
                {*splits.stored_ranges, *boxes.stored_ranges},
                vacated.rows,
            ),
            partial(
                self._validate_departures,
                images.rows,
                vacated,
                removed_splits.rows,
                removed_boxes.rows,
            ),
            partial(self._validate_dropped_breeds, changed, vacated.rows),
        )

        image_count = (
            old_layout.image_count
            + images.of_new_images
            + moved_count
            - vacated.row_count
        )
        highest_image_id = (
            images.highest_key if images.of_new_images else old_layout.highest_image_id
        )
        highest_bbox_id = (
            boxes.highest_key if boxes.ranges else old_layout.highest_bbox_id
        )
        starts = old_layout.starts + self._new_starts(
            old_layout.image_count + images.of_new_images, highest_image_id
        )
        new_paths_df = (
            images.rows.where(F.col("image_id") > old_layout.highest_image_id)
            .unionByName(moved_df)
            .select(_IMAGE_KEYS)
        )

        def update_index() -> None:
            if vacated.row_count:
                PathIndex(draft).remove(vacated.rows)
            PathIndex(draft).add(new_paths_df, images.of_new_images + moved_count)

        run_concurrently(
            spark,
            update_index,
            partial(
                _upsert_rows, draft, IMAGES, starts, images, outdated=[images, vacated]
            ),
            partial(
                _upsert_rows,
                draft,
                DATASET_SPLIT,
                starts,
                splits,
                outdated=[splits, removed_splits],
            ),
            partial(
                _upsert_rows,
                draft,
                BOUNDING_BOXES,
                starts,
                boxes,
                outdated=[removed_boxes],
            ),
        )
        release(
            *(
                batch.rows
                for batch in (
                    images,
                    splits,
                    boxes,
                    removed_boxes,
                    removed_splits,
                    vacated,
                )
            )
        )
        layout = RangeLayout(
            draft.number, starts, image_count, highest_image_id, highest_bbox_id
        )
        draft.notes.update(layout=layout._asdict(), validated_version=draft.number)
        return layout

    def _measure(
        self, df: DataFrame, key: str, are_saved: bool = False
    ) -> _RowsWithRanges:
        range_index = _range_index(self.layout.starts)
        is_new = F.col("image_id") > self.layout.highest_image_id
        agg_exprs = {
            "ranges": F.collect_set(range_index),
            "stored_ranges": F.collect_set(F.when(~is_new, range_index)),
            "row_count": F.count("*"),
            "of_new_images": F.count_if(is_new),
            "lowest_key": F.min(key),
            "highest_key": F.max(key),
        }
        if are_saved:
            return _RowsWithRanges(
                df, **dict(zip(agg_exprs, df.agg(*agg_exprs.values()).first()))
            )
        materialized_df, metrics = materialize_with_metrics(df, **agg_exprs)
        return _RowsWithRanges(materialized_df, **metrics)

    def _measure_keys(
        self, spark: SparkSession, df: DataFrame | None, table: Table, keys: list[str]
    ) -> _RowsWithRanges:
        if df is None:
            return _RowsWithRanges(
                empty_frame(spark, table.schema).select(keys), [], [], 0, 0, None, None
            )
        return self._measure(df.select(keys), table.key)

    def _validate(
        self, changed: Catalog, parent_ranges: Collection[int], vacated_df: DataFrame
    ) -> None:
        """Validate the changed rows against the stored images that share their paths or that they reference."""
        may_exist = F.col("image_id") <= self.layout.highest_image_id
        parent_ids_df = (
            changed.splits.select("image_id")
            .union(changed.boxes.select("image_id"))
            .where(may_exist)
        )
        updates_df = changed.images.where(may_exist)
        reference_dfs = [
            self._near(IMAGES, parent_ranges, parent_ids_df).select("image_id"),
            self.paths.near_paths(changed.images),
            updates_df.selectExpr(
                "image_id", "relative_path AS new_path", "true AS is_replaced"
            ),
            vacated_df.selectExpr("image_id", "true AS is_vacated"),
        ]
        agg_exprs = (
            F.max(name).alias(name)
            for name in ("relative_path", "new_path", "is_replaced", "is_vacated")
        )
        per_image_df = union_all(reference_dfs).groupBy("image_id").agg(*agg_exprs)
        # Images updated without a path change are already in `changed`, so exclude them to avoid duplicates.
        others_df = materialize(
            per_image_df.where(
                "is_vacated IS NULL AND (new_path = relative_path) IS NOT TRUE"
            )
        )
        unchanged_df = others_df.where(
            "is_replaced IS NULL OR relative_path IS NOT NULL"
        ).select(_IMAGE_KEYS)
        _, unmatched_image = run_concurrently(
            changed.spark,
            partial(
                validate,
                changed,
                among=changed._replace(
                    images=union_all([changed.images, unchanged_df])
                ),
            ),
            others_df.where("is_replaced")
            .selectExpr("image_id", "new_path AS relative_path")
            .first,
        )
        release(others_df)
        if unmatched_image:
            raise LoadRefused(
                "constraint_violation",
                f"{unmatched_image} is neither a stored image nor has a new id",
            )

    def _validate_departures(
        self, images_df: DataFrame, vacated: _RowsWithRanges, *removed_dfs: DataFrame
    ) -> None:
        """Check that every vacated path exists, and that deleting images leaves no orphaned split rows or boxes."""
        if not vacated.row_count:
            return
        matched_df = self.paths.near_paths(vacated.rows).join(
            vacated.rows, _IMAGE_KEYS, "left_semi"
        )
        if matched_df.count() != vacated.row_count:
            raise LoadRefused(
                "constraint_violation",
                "a vacated path is repeated, or is not that of its image",
            )
        deleted_df = vacated.rows.join(images_df, "image_id", "left_anti").select(
            "image_id"
        )
        for table, removed_df in zip((DATASET_SPLIT, BOUNDING_BOXES), removed_dfs):
            child_df = self._near(table, vacated.stored_ranges, deleted_df).join(
                deleted_df, "image_id", "left_semi"
            )
            if orphan := child_df.join(
                removed_df, removed_df.columns, "left_anti"
            ).first():
                raise LoadRefused(
                    "still_referenced",
                    f"{table.name} has {orphan}, whose image would go",
                )

    def _validate_dropped_breeds(self, changed: Catalog, vacated_df: DataFrame) -> None:
        """Check that no unchanged image references a deleted class. Images are only scanned if a class is deleted."""
        dropped_df = (
            self.version.read_declared(BREEDS)
            .select("breed_id")
            .join(changed.breeds, "breed_id", "left_anti")
        )
        if has_rows(dropped_df):
            candidates_df = prefilter_by_keys(
                self.version.read_declared(IMAGES),
                F.col("breed_id"),
                dropped_df,
                F.col("breed_id"),
            )
            unchanged_df = candidates_df.join(
                union_all([changed.images, vacated_df]), "image_id", "left_anti"
            )
            if (
                referenced := unchanged_df.select("breed_id")
                .distinct()
                .join(dropped_df, "breed_id")
                .first()
            ):
                raise LoadRefused(
                    "still_referenced",
                    f"the class {referenced.breed_id} would go but has images",
                )

    def _near(
        self, table: Table, ranges: Collection[int], ids_df: DataFrame
    ) -> DataFrame:
        """Read `ranges`, prefiltering to the given images during the scan. The result may include false positives."""
        return prefilter_by_keys(
            self.version.read_partitions(table.name, ranges),
            F.col("image_id"),
            ids_df,
            F.col("image_id"),
        )

    def _new_starts(self, image_count: int, highest_image_id: int) -> list[int]:
        """Return the start ids of additional ranges for new images, once the last range is full."""
        old_layout = self.layout
        id_spacing = (highest_image_id - old_layout.highest_image_id) // max(
            image_count - old_layout.image_count, 1
        )
        range_width = (image_count // estimate_partition_count(image_count) + 1) * max(
            id_spacing, 1
        )
        first_start = max(
            (old_layout.starts[-1] if old_layout.starts else 0) + range_width,
            old_layout.highest_image_id + 1,
        )
        return list(range(first_start, highest_image_id + 1, range_width))


def _upsert_rows(
    draft: Draft,
    table: Table,
    starts: Sequence[int],
    added: _RowsWithRanges,
    outdated: list[_RowsWithRanges],
) -> None:
    """Insert the `added` rows into a table, and delete the stored rows whose key appears in `outdated`."""
    folder_counts = draft.partitions(table.name)
    rewrite_ranges = {
        range_id for batch in outdated for range_id in batch.stored_ranges
    }
    rewrite_ranges |= {
        range_id
        for range_id in added.ranges
        if folder_counts[range_id] >= FOLDERS_PER_RANGE
    }
    if rewrite_ranges or added.ranges:
        outdated_keys_df = union_all(batch.rows.select(table.key) for batch in outdated)
        bitmap = build_id_bitmap(
            outdated_keys_df, table.key, sum(batch.row_count for batch in outdated)
        )
        existing_df = draft.take_partitions(table.name, rewrite_ranges)
        if bitmap is not None:
            retained_df = filter_by_bitmap(
                existing_df, F.col(table.key), bitmap, "left_anti"
            )
        else:
            retained_df = exclude_keys(existing_df, outdated_keys_df, table.key)
        check_clustering = bitmap is not None and added.row_count >= BULK_ROWS
        is_clustered = check_clustering and is_clustered_by_partition(
            added.rows, _range_index(starts), existing_df.inputFiles()
        )
        draft.write_partitions(
            table.name,
            added.rows.unionByName(retained_df),
            _range_index(starts),
            "image_id",
            is_clustered,
        )


def _range_index(starts: Sequence[int]) -> Column:
    """Return the row's range index: the number of ascending `starts` at or below its image_id, by binary search."""
    if not starts:
        return F.lit(0)
    bounds_sql = f"CAST(split('{','.join(map(str, starts))}', ',') AS ARRAY<BIGINT>)"
    steps_sql = ", ".join(
        str(1 << level) for level in reversed(range(len(starts).bit_length()))
    )
    next_index_sql = f"if(get({bounds_sql}, reached + step - 1) <= image_id, reached + step, reached)"
    return F.expr(
        f"aggregate(array({steps_sql}), 0, (reached, step) -> {next_index_sql})"
    )
