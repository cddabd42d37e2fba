"""Tests for bulk writes and updates to an indexed catalog. All lists and documents are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxledger.jobs.incremental import incremental_load
from boxledger.jobs.indexed_catalog import Changes, IndexedCatalog
from boxledger.operators import box_updates
from boxledger.sinks.versions import is_clustered_by_partition
from boxledger.sources.tables import read_table
from tests.support.tables import assert_same_rows, make_df, make_numbered_catalog
from tests.support.work import measured_work

NUM_IMAGES = 10_000


def test_partition_rewrite_avoids_redundant_reads(spark, output, tmp_path):
    catalog = make_numbered_catalog(spark, 5 * NUM_IMAGES)
    indexed = IndexedCatalog.store(catalog, output)
    added_df = catalog.boxes.where("bbox_id % 10 = 0").selectExpr(
        "bbox_id + 1000000 AS bbox_id", "* EXCEPT (bbox_id)"
    )
    removed_df = catalog.boxes.where("bbox_id % 1000 = 1")
    draft = indexed.version.draft_next()
    with measured_work(spark, tmp_path) as metrics:
        indexed.apply(
            draft,
            Changes(
                catalog.breeds,
                catalog.images.limit(0),
                catalog.splits.limit(0),
                added_df,
                removed_df,
            ),
        )
    assert_same_rows(
        draft.catalog().boxes, catalog.boxes.exceptAll(removed_df).union(added_df)
    )
    assert metrics.read < 48 * NUM_IMAGES


def test_existing_files_count_towards_partition_file_limit(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "image_id long").coalesce(1)
    partition = F.coalesce("image_id", F.lit(0))
    files = [f"images/part=1/{i}.parquet" for i in range(5)]
    assert is_clustered_by_partition(
        df, partition, files[:4]
    ) and not is_clustered_by_partition(df, partition, files)
    assert is_clustered_by_partition(df.limit(0), partition)


def test_box_deduplication_keeps_oldest_row_despite_nulls_and_duplicate_ids(spark):
    duplicates = [
        (bbox_id, 7, 0, 0, 2, 2, "annotation") for bbox_id in (10, 20, 20, 30)
    ]
    stored_df = make_df(
        spark,
        "bounding_boxes",
        [*duplicates, (40, None, 0, 0, 2, 2, "annotation"), (50, 7, 0, 0, 2, 2, None)],
    )
    diff_df = spark.sql(
        "SELECT 7L AS image_id, 0L AS xmin, 0L AS ymin, 2L AS xmax, 2L AS ymax, "
        "4L AS stored_copies, 1L AS wanted_copies, 10L AS oldest_id"
    )
    assert_same_rows(box_updates.find_surplus_boxes(stored_df, diff_df), duplicates[1:])
    assert box_updates.find_surplus_boxes(
        stored_df.limit(0), diff_df.limit(0)
    ).isEmpty()


def test_unclustered_rows_are_written_as_one_file_per_partition(spark, output):
    catalog = make_numbered_catalog(spark, NUM_IMAGES)
    version = IndexedCatalog.store(
        catalog._replace(images=catalog.images.repartition(8, "image_id")), output
    ).version
    assert len(version.read("images").inputFiles()) == len(version.partitions("images"))
    assert_same_rows(version.read("images"), catalog.images)


def test_size_backfill_by_id_range_matches_default_backfill(spark, like_a_cluster):
    def make_images_df(*rows):
        return make_df(
            spark,
            "images",
            [
                (image_id, 1, "path", "name", width, height)
                for image_id, width, height in rows
            ],
        )

    stored_df = make_images_df(
        (1, 8, 6),
        (2, 8, 6),
        (3, None, 6),
        (4, 8, 6),
        (5, None, None),
        (2, 8, 6),
        (None, 8, 6),
    )
    sizes_df = make_images_df(
        (1, 8, 6), (2, 9, 7), (3, 9, 7), (4, None, None), (6, 9, 7)
    )
    assert_same_rows(
        box_updates.backfill_sizes_by_id_range(stored_df, sizes_df),
        box_updates.backfill_sizes(stored_df, sizes_df),
    )
