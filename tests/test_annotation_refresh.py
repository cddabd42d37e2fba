"""Test incremental catalog refresh from changed annotation files. All documents, including invalid ones, are synthetic."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from boxledger.__main__ import main
from boxledger.jobs.annotation_refresh import refresh_annotations, sync_annotations
from boxledger.jobs.indexed_catalog import IndexedCatalog
from boxledger.jobs.validation import validate
from boxledger.sinks.versions import VersionedTableStore
from boxledger.sources.tables import read_catalog, read_table, stream_table
from boxledger.streaming.refresh import start_annotation_refresh
from tests.support.inputs import make_annotation_xml
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    make_catalog,
    make_numbered_catalog,
    collect_tuples,
)
from tests.support.work import measured_work

SMALL_CATALOG = {
    "breeds": [(1, 1, "n1", "a")],
    "images": [
        (7, 1, "n1-a/x.jpg", "x.jpg", 9, 8),
        (8, 1, "n1-a/y.jpg", "y.jpg"),
        (9, 1, "n1-a/z.jpg", "z.jpg"),
    ],
    "splits": [(7, "train", 1)],
    "boxes": [
        (1, 7, 0, 0, 2, 2, "annotation"),
        (2, 7, 0, 0, 3, 3, "annotation"),
        (3, 7, 0, 0, 3, 3, "manual"),
    ],
}


def make_file_rows(*files) -> list[tuple]:
    """Build `annotation_files` rows for class folder `n1-a` from (name, XML, day last modified) tuples."""
    return [
        (f"annotation/n1-a/{name}", "n1-a", xml, datetime(2024, 1, day))
        for name, xml, day in files
    ]


def sizes(spark, location: str) -> dict:
    return {
        row[0]: row[4:] for row in collect_tuples(read_catalog(spark, location).images)
    }


def test_single_file_refresh_reads_and_rewrites_small_fraction_of_catalog(
    spark, like_a_cluster, tmp_path, output
):
    num_images = 60_000
    folder = tmp_path / "dataset" / "annotation" / "n5-breed"
    old_version = IndexedCatalog.store(
        make_numbered_catalog(spark, num_images), output
    ).version
    folder.mkdir(parents=True)
    (folder / "5.xml").write_text(make_annotation_xml((70, 50), (0, 0, 1, 1)))
    (tmp_path / "changed.txt").write_text("annotation/n5-breed/5.xml\n")
    with measured_work(spark, tmp_path) as metrics:
        assert (
            main(
                [
                    "refresh",
                    str(tmp_path / "changed.txt"),
                    str(tmp_path / "dataset"),
                    output,
                ]
            )
            == 0
        )

    total_rows = 5 * num_images
    new_version = VersionedTableStore(spark, output).current()
    assert (
        metrics.read < total_rows / 5
        and metrics.written < total_rows / 20
        and metrics.shuffled < total_rows / 10
    )
    replaced_counts = {
        name: len(set(old_version.folders(name)) - set(new_version.folders(name)))
        for name in old_version.names
    }
    assert replaced_counts == {
        "breeds": 1,
        "images": 1,
        "bounding_boxes": 1,
        "dataset_split": 0,
        "path_index": 0,
    }
    assert validate(new_version.catalog())[
        "bounding_boxes"
    ] == 2 * num_images - 1 and sizes(spark, output)[50] == (70, 50)


def test_resumed_stream_prefers_higher_priority_file_name_regardless_of_arrival_order(
    spark, tmp_path, output
):
    def ingest_batch(batch_id: int, *files) -> None:
        (folder := tmp_path / "annotation_files.parquet").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table("annotation_files", make_file_rows(*files)),
            folder / f"{batch_id}.parquet",
        )
        start_annotation_refresh(
            stream_table(spark, str(tmp_path), "annotation_files"),
            lambda session: read_table(session, str(tmp_path), "annotation_files"),
            output,
            make_catalog(spark, **SMALL_CATALOG),
        ).awaitTermination()

    ingest_batch(
        1,
        ("x", make_annotation_xml((1, 1), (0, 0, 2, 2)), 1),
        ("y.xml", make_annotation_xml((2, 2), (0, 0, 5, 5)), 1),
    )
    ingest_batch(
        2,
        ("x.xml", make_annotation_xml((3, 3), (0, 0, 6, 6)), 2),
        ("y", make_annotation_xml((4, 4), (0, 0, 7, 7)), 2),
    )
    assert sizes(spark, output) == {7: (1, 1), 8: (4, 4), 9: (None, None)}
    retained_boxes = [SMALL_CATALOG["boxes"][0], SMALL_CATALOG["boxes"][2]]
    assert_same_rows(
        read_catalog(spark, output).boxes,
        [*retained_boxes, (5, 8, 0, 0, 7, 7, "annotation")],
    )
