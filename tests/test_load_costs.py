"""Shuffle cost of loads in which every image changes. Uses synthetic split lists and annotation XML."""

from __future__ import annotations

from datetime import datetime

import pytest

from boxledger.plans import edits, streams
from tests.support.inputs import MatWriter, make_annotation_xml
from tests.support.tables import numbered_path, write_data_folder
from tests.support.work import measured_work

NUM_IMAGES = 200


@pytest.fixture
def folder(tmp_path) -> str:
    """Write a catalog in which every image is relisted and has an annotation file with a new size and box."""
    paths = dict(enumerate(map(numbered_path, range(NUM_IMAGES))))
    timestamp = datetime(2024, 1, 1)
    updated_xml = make_annotation_xml((9, 7), (0, 0, 2, 2))
    split_list = MatWriter().split_list([(path, i % 10) for i, path in paths.items()])
    return write_data_folder(
        tmp_path / "data",
        breeds=[(i, i, f"n{i}", "breed") for i in range(10)],
        images=[(i, i % 10, path, f"{i}.jpg", 8, 6) for i, path in paths.items()],
        dataset_split=[(i, "train", i % 10) for i in paths],
        bounding_boxes=[(i, i, 0, 0, 1, 1, "annotation") for i in paths],
        list_entries=[
            (1, "test", i, path, i % 10, timestamp) for i, path in paths.items()
        ],
        list_files=[
            (1, name, split_list) for name in ("train_list.mat", "test_list.mat")
        ],
        annotation_files=[
            (f"annotation/{path.removesuffix('.jpg')}", None, updated_xml, timestamp)
            for path in paths.values()
        ],
    )


@pytest.fixture
def run(spark, folder, tmp_path):
    """Yield a function that runs a plan with auto-broadcast disabled and returns its rows and shuffled rows per image."""

    def run_with_metrics(plan) -> tuple[list, float]:
        with measured_work(spark, tmp_path) as metrics:
            rows = plan(spark, folder).collect()
        return rows, metrics.shuffled / NUM_IMAGES

    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield run_with_metrics
    spark.conf.set(conf_key, original_threshold)


def test_annotation_sync_shuffles_few_rows_per_image(run):
    images, shuffled_per_image = run(edits.sync_annotations)
    assert [(row.width, row.box_count, row.box_area_sum) for row in images] == [
        (9, 1, 4)
    ] * NUM_IMAGES
    assert shuffled_per_image < 45


def test_streaming_refresh_shuffles_few_rows_per_image(run):
    images, shuffled_per_image = run(streams.stream_annotation_refresh)
    assert [(row.width, row.box_count, row.box_area_sum) for row in images] == [
        (9, 1, 4)
    ] * NUM_IMAGES
    assert shuffled_per_image < 45
