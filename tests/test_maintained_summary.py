"""Compare the incrementally maintained summary with a full recomputation from the catalog."""

from __future__ import annotations

import pytest

from boxledger.__main__ import main
from boxledger.jobs.corrections import move_images, remove_images
from boxledger.jobs.indexed_catalog import Changes, IndexedCatalog
from boxledger.jobs.maintained_summary import get_current_summary
from boxledger.operators.reports import summarize_breeds
from boxledger.sinks.versions import VersionedTableStore
from boxledger.sources.tables import read_catalog
from tests.support.tables import (
    assert_same_rows,
    make_catalog,
    make_numbered_catalog,
    numbered_path,
    collect_tuples,
)
from tests.support.work import measured_work

BREEDS = [(1, 1, "n1", "a"), (2, 2, "n2", "unused")]
IMAGES = [(7, 1, "n1-a/x.jpg", "x.jpg")]


def test_incremental_refresh_across_versions_avoids_full_catalog_scan(
    spark, tmp_path, output
):
    num_images = 60_000
    location = str(tmp_path / "catalog")
    IndexedCatalog.store(make_numbered_catalog(spark, num_images), location)
    initial_summary = collect_tuples(get_current_summary(spark, location, output))
    requests = [(numbered_path(5), "n6-breed/moved.jpg"), (numbered_path(8), None)]
    requests = spark.createDataFrame(
        requests, "relative_path string, new_path string"
    ).coalesce(1)
    move_images(requests.dropna(), location)
    remove_images(requests, location, cascade=True)

    with measured_work(spark, tmp_path) as metrics:
        refreshed_summary = collect_tuples(get_current_summary(spark, location, output))
    assert (
        metrics.read < 4 * num_images / 5
        and metrics.written < 100
        and sorted(refreshed_summary) != sorted(initial_summary)
    )
    assert_same_rows(refreshed_summary, summarize_breeds(read_catalog(spark, location)))
    assert_same_rows(get_current_summary(spark, location, output), refreshed_summary)
    assert VersionedTableStore(spark, output).current().number == 2


def test_summary_reflects_added_deleted_and_renamed_breeds_and_new_splits_and_boxes(
    spark, tmp_path, output
):
    location = str(tmp_path / "catalog")
    indexed_catalog = IndexedCatalog.store(
        make_catalog(spark, BREEDS, IMAGES), location
    )
    get_current_summary(spark, location, output)
    boxes = [(1, 7, 0, 0, 2, 2, "manual"), (2, 7, 0, 0, 1, 1, "manual")]
    updates = make_catalog(
        spark,
        [(1, 5, "n1", "renamed"), (3, 3, "n3", "new")],
        splits=[(7, "test", 5)],
        boxes=boxes,
    )
    draft = indexed_catalog.version.draft_next()
    indexed_catalog.apply(draft, Changes(*updates, updates.boxes.limit(0)))
    draft.commit()
    expected = [
        (1, 5, "n1", "renamed", 1, 0, 2, 2, 2.5),
        (3, 3, "n3", "new", 0, 0, 0, 0, None),
    ]
    assert_same_rows(get_current_summary(spark, location, output), expected)


def test_recomputes_summary_for_unindexed_catalog_and_rejects_shared_output_location(
    spark, tmp_path, output, capsys
):
    location = str(tmp_path / "catalog")
    VersionedTableStore(spark, location).publish(make_catalog(spark, BREEDS).named())
    assert (
        main(["summary", location, output]) == 0 and "unused" in capsys.readouterr().out
    )
    published = VersionedTableStore(spark, location).publish(
        make_catalog(spark, BREEDS, IMAGES).named()
    )
    assert_same_rows(
        get_current_summary(spark, location, output),
        summarize_breeds(published.catalog()),
    )
    with pytest.raises(ValueError, match="a location of its own"):
        get_current_summary(spark, location, location)
