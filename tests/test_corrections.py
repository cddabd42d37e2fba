"""Tests for removing and moving images and for diffing versions. The catalogs and invalid requests are synthetic."""

from __future__ import annotations

import shutil

import pytest

from boxledger.__main__ import main
from boxledger.jobs.corrections import move_images, remove_images
from boxledger.jobs.history import Revision
from boxledger.jobs.indexed_catalog import Changes, IndexedCatalog
from boxledger.jobs.validation import LoadRefused, validate
from boxledger.schema import IMAGES, TABLES
from boxledger.sinks.path_index import PathIndex
from boxledger.sinks.versions import VersionedTableStore
from tests.support.tables import (
    assert_same_rows,
    make_catalog,
    make_numbered_catalog,
    numbered_path,
    collect_tuples,
)
from tests.support.work import measured_work

SMALL_CATALOG = {
    "breeds": [(1, 1, "n1", "a"), (2, 2, "n2", "b"), (3, 3, "n3", "unused")],
    "images": [
        (7, 1, "n1-a/x.jpg", "x.jpg", 9, 8),
        (8, 2, "n2-b/y.jpg", "y.jpg"),
        (9, 1, "n1-a/bare.jpg", "bare.jpg"),
    ],
    "splits": [(7, "train", 1)],
    "boxes": [(1, 8, 0, 0, 2, 2, "annotation")],
}


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    location = tmp_path_factory.mktemp("small")
    IndexedCatalog.store(make_catalog(spark, **SMALL_CATALOG), str(location))
    return location


@pytest.fixture
def small(original, output) -> str:
    return shutil.copytree(original, output)


def moves(spark, *path_pairs):
    return spark.createDataFrame(
        list(path_pairs), "relative_path string, new_path string"
    ).coalesce(1)


def paths(spark, *relative_paths):
    return moves(spark, *((path, None) for path in relative_paths)).select(
        "relative_path"
    )


def assert_revision_consistent(revision: Revision) -> None:
    """Assert that the catalog passes validation and that its path index and image count match the images table."""
    indexed = IndexedCatalog(revision.after)
    catalog = revision.after.catalog()
    assert (
        validate(catalog)[IMAGES.name]
        == indexed.layout.image_count
        == indexed.paths.rows().count()
    )
    assert_same_rows(
        indexed.image_ids(catalog.images),
        catalog.images.select("relative_path", "image_id"),
    )


def test_removal_and_change_feed_process_small_fraction_of_large_catalog(
    spark, like_a_cluster, tmp_path, output
):
    num_images = 60_000
    IndexedCatalog.store(make_numbered_catalog(spark, num_images), output)
    with measured_work(spark, tmp_path) as metrics:
        revision = remove_images(
            paths(spark, numbered_path(5), numbered_path(5), "absent", None),
            output,
            cascade=True,
        )
        change_feed = collect_tuples(revision.feed())
    deleted_keys = [
        ("images", 50),
        ("dataset_split", 50),
        ("bounding_boxes", 10),
        ("bounding_boxes", 11),
    ]
    assert_same_rows(change_feed, [(*row, "deleted", None) for row in deleted_keys])
    total_rows = 5 * num_images
    assert (
        metrics.read < total_rows / 5
        and metrics.written < total_rows / 20
        and metrics.shuffled < total_rows / 10
    )
    for name in (*(table.name for table in TABLES[1:]), "path_index"):
        before, after = (set(version.folders(name)) for version in revision)
        assert len(before) > 10 and len(before - after) == len(after - before) == 1
    assert_revision_consistent(revision)


def test_removing_unreferenced_image_needs_no_cascade_and_keeps_id_reserved(
    spark, small
):
    first, second = (
        remove_images(paths(spark, "n1-a/bare.jpg"), small) for _ in range(2)
    )
    assert collect_tuples(first.deleted().images) == [
        (9, 1, "n1-a/bare.jpg", "bare.jpg", None, None)
    ]
    assert (
        second.feed().isEmpty()
        and IndexedCatalog(second.after).layout.highest_image_id == 9
    )
    assert collect_tuples(Revision(second.after, first.before).feed()) == [
        ("images", 9, "inserted", None)
    ]


@pytest.mark.parametrize(
    ("path", "table"),
    [("n1-a/x.jpg", "dataset_split"), ("n2-b/y.jpg", "bounding_boxes")],
)
def test_rejects_removing_referenced_image_without_cascade(spark, small, path, table):
    with pytest.raises(LoadRefused, match=f"still_referenced: {table}"):
        remove_images(paths(spark, path, "n1-a/bare.jpg"), small)
    assert VersionedTableStore(spark, small).current().number == 1


def test_move_preserves_ids_and_updates_path_derived_columns(spark, small):
    swap = ("n1-a/x.jpg", "n2-b\\y.jpg"), ("n2-b/y.jpg", "n1-a/x.jpg")
    revision = move_images(
        moves(spark, *swap, *swap, ("n1-a/bare.jpg", "n9/bare.jpg"), ("absent", "z")),
        small,
    )
    swapped = [
        (7, 2, "n2-b/y.jpg", "y.jpg", 9, 8),
        (8, 1, "n1-a/x.jpg", "x.jpg", None, None),
    ]
    assert_same_rows(
        revision.after.catalog().images,
        [*swapped, (9, 1, "n9/bare.jpg", "bare.jpg", None, None)],
    )
    changed_columns = {
        7: "breed_id,relative_path,file_name",
        8: "breed_id,relative_path,file_name",
        9: "relative_path",
    }
    assert_same_rows(
        revision.feed(),
        [
            ("images", key, "updated", columns)
            for key, columns in changed_columns.items()
        ],
    )
    assert_revision_consistent(revision)


@pytest.mark.parametrize(
    ("targets", "complaint"),
    [
        (["n2-b/y.jpg"], "'unique'"),
        ([""], "'not_null'"),
        (["a", "b"], "ambiguous_move"),
    ],
)
def test_rejects_move_to_existing_empty_or_ambiguous_path(
    spark, small, targets, complaint
):
    with pytest.raises(LoadRefused, match=complaint):
        move_images(
            moves(spark, *(("n1-a/x.jpg", target) for target in targets)), small
        )
    assert VersionedTableStore(spark, small).current().number == 1


def test_only_classes_without_images_can_be_deleted(spark, original):
    indexed = IndexedCatalog.at(spark, original)

    def replace_breeds(*breeds):
        catalog = make_catalog(spark, breeds)
        return indexed.apply(
            indexed.version.draft_next(), Changes(*catalog, catalog.boxes)
        )

    assert replace_breeds(*SMALL_CATALOG["breeds"][:2]).image_count == 3
    with pytest.raises(LoadRefused, match="the class 1 would go"):
        replace_breeds(*SMALL_CATALOG["breeds"][1:])


@pytest.mark.parametrize(
    ("vacated", "splits", "complaint"),
    [
        ([(9, 1, "n1-a/x.jpg")], [], "not that of its image"),
        ([(9, 1, "n1-a/bare.jpg")], [(9, "test")], "foreign_key"),
    ],
)
def test_rejects_removal_with_mismatched_path_or_new_referencing_row(
    spark, original, vacated, splits, complaint
):
    indexed = IndexedCatalog.at(spark, original)
    catalog = make_catalog(spark, SMALL_CATALOG["breeds"], splits=splits)
    changes = Changes(
        *catalog, catalog.boxes, vacated=make_catalog(spark, images=vacated).images
    )
    with pytest.raises(LoadRefused, match=complaint):
        indexed.apply(indexed.version.draft_next(), changes)


def test_path_index_runs_are_compacted_after_removals(spark, output):
    index = PathIndex(VersionedTableStore(spark, output).draft())
    index.rebuild(paths(spark, *map(str, range(1000))), 1000)
    index.add(paths(spark, *"abcde"), 5)
    index.add(paths(spark, "f"), 1)
    index.remove(paths(spark, "7", "a", "f", "absent"))
    index.add(paths(spark, *"fgh"), 3)
    assert len(index.version.notes[index.name]) == 2 and index.rows().count() == 1006
    assert_same_rows(
        index.near_paths(paths(spark, *"78abcdefgh")), [(path,) for path in "8bcdefgh"]
    )


def test_cli_move_remove_and_changes_commands(spark, small, tmp_path, capsys):
    (tmp_path / "moves.csv").write_text(
        'relative_path,new_path\nn1-a/x.jpg,"n1-a/x, ""2"".jpg"\n'
    )
    (tmp_path / "paths.txt").write_text('n1-a/x, "2".jpg\n')
    assert main(["move", str(tmp_path / "moves.csv"), small]) == 0
    assert main(["remove", str(tmp_path / "paths.txt"), small, "--cascade"]) == 0
    assert main(["changes", small, "1"]) == 0
    assert capsys.readouterr().out.endswith(
        "From version 1 to 3:\ndataset_split: 1 deleted\nimages: 1 deleted\n"
    )
