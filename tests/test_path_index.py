"""Correctness and read cost of index lookups by image path and by annotation file."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from boxledger.jobs.indexed_catalog import IndexedCatalog
from boxledger.plans import streams
from boxledger.sinks.path_index import MAX_PUSHDOWN_KEYS, ROWS_PER_ROW_GROUP, PathIndex
from boxledger.sinks.versions import VersionedTableStore
from tests.support.awkward import FILE_NAMES
from tests.support.inputs import make_annotation_xml
from tests.support.models import candidate_annotation_paths
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    make_numbered_catalog,
    numbered_path,
    collect_tuples,
)
from tests.support.work import measured_work

NUM_IMAGES = 60_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    location = tmp_path_factory.mktemp("indexed")
    IndexedCatalog.store(make_numbered_catalog(spark, NUM_IMAGES), str(location))
    return location


def paths(spark, values, name: str = "relative_path"):
    return spark.createDataFrame(
        [(value,) for value in values], f"{name} string"
    ).coalesce(1)


def test_lookup_reads_one_row_group_per_existing_path_and_none_for_missing_paths(
    spark, folder, tmp_path
):
    index = IndexedCatalog.at(spark, folder).paths
    with measured_work(spark, tmp_path) as hit_metrics:
        assert_same_rows(
            index.near_paths(paths(spark, [numbered_path(7)])), [(70, numbered_path(7))]
        )
    with measured_work(spark, tmp_path) as miss_metrics:
        assert (
            index.near_paths(
                paths(spark, (f"new/{i}.jpg" for i in range(300)))
            ).collect()
            == []
        )
    assert 0 < hit_metrics.read <= ROWS_PER_ROW_GROUP and miss_metrics.read == 0


def test_lookup_above_pushdown_limit_returns_all_matches(spark, folder):
    image_numbers = range(0, 2 * NUM_IMAGES, 20)
    assert len(image_numbers) > MAX_PUSHDOWN_KEYS
    matched_df = IndexedCatalog.at(spark, folder).image_ids(
        paths(spark, map(numbered_path, image_numbers))
    )
    assert_same_rows(
        matched_df,
        [(numbered_path(i), 10 * i) for i in image_numbers if i < NUM_IMAGES],
    )


def test_annotation_file_lookup_returns_all_candidate_images(spark, output):
    image_paths = [
        f"{i}.d/{name}" for i in range(4) for name in [*FILE_NAMES, ".xml", "b.xml.xml"]
    ]
    index = PathIndex.kept_at(
        output,
        make_df(spark, "images", [(i, 1, path) for i, path in enumerate(image_paths)]),
    )
    annotation_paths = [
        candidate_annotation_paths(path)[int(path[0])] for path in image_paths
    ]
    assert_same_rows(
        index.near_files(paths(spark, annotation_paths, "annotation_path")),
        enumerate(image_paths),
    )


def test_add_compacts_small_runs_without_rewriting_large_run(spark, output):
    draft = VersionedTableStore(spark, output).draft()
    index, run_sizes = PathIndex(draft), []
    index.rebuild(paths(spark, map(numbered_path, range(1000))), 1000)
    base_run_dirs = draft.folders(index.name)
    for i in range(1000, 1008):
        index.add(paths(spark, [numbered_path(i)]), 1)
        run_sizes.append([run["rows"] for run in draft.notes[index.name]][1:])
    assert run_sizes == [[1], [2], [3], [3, 1], [5], [5, 1], [5, 2], [8]]
    assert draft.folders(index.name)[: len(base_run_dirs)] == base_run_dirs
    assert (
        index.near_paths(paths(spark, map(numbered_path, range(990, 1020)))).count()
        == 18
    )


def test_persisted_index_is_rebuilt_only_when_images_change(spark, output):
    def get_index_version(*names: str) -> int:
        return PathIndex.kept_at(
            output, make_df(spark, "images", [(len(n), 1, n) for n in names])
        ).version.number

    assert [
        get_index_version("a", "bb"),
        get_index_version("bb", "a"),
        get_index_version("a", "cc"),
        get_index_version(),
    ] == [1, 1, 2, 3]


@pytest.mark.parametrize(
    ("plan", "table", "rows", "expected"),
    [
        (
            streams.stream_new_images,
            "list_entries",
            [
                (1, "test", 0, numbered_path(5), 5),
                (1, "test", 1, "n5-breed/new.jpg", 5),
            ],
            [("n5-breed/new.jpg", "n5", "new.jpg", 5)],
        ),
        (
            streams.stream_annotation_load,
            "annotation_files",
            [
                (
                    f"annotation/{numbered_path(5)}.xml",
                    None,
                    make_annotation_xml((4, 3)),
                ),
                ("annotation/orphan", None, ""),
            ],
            [(50, f"{numbered_path(5)}.xml", False, 4, 3, 0, 0)],
        ),
    ],
)
def test_small_batch_avoids_full_catalog_scan(
    spark, like_a_cluster, folder, tmp_path, output, plan, table, rows, expected
):
    (folder / f"{table}.parquet").mkdir()
    for batch in range(2):
        pq.write_table(
            make_arrow_table(table, rows),
            folder / f"{table}.parquet" / f"{batch}.parquet",
        )
        with measured_work(spark, tmp_path) as metrics:
            assert collect_tuples(plan(spark, str(folder), output)) == expected
        assert 0 < metrics.read < NUM_IMAGES / 10 and metrics.shuffled < 100


def test_large_key_set_is_not_rescanned_for_partition_pruning(spark, output, tmp_path):
    index = IndexedCatalog.store(make_numbered_catalog(spark, 1000), output).paths
    lookup_keys_df = paths(
        spark, [None, numbered_path(7), *map(numbered_path, range(50_000))]
    )
    lookup_keys_df.coalesce(1).write.parquet(str(tmp_path / "wanted"))
    with measured_work(spark, tmp_path) as metrics:
        matched_rows = index.near_paths(
            spark.read.parquet(str(tmp_path / "wanted"))
        ).collect()
    assert_same_rows(matched_rows, [(10 * i, numbered_path(i)) for i in range(1000)])
    assert metrics.read < 1.5 * 50_000
