"""End-to-end load tests on a dataset small enough to verify by hand. The invalid files are synthetic."""

from __future__ import annotations

import os

import pytest

from boxledger.__main__ import main
from boxledger.operators import reports
from boxledger.operators.list_audits import reconcile_manifests
from boxledger.sinks.versions import VersionedTableStore
from boxledger.sources.folders import read_annotation_tree
from boxledger.sources.tables import read_catalog
from tests.support.inputs import MatWriter, make_annotation_xml
from tests.support.tables import assert_same_rows, make_df, collect_tuples

MAT_WRITER = MatWriter(compress=True)
TRAIN_ENTRIES = [
    ("n01-toy_terrier/a.jpg", 1),
    ("n01-toy_terrier\\b.jpg", 1),
    ("n02-black-and-tan_hound/c.jpg", 2),
    ("plain_dir/d.jpg", 3),
]
TEST_ENTRIES = [
    ("n01-toy_terrier/b.jpg", 1),
    ("n02-black-and-tan_hound/e.jpg", 2),
    ("n04-test_only/f.jpg", 4),
]
LIST_FILES = {
    "train_list.mat": MAT_WRITER.split_list(TRAIN_ENTRIES),
    "test_list.mat": MAT_WRITER.split_list(TEST_ENTRIES),
}
ANNOTATION_FILES = {
    "n01-toy_terrier/a": make_annotation_xml(
        (100, 80), (0, 0, 10, 10), (5.9, 5, 25.2, 15)
    ),
    "n01-toy_terrier/a.xml": "<shadowed and malformed",
    "n01-toy_terrier/b.xml": make_annotation_xml(
        (64, None), (None, 2, 7, 5), (4, 4, 4, 9), None
    ),
    "n02-black-and-tan_hound/c.jpg": make_annotation_xml((50.9, 40), (-3.7, 0, 3, 5)),
    "n02-black-and-tan_hound/e.jpg.xml": make_annotation_xml((30, 30)),
    "n04-test_only/f": make_annotation_xml(None, (1, 1, 3, 3)),
}
INVALID_SIZE_FILES = {"plain_dir/d": make_annotation_xml(("abc", 5), (0, 0, 2, 2))}
TRANSIENT_CONFLICT_LISTS = {
    "train_list.mat": MAT_WRITER.split_list([("A/1", 11), ("B/1", 11), ("B/2", 12)])
}

LAST_WINS_IMAGES = [
    (
        "n01-toy_terrier/a.jpg",
        1,
        "a.jpg",
        1,
        "n01",
        "toy terrier",
        1,
        "train",
        1,
        100,
        80,
        2,
        300,
    ),
    (
        "n01-toy_terrier/b.jpg",
        2,
        "b.jpg",
        1,
        "n01",
        "toy terrier",
        1,
        "test",
        1,
        None,
        None,
        1,
        21,
    ),
    (
        "n02-black-and-tan_hound/c.jpg",
        3,
        "c.jpg",
        2,
        "n02",
        "black-and-tan hound",
        2,
        "train",
        2,
        50,
        40,
        1,
        30,
    ),
    (
        "plain_dir/d.jpg",
        4,
        "d.jpg",
        3,
        "plain_dir",
        "plain dir",
        3,
        "train",
        3,
        None,
        None,
        0,
        0,
    ),
    (
        "n02-black-and-tan_hound/e.jpg",
        5,
        "e.jpg",
        2,
        "n02",
        "black-and-tan hound",
        2,
        "test",
        2,
        30,
        30,
        0,
        0,
    ),
    (
        "n04-test_only/f.jpg",
        6,
        "f.jpg",
        4,
        "n04",
        "test only",
        4,
        "test",
        4,
        None,
        None,
        1,
        4,
    ),
]


def list_files(spark, overrides=None):
    contents = {**LIST_FILES, **(overrides or {})}
    return make_df(
        spark,
        "list_files",
        [
            (1, name, content)
            for name, content in contents.items()
            if content is not None
        ],
    )


def annotation_files(spark, overrides=None, root="annotation"):
    xml_by_path = {**ANNOTATION_FILES, **(overrides or {})}
    return make_df(
        spark,
        "annotation_files",
        [(f"{root}/{name}", None, xml) for name, xml in xml_by_path.items()],
    )


def make_list_entries_df(spark, *extra_rows):
    entries_by_split = {"train": TRAIN_ENTRIES, "test": TEST_ENTRIES}
    rows = [
        (1, split, pos, *row)
        for split, entries in entries_by_split.items()
        for pos, row in enumerate(entries)
    ]
    return make_df(spark, "list_entries", [*rows, *extra_rows])


def write_files(directory, contents) -> str:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def stop(*_, **__):
    raise KeyboardInterrupt


def collect_totals(catalog) -> tuple:
    return collect_tuples(reports.compute_dataset_totals(catalog))[0]


def test_read_annotation_tree_includes_hidden_empty_and_non_utf8_files(spark, tmp_path):
    latin1_xml = '<?xml version="1.0" encoding="ISO-8859-1"?><a>é</a>'
    contents = {
        "Annotation/n1-a/.hidden": "<a/>",
        "Annotation/_b/deep er/50%25.gz": "",
        "Annotation/latin": latin1_xml.encode("latin-1"),
        "annotations/wide": "<a>é</a>".encode("utf-16"),
        "annotations/garbled": b"<a>\xff</a>",
        "images/n1-a/photo.jpg": b"\xff\xd8",
    }
    files_df = read_annotation_tree(spark, write_files(tmp_path / "my data", contents))
    assert_same_rows(
        files_df.drop("modified_at"),
        [
            ("Annotation/n1-a/.hidden", "n1-a", "<a/>"),
            ("Annotation/_b/deep er/50%25.gz", "_b", ""),
            ("Annotation/latin", None, latin1_xml),
            ("annotations/wide", None, "<a>é</a>"),
            ("annotations/garbled", None, "<a>\0</a>"),
        ],
    )


def test_cli_end_to_end_from_ingest_to_reports(spark, tmp_path, output, capsys):
    lists_dir = write_files(tmp_path / "lists", LIST_FILES)
    assert main(["ingest", lists_dir, str(tmp_path), output]) == 1
    assert "missing_annotation_root" in capsys.readouterr().err

    write_files(tmp_path / "Annotation", ANNOTATION_FILES)
    assert main(["ingest", lists_dir, str(tmp_path), output]) == 0
    assert "4 classes, 6 images, 5 boxes" in capsys.readouterr().out
    assert_same_rows(
        reports.build_image_overview(read_catalog(spark, output)), LAST_WINS_IMAGES
    )

    assert main(["run", "breed_summary_top", output]) == 0
    assert "107.0" in capsys.readouterr().out

    write_files(tmp_path, {"sized.sql": "SELECT count(width) AS sized FROM images;"})
    assert (
        main(["sql", output, str(tmp_path / "results"), str(tmp_path / "sized.sql")])
        == 0
    )
    assert collect_tuples(
        VersionedTableStore(spark, tmp_path / "results").current().read("sized")
    ) == [(3,)]
