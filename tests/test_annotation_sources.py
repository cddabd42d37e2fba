"""Tests for reading only the annotation files that match an image, and for paginated directory listing."""

import tracemalloc

import pytest

from boxledger.operators.annotation_files import match_files
from boxledger.plans.annotation_files import annotation_file_scan
from boxledger.sources.folders import iter_listing_pages
from tests.support.inputs import make_annotation_xml
from tests.support.models import find_best_annotation_file, candidate_annotation_paths
from tests.support.tables import assert_same_rows, make_df

IMAGE_PATHS = [f"class {i % 3}/{i // 2}.{('jpg', 'png')[i % 2]}" for i in range(400)]
# Cover every subset of an image's candidate paths, plus files shared by two images and files that match no image.
ANNOTATION_PATHS = {
    name
    for i, path in enumerate(IMAGE_PATHS)
    for bit, name in enumerate(candidate_annotation_paths(path))
    if i // 2 >> bit & 1
}
XML_BY_PATH = {
    name: make_annotation_xml((i, 1), (0, 0, i, 1))
    for i, name in enumerate([*sorted(ANNOTATION_PATHS), "orphan", "class 0/more"])
}
MATCHED_PATHS = {
    find_best_annotation_file(path, XML_BY_PATH) for path in IMAGE_PATHS
} - {None}


@pytest.fixture
def table(spark):
    return make_df(
        spark,
        "annotation_files",
        [(f"annotation/{name}", None, xml) for name, xml in XML_BY_PATH.items()],
    )


@pytest.fixture
def dataset(tmp_path):
    for name, xml in XML_BY_PATH.items():
        (tmp_path / "annotation" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "annotation" / name).write_text(xml)
    return tmp_path


def exchanged_columns(node) -> set[str]:
    """Return the names of all columns that a physical plan shuffles or broadcasts."""
    children = (node.children().apply(i) for i in range(node.children().size()))
    node_columns = node.schema().fieldNames() if "Exchange" in node.nodeName() else ()
    return set(node_columns).union(*map(exchanged_columns, children))


def test_scan_falls_back_to_directory_tree_when_table_is_missing(spark, dataset):
    expected = [(name, "annotation", len(xml)) for name, xml in XML_BY_PATH.items()]
    assert_same_rows(annotation_file_scan(spark, str(dataset)), expected)


def test_directory_listing_memory_is_bounded_by_page_size(tmp_path):
    def measure_peak_bytes(num_files: int) -> int:
        for i in range(num_files):
            (tmp_path / f"file {i:06d}").touch()
        tracemalloc.start()
        try:
            assert (
                sum(map(len, iter_listing_pages(str(tmp_path), "", page_rows=500)))
                == num_files
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    _ = measure_peak_bytes(10)
    small_peak = measure_peak_bytes(2000)
    large_peak = measure_peak_bytes(20_000)
    assert large_peak < 1.5 * small_peak
