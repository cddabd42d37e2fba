"""Property checks for plans that return estimates or model output. Each takes the result rows and the data directory."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np

from tests.support.models import area, parse_class_from_path, is_valid
from tests.support.tables import assert_same_rows, read_rows


def approx_distinct_images(result: list[tuple], data_dir: str) -> None:
    paths_by_group = defaultdict(list, {("total", "*"): []})
    for row in read_rows(data_dir, "list_entries"):
        if row.split in ("train", "test") and row.raw_path and row.label is not None:
            path = row.raw_path.replace("\\", "/")
            paths_by_group["breed", parse_class_from_path(path)[0]].append(path)
            paths_by_group["total", "*"].append(path)
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, len(paths)) for key, paths in paths_by_group.items()],
    )
    for grain, synset, _, estimate in result:
        exact = len(set(paths_by_group[grain, synset]))
        assert abs(estimate - exact) <= max(2, exact * 0.05)


def approx_box_area_quantiles(result: list[tuple], data_dir: str) -> None:
    splits = _read_splits_by_image(data_dir)
    areas = defaultdict(list)
    for box in sorted(_read_valid_boxes(data_dir), key=lambda box: area(box[2:6])):
        areas[splits.get(box.image_id, "none")].append(area(box[2:6]))
    expected = [
        (split, pct, len(values))
        for split, values in areas.items()
        for pct in (1, 10, 25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:3] for row in result], expected)
    for split, pct, count, estimate in result:
        min_rank = bisect_left(areas[split], estimate) + 1
        max_rank = bisect_right(areas[split], estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - count / 200 - 1
            <= pct * count / 100
            <= max_rank + count / 200 + 1
        )


def box_shape_clusters(result: list[tuple], data_dir: str) -> None:
    images_by_id = _read_images_with_size(data_dir)
    shapes = [
        (
            box.bbox_id,
            (box.xmax - box.xmin) / image.width,
            (box.ymax - box.ymin) / image.height,
        )
        for box in _read_valid_boxes(data_dir)
        if (image := images_by_id.get(box.image_id))
    ]
    assert_same_rows([row[:3] for row in result], shapes)
    if not shapes:
        return
    table = np.array(result)
    points = table[:, 1:3]
    cluster_ids = table[:, 3]
    assigned_centroids = table[:, 4:]
    centroids = np.unique(table[:, 3:], axis=0)
    assert len(centroids) == len(set(cluster_ids)) and set(cluster_ids) <= set(
        range(1, 10)
    )
    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert np.allclose(
        squared_distances,
        ((points[:, None] - centroids[:, 1:]) ** 2).sum(axis=2).min(axis=1),
    )
    for cluster_id, *centroid in centroids:
        assert (
            np.linalg.norm(points[cluster_ids == cluster_id].mean(axis=0) - centroid)
            <= 0.01
        )

    def split_tertiles(rows: np.ndarray, axis: int) -> list[np.ndarray]:
        return np.array_split(rows[np.lexsort((rows[:, 0], rows[:, axis]))], 3)

    grid = [
        cell[:, 1:]
        for column in split_tertiles(np.array(shapes), 1)
        for cell in split_tertiles(column, 2)
        if len(cell)
    ]
    assert (
        squared_distances.sum()
        <= sum(((cell - cell.mean(axis=0)) ** 2).sum() for cell in grid) + 1e-9
    )


def estimate_missing_sizes(result: list[tuple], data_dir: str) -> None:
    boxes_by_image = _read_boxes_by_image(data_dir)
    extents = {
        image_id: np.max([box[4:6] for box in boxes], axis=0)
        for image_id, boxes in boxes_by_image.items()
    }
    features = {
        image_id: [1, *np.log(extent)]
        for image_id, extent in extents.items()
        if extent.min() > 0
    }
    train_images = [
        image
        for image in _read_images_with_size(data_dir).values()
        if image.image_id in features
    ]
    design_matrix = np.array(
        [features[image.image_id] for image in train_images]
    ).reshape(-1, 3)
    coefficients, _, rank, _ = np.linalg.lstsq(
        design_matrix, np.log([image[4:] for image in train_images]).reshape(-1, 2)
    )

    def predict_size(image) -> list:
        return (
            np.exp(features[image.image_id] @ coefficients).tolist()
            if rank == 3
            else [None, None]
        )

    expected = [
        (image.image_id, *predict_size(image), len(train_images))
        for image in read_rows(data_dir, "images")
        if image.image_id in features and None in image[4:]
    ]
    assert_same_rows(result, expected)


def breed_from_geometry(result: list[tuple], data_dir: str) -> None:
    splits = _read_splits_by_image(data_dir)
    images_by_id = _read_images_with_size(data_dir)
    train_features = defaultdict(list)
    test_features = {}
    for image_id, boxes in _read_boxes_by_image(data_dir).items():
        if (image := images_by_id.get(image_id)) and image_id in splits:
            features = np.divide(
                min(boxes, key=lambda box: (-area(box[2:6]), box.bbox_id))[2:6],
                image[4:] * 2,
            )
            if splits[image_id] == "train":
                train_features[image.breed_id].append(features)
            else:
                test_features[image_id] = features
    assert_same_rows(
        [row[:2] for row in result],
        [(image_id, images_by_id[image_id].breed_id) for image_id in test_features],
    )
    classes = list(train_features)
    centroids = np.array([np.mean(rows, axis=0) for rows in train_features.values()])
    for image_id, _, predicted in result:
        if not classes:
            assert predicted is None
            continue
        squared_distances = ((centroids - test_features[image_id]) ** 2).sum(axis=1)
        assert np.isclose(
            squared_distances[classes.index(predicted)],
            squared_distances.min(),
            rtol=1e-9,
            atol=1e-15,
        )


def adhoc_catalog_sql(result: list[tuple], data_dir: str) -> None:
    splits = _read_splits_by_image(data_dir)
    source_counts = Counter(
        (box.source, splits.get(box.image_id, "none"))
        for box in read_rows(data_dir, "bounding_boxes")
    )
    box_counts = Counter(box.image_id for box in read_rows(data_dir, "bounding_boxes"))
    stats_by_breed = defaultdict(list)
    synsets = {breed.breed_id: breed.synset for breed in read_rows(data_dir, "breeds")}
    for image in read_rows(data_dir, "images"):
        is_portrait = None not in image[4:] and image.height > image.width
        stats_by_breed[synsets[image.breed_id]].append(
            (is_portrait, 1, box_counts[image.image_id])
        )
    totals = [
        (synset, *map(sum, zip(*stats))) for synset, stats in stats_by_breed.items()
    ]
    expected = [
        *(("boxes_by_source", *key, count) for key, count in source_counts.items()),
        *(
            ("portraits_by_breed", synset, n_portraits, n_images)
            for synset, n_portraits, n_images, _ in totals
        ),
        *(
            ("breeds_with_extra_boxes", synset, n_images, n_boxes)
            for synset, _, n_images, n_boxes in totals
            if n_boxes > n_images
        ),
    ]
    assert_same_rows(
        [(name, *json.loads(row_json).values()) for name, row_json in result], expected
    )


def _read_splits_by_image(data_dir: str) -> dict:
    return {row.image_id: row.split for row in read_rows(data_dir, "dataset_split")}


def _read_valid_boxes(data_dir: str) -> list:
    return [box for box in read_rows(data_dir, "bounding_boxes") if is_valid(box[2:6])]


def _read_boxes_by_image(data_dir: str) -> dict:
    boxes = defaultdict(list)
    for box in _read_valid_boxes(data_dir):
        boxes[box.image_id].append(box)
    return boxes


def _read_images_with_size(data_dir: str) -> dict:
    return {
        row.image_id: row
        for row in read_rows(data_dir, "images")
        if min(row.width or 0, row.height or 0) > 0
    }
