"""Tests for operators that choose a strategy by input size. Low thresholds force the distributed code path."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F

from boxledger.operators.components import connected_components
from boxledger.operators.coverage import compute_box_coverage
from boxledger.operators.distributions import estimate_distinct_images
from boxledger.operators.entries import to_entries
from boxledger.operators.framing import predict_breed_from_geometry
from boxledger.operators.labels import find_conflicting_entries, find_label_conflicts
from boxledger.operators.ordering import (
    number_rows,
    with_ordered_blocks,
    with_running_totals,
)
from boxledger.operators.overlap import find_overlap_groups, find_overlap_pairs
from boxledger.operators.shape_clusters import cluster_box_shapes
from boxledger.sources.tables import read_catalog
from tests.support import models, properties
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import (
    assert_same_rows,
    make_catalog,
    make_df,
    collect_tuples,
    write_data_folder,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def generate_random_boxes(count: int, reach: int) -> list[tuple]:
    """Generate boxes of varied shape and size, skewed to one image. Some are zero-area, inverted or duplicated."""
    rng, boxes = random.Random(count), []
    for _ in range(count):
        scale = rng.choice([4, 16, reach])
        x = rng.randrange(-scale // 2, scale)
        y = rng.randrange(-scale // 2, scale)
        corners = (x, y, x + rng.randrange(-1, scale), y + rng.randrange(-1, scale))
        boxes.append(
            (
                rng.choice([1] * 6 + [2, rng.randrange(3, 40)]),
                *corners,
                rng.choice(["annotation", "manual"]),
            )
        )
    boxes += rng.choices(boxes, k=count // 10)
    return [
        (box_id, *box)
        for box_id, box in zip(rng.sample(range(-50, 9000), len(boxes)), boxes)
    ]


def test_row_numbers_have_no_gaps_across_partitions(spark):
    df = (
        spark.range(5000)
        .selectExpr("id", "if(id % 3 = 0, 0, id % 97) AS key")
        .repartition(7)
    )
    expected = sorted(collect_tuples(df), key=lambda row: (-row[1], row[0]))
    numbered_df = number_rows(df, [F.desc("key"), "id"], "number")
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(expected, start=1)],
    )


def test_running_totals_split_skewed_key_across_blocks(spark):
    df = spark.range(3000).selectExpr(
        "id", "int(id % 50 = 0) AS key", "id % 7 - 3 AS amount"
    )
    blocks_df = with_ordered_blocks(df, ["id"])
    assert (
        blocks_df.groupBy("key", "block").count().agg(F.max("count")).first()[0] < 1000
    )
    expected = []
    for key in (0, 1):
        ids = [row_id for row_id in range(3000) if (row_id % 50 == 0) == key]
        running_sums = list(accumulate(row_id % 7 - 3 for row_id in ids))
        expected += [
            (row_id, running_sum, running_sums[-1])
            for row_id, running_sum in zip(ids, running_sums)
        ]
    totals_df = with_running_totals(blocks_df, ["key"], "id", {"sum": "amount"})
    assert_same_rows(totals_df.select("id", "running_sum", "total_sum"), expected)


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_on_long_chain_star_and_isolated_nodes(
    spark, links_per_task
):
    chain = [(node, node + 1) for node in range(500)]
    star = [(1000, node) for node in range(1001, 1300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (2000, 2000), (2002, 2001)], "one BIGINT, other BIGINT"
    )
    components = connected_components(edges_df, links_per_task).groupBy("component")
    assert_same_rows(
        components.agg(F.min("node"), F.max("node"), F.count("*")).drop("component"),
        [(0, 500, 501), (1000, 1299, 300), (2000, 2000, 1), (2001, 2002, 2)],
    )


def test_label_conflicts_match_sequential_scan_in_list_order(spark):
    rng = random.Random(3)
    positions = product(("train", "test"), range(3), range(100))
    rows = [
        (shard, split, pos, rng.choice("aaabcde"), rng.choice([1, 1, 2, 3]))
        for split, shard, pos in positions
    ]
    # The "stored" class appears only in the last block, with its existing label unchanged.
    rows += [
        (9, "test", 0, "uncontested", 50),
        (9, "test", 1, "a", 3),
        (9, "test", 2, "stored", 3),
    ]
    label_by_synset = {"stored": 3, "a": 2}
    expected = []
    for shard, split, pos, synset, label in rows:
        if label_by_synset.get(synset) != label and (
            num_conflicts := Counter(label_by_synset.values())[label]
        ):
            expected.append((shard, split, pos, synset, label, num_conflicts))
        label_by_synset[synset] = label

    entries_df = to_entries(
        make_df(spark, "list_entries", rng.sample(rows * 2, 2 * len(rows)))
    )
    breeds_df = make_df(
        spark, "breeds", [(1, 3, "stored", "x"), (2, 2, "a", "x"), (3, None, "b", "x")]
    )
    assert_same_rows(
        find_label_conflicts(
            find_conflicting_entries(entries_df, breeds_df), breeds_df
        ),
        expected,
    )
    assert find_conflicting_entries(entries_df.where("label = 50"), breeds_df) is None


@pytest.mark.parametrize("crowd_limit", [3, 10_000])
def test_overlap_pairs_match_brute_force(spark, crowd_limit):
    half_iou_boxes = [
        (9001, 50, 0, 0, 16, 8, "manual"),
        (9002, 50, 8, 0, 16, 8, "manual"),
    ]
    dense_cell_boxes = [
        (9100 + step, 50, 1000, 1000, 1600 + step, 1600, "manual")
        for step in range(300)
    ]
    boxes = (
        generate_random_boxes(900, reach=3_000_000) + half_iou_boxes + dense_cell_boxes
    )
    expected = [
        (box_a[0], box_b[0], box_a[1], box_a[6] == box_b[6])
        for box_a, box_b in combinations(sorted(boxes), 2)
        if box_a[1] == box_b[1] and models.has_iou_at_least_half(box_a[2:6], box_b[2:6])
    ]
    assert (9001, 9002, 50, True) in expected
    assert_same_rows(
        find_overlap_pairs(make_df(spark, "bounding_boxes", boxes), crowd_limit).drop(
            "overlap"
        ),
        expected,
    )


@pytest.mark.parametrize("crowd_limit", [3, 10_000])
def test_overlap_groups_are_transitive_over_long_chains(spark, crowd_limit):
    chain = [
        (9000 + step * 7 % 200, 50, 3 * step, 0, 3 * step + 9, 9, "manual")
        for step in range(200)
    ]
    boxes = generate_random_boxes(1200, reach=300) + chain
    expected = models.brute_force_overlap_groups(boxes)
    assert (9000, 50, 200, 0, 0, 606, 9) in expected
    assert_same_rows(
        find_overlap_groups(make_df(spark, "bounding_boxes", boxes), crowd_limit),
        expected,
    )


@pytest.mark.parametrize("crowd_limit", [1, 10_000])
def test_overlap_does_not_overflow_for_areas_near_int64_limit(spark, crowd_limit):
    side = 3 * 10**9
    rows = [
        (bbox_id, 1, offset, 0, side + offset, side, "manual")
        for bbox_id, offset in enumerate([0, 0, 10**9])
    ]
    boxes_df = make_df(spark, "bounding_boxes", rows)
    pairs_df = find_overlap_pairs(boxes_df, crowd_limit).select(
        "bbox_id_a", "bbox_id_b", "overlap"
    )
    assert_same_rows(pairs_df, [(0, 1, 1.0), (0, 2, 0.5), (1, 2, 0.5)])
    assert collect_tuples(
        find_overlap_groups(boxes_df, crowd_limit).select("box_count")
    ) == [(3,)]


@pytest.mark.parametrize(
    ("count", "least_side", "outliers"),
    [
        (5000, 970, 0),
        (5000, 950, 0),
        (300, 1, 3),
        *((count, 1, 0) for count in (1, 2, 8, 10, 13, 20)),
    ],
)
def test_shape_clusters_are_no_worse_than_uniform_grid(
    spark, tmp_path, count, least_side, outliers
):
    rng = random.Random(count)
    box_sizes = [
        [rng.randint(least_side, 10**9 if i < outliers else 1000) for _ in range(2)]
        for i in range(count)
    ]
    boxes = [
        (bbox_id, 1, 0, 0, *size, "manual") for bbox_id, size in enumerate(box_sizes)
    ]
    data_dir = write_data_folder(
        tmp_path, images=[(1, 1, "path", "name", 1000, 1000)], bounding_boxes=boxes
    )
    properties.box_shape_clusters(
        collect_tuples(cluster_box_shapes(read_catalog(spark, data_dir))), data_dir
    )


@pytest.mark.parametrize("crowd_limit", [3, 10_000])
def test_coverage_matches_brute_force_pixel_count(spark, crowd_limit):
    boxes = generate_random_boxes(70, reach=50)
    images = [
        (image_id, 1, "path", "name", 70 - image_id, 61) for image_id in range(1, 45)
    ]
    expected = []
    for image_id, *_, width, height in images:
        image_boxes = [box for box in boxes if box[1] == image_id]
        pixels = {
            pixel
            for box in image_boxes
            for pixel in product(range(box[2], box[4]), range(box[3], box[5]))
        }
        covered_area = len(pixels & set(product(range(width), range(height))))
        expected.append((image_id, covered_area, covered_area / (width * height)))
    catalog = make_catalog(
        spark, images=[*images, (45, 1, "path", "name", 0, 5)], boxes=boxes
    )
    assert_same_rows(
        compute_box_coverage(catalog.images, catalog.boxes, crowd_limit), expected
    )


def test_distinct_image_estimates_are_accurate_and_ignore_duplicates_and_partitioning(
    spark,
):
    paths_df = spark.range(60_000, numPartitions=1).selectExpr(
        "string(id % 2) AS synset", "string(id) AS relative_path"
    )
    baseline_df = estimate_distinct_images(paths_df).select("synset", "image_estimate")
    assert dict(collect_tuples(baseline_df)) == pytest.approx(
        {"0": 30_000, "1": 30_000, "*": 60_000}, rel=0.05
    )
    assert_same_rows(
        estimate_distinct_images(paths_df.union(paths_df).repartition(5)).select(
            *baseline_df.columns
        ),
        baseline_df,
    )


def test_prediction_uses_multiple_passes_when_centroids_exceed_broadcast_limit(
    spark, tmp_path
):
    data_dir = write_data_folder(tmp_path, **generate_edge_case_tables())
    predictions_df = predict_breed_from_geometry(
        read_catalog(spark, data_dir), centroids_per_pass=2
    )
    properties.breed_from_geometry(collect_tuples(predictions_df), data_dir)
