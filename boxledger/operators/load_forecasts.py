"""Dry runs that predict the results of loads without executing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.functions.numbers import sum_or_zero
from boxledger.operators.annotation_files import (
    CAPITAL_FIRST_ROOT_FOLDERS,
    ROOT_FOLDERS,
    filter_files_under_root,
    find_root,
    match_files,
    read_annotations,
)
from boxledger.operators.entries import is_entry, to_entries
from boxledger.operators.labels import find_conflicting_entries, find_label_conflicts
from boxledger.operators.policies import KEPT, FirstWinsMerge
from boxledger.schema import SPLITS, TEST, TRAIN
from boxledger.session import run_concurrently
from boxledger.workspace import materialize


def predict_load_summary(
    stored: Catalog, entries: DataFrame, annotation_files: DataFrame
) -> DataFrame:
    """Predict the counts each policy reports for two consecutive merges of the same input, skipping invalid files.

    `last_wins` reports the catalog's total classes and images, `first_wins` only those it inserted; both report the
    boxes they inserted. A second `first_wins` run creates no classes, because the same conflicts still apply, but it
    does accept entries that preceded the creation of their class. Each policy reads its preferred annotation folder.
    """
    first_wins = FirstWinsMerge(stored, entries)

    def get_paths_with_run_no() -> DataFrame:
        """Return each known path with the `first_wins` run that inserts it: 0 if already stored, null if neither."""
        run_no = (
            F.when(F.col("verdict") == KEPT, 1)
            .when(F.col("has_class"), 2)
            .alias("run_no")
        )
        path_runs = first_wins.judged_entries.select("relative_path", run_no)
        path_runs = path_runs.unionByName(
            stored.images.selectExpr("relative_path", "0 AS run_no")
        )
        return materialize(
            path_runs.groupBy("relative_path").agg(F.min("run_no").alias("run_no"))
        )

    def count_boxes_by_policy() -> list[DataFrame]:
        roots = [
            find_root(annotation_files, candidates)
            for candidates in (ROOT_FOLDERS, CAPITAL_FIRST_ROOT_FOLDERS)
        ]
        by_root = {
            root: _count_boxes_per_file(filter_files_under_root(annotation_files, root))
            for root in set(roots)
        }
        return [by_root[root] for root in roots]

    paths, (strict_files, lenient_files) = run_concurrently(
        stored.spark, get_paths_with_run_no, count_boxes_by_policy
    )
    metrics = union_all(
        [
            stored.boxes.selectExpr("1 AS stored_boxes"),
            stored.breeds.select("synset")
            .union(entries.select("synset"))
            .distinct()
            .selectExpr("1 AS all_breeds"),
            first_wins.new_breeds.selectExpr("1 AS new_breeds"),
            paths.selectExpr(
                "1 AS all_images",
                "int(run_no = 1) AS images_1",
                "int(run_no = 2) AS images_2",
            ),
            match_files(paths, strict_files, ["relative_path"]).selectExpr(
                "if(problem IS NULL, box_count, 0) AS strict_boxes"
            ),
            match_files(paths, lenient_files, ["relative_path", "run_no"]).selectExpr(
                "if(run_no <= 1, box_count, 0) AS boxes_1",
                "if(run_no <= 2, box_count, 0) AS boxes_2",
            ),
        ]
    )
    return metrics.agg(
        *(sum_or_zero(name).alias(name) for name in metrics.columns)
    ).selectExpr(
        """stack(4,
            'last_wins',  1, all_breeds, all_images, strict_boxes, stored_boxes + strict_boxes,
            'last_wins',  2, all_breeds, all_images, strict_boxes, stored_boxes + 2 * strict_boxes,
            'first_wins', 1, new_breeds, images_1,   boxes_1,      stored_boxes + boxes_1,
            'first_wins', 2, 0L,         images_2,   boxes_2,      stored_boxes + boxes_1 + boxes_2
        ) AS (policy, run_no, breed_count, image_count, box_count, total_boxes)"""
    )


def predict_shard_load_outcomes(list_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Predict the outcome and counts of a strict load of each shard on its own into an empty catalog.

    `outcome` is the first that applies of `missing_list`, `bad_entry`, `label_clash`, `bad_annotation` and `committed`.
    """
    entries = to_entries(list_rows)
    images = entries.select("shard_id", "relative_path").distinct()

    def find_conflicts() -> DataFrame:
        candidates = find_conflicting_entries(entries, within=["shard_id"])
        return (
            entries.limit(0)
            if candidates is None
            else find_label_conflicts(candidates, within=["shard_id"])
        )

    def summarize_annotations() -> DataFrame:
        matched = match_files(
            images, _count_boxes_per_file(files), ["shard_id", "relative_path"]
        )
        aggregations = F.count("problem").alias("bad_files"), F.sum("box_count").alias(
            "box_count"
        )
        return materialize(matched.groupBy("shard_id").agg(*aggregations))

    conflicts, annotation_stats = run_concurrently(
        list_rows.sparkSession, find_conflicts, summarize_annotations
    )
    row_conditions = {
        "train_rows": F.col("split") == TRAIN,
        "test_rows": F.col("split") == TEST,
        "bad_rows": F.col("split").isin(*SPLITS) & ~is_entry(),
    }
    metrics = union_all(
        [
            list_rows.select(
                "shard_id",
                *(
                    condition.cast("int").alias(name)
                    for name, condition in row_conditions.items()
                ),
            ),
            entries.select("shard_id", "synset")
            .distinct()
            .selectExpr("shard_id", "1 AS breed_count"),
            images.selectExpr("shard_id", "1 AS image_count"),
            conflicts.selectExpr("shard_id", "1 AS clashes"),
            annotation_stats,
        ]
    )
    outcome = (
        F.when(F.least("train_rows", "test_rows") == 0, "missing_list")
        .when(F.col("bad_rows") > 0, "bad_entry")
        .when(F.col("clashes") > 0, "label_clash")
        .when(F.col("bad_files") > 0, "bad_annotation")
        .otherwise("committed")
    )
    counts = (
        F.when(outcome == "committed", F.col(name)).otherwise(0).alias(name)
        for name in ("breed_count", "image_count", "box_count")
    )
    per_shard = metrics.groupBy("shard_id").agg(
        *(sum_or_zero(name).alias(name) for name in metrics.columns[1:])
    )
    return per_shard.select("shard_id", outcome.alias("outcome"), *counts)


def _count_boxes_per_file(files: DataFrame) -> DataFrame:
    annotations = read_annotations(files.select("annotation_path", "xml_text"))
    return materialize(
        annotations.select(
            "annotation_path", "problem", F.size("boxes").alias("box_count")
        )
    )
