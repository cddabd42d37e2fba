"""Audit list deliveries for internal consistency and against their manifests and the stored images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.functions.manifests import COUNT_FIELDS, parse_manifest_counts
from boxledger.functions.paths import lowercase_ascii, extract_synset
from boxledger.operators.entries import LIST_ORDER, is_entry, union_known_paths
from boxledger.schema import TEST, TRAIN
from boxledger.workspace import materialize


def reconcile_manifests(manifests: DataFrame, list_rows: DataFrame) -> DataFrame:
    """Compare the manifest's `declared` count with the number of `loaded` entries for each shard and measure."""
    # Keep invalid rows with a null split, so that a shard with no valid entries is still reported.
    distinct_rows = list_rows.select(
        "shard_id", F.when(is_entry(), F.col("split")).alias("split"), "pos"
    ).distinct()
    loaded = distinct_rows.groupBy("shard_id").agg(
        F.count_if(F.col("split") == TRAIN).alias("train_rows"),
        F.count_if(F.col("split") == TEST).alias("test_rows"),
        F.count("split").alias("total_rows"),
    )
    declared = manifests.withColumns(
        {"counts": parse_manifest_counts("manifest_json"), "has_manifest": F.lit(True)}
    )
    stack_args = ", ".join(
        f"'{name}', counts.{name}, coalesce({name}, 0)" for name in COUNT_FIELDS
    )
    difference = F.col("loaded") - F.col("declared")
    status = (
        F.when(F.isnull("has_manifest"), "no_manifest")
        .when(F.isnull("declared"), "undeclared")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return (
        declared.join(loaded, "shard_id", "full")
        .selectExpr(
            "shard_id",
            "has_manifest",
            f"stack({len(COUNT_FIELDS)}, {stack_args}) AS (measure, declared, loaded)",
        )
        .select(
            "shard_id",
            "measure",
            "declared",
            "loaded",
            difference.alias("difference"),
            status.alias("status"),
        )
    )


def find_list_conflicts(entries: DataFrame) -> DataFrame:
    """Return the paths with multiple entries; `in_both` flags leakage between train and test."""
    train_count, test_count = (
        F.count_distinct(F.when(F.col("split") == name, F.col("ordinal")))
        for name in (TRAIN, TEST)
    )
    # Most paths are listed once, so filter to duplicates before running the expensive distinct counts.
    has_multiple_ordinals = F.expr(
        " OR ".join(f"min(ordinal.{name}) < max(ordinal.{name})" for name in LIST_ORDER)
    )
    duplicate_paths = (
        entries.groupBy("relative_path")
        .agg(has_multiple_ordinals.alias("varies"))
        .where("varies")
    )
    return (
        entries.join(materialize(duplicate_paths), "relative_path", "left_semi")
        .groupBy("relative_path")
        .agg(
            train_count.alias("train_entries"),
            test_count.alias("test_entries"),
            F.count_distinct("label").alias("label_count"),
            F.count_distinct("shard_id").alias("shard_count"),
            ((train_count > 0) & (test_count > 0)).alias("in_both"),
        )
    )


def compute_list_catalog_coverage(images: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the images per synset that are only listed, only stored, or both, based on their paths alone."""
    return (
        union_known_paths(images, entries)
        .groupBy(extract_synset("relative_path").alias("synset"))
        .agg(
            F.count_if(~F.col("is_stored")).alias("listed_only"),
            F.count_if(~F.col("is_listed")).alias("stored_only"),
            F.count_if(F.col("is_stored") & F.col("is_listed")).alias("in_both"),
        )
    )


def find_case_collisions(images: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the stored or listed paths that differ from another path only in ASCII letter case."""
    folded_path = lowercase_ascii("relative_path")
    counts = (
        union_known_paths(images, entries)
        .groupBy(folded_path.alias("folded_path"))
        .agg(F.count("*").alias("spelling_count"))
    )
    collisions = materialize(counts.where("spelling_count > 1"))
    join_condition = folded_path == F.col("folded_path")
    colliding_paths = union_known_paths(
        *(df.join(collisions, join_condition, "left_semi") for df in (images, entries))
    )
    return colliding_paths.join(collisions, join_condition).select(
        "relative_path", "folded_path", "spelling_count", "is_stored"
    )
