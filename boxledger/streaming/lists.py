"""Streaming queries over list rows, which may be late, duplicated or out of order.

Each `start_*` function starts or resumes a query that maintains tables at `output`, and the matching `read_*` function
returns the current result. `every` is the trigger interval; if omitted, the query stops once it has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.functions.manifests import parse_manifest_counts
from boxledger.functions.paths import extract_file_name, extract_synset
from boxledger.operators.entries import to_entries
from boxledger.operators.merge import keep_max_per_key
from boxledger.operators.policies import get_splits_with_paths
from boxledger.schema import SPLITS, TRAIN
from boxledger.sinks.path_index import PathIndex
from boxledger.sinks.versions import Draft, VersionedTableStore
from boxledger.streaming.runner import (
    MergedTable,
    cached,
    start_stream,
    get_or_build_path_index,
)


def _merge_position_bitmaps(words: DataFrame) -> DataFrame:
    aggregates = (
        F.sum("rows").alias("rows"),
        F.bit_or("bits").alias("bits"),
        F.max("highest").alias("highest"),
    )
    return words.groupBy("shard_id", "split", "word").agg(*aggregates)


_ASSIGNMENTS_TABLE = MergedTable(
    "split_assignments", keep_max_per_key(["relative_path"], by="ordinal")
)
_NEW_IMAGES_TABLE_NAME = "new_images"
_POSITIONS_TABLE = MergedTable("received_positions", _merge_position_bitmaps)


def start_split_upserts(
    list_rows: DataFrame, catalog: Catalog, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each path's split assignment, keeping the last entry by list order rather than arrival order."""
    assignments = to_entries(list_rows).selectExpr(
        "relative_path", "ordinal", "split", "label AS list_label"
    )
    # Existing catalog rows get a null ordinal, so any list entry overrides them.
    null_ordinal = F.lit(None).cast(assignments.schema["ordinal"].dataType)
    initial_rows = (
        get_splits_with_paths(catalog)
        .drop("image_id")
        .withColumn("ordinal", null_ordinal)
    )
    return start_stream(
        assignments,
        output,
        _ASSIGNMENTS_TABLE.add,
        {_ASSIGNMENTS_TABLE.name: initial_rows},
        every=every,
    )


def read_split_assignments(spark: SparkSession, output: str) -> DataFrame:
    """Return each path's split and list_label, plus the shard that set them (null if they came from the catalog)."""
    return _ASSIGNMENTS_TABLE.read(spark, output).select(
        "relative_path", "split", "list_label", "ordinal.shard_id"
    )


def start_new_images(
    list_rows: DataFrame,
    catalog: Catalog,
    output: str,
    every: str | None = None,
    index: PathIndex | None = None,
) -> StreamingQuery:
    """Append each listed path that is missing from the catalog to an output table, exactly once.

    The output table doubles as the deduplication state, so executor state does not grow with the stream. It is stored
    as a `PathIndex`, and each batch is checked against it and the catalog's `index` (see `get_or_build_path_index`).
    """
    index = index or get_or_build_path_index(catalog.images, output)

    def enrich_paths(paths: DataFrame) -> DataFrame:
        with_breed = paths.withColumn("synset", extract_synset("relative_path")).join(
            catalog.breeds, "synset", "left"
        )
        file_name = extract_file_name("relative_path").alias("file_name")
        return with_breed.select("relative_path", "synset", file_name, "breed_id")

    def append_new_images(draft: Draft, batch: DataFrame) -> None:
        output_index = PathIndex(draft, _NEW_IMAGES_TABLE_NAME)
        if _NEW_IMAGES_TABLE_NAME not in draft.notes:
            output_index.rebuild(output_index.rows(), output_index.rows().count())
        with cached(batch.distinct()) as batch_paths:
            known_paths = union_all(
                path_index.near_paths(batch_paths).select("relative_path")
                for path_index in (index, output_index)
            )
            with cached(
                enrich_paths(
                    batch_paths.join(known_paths, "relative_path", "left_anti")
                )
            ) as new_images:
                output_index.add(new_images, new_images.count())

    path_stream = to_entries(list_rows).select("relative_path")
    return start_stream(
        path_stream,
        output,
        append_new_images,
        {_NEW_IMAGES_TABLE_NAME: enrich_paths(path_stream)},
        every=every,
    )


def read_new_images(spark: SparkSession, output: str) -> DataFrame:
    """Return the new image paths, with a breed_id where the synset exists in the catalog."""
    return PathIndex(
        VersionedTableStore(spark, output).current(), _NEW_IMAGES_TABLE_NAME
    ).rows()


def start_shard_completeness(
    list_rows: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Track the received positions of each list in a bitmap of 64-bit words, one bit per position."""
    positions = list_rows.where(F.col("split").isin(*SPLITS)).selectExpr(
        *("shard_id", "split", "shiftright(pos, 6) AS word"),
        *("1L AS rows", "shiftleft(1L, int(pos & 63)) AS bits", "pos AS highest"),
    )
    return _POSITIONS_TABLE.start(positions, output, every=every)


def read_shard_completeness(
    spark: SparkSession, output: str, manifests: DataFrame
) -> DataFrame:
    """Return each list's distinct, duplicate and missing row counts, and whether it is complete per its manifest."""
    received = F.sum(F.bit_count("bits"))
    list_stats = (
        _POSITIONS_TABLE.read(spark, output)
        .groupBy("shard_id", "split")
        .agg(
            received.alias("received"),
            (F.sum("rows") - received).alias("repeats"),
            (F.max("highest") - received + 1).alias("holes"),
        )
    )
    manifest_counts = parse_manifest_counts("manifest_json")
    declared = F.when(F.col("split") == TRAIN, manifest_counts["train_rows"]).otherwise(
        manifest_counts["test_rows"]
    )
    with_declared = list_stats.join(manifests, "shard_id", "left").select(
        *list_stats.columns, declared.alias("declared")
    )
    return with_declared.withColumn(
        "is_complete", F.expr("received <=> declared AND holes = 0")
    )
