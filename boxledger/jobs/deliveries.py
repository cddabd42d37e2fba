"""Apply list deliveries in shard order, checkpointing with commits so that an interrupted run can resume.

Every commit contains the images, their splits and a digest of the rows applied from each shard. The result does not
depend on where a run stops or on how the shards are batched into commits.

If a shard has gained rows since it was applied, its digest changes and it is reprocessed. Each split row stores the
position of the entry that set it and is only overwritten by a later entry, so neither a reprocessed shard nor a
late-arriving lower shard can revert newer deliveries. Late-arriving images get the next available ids, because
assigned ids never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxledger.catalog import Catalog
from boxledger.functions.numbers import exact_sum
from boxledger.operators.entries import DELIVERY_ORDER, to_entries
from boxledger.operators.merge import keep_max_per_key
from boxledger.operators.policies import LastWinsMerge
from boxledger.schema import BREEDS, DATASET_SPLIT, IMAGES
from boxledger.sinks.versions import VersionedTableStore, Version
from boxledger.workspace import materialize

APPLIED_SHARDS = "applied_shards"

_SHARD_DIGEST_SCHEMA = "shard_id BIGINT, row_count BIGINT, checksum DECIMAL(38, 0)"
_LIST_POSITION_TYPE = "STRUCT<shard_id: BIGINT, list_rank: INT, pos: BIGINT>"


def initialize_delivery_state(catalog: Catalog, output: str) -> None:
    """Initialize the state at `output` from the catalog's classes, images and splits, unless it already exists."""
    draft = VersionedTableStore(catalog.spark, output).draft()
    if APPLIED_SHARDS not in draft.names:
        splits_df = catalog.splits.withColumn(
            "last_seen", F.lit(None).cast(_LIST_POSITION_TYPE)
        )
        draft.write(
            replace={
                BREEDS.name: catalog.breeds,
                IMAGES.name: catalog.images,
                DATASET_SPLIT.name: splits_df,
            }
        )
        draft.declare(APPLIED_SHARDS, StructType.fromDDL(_SHARD_DIGEST_SCHEMA))
        draft.commit()


def apply_deliveries(
    list_rows: DataFrame, output: str, commits: int = 1, stop_after: int | None = None
) -> int:
    """Apply new or changed shards to `output` in ascending order, and return the number of commits made.

    Args:
        list_rows: all rows delivered so far, or only the new ones.
        commits: the number of commits to split the work into, each with roughly the same number of shards.
        stop_after: stop after this many commits, leaving the remaining shards for a later run.
    """
    state = VersionedTableStore(list_rows.sparkSession, output).current()
    checksum = exact_sum(F.xxhash64("split", "pos", "raw_path", "label")).alias(
        "checksum"
    )
    digests_df = list_rows.groupBy("shard_id").agg(
        F.count("*").alias("row_count"), checksum
    )
    pending_df = materialize(
        digests_df.join(state.read(APPLIED_SHARDS), digests_df.columns, "left_anti")
    )
    range_filters = _split_shard_ranges(pending_df, commits)[:stop_after]
    for range_filter in range_filters:
        state = _commit_shards(
            state, list_rows.where(range_filter), pending_df.where(range_filter)
        )
    return len(range_filters)


def get_image_assignments(state: Version) -> DataFrame:
    """Return every image with its split, its list_label and the last shard that listed it."""
    assignments_df = state.read(IMAGES.name).join(
        state.read(DATASET_SPLIT.name), "image_id", "left"
    )
    last_shard_id = F.col("last_seen.shard_id").alias("last_shard_id")
    return assignments_df.select(
        "relative_path", "image_id", "split", "list_label", last_shard_id
    )


def _split_shard_ranges(pending_df: DataFrame, num_ranges: int) -> list[Column]:
    """Return filters for consecutive shard ranges. Boundaries are approximate, which only affects range balance."""
    shard_id = F.col("shard_id")
    min_id, max_id, quantiles = pending_df.agg(
        F.min(shard_id),
        F.max(shard_id),
        F.percentile_approx(
            shard_id, [i / num_ranges for i in range(1, num_ranges + 1)]
        ),
    ).first()
    if min_id is None:
        return []
    ends = sorted(
        {min(end, max_id - 1) for end in quantiles[:-1] if min_id < max_id} | {max_id}
    )
    return [
        shard_id.between(start, end)
        for start, end in zip([min_id, *(end + 1 for end in ends)], ends)
    ]


def _commit_shards(
    state: Version, list_rows: DataFrame, shards_df: DataFrame
) -> Version:
    """Commit the given shards. Classes and images are append-only, so only the split rows are rewritten.

    New classes are inserted so that their images can reference them. Their label is left null, because deliveries may
    disagree on it.
    """
    existing = Catalog.empty(shards_df.sparkSession)._replace(
        breeds=state.read(BREEDS.name), images=state.read(IMAGES.name)
    )
    merge = LastWinsMerge(
        existing,
        to_entries(list_rows.join(shards_df, "shard_id", "left_semi"), DELIVERY_ORDER),
    )
    new_images_df = merge.new_images()
    new_breeds_df = merge.listed_breeds.where("is_new").withColumn(
        "class_label", F.lit(None).cast("long")
    )
    splits_df = state.read(DATASET_SPLIT.name)
    keep_latest = keep_max_per_key(["image_id"], by="last_seen")

    draft = state.draft_next()
    draft.write(
        replace={
            DATASET_SPLIT.name: keep_latest(
                splits_df.unionByName(merge.listed_images.select(splits_df.columns))
            )
        },
        append={
            BREEDS.name: new_breeds_df.select(*BREEDS.columns),
            IMAGES.name: new_images_df,
            APPLIED_SHARDS: shards_df,
        },
    )
    return draft.commit()
