"""List entries (the valid rows of the train and test lists) and the ordering used to resolve conflicts and assign ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.functions import paths
from boxledger.operators.ordering import number_rows
from boxledger.schema import BREEDS, IMAGES, SPLITS, TEST

# Sort order for a single load: all train lists, then all test lists.
LIST_ORDER = ("list_rank", "shard_id", "pos")

# Sort order for incremental loads: shard by shard, with each shard's train list before its test list.
DELIVERY_ORDER = ("shard_id", "list_rank", "pos")


def is_entry() -> Column:
    """Return a non-null predicate for list rows that are in the train or test split and have a label and a path."""
    has_path = F.isnotnull("raw_path") & (F.col("raw_path") != "")
    return F.col("split").isin(*SPLITS) & F.isnotnull("label") & has_path


def to_entries(
    list_rows_df: DataFrame, order_cols: Sequence[str] = LIST_ORDER
) -> DataFrame:
    """Filter a batch or streaming DataFrame of (shard_id, split, pos, raw_path, label, ...) to valid entries.

    Adds `relative_path`, `synset` and `ordinal`, a struct that sorts by `order_cols`.
    Redelivered rows are not deduplicated: they cannot change a first or last value, so most operators can skip the
    shuffle that `deduplicate_entries` requires.
    """
    path = paths.normalize_separators("raw_path")
    list_rank = (F.col("split") == TEST).cast("int").alias("list_rank")
    ordinal = F.struct(
        *(list_rank if name == "list_rank" else name for name in order_cols)
    )
    derived_cols = {
        "relative_path": path,
        "synset": paths.extract_synset(path),
        "ordinal": ordinal,
    }
    return list_rows_df.where(is_entry()).withColumns(derived_cols)


def deduplicate_entries(entries_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct entries, keeping only shard_id, split, pos and `extra_columns`."""
    # Packing the columns into a struct forces a new shuffle instead of reusing a skewed synset join's partitioning.
    packed_df = entries_df.select(
        F.struct("shard_id", "split", "pos", *extra_columns).alias("entry")
    )
    return packed_df.distinct().select("entry.*")


def find_unusable_rows(list_rows_df: DataFrame) -> DataFrame:
    """Return invalid list rows. `reason` is the first of `bad_split`, `no_path` and `no_label` that applies."""
    reason = F.when(~F.col("split").isin(*SPLITS), "bad_split").when(
        F.col("raw_path") != "", "no_label"
    )
    return list_rows_df.where(~is_entry()).withColumn(
        "reason", reason.otherwise("no_path")
    )


def is_overlong() -> Column:
    """Return a predicate for entries whose path, file name, synset or breed name exceeds its database length limit."""
    derived_cols = {
        "file_name": paths.extract_file_name("relative_path"),
        "breed_name": paths.breed_name_from_path("relative_path"),
    }
    max_lengths = {**BREEDS.max_chars, **IMAGES.max_chars}
    return reduce(
        or_,
        (
            F.length(derived_cols.get(name, name)) > limit
            for name, limit in max_lengths.items()
        ),
    )


def number_entries(entries_df: DataFrame) -> DataFrame:
    """Deduplicate entries and assign a global 1-based `entry_no`, ordered by `ordinal`."""
    deduplicated_df = deduplicate_entries(
        entries_df, "relative_path", "label", "ordinal"
    )
    numbered_df = number_rows(deduplicated_df, ["ordinal"], "entry_no")
    return numbered_df.select(
        "entry_no", "shard_id", "split", "pos", "relative_path", "label"
    )


def get_last_entry_per_path(entries_df: DataFrame) -> DataFrame:
    """Return each path's `first_seen` and `last_seen` ordinals, with the split and list_label of its last entry."""
    last_entry = F.max(F.struct("ordinal", "split", "label"))
    per_path_df = entries_df.groupBy("relative_path").agg(
        F.min("ordinal").alias("first_seen"), last_entry.alias("last")
    )
    return per_path_df.selectExpr(
        "relative_path",
        "first_seen",
        "last.ordinal AS last_seen",
        "last.split AS split",
        "last.label AS list_label",
    )


def get_first_entry_per_path(entries_df: DataFrame) -> DataFrame:
    """Return each path's `first_seen` ordinal, with the split and list_label of its first entry."""
    per_path_df = entries_df.groupBy("relative_path").agg(
        F.min(F.struct("ordinal", "split", "label")).alias("first")
    )
    return per_path_df.selectExpr(
        "relative_path",
        "first.ordinal AS first_seen",
        "first.split AS split",
        "first.label AS list_label",
    )


def union_known_paths(images_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return each distinct relative_path from either input, with `is_stored` and `is_listed` flags."""
    stored_df = images_df.selectExpr(
        "relative_path", "true AS is_stored", "false AS is_listed"
    )
    listed_df = entries_df.selectExpr(
        "relative_path", "false AS is_stored", "true AS is_listed"
    )
    flag_exprs = (F.max(flag).alias(flag) for flag in ("is_stored", "is_listed"))
    return stored_df.unionByName(listed_df).groupBy("relative_path").agg(*flag_exprs)


def extract_path_attributes(list_rows_df: DataFrame) -> DataFrame:
    """Parse each distinct non-empty raw_path into its normalised path, synset, breed name, file name and stem."""
    path = paths.normalize_separators("raw_path")
    return (
        list_rows_df.select("raw_path")
        .where(F.col("raw_path") != "")
        .distinct()
        .withColumns(
            {
                "relative_path": path,
                "synset": paths.extract_synset(path),
                "breed_name": paths.breed_name_from_path(path),
                "file_name": paths.extract_file_name(path),
                "stem": paths.strip_suffix(path),
            }
        )
    )
