"""The two policies for merging list entries into a catalog's classes, images and splits.

| Case                              | `LastWinsMerge`  | `FirstWinsMerge`       |
| --------------------------------- | ---------------- | ---------------------- |
| Image in both lists               | assigned to test | stays in train         |
| Synset with a new name or label   | overwritten      | unchanged              |
| Class only in the test list       | created          | its entries dropped    |
| New synset whose label is in use  | label conflict   | the entry is dropped   |

Both are equivalent to applying the entries sequentially in list order, but run as aggregations per synset and path.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import disable_broadcast
from boxledger.functions.paths import (
    breed_name_from_path,
    extract_file_name,
    extract_synset,
)
from boxledger.operators.entries import (
    get_first_entry_per_path,
    get_last_entry_per_path,
    deduplicate_entries,
)
from boxledger.operators.matching import grant_first_come
from boxledger.operators.merge import (
    append_rows,
    insert_absent,
    assign_surrogate_ids,
    resolve_ids,
    upsert,
)
from boxledger.schema import TRAIN
from boxledger.session import run_concurrently

KEPT = "kept"


class ListMerge(ABC):
    """Base class for a merge of `entries` into `stored`. Ids are assigned lazily and shared by all results.

    `stored` may be filtered to the images referenced by the entries, if `highest_image_id` is that of the full catalog.
    """

    def __init__(
        self, stored: Catalog, entries: DataFrame, highest_image_id: int | None = None
    ):
        self.stored = stored
        self.entries = entries
        self._highest_image_id = highest_image_id
        self._is_narrowed = False

    @staticmethod
    @abstractmethod
    def is_changed() -> Column:
        """Return a predicate for the rows of `breeds`, `images` or `splits` that the merge inserted or updated."""

    @property
    @abstractmethod
    def listed_images(self) -> DataFrame:
        """One row per accepted path, with its image_id, `is_new` flag, and the split and list_label the policy chose."""

    @abstractmethod
    def breeds(self) -> DataFrame:
        """Return all classes after the merge."""

    @abstractmethod
    def images(self) -> DataFrame:
        """Return all images after the merge."""

    @abstractmethod
    def splits(self) -> DataFrame:
        """Return all split rows after the merge."""

    def catalog(self) -> Catalog:
        """Return the catalog after the merge, with its boxes unchanged."""
        return self.stored._replace(
            images=self.images(), breeds=self.breeds(), splits=self.splits()
        )

    def narrowed_to(self, stored: Catalog) -> ListMerge:
        """Copy this merge, with the same ids, onto a catalog of all classes and only the stored `listed_images` rows."""
        narrowed = copy(self)
        narrowed.stored, narrowed._is_narrowed = stored, True
        return narrowed

    def taken_entries(self) -> DataFrame:
        """Return the entries that the merge accepts."""
        return self.entries

    def image_paths(self) -> DataFrame:
        """Return the image_id and relative_path of all images after the merge, without requiring a join."""
        keys = ["image_id", "relative_path"]
        return self.stored.images.select(keys).union(
            self.listed_images.where("is_new").select(keys)
        )

    def _with_image_ids(self, paths: DataFrame) -> DataFrame:
        return resolve_ids(
            paths,
            self.stored.images,
            "relative_path",
            "image_id",
            self._highest_image_id,
        )


class LastWinsMerge(ListMerge):
    """Upsert: the last entry per synset or path overwrites the stored row. `action` records each row's outcome."""

    @staticmethod
    def is_changed() -> Column:
        return F.col("action") != "unchanged"

    @cached_property
    def listed_breeds(self) -> DataFrame:
        """One row per listed synset, with its breed_id and the label and name from its last entry."""
        last_entry = F.max(F.struct("ordinal", "label", "relative_path"))
        per_synset = self.entries.groupBy("synset").agg(
            F.min("ordinal").alias("first_seen"),
            last_entry["label"].alias("class_label"),
            breed_name_from_path(last_entry["relative_path"]).alias("breed_name"),
        )
        return resolve_ids(per_synset, self.stored.breeds, "synset", "breed_id")

    @cached_property
    def listed_images(self) -> DataFrame:
        return self._with_image_ids(get_last_entry_per_path(self.entries))

    def breeds(self) -> DataFrame:
        return upsert(self.stored.breeds, self.listed_breeds, "breed_id")

    def images(self) -> DataFrame:
        """Return all images after the merge, updating the class and file name of listed paths and preserving sizes.

        Each path is shuffled once, and a later join on image_id needs no additional shuffle.
        """
        enriched = self._described_images()
        all_images = append_rows(
            self.stored.images,
            self.listed_images.where("is_new").select("image_id", "relative_path"),
        )
        breed_lookup = enriched.selectExpr(
            "image_id", "breed_id AS listed_breed_id", "true AS is_listed"
        )
        updates = {
            "breed_id": F.col("listed_breed_id"),
            "file_name": extract_file_name("relative_path"),
        }
        values = {
            name: F.when(F.col("is_listed"), value).otherwise(F.col(name))
            for name, value in updates.items()
        }
        is_unchanged = values["breed_id"].eqNullSafe(F.col("breed_id")) & values[
            "file_name"
        ].eqNullSafe(F.col("file_name"))
        action = (
            F.when(F.col("is_new"), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        merged = all_images.join(
            disable_broadcast(breed_lookup), "image_id", "left"
        ).withColumns({**values, "action": action})
        return merged.select(*self.stored.images.columns, "action")

    def splits(self) -> DataFrame:
        return upsert(
            self.stored.splits, self.listed_images, "image_id", self._is_narrowed
        )

    def new_images(self) -> DataFrame:
        """Return only the images that the merge inserts."""
        return append_rows(
            self.stored.images.limit(0), self._described_images().where("is_new")
        ).drop("is_new")

    def shared_labels(self) -> DataFrame:
        """Return each class_label used by more than one class after the merge."""
        label_counts = (
            self.breeds()
            .where("class_label IS NOT NULL")
            .groupBy("class_label")
            .count()
        )
        return label_counts.where("count > 1").select("class_label")

    def entry_ids(self) -> DataFrame:
        """Return the breed_id and image_id that each entry resolves to."""
        id_lookup = self._described_images().select(
            "relative_path", "breed_id", "image_id"
        )
        return (
            deduplicate_entries(self.entries, "relative_path")
            .join(id_lookup, "relative_path")
            .drop("relative_path")
        )

    def _described_images(self) -> DataFrame:
        images, breeds = run_concurrently(
            self.stored.spark, lambda: self.listed_images, lambda: self.listed_breeds
        )
        return _with_image_attributes(images, breeds)


class ReplayedLastWinsMerge(LastWinsMerge):
    """Replay `previous_merge` against any catalog, reusing its materialized last entries but resolving ids again."""

    def __init__(self, stored: Catalog, previous_merge: LastWinsMerge):
        super().__init__(stored, previous_merge.entries)
        self._earlier = previous_merge

    @cached_property
    def listed_breeds(self) -> DataFrame:
        per_synset = self._earlier.listed_breeds.drop("breed_id", "is_new")
        return resolve_ids(per_synset, self.stored.breeds, "synset", "breed_id")

    @cached_property
    def listed_images(self) -> DataFrame:
        return self._with_image_ids(
            self._earlier.listed_images.drop("image_id", "is_new")
        )


class FirstWinsMerge(ListMerge):
    """Insert if absent: stored rows never change, and only train entries create classes. `is_new` flags inserts."""

    @staticmethod
    def is_changed() -> Column:
        return F.col("is_new")

    @cached_property
    def new_breeds(self) -> DataFrame:
        """The classes created by train entries whose synset and label are both unused, with `created_at`."""
        candidates = (
            self.entries.where(F.col("split") == TRAIN)
            .groupBy("synset", F.col("label").alias("class_label"))
            .agg(
                F.min("ordinal").alias("created_at"),
                breed_name_from_path(F.min_by("relative_path", "ordinal")).alias(
                    "breed_name"
                ),
            )
            .join(self.stored.breeds, "synset", "left_anti")
            .join(self.stored.breeds, "class_label", "left_anti")
        )
        accepted = grant_first_come(candidates, ("synset", "class_label"), "created_at")
        return assign_surrogate_ids(
            accepted, ["created_at"], self.stored.breeds, "breed_id"
        )

    @cached_property
    def judged_entries(self) -> DataFrame:
        """The entries with their `verdict`: `kept`, or else `label_taken` (train) or `unknown_breed` (test).

        An entry is kept if its class exists as of its ordinal. `has_class` is true if the class exists after the merge.
        """
        stored_synsets = self.stored.breeds.select("synset")
        classes = stored_synsets.unionByName(
            self.new_breeds.select("synset", "created_at"), allowMissingColumns=True
        )
        is_already_created = F.isnull("created_at") | (
            F.col("created_at") <= F.col("ordinal")
        )
        verdict = F.when(F.col("has_class") & is_already_created, KEPT).when(
            F.col("split") == TRAIN, "label_taken"
        )
        return (
            self.entries.join(
                classes.withColumn("has_class", F.lit(True)), "synset", "left"
            )
            .withColumns(
                {
                    "verdict": verdict.otherwise("unknown_breed"),
                    "has_class": F.isnotnull("has_class"),
                }
            )
            .drop("created_at")
        )

    @cached_property
    def listed_images(self) -> DataFrame:
        return self._with_image_ids(get_first_entry_per_path(self.taken_entries()))

    def taken_entries(self) -> DataFrame:
        return self.judged_entries.where(F.col("verdict") == KEPT)

    def breeds(self) -> DataFrame:
        return append_rows(self.stored.breeds, self.new_breeds)

    def images(self) -> DataFrame:
        return append_rows(
            self.stored.images,
            _with_image_attributes(self.listed_images.where("is_new"), self.breeds()),
        )

    def splits(self) -> DataFrame:
        return insert_absent(self.stored.splits, self.listed_images, "image_id")


def get_splits_with_paths(catalog: Catalog) -> DataFrame:
    """Return the split rows joined with their image's relative_path."""
    return catalog.images.select("image_id", "relative_path").join(
        catalog.splits, "image_id"
    )


def find_policy_differences(stored: Catalog, entries: DataFrame) -> DataFrame:
    """Return the listed paths whose split or label differs between the two merge policies."""
    assignment = F.struct("ordinal", "split", "label")
    per_path = (
        FirstWinsMerge(stored, entries)
        .judged_entries.groupBy("relative_path")
        .agg(
            F.max(assignment).alias("last"),
            F.min(F.when(F.col("verdict") == KEPT, assignment)).alias("first"),
        )
    )
    return (
        per_path.join(get_splits_with_paths(stored), "relative_path", "left")
        .selectExpr(
            "relative_path",
            "last.split AS last_split",
            "last.label AS last_label",
            "coalesce(split, first.split) AS first_split",
            "if(split IS NULL, first.label, list_label) AS first_label",
        )
        .where(
            "last_split IS DISTINCT FROM first_split OR last_label IS DISTINCT FROM first_label"
        )
    )


def _with_image_attributes(images: DataFrame, breeds: DataFrame) -> DataFrame:
    """Add the breed_id and file_name derived from each relative_path."""
    enriched = images.withColumns(
        {
            "synset": extract_synset("relative_path"),
            "file_name": extract_file_name("relative_path"),
        }
    )
    return enriched.join(breeds.select("synset", "breed_id"), "synset")
