"""Detect label conflicts between classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.operators.components import connected_components
from boxledger.operators.entries import deduplicate_entries
from boxledger.operators.ordering import (
    with_ordered_blocks,
    with_running_totals,
    with_previous,
)
from boxledger.workspace import materialize, materialize_with_count


def find_label_conflicts(
    entries: DataFrame, breeds: DataFrame | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Return the entries that assign their synset a label already in use by `other_holders` other synsets.

    Every entry, conflicting or not, replaces its synset's current label; the stored `breeds` provide the initial
    labels. Alternatively, `within` names columns such as shard_id that partition the entries into independent loads,
    each starting with no classes.

    A label change counts +1 for the new label and -1 for the old one, so usage is a running total per label.
    """
    assignments = deduplicate_entries(entries, "synset", "label", "ordinal")
    if breeds is not None:
        # Stored labels get a null ordinal, which sorts before every entry.
        assignments = assignments.unionByName(
            _get_stored_label_pairs(breeds), allowMissingColumns=True
        )
    assignments = with_ordered_blocks(assignments, [*within, "ordinal", "synset"])
    assignments = with_previous(assignments, [*within, "synset"], "ordinal", "label")
    label_changes = materialize(
        assignments.where("label IS DISTINCT FROM previous_label")
    )
    delta_expr = "stack(2, label, 1, previous_label, -1) AS (label, change)"
    deltas = label_changes.selectExpr("* EXCEPT (label, previous_label)", delta_expr)
    usage = with_running_totals(
        deltas.where("label IS NOT NULL"),
        [*within, "label"],
        "ordinal",
        {"holders": "change"},
    )
    return usage.where(
        "change = 1 AND running_holders > 1 AND ordinal IS NOT NULL"
    ).selectExpr(
        "shard_id",
        "split",
        "pos",
        "synset",
        "label",
        "running_holders - 1 AS other_holders",
    )


def find_conflicting_entries(
    entries: DataFrame, breeds: DataFrame | None = None, within: Sequence[str] = ()
) -> DataFrame | None:
    """Return the entries of synsets that ever use the same label as another, or None if there are no such synsets.

    This is a prefilter: `find_label_conflicts` gives the same result on this subset as on all entries, and clean
    lists leave few or no rows.
    """
    label_pairs = _get_distinct_label_pairs(entries, breeds, within)
    shared_labels, count = materialize_with_count(
        label_pairs.groupBy(*within, "label").count().where("count > 1")
    )
    if not count:
        return None
    conflicts = label_pairs.join(shared_labels, [*within, "label"], "left_semi")
    return entries.join(
        materialize(conflicts.select(*within, "synset").distinct()),
        [*within, "synset"],
        "left_semi",
    )


def group_label_conflicts(breeds: DataFrame, entries: DataFrame) -> DataFrame:
    """Assign every stored or listed synset to its connected component of synsets linked by shared labels."""
    label_pairs = (
        entries.select("synset", "label")
        .union(breeds.select("synset", "class_label"))
        .distinct()
    )
    # Synsets and labels are nodes of a bipartite graph, distinguished by prefix. An unlabeled synset gets a self-loop.
    edges = label_pairs.selectExpr(
        "'s' || synset AS one", "coalesce('l' || label, 's' || synset) AS other"
    )
    nodes = connected_components(edges).selectExpr(
        "component", "if(node LIKE 's%', substr(node, 2), NULL) AS synset"
    )
    groups = nodes.groupBy("component").agg(
        F.min("synset").alias("group_synset"),
        F.count("synset").alias("synset_count"),
        F.count_if(F.isnull("synset")).alias("label_count"),
    )
    return (
        nodes.where("synset IS NOT NULL")
        .join(materialize(groups), "component")
        .drop("component")
    )


def find_label_mismatches(catalog: Catalog) -> DataFrame:
    """Count images per class and list_label that differs from its class_label, and look up that label's class."""
    labeled_images = catalog.images.join(
        catalog.splits.where("list_label IS NOT NULL"), "image_id"
    )
    join_key = F.col("class_label").alias("list_label")
    breed_by_label = catalog.breeds.groupBy(join_key).agg(
        F.min("breed_id").alias("claimed_breed_id")
    )
    return (
        labeled_images.groupBy("breed_id", "list_label")
        .agg(F.count("*").alias("image_count"))
        .join(catalog.breeds, "breed_id")
        .where("list_label IS DISTINCT FROM class_label")
        .join(breed_by_label, "list_label", "left")
        .select(
            "breed_id", "list_label", "class_label", "claimed_breed_id", "image_count"
        )
    )


def _get_stored_label_pairs(breeds: DataFrame) -> DataFrame:
    return breeds.selectExpr("synset", "class_label AS label").where(
        "label IS NOT NULL"
    )


def _get_distinct_label_pairs(
    entries: DataFrame, breeds: DataFrame | None, within: Sequence[str]
) -> DataFrame:
    label_pairs = entries.select(*within, "synset", "label")
    return (
        label_pairs
        if breeds is None
        else label_pairs.unionByName(_get_stored_label_pairs(breeds))
    ).distinct()
