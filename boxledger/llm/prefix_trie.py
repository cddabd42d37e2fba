"""Build a trie of conversation prefixes and count the tokens that prefix sharing would save.

Subtree sums are computed with an Euler tour (Tarjan and Vishkin, 1985): every node has an entry arc and an exit arc,
and each arc stores only its successor. Once that list is ranked (see `list_ranking`), a subtree is the range between
its root's two arcs, and any sum over it is the difference of two prefix sums. No step iterates level by level, so a
conversation with a million turns takes about as many passes as a million short conversations, and no step gathers more
than one block of a conversation's turns or of a node's children.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxledger.frames import union_all
from boxledger.llm.columns import join_lookup
from boxledger.llm.list_ranking import ELEMENTS_PER_TASK, END_OF_LIST, rank_list
from boxledger.llm.places import (
    compute_group_extents,
    join_group_attributes,
    with_group_positions,
)
from boxledger.operators.ordering import number_rows, with_running_totals
from boxledger.workspace import materialize, materialize_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_PART_COLUMNS = [f"part_{index}" for index in range(4)]
_ROWS_PER_BLOCK = 1024
_STEP_ORDER = ("is_turn", "turn", "tie")


class Trie(NamedTuple):
    """A trie of conversations. Each node is a distinct prefix of turns; its members are the conversations with it.

    Attributes:
        nodes: `node` and `parent` (16 bytes each), conv_id (the smallest member), depth, parent_conv_id, n_convs,
            n_children, n_leaves (leaves in the subtree, which includes the node itself) and saved_tokens (the word
            count of each node's last turn times `n_convs - 1`, summed over the subtree).
        ends: (conv_id, node), the terminal node of each conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    arcs_per_task: int = ELEMENTS_PER_TASK,
) -> Trie:
    """Build a trie from (conv_id, turn, role, text) rows. `conversations` may add conv_id values that have no turns.

    The root has depth 0, no text and no parent. A null role or text is treated as empty, and long texts are compared in
    full by digest. Null turn numbers sort first, ties in `turn` are broken by role, then text, and duplicate rows count
    as additional turns. Rows with a null `conv_id` form one conversation, which is counted but never supplies the
    conv_id of a shared node. Other columns are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    prefixes = materialize(_build_prefixes(turns, conversations))
    member_aggs = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    nodes = materialize(
        _with_euler_tour_columns(
            prefixes.groupBy("node", "parent", "depth", "n_words").agg(*member_aggs)
        )
    )
    node_stats = nodes.join(_subtree_sums(nodes, arcs_per_task), "number").select(
        "node",
        "parent",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    return Trie(node_stats, prefixes.where("is_end").select("conv_id", "node"))


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the SHA-256 of the sorted, comma-separated, non-null conv_ids ending at each.

    The ids are sorted and concatenated in small chunks across many tasks. A digest must be computed sequentially, so
    one task then streams a node's chunks through the hash, keeping only a few in memory at a time.
    """
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    chunks = trie.ends.where("conv_id IS NOT NULL").groupBy(
        "node", F.shiftright("conv_id", 12).alias("piece")
    )
    sorted_chunks = (
        chunks.agg(ids_csv.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "piece")
    )
    digests = sorted_chunks.mapInArrow(
        _digest_pieces, "node binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _build_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return (conv_id, depth, node, parent, n_words, is_end) for every conversation prefix, including the empty one.

    A prefix is identified by the sum of its turns' 128-bit hashes, each of which includes the turn's depth. Unlike a
    hash chain, this sum can be computed in blocks.
    """
    ids = turns.select("conv_id", F.lit(True).alias("is_turn"))
    ids = (
        ids
        if conversations is None
        else union_all([ids, conversations.select("conv_id")])
    )
    lengths = ids.groupBy("conv_id").agg(F.count("is_turn").alias("length"))
    is_long = F.col("length") > _ROWS_PER_BLOCK
    conv_lengths, metrics = materialize_with_metrics(
        lengths, long_ones=F.count_if(is_long)
    )
    steps = union_all(
        [
            _hash_turns(turns).withColumn("is_turn", F.lit(True)),
            conv_lengths.select("conv_id"),
        ]
    )
    if metrics["long_ones"]:
        steps = materialize(
            join_lookup(steps, materialize(conv_lengths.where(is_long)), ["conv_id"])
        )
        running_sums = union_all(
            [
                _running_sums_single_block(steps.where("length IS NULL")),
                _running_sums_multi_block(steps.where(is_long)),
            ]
        )
    else:
        running_sums = _running_sums_single_block(steps)

    def encode_node_id(sums: Iterator[Column]) -> Column:
        return F.unhex(
            F.concat(
                *(F.lpad(F.hex(total.bitwiseAND(0xFFFFFFFF)), 8, "0") for total in sums)
            )
        )

    parent_id = encode_node_id(
        F.col(f"running_{name}") - F.col(name) for name in _HASH_PART_COLUMNS
    )
    return running_sums.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("place").alias("depth"),
        encode_node_id(F.col(f"running_{name}") for name in _HASH_PART_COLUMNS).alias(
            "node"
        ),
        F.when(F.col("place") > 0, parent_id).alias("parent"),
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        (F.col("place") == F.col("group_size") - 1).alias("is_end"),
    )


def _running_sums_single_block(steps: DataFrame) -> DataFrame:
    """Compute running sums of the hash parts for conversations that fit in one block, using a single shuffle."""
    conv_window = Window.partitionBy("conv_id")
    position = F.row_number().over(conv_window.orderBy(*_STEP_ORDER)).cast("long") - 1
    hashed = _with_hash_parts(
        steps.withColumns(
            {"place": position, "group_size": F.count("*").over(conv_window)}
        )
    )
    running_window = conv_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hashed.withColumns(
        {
            f"running_{name}": F.sum(name).over(running_window)
            for name in _HASH_PART_COLUMNS
        }
    )


def _running_sums_multi_block(steps: DataFrame) -> DataFrame:
    """Compute running sums of the hash parts for conversations of any length."""
    hashed = _with_hash_parts(with_group_positions(steps, "conv_id", _STEP_ORDER))
    # Wrap the id in a struct to make the join key null-safe.
    blocks = hashed.withColumns(
        {
            "conversation": F.struct("conv_id"),
            "block": F.expr(f"place div {_ROWS_PER_BLOCK}"),
        }
    )
    return with_running_totals(
        materialize(blocks),
        ["conversation"],
        "place",
        {name: name for name in _HASH_PART_COLUMNS},
    )


def _with_hash_parts(steps: DataFrame) -> DataFrame:
    def hash_part(name: str) -> Column:
        hashed = F.shiftrightunsigned(F.xxhash64(F.lit(name), "place", "content"), 32)
        return F.when(F.col("is_turn"), hashed).otherwise(0).alias(name)

    return steps.select(
        "conv_id", "place", "group_size", "n_words", *map(hash_part, _HASH_PART_COLUMNS)
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Return (conv_id, turn, tie, content, n_words). Only duplicate turn numbers keep their text, as tiebreaker `tie`."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = turns.select("conv_id", "turn", role, text)
    duplicate_keys = materialize(
        turns.groupBy("conv_id", "turn").count().where("count > 1")
    )
    return join_lookup(turns, duplicate_keys, ["conv_id", "turn"]).select(
        "conv_id",
        "turn",
        F.when(F.isnotnull("count"), F.struct("role", "text")).alias("tie"),
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias(
            "content"
        ),
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("n_words"),
    )


def _with_euler_tour_columns(nodes: DataFrame) -> DataFrame:
    """Number the nodes so that siblings are consecutive, and add the child and parent columns for the Euler tour."""
    numbered = number_rows(nodes, ["parent", "conv_id"], "number")
    child_ranges = compute_group_extents(numbered, "parent").withColumnRenamed(
        "parent", "node"
    )
    parents = materialize(numbered.join(child_ranges, "node", "left"))
    parent_attributes = parents.where("group_size > 0").selectExpr(
        "node AS parent",
        "number AS parent_number",
        "conv_id AS parent_conv_id",
        "group_start",
        "group_size",
    )
    children = parents.withColumnsRenamed(
        {"group_start": "first_child", "group_size": "n_children"}
    )
    is_last_child = F.col("number") == F.col("group_start") + F.col("group_size") - 1
    joined = join_group_attributes(
        children.fillna({"n_children": 0}), parent_attributes, "parent"
    )
    return joined.withColumn("is_last_child", is_last_child).drop(
        "group_start", "group_size"
    )


def _subtree_sums(nodes: DataFrame, arcs_per_task: int) -> DataFrame:
    """Return (number, n_leaves, saved_tokens) for each subtree. Arc 2n enters node n, and arc 2n + 1 exits it."""
    entry_successor = "coalesce(2 * first_child, 2 * number + 1)"
    exit_successor = f"if(parent IS NULL, {END_OF_LIST}, if(is_last_child, 2 * parent_number + 1, 2 * (number + 1)))"
    # Nodes with the same conv_id form a path and siblings are ordered by conv_id, so (conv_id, depth) gives locality.
    arcs = nodes.selectExpr(
        f"stack(2, 2 * number, {entry_successor}, 2 * number + 1, {exit_successor}) AS (element, successor)",
        "xxhash64(conv_id div 64, depth div 256) AS neighbourhood",
    )
    weights = nodes.selectExpr(
        "2 * number AS element",
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * n_words AS saved_tokens",
    )
    value_columns = ("n_leaves", "saved_tokens")
    tour = materialize(
        rank_list(arcs, arcs_per_task)
        .join(weights, "element", "left")
        .fillna(0, list(value_columns))
    )
    sign = F.when(F.col("element") % 2 == 1, 1).otherwise(-1)
    by_node = _exclusive_prefix_sums(tour, value_columns).groupBy(
        F.expr("element div 2").alias("number")
    )
    return by_node.agg(
        *(F.sum(sign * F.col(name)).alias(name) for name in value_columns)
    )


def _exclusive_prefix_sums(
    tour: DataFrame, value_columns: tuple[str, ...]
) -> DataFrame:
    """Return `element` and each value column's sum over all lower-ranked arcs, computed in sqrt(n) blocks."""
    rows_per_block = int(tour.count() ** 0.5) + 1
    blocks = tour.withColumn("block", F.expr(f"rank div {rows_per_block}"))
    running_sums = with_running_totals(
        blocks, [], "rank", {name: name for name in value_columns}
    )
    return running_sums.select(
        "element",
        *(
            (F.col(f"running_{name}") - F.col(name)).alias(name)
            for name in value_columns
        ),
    )


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1])
        for _, ids in chunks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    for output_rows in batched(
        ((node, hash_chunks(chunks)) for node, chunks in groupby(rows, itemgetter(0))),
        10_000,
    ):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*output_rows)], ["node", "ends_sha256"]
        )
