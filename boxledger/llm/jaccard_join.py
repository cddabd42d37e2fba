"""Exact Jaccard similarity self-join on word shingles, using prefix filtering. There are no false negatives.

1. All shingles are counted (see `shingle_counts`), and documents with identical sets are deduplicated into one node.
2. Each set is sorted by ascending shingle frequency. A set whose prefix contains only shingles that occur once cannot
   match another set, which prunes most of a corpus.
3. The remaining sets are grouped into blocks of bounded size, with near-duplicates together, and the prefixes are
   joined on shingle. This joins sets to blocks, so a large near-duplicate cluster never expands into a row per pair.
4. Each set (the guest, or probe side) is compared with its candidate blocks (the hosts, or index side), where
   `set_filters` prunes the pairs and verifies each one once.

Both public functions read `doc_id` and `text` and ignore all other columns. Long texts are not truncated. A null text,
or one without words, has an empty set and matches nothing. Duplicate rows are treated like any other exact duplicates.
A row with a null id is matched but never supplies a component id. The threshold is inclusive. An empty table gives
empty results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.frames import get_shuffle_partitions
from boxledger.llm.arrays import batch_by_size, iter_key_runs, spanning_forest
from boxledger.llm.set_filters import (
    SetBlock,
    BlockJoin,
    meets_jaccard_threshold,
    in_guest_prefix,
    in_host_prefix,
)
from boxledger.llm.shingle_counts import (
    HASH_BITS,
    ShingleCounts,
    count_shingles,
    owner_id,
    shingle_set,
)
from boxledger.operators.components import connected_components
from boxledger.operators.screening import prefilter_by_keys
from boxledger.workspace import materialize, release

# Target number of shingles per block. Small sets get a minimum weight, which caps a block at about 512 sets.
BLOCK_SHINGLES = 1 << 18
_SETS_PER_BLOCK = 512
_ROWS_PER_BATCH = 10_000


class SimilarPairs(NamedTuple):
    """Result of a similarity join, with exact duplicates collapsed into one set.

    Attributes:
        members: (doc_id, n_shingles, set_id) for every row. Rows with the same non-null `set_id` have similarity 1.
        pairs: (set_id, other_set_id, similarity), one row per pair of distinct sets that meets the threshold.
    """

    members: DataFrame
    pairs: DataFrame


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets with their similarity, and the document-to-set mapping."""
    members, _, nodes, join_input = _prepare_join_inputs(
        docs, shingle_words, min_percent, block_shingles
    )
    pairs = _join_blocks(
        join_input, min_percent, _listed, "one long, other long, similarity double"
    )
    for node_col, set_col in (("one", "set_id"), ("other", "other_set_id")):
        pairs = pairs.join(
            nodes.select(F.col("node").alias(node_col), F.col("set_id").alias(set_col)),
            node_col,
        )
    return SimilarPairs(
        members.select("doc_id", "n_shingles", "set_id"),
        pairs.select("set_id", "other_set_id", "similarity"),
    )


def similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster similar documents, returning (doc_id, n_shingles, component_id, n_links) for each input row.

    Two rows are linked if their sets' intersection is at least `min_percent` of their union. `n_links` counts the other
    rows linked to a row, including exact duplicates, and `component_id` is the smallest id in its connected component.
    See the module docstring for edge cases.
    """
    members, sets, nodes, join_input = _prepare_join_inputs(
        docs, shingle_words, min_percent, block_shingles
    )
    links = materialize(
        _join_blocks(
            join_input,
            min_percent,
            _summarize_links,
            "one long, other long, partners long",
        )
    )
    components = connected_components(
        links.where("other IS NOT NULL").select("one", "other").distinct()
    )
    link_counts = links.groupBy(F.col("one").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    linked_nodes = materialize(nodes.join(components, "node").join(link_counts, "node"))
    min_doc_ids = materialize(
        linked_nodes.groupBy("component").agg(F.min("first").alias("reached"))
    )
    linked_sets = linked_nodes.join(min_doc_ids, "component").select(
        "set_id", "reached", "partners"
    )

    set_components = sets.join(linked_sets, "set_id", "left").selectExpr(
        "set_id",
        "coalesce(reached, first) AS reached",
        "copies - 1 + coalesce(partners, 0) AS n_links",
    )
    return members.join(
        materialize(set_components.where("n_links > 0")), "set_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(reached, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _prepare_join_inputs(
    docs: DataFrame, shingle_words: int, percent: int, block_shingles: int
) -> tuple[DataFrame, ...]:
    """Return all rows, their distinct sets, the candidate sets (nodes), and the block pairs to join."""
    if shingle_words < 1 or not 0 < percent <= 100 or block_shingles < 1:
        raise ValueError(
            "shingle_words and block_shingles must be positive, and min_percent from 1 to 100."
        )
    counts = count_shingles(docs, shingle_words)
    sets = materialize(
        counts.members.where("set_id IS NOT NULL")
        .groupBy("set_id", F.col("n_shingles").alias("size"))
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first"),
            F.min(owner_id()).alias("owner"),
        )
    )
    candidates = sets.join(counts.shared, "owner").where(
        in_guest_prefix(F.col("shared"), F.col("size"), percent)
    )
    nodes = materialize(candidates.withColumn("node", F.monotonically_increasing_id()))

    ordered = materialize(
        _order_shingles_by_frequency(docs, shingle_words, nodes, counts)
    )
    hosts = materialize(
        _assign_blocks(
            ordered.select("node", "size", "anchor"), "anchor", block_shingles
        )
    )
    guests = materialize(
        _assign_blocks(
            _find_candidate_blocks(ordered, hosts, percent),
            "host_block",
            block_shingles,
        )
    )
    return (
        counts.members,
        sets,
        nodes,
        _build_block_join_input(ordered.drop("anchor"), hosts, guests),
    )


def _order_shingles_by_frequency(
    docs: DataFrame, shingle_words: int, nodes: DataFrame, counts: ShingleCounts
) -> DataFrame:
    """Return (node, size, copies, shingles, anchor), with the shingles that occur more than once in global order.

    Each shingle's hash is prefixed with its frequency bucket, floor(log2(count)). The `anchor` is the first shingle in
    the set's median bucket. It serves as a blocking key, since near-duplicates share it despite their added text.
    """
    texts = prefilter_by_keys(
        docs.select(owner_id().alias("owner"), "text"),
        F.col("owner"),
        nodes,
        F.col("owner"),
    )
    texts = texts.repartition(get_shuffle_partitions(docs.sparkSession), "owner").join(
        nodes, "owner"
    )
    # Several texts may share an owner id, so keep only the shingles of those with the node's set_id.
    shingled = texts.withColumn("found", shingle_set(shingle_words))
    hashes = shingled.selectExpr(
        "node", "explode_outer(if(found.set_id = set_id, found.shingles, NULL)) AS hash"
    )
    with_frequency = hashes.join(
        counts.frequencies, counts.key_of(F.col("hash")) == F.col("key")
    )
    shingle = F.shiftleft(F.floor(F.log2("frequency")), HASH_BITS).bitwiseOR(
        F.col("hash")
    )
    sets = with_frequency.groupBy("node").agg(
        F.sort_array(F.collect_set(shingle)).alias("shingles")
    )
    median_bucket = F.shiftright(
        F.get("shingles", F.expr("int(size(shingles) / 2)")), HASH_BITS
    )
    anchor = F.filter(
        "shingles", lambda value: F.shiftright(value, HASH_BITS) == median_bucket
    )[0]
    return sets.join(nodes, "node").select(
        "node", "size", "copies", "shingles", anchor.alias("anchor")
    )


def _assign_blocks(sets: DataFrame, key: str, block_shingles: int) -> DataFrame:
    """Add a `block` id per `key`, salting large groups into even blocks of about `block_shingles` shingles."""
    weight = F.greatest("size", F.lit(block_shingles // _SETS_PER_BLOCK))
    block_counts = (
        sets.groupBy(key)
        .agg(F.ceil(F.sum(weight) / block_shingles).alias("parts"))
        .where("parts > 1")
    )
    block = F.xxhash64(key, F.pmod(F.xxhash64("node"), "parts"))
    return sets.join(block_counts, key, "left").withColumn("block", block).drop("parts")


def _find_candidate_blocks(
    ordered: DataFrame, hosts: DataFrame, percent: int
) -> DataFrame:
    """Return (node, size, host_block) for each set and each host block that shares a prefix shingle with it.

    The inverted index has one row per shingle and block, holding the loosest size and position bounds of its sets for
    the length and positional filters. A very frequent shingle therefore joins to hundreds of times fewer rows.
    """

    def explode_prefixes(in_prefix: Callable[..., Column]) -> DataFrame:
        exploded = ordered.select(
            "node", "size", F.size("shingles").alias("listed"), "shingles"
        )
        exploded = exploded.select(
            "node", "size", "listed", F.posexplode("shingles").alias("place", "shingle")
        )
        suffix_lengths = exploded.selectExpr(
            "node", "size", "shingle", "bigint(listed - place) AS rest"
        )
        return suffix_lengths.where(in_prefix(F.col("rest"), F.col("size"), percent))

    index = materialize(
        explode_prefixes(in_host_prefix)
        .join(hosts.selectExpr("node", "block AS host_block"), "node")
        .groupBy("shingle", "host_block")
        .agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.max("rest").alias("longest_rest"),
            F.min("node").alias("first_node"),
        )
    )
    has_smaller_host = F.expr(
        "smallest < size OR smallest = size AND first_node < node"
    )
    length_filter = F.col("largest") * 100 >= F.col("size") * percent
    position_filter = meets_jaccard_threshold(
        F.least("rest", "longest_rest"), F.col("size"), F.col("smallest"), percent
    )
    prefix_matches = explode_prefixes(in_guest_prefix).join(
        index.hint("merge"), "shingle"
    )
    filtered = prefix_matches.where(has_smaller_host & length_filter & position_filter)
    candidates = materialize(filtered.select("node", "size", "host_block").distinct())
    release(index)
    return candidates


def _build_block_join_input(
    ordered: DataFrame, hosts: DataFrame, guests: DataFrame
) -> DataFrame:
    """Return (block, is_guest, node, size, copies, shingles), sorted so each guest block directly follows its hosts."""
    block_pairs = guests.select("host_block", "block").distinct()
    replicated_hosts = hosts.selectExpr("node", "block AS host_block").join(
        block_pairs, "host_block"
    )
    roles = guests.select("node", "block", F.lit(True).alias("is_guest"))
    roles = materialize(
        roles.union(replicated_hosts.select("node", "block", F.lit(False)))
    )
    sets = prefilter_by_keys(ordered, F.col("node"), roles, F.col("node")).join(
        roles.hint("merge"), "node"
    )
    # A block pair is small but can be expensive to join, so spread pairs evenly across partitions, not by byte size.
    repartitioned = sets.repartition(
        get_shuffle_partitions(ordered.sparkSession), "block"
    )
    return repartitioned.sortWithinPartitions("block", "is_guest")


def _join_blocks(
    join_input: DataFrame,
    percent: int,
    emit: Callable[[BlockJoin], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_pair in iter_key_runs(batches, "block"):
            n_hosts = block_pair["is_guest"].false_count
            yield from emit(
                BlockJoin(
                    SetBlock(block_pair[n_hosts:]),
                    SetBlock(block_pair[:n_hosts]),
                    percent,
                )
            )

    return join_input.mapInArrow(
        lambda batches: map(
            pa.concat_batches, batch_by_size(join(batches), _ROWS_PER_BATCH)
        ),
        schema,
    )


def _listed(joined: BlockJoin) -> Iterator[pa.RecordBatch]:
    guests, hosts = joined.guests, joined.hosts
    for guest, host, overlap in joined.similar_pairs():
        similarity = overlap / (guests.size[guest] + hosts.size[host] - overlap)
        yield pa.record_batch(
            {
                "one": hosts.node[host],
                "other": guests.node[guest],
                "similarity": similarity,
            }
        )


def _summarize_links(joined: BlockJoin) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the links and each node's count of linked documents, instead of every link."""
    link_batches = [
        np.stack([guest, host + len(joined.guests.node)])
        for guest, host, _ in joined.similar_pairs()
    ]
    if link_batches and (links := np.hstack(link_batches)).size:
        nodes = np.append(joined.guests.node, joined.hosts.node)
        doc_counts = np.append(joined.guests.copies, joined.hosts.copies)
        forest = spanning_forest(nodes[links])
        yield forest.append_column("partners", pa.nulls(len(forest), pa.int64()))
        link_counts = np.bincount(
            links.ravel(), doc_counts[links[::-1]].ravel()
        ).astype(np.int64)
        linked_idx = np.flatnonzero(link_counts)
        nulls = pa.nulls(len(linked_idx), pa.int64())
        yield pa.record_batch(
            {
                "one": nodes[linked_idx],
                "other": nulls,
                "partners": link_counts[linked_idx],
            }
        )
