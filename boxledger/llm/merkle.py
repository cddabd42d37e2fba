"""Merkle manifest of a corpus: one global root, a subroot per source, and a witness (inclusion proof) per row.

Trees are built incrementally. A `MerkleAccumulator` stores only its pending subtrees and the partial witnesses of their
leaves, which it extends as later siblings are completed. Tasks run one accumulator per aligned block of leaves. Block
roots are combined the same way, tier by tier, followed by the source subroots, so no task sees more than a block of any
source. Witnesses are several kilobytes each, so they are assembled last and never shuffled at the leaf level.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from boxledger.frames import get_shuffle_partitions
from boxledger.llm.places import with_group_positions
from boxledger.operators.ordering import number_rows
from boxledger.workspace import materialize, materialize_with_metrics, release

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
MANIFEST_COLUMNS = ("doc_id", "source", "leaf", "subroot", "root", "witness")

# One step per level, from the leaf up, holding the concatenated digests of the left and right siblings.
_WITNESS_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
Witness = list[dict[str, str]]


def build_manifest(
    docs: DataFrame, keep: Sequence[str] = (), arity: int = 16, block_height: int = 2
) -> DataFrame:
    """Return one row per input row, with the `MANIFEST_COLUMNS` followed by the input columns listed in `keep`.

    Each source's leaves (see `leaf_hash`) are sorted by doc_id. Until one node remains, each group of `arity` nodes
    (the last may be smaller) is replaced by the SHA-256 of their concatenated hex digests. The subroots, sorted bytewise
    by source, are combined into the root the same way. `block_height` sets how many levels one accumulator builds and
    does not affect any digest.

    Null sources and ids sort first, and null text hashes differently from empty text. Long texts are not truncated.
    Rows with the same id are ordered by leaf hash, and each duplicate row gets its own leaf. Other columns are ignored
    regardless of their names. Empty input returns an empty result.
    """
    if arity < 2 or block_height < 1 or set(keep) & set(MANIFEST_COLUMNS):
        raise ValueError(
            "arity must be at least 2, block_height positive, and kept columns need names of their own."
        )
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    source = F.col("source").cast("string").alias("source")
    entry = F.struct(doc_id, source, *keep).alias("entry")
    leaves = materialize(
        docs.select(doc_id, source, leaf_hash().alias("digest"), entry)
    )
    # A source's first global row number serves as both its tree id and the tree's sort key.
    nodes = with_group_positions(
        leaves, "source", ["doc_id", "digest"]
    ).withColumnRenamed("group_start", "tree")
    release(leaves)
    witnesses_df = _TieredTreeBuilder(arity, block_height).witnessed(
        nodes, are_subroots=False
    )
    flattened_df = witnesses_df.select(
        "entry.*", F.col("digest").alias("leaf"), "subroot", "root", "witness"
    )
    return flattened_df.select(*MANIFEST_COLUMNS, *keep)


def audit_copy(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Verify a corpus copy against a saved manifest, returning (doc_id, n_listed, n_found, verdict) per id in either.

    Only `root` is trusted. An id is `unproven` if any of its witnesses fails to verify against it, `intact` if `docs`
    has exactly the rows in the manifest, and otherwise `added`, `missing` or `changed`. A witness only proves inclusion,
    so a row dropped or duplicated in both tables can only be detected from the root of a new `build_manifest` run.

    Texts are hashed in full and witnesses are verified in the scan stage, so neither is shuffled. Null ids are treated
    as one id, duplicate rows are counted, other columns are ignored, and either table may be empty.
    """
    is_proven = compute_root_from_witness(F.col("leaf"), F.col("witness")).eqNullSafe(
        root
    )
    expected_df = manifest.select("doc_id", "leaf", is_proven.alias("is_proven"))
    actual_df = docs.select(F.col("doc_id").cast("long"), leaf_hash(), F.lit(None))
    leaf_counts = (
        expected_df.union(actual_df)
        .groupBy("doc_id", "leaf")
        .agg(
            F.count("is_proven").alias("listed"),
            F.count_if(F.isnull("is_proven")).alias("found"),
            F.every("is_proven").alias("is_proven"),
        )
    )
    n_listed = F.sum("listed")
    n_found = F.sum("found")
    verdict = F.when(~F.every("is_proven"), "unproven").when(
        F.every(F.col("listed") == F.col("found")), "intact"
    )
    verdict = (
        verdict.when(n_listed == 0, "added")
        .when(n_found == 0, "missing")
        .otherwise("changed")
    )
    return leaf_counts.groupBy("doc_id").agg(
        n_listed.alias("n_listed"), n_found.alias("n_found"), verdict.alias("verdict")
    )


def leaf_hash(**overrides: Column) -> Column:
    """Return the SHA-256 of a row's `LEAF_COLUMNS`, each encoded as `<byte length>:<value>`, or `-` if null.

    Each keyword argument overrides the column of the same name.
    """
    values = (overrides.get(name, F.col(name)).cast("string") for name in LEAF_COLUMNS)
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_witness(leaf: Column, witness: Column) -> Column:
    """Recompute the root from a leaf and its witness. It matches the manifest root only if the row is unchanged."""
    return F.aggregate(
        witness,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def witness_digest(witness: Column) -> Column:
    """Return the SHA-256 of a witness's sibling digests, concatenated level by level and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


class _PendingSubtree(NamedTuple):
    """A complete subtree whose parent is not built yet. All of its `witnesses` end with the same `step`."""

    digest: str
    witnesses: list[Witness]
    step: dict[str, str]


class MerkleAccumulator:
    """An append-only Merkle tree that stores fewer than `arity` pending subtrees per level."""

    def __init__(self, arity: int):
        self._arity = arity
        self._open: dict[int, list[_PendingSubtree]] = defaultdict(list)

    def append(
        self, digest: str, witnesses: Sequence[Witness] = (), level: int = 0
    ) -> None:
        """Append a subtree. The given `witnesses` of its leaves are extended in place as the tree grows."""
        siblings = self._open[level]
        for sibling in siblings:
            sibling.step["right"] += digest
        step = {"left": "".join(sibling.digest for sibling in siblings), "right": ""}
        for witness in witnesses:
            witness.append(step)
        siblings.append(_PendingSubtree(digest, list(witnesses), step))
        if len(siblings) == self._arity:
            self._close(level)

    def finish(self, min_height: int = 0) -> str:
        """Merge partial sibling groups until one root remains at `min_height` or above, and return its digest."""
        while True:
            lowest_level = min(self._open)
            if (
                len(self._open) == len(self._open[lowest_level]) == 1
                and lowest_level >= min_height
            ):
                break
            self._close(lowest_level)
        # The root has no siblings, so remove the empty witness step that was added for it.
        (root,) = self._open.pop(lowest_level)
        for witness in root.witnesses:
            witness.pop()
        return root.digest

    def _close(self, level: int) -> None:
        children = self._open.pop(level)
        digest = hashlib.sha256(
            "".join(subtree.digest for subtree in children).encode()
        ).hexdigest()
        self.append(
            digest,
            [witness for subtree in children for witness in subtree.witnesses],
            level + 1,
        )


@dataclass(frozen=True)
class _TieredTreeBuilder:
    """Builds trees from blocks of `arity ** height` nodes, using the block roots as the nodes of the next tier."""

    arity: int
    height: int

    def witnessed(self, nodes: DataFrame, are_subroots: bool) -> DataFrame:
        """Return (entry, digest, witness, subroot, root) for `nodes` of (tree, place, group_size, digest, entry)."""
        block_size = self.arity**self.height
        block_id = F.expr(f"place div {block_size}")
        block_count = F.expr(f"(group_size - 1) div {block_size} + 1")
        members = F.sort_array(
            F.collect_list(F.struct("place", "digest", "entry"))
        ).alias("members")
        grouped_df = nodes.groupBy(
            "tree", block_id.alias("block"), block_count.alias("blocks")
        ).agg(members)
        builder = _BlockBuilder(self.arity, self.height)
        root = F.arrow_udf(
            lambda digests, counts: builder.roots(digests, counts), "string"
        )("members.digest", "blocks")
        blocks, metrics = materialize_with_metrics(
            grouped_df.withColumn("digest", root),
            count=F.count("*"),
            in_one_tree=F.max("blocks"),
        )

        join_keys = ["tree", "block"]
        num_partitions = max(
            min(metrics["count"], get_shuffle_partitions(nodes.sparkSession)), 1
        )
        upper_df = self._above(
            blocks.select(
                *join_keys, "blocks", "digest", F.struct(*join_keys).alias("entry")
            ),
            metrics,
            are_subroots,
        )
        upper_df = upper_df.select("entry.*", "witness", "subroot", "root").repartition(
            num_partitions, *join_keys
        )
        joined_df = blocks.repartition(num_partitions, *join_keys).join(
            upper_df.hint("merge"), join_keys
        )
        schema = joined_df.selectExpr(
            "members[0].entry AS entry", "digest", "witness", "subroot", "root"
        ).schema
        return joined_df.mapInArrow(builder.with_witnesses, schema)

    def _above(self, roots: DataFrame, metrics: dict, are_subroots: bool) -> DataFrame:
        """Compute witnesses for block roots by recursing into the next tier, then the subroot tree, up to the root."""
        if (metrics["in_one_tree"] or 0) > 1:
            return self.witnessed(
                roots.withColumnsRenamed({"block": "place", "blocks": "group_size"}),
                are_subroots,
            )
        if are_subroots:
            empty_witness = F.array().cast(from_arrow_type(_WITNESS_TYPE))
            return roots.withColumns(
                {
                    "witness": empty_witness,
                    "subroot": F.col("digest"),
                    "root": F.col("digest"),
                }
            )
        subroots = number_rows(
            roots.select("tree", "digest", "entry"), ["tree"], "number"
        ).selectExpr(
            "0L AS tree",
            "number - 1 AS place",
            f"{metrics['count']}L AS group_size",
            "digest",
            "entry",
        )
        return self.witnessed(subroots, are_subroots=True).withColumn(
            "subroot", F.col("digest")
        )


@dataclass(frozen=True)
class _BlockBuilder:
    """Computes roots and witnesses for the blocks of one tier on the executors."""

    arity: int
    height: int

    def _build(
        self, digests: list[str], block_count: int, witnesses: Sequence[Witness] = ()
    ) -> str:
        """Return the root of one block. A partial block is built to full height unless it is the tree's only block."""
        accumulator = MerkleAccumulator(self.arity)
        for index, digest in enumerate(digests):
            accumulator.append(digest, witnesses[index : index + 1])
        return accumulator.finish(self.height if block_count > 1 else 0)

    def roots(self, digests: pa.Array, block_counts: pa.Array) -> pa.Array:
        return pa.array(
            (
                self._build(block.as_py(), count.as_py())
                for block, count in zip(digests, block_counts)
            ),
            pa.string(),
        )

    def with_witnesses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        columns = ("members", "blocks", "witness", "subroot", "root")
        for batch in batches:
            for members, block_count, block_witness, subroot, root in zip(
                *(batch[name] for name in columns)
            ):
                digests, upper_steps = (
                    members.values.field("digest"),
                    block_witness.as_py(),
                )
                witnesses = [[] for _ in range(len(digests))]
                self._build(digests.to_pylist(), block_count.as_py(), witnesses)
                yield pa.record_batch(
                    {
                        "entry": members.values.field("entry"),
                        "digest": digests,
                        "witness": pa.array(
                            [steps + upper_steps for steps in witnesses], _WITNESS_TYPE
                        ),
                        "subroot": pa.repeat(subroot, len(digests)),
                        "root": pa.repeat(root, len(digests)),
                    }
                )
