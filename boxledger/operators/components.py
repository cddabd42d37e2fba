"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node is merged into its leader: the node with the lowest hash among itself and its neighbours.
This removes a constant fraction of the nodes for any topology, so even a long chain needs only O(log n) iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.workspace import materialize, materialize_with_count, release

# Maximum number of edges for the single-task union-find. Larger graphs are contracted first.
EDGES_PER_TASK = 200_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for every node in the (one, other) edge list. A component's id is one of its nodes."""
    leader_dfs = []
    edges_df, edge_count = materialize_with_count(edges_df)
    while edge_count > edges_per_task:
        leaders_df = materialize(_select_leaders(edges_df, seed=len(leader_dfs)))
        leader_dfs.append(leaders_df)
        previous_edges_df = edges_df
        for endpoint in ("one", "other"):
            edges_df = (
                edges_df.join(leaders_df.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        contracted_df = edges_df.where("one <> other").selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        edges_df, edge_count = materialize_with_count(contracted_df.distinct())
        release(previous_edges_df)

    components_df = _run_local_union_find(edges_df)
    for leaders_df in reversed(leader_dfs):
        joined_df = leaders_df.join(
            components_df.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    components_df = materialize(components_df)
    release(edges_df, *leader_dfs)
    return components_df


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        F.expr(f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS node)")
        for endpoint in ("one", "other")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.least(*ranked_endpoints).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _run_local_union_find(edges_df: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, node_type = {}, None

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch["one"].type
            for src, dst in zip(batch["one"].to_pylist(), batch["other"].to_pylist()):
                min_root, max_root = sorted((find_root(src), find_root(dst)))
                parent[max_root] = min_root
        if parent:
            nodes = list(parent)
            roots = [find_root(node) for node in nodes]
            yield pa.record_batch(
                {
                    "node": pa.array(nodes, node_type),
                    "component": pa.array(roots, node_type),
                }
            )

    return edges_df.coalesce(1).mapInArrow(
        union_find, edges_df.selectExpr("one AS node", "one AS component").schema
    )
