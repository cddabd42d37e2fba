"""Distributed list ranking by contraction.

In each pass, every task contracts its consecutive elements into sublists, which become the elements of the next pass.
Ranks are then propagated back from the last remaining sublist. The first pass partitions by the caller's locality
hint. Later passes co-locate an element and its successor if the successor's hash is lower than those of both its
neighbours. This removes a third of any list, so total work is linear and the number of passes is logarithmic.
Once the remaining elements fit in one task they go to a single partition, which ends the passes regardless of the
number of shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.frames import get_shuffle_partitions
from boxledger.llm.arrays import batch_by_size
from boxledger.workspace import materialize, materialize_with_metrics, release

# Approximate maximum number of elements a task holds in memory at a time.
ELEMENTS_PER_TASK = 1 << 16
# Sentinel successor of the last element.
END_OF_LIST = -1
_CONTRACTED_SCHEMA = (
    "element long, head long, offset long, successor long, length long, is_last boolean"
)


def rank_list(
    links: DataFrame, elements_per_task: int = ELEMENTS_PER_TASK
) -> DataFrame:
    """Return zero-based (element, rank) rows for a linked list given as (element, successor, neighbourhood).

    Elements are distinct longs other than `END_OF_LIST`. `neighbourhood` is a partition key that affects only
    performance: ideally, long runs of the list share a value and no value has more elements than fit in one task.
    """
    max_partitions = get_shuffle_partitions(links.sparkSession)
    sublists = links.withColumn("length", F.expr("1L"))
    n_partitions = max_partitions
    passes = []
    while True:
        partitioned = sublists.repartition(
            n_partitions, "neighbourhood"
        ).sortWithinPartitions("neighbourhood")
        contracted, metrics = materialize_with_metrics(
            partitioned.drop("neighbourhood").mapInArrow(
                partial(_contract_sublists, at_once=elements_per_task),
                _CONTRACTED_SCHEMA,
            ),
            count=F.count_if("is_last"),
        )
        passes.append(contracted)
        if metrics["count"] <= 1:
            break
        min_hash = F.least(
            *(
                F.xxhash64(F.lit(len(passes)), column)
                for column in ("head", "successor")
            )
        )
        partition_key = min_hash if metrics["count"] > elements_per_task else F.lit(0)
        sublists = contracted.where("is_last").select(
            F.col("head").alias("element"),
            "successor",
            "length",
            partition_key.alias("neighbourhood"),
        )
        n_partitions = min(-(-metrics["count"] // elements_per_task), max_partitions)

    ranks = passes[-1].selectExpr("element", "offset AS rank")
    for contracted in reversed(passes[:-1]):
        head_ranks = ranks.withColumnRenamed("element", "head")
        ranks = contracted.join(head_ranks, "head").selectExpr(
            "element", "rank + offset AS rank"
        )
    ranks = materialize(ranks)
    release(*passes)
    return ranks


def _contract_sublists(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Compute each element's sublist `head`, its `offset` from the head, and the cumulative `length` including it."""
    for batch in map(pa.concat_batches, batch_by_size(batches, at_once)):
        element, successor, length = (
            batch[name].to_numpy() for name in ("element", "successor", "length")
        )
        sort_order = np.argsort(element)
        next_idx = sort_order.take(
            np.searchsorted(element[sort_order], successor), mode="clip"
        )
        has_next = element[next_idx] == successor

        head = np.arange(len(batch))
        offset = np.zeros(len(batch), np.int64)
        head[next_idx[has_next]], offset[next_idx[has_next]] = (
            np.flatnonzero(has_next),
            length[has_next],
        )
        for _ in range(len(batch).bit_length()):
            offset, head = offset + offset[head], head[head]
        columns = [
            element,
            element[head],
            offset,
            successor,
            offset + length,
            ~has_next,
        ]
        yield pa.record_batch(
            columns, [field.split()[0] for field in _CONTRACTED_SCHEMA.split(",")]
        )
