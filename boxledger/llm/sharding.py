"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table. Shards claim their most preferred
free slot in round-robin order, so their slot counts differ by at most one, and adding or removing a shard leaves most
assignments unchanged. The table is independent of the documents and is applied with a single broadcast join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.llm.columns import join_lookup

DEFAULT_TABLE_SIZE = 65_537
# Caps the broadcast size while allowing 100 slots per shard for 10,000 shards.
MAX_TABLE_SIZE = 1_000_003


def assign_shards(
    docs: DataFrame,
    shards: int | Sequence[int] = 64,
    table_size: int = DEFAULT_TABLE_SIZE,
    key: str = "doc_id",
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle. `shards` is a shard count or a sequence of shard IDs.

    Assignment depends only on `key`, so skewed sources and duplicate texts are distributed evenly, and null, empty or
    long texts have no effect. Rows with the same key, including null, go to the same shard. Empty input returns an
    empty result, and existing `slot` or `shard` columns are overwritten.
    """
    lookup_table = build_lookup_table(docs.sparkSession, shards, table_size)
    docs_with_slot = docs.withColumn(
        "slot", F.pmod(F.xxhash64(F.col(key).cast("string")), table_size).cast("int")
    )
    return join_lookup(docs_with_slot, F.broadcast(lookup_table), ["slot"])


def write_shards(
    sharded_docs: DataFrame, output_path: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write the result of `assign_shards` to a new directory, partitioned by shard. Return (shard, n_rows, n_files).

    The rebalance shuffle splits large shards across several tasks. Counts are read back from the written files.
    """
    writer = sharded_docs.hint("rebalance", "shard").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(output_path)
    written_docs = sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        output_path
    )
    rows_by_file = (
        written_docs.select("shard", F.input_file_name().alias("file"))
        .groupBy("shard", "file")
        .count()
    )
    return rows_by_file.groupBy("shard").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_files")
    )


def build_lookup_table(
    spark: SparkSession,
    shards: int | Sequence[int],
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Return the (slot, shard) lookup table, with one row per slot."""
    assignments_csv = F.lit(",".join(map(str, fill_slots(shards, table_size))))
    return spark.range(0, 1, 1, 1).select(
        F.posexplode(F.split(assignments_csv, ",").cast("array<int>")).alias(
            "slot", "shard"
        )
    )


def fill_slots(shards: int | Sequence[int], table_size: int) -> list[int]:
    """Return the shard ID for each slot, filling the table round-robin in ascending shard ID order."""
    shard_ids = sorted(range(shards) if isinstance(shards, int) else set(shards))
    if not (
        2 <= table_size <= MAX_TABLE_SIZE
        and all(table_size % k for k in range(2, isqrt(table_size) + 1))
    ):
        raise ValueError(f"table_size must be a prime of at most {MAX_TABLE_SIZE}.")
    if not 1 <= len(shard_ids) <= table_size:
        raise ValueError("There must be at least one shard, and a slot for each.")

    assignments: list[int | None] = [None] * table_size
    round_robin = cycle(
        [(shard, iter_slot_preferences(shard, table_size)) for shard in shard_ids]
    )
    for shard, preferences in islice(round_robin, table_size):
        assignments[next(slot for slot in preferences if assignments[slot] is None)] = (
            shard
        )
    return assignments


def iter_slot_preferences(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over slots in a shard's preference order. The table size is prime, so any stride visits each slot once."""
    digest = hashlib.sha256(f"shard {shard}".encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % table_size
    stride = int.from_bytes(digest[8:16], "big") % (table_size - 1) + 1
    return ((offset + step * stride) % table_size for step in range(table_size))
