"""Write a stream to a versioned table store with exactly-once semantics.

Each micro-batch becomes one commit that records its batch id, so a batch replayed after a restart is skipped.
No stream uses a watermark or a state store: late rows are never dropped, and all state is kept in tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxledger.operators.merge import Transform
from boxledger.sinks.path_index import PathIndex
from boxledger.sinks.versions import Draft, VersionedTableStore


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class MergedTable:
    """A table whose rows are combined by `merge`, which must preserve the columns and be commutative and associative.

    Each batch is merged on its own and appended, so write cost scales with the batch rather than the table, and
    readers merge the appended parts. To limit the number of parts, every `fan_in` parts at one level are compacted
    into one part at the next level, which keeps write amplification logarithmic.
    """

    name: str
    merge: Transform = _identity
    fan_in: int = 16

    def start(
        self, stream: DataFrame, output: str, prepare: Transform = _identity, **options
    ) -> StreamingQuery:
        """Run `start_stream` for this table only, starting empty and applying `prepare` to each batch."""
        tables = {self.name: prepare(stream)}
        return start_stream(
            stream,
            output,
            lambda draft, batch: self.add(draft, prepare(batch)),
            tables,
            **options,
        )

    def add(self, draft: Draft, rows: DataFrame) -> None:
        """Append one batch, compacting when due. Must be called exactly once in every version after the first."""
        batch_count = draft.number - 1
        while batch_count and batch_count % self.fan_in == 0:
            rows = rows.unionByName(draft.take_newest(self.name, self.fan_in - 1))
            batch_count //= self.fan_in
        draft.write(append={self.name: self.merge(rows)})

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Return the merged table as of the latest commit."""
        return self.merge(VersionedTableStore(spark, output).current().read(self.name))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context. Lineage is kept, so partitions lost with an executor are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def get_or_build_path_index(images: DataFrame, output: str) -> PathIndex:
    """Return a path index for a catalog that has none. It is stored under `output` and rebuilt at startup if stale."""
    return PathIndex.kept_at(f"{output}/stored_paths", images)


def start_stream(
    stream: DataFrame,
    output: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    tables: Mapping[str, DataFrame],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `apply_batch` on each micro-batch, resuming from the checkpoint at `output` if present.

    Args:
        tables: the initial rows of each table that `apply_batch` maintains; a streaming DataFrame gives only a schema.
        every: a trigger interval such as `1 minute`. If omitted, the query stops once it has caught up.
    """
    store = VersionedTableStore(stream.sparkSession, output)
    latest = store.latest()
    if latest and ("batch_id" not in latest.notes or "layout" in latest.notes):
        raise ValueError(
            f"{output} holds another job's tables; a stream needs a location of its own."
        )
    if latest is None:
        initial_draft = store.draft()
        for name, rows in tables.items():
            initial_draft.declare(name, rows.schema)
        initial_draft.write(
            replace={
                name: rows for name, rows in tables.items() if not rows.isStreaming
            }
        )
        initial_draft.commit(batch_id=-1)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        if batch_id > draft.notes["batch_id"]:
            apply_batch(draft, batch)
            draft.commit(batch_id=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()
