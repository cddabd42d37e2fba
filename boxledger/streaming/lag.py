"""Join streaming list rows with streaming annotation files to measure each image's annotation lag.

Either side may arrive arbitrarily late, so a stream-stream join would have to keep every row in executor state and
could never emit an entry that has no file. Both sides are stored in tables instead, clustered by day, and each batch
is joined only with the days around its own rows. Parquet statistics prune all other days, so one very late row adds a
few days to the scan rather than all the history in between.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxledger.functions.paths import annotation_candidates, strip_all_suffixes
from boxledger.operators.annotation_files import ROOT_FOLDERS, filter_files_under_root
from boxledger.operators.entries import to_entries
from boxledger.operators.screening import prefilter_by_keys
from boxledger.session import run_concurrently
from boxledger.sinks.versions import Draft, VersionedTableStore
from boxledger.streaming.runner import MergedTable, cached, start_stream

_ENTRY_KEY_COLUMNS = ["shard_id", "split", "pos"]
_MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def _cluster_by_day(arrivals: DataFrame) -> DataFrame:
    return arrivals.hint("rebalance", "day").sortWithinPartitions("day")


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge matches per entry. `timely` is a bitmask with one bit per candidate path, so duplicates have no effect."""
    return matches.groupBy(*_ENTRY_KEY_COLUMNS).agg(
        F.bit_or("timely").alias("timely"), F.min("lag_micros").alias("lag_micros")
    )


_ARRIVALS_TABLE = MergedTable("arrived", _cluster_by_day)
_MATCHES_TABLE = MergedTable("timely_matches", _merge_matches)


def start_annotation_lag(
    list_rows: DataFrame,
    annotation_files: DataFrame,
    output: str,
    within: timedelta = timedelta(hours=24),
    root: str = ROOT_FOLDERS[0],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that matches each entry to candidate files modified at most `within` before or after its listing."""
    window_micros = within // timedelta(microseconds=1)
    entries = to_entries(list_rows).select(
        *_ENTRY_KEY_COLUMNS, "relative_path", _to_epoch_micros("listed_at")
    )
    files = filter_files_under_root(annotation_files, root).select(
        "annotation_path", _to_epoch_micros("modified_at")
    )
    day = F.expr(f"coalesce(listed_at, modified_at) div {_MICROS_PER_DAY}")
    arrivals = entries.unionByName(files, allowMissingColumns=True).withColumn(
        "day", day
    )
    prefilter_key = strip_all_suffixes(F.coalesce("relative_path", "annotation_path"))

    def match_batch(draft: Draft, batch: DataFrame) -> None:
        with cached(batch):
            arrivals_in_window = draft.read(_ARRIVALS_TABLE.name).where(
                F.col("day").isin(_days_in_window(batch, window_micros))
            )
            prior_arrivals = prefilter_by_keys(
                arrivals_in_window, prefilter_key, batch, prefilter_key
            )
            matches = _match_within_window(
                batch, batch.unionByName(prior_arrivals), window_micros
            ).unionByName(_match_within_window(prior_arrivals, batch, window_micros))
            run_concurrently(
                batch.sparkSession,
                lambda: _ARRIVALS_TABLE.add(draft, batch),
                lambda: _MATCHES_TABLE.add(draft, matches),
            )

    tables = {
        _ARRIVALS_TABLE.name: arrivals,
        _MATCHES_TABLE.name: _match_within_window(entries, files, window_micros),
    }
    return start_stream(arrivals, output, match_batch, tables, every=every)


def read_annotation_lag(spark: SparkSession, output: str) -> DataFrame:
    """Return each entry's `timely_files` count and the lag from its listing to the earliest of those files."""
    snapshot = VersionedTableStore(spark, output).current()
    entries = (
        snapshot.read(_ARRIVALS_TABLE.name)
        .where("listed_at IS NOT NULL")
        .select(*_ENTRY_KEY_COLUMNS, F.lit(0).alias("timely"))
    )
    merged = _merge_matches(
        entries.unionByName(
            snapshot.read(_MATCHES_TABLE.name), allowMissingColumns=True
        )
    )
    return merged.select(
        *_ENTRY_KEY_COLUMNS,
        F.bit_count("timely").cast("long").alias("timely_files"),
        "lag_micros",
    )


def _match_within_window(
    entries: DataFrame, files: DataFrame, window_micros: int
) -> DataFrame:
    candidate_paths = F.posexplode(
        F.array_distinct(annotation_candidates("relative_path"))
    ).alias("bit", "annotation_path")
    candidates = entries.where("listed_at IS NOT NULL").select(
        *_ENTRY_KEY_COLUMNS, "listed_at", candidate_paths
    )
    return (
        candidates.join(
            files.select("annotation_path", "modified_at"), "annotation_path"
        )
        .selectExpr(
            *_ENTRY_KEY_COLUMNS,
            "shiftleft(1, bit) AS timely",
            "modified_at - listed_at AS lag_micros",
        )
        .where(F.abs("lag_micros") <= window_micros)
    )


def _days_in_window(batch: DataFrame, window_micros: int) -> list[int]:
    """Return the days that may hold a match for the batch. Their count is bounded by date range, not batch size."""
    margin_days = -(-window_micros // _MICROS_PER_DAY)
    batch_days = batch.select("day").distinct().collect()
    return sorted(
        {
            row.day + offset
            for row in batch_days
            for offset in range(-margin_days, margin_days + 1)
        }
    )


def _to_epoch_micros(column_name: str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ column to epoch microseconds, regardless of the session time zone."""
    return F.expr(
        f"bigint(cast({column_name} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(19, 6)) * 1000000) AS {column_name}"
    )
