"""A path index whose lookup cost scales with the number of lookup keys rather than with the table size.

The index is a Parquet table that is partitioned and sorted by the hash of each path's stem, with small row groups
that each have a Bloom filter on that hash. A lookup prunes partitions by key, and Parquet skips row groups that
contain none of the keys. The stem is the key because it supports both lookups that loads need: whether a path is
already stored, and which images could match an annotation file.

As in an LSM tree, each append writes a new run, with a partition count based on its row count. A run is compacted into
a later one that reaches half its size, so both the number of runs and the write amplification are logarithmic.
Deleting paths rewrites only the partitions that could contain them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.functions.numbers import exact_sum
from boxledger.functions.paths import strip_suffix, candidate_image_stems
from boxledger.operators.screening import prefilter_by_keys, exclude_keys
from boxledger.sinks.versions import Draft, VersionedTableStore, Version

# Maximum number of hashes pushed down to the Parquet reader. Larger lookups prefilter the partitions they need instead.
MAX_PUSHDOWN_KEYS = 2000
ROWS_PER_ROW_GROUP = 4096

_KEY_COLUMN = "stem_hash"
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": ROWS_PER_ROW_GROUP,
    f"parquet.bloom.filter.enabled#{_KEY_COLUMN}": True,
    f"parquet.bloom.filter.expected.ndv#{_KEY_COLUMN}": ROWS_PER_ROW_GROUP,
    f"parquet.bloom.filter.fpp#{_KEY_COLUMN}": 0.02 / MAX_PUSHDOWN_KEYS,
}


def estimate_partition_count(row_count: int) -> int:
    """Return a partition count such that both the count and the partition size grow with the square root of `row_count`."""
    return isqrt(row_count) // 8 + 1


@dataclass(frozen=True)
class PathIndex:
    """An index stored as the table `name` of a version, with a `relative_path` column and any other columns.

    The index is writable only if its version is a `Draft`.
    """

    version: Version | Draft
    name: str = "path_index"

    @classmethod
    def kept_at(cls, location: str, images_df: DataFrame) -> PathIndex:
        """Return an index of image paths and ids, reusing the one at `location` if it was built from the same rows."""
        keys_df = images_df.select("image_id", "relative_path")
        store = VersionedTableStore(images_df.sparkSession, location)
        row_count, checksum = keys_df.agg(
            F.count("*"), exact_sum(F.xxhash64(*keys_df.columns))
        ).first()
        latest = store.latest()
        fingerprint = f"{row_count} {checksum}"
        if latest and latest.notes["content"] == fingerprint:
            return cls(latest)
        draft = store.draft()
        cls(draft).rebuild(keys_df, row_count)
        return cls(draft.commit(content=fingerprint))

    def rows(self) -> DataFrame:
        """Return all rows in the index."""
        return self.version.read(self.name).drop(_KEY_COLUMN)

    def near_paths(self, paths_df: DataFrame) -> DataFrame:
        """Return the rows whose `relative_path` is in `paths_df`, plus the few others that share a stem with them."""
        return self._lookup(paths_df, strip_suffix("relative_path"))

    def near_files(self, files_df: DataFrame) -> DataFrame:
        """Return the rows with a candidate `annotation_path` in `files_df`, plus a few false positives."""
        return self._lookup(
            files_df.select(
                F.explode(candidate_image_stems("annotation_path")).alias("stem")
            ),
            F.col("stem"),
        )

    def rebuild(self, df: DataFrame, row_count: int) -> None:
        """Overwrite the index with `df`, which has `row_count` rows."""
        self.version.clear(self.name, _with_stem_hash(df).schema)
        self.version.notes[self.name] = []
        self.add(df, row_count)

    def add(self, df: DataFrame, row_count: int) -> None:
        """Append `df`, which has `row_count` rows, compacting earlier runs as needed."""
        if not row_count:
            return
        draft = self.version
        df = _with_stem_hash(df)
        runs = list(self.version.notes[self.name])
        while runs and runs[-1]["rows"] <= 2 * row_count:
            last_run = runs.pop()
            df = df.unionByName(draft.take_newest(self.name, last_run["folders"]))
            row_count = row_count + last_run["rows"]
        # A run with n buckets uses partition ids n to 2n - 1, so each id encodes the bucket count of its run.
        num_buckets = _floor_power_of_two(estimate_partition_count(row_count))
        folder_count = draft.write_partitions(
            self.name,
            df,
            F.pmod(_KEY_COLUMN, num_buckets) + num_buckets,
            _KEY_COLUMN,
            **_PARQUET_OPTIONS,
        )
        draft.notes[self.name] = [*runs, {"rows": row_count, "folders": folder_count}]

    def remove(self, paths_df: DataFrame) -> None:
        """Delete the rows whose `relative_path` is in `paths_df`. The recorded row counts of runs are not reduced."""
        draft = self.version
        bucket_counts = self._widths()
        buckets = _distinct_hash_buckets(
            _with_stem_hash(paths_df), _KEY_COLUMN, max(bucket_counts, default=1)
        )
        for num_buckets in bucket_counts:
            partition_ids = {bucket % num_buckets + num_buckets for bucket in buckets}
            remaining_df = exclude_keys(
                draft.read_partitions(self.name, partition_ids),
                paths_df,
                "relative_path",
            )
            partition_expr = F.pmod(_KEY_COLUMN, num_buckets) + num_buckets
            retained_flags = iter(
                draft.rewrite_partitions(
                    self.name,
                    partition_ids,
                    remaining_df,
                    partition_expr,
                    _KEY_COLUMN,
                    **_PARQUET_OPTIONS,
                )
            )
            runs = [
                {**run, "folders": sum(islice(retained_flags, run["folders"]))}
                for run in draft.notes[self.name]
            ]
            draft.notes[self.name] = [run for run in runs if run["folders"]]

    def _widths(self) -> set[int]:
        return {
            _floor_power_of_two(partition_id)
            for partition_id in self.version.partitions(self.name)
        }

    def _lookup(self, keys_df: DataFrame, stem: Column) -> DataFrame:
        bucket_counts = self._widths()
        if not bucket_counts:
            return self.rows()

        def read_matching_partitions(values: list[int]) -> DataFrame:
            return self.version.read_partitions(
                self.name, {value % n + n for value in values for n in bucket_counts}
            )

        hashes_df = keys_df.select(F.xxhash64(stem).alias("wanted_hash"))
        # The first rows usually show whether the keys fit the pushdown limit, which avoids shuffling all of them.
        sample_rows = hashes_df.take(2 * MAX_PUSHDOWN_KEYS)
        sample_hashes = list({value for (value,) in sample_rows})
        if (
            len(sample_hashes) <= MAX_PUSHDOWN_KEYS
            and len(sample_rows) == 2 * MAX_PUSHDOWN_KEYS
        ):
            sample_hashes = [
                value for (value,) in hashes_df.distinct().take(MAX_PUSHDOWN_KEYS + 1)
            ]
        if len(sample_hashes) <= MAX_PUSHDOWN_KEYS:
            predicate = (
                f"{_KEY_COLUMN} IN ({', '.join(f'{value}L' for value in sample_hashes)})"
                if sample_hashes
                else "false"
            )
            return (
                read_matching_partitions(sample_hashes)
                .where(predicate)
                .drop(_KEY_COLUMN)
            )
        # If the sample already covers every bucket, scanning all keys could not prune any partitions.
        covers_all_buckets = len(
            {value % max(bucket_counts) for value in sample_hashes}
        ) == max(bucket_counts)
        bucket_keys = (
            sample_hashes
            if covers_all_buckets
            else _distinct_hash_buckets(hashes_df, "wanted_hash", max(bucket_counts))
        )
        return prefilter_by_keys(
            read_matching_partitions(bucket_keys),
            F.col(_KEY_COLUMN),
            hashes_df,
            F.col("wanted_hash"),
        ).drop(_KEY_COLUMN)


def _with_stem_hash(df: DataFrame) -> DataFrame:
    return df.withColumn(_KEY_COLUMN, F.xxhash64(strip_suffix("relative_path")))


def _distinct_hash_buckets(df: DataFrame, hash_col: str, num_buckets: int) -> list[int]:
    return [
        bucket
        for (bucket,) in df.select(F.pmod(hash_col, num_buckets)).distinct().collect()
    ]


def _floor_power_of_two(number: int) -> int:
    return 1 << (number.bit_length() - 1)
