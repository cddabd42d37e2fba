"""Versioned Parquet storage with atomic multi-table commits.

    <location>/data/<draft>/<table>/             immutable Parquet files
    <location>/data/<draft>/<table>/part=<k>/    the same for one partition of a partitioned table
    <location>/commits/<number>.json             manifest of the folders that make up each table

Readers find data only through commit files, and each commit file is published by a single rename. Anything that an
interrupted run leaves under `data` is therefore invisible, and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping
from functools import partial
from types import MappingProxyType
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxledger.catalog import Catalog
from boxledger.filesystem import HadoopDirectory
from boxledger.frames import empty_frame
from boxledger.schema import TABLES, Table
from boxledger.session import run_concurrently

_NO_TABLES: Mapping[str, DataFrame] = MappingProxyType({})
_PARTITION_COLUMN = "part"
_COMPRESSION = "zstd"
# One file for retained rows, one for appended rows, and one more if the partition spans two tasks.
_MAX_FILES_PER_PARTITION = 3


class ConcurrentCommitError(RuntimeError):
    """Another run published a version while this one was writing."""


class Version:
    """A snapshot of a set of tables. `notes` holds the metadata recorded by the jobs that wrote it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: HadoopDirectory,
        number: int,
        tables: dict,
        notes: dict[str, Any],
    ):
        self.number = number
        self.notes = notes
        self._spark = spark
        self._folder = folder
        self._tables = tables

    @property
    def names(self) -> list[str]:
        return list(self._tables)

    def folders(self, name: str) -> list[str]:
        return [self._folder.path(part) for part in self._tables[name]["parts"]]

    def read(self, name: str) -> DataFrame:
        return self._read(self.folders(name), self._schema(name))

    def partitions(self, name: str) -> Counter[int]:
        """Return the folder count of each non-empty partition of a partitioned table."""
        return Counter(map(_parse_partition_id, self._tables[name]["parts"]))

    def read_partitions(self, name: str, partition_ids: Collection[int]) -> DataFrame:
        """Read the given partitions of a partitioned table without listing the files of the others."""
        return self._read(
            [
                path
                for path in self.folders(name)
                if _parse_partition_id(path) in partition_ids
            ],
            self._schema(name),
        )

    def read_declared(self, table: Table) -> DataFrame:
        """Read a catalog table with its declared schema, omitting any extra columns that it was written with."""
        return self._read(self.folders(table.name), table.schema)

    def read_unshared(self, table: Table, other: Version) -> DataFrame:
        """Read the folders of a catalog table that are not in `other`, another version at the same location."""
        other_folders = set(other.folders(table.name))
        return self._read(
            [path for path in self.folders(table.name) if path not in other_folders],
            table.schema,
        )

    def catalog(self) -> Catalog:
        return Catalog.build(self.read_declared)

    def draft_next(self) -> Draft:
        return Draft(
            self._spark,
            self._folder,
            self.number + 1,
            dict(self._tables),
            dict(self.notes),
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        return (
            self._spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_frame(self._spark, schema)
        )


class Draft(Version):
    """An uncommitted version. Its writer can read and validate it, but other readers cannot see it until `commit`."""

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(name, {"schema": schema.jsonValue(), "parts": []})

    def clear(self, name: str, schema: StructType) -> None:
        """Create or replace the table as an empty one with the given schema."""
        self._tables[name] = {"schema": schema.jsonValue(), "parts": []}

    def write(
        self,
        replace: Mapping[str, DataFrame] = _NO_TABLES,
        append: Mapping[str, DataFrame] = _NO_TABLES,
    ) -> None:
        """Overwrite the tables in `replace` and append to the tables in `append`."""
        output_dir = f"data/{self.number}-{uuid.uuid4().hex}"
        tables = {**replace, **append}

        def write_table(name: str) -> None:
            tables[name].write.option("compression", _COMPRESSION).parquet(
                self._folder.path(f"{output_dir}/{name}")
            )

        run_concurrently(self._spark, *(partial(write_table, name) for name in tables))
        for name, df in tables.items():
            existing_parts = (
                self._tables[name]["parts"]
                if name in append and name in self._tables
                else []
            )
            self._tables[name] = {
                "schema": df.schema.jsonValue(),
                "parts": [*existing_parts, f"{output_dir}/{name}"],
            }

    def write_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        sort_col: str,
        is_clustered: bool = False,
        **options: Any,
    ) -> int:
        """Append rows, sorted by `sort_col`, to an empty or partitioned table and return the number of partitions written.

        `options` are passed to the Parquet writer. A partition that is too large for one task is split across several.
        Set `is_clustered` to skip the shuffle for rows that satisfy `is_clustered_by_partition`.
        """
        output_dir = f"data/{self.number}-{uuid.uuid4().hex}/{name}"
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, partition_expr)
        if not is_clustered:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        writer = partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, sort_col
        ).write.options(**options)
        writer.partitionBy(_PARTITION_COLUMN).parquet(
            self._folder.path(output_dir), compression=_COMPRESSION
        )
        new_parts = [
            f"{output_dir}/{child}"
            for child in self._folder.names(output_dir)
            if child.startswith(f"{_PARTITION_COLUMN}=")
        ]
        self._tables[name] = {
            **self._tables[name],
            "parts": [*self._tables[name]["parts"], *new_parts],
        }
        return len(new_parts)

    def rewrite_partitions(
        self,
        name: str,
        partition_ids: Collection[int],
        rows: DataFrame,
        partition_expr: Column,
        sort_col: str,
        **options: Any,
    ) -> list[bool]:
        """Overwrite the given partitions with `rows`.

        Each new folder takes the position of its partition's first folder in the manifest. Returns one flag per
        original folder: true if it was kept or replaced, false if it was dropped.
        """
        old_parts = self._tables[name]["parts"]
        self.write_partitions(name, rows, partition_expr, sort_col, **options)
        new_parts_by_id = {
            _parse_partition_id(part): part
            for part in self._tables[name]["parts"][len(old_parts) :]
        }
        updated_parts = [
            (
                new_parts_by_id.pop(_parse_partition_id(part), None)
                if _parse_partition_id(part) in partition_ids
                else part
            )
            for part in old_parts
        ]
        self._tables[name] = {
            **self._tables[name],
            "parts": [part for part in updated_parts if part],
        }
        return [part is not None for part in updated_parts]

    def take_partitions(self, name: str, partition_ids: Collection[int]) -> DataFrame:
        """Remove the given partitions from the draft and return their rows for rewriting."""
        table_entry = self._tables[name]
        removed_df = self.read_partitions(name, partition_ids)
        self._tables[name] = {
            **table_entry,
            "parts": [
                part
                for part in table_entry["parts"]
                if _parse_partition_id(part) not in partition_ids
            ],
        }
        return removed_df

    def read_newest(self, name: str, num_parts: int = 1) -> DataFrame:
        """Read a table's last `num_parts` folders."""
        return self._read(self.folders(name)[-num_parts:], self._schema(name))

    def take_newest(self, name: str, num_parts: int) -> DataFrame:
        """Remove a table's last `num_parts` folders from the draft and return their rows for compaction."""
        table_entry = self._tables[name]
        removed_df = self.read_newest(name, num_parts)
        self._tables[name] = {**table_entry, "parts": table_entry["parts"][:-num_parts]}
        return removed_df

    def commit(self, **notes: Any) -> Version:
        """Publish the draft. Unmodified tables and metadata carry over from the previous version."""
        notes = {**self.notes, **notes}
        temp_path = f"data/{uuid.uuid4().hex}.json"
        self._folder.create_text(
            temp_path, json.dumps({"tables": self._tables, "notes": notes})
        )
        if not self._folder.rename_if_free(temp_path, _commit_file_path(self.number)):
            raise ConcurrentCommitError(
                f"Version {self.number} of {self._folder.location} already exists."
            )
        return Version(
            self._spark, self._folder, self.number, dict(self._tables), notes
        )


class VersionedTableStore:
    """The versions published at one location. Assumes a single writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, location)

    def latest(self) -> Version | None:
        number = self._latest_number()
        return self.version(number) if number else None

    def current(self) -> Version:
        """Return the latest version, or raise `FileNotFoundError` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(
                f"Nothing has been published at {self._folder.location}."
            )
        return latest

    def version(self, number: int) -> Version:
        manifest = json.loads(self._folder.read_text(_commit_file_path(number)))
        return Version(
            self._spark, self._folder, number, manifest["tables"], manifest["notes"]
        )

    def draft(self) -> Draft:
        return (
            self.latest() or Version(self._spark, self._folder, 0, {}, {})
        ).draft_next()

    def publish(self, tables: Mapping[str, DataFrame], **notes: Any) -> Version:
        """Write the given tables and commit them as one new version."""
        draft = self.draft()
        draft.write(replace=tables)
        return draft.commit(**notes)

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search, which relies on the numbers having no gaps."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(_commit_file_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def save_table(rows: DataFrame, location: str, name: str) -> DataFrame:
    """Publish one table at `location` and read it back."""
    return (
        VersionedTableStore(rows.sparkSession, location)
        .publish({name: rows})
        .read(name)
    )


def create_catalog(spark: SparkSession, location: str) -> Catalog:
    """Create any of the four catalog tables that are missing at `location`, leaving existing ones unchanged."""
    draft = VersionedTableStore(spark, location).draft()
    missing_tables = [table for table in TABLES if table.name not in draft.names]
    for table in missing_tables:
        draft.declare(table.name, table.schema)
    return (draft.commit() if missing_tables else draft).catalog()


def is_clustered_by_partition(
    rows: DataFrame, partition_expr: Column, stored_files: Collection[str] = ()
) -> bool:
    """Return whether writing without a shuffle averages at most `_MAX_FILES_PER_PARTITION` files per partition.

    `stored_files` are rewritten along with the rows. Each belongs to one partition, so it is counted without being read.
    """
    partition_tasks_df = rows.select(
        partition_expr.alias(_PARTITION_COLUMN), F.spark_partition_id()
    ).distinct()
    file_counts = Counter(
        dict(partition_tasks_df.groupBy(_PARTITION_COLUMN).count().collect())
    )
    file_counts.update(
        _parse_partition_id(path.rpartition("/")[0]) for path in stored_files
    )
    return file_counts.total() <= _MAX_FILES_PER_PARTITION * len(file_counts)


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _commit_file_path(number: int) -> str:
    return f"commits/{number:010d}.json"
