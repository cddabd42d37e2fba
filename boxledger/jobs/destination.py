"""Write targets for a load: a versioned output location and, optionally, a SQL database.

The database commits first and records the load id in the same transaction. If a run fails between the two commits,
the retry detects this and completes only the second one. Any named tables of the output are updated to the new
version last, by either the load or its retry.
"""

from __future__ import annotations

import hashlib
import logging
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.functions.numbers import exact_sum
from boxledger.session import run_concurrently
from boxledger.sinks.database import Database
from boxledger.sinks.named_tables import register_latest_version
from boxledger.sinks.versions import VersionedTableStore, Version
from boxledger.workspace import materialize, resolve_output_location

_log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Class and image counts as reported by the policy, and the number of boxes the load added."""

    breeds: int
    images: int
    boxes: int


class LoadResult(NamedTuple):
    version: Version
    counts: LoadCounts

    @classmethod
    def of(cls, version: Version) -> LoadResult:
        """Return the result of the load that published `version`."""
        return cls(version, LoadCounts(**version.notes["counts"]))


class LoadDestination:
    """The targets of one load. With a database and no `output`, versions go to a new path in the shared directory."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        database: Database | None,
        load_id: str | None,
    ):
        if not output and not database:
            raise ValueError("A load needs an output location or a database.")
        self.output = resolve_output_location(spark, output, "catalog")
        self.database = database
        self._spark, self._load_id = spark, load_id
        self._versions = VersionedTableStore(spark, self.output)
        self.draft = self._versions.draft()

    @cached_property
    def database_rows(self) -> Catalog:
        """A snapshot of the database before the load, read once."""
        tasks = (
            partial(materialize, df) for df in self.database.read_catalog(self._spark)
        )
        return Catalog(*run_concurrently(self._spark, *tasks))

    def earlier_result(self) -> LoadResult | None:
        """Return the result of a previous run that committed with this load id, or None if there is none."""
        published_version = self.draft.notes.get("loads", {}).get(self._load_id)
        if self.database:
            counts = self.database.recorded_load(self._spark, self._load_id)
            if counts is None:
                return None
            if not published_version:
                self.draft.write(
                    replace=self.database.read_catalog(self._spark).named()
                )
                return self._publish(LoadCounts(*counts))
        if not published_version:
            return None
        register_latest_version(self._spark, self.output)
        return LoadResult.of(self._versions.version(published_version))

    def commit(self, counts: LoadCounts, **notes: Any) -> LoadResult:
        """Commit the draft catalog to the database, if there is one, and then to the output location."""
        if self.database:
            self.database.publish_changes(
                self.database_rows, self.draft.catalog(), self._load_id, counts
            )
        return self._publish(counts, **notes)

    def _publish(self, counts: LoadCounts, **notes: Any) -> LoadResult:
        if self._load_id is not None:
            notes["loads"] = {
                **self.draft.notes.get("loads", {}),
                self._load_id: self.draft.number,
            }
        version = self.draft.commit(counts=counts._asdict(), **notes)
        register_latest_version(self._spark, self.output)
        _log.info("Published version %d at %s: %s", version.number, self.output, counts)
        return LoadResult(version, counts)


def compute_input_digest(policy_name: str, *input_dfs: DataFrame) -> str:
    """Return an idempotency key for a load, derived from its policy and input rows and independent of row order."""
    tasks = (
        df.agg(F.count("*"), exact_sum(F.xxhash64(*df.columns))).first
        for df in input_dfs
    )
    fingerprints = [
        tuple(row) for row in run_concurrently(input_dfs[0].sparkSession, *tasks)
    ]
    return hashlib.sha256(f"{policy_name} {fingerprints}".encode()).hexdigest()
