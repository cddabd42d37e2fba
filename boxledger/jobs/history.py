"""Diff two versions of a published catalog.

Data directories are immutable, so any directory referenced by both versions is skipped. After loads and corrections of
an `IndexedCatalog`, the cost of a diff is therefore proportional to the id ranges they touched, regardless of the
number of intermediate versions. The diff requires unique primary keys, which every validated version guarantees.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import union_all
from boxledger.schema import TABLES, Table
from boxledger.sinks.change_script import write_change_script
from boxledger.sinks.versions import Version

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


class Revision(NamedTuple):
    """A pair of versions from the same location to compare."""

    before: Version
    after: Version

    def changed_rows(self, table: Table) -> DataFrame:
        """Return (row_id, action, old, new) for each changed row. `old` is null for inserts and `new` for deletes."""

        def read_side(alias: str, version: Version, other: Version) -> DataFrame:
            row_struct = F.struct(*table.columns).alias(alias)
            return version.read_unshared(table, other).select(
                F.col(table.key).alias("row_id"), row_struct
            )

        joined_df = read_side("old", self.before, self.after).join(
            read_side("new", self.after, self.before), "row_id", "full"
        )
        action = (
            F.when(F.isnull("old"), INSERTED)
            .when(F.isnull("new"), DELETED)
            .otherwise(UPDATED)
        )
        return joined_df.where("old IS DISTINCT FROM new").select(
            "row_id", action.alias("action"), "old", "new"
        )

    def deleted(self) -> Catalog:
        """Return the deleted rows with their values before deletion."""
        return Catalog.build(
            lambda table: self.changed_rows(table)
            .where(F.col("action") == DELETED)
            .select("old.*")
        )

    def touched_images(self) -> DataFrame:
        """Return the image_id of each image that was inserted, updated or deleted, or whose split or boxes changed."""
        image_id = F.explode(
            F.array_compact(F.array("old.image_id", "new.image_id"))
        ).alias("image_id")
        change_dfs = (
            self.changed_rows(table) for table in TABLES if "image_id" in table.columns
        )
        return union_all(df.select(image_id) for df in change_dfs).distinct()

    def feed(self) -> DataFrame:
        """Return the change feed of all tables as (table_name, row_id, action, changed_columns).

        `changed_columns` is comma-separated and only set for updates.
        """

        def build_table_feed(table: Table) -> DataFrame:
            changed_names = (
                F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name)
                for name in table.columns
            )
            changed_cols = F.when(
                F.col("action") == UPDATED, F.concat_ws(",", *changed_names)
            ).alias("changed_columns")
            return self.changed_rows(table).select(
                F.lit(table.name).alias("table_name"), "row_id", "action", changed_cols
            )

        return union_all(map(build_table_feed, TABLES))

    def export(self, output: str) -> str:
        """Write a SQL script that migrates a database from `before` to `after`, and return its directory."""
        changes = {table: self.changed_rows(table) for table in TABLES}
        return write_change_script(
            changes, output, f"changes-{self.before.number}-{self.after.number}"
        )
