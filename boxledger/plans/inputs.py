"""Shared plan helpers for reading the data directory and saving tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from boxledger.catalog import Catalog
from boxledger.operators.annotation_files import (
    select_annotation_root_files,
    match_files,
    read_annotations,
)
from boxledger.operators.entries import union_known_paths, to_entries
from boxledger.sinks.versions import save_table
from boxledger.sources.tables import read_catalog, read_staged_catalog, read_table
from boxledger.workspace import resolve_output_location


@dataclass
class DataFolder:
    """Lazy access to the tables in a data directory and the derived DataFrames used by several plans."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)

    @cached_property
    def catalog(self) -> Catalog:
        return read_catalog(self.spark, self.location)

    @cached_property
    def staged(self) -> Catalog:
        return read_staged_catalog(self.spark, self.location)

    @cached_property
    def entries(self) -> DataFrame:
        """The entries from the delivered train and test lists."""
        return to_entries(self.table("list_entries"))

    @cached_property
    def paths(self) -> DataFrame:
        """Every `relative_path` in the stored catalog or the list entries."""
        return union_known_paths(self.catalog.images, self.entries).select(
            "relative_path"
        )

    @cached_property
    def files(self) -> DataFrame:
        """The files under the annotation root directory."""
        return select_annotation_root_files(self.table("annotation_files"))

    @cached_property
    def matched_files(self) -> DataFrame:
        """The parsed contents of each stored image's annotation file."""
        return match_files(
            self.catalog.images,
            read_annotations(self.files.select("annotation_path", "xml_text")),
        )


def save_and_reload(df: DataFrame, name: str, output: str | None) -> DataFrame:
    """Save `df` as the table `name` and read it back."""
    return save_table(df, resolve_output_location(df.sparkSession, output, name), name)
