"""The catalog: four DataFrames holding classes, images, split assignments and bounding boxes."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from boxledger.frames import empty_frame
from boxledger.schema import TABLES, Table


class Catalog(NamedTuple):
    """A snapshot of the four tables, in `schema.TABLES` order."""

    breeds: DataFrame
    images: DataFrame
    splits: DataFrame
    boxes: DataFrame

    @classmethod
    def build(cls, df_factory: Callable[[Table], DataFrame]) -> Catalog:
        """Build a catalog by calling `df_factory` for each table."""
        return cls(*(df_factory(table) for table in TABLES))

    @classmethod
    def empty(cls, spark: SparkSession) -> Catalog:
        return cls.build(lambda table: empty_frame(spark, table.schema))

    @property
    def spark(self) -> SparkSession:
        return self.breeds.sparkSession

    def tables(self) -> dict[Table, DataFrame]:
        """Map each table definition to its DataFrame, parent tables first."""
        return dict(zip(TABLES, self))

    def named(self) -> dict[str, DataFrame]:
        """Map each table name to its DataFrame, selecting only the declared columns."""
        return {
            table.name: df.select(*table.columns) for table, df in self.tables().items()
        }
