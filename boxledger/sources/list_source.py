"""A Spark data source that reads one binary split list in parallel without a shuffle.

    spark.dataSource.register(SplitListSource)
    spark.read.format("split_list").load("lists/train_list.mat")

Slice offsets are computed during planning (see `list_slices`), and each task reads only its own byte ranges. An
unreadable list fails the query. Loads use `DecodedLists` instead, which accepts any number of lists and reports the
unreadable ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from boxledger.session import register_pickle_by_value
from boxledger.sources.folders import open_file
from boxledger.sources.list_slices import ROWS_PER_SLICE, ListReader, paired_rows

register_pickle_by_value(__name__)

_ROW_SCHEMA = pa.schema(
    {"pos": pa.int64(), "raw_path": pa.string(), "label": pa.int64()}
)
# Every task must decompress a compressed list in full, which quickly outweighs the gain from parallel decoding.
_COMPRESSED_FILE_TASKS = 4


class SplitListSource(DataSource):
    """Read a split list as (pos, raw_path, label) rows. The `rowsPerSlice` option sets how many rows a task decodes."""

    @classmethod
    def name(cls) -> str:
        return "split_list"

    def schema(self) -> StructType:
        return from_arrow_schema(_ROW_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SliceReader(
            self.options["path"], int(self.options.get("rowsPerSlice", ROWS_PER_SLICE))
        )


class _SliceReader(DataSourceReader):
    def __init__(self, location: str, rows_per_slice: int):
        self._location = location
        self._rows_per_slice = rows_per_slice

    def partitions(self) -> list[InputPartition]:
        with open_file(self._location) as file:
            reader = ListReader(file)
            slices = reader.slices(self._rows_per_slice)
        slices_per_task = (
            len(slices) // _COMPRESSED_FILE_TASKS + 1 if reader.is_compressed else 1
        )
        return [
            InputPartition(task_slices)
            for task_slices in batched(slices, slices_per_task)
        ] or [InputPartition(())]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with open_file(self._location) as file:
            reader = ListReader(file)
            for list_slice in partition.value:
                if rows := list(
                    paired_rows(*reader.load(list_slice), list_slice.first_row)
                ):
                    yield pa.record_batch(list(zip(*rows)), schema=_ROW_SCHEMA)
