"""Manage intermediate tables and default outputs in the shared folder set by `spark.checkpoint.dir`.

Results reused by several steps are materialized there as Parquet rather than cached. They survive executor loss, and
Spark gets accurate size statistics for choosing between a broadcast join and a shuffle join with skew handling.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boxledger.filesystem import HadoopDirectory
from boxledger.session import is_single_process

_lock = threading.RLock()
_intermediate_folders: dict[str, str] = {}
# The (parent folder, name) of each table written by `materialize`. `release` can only delete tables tracked here.
_materialized_paths: WeakKeyDictionary[DataFrame, list[tuple[str, str]]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only a single-process session falls back to a temporary folder."""
    with _lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        if folder:
            return folder.rstrip("/")
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="boxledger-"))
        return spark.sparkContext.getCheckpointDir()


def resolve_output_location(
    spark: SparkSession, output: str | None, prefix: str
) -> str:
    """Return `output` if given, otherwise a new unique path in the shared folder."""
    return (
        output
        or f"{get_shared_folder(spark)}/boxledger-output/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. The files remain until `release` is called or the application ends."""
    spark = rows.sparkSession
    folder = _get_intermediate_folder(spark)
    name = uuid.uuid4().hex
    rows.write.parquet(f"{folder}/{name}")
    materialized = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
    with _lock:
        _materialized_paths[materialized] = [(folder, name)]
    return materialized


def transfer_materialized(rows: DataFrame, *sources: DataFrame) -> DataFrame:
    """Transfer ownership of materialized `sources` to the derived `rows`, so that releasing `rows` deletes them."""
    with _lock:
        _materialized_paths[rows] = [
            path for df in sources for path in _materialized_paths.pop(df, [])
        ]
    return rows


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read again. Other DataFrames are ignored."""
    for rows in dfs:
        with _lock:
            paths = _materialized_paths.pop(rows, [])
        for folder, name in paths:
            HadoopDirectory(rows.sparkSession, folder).remove(name)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, row_count=F.count("*"))
    return materialized, metrics["row_count"]


def _get_intermediate_folder(spark: SparkSession) -> str:
    with _lock:
        shared_folder = get_shared_folder(spark)
        if shared_folder not in _intermediate_folders:
            name = f"boxledger-intermediate-{uuid.uuid4().hex}"
            HadoopDirectory(spark, shared_folder).create_temporary(name)
            _intermediate_folders[shared_folder] = f"{shared_folder}/{name}"
        return _intermediate_folders[shared_folder]
