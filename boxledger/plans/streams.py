"""Streaming plans that process all available input and stop. A rerun with the same `output` reads only new data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boxledger.jobs.indexed_catalog import IndexedCatalog
from boxledger.operators.reports import build_image_overview
from boxledger.sinks.path_index import PathIndex
from boxledger.sources.tables import read_catalog, read_table, stream_table
from boxledger.streaming import files, lag, lists, refresh
from boxledger.workspace import resolve_output_location


def stream_split_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert split assignments from list entries, handling late, duplicate and out-of-order rows."""
    output = resolve_output_location(spark, output, "split-upserts")
    entry_stream = stream_table(spark, data_dir, "list_entries")
    lists.start_split_upserts(
        entry_stream, read_catalog(spark, data_dir), output
    ).awaitTermination()
    return lists.read_split_assignments(spark, output)


def stream_new_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each listed image that is missing from the catalog exactly once."""
    output = resolve_output_location(spark, output, "new-images")
    entry_stream = stream_table(spark, data_dir, "list_entries")
    index = _get_path_index(spark, data_dir)
    lists.start_new_images(
        entry_stream, read_catalog(spark, data_dir), output, index=index
    ).awaitTermination()
    return lists.read_new_images(spark, output)


def stream_shard_completeness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track whether each list shard is complete according to its manifest."""
    output = resolve_output_location(spark, output, "shard-completeness")
    lists.start_shard_completeness(
        stream_table(spark, data_dir, "list_entries"), output
    ).awaitTermination()
    return lists.read_shard_completeness(
        spark, output, read_table(spark, data_dir, "load_manifests")
    )


def stream_annotation_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each stored image's size and boxes as annotation files arrive."""
    output = resolve_output_location(spark, output, "annotation-load")
    file_stream = stream_table(spark, data_dir, "annotation_files")
    index = _get_path_index(spark, data_dir)
    files.start_annotation_load(
        file_stream, read_table(spark, data_dir, "images"), output, index=index
    ).awaitTermination()
    return files.read_image_annotations(spark, output).drop("boxes")


def stream_annotation_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish sizes and boxes from incoming annotation files to the catalog, and return its image overview."""
    output = resolve_output_location(spark, output, "catalog")
    file_stream = stream_table(spark, data_dir, "annotation_files")
    read_current_files = partial(read_table, data_dir=data_dir, name="annotation_files")
    refresh.start_annotation_refresh(
        file_stream, read_current_files, output, read_catalog(spark, data_dir)
    ).awaitTermination()
    return build_image_overview(read_catalog(spark, output))


def stream_annotation_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming files, malformed files and boxes per day and class folder."""
    output = resolve_output_location(spark, output, "annotation-arrivals")
    files.start_annotation_arrivals(
        stream_table(spark, data_dir, "annotation_files"), output
    ).awaitTermination()
    return files.read_annotation_arrivals(spark, output)


def stream_annotation_lag(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report which entries have an annotation file within one day of being listed."""
    output = resolve_output_location(spark, output, "annotation-lag")
    entry_stream, file_stream = (
        stream_table(spark, data_dir, name)
        for name in ("list_entries", "annotation_files")
    )
    lag.start_annotation_lag(entry_stream, file_stream, output).awaitTermination()
    return lag.read_annotation_lag(spark, output)


def _get_path_index(spark: SparkSession, data_dir: str) -> PathIndex | None:
    indexed_catalog = IndexedCatalog.at(spark, data_dir)
    return indexed_catalog.paths if indexed_catalog else None
