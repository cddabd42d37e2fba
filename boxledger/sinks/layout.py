"""Write partitioned, sorted or bucketed copies of the catalog to speed up common lookups and joins without indexes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.frames import get_shuffle_partitions
from boxledger.schema import IMAGES, TABLES, Table
from boxledger.session import run_concurrently


def write_lookup_layout(catalog: Catalog, location: str) -> Catalog:
    """Write the catalog to a new location in a layout optimized for data skipping, and read it back.

    Images are partitioned by breed_id and split rows by split. Boxes are sorted by image_id across files, so lookups
    can skip row groups using min/max statistics. Range partitioning uses the primary key as its last column, so a
    skewed class or image is spread across tasks in proportion to its size.
    """
    writers = (
        catalog.breeds.write,
        _range_partition_and_sort(
            catalog.images, "breed_id", "image_id"
        ).write.partitionBy("breed_id"),
        catalog.splits.write.partitionBy("split"),
        _range_partition_and_sort(catalog.boxes, "image_id", "bbox_id").write,
    )
    paths = {table: f"{location}/{table.name}.parquet" for table in TABLES}
    run_concurrently(
        catalog.spark,
        *(
            partial(writer.parquet, path)
            for writer, path in zip(writers, paths.values())
        ),
    )
    return Catalog.build(
        lambda table: catalog.spark.read.schema(table.schema)
        .parquet(paths[table])
        .select(*table.columns)
    )


def write_bucketed_tables(
    catalog: Catalog, location: str, prefix: str, num_buckets: int
) -> Catalog:
    """Save the catalog as new Spark SQL tables named `<prefix><table>`, and return a catalog backed by them.

    Images, split rows and boxes are all bucketed and sorted by image_id. This costs one shuffle per table at write time
    and avoids it in every report that later joins them. Reports read each bucket in a single task, so this layout suits
    catalogs where no image has enough boxes to skew a bucket. The prefix may include a database, as in `photos.`.
    """

    def save_table(table: Table, df: DataFrame) -> DataFrame:
        writer = df.write
        if IMAGES.key in table.columns:
            # Rebalancing colocates each bucket's rows, but splits a bucket skewed by one image across several tasks.
            bucket = F.pmod(F.hash(IMAGES.key), F.lit(num_buckets))
            rebalanced_df = (
                df.withColumn("bucket", bucket)
                .hint("rebalance", "bucket")
                .drop("bucket")
            )
            writer = rebalanced_df.write.bucketBy(num_buckets, IMAGES.key).sortBy(
                IMAGES.key
            )
        writer.saveAsTable(
            prefix + table.name,
            format="parquet",
            path=f"{location}/{table.name}.parquet",
        )
        return catalog.spark.table(prefix + table.name)

    return Catalog(
        *run_concurrently(
            catalog.spark,
            *(partial(save_table, *item) for item in catalog.tables().items()),
        )
    )


def _range_partition_and_sort(df: DataFrame, *columns: str) -> DataFrame:
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *columns
    ).sortWithinPartitions(*columns)
