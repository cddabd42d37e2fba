"""Predict an image's class from the position of its largest box, to measure label leakage through framing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.functions.geometry import box_area, has_valid_image_size, is_valid_box
from boxledger.schema import CORNER_COLUMNS, SIZE_COLUMNS, TEST, TRAIN
from boxledger.workspace import materialize

# Maximum number of class centroids to broadcast per pass.
CENTROIDS_PER_PASS = 50_000

_DISTANCES_PER_BATCH = 250_000
_NEAREST_TYPE = "STRUCT<distance: DOUBLE, breed_id: BIGINT>"


def predict_breed_from_geometry(
    catalog: Catalog, centroids_per_pass: int = CENTROIDS_PER_PASS
) -> DataFrame:
    """Predict each test image's class by nearest centroid, using the normalized corners of its largest box.

    Centroids are the per-class means of the train images. If there are more than `centroids_per_pass`, they are
    broadcast in several passes and the nearest across all passes is kept.
    """
    relative_corners = (
        f"box.{name} / {size_column} AS {name}"
        for name, size_column in zip(CORNER_COLUMNS, SIZE_COLUMNS * 2)
    )
    features = materialize(
        catalog.boxes.where(is_valid_box())
        .groupBy("image_id")
        .agg(F.min(F.struct(-box_area(), "bbox_id", *CORNER_COLUMNS)).alias("box"))
        .join(catalog.images.where(has_valid_image_size()), "image_id")
        .join(catalog.splits, "image_id")
        .selectExpr("image_id", "breed_id", "split", *relative_corners)
    )
    train, test = (features.where(F.col("split") == name) for name in (TRAIN, TEST))
    centroids = train.groupBy("breed_id").agg(
        *(F.avg(name).alias(name) for name in CORNER_COLUMNS)
    )

    test = test.withColumn("nearest", F.lit(None).cast(_NEAREST_TYPE))
    for index, page in enumerate(
        _iter_pages(centroids, "breed_id", centroids_per_pass)
    ):
        nearest = F.least("nearest", _nearest_centroid(catalog.spark, page))
        test = (materialize(test) if index else test).withColumn("nearest", nearest)
    return test.select(
        "image_id", "breed_id", F.col("nearest.breed_id").alias("predicted_breed_id")
    )


def _iter_pages(df: DataFrame, key: str, page_size: int) -> Iterator[pa.Table]:
    """Yield Arrow tables of at most `page_size` rows, using keyset pagination on the unique column `key`."""
    remaining = df
    while (page := remaining.orderBy(key).limit(page_size).toArrow()).num_rows:
        yield page
        if page.num_rows < page_size:
            return
        remaining = df.where(F.col(key) > page[key][-1].as_py())


def _nearest_centroid(spark: SparkSession, centroids: pa.Table) -> Column:
    """Return (squared distance, breed_id) for the centroid nearest to the row's corners; ties go to the first."""
    model = (
        centroids["breed_id"].to_numpy(),
        [centroids[name].to_numpy() for name in CORNER_COLUMNS],
    )
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(_NEAREST_TYPE)
    def find_nearest(*corners: pa.Array) -> pa.Array:
        breed_ids, centroid_coords = broadcast_model.value
        coords = [corner.to_numpy() for corner in corners]
        distances = np.empty(len(coords[0]))
        nearest_ids = np.empty(len(coords[0]), dtype=np.int64)
        batch_size = max(1, _DISTANCES_PER_BATCH // len(breed_ids))
        for start in range(0, len(distances), batch_size):
            batch = slice(start, start + batch_size)
            sq_distances = sum(
                (coord[batch, None] - center) ** 2
                for coord, center in zip(coords, centroid_coords)
            )
            distances[batch], nearest_ids[batch] = (
                sq_distances.min(axis=1),
                breed_ids[sq_distances.argmin(axis=1)],
            )
        return pa.StructArray.from_arrays(
            [distances, nearest_ids], ["distance", "breed_id"]
        )

    return find_nearest(*CORNER_COLUMNS)
