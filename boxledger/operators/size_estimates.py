"""Estimate missing image sizes by regression on each image's maximum box coordinates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxledger.catalog import Catalog
from boxledger.functions.geometry import has_valid_image_size, is_valid_box
from boxledger.schema import SIZE_COLUMNS
from boxledger.workspace import materialize


def estimate_missing_sizes(catalog: Catalog) -> DataFrame:
    """Compute `width_estimate` and `height_estimate` for images with a null width or height.

    Only images whose valid boxes have a positive max(xmax) and max(ymax) are included. ln(width) and ln(height) are
    each regressed on ln(max(xmax)) and ln(max(ymax)) over the images with a valid size, counted in `training_images`.
    The estimates are null if the regression is underdetermined.
    """
    extents_df = materialize(
        catalog.boxes.where(is_valid_box())
        .groupBy("image_id")
        .agg(F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))
        .where("xmax > 0 AND ymax > 0")
        .join(catalog.images.select("image_id", *SIZE_COLUMNS), "image_id")
    )
    predictors = [F.ln("xmax"), F.ln("ymax")]
    targets = [F.ln(dimension) for dimension in SIZE_COLUMNS]
    predictions, training_count = _fit_least_squares(
        extents_df.where(has_valid_image_size()), predictors, targets
    )
    return extents_df.where("width IS NULL OR height IS NULL").select(
        "image_id",
        *(
            F.exp(log_size).alias(f"{dimension}_estimate")
            for dimension, log_size in zip(SIZE_COLUMNS, predictions)
        ),
        F.lit(training_count).cast("long").alias("training_images"),
    )


def _fit_least_squares(
    df: DataFrame, predictors: Sequence[Column], targets: Sequence[Column]
) -> tuple[list, int]:
    """Fit ordinary least squares in a single aggregation; return a prediction column per target and the row count."""
    variables = [*predictors, *targets]
    num_predictors = len(predictors)
    row_count, means, covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, variables)),
        F.array(
            *(
                F.array(*(F.covar_pop(predictor, variable) for variable in variables))
                for predictor in predictors
            )
        ),
    ).first()
    cov_xx, cov_xy = np.hsplit(np.array(covariances, dtype=float), [num_predictors])
    # Treat variance below this tolerance as floating-point error from constant or collinear predictors.
    rank_tolerance = 1e-13 * cov_xx.trace() + 1e-24
    if (
        row_count <= num_predictors
        or np.linalg.matrix_rank(cov_xx, tol=rank_tolerance) < num_predictors
    ):
        return [F.lit(None).cast("double") for _ in targets], row_count

    centered_predictors = [
        predictor - mean for predictor, mean in zip(predictors, means)
    ]
    slopes_by_target = np.linalg.solve(cov_xx, cov_xy).T.tolist()
    predictions = [
        sum(
            (value * slope for value, slope in zip(centered_predictors, slopes)),
            F.lit(mean),
        )
        for slopes, mean in zip(slopes_by_target, means[num_predictors:])
    ]
    return predictions, row_count
