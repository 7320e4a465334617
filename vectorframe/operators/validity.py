"""Which rows the preparation and classification jobs can take, and why not.

A reading is valid when its feature vector is present, has the expected
width, and every element is a finite number.  An image is valid when it has
784 pixel values, each an integer from 0 to 255.  The reason columns name the
first rule a row breaks, so that quarantined rows say why they were set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import INF, col

READING_WIDTH = 11
IMAGE_PIXELS = 784


def feature_problem(features="features", width: int = READING_WIDTH) -> Column:
    """'null_features', 'width', 'null_element', 'not_finite' or null when valid."""
    v = col(features)
    return (
        F.when(v.isNull(), F.lit("null_features"))
        .when(F.size(v) != width, F.lit("width"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == INF)), F.lit("not_finite"))
    )


def pixel_problem(pixels="pixels", n_pixels: int = IMAGE_PIXELS) -> Column:
    """'null_pixels', 'width', 'range' or null when the image is valid."""
    p = col(pixels)
    return (
        F.when(p.isNull(), F.lit("null_pixels"))
        .when(F.size(p) != n_pixels, F.lit("width"))
        .when(F.exists(p, lambda x: x.isNull() | (x < 0) | (x > 255)), F.lit("range"))
    )


def valid_readings(readings: DataFrame, width: int = READING_WIDTH) -> DataFrame:
    """Rows whose features are valid.  The check stays one higher-order
    function: it keeps the generated code of the fused scan, filter and
    preparation small enough for the JIT compiler."""
    return readings.filter(feature_problem("features", width).isNull())


def valid_images(images: DataFrame) -> DataFrame:
    return images.filter(pixel_problem("pixels").isNull())


def reading_problems(readings: DataFrame, id_col: str = "day_id", width: int = READING_WIDTH) -> DataFrame:
    """One row per invalid reading: ``id_col``, split, reason."""
    return (
        readings.select(id_col, "split", feature_problem("features", width).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def require_valid_train(readings: DataFrame, width: int = READING_WIDTH) -> Column:
    """A boolean column that raises at run time unless some train reading is
    valid.  It is evaluated as one small aggregate."""
    return F.count_if(
        (F.col("split") == "train") & feature_problem("features", width).isNull()
    )


def validate_load_days(readings: DataFrame, width: int = READING_WIDTH) -> DataFrame:
    """Invalid readings with the reason; fails when no row, or no train row, is valid.

    The check is one small aggregate evaluated as a scalar subquery of the
    same plan, so the failure happens when the result is computed."""
    guard = readings.select(
        F.when(
            F.count_if(feature_problem("features", width).isNull()) == 0,
            F.raise_error(F.lit("no valid reading")),
        )
        .when(require_valid_train(readings, width) == 0, F.raise_error(F.lit("no valid train reading")))
        .otherwise(F.lit(True))
    ).scalar()
    return reading_problems(readings, "day_id", width).filter(guard)


def validate_digit_images(images: DataFrame) -> DataFrame:
    """Invalid images with the reason; copies are judged one by one."""
    return (
        images.select("image_id", "split", pixel_problem("pixels").alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
