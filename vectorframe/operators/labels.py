"""Class labels from a numeric target.

The threshold rule: a first target of at least ``threshold`` (0.5 by default)
is positive, so exactly 0.5 is positive; below it is negative; a missing
first target or NaN is in neither class.  NaN needs its own test because in
Spark SQL ``NaN >= 0.5`` is true.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import col, first_element, vector_append


def is_positive(value, threshold: float = 0.5) -> Column:
    v = col(value)
    return v.isNotNull() & ~F.isnan(v) & (v >= threshold)


def is_negative(value, threshold: float = 0.5) -> Column:
    v = col(value)
    return v.isNotNull() & ~F.isnan(v) & (v < threshold)


def class_flag(value, threshold: float = 0.5) -> Column:
    """1.0 for positive, 0.0 for negative, null for neither."""
    return F.when(is_positive(value, threshold), F.lit(1.0)).when(is_negative(value, threshold), F.lit(0.0))


def positive_rows(readings: DataFrame, threshold: float = 0.5) -> DataFrame:
    return readings.filter(is_positive(first_element("targets"), threshold))


def negative_rows(readings: DataFrame, threshold: float = 0.5) -> DataFrame:
    return readings.filter(is_negative(first_element("targets"), threshold))


def labeled_points(readings: DataFrame, id_col: str = "day_id") -> DataFrame:
    """Raw features with the first target as label (null for null or empty targets)."""
    return readings.select(id_col, "split", first_element("targets").alias("label"), "features")


def class_flag_vectors(prepared: DataFrame, id_col: str = "day_id", threshold: float = 0.5) -> DataFrame:
    """Prepared features with the class flag appended; rows of neither class left out."""
    flag = class_flag("label", threshold)
    return prepared.filter(flag.isNotNull()).select(id_col, vector_append("features", flag).alias("vector"))


def binarized_points(prepared: DataFrame, id_col: str = "day_id", threshold: float = 0.5) -> DataFrame:
    flag = class_flag("label", threshold)
    return prepared.filter(flag.isNotNull()).select(id_col, flag.alias("label"), "features")


def target_class_counts(readings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """positive, negative and neither counts per split."""
    t = first_element("targets")
    pos, neg = is_positive(t, threshold), is_negative(t, threshold)
    return readings.groupBy("split").agg(
        F.count_if(pos).alias("positive"),
        F.count_if(neg).alias("negative"),
        F.count_if(~pos & ~neg).alias("neither"),
    )
