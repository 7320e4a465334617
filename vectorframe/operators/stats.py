"""Column statistics of vector tables.

Narrow vectors (the readings, 11 wide) are summarised with one aggregate
expression per position in a single pass, then turned into one row per
position.  That keeps the scan inside whole-stage code generation and ships
only partial aggregates through the shuffle: a map-side combine per group,
however hot a group (a meter, a split) is.  Wide vectors (784 pixels) are
exploded to ``(pos, x)`` instead, so the plan holds six aggregates rather than
thousands; partial aggregation again bounds the shuffle to one row per
position and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import col
from .validity import READING_WIDTH

STAT_NAMES = ["n", "mean", "variance", "min", "max", "nonzeros", "norm_l1", "norm_l2"]


def _unpivot_positions(df: DataFrame, keys: list[str], width: int, names: list[str]) -> DataFrame:
    """Columns ``{name}_{j}`` become rows ``(keys..., pos, name...)``."""
    rows = F.array(
        *[
            F.struct(F.lit(j).alias("pos"), *[F.col(f"{nm}_{j}").alias(nm) for nm in names])
            for j in range(width)
        ]
    )
    return df.select(*keys, F.inline(rows))


def _stats_of(x: Column, j: int, which: list[str]) -> list[Column]:
    exprs = {
        "n": lambda: F.count(x),
        "mean": lambda: F.avg(x),
        "variance": lambda: F.coalesce(F.var_samp(x), F.lit(0.0)),
        "min": lambda: F.min(x),
        "max": lambda: F.max(x),
        "nonzeros": lambda: F.count_if(x != 0),
        "norm_l1": lambda: F.sum(F.abs(x)),
        "norm_l2": lambda: F.sqrt(F.sum(x * x)),
        "max_abs": lambda: F.max(F.abs(x)),
    }
    return [exprs[nm]().alias(f"{nm}_{j}") for nm in which]


def per_position(df: DataFrame, keys: list[str], features="features", width: int = READING_WIDTH,
                 which: list[str] = STAT_NAMES) -> DataFrame:
    """Statistics ``which`` of every position of a fixed-width vector column,
    grouped by ``keys``: one row per (keys, pos)."""
    v = col(features)
    aggs = [e for j in range(width) for e in _stats_of(v[j], j, which)]
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return _unpivot_positions(grouped, keys, width, which)


def column_max_abs(valid: DataFrame, width: int = READING_WIDTH, by: list[str] = ["split"]) -> DataFrame:
    """Largest absolute value per position: (by..., pos, max_abs)."""
    return per_position(valid, by, "features", width, ["max_abs"])


def column_stats(valid: DataFrame, width: int = READING_WIDTH, by: list[str] = ["split"]) -> DataFrame:
    """count, mean, sample variance (0 for one value), min, max, non-zeros,
    L1 and L2 norm per position."""
    out = per_position(valid, by, "features", width, STAT_NAMES)
    return out.withColumn("n", F.col("n").cast("bigint")).withColumn("nonzeros", F.col("nonzeros").cast("bigint"))


def exploded_stats(df: DataFrame, values, which: list[str], by: list[str] = []) -> DataFrame:
    """Per-position statistics of a wide vector column by exploding it."""
    exploded = df.select(*by, F.posexplode(col(values)).alias("pos", "x"))
    x = F.col("x")
    aggs = [e.alias(nm) for nm, e in zip(which, [_stats_of(x, 0, [nm])[0] for nm in which])]
    return exploded.groupBy(*by, "pos").agg(*aggs)


def pixel_column_stats(valid_train_images: DataFrame) -> DataFrame:
    """Per pixel position over ``pixels / 255``: n, mean, variance, min, max, non-zeros."""
    scaled = valid_train_images.select(F.transform("pixels", lambda p: p / F.lit(255.0)).alias("x"))
    out = exploded_stats(scaled, "x", ["n", "mean", "variance", "min", "max", "nonzeros"])
    return out.select(
        F.col("pos").cast("int").alias("pos"),
        F.col("n").cast("bigint").alias("n"),
        "mean", "variance", "min", "max",
        F.col("nonzeros").cast("bigint").alias("nonzeros"),
    )


def approx_column_quantiles(valid: DataFrame, width: int = READING_WIDTH, by: list[str] = ["split"],
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per position.  Each quantile is a value of the
    column whose rank lies within ``n / accuracy`` of the exact rank; the
    sketches merge map-side, so the shuffle carries one sketch per task and
    group."""
    v = F.col("features")
    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(width):
        aggs.append(F.percentile_approx(v[j], [0.25, 0.5, 0.75], accuracy).alias(f"q_{j}"))
    grouped = valid.groupBy(*by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(j).alias("pos"), F.col(f"q_{j}").alias("q")) for j in range(width)])
    return grouped.select(*by, "n", F.inline(rows)).select(
        *by,
        "pos",
        F.col("n").cast("bigint").alias("n"),
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def matrix_shape(readings: DataFrame) -> DataFrame:
    """Rows, null vectors and the range of widths per split."""
    _width = F.when(F.col("features").isNotNull(), F.size("features"))
    return readings.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("features").isNull()).alias("n_null"),
        F.min(_width).cast("int").alias("min_width"),
        F.max(_width).cast("int").alias("max_width"),
    )
