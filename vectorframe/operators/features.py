"""Feature preparation: max-abs scaling, cluster ids, sphere embedding.

For a row with ``d`` features ``x`` in set S (train or use):

1. ``s[j] = x[j] / M[j]``, ``M[j]`` the largest ``|x[j]|`` in S (0 where ``M[j] = 0``);
2. ``c`` = index of the nearest of the centres fitted on the train rows' ``s``;
3. ``z = [s, c]``, ``m = |z|``;
4. ``r = m / max m``, the maximum taken over both sets;
5. ``features = [z / m, r] / sqrt(1 + r^2)``, all zeros when ``m = 0``.

The last cell keeps each row's relative length, so two rows pointing the same
way but of different lengths stay apart on the unit sphere.  With
``fit_on='train'`` every statistic (the maxima and ``max m``) comes from the
train rows, so use rows are treated like future data.

The job has three barriers: the column maxima, the centres and the largest
length.  Each is a small aggregate collected once (at most ``2 x d``, ``k x d``
and 1 numbers) and passed on as a literal, so later stages never recompute
earlier ones and nothing that grows with the data reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.batches import in_blocks
from ..functions.vectors import (
    divide_by_scalar,
    divide_or_zero,
    double_array_literal,
    first_element,
    magnitude,
    sphere_project,
    vector_divide,
)
from . import cluster
from .validity import READING_WIDTH, valid_readings

# Vectors wider than this are summarised by exploding them to (pos, value).
WIDE = 64


def collect_maxima(valid: DataFrame, width: int, by_split: bool = True) -> dict[str, list[float]]:
    """``{split: [M_0 .. M_{d-1}]}`` (or ``{'*': ...}`` over all rows).

    Narrow vectors get one aggregate per position; wide ones are exploded to
    ``(pos, x)`` so that the plan stays small.  Either way the shuffle carries
    partial maxima only."""
    keys = ["split"] if by_split else []
    v = F.col("features")
    if width <= WIDE:
        aggs = F.array(*[F.max(F.abs(v[j])) for j in range(width)]).alias("m")
        rows = (valid.groupBy(*keys).agg(aggs) if keys else valid.agg(aggs)).collect()
        return {(r["split"] if by_split else "*"): [float(x) for x in r["m"]] for r in rows if r["m"] is not None}
    cells = valid.select(*keys, F.posexplode(v).alias("pos", "x"))
    per_pos = cells.groupBy(*keys, "pos").agg(F.max(F.abs("x")).alias("x"))
    out: dict[str, list[float]] = {}
    for r in per_pos.collect():
        out.setdefault(r["split"] if by_split else "*", [0.0] * width)[r["pos"]] = float(r["x"])
    return out


def _divisor(maxima: dict[str, list[float]], split_col: Column) -> Column:
    if list(maxima) == ["*"]:
        return double_array_literal(maxima["*"])
    expr = None
    for split, m in maxima.items():
        expr = (F.when(split_col == split, double_array_literal(m)) if expr is None
                else expr.when(split_col == split, double_array_literal(m)))
    return expr


def _scaled_elements(maxima: dict[str, list[float]], split_col: Column) -> list[Column]:
    """Unrolled ``x[j] / M[j]`` (0 where ``M[j] = 0``) with the row's split's maxima."""
    width = len(next(iter(maxima.values())))
    x = F.col("features")
    out = []
    for j in range(width):
        if list(maxima) == ["*"]:
            out.append(divide_or_zero(x[j], maxima["*"][j]))
            continue
        e = None
        for split, m in maxima.items():
            term = divide_or_zero(x[j], m[j])
            e = F.when(split_col == split, term) if e is None else e.when(split_col == split, term)
        out.append(e)
    return out


def scale_columns(valid: DataFrame, maxima: dict[str, list[float]], out: str = "s") -> DataFrame:
    """Divide each position by the split's (or the common) maxima; 0 where a maximum is 0."""
    width = len(next(iter(maxima.values())))
    if width <= WIDE:
        names = [f"_x{j}" for j in range(width)]
        staged = valid.select("*", *[e.alias(n) for e, n in zip(_scaled_elements(maxima, F.col("split")), names)])
        return staged.withColumn(out, F.array(*[F.col(n) for n in names])).drop(*names)
    return valid.withColumn(out, vector_divide(F.col("features"), _divisor(maxima, F.col("split"))))


def max_abs_scale(valid: DataFrame, width: int = READING_WIDTH) -> DataFrame:
    """``valid`` with ``scaled``: features divided by their own split's column maxima."""
    return scale_columns(valid, collect_maxima(valid, width), "scaled")


def relative_magnitude(valid: DataFrame, vector: str = "features") -> DataFrame:
    """``m = |v|`` and ``r = m / max m`` over all of ``valid`` (0 when ``max m = 0``)."""
    with_m = valid.withColumn("m", magnitude(F.col(vector)))
    max_m = with_m.agg(F.max("m")).collect()[0][0] or 0.0
    return with_m.withColumn("r", _relative(F.col("m"), max_m))


def _relative(m: Column, max_m: float) -> Column:
    if max_m == 0:
        return F.lit(0.0)
    return m / F.lit(float(max_m))


def sphere_embed(valid: DataFrame, vector: str = "features") -> DataFrame:
    """``embedded = [z / |z|, r] / sqrt(1 + r^2)`` with ``r`` relative to the largest length."""
    rel = relative_magnitude(valid, vector)
    return rel.withColumn("embedded", sphere_project(F.col(vector), F.col("r")))


def l2_normalize_rows(valid: DataFrame) -> DataFrame:
    return valid.withColumn("unit", divide_by_scalar(F.col("features"), magnitude(F.col("features"))))


@dataclass
class PreparedModel:
    """Everything needed to prepare a row: maxima per split, centres, largest length."""

    maxima: dict[str, list[float]]
    centres: list[list[float]]
    max_m: float


def fit_preparation(valid: DataFrame, id_col: str = "day_id", width: int = READING_WIDTH, k: int = 2,
                    fit_on: str = "each", max_rounds: int = 20) -> PreparedModel:
    """Fit the three small statistics of the preparation on ``valid`` rows."""
    if fit_on not in ("each", "train"):
        raise ValueError("fit_on must be 'each' or 'train'")
    train = valid.filter(F.col("split") == "train")
    maxima = collect_maxima(valid if fit_on == "each" else train, width, by_split=fit_on == "each")
    if fit_on == "train":
        if "*" not in maxima:
            raise ValueError("no valid train row")
    elif "train" not in maxima:
        raise ValueError("no valid train row")
    points = scale_columns(train.select(id_col, "split", "features"), maxima).select(id_col, "s")
    centres = cluster.kmeans_fit(points, k, id_col, "s", max_rounds)
    scope = valid if fit_on == "each" else train
    max_m = _max_length(scope.select("split", "features"), maxima, centres)
    return PreparedModel(maxima, centres, max_m)


def _kernel(model: PreparedModel, finish: bool):
    """Arrow batch function over (..., features, split): each row's prepared vector, or
    only the length |z| without ``finish``.  Sums run position by position, left to
    right, so results don't depend on how rows are batched."""
    width = len(next(iter(model.maxima.values())))
    splits = {split: np.array(m) for split, m in model.maxima.items()}
    centres = np.array(model.centres)

    def run(batches):
        for batch in in_blocks(batches, width):
            *kept, features, split = batch.columns
            x = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            s = np.zeros((width + 1, len(x)))
            for name, most in splits.items():
                own = np.ones(len(x), bool) if name == "*" else np.array([v == name for v in split.to_pylist()], bool)
                for j in np.flatnonzero(most):
                    s[j, own] = x[own, j] / most[j]
            nearest = np.full(len(x), np.inf)
            for i, centre in enumerate(centres):
                apart = np.zeros(len(x))
                for j in range(width):
                    apart += (s[j] - centre[j]) * (s[j] - centre[j])
                s[width, apart < nearest] = i
                nearest = np.minimum(nearest, apart)
            m = np.zeros(len(x))
            for z in s:
                m += z * z
            m = np.sqrt(m)
            if not finish:
                yield pa.RecordBatch.from_arrays([pa.array([m.max(initial=0.0)])], ["m"])
                continue
            r = m / model.max_m if model.max_m else np.zeros(len(x))
            q = np.sqrt(1.0 + r * r)
            cells = np.zeros((len(x), width + 2))
            some = m > 0
            cells[some, :-1] = (s[:, some] / m[some] / q[some]).T
            cells[some, -1] = r[some] / q[some]
            ends = np.arange(len(x) + 1, dtype=np.int32) * (width + 2)
            vectors = pa.ListArray.from_arrays(pa.array(ends), pa.array(cells.ravel()))
            yield pa.RecordBatch.from_arrays([*kept, vectors], [*batch.schema.names[:-2], "features"])

    return run


def apply_preparation(valid: DataFrame, model: PreparedModel, id_col: str = "day_id",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, split, label, features, *keep) for every valid row, using fitted
    statistics only: a narrow, per-row step that needs no shuffle."""
    rows = valid.select(id_col, "split", first_element("targets").alias("label"), *keep, "features", F.col("split").alias("_split"))
    kept = [f for f in rows.schema if f.name not in ("features", "_split")]
    vectors = T.StructField("features", T.ArrayType(T.DoubleType(), False))
    return rows.mapInArrow(_kernel(model, True), T.StructType([*kept, vectors])).select(id_col, "split", "label", "features", *keep)


def _max_length(rows: DataFrame, maxima: dict[str, list[float]], centres: list[list[float]]) -> float:
    lengths = rows.select("features", "split").mapInArrow(_kernel(PreparedModel(maxima, centres, 0.0), False), "m double")
    return float(lengths.agg(F.max("m")).collect()[0][0] or 0.0)


def prepare_features(readings: DataFrame, id_col: str = "day_id", width: int = READING_WIDTH, k: int = 2,
                     fit_on: str = "each", max_rounds: int = 20, keep: tuple[str, ...] = (),
                     model: PreparedModel | None = None) -> DataFrame:
    """Labelled unit-length feature vectors (width + 2) for the valid rows of both sets.
    ``model`` has the statistics if they are fitted already."""
    valid = valid_readings(readings, width)
    model = model or fit_preparation(valid, id_col, width, k, fit_on, max_rounds)
    return apply_preparation(valid, model, id_col, keep)


def scaled_with_clusters(readings: DataFrame, id_col: str = "day_id", width: int = READING_WIDTH,
                         k: int = 2, max_rounds: int = 20) -> tuple[DataFrame, list[list[float]]]:
    """Valid rows with ``s`` (scaled by their own split) and ``cluster``, and the centres."""
    valid = valid_readings(readings, width)
    maxima = collect_maxima(valid, width)
    if "train" not in maxima:
        raise ValueError("no valid train row")
    scaled = scale_columns(valid, maxima)
    points = scaled.filter(F.col("split") == "train").select(id_col, "s")
    centres = cluster.kmeans_fit(points, k, id_col, "s", max_rounds)
    return cluster.kmeans_assign(scaled, centres, "s"), centres

