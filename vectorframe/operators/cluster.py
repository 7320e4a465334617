"""K-means clustering of scaled vectors.

``kmeans_fit`` runs Lloyd rounds as DataFrame aggregates from a fixed start
(the ``k`` points with the smallest row id), so that results do not depend on
partitioning or row order:

* each round assigns every point to its nearest centre (ties to the lower
  index) and moves each centre to the mean of its points, rounded to 9
  decimals so that the order of summation cannot change the outcome;
* a centre without points keeps its place;
* the loop stops when a round changes no centre, or after ``max_rounds``;
* the final centres are numbered in lexicographic order of their coordinates.

Each round is one Spark job whose shuffle carries only partial sums: one row
per (task, k, cluster).  Only the centres (k x d numbers) reach the driver.
Several values of k are fitted in lock step over one scan per round.

``kmeans_fit_parallel`` uses Spark ML's k-means|| initialisation with a seed
instead, and numbers its centres the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import col, nearest_centre

ROUND_DIGITS = 9

# Points that one task of Spark ML keeps in memory: about 100 MB for readings.
POINTS_PER_TASK = 250_000


def start_centres(points: DataFrame, k: int, id_col: str, vector: str = "s") -> list[list[float]]:
    """The vectors of the ``k`` points with the smallest ids (a distributed top-k)."""
    rows = points.select(id_col, vector).orderBy(id_col).limit(k).collect()
    return [list(r[vector]) for r in rows]


def _nearest(values: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest centre for each row.

    Distances are summed dimension by dimension, left to right, exactly as
    :func:`vectorframe.functions.vectors.squared_distance` sums them, so both
    agree on every tie; ``argmin`` gives ties to the lower index."""
    dist = np.zeros((values.shape[0], centres.shape[0]))
    for j in range(values.shape[1]):
        diff = values[:, j, None] - centres[None, :, j]
        dist = dist + diff * diff
    idx = np.argmin(dist, axis=1)
    return idx, dist[np.arange(len(idx)), idx]


def _partial_sums(vector: str, fits: dict[int, list[list[float]]]):
    """An Arrow batch function: per task and k, each cluster's point count and
    coordinate sums.  The output is at most k rows per task, so the shuffle
    that follows carries partial aggregates only."""
    plan = {k: np.asarray(c, dtype=float) for k, c in fits.items()}
    width = len(next(iter(plan.values()))[0])

    def run(batches):
        counts = {k: np.zeros(k, dtype=np.int64) for k in plan}
        sums = {k: np.zeros((k, width)) for k in plan}
        costs = {k: np.zeros(k) for k in plan}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            values = batch.column(vector).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for k, centres in plan.items():
                idx, dist = _nearest(values, centres)
                counts[k] += np.bincount(idx, minlength=k)
                costs[k] += np.bincount(idx, weights=dist, minlength=k)
                sums[k] += np.stack([np.bincount(idx, weights=values[:, j], minlength=k) for j in range(width)], axis=1)
        rows = [(k, int(c), int(counts[k][c]), sums[k][c].tolist(), float(costs[k][c]))
                for k in plan for c in np.nonzero(counts[k])[0]]
        if rows:
            yield pa.RecordBatch.from_pydict(
                {"k": [r[0] for r in rows], "cluster": [r[1] for r in rows],
                 "n": [r[2] for r in rows], "sums": [r[3] for r in rows], "cost": [r[4] for r in rows]},
                schema=_PARTIAL_SCHEMA,
            )

    return run


_PARTIAL_SCHEMA = pa.schema(
    [("k", pa.int32()), ("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.float64())),
     ("cost", pa.float64())]
)
_PARTIAL_DDL = "k int, cluster int, n bigint, sums array<double>, cost double"


def _partials(points: DataFrame, vector: str, fits: dict[int, list[list[float]]]) -> DataFrame:
    return points.select(vector).mapInArrow(_partial_sums(vector, fits), _PARTIAL_DDL)


def _lloyd_round(points: DataFrame, vector: str, fits: dict[int, list[list[float]]], width: int):
    """One assignment-and-update round for every k in ``fits``.

    Assignment and partial sums run as a vectorised NumPy kernel over Arrow
    batches; the mean of each cluster is finished in Spark and rounded there.
    Returns ``{k: {cluster: [rounded mean per position]}}`` for clusters with points."""
    partial = _partials(points, vector, fits)
    cells = partial.select("k", "cluster", "n", F.posexplode("sums").alias("pos", "x"))
    means = cells.groupBy("k", "cluster", "pos").agg(F.round(F.sum("x") / F.sum("n"), ROUND_DIGITS).alias("x"))
    out: dict[int, dict[int, list[float]]] = {k: {} for k in fits}
    for r in means.collect():  # one number per cluster and position
        out[r["k"]].setdefault(r["cluster"], [0.0] * width)[r["pos"]] = r["x"]
    return out


def lexicographic(centres: list[list[float]]) -> list[list[float]]:
    return sorted(centres)


def kmeans_fit_many(points: DataFrame, starts: dict[int, list[list[float]]], vector: str = "s",
                    max_rounds: int = 20) -> dict[int, tuple[list[list[float]], int]]:
    """Fit every k of ``starts`` in lock step.  Returns ``{k: (centres, rounds)}``
    with centres in lexicographic order and the number of rounds run."""
    if not starts:
        return {}
    width = len(next(iter(starts.values()))[0])
    points = points.select(col(vector).alias("_v"))
    # The points are read once per round: keep them, spread over at least as
    # many partitions as there are cores (large inputs already have more).
    cores = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < cores:
        points = points.repartition(cores)
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        active = {k: [list(c) for c in cs] for k, cs in starts.items()}
        done: dict[int, tuple[list[list[float]], int]] = {}
        for rnd in range(1, max_rounds + 1):
            means = _lloyd_round(points, "_v", active, width)
            nxt = {}
            for k, centres in active.items():
                moved = [means[k].get(i, centres[i]) for i in range(len(centres))]
                if moved == centres:
                    done[k] = (lexicographic(moved), rnd)
                else:
                    nxt[k] = moved
            active = nxt
            if not active:
                break
        for k, centres in active.items():
            done[k] = (lexicographic(centres), max_rounds)
        return done
    finally:
        points.unpersist()


def kmeans_fit(points: DataFrame, k: int = 2, id_col: str = "day_id", vector: str = "s",
               max_rounds: int = 20) -> list[list[float]]:
    """Centres fitted from the ``k`` points with the smallest ids."""
    start = start_centres(points, k, id_col, vector)
    if len(start) < k:
        raise ValueError(f"k-means needs at least {k} points, got {len(start)}")
    return kmeans_fit_many(points, {k: start}, vector, max_rounds)[k][0]


def centres_frame(spark, centres: list[list[float]]) -> DataFrame:
    return spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)],
        "cluster int, center array<double>",
    )


def kmeans_assign(df: DataFrame, centres: list[list[float]], vector: str = "s") -> DataFrame:
    """``df`` with ``cluster``: index of the nearest centre, ties to the lower index."""
    return df.withColumn("cluster", nearest_centre(F.col(vector), centres))


def kmeans_cost(points: DataFrame, centres: list[list[float]], vector: str = "s") -> DataFrame:
    """One row: the sum of squared distances to the nearest centre (summed per
    task in the NumPy kernel, then across tasks)."""
    k = len(centres)
    return _partials(points, vector, {k: centres}).agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"))


def kmeans_cost_by_k(points: DataFrame, ks: range = range(2, 9), id_col: str = "day_id",
                     vector: str = "s", max_rounds: int = 20) -> DataFrame:
    """Cost and rounds for each k that has at least k points; fitted in lock
    step, and the costs of all fits summed in one more pass."""
    spark = points.sparkSession
    first = start_centres(points, max(ks), id_col, vector)
    starts = {k: first[:k] for k in ks if len(first) >= k}
    fits = kmeans_fit_many(points, starts, vector, max_rounds)
    if not fits:
        return spark.createDataFrame([], "k int, cost double, rounds int")
    costs = _partials(points, vector, {k: c for k, (c, _) in fits.items()}).groupBy("k").agg(
        F.sum("cost").alias("cost")
    )
    rounds = spark.createDataFrame([(k, r) for k, (_, r) in fits.items()], "k int, rounds int")
    return costs.join(rounds, "k").select("k", "cost", "rounds")


def in_even_parts(points: DataFrame, id_col: str, most: int = POINTS_PER_TASK) -> DataFrame:
    """``points`` in parts of about ``most`` rows, however large the files' own parts are.
    Rows are dealt and ordered by their id, so seeded sampling repeats."""
    parts = -(-points.count() // most)
    return points if parts <= 1 else points.repartition(parts, id_col).sortWithinPartitions(id_col)


def kmeans_fit_parallel(points: DataFrame, k: int = 2, vector: str = "s", seed: int = 12345,
                        max_iter: int = 20, id_col: str = "day_id") -> list[list[float]]:
    """Spark ML k-means with the seeded k-means|| start; centres in lexicographic order."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    points = in_even_parts(points.select(id_col, vector), id_col)
    data = points.select(array_to_vector(F.col(vector)).alias("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, initMode="k-means||").fit(data)
    return lexicographic([[float(x) for x in c] for c in model.clusterCenters()])


def cluster_profile(assigned: DataFrame, width: int, vector: str = "s") -> DataFrame:
    """Size, mean scaled vector and share of positive first targets per (cluster, split)."""
    t = F.get(F.col("targets"), 0)
    defined = t.isNotNull() & ~F.isnan(t)
    positive = F.when(defined, (t >= 0.5).cast("double"))
    out = assigned.groupBy("cluster", "split").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(vector)[j]).alias(f"m{j}") for j in range(width)],
        F.avg(positive).alias("share_positive"),
    )
    return out.select(
        "cluster", "split", "n",
        F.array(*[F.col(f"m{j}") for j in range(width)]).alias("mean_scaled"),
        "share_positive",
    )
