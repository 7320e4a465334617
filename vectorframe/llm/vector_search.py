"""Exact search for the vectors with the largest inner products.

Distances from every vector to many pivots are computed once.  By the triangle
inequality, a query and a vector are at least as far apart as their distances to any
pivot differ; the largest such difference bounds the inner product from above.  The
vectors of a block are evaluated in the order of their bounds, until no bound that is
left can reach the k-th best score.

Queries and candidates meet in blocks of bounded size.  Each pair of blocks is a task
of its own, whatever the vectors look like, and hands on at most k rows a query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

PIVOTS = 32
BLOCK = 8192  # candidates in a block
QUERY_BLOCK = 1024
STEP = 256  # candidates evaluated between two looks at the next bound


def quantised(vector: str, scale: int = 1024) -> Column:
    """floor(scale * x) of every component as longs; null for a vector that is null or
    holds a null or a number that isn't finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows, len(values) // max(rows, 1))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of a with b; by floating point where
    no sum can pass 2**53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if most < 2**53:
        return np.rint(a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def best_in_block(query: np.ndarray, to_pivots: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray,
                  distances: np.ndarray, squares: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors for one query, ties to smaller ids."""
    apart = np.abs(distances - to_pivots).max(axis=1) if distances.shape[1] else np.zeros(len(ids))
    square = float(np.square(query.astype(np.float64)).sum())
    # 2 <q, x> = |q|^2 + |x|^2 - |q - x|^2; the slack covers rounding.
    bounds = (square + squares - np.square(apart)) / 2 + 1e-9 * (square + squares) + 1e-3
    bounds[ids == own] = -np.inf
    order = np.argsort(-bounds, kind="stable")
    order = order[: len(order) - int((ids == own).sum())]
    found_ids, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(order), STEP):
        if len(found) >= k and bounds[order[at]] < found[-1]:
            break
        part = order[at : at + STEP]
        found_ids = np.concatenate((found_ids, ids[part]))
        found = np.concatenate((found, products(vectors[part], query)))
        top = np.lexsort((found_ids, -found))[:k]
        found_ids, found = found_ids[top], found[top]
    return found_ids, found


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector: str = "embedding",
          pivots: int = PIVOTS, block: int = BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` best partners of every row for which ``is_query`` holds, among all rows
    but those with its own id: (query_id, rank, id, score).

    Vectors are compared as ``quantised`` makes them, with those of the same length
    only.  Rows without a usable vector or id take no part.  A query with fewer than
    ``k`` partners gets them all, ties go to smaller ids, and repeated rows are
    candidates each."""
    spark = vectors.sparkSession
    folder = work_dir(spark, "vectors")
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), quantised(vector).alias("v"), is_query.alias("is_query"))
    usable = usable.filter("v IS NOT NULL AND id IS NOT NULL").withColumn("dims", F.size("v"))
    # The pivots are those with the lowest hashes: as many as asked for, whatever the table.
    chosen = usable.orderBy(F.xxhash64("id"), "id").select("v").limit(pivots).collect()
    by_length: dict[int, list[list[int]]] = {}
    for row in chosen:
        by_length.setdefault(len(row.v), []).append(row.v)

    def measure(batches):
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                part = batch.filter(pa.array(dims == d))
                own = matrix(part.column("v"), len(part)).astype(np.float64)
                near = by_length.get(int(d), [])
                points = np.array(near, np.float64).reshape(len(near), d)
                apart = np.column_stack([np.sqrt(np.square(own - p).sum(axis=1)) for p in points]) if len(points) else np.zeros((len(part), 0))
                ends = np.arange(len(part) + 1, dtype=np.int32) * apart.shape[1]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(apart.ravel()))], [*part.schema.names, "distances"])

    usable.mapInArrow(measure, "id long, v array<long>, is_query boolean, dims int, distances array<double>").write.parquet(folder)
    table = spark.read.parquet(folder)
    n, queries = table.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = max(1, math.ceil(n / block)), max(1, math.ceil(queries / query_block))

    def dealt(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).alias(name)

    def every(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias(name)

    asked = table.filter("is_query").select("id", "v", "dims", "distances", dealt("q", query_blocks), every("b", blocks))
    # Read anew, so that the two sides of the grouping don't share column identities.
    candidates = spark.read.parquet(folder).select("id", "v", "dims", "distances", dealt("b", blocks), every("q", query_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(left) and len(right):
            ids, vectors, distances = right["id"].to_numpy(), matrix(right["v"], len(right)), matrix(right["distances"], len(right))
            squares = np.square(vectors.astype(np.float64)).sum(axis=1)
            for own, query, to_pivots in zip(left["id"].to_pylist(), matrix(left["v"], len(left)), matrix(left["distances"], len(left))):
                found, scores = best_in_block(query, to_pivots, own, ids, vectors, distances, squares, k)
                out.append((np.full(len(found), own), found, scores))
        return pa.table([np.concatenate(x) for x in zip(*out)], ["query_id", "id", "score"])

    key = ["q", "b", "dims"]
    found = asked.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), F.col("id").alias(id_col), "score").filter(F.col("rank") <= k)
