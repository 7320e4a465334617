"""Merging per-worker copies of a network by averaging, and measuring how far
each copy lies from the average.

A worker's copy is a set of unit rows ``(worker_id, round, layer, unit, bias,
weights)``; a row sent twice is an exact copy and counts once.  Averages are
taken per ``(round, layer, unit)``.  Each task adds up the copies of a unit that
it holds, and only these sums are shuffled and added again, so no task gathers
all workers' copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["round", "layer", "unit"]


def _sum_units(batches):
    """One row per key with the sums of n, bias and weights.  Rows come in order of their
    keys, so only the unit being added up is held."""
    key, total, schema = None, None, None

    def row():
        return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip([*key, *total], schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        *keys, n, bias, weights = batch.columns
        values, widths = weights.flatten().to_numpy(zero_copy_only=False), weights.value_lengths().to_numpy(zero_copy_only=False)
        keys = list(zip(*[k.to_pylist() for k in keys]))
        n, bias, ends = n.to_numpy(), bias.to_numpy(zero_copy_only=False), np.cumsum(widths)
        first = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        for i, j in zip(first, [*first[1:], len(keys)]):
            if (widths[i:j] != widths[i]).any() or (keys[i] == key and len(total[2]) != widths[i]):
                raise ValueError("unit copies differ in width")
            copies = values[ends[i] - widths[i] : ends[j - 1]].reshape(j - i, widths[i])
            part = [int(n[i:j].sum()), float(bias[i:j].sum()), copies.sum(axis=0)]
            if keys[i] == key:
                total = [a + b for a, b in zip(total, part)]
                continue
            if key is not None:
                yield row()
            key, total = keys[i], part
    if key is not None:
        yield row()


def average_parameters(params: DataFrame, key: list[str] = KEY) -> DataFrame:
    """``(key..., n_workers, bias, weights)``: element-wise means over distinct
    workers.  Fails when copies of a unit differ in width."""
    # Copies sent twice are dropped first, combined map-side however many there are.
    unique = params.groupBy("worker_id", *key).agg(F.first("bias").alias("bias"), F.first("weights").alias("weights"))
    copies = unique.select(*key, F.lit(1).cast("bigint").alias("n_workers"), "bias", "weights")
    partial = copies.sortWithinPartitions(*key).mapInArrow(_sum_units, copies.schema)
    sums = partial.repartition(*key).sortWithinPartitions(*key).mapInArrow(_sum_units, copies.schema)
    n = F.col("n_workers")
    return sums.select(*key, "n_workers", (F.col("bias") / n).alias("bias"), F.transform("weights", lambda w: w / n).alias("weights"))


def worker_param_drift(params: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Per (round, worker_id): units held and the Euclidean distance of the
    worker's parameters from the round's average.  The averages hold one row
    per unit and round; adaptive execution broadcasts them when they are small
    and otherwise joins on (round, layer, unit), whose groups hold one row per
    worker."""
    unique = params.groupBy("worker_id", *key).agg(F.first("bias").alias("bias"), F.first("weights").alias("weights"))
    avg = average_parameters(unique, key).select(
        *key, F.col("bias").alias("avg_bias"), F.col("weights").alias("avg_weights")
    )
    joined = unique.join(avg, key)
    sq = (F.col("bias") - F.col("avg_bias")) * (F.col("bias") - F.col("avg_bias")) + F.aggregate(
        F.zip_with("weights", "avg_weights", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    return joined.groupBy("round", "worker_id").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sqrt(F.sum(sq)).alias("distance"),
    )
