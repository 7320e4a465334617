"""Dense feed-forward networks stored as tables, scored on executors.

A network is a table with one row per unit: ``(layer, unit, bias, weights)``,
``weights`` holding one input weight per unit of the layer below.  Hidden
layers use leaky ReLU (slope 0.01), the last layer softmax.  The parameters
are model-sized (443,610 numbers for 784-500-100-10, independent of the
data), so they are collected once, broadcast, and applied with NumPy inside
Arrow batches: each task multiplies a batch of rows by the weight matrices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.batches import in_blocks

LEAK = 0.01
PIXEL_SCALE = 255.0


def network_from_table(layers: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """``[(W, b), ...]`` per layer in order; ``W`` is (units, inputs).  Copies
    of a unit are exact duplicates, so any one of them is kept."""
    rows = layers.select("layer", "unit", "bias", "weights").dropDuplicates(["layer", "unit"]).collect()
    by_layer: dict[int, list] = {}
    for r in rows:
        by_layer.setdefault(int(r["layer"]), []).append(r)
    net = []
    for layer in sorted(by_layer):
        units = sorted(by_layer[layer], key=lambda r: r["unit"])
        if [u["unit"] for u in units] != list(range(len(units))):
            raise ValueError(f"layer {layer} has missing units")
        w = np.array([u["weights"] for u in units], dtype=float)
        b = np.array([u["bias"] for u in units], dtype=float)
        net.append((w, b))
    for (w_prev, _), (w, _) in zip(net, net[1:]):
        if w.shape[1] != w_prev.shape[0]:
            raise ValueError("layer widths do not chain")
    return net


def network_to_rows(net: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
    return [
        (li + 1, u, float(b[u]), [float(x) for x in w[u]])
        for li, (w, b) in enumerate(net)
        for u in range(w.shape[0])
    ]


def forward(net, x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Activations of every layer and the softmax output for inputs ``x`` (n, d)."""
    acts = [x]
    h = x
    for i, (w, b) in enumerate(net):
        z = h @ w.T + b
        if i < len(net) - 1:
            h = np.where(z > 0, z, LEAK * z)
            acts.append(h)
        else:
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            h = e / e.sum(axis=1, keepdims=True)
    return acts, h


def _matrix(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    col = batch.column(name)
    return col.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _score_kernel(shared, columns: list[str], inputs: str, scale: float):
    """Arrow batch function: ``columns``, probabilities and the most likely class."""

    def score(batches):
        params = shared.value
        width, n_out = params[0][0].shape[1], len(params[-1][0])
        for batch in in_blocks(batches, width):
            _, p = forward(params, _matrix(batch, inputs, width) / scale)
            pred = np.argmax(p, axis=1).astype(np.int32)
            probs = pa.ListArray.from_arrays(
                pa.array(np.arange(0, p.size + 1, n_out, dtype=np.int32)), pa.array(p.ravel())
            )
            cols = [batch.column(c) for c in columns] + [probs, pa.array(pred)]
            yield pa.RecordBatch.from_arrays(cols, names=[*columns, "probs", "prediction"])

    return score


def predict(rows: DataFrame, layers_or_net, id_col: str = "image_id", inputs: str = "pixels",
            scale: float = PIXEL_SCALE, keep: list[str] = []) -> DataFrame:
    """``(id, *keep, probs, prediction)`` for rows whose ``inputs`` all have the
    network's input width.  ``inputs / scale`` is fed to the network."""
    spark = rows.sparkSession
    net = network_from_table(layers_or_net) if isinstance(layers_or_net, DataFrame) else layers_or_net
    shared = spark.sparkContext.broadcast(net)
    keep_fields = [rows.schema[c] for c in keep]
    id_field = rows.schema[id_col]

    from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

    schema = StructType(
        [id_field, *keep_fields, StructField("probs", ArrayType(DoubleType(), False)), StructField("prediction", IntegerType())]
    )
    return rows.select(id_col, *keep, inputs).mapInArrow(_score_kernel(shared, [id_col, *keep], inputs, scale), schema)


def pixel_examples(valid_images: DataFrame, n_classes: int = 10) -> DataFrame:
    """Labelled valid images as ``x = pixels / 255`` and a one-hot ``y``."""
    labelled = valid_images.filter(F.col("label").isNotNull() & F.col("label").between(0, n_classes - 1))
    return labelled.select(
        "image_id",
        "split",
        F.transform("pixels", lambda p: p / F.lit(PIXEL_SCALE)).alias("x"),
        F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda c: (c == F.col("label")).cast("double")).alias("y"),
    )
