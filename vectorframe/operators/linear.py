"""Ridge regression from one pass of partial sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ridge(rows: DataFrame, width: int, penalty: float, features: str = "features", label: str = "label") -> tuple[float, list[float]]:
    """Intercept b and coefficients w that minimise mean((b + w.x - y)^2) + penalty * |w|^2.

    Each task reduces its rows to the sums of products of [1, x, y], a square of
    ``width + 2`` numbers, and only these squares are added up.  Fails without rows."""

    def products(batches):
        total = np.zeros((width + 2, width + 2))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            all_columns = np.column_stack([np.ones(len(x)), x, batch.column(1).to_numpy(zero_copy_only=False)])
            total += all_columns.T @ all_columns
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = rows.select(features, label).mapInArrow(products, "place long, total double")
    square = np.zeros((width + 2) ** 2)
    for place, total in sums.groupBy("place").agg(F.sum("total")).collect():
        square[place] = total
    square = square.reshape(width + 2, width + 2)
    if not square[0, 0]:
        raise ValueError("no row to fit")
    square /= square[0, 0]
    # Centred, the intercept drops out and is not penalised.
    mean_x, mean_y = square[0, 1:-1], square[0, -1]
    spread = square[1:-1, 1:-1] - np.outer(mean_x, mean_x)
    w = np.linalg.solve(spread + penalty * np.eye(width), square[1:-1, -1] - mean_x * mean_y)
    return float(mean_y - w @ mean_x), w.tolist()
