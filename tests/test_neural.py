"""Scoring, metrics, parameter averaging and training on rows built here."""

from __future__ import annotations

import math
import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from vectorframe.operators import neural, params


def test_predict_matches_numpy(spark):
    rng = np.random.RandomState(0)
    net = [(rng.normal(size=(5, 4)), rng.normal(size=5)), (rng.normal(size=(3, 5)), rng.normal(size=3))]
    x = rng.randint(0, 256, size=(20, 4))
    df = spark.createDataFrame([(i, [int(v) for v in x[i]]) for i in range(20)], "image_id long, pixels array<int>")
    got = {r.image_id: r for r in neural.predict(df.repartition(3), net).collect()}
    _, p = neural.forward(net, x / 255.0)
    for i in range(20):
        assert got[i].probs == pytest.approx(list(p[i]), rel=1e-12)
        assert got[i].prediction == int(np.argmax(p[i]))
        assert sum(got[i].probs) == pytest.approx(1.0)


def test_average_parameters_counts_copies_once(spark):
    rows = [
        (1, 1, 1, 0, 1.0, [1.0, 2.0]),
        (1, 1, 1, 0, 1.0, [1.0, 2.0]),   # sent twice
        (2, 1, 1, 0, 3.0, [3.0, 6.0]),
    ]
    df = spark.createDataFrame(rows, "worker_id long, round int, layer int, unit int, bias double, weights array<double>")
    out = params.average_parameters(df).collect()[0]
    assert (out.n_workers, out.bias, out.weights) == (2, 2.0, [2.0, 4.0])
    drift = {r.worker_id: r for r in params.worker_param_drift(df).collect()}
    assert drift[1].distance == pytest.approx(math.sqrt(1 + 1 + 4)) and drift[1].n_units == 1
    bad = spark.createDataFrame(rows[:1] + [(2, 1, 1, 0, 3.0, [3.0])], df.schema)
    with pytest.raises(Exception, match="differ in width"):
        params.average_parameters(bad).collect()


def test_units_are_added_up_one_at_a_time():
    """Whatever the batches, a unit is handed on as soon as the next one begins."""
    units = [(r, layer, unit) for r in range(4) for layer in (1, 2) for unit in range(3)]
    rows = [(*u, 1, float(k), [float(k), 1.0 * u[1]]) for u in units for k in range(5)]
    schema = pa.schema([("round", pa.int32()), ("layer", pa.int32()), ("unit", pa.int32()), ("n_workers", pa.int64()), ("bias", pa.float64()), ("weights", pa.list_(pa.float64()))])
    table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    taken = []

    def batches():
        for batch in table.to_batches(max_chunksize=7):
            taken.append(len(batch))
            yield batch

    found = []
    for batch in params._sum_units(batches()):
        found += batch.to_pylist()
        assert len(found) >= sum(taken) // 5 - 2
    assert [tuple(r.values()) for r in found] == [(*u, 5, 10.0, [10.0, 5.0 * u[1]]) for u in units]


def test_wide_rows_are_scored_a_few_at_a_time():
    """However many images a batch holds, only some of them are in the network at once."""
    rng = np.random.RandomState(4)
    net = [(rng.normal(size=(3, 784)), rng.normal(size=3))]
    x = rng.randint(0, 256, size=(3000, 784)).astype(np.int32)
    pixels = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, 784, dtype=np.int32)), pa.array(x.ravel()))
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(3000)), pixels], ["image_id", "pixels"])
    parts = list(neural._score_kernel(SimpleNamespace(value=net), ["image_id"], "pixels", 255.0)([batch]))
    assert max(p.num_rows for p in parts) < 1000
    found = pa.Table.from_batches(parts)
    assert found["image_id"].to_pylist() == list(range(3000))
    assert np.allclose(found["probs"].to_pylist(), neural.forward(net, x / 255.0)[1])
