"""Feature preparation on small rows built here, including odd ones."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vectorframe.operators import cluster, validity
from vectorframe.operators import features as feat
from vectorframe.plans import readings

SCHEMA = "day_id bigint, split string, features array<double>, targets array<double>"

# Four train and two use rows whose preparation is worked out by hand.
WORKED = [
    (0, "train", [2.0, 0.0], [1.0]),
    (1, "train", [4.0, -1.0], [0.5]),
    (2, "train", [-4.0, 2.0], [0.0]),
    (3, "train", [-2.0, 2.0], [0.49]),
    (10, "use", [1.0, 0.0], [1.0]),
    (11, "use", [-2.0, 4.0], [0.0]),
]
EXPECTED = {
    0: [0.358569, 0.0, 0.717137, 0.597614],
    1: [0.471405, -0.235702, 0.471405, 0.707107],
    2: [-0.514496, 0.514496, 0.0, 0.685994],
    3: [-0.358569, 0.717137, 0.0, 0.597614],
    10: [0.358569, 0.0, 0.717137, 0.597614],
    11: [-0.514496, 0.514496, 0.0, 0.685994],
}


@pytest.fixture(params=[1, 3])
def worked(spark, request):
    return spark.createDataFrame(WORKED, SCHEMA).repartition(request.param)


def test_worked_example(worked):
    out = {r.day_id: r for r in feat.prepare_features(worked, width=2).collect()}
    assert set(out) == set(EXPECTED)
    for day_id, want in EXPECTED.items():
        assert out[day_id].features == pytest.approx(want, abs=1e-6)
        assert math.sqrt(sum(x * x for x in out[day_id].features)) == pytest.approx(1.0)
    assert out[1].label == 0.5 and out[10].label == 1.0


def test_centres_and_cost(worked):
    valid = validity.valid_readings(worked, 2)
    maxima = feat.collect_maxima(valid, 2)
    assert maxima == {"train": [4.0, 2.0], "use": [2.0, 4.0]}
    points = feat.scale_columns(valid.filter(F.col("split") == "train"), maxima)
    centres = cluster.kmeans_fit(points, 2, "day_id", "s")
    assert centres == [[-0.75, 1.0], [0.75, -0.25]]
    cost = cluster.kmeans_cost(points, centres, "s").collect()[0].cost
    assert cost == pytest.approx(0.375)


def test_start_does_not_depend_on_row_order(spark):
    swapped = [(1 if r[0] == 0 else 0 if r[0] == 1 else r[0], *r[1:]) for r in WORKED]
    a = feat.prepare_features(spark.createDataFrame(WORKED, SCHEMA), width=2)
    b = feat.prepare_features(spark.createDataFrame(swapped, SCHEMA), width=2)
    assert sorted(r.features for r in a.collect()) == sorted(r.features for r in b.collect())


def test_fit_on_train_scales_use_rows_by_train_maxima(spark):
    df = spark.createDataFrame(WORKED, SCHEMA)
    valid = validity.valid_readings(df, 2)
    model = feat.fit_preparation(valid, width=2, fit_on="train")
    assert model.maxima == {"*": [4.0, 2.0]}
    scaled = feat.scale_columns(valid.filter(F.col("split") == "use"), model.maxima).collect()
    assert sorted(r.s for r in scaled) == [[-0.5, 2.0], [0.25, 0.0]]


def test_all_zero_column_scales_to_zero(spark):
    df = spark.createDataFrame([(1, "train", [0.0, -4.0], [0.1]), (2, "train", [0.0, 2.0], [0.2])], SCHEMA)
    out = feat.max_abs_scale(df, width=2).orderBy("day_id").collect()
    assert [r.scaled for r in out] == [[0.0, -1.0], [0.0, 0.5]]


def test_sphere_embed_keeps_zero_rows(spark):
    df = spark.createDataFrame([(1, "train", [0.0, 0.0], None), (2, "use", [3.0, 4.0], [])], SCHEMA)
    out = {r.day_id: r.embedded for r in feat.sphere_embed(df).collect()}
    assert out[1] == [0.0, 0.0, 0.0]
    assert out[2] == pytest.approx([0.424264, 0.565685, 0.707107], abs=1e-6)


def test_label_is_null_for_missing_targets(spark):
    rows = [(i, "train", [float(i), 1.0], t) for i, t in enumerate([None, [], [float("nan")], [0.7]])]
    out = {r.day_id: r.label for r in feat.prepare_features(spark.createDataFrame(rows, SCHEMA), width=2).collect()}
    assert out[0] is None and out[1] is None and math.isnan(out[2]) and out[3] == 0.7


def test_invalid_rows_are_left_out_with_reasons(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, "train", None, [0.1]),
        (2, "train", [1.0], [0.1]),
        (3, "train", [1.0, None], [0.1]),
        (4, "train", [1.0, nan], [0.1]),
        (5, "use", [inf, 1.0], [0.1]),
        (6, "train", [1.0, 2.0], [0.1]),
        (7, "train", [3.0, 2.0], [0.1]),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    reasons = {r.day_id: r.reason for r in validity.reading_problems(df, "day_id", 2).collect()}
    assert reasons == {1: "null_features", 2: "width", 3: "null_element", 4: "not_finite", 5: "not_finite"}
    assert sorted(r.day_id for r in feat.prepare_features(df, width=2).collect()) == [6, 7]


def test_validation_fails_without_valid_train_rows(spark):
    df = spark.createDataFrame([(1, "use", [1.0] * 11, [0.1]), (2, "train", None, None)], SCHEMA)
    with pytest.raises(Exception, match="no valid train reading"):
        validity.validate_load_days(df).collect()


def test_narrow_and_wide_forms_agree(spark):
    rows = [(i, "train" if i % 3 else "use", [float((i * 7) % 5 - 2), float(i % 4), 0.5 * i], [0.1 * i]) for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA)
    narrow = {r.day_id: r.features for r in feat.prepare_features(df, width=3).collect()}
    saved = feat.WIDE
    try:
        feat.WIDE = 0
        wide = {r.day_id: r.features for r in feat.prepare_features(df, width=3).collect()}
    finally:
        feat.WIDE = saved
    assert narrow == wide


def test_wide_rows_are_prepared_a_few_at_a_time():
    """However many images a batch holds, only some of them are worked on at once."""
    x = np.random.RandomState(7).randint(0, 256, size=(2000, 784)).astype(float)
    vectors = pa.ListArray.from_arrays(pa.array(np.arange(2001, dtype=np.int32) * 784), pa.array(x.ravel()))
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(2000)), vectors, pa.array(["train", "use"] * 1000)], ["image_id", "features", "split"])
    model = feat.PreparedModel({"train": [255.0] * 784, "use": [250.0] * 784}, [[0.1] * 784, [0.5] * 784], 30.0)
    parts = list(feat._kernel(model, True)([batch]))
    assert max(p.num_rows for p in parts) < 1000
    found = pa.Table.from_batches(parts)
    assert found["image_id"].to_pylist() == list(range(2000))
    assert np.allclose(np.square(found["features"].to_pylist()).sum(axis=1), 1.0)


def test_first_deliveries_are_fitted_once(spark, tmp_path, monkeypatch):
    day = datetime(2015, 1, 1)
    rows = [(i, "use" if i % 3 == 0 else "train", i // 2, day.date(), [float(i // 2 + j) for j in range(11)], [0.5], day) for i in range(12)]
    schema = "day_id long, split string, meter_id long, day date, features array<double>, targets array<double>, loaded_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/load_days.parquet")
    fits, fit = [], feat.fit_preparation
    monkeypatch.setattr(feat, "fit_preparation", lambda *a, **k: fits.append(1) or fit(*a, **k))
    got = readings.prepare_features_first_delivery(spark, str(tmp_path)).orderBy("day_id").collect()
    assert len(fits) == 2  # over all deliveries, and over the first ones
    want = feat.prepare_features(spark.createDataFrame(rows[::2], schema)).orderBy("day_id").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
