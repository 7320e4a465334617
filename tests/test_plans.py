"""Plan shape: pruned scans, map-side aggregation, no row-at-a-time Python,
nothing that gathers all rows in one task."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import numpy as np
from pyspark.sql import functions as F

from vectorframe.operators import cluster, validity
from vectorframe.operators import features as feat
from vectorframe.plans import digits, readings


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_statistics_prune_and_combine_map_side(spark, small_dir):
    text = plan_text(readings.column_stats_by_meter(spark, small_dir))
    assert "ReadSchema: struct<split:string,meter_id:bigint,features:array<double>>" in text
    assert "partial_" in text
    assert "SinglePartition" not in text
    assert "BatchEvalPython" not in text


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(readings.positive_rows(spark, small_dir))
    assert "EqualTo(split,train)" in text
    assert "ReadSchema: struct<day_id:bigint,split:string,targets:array<double>>" in text


def test_preparation_is_a_narrow_projection(spark, small_dir):
    d = spark.read.parquet(f"{small_dir}/load_days.parquet")
    model = feat.PreparedModel({"train": [1.0] * 11, "use": [2.0] * 11}, [[0.0] * 11, [1.0] * 11], 3.0)
    text = plan_text(feat.apply_preparation(validity.valid_readings(d), model))
    assert "Exchange" not in text and "Python" not in text


def test_kmeans_cost_never_exceeds_the_start(spark):
    rng = np.random.RandomState(4)
    rows = [(i, [float(x) for x in rng.normal(size=3) + (3 if i % 2 else -3)]) for i in range(300)]
    pts = spark.createDataFrame(rows, "day_id long, s array<double>")
    for k in (2, 3, 5):
        start = cluster.start_centres(pts, k, "day_id", "s")
        fitted = cluster.kmeans_fit(pts, k, "day_id", "s")
        before = cluster.kmeans_cost(pts, start, "s").collect()[0].cost
        after = cluster.kmeans_cost(pts, fitted, "s").collect()[0].cost
        assert after <= before + 1e-9
        brute = sum(min(sum((a - b) ** 2 for a, b in zip(r[1], c)) for c in fitted) for r in rows)
        assert after == np.float64(brute) or abs(after - brute) <= 1e-9 * max(1.0, brute)
    assert pts.filter(F.size("s") != 3).count() == 0


def test_parallel_start_finds_separated_clusters(spark):
    rng = np.random.RandomState(6)
    rows = [(i, [float(x) for x in rng.normal(scale=0.1, size=2) + (5.0 if i % 2 else -5.0)]) for i in range(400)]
    pts = spark.createDataFrame(rows, "day_id long, s array<double>")
    centres = cluster.kmeans_fit_parallel(pts, 2, "s", seed=12345)
    assert centres == sorted(centres)
    assert centres[0][0] < -4.5 and centres[1][0] > 4.5


def test_only_reported_images_are_scored(spark, small_dir):
    text = plan_text(digits.confusion_matrix(spark, small_dir))
    assert "EqualTo(split,test)" in text and "IsNotNull(label)" in text


def test_points_are_dealt_evenly_whatever_their_files(spark):
    pts = spark.range(0, 1000, 1, 1).select(F.col("id").alias("day_id"), F.array(F.col("id").cast("double")).alias("s"))
    parts = cluster.in_even_parts(pts, "day_id", 100).rdd.glom().collect()
    assert len(parts) == 10 and max(map(len, parts)) < 200 and sum(map(len, parts)) == 1000
    assert all(part == sorted(part) for part in parts)
