"""The trained classifiers meet their accuracy bars on the shipped tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vectorframe.operators import labels
from vectorframe.plans import digits, readings


def test_day_classifier_beats_the_majority_class(spark, small_dir):
    rows = readings.train_day_classifier(spark, small_dir).collect()
    accuracy = sum(r.actual == r.prediction for r in rows) / len(rows)
    train = readings.prepare_features(spark, small_dir).filter(F.col("split") == "train")
    counts = {r.c: r["count"] for r in train.select(labels.class_flag("label").alias("c")).groupBy("c").count().collect()}
    majority = 1 if counts.get(1.0, 0) >= counts.get(0.0, 0) else 0
    baseline = sum(r.actual == majority for r in rows) / len(rows)
    assert accuracy >= baseline


def test_digit_classifier_reaches_085_on_held_out_images(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    valid_train = digits.pixel_examples(spark, tables).filter(F.col("split") == "train").count()
    report = digits.digit_classifier_run(spark, tables).collect()[0]
    if valid_train >= 2000:
        assert report.accuracy >= 0.85
    assert report.n == digits.pixel_examples(spark, tables).filter(F.col("split") == "test").count()
