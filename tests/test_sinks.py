"""Written outputs read back exactly, and targets are never overwritten."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import canonical
from vectorframe.operators import labels
from vectorframe.plans import readings
from vectorframe.sources import sinks


def _parse_vector(text: str) -> tuple:
    assert text[0] == "[" and text[-1] == "]" and " " not in text
    return tuple(float(x) for x in text[1:-1].split(","))


def _key(v):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in v)


def test_vector_text_round_trip(spark, tiny_dir):
    lines = readings.write_vector_text(spark, tiny_dir).collect()
    prepared = readings.feat.prepare_features(readings._readings(spark, tiny_dir)).collect()
    want = {"class1": [], "class2": [], "use": []}
    for r in prepared:
        if r.split == "use":
            want["use"].append(tuple(r.features))
        elif r.label is not None and not math.isnan(r.label):
            flag = 1.0 if r.label >= 0.5 else 0.0
            want["class1" if flag == 1.0 else "class2"].append(tuple(r.features) + (flag,))
    got = {"class1": [], "class2": [], "use": []}
    for r in lines:
        got[r.set_name].append(_parse_vector(r.line))
    for name in want:
        assert sorted(map(_key, got[name])) == sorted(map(_key, want[name]))


def test_labeled_text_round_trip(spark, tiny_dir):
    out = {r.day_id: r.line for r in readings.write_labeled_text(spark, tiny_dir).collect()}
    prepared = readings._prepared(spark, tiny_dir).filter(F.col("label").isNotNull()).collect()
    assert len(out) == len(prepared)
    for r in prepared:
        line = out[r.day_id]
        assert line.startswith("(") and line.endswith(")")
        label, vector = line[1:-1].split(",", 1)
        assert _key([float(label)]) == _key([r.label])
        assert _parse_vector(vector) == tuple(r.features)


def test_labeled_points_keep_each_split_and_refuse_an_existing_target(spark, tiny_dir, scratch):
    target = os.path.join(scratch, "points")
    back = readings.write_labeled_points(spark, tiny_dir, target)
    assert sorted(d for d in os.listdir(target) if not d.startswith((".", "_"))) == ["split=train", "split=use"]
    direct = readings._prepared(spark, tiny_dir)
    assert canonical(back.collect(), 17) == canonical(direct.collect(), 17)
    before = sorted(os.listdir(os.path.join(target, "split=train")))
    with pytest.raises(FileExistsError):
        readings.write_labeled_points(spark, tiny_dir, target)
    assert sorted(os.listdir(os.path.join(target, "split=train"))) == before


def test_commit_keeps_a_published_output(spark, scratch):
    path = os.path.join(scratch, "out")
    assert sinks.commit(spark.range(3), path) is True
    assert sinks.commit(spark.range(5), path) is False
    assert spark.read.parquet(path).count() == 3
    assert not [d for d in os.listdir(scratch) if d.startswith("_staging") and os.listdir(os.path.join(scratch, d))]


def test_class_flags_only_for_defined_labels(spark):
    df = spark.createDataFrame(
        [(1, 0.5, [1.0]), (2, 0.49, [2.0]), (3, float("nan"), [3.0]), (4, None, [4.0])],
        "day_id long, label double, features array<double>",
    )
    out = {r.day_id: r.vector for r in labels.class_flag_vectors(df).collect()}
    assert out == {1: [1.0, 1.0], 2: [2.0, 0.0]}
