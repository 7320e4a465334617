"""Files of a user's own, station groups, demand forecasts and meter drift, on rows made here."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from vectorframe.operators import features as feat
from vectorframe.operators import linear
from vectorframe.plans import lines as line_jobs


def test_own_files_become_labelled_vectors(spark, scratch):
    rng = np.random.RandomState(1)
    train, use = rng.normal(size=(40, 5)).round(3), rng.normal(size=(30, 5)).round(3)
    for folder in ("t", "u"):
        os.makedirs(f"{scratch}/{folder}")
    with open(f"{scratch}/t/own.txt", "w") as f:
        f.write("\n".join("\t".join(map(str, r)) for r in train) + "\nnot a number\t1\n1\t2\n")
    with open(f"{scratch}/u/own.csv", "w") as f:
        f.write("a,b,c,d,e\n" + "\n".join(",".join(map(str, r)) for r in use) + "\na,b,c,d,e\nNaN,1,1,1,1\n")
    got = line_jobs.prepare_features_from_files(
        line_jobs.Delimited(line_jobs.scan_lines(spark, f"{scratch}/t"), "\t", header=False),
        line_jobs.Delimited(line_jobs.scan_lines(spark, f"{scratch}/u")), f"{scratch}/out", n_targets=2)
    rows = [(i, "train", [float(x) for x in r[:3]], [float(x) for x in r[3:]]) for i, r in enumerate(train, 1)]
    rows += [(i + 1000, "use", [float(x) for x in r[:3]], [float(x) for x in r[3:]]) for i, r in enumerate(use, 2)]
    table = spark.createDataFrame(rows, "day_id long, split string, features array<double>, targets array<double>")
    want = {r.day_id: (r.label, r.features) for r in feat.prepare_features(table, width=3).collect()}
    found = {r.line_no + (1000 if r.split == "use" else 0): (r.label, r.features) for r in got.collect()}
    assert found == want
    bad = {(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert bad == {("own.txt", 41, "not_a_number"), ("own.txt", 42, "cell_count"), ("own.csv", 33, "not_finite")}


def test_ridge_equals_the_closed_form(spark):
    rng = np.random.RandomState(2)
    x = rng.normal(size=(200, 3)) + 5
    y = x @ [1.0, -2.0, 0.5] + 3 + rng.normal(size=200) / 10
    df = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "features array<double>, label double")
    b, w = linear.ridge(df, 3, 0.1)
    a = np.column_stack([np.ones(200), x])
    want = np.linalg.solve(a.T @ a / 200 + 0.1 * np.diag([0, 1, 1, 1]), a.T @ y / 200)
    assert np.allclose([b, *w], want)


def test_stations_fall_into_two_groups(spark, scratch):
    high, low = "\t".join(["9"] * 11), "\t".join(["1"] * 11)
    lines = [f"a\t{high}", f"a\t{high}", f"b\t{low}", f"c\t{high}", f"B\t{low}", "d\tx", f"e\t{low}\t1"]
    rows = [(i, "x/profiles/s.tsv", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string").write.parquet(f"{scratch}/load_lines.parquet")
    got = {r.name: (r.n_lines, r.cluster) for r in line_jobs.station_groups(spark, scratch).collect()}
    assert got == {"a": (2, 1), "b": (1, 0), "c": (1, 1), "B": (1, 0)}


def test_repeated_deliveries_change_nothing(spark):
    from vectorframe.plans.readings import first_deliveries

    day = dt.date(2015, 1, 1)
    nan = float("nan")
    rows = [
        (3, "train", 1, day, [1.0, nan, 0.0], None, dt.datetime(2015, 1, 3)), (2, "use", 1, day, [1.0, nan, -0.0], None, dt.datetime(2015, 1, 2)),
        (1, "train", 1, day, [1.0, nan, 0.0], None, dt.datetime(2015, 1, 4)), (9, "train", 1, day, [1.0, nan, 0.0], [0.5], dt.datetime(2015, 1, 2)),
    ]
    df = spark.createDataFrame(rows, "day_id long, split string, meter_id long, day date, features array<double>, targets array<double>, loaded_at timestamp_ntz")
    assert {(r.day_id, r.split) for r in first_deliveries(df).collect()} == {(2, "use"), (9, "train")}
