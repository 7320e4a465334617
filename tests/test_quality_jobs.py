"""Data-quality jobs over a table built here, with one hot group of copies."""

from __future__ import annotations

import datetime as dt
import os

from vectorframe.plans import readings


def test_redeliveries_with_a_hot_group(spark, scratch):
    day = dt.date(2015, 3, 1)
    base = dt.datetime(2015, 3, 2)
    rows = []
    # One reading delivered 1,000 times: a third of the table.
    for i in range(1000):
        rows.append((10_000 + i, "train", 7, day, [1.0, 2.0], [0.3], base + dt.timedelta(minutes=i)))
    # Readings delivered once, and one delivered twice with a null target.
    for i in range(1998):
        rows.append((i, "use", 8, day + dt.timedelta(days=i), [float(i), 0.0], [0.1], base))
    rows.append((5000, "train", 9, day, [3.0], None, base + dt.timedelta(days=1)))
    rows.append((5001, "train", 9, day, [3.0], None, base))
    df = spark.createDataFrame(
        rows,
        "day_id long, split string, meter_id long, day date, features array<double>, targets array<double>, loaded_at timestamp_ntz",
    )
    folder = os.path.join(scratch, "tables")
    df.write.parquet(os.path.join(folder, "load_days.parquet"))
    out = readings.reading_redeliveries(spark, folder).collect()
    hot = [r for r in out if r.meter_id == 7]
    assert len(hot) == 999 and {r.first_day_id for r in hot} == {10_000} and {r.deliveries for r in hot} == {1000}
    other = [r for r in out if r.meter_id == 9]
    assert [(r.day_id, r.first_day_id, r.deliveries) for r in other] == [(5000, 5001, 2)]
    assert len(out) == 1000


def test_late_reading_profile_classes(spark, scratch):
    day = dt.date(2015, 3, 1)
    delays = [0, 1, 5, 45, 150, 400, -1]
    rows = [(i, "train", 1, day, [1.0], [0.1], dt.datetime(2015, 3, 1, 12) + dt.timedelta(days=d))
            for i, d in enumerate(delays)]
    df = spark.createDataFrame(
        rows,
        "day_id long, split string, meter_id long, day date, features array<double>, targets array<double>, loaded_at timestamp_ntz",
    )
    folder = os.path.join(scratch, "tables")
    df.write.parquet(os.path.join(folder, "load_days.parquet"))
    out = {r.lateness: (r.n, r.max_days) for r in readings.late_reading_profile(spark, folder).collect()}
    assert out == {
        "same or next day": (2, 1),
        "2-29 days": (1, 5),
        "30-99 days": (1, 45),
        "100-199 days": (1, 150),
        "200 days or more": (1, 400),
        "before its day": (1, -1),
    }


def test_meter_column_drift_by_brute_force(spark, scratch):
    rng = __import__("numpy").random.RandomState(7)
    rows, by = [], {}
    for i in range(300):
        meter = i % 4
        split = "train" if i % 3 else "use"
        feats = [float(x) for x in rng.normal(size=11) + (meter if split == "use" else 0)]
        rows.append((i, split, meter, dt.date(2015, 1, 1), feats, [0.2], dt.datetime(2015, 1, 2)))
        by.setdefault((meter, split), []).append(feats)
    rows.append((999, "use", 9, dt.date(2015, 1, 1), [1.0] * 11, [0.2], dt.datetime(2015, 1, 2)))  # no train rows
    rows.append((1000, "train", 1, dt.date(2015, 9, 1), [99.0] * 11, [0.2], dt.datetime(2015, 9, 2)))  # other months
    df = spark.createDataFrame(
        rows,
        "day_id long, split string, meter_id long, day date, features array<double>, targets array<double>, loaded_at timestamp_ntz",
    )
    most = [max(abs(r[4][j]) for r in rows if r[3].month <= 7) for j in range(11)]
    folder = os.path.join(scratch, "tables")
    df.write.parquet(os.path.join(folder, "load_days.parquet"))
    out = {r.meter_id: r for r in readings.meter_column_drift(spark, folder).collect()}
    assert set(out) == {0, 1, 2, 3}
    for m in range(4):
        t = [sum(c) / len(c) for c in zip(*by[(m, "train")])]
        u = [sum(c) / len(c) for c in zip(*by[(m, "use")])]
        want = sum(((u[j] - t[j]) / most[j]) ** 2 for j in (0, 1, 8, 9, 10)) ** 0.5
        assert abs(out[m].distance - want) < 1e-9
        assert (out[m].n_train, out[m].n_use) == (len(by[(m, "train")]), len(by[(m, "use")]))


def test_images_split_anew_keep_copies_together(spark, small_dir):
    from vectorframe.plans import digits

    found = digits.split_digit_images(spark, small_dir).collect()
    split = {r.image_id: r.split for r in found}
    images = digits._valid(spark, small_dir).select("image_id", "pixels").collect()
    assert len(found) == len(images)
    sets = {}
    for r in images:
        sets.setdefault(tuple(r.pixels), set()).add(split[r.image_id])
    assert all(len(s) == 1 for s in sets.values())
    share = sum(s == {"test"} for s in sets.values()) / len(sets)
    assert abs(share - 1 / 7) <= 2 / len(sets) ** 0.5
