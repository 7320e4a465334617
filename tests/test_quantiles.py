"""Approximate quartiles are column values whose rank is within 1% of the exact one."""

from __future__ import annotations

import bisect

import numpy as np

from vectorframe.operators import stats


def test_quartile_ranks(spark):
    rng = np.random.RandomState(5)
    rows = []
    for i in range(4000):
        split = "train" if i % 4 else "use"
        feats = [float(x) for x in rng.exponential(size=11)]
        feats[3] = float(i % 7)  # many ties in one column
        rows.append((split, feats))
    df = spark.createDataFrame(rows, "split string, features array<double>")
    out = stats.approx_column_quantiles(df).collect()
    assert len(out) == 22
    for r in out:
        xs = sorted(f[r.pos] for s, f in rows if s == r.split)
        n = len(xs)
        assert r.n == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in xs
            lo, hi = bisect.bisect_left(xs, v) + 1, bisect.bisect_right(xs, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
