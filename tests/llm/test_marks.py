"""The filter of hashes, and repeated passages when there are too many for it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from vectorframe.llm.marks import marked, marks


def test_few_other_hashes_pass_however_many_are_marked(spark):
    n = 3_000_000
    bits = marks(spark.range(n).select(F.xxhash64("id").alias("h")), "h", n)
    own = spark.range(1000).select(F.xxhash64("id").alias("h")).toArrow().column("h").to_numpy()
    others = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 100_000)
    assert marked(bits, own).all()
    assert marked(bits, others).mean() < 0.05
