"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that occurs in ``links`` (columns a, b).

    Each round joins every node with its smallest neighbour and keeps the links that
    still lead from one joined node to another.  When node ids are in no particular
    order along the links, as with hashes, the links shrink by a constant factor a
    round.  Rounds are written to the shared folder, so a lost executor costs one
    round at most.  Nothing but a count reaches the driver."""
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    steps: list[DataFrame] = []
    links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(f"{folder}/links-0")
    while True:
        left = spark.read.parquet(f"{folder}/links-{len(steps)}")
        if left.isEmpty():
            break
        both = left.unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("joined")).write.parquet(f"{folder}/joined-{len(steps)}")
        step = spark.read.parquet(f"{folder}/joined-{len(steps)}")
        a = step.select(F.col("node").alias("a"), F.col("joined").alias("ja"))
        b = step.select(F.col("node").alias("b"), F.col("joined").alias("jb"))
        moved = left.join(a, "a").join(b, "b").filter("ja <> jb")
        steps.append(step)
        moved.select(F.least("ja", "jb").alias("a"), F.greatest("ja", "jb").alias("b")).distinct().write.parquet(f"{folder}/links-{len(steps)}")
    if not steps:
        return spark.createDataFrame([], links.select(F.col("a").alias("node"), F.col("a").alias("component")).schema)
    found = steps[0].select("node", F.col("joined").alias("component"))
    for step in steps[1:]:
        later = step.select(F.col("node").alias("component"), F.col("joined").alias("later"))
        found = found.join(later, "component", "left").select("node", F.coalesce("later", "component").alias("component"))
    return found
