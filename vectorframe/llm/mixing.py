"""Mixing sources to target weights by weighted fair queueing.

The documents of each source are shuffled by a seeded hash.  A document's virtual
finish time is the number of words its source has sent up to its end, divided by
the source's target; a source that must be repeated sends its documents again in
the same order.  All sources together are then served in order of finish time
until the total budget is spent, which leaves each of them near its target at
every point of the mix.

Running totals never need a whole source in one task: hash ranges are summed
first, and only within one range are documents put in order.  In the same way all
copies are range-sorted by finish time, and only the range in which the budget runs
out is added up row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Target of each source: ``weights`` in turn to the sources by code point, null
    last, of ``share`` times all words.  No target exceeds ``limit`` times its
    source; the excess goes to the others by weight.

    Works on one row per source."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1)
    sources = sources.select("*", weight.alias("weight"), (F.col("source_size") * limit).alias("most"))
    # Sources reach their limits in order of most / weight.  The common level is that
    # of the first source that stays below its own limit.
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * share
    levels = sources.select("*", ((total - spent) / open_weight).alias("level"), F.row_number().over(full).alias("place"))
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("place", "level"))).over(Window.partitionBy())["level"]
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    limit: int = 2,
    seed: int = 7,
    id_col: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: the id, ``size`` in words, the source's
    ``source_size`` and ``target``, ``copies`` (0 to ``limit``) and ``finish``, the
    virtual time at which its first copy ends.  A document on the cut is taken if
    at least half of it lies before the cut.  Null and empty texts have size 0, a
    null source is a source of its own, and sources without words are not taken."""
    spark = docs.sparkSession
    folder = work_dir(spark, "mix")
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64(F.col(id_col).cast("string"), F.lit(seed))
    docs.select(
        F.col(id_col).alias("id"), F.col(source).alias("source"), words.alias("size"), order.alias("order"),
        F.shiftrightunsigned(order, 52).cast("int").alias("range"),
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    # Unsigned order of the hash: by range (its first 12 bits), then by the rest.
    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).drop("range_size")
    targets = source_targets(sizes, weights, share, limit)
    offsets = _join_source(offsets, targets, [])
    within = Window.partitionBy("source", "range").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queue = _join_source(sizes, offsets, ["range"]).withColumn("sent", F.col("offset") + F.sum("size").over(within))
    queue.select("id", "size", "source_size", "target", "sent").write.parquet(f"{folder}/queue")
    queue = spark.read.parquet(f"{folder}/queue")

    cut = _cut(queue, limit, f"{folder}/served")
    # Copy c (from 0) is taken when c * source_size + sent - size / 2 <= cut * target.
    before = F.lit(cut) * F.col("target") - F.col("sent") + F.col("size") / 2
    copies = F.coalesce(F.floor(F.try_divide(before, F.col("source_size"))) + 1, F.lit(0))
    return queue.select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.greatest(F.lit(0), F.least(F.lit(limit), copies)).cast("int").alias("copies"),
        F.try_divide("sent", "target").alias("finish"),
    )


def _join_source(left: DataFrame, right: DataFrame, also: list[str]) -> DataFrame:
    right = right.select(*[F.col(c).alias(f"r_{c}" if c in ("source", *also) else c) for c in right.columns])
    same: Column = left["source"].eqNullSafe(right["r_source"])
    for c in also:
        same = same & (left[c] == right[f"r_{c}"])
    return left.join(right, same).drop("r_source", *[f"r_{c}" for c in also])


def _cut(queue: DataFrame, limit: int, folder: str) -> float:
    """The virtual time at which all sources together have sent the sum of their targets."""
    spark = queue.sparkSession
    budget = queue.groupBy("source_size", "target").agg(F.sum("size").alias("n")).agg(
        F.sum(F.try_divide(F.col("n") * F.col("target"), F.col("source_size")))).first()[0]
    if not budget:
        return 0.0
    copies = queue.filter("size > 0 AND target > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(limit - 1))).alias("copy"))
    served = copies.select("id", "size", ((F.col("copy") * F.col("source_size") + F.col("sent")) / F.col("target")).alias("finish"))
    served.repartitionByRange("finish", "id").select("*", F.spark_partition_id().alias("range")).write.parquet(folder)
    served = spark.read.parquet(folder)

    # One row per range, so the window over them is small.
    ranges = served.groupBy("range").agg(F.sum("size").alias("n"))
    ranges = ranges.withColumn("run", F.sum("n").over(Window.orderBy("range")))
    last = ranges.filter(F.col("run") >= int(budget)).orderBy("range").first()
    if last is None:
        return 1.0
    run = F.sum("size").over(Window.orderBy("finish", "id").rowsBetween(Window.unboundedPreceding, 0)) + (last["run"] - last["n"])
    edge = served.filter(F.col("range") == last["range"]).withColumn("run", run)
    return edge.filter(F.col("run") >= int(budget)).agg(F.min("finish")).first()[0]


def in_order(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mixed``, the result of :func:`mix`, takes them,
    range-sorted by the finish time of each copy, so that every stretch of the output
    holds the sources near their weights.

    Rows that share an id, those without one included, are taken equally often."""
    again = F.try_divide("source_size", "target")  # how much later the next copy ends
    taken = mixed.filter("copies > 0").groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.struct("copies", (-F.col("finish")).alias("back"), again.alias("again"))).alias("best"))
    places = taken.select("id", F.posexplode(F.sequence(F.lit(1), "best.copies")).alias("copy", "_"), "best")
    places = places.select("id", (F.col("copy") * F.col("best.again") - F.col("best.back")).alias("finish"))
    # The documents travel in one column, so that their names can't clash.
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    served = whole.join(places, F.col(f"doc.{id_col}").eqNullSafe(F.col("id"))).orderBy("finish", "id")
    return served.select("doc.*")
