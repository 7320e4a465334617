"""Row order: gap-free row numbers and positional alignment of tables.

DataFrames have no order, and a window over the whole table would put every
row in one task.  ``dense_index`` numbers rows in parallel instead:

1. rows are cut into ranges of the order, one per task, and written so;
2. each range is counted, and a running total over the counts (one row per
   range) gives each range's first index;
3. within a range, ``row_number`` over the order gives the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir


def dense_index(df: DataFrame, order_cols: list[str], out: str = "idx", ranges: int | None = None) -> DataFrame:
    """``df`` with ``out``: the 0-based position in ``order_cols`` order.  There are as
    many ranges as shuffle partitions unless ``ranges`` says otherwise."""
    path = work_dir(df.sparkSession, "row_order")
    parts = [ranges] if ranges else []
    df.repartitionByRange(*parts, *order_cols).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    tagged = df.sparkSession.read.parquet(path)
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_range").orderBy(*order_cols)
    # One row per range, whatever the table holds.
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_off") + F.row_number().over(within) - 1)
        .drop("_range", "_off")
    )


def row_index(df: DataFrame, key: str, out: str = "idx", ranges: int | None = None) -> DataFrame:
    """Number rows from 0 in ``key`` order without gaps."""
    return dense_index(df, [key], out, ranges)


def line_index(lines: DataFrame, file_col: str = "file_name", pos_col: str = "line_no",
               out: str = "idx", ranges: int | None = None) -> DataFrame:
    """Number lines from 0 in (file name, position) order without gaps.  A large
    file spans several ranges, so many tasks number it."""
    return dense_index(lines, [file_col, pos_col], out, ranges)


def running_totals(df: DataFrame, group: str, order: str, columns: list[str]) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its total over the rows of the same
    ``group`` up to this one in ``order``, which no two rows of a group share.  As with row
    numbers, a large group spans several ranges, and only these are put in order."""
    path = work_dir(df.sparkSession, "running_totals")
    df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    tagged = df.sparkSession.read.parquet(path)
    sums = tagged.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy(group, "_range").orderBy(order)
    joined = tagged.join(offsets, [group, "_range"])
    return joined.withColumns({c: F.col(f"_{c}") + F.sum(c).over(within) for c in columns}).select(df.columns)


def zip_rows(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Pair the i-th row of ``left`` (in ``left_key`` order) with the i-th row of
    ``right``; fails when the two hold different numbers of rows."""
    li = row_index(left, left_key).withColumnRenamed(left_key, "left_id")
    ri = row_index(right, right_key).withColumnRenamed(right_key, "right_id")
    joined = li.join(ri, "idx", "full")
    return joined.select(
        "idx",
        F.when(F.col("left_id").isNull() | F.col("right_id").isNull(),
               F.raise_error(F.lit("zip_rows: the tables hold different numbers of rows")))
        .otherwise(F.col("left_id")).alias("left_id"),
        "right_id",
        *[c for c in joined.columns if c not in ("idx", "left_id", "right_id")],
    )


def append_by_index(vectors: DataFrame, values: DataFrame, key: str, vector: str = "features") -> DataFrame:
    """Append the value numbered i to the vector numbered i (vectors numbered in
    ``key`` order); an unmatched number on either side fails the job."""
    indexed = row_index(vectors, key)
    joined = indexed.join(values.select("idx", "value"), "idx", "full")
    unmatched = F.col(key).isNull() | F.col("value").isNull()
    return joined.select(
        F.when(unmatched, F.raise_error(F.lit("append_by_index: unmatched position"))).otherwise(F.col(key)).alias(key),
        F.concat(F.col(vector), F.array(F.col("value").cast("double"))).alias("vector"),
    )

