"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text seen so far, bucketed and
sorted by digest.  New documents are first reduced to one row per digest (inside
each task, then across tasks), matched with the index by a sort-merge anti-join
that leaves the index where it is, and only digests not seen before are appended.
The largest groups of copies are told apart by a broadcast, the others by a join.
Texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import sized, work_dir
from ..sources.key_index import KeyIndex

# Runs of these become one blank before texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Groups of copies that are joined by a broadcast at most, so that none fills a task.
LARGE_GROUPS = 10_000


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text with each run of white space replaced by one blank; null
    counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


class DigestIndex:
    """An index kept as table ``name`` with its files in ``path``.

    A later session that names the same path goes on with the same index.  The number of
    buckets is fixed when the index is made, and stored with it."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int | None = None):
        self.spark = spark
        self.index = KeyIndex(spark, path, "digest", "digest STRING, keep_id BIGINT", name, buckets)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
        """Add ``docs`` and decide which of them stay.

        Returns one row per row of ``docs``: the id, ``keep_id`` (the id under which
        the text is in the index), ``group_size`` (rows of ``docs`` with this text),
        ``kept`` and ``text_sha256``.  A text that the index held before keeps its
        earlier id, so its new copies all go; among new copies the smallest id stays.
        Rows with the same id and text stay or go together.  A null id stays only
        when no copy has an id."""
        folder = work_dir(self.spark, "digests")
        docs.select(F.col(id_col).cast("long").alias("id"), text_digest(text).alias("digest")).write.parquet(folder)
        digests = self.spark.read.parquet(folder)
        groups = digests.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("group_size"))
        self.index.append(self.index.unseen(groups).select("digest", F.col("first_id").alias("keep_id")))
        held = groups.join(self.index.table(), "digest")
        # Fewer than LARGE_GROUPS groups can each hold a larger share of the rows than this.
        large = F.col("group_size") > max(1, digests.count() // LARGE_GROUPS)
        few = F.broadcast(sized(held.filter(large)))
        judged = digests.join(few, "digest").unionByName(digests.join(few, "digest", "left_anti").join(held.filter(~large), "digest"))
        return judged.select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
