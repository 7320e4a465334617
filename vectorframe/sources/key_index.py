"""Keys that were loaded before, kept so that new rows can be matched with them cheaply.

The index is a table bucketed and sorted by its key.  A join with new rows shuffles only
these; the index is read where it lies, however large it has grown.  The number of buckets
is stored with the files, so that sessions with other settings go on with the same ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import commit


class KeyIndex:
    """An index of ``key`` in the folder ``path``.  ``columns`` are the names and types of
    its table, ``buckets`` (the number of shuffle partitions unless given) counts when the
    index is made."""

    def __init__(self, spark: SparkSession, path: str, key: str, columns: str, name: str | None = None, buckets: int | None = None):
        self.spark, self.key = spark, key
        self.name = name or f"keys_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        wanted = str(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        commit(spark.range(1, numPartitions=1).select(F.lit(wanted).alias("value")), f"{path}/_buckets", fmt="text")
        self.buckets = int(spark.read.text(f"{path}/_buckets").first().value)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name).hint("merge")

    def unseen(self, rows: DataFrame) -> DataFrame:
        """``rows`` whose key the index doesn't hold."""
        return rows.repartition(self.buckets, self.key).join(self.table(), self.key, "left_anti")

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(self.name)
