"""Placing rows on shards through a lookup table.

Each shard has its own order of preference over the slots of a table of prime size.
The shards take turns, and each claims the next slot it prefers that is still free.
All shards get the same number of slots, give or take one, and when a shard is added
or lost, few slots change hands.  A row's slot is a hash of its key, so placing it
takes one look at the table, which every task holds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # a prime, large against the number of shards


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that holds each slot; ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need different names and a slot each")
    offsets, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        offsets.append(int.from_bytes(digest[:8]) % slots)
        steps.append(int.from_bytes(digest[8:16]) % (slots - 1) + 1)
    table, free = [-1] * slots, slots
    while True:
        for shard, step in enumerate(steps):
            while table[offsets[shard]] >= 0:
                offsets[shard] = (offsets[shard] + step) % slots
            table[offsets[shard]] = shard
            free -= 1
            if not free:
                return table


def place(df: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS, out: str = "shard") -> DataFrame:
    """``df`` with the name of each row's shard as ``out``.

    Equal keys share a shard, and null is a key too.  A column already named ``out`` is
    replaced.  The table that is broadcast has ``slots`` rows, whatever ``df`` holds."""
    spark = df.sparkSession
    rows = [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots))]
    table = spark.createDataFrame(rows, f"_slot long, `{out}` string")
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots))
    return df.drop(out).withColumn("_slot", slot).join(F.broadcast(table), "_slot").drop("_slot")


def write_shards(df: DataFrame, shards: list[str], path: str, key: str = "doc_id", slots: int = SLOTS, files: int = 8) -> None:
    """Write ``df`` to one folder per shard (``shard=<name>``) under the new folder
    ``path``, each in ``files`` files, so that a shard is written by as many tasks."""
    part = F.pmod(F.xxhash64(F.lit("file"), F.col(key).cast("string")), F.lit(files))
    placed = place(df, shards, key, slots).repartition(len(shards) * files, "shard", part)
    placed.write.partitionBy("shard").parquet(path)
