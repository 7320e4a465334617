"""A Merkle manifest of a dataset, and proofs that a row belongs to it.

Every row is a leaf.  The leaves of each source form a tree in which runs of ``FAN``
neighbours are hashed together, level by level, and the roots of all sources form one
more tree.  Whoever knows its root can check any row with a few digests.

Proofs are made for many rows at once.  A block of neighbouring leaves first works out
which nodes it can't derive from its own leaves, however many of them need proving;
fetches these once; hashes what its leaves have in common once; and then spells out the
proof of each leaf without another look at the tree.

Blocks hold at most ``FAN ** LEVELS`` leaves, so neither a large source nor the tree as a
whole is ever in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.rows import dense_index
from ..session import sized, work_dir

FAN = 16
LEVELS = 3  # that one task builds over a block
BLOCK = FAN**LEVELS
PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns of a row, each ``-`` if null, else its length in bytes, a
    colon and its value as text; so no two different rows read the same."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def widths(n: int) -> list[int]:
    """Nodes of each level over n leaves, up to the root."""
    out = [n]
    while out[-1] > 1:
        out.append(-(-out[-1] // FAN))
    return out


def missing(positions: np.ndarray, n: int) -> list[tuple[int, np.ndarray]]:
    """The fewest nodes, level by level, that prove the leaves at ``positions`` of a tree
    over n leaves together: siblings that can't be derived from the leaves themselves."""
    out, have = [], np.unique(positions)
    for level, width in enumerate(widths(n)[:-1]):
        parents = np.unique(have // FAN)
        run = (parents[:, None] * FAN + np.arange(FAN)).ravel()
        out.append((level, np.setdiff1d(run[run < width], have, assume_unique=True)))
        have = parents
    return out


def _hash_runs(positions: np.ndarray, digests: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Parents of complete runs of nodes in order: positions, the digests of each run end
    to end, and where each run starts."""
    first = np.flatnonzero(np.diff(positions // FAN, prepend=-1))
    ends = [*first[1:].tolist(), len(positions)]
    return positions[first] // FAN, ["".join(digests[a:b]) for a, b in zip(first.tolist(), ends)], first


def _hashed(runs: list[str]) -> list[str]:
    return [sha256(r.encode()).hexdigest() for r in runs]


def _raise(base: int):
    """Builds up to LEVELS levels over a block of nodes of level ``base``."""

    def run(block: pa.Table) -> pa.Table:
        order = np.argsort(block["pos"].to_numpy())
        positions, digests = block["pos"].to_numpy()[order], block["digest"].take(pa.array(order)).to_pylist()
        tree, n = block["tree"][0].as_py(), block["n"][0].as_py()
        levels = widths(n)
        out = []
        for level in range(base + 1, min(base + LEVELS, len(levels) - 1) + 1):
            positions, runs, _ = _hash_runs(positions, digests)
            digests = _hashed(runs)
            out.append(pa.table({
                "tree": np.full(len(positions), tree), "n": np.full(len(positions), n), "level": np.full(len(positions), level, np.int32),
                "pos": positions, "digest": pa.array(digests, pa.string()), "top": np.full(len(positions), level == len(levels) - 1)}))
        return pa.concat_tables(out)

    return run


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proof of every leaf of a block, from the leaves and the fetched nodes."""
    places, n = leaves["pos"].to_numpy(), leaves["n"][0].as_py()
    height = len(widths(n)) - 1
    positions, first = np.unique(places, return_index=True)
    digests = leaves["digest"].take(pa.array(first)).to_pylist()
    levels, positions_of, digests_of = fetched["level"].to_numpy(), fetched["pos"].to_numpy(), fetched["digest"]
    before, after, index = [], [], np.zeros((len(places), height), np.int64)
    for level in range(height):
        more = np.flatnonzero(levels == level)
        own = positions
        positions = np.concatenate((own, positions_of[more]))
        order = np.argsort(positions)
        both = digests + digests_of.take(pa.array(more)).to_pylist()
        positions, digests = positions[order], [both[i] for i in order.tolist()]
        at = np.searchsorted(positions, own)
        parents, runs, starts = _hash_runs(positions, digests)
        parent = np.searchsorted(parents, own // FAN)
        cuts = (at - starts[parent]) * 64
        index[:, level] = len(before) + np.searchsorted(own, places // FAN**level)
        before += [runs[p][:c] for p, c in zip(parent.tolist(), cuts.tolist())]
        after += [runs[p][c + 64 :] for p, c in zip(parent.tolist(), cuts.tolist())]
        positions, digests = parents, _hashed(runs)
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    ends = pa.array(np.arange(len(places) + 1, dtype=np.int32) * height)
    return leaves.append_column("proof", pa.ListArray.from_arrays(ends, steps.take(pa.array(index.ravel()))))


@dataclass(frozen=True)
class Tree:
    """Leaves (tree, pos, n, digest and other columns) and the nodes over them, written
    by level under ``folder``.  One table can hold many trees."""

    leaves: DataFrame
    folder: str

    def build(self) -> Tree:
        """Write all nodes.  Each pass adds LEVELS levels and hands on one digest a block."""
        most = self.leaves.agg(F.max("n")).first()[0] or 0
        level = self.leaves.select("tree", "n", "pos", "digest")
        level.select("*", (F.col("n") == 1).alias("top"), F.lit(0).alias("level")).write.partitionBy("level").parquet(self.folder)
        level = level.filter("n > 1")
        for base in range(0, len(widths(most)) - 1, LEVELS):
            blocks = level.groupBy("tree", F.floor(F.col("pos") / BLOCK)).applyInArrow(
                _raise(base), "tree long, n long, level int, pos long, digest string, top boolean")
            blocks.write.partitionBy("level").mode("append").parquet(self.folder)
            level = self.nodes().filter((F.col("level") == base + LEVELS) & ~F.col("top"))
        return self

    def nodes(self) -> DataFrame:
        schema = "tree long, n long, pos long, digest string, top boolean, level int"
        return self.leaves.sparkSession.read.schema(schema).parquet(self.folder)

    def roots(self) -> DataFrame:
        """(tree, root)"""
        return self.nodes().filter("top").select("tree", F.col("digest").alias("root"))

    def prove(self, leaves: DataFrame | None = None) -> DataFrame:
        """``leaves`` (all, or some of them) with ``proof``: for each level, the digests of
        the siblings before and after the node on the way to the root."""
        leaves = self.leaves if leaves is None else leaves
        block = F.floor(F.col("pos") / BLOCK).alias("block")

        def ask(places: pa.Table) -> pa.Table:
            wanted = missing(places["pos"].to_numpy(), places["n"][0].as_py())
            positions = np.concatenate([p for _, p in wanted] or [np.zeros(0, np.int64)])
            levels = np.repeat(np.array([k for k, _ in wanted], np.int32), [len(p) for _, p in wanted])
            tree = places["tree"][0].as_py()
            return pa.table({"tree": np.full(len(positions), tree), "block": np.full(len(positions), places["block"][0].as_py()), "level": levels, "pos": positions})

        asked = sized(leaves.select("tree", "n", "pos", block).groupBy("tree", "block").applyInArrow(ask, "tree long, block long, level int, pos long"))
        # Complete blocks need no leaves, and then no leaves are read.
        levels = [r.level for r in asked.select("level").distinct().collect()]
        nodes = self.nodes().filter(F.col("level").isin(levels)) if levels else self.nodes().filter("false")
        fetched = asked.join(nodes.select("tree", "level", "pos", "digest"), ["tree", "level", "pos"])
        proven = T.StructType([*leaves.schema, T.StructField("proof", PROOF)])
        return leaves.groupBy("tree", block).cogroup(fetched.groupBy("tree", "block")).applyInArrow(_expand, proven)


def prove_rows(rows: DataFrame, source: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Build the manifest of ``rows`` and prove each of them: ``row`` (its columns as
    given), ``subroot`` of its source, ``root`` and ``proof``.

    The leaves of a source ascend by ``order``, nulls first, and then by ``leaf``, so
    repeated rows are neighbours and each has its own proof.  Sources ascend by their
    bytes; a null source is one of its own and comes first.  A table without rows has no
    root and gives no rows."""
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "manifest")
    named = rows.select(F.col(source).alias("source"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    # Written first, so that finding the ranges of the order doesn't hash texts again.
    dense_index(sized(named), ["source", "order", "digest"]).drop("order").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    trees = sized(leaves.groupBy("source").agg(F.min("idx").alias("first"), F.count("*").alias("n")))
    trees = sized(dense_index(trees, ["first"], "tree").withColumnRenamed("source", "name"))
    placed = leaves.join(trees, F.col("source").eqNullSafe(F.col("name"))).select("tree", (F.col("idx") - F.col("first")).alias("pos"), "n", "digest", "row")

    low = Tree(placed, f"{folder}/rows").build()
    count = F.lit(trees.count())
    subroots = sized(low.roots().select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), count.cast("long").alias("n"), F.col("root").alias("digest")))
    high = Tree(subroots, f"{folder}/sources").build()
    root = high.roots().first()
    above = sized(high.prove().select(F.col("pos").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("above")))
    return low.prove().join(above, "tree").select(
        "row", "subroot", F.lit(root.root if root else None).cast("string").alias("root"), F.concat("proof", "above").alias("proof"))


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf leads to with its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings_digest(proof: str | Column) -> Column:
    """SHA-256 over the siblings of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
