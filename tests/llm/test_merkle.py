"""The manifest against a tree built in plain Python."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorframe.llm import merkle, queries


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root over ``nodes`` and, for each of them, the runs it passes and its place there."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            start = place // 16 * 16
            path.append((nodes[start : start + 16], place - start))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        places = [p // 16 for p in places]
    return (nodes[0] if nodes else None), paths


def expected(rows):
    """By (doc_id, leaf): subroot, root, digest of the siblings, root found, verified."""

    def leaf(row, text):
        values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, text)]
        return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])

    sources = {}
    for row in rows:
        sources.setdefault(row.source, []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        own = sorted(sources[name], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        trees[name] = own, *climb([leaf(r, r.text) for r in own])
    root, above = climb([trees[name][1] for name in names])
    out = []
    for name, over in zip(names, above):
        own, subroot, paths = trees[name]
        for row, path in zip(own, paths):
            text = row.text
            if text is not None and row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node, siblings = leaf(row, text), []
            for run, at in [*path, *over]:
                siblings += run[:at] + run[at + 1 :]
                node = digest(*run[:at], node, *run[at + 1 :])
            out.append((row.doc_id, leaf(row, row.text), subroot, root, digest(*siblings), node, node == root))
    return sorted(out, key=str)


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 5000, None: 17, "b": 1, "é": 16, "": 3}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path, sizes):
    rows, k = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            k += 1
            text = [None, "", "Éa B c", f"Text {k}", "lower"][k % 5]
            rows.append((None if k % 97 == 3 else k // 2 * 3 - 50, text, "en" if k % 4 else None, source, k % 7 or None))
    spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.verify_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == expected(spark.read.parquet(f"{tmp_path}/documents.parquet").collect())


def test_a_few_leaves_need_the_fewest_nodes_and_give_the_same_proofs(spark, tmp_path):
    n = 5000
    leaves = spark.range(n).select(F.lit(0).cast("long").alias("tree"), F.col("id").alias("pos"), F.lit(n).cast("long").alias("n"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    tree = merkle.Tree(leaves, f"{tmp_path}/nodes").build()
    some = [3, 5, 700, 4999]
    all_proofs = {r.pos: r.proof for r in tree.prove().filter(F.col("pos").isin(some)).collect()}
    assert {r.pos: r.proof for r in tree.prove(leaves.filter(F.col("pos").isin(some))).collect()} == all_proofs
    # 3 and 5 share their siblings, and no node that the leaves give is asked for.
    asked = {level: positions.tolist() for level, positions in merkle.missing(np.array([3, 5]), n)}
    assert asked[0] == [0, 1, 2, 4, *range(6, 16)] and asked[1] == list(range(1, 16)) and asked[3] == [1]
