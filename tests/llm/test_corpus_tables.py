"""Mixing, sharding, vector search and quality, on small tables made for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vectorframe.llm import mixing, quality, queries, sharding, vector_search
from vectorframe.llm.components import components


def test_targets_share_the_excess_of_full_sources(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500), ("z", 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    # a is full at 20; b, c and null weigh 1, 2 and 1, and null is last.  z is empty.
    left = 1.5 * 2510 - 20
    assert got["a"] == 20 and got["z"] == 0
    assert np.isclose(got[None], 1000) or np.isclose(got[None], left / 4)
    assert np.isclose(sum(got.values()), 1.5 * 2510)


def test_mix_takes_each_source_near_its_target(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None]), i) for i in range(3000)] + [(5000, None, "b", 1), (5001, "", "only empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    taken, targets, source = Counter(), {}, {r[0]: r[2] for r in rows}
    for r in got:
        assert 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.size * r.copies
        targets[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 60 for s, t in targets.items())
    again = {r.doc_id: r.copies for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in got}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_lookup_table_is_even_and_moves_few_slots_when_a_shard_goes():
    names = [f"n{i}" for i in range(10)]
    full, less = sharding.lookup_table(names, 5003), sharding.lookup_table(names[:-1], 5003)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    moved = sum(a != b for a, b in zip(full, less) if a != 9)
    assert moved < 0.2 * 5003


def test_placement_is_by_key_and_keeps_every_row(spark, scratch):
    rows = [(i // 2, "x", i) for i in range(400)] + [(None, "x", 1), (None, "y", 2)]
    df = spark.createDataFrame(rows, "doc_id long, shard string, n int")
    got = sharding.place(df, ["a", "b", "c"], slots=101).collect()
    assert len(got) == len(rows) and len({(r.doc_id, r.shard) for r in got}) == 201
    sharding.write_shards(df, ["a", "b", "c"], f"{scratch}/shards", slots=101, files=2)
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)


def test_placed_documents_are_written_to_their_shards_whole(spark, scratch, monkeypatch):
    rows = [(i, f"text {i}" * (i % 7), "hot" if i % 3 else None) for i in range(300)] + [(None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    monkeypatch.setattr(queries, "work_dir", lambda spark, job: f"{scratch}/{job}")
    docs.write.parquet(f"{scratch}/documents.parquet")
    placed = {(r.doc_id, r.shard) for r in queries.place_documents(spark, scratch).collect()}
    assert placed == {(r.doc_id, r.shard) for r in sharding.place(docs, queries.SHARDS).collect()}
    written = spark.read.parquet(f"{scratch}/shards").select(docs.columns)
    assert Counter(map(tuple, written.collect())) == Counter(rows)

    monkeypatch.setattr(queries, "work_dir", lambda spark, job: f"{scratch}/none/{job}")
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert queries.place_documents(spark, f"{scratch}/none").count() == 0


def test_top_k_equals_a_full_comparison(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=8).round(2).tolist() for _ in range(300)] + [[0.5] * 8] * 40
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [], [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, score int")
    got: dict[int, list] = {}
    for r in vector_search.top_k(df, F.col("vec_id") % 20 == 0, pivots=5, block=64, query_block=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    m = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(int)
    for q in range(0, len(vectors), 20):
        scores = m @ m[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:10]
        assert got.pop(q) == [(i, -s) for s, i in best]
    assert not got
    assert vector_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-(10**12), 10**12), 300)
    links = [(ids[i], ids[i + 1]) for i in range(99)] + [(ids[100], x) for x in ids[101:200]] + [(ids[250], ids[250])]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: min(g) for g in (ids[:100], ids[100:200]) for x in g}


def test_quality_rules_tell_held_out_texts_apart(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(1500):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
        bad = rng.random() < 0.3
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), "x"))
        labels.append((i, int(not bad)))
    rows += [(2000, None, "x"), (2001, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit(docs, marks)
    scored = quality.score(docs, model).withColumn("held_out", quality.held_out("doc_id"))
    got = {r.doc_id: r for r in scored.collect()}
    held = [(got[i].score >= 0.3) == bool(q) for i, q in labels if got[i].held_out]
    assert sum(held) / len(held) > 0.98
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == len(rows)
    one_class = quality.fit(docs, marks.filter("quality = 1"))
    assert quality.score(docs, one_class).filter("score < 0.3").count() == 0


def test_the_mix_equals_a_plain_queue_and_keeps_its_weights_throughout(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(1, 40), "abc"[min(i % 5, 2)]) for i in range(1500)] + [(None, "x y", "a"), (5000, None, "b"), (5001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, share=0.9)
    got = mixed.collect()
    assert len(got) == len(rows)
    queue = sorted((c * r.source_size / r.target + r.finish, r.doc_id or -1, r.size, r.target) for r in got if r.size for c in range(2))
    budget, spent, cut = sum({r.source_size: r.target for r in got}.values()), 0, None
    for finish, _, size, _ in queue:
        spent += size
        cut = finish
        if spent >= int(budget):
            break
    for r in got:
        if r.size:
            ends = [c * r.source_size / r.target + r.finish - r.size / 2 / r.target for c in range(2)]
            assert r.copies == sum(end <= cut for end in ends)

    served = [r for r in mixing.in_order(docs, mixed).collect() if r.text and r.text.strip()]
    assert Counter(r.doc_id for r in served) == {r.doc_id: r.copies for r in got if r.size and r.copies}
    share = {r.source_size: r.target / budget for r in got if r.size}
    names = {s: next(r.source_size for r in got if r.doc_id == i) for i, _, s in rows[:5]}
    for part in (0.2, 0.5, 1):
        words = Counter()
        for r in served[: int(len(served) * part)]:
            words[r.source] += len(r.text.split())
        for source, n in words.items():
            assert abs(n / words.total() - share[names[source]]) < 0.03
