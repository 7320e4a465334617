"""The corpus pipeline over small tables made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, score string, copies int, _gone string, text_statistics int"


def made_up(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeginorstu") for _ in range(rng.randint(2, 9))) for _ in range(words))


def tables(spark, folder: str, rows: list[tuple[int, str | None]], labels: list[tuple[int | None, int | None]]) -> str:
    full = [(i, t, None if i % 7 == 0 else f"s{i % 2}", None, "x", i, "y", 1) for i, t in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_one_of_each_text_and_every_column(spark, scratch):
    near = made_up(1, 200)
    rows = [(i, made_up(100 + i, 60)) for i in range(10, 40)]
    rows += [(1, near), (2, near + " more"), (3, near.replace(" ", "\n")), (4, None), (5, ""), (10, rows[0][1]), (11, near), (50, None)]
    folder = tables(spark, f"{scratch}/odd", rows, [(i, 1) for i in range(10, 40)] + [(None, 1), (4, None)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    good = stages["quality classifier"](spark, docs, folder)
    assert good.columns == docs.columns and good.count() == len(rows)  # no text is labelled as poor
    once = stages["exact dedup"](spark, docs, folder)
    assert once.columns == docs.columns
    ids = sorted(r.doc_id for r in once.collect())
    # 3 and 5 are copies; 11 has a text of its own beside a copy, and 10 comes twice.
    assert ids == sorted([1, 2, 4, *range(10, 40), 11])
    apart = stages["n-gram Jaccard join"](spark, docs.filter("doc_id < 10"), folder)
    assert sorted(r.doc_id for r in apart.collect()) == [1, 4, 5]
    mixed = stages["mixing sources to target weights"](spark, docs.filter("doc_id > 11"), folder)
    assert mixed.columns == docs.columns and mixed.count() > 28

    final = corpus_pipeline.run(spark, folder)
    assert final.count() > 0 and final.filter("NOT decodes_to_text").count() == 0


def test_an_empty_table_gives_an_empty_result(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, f"{scratch}/empty", [], [])).count() == 0
