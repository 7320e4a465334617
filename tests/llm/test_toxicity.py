"""Toxicity on invented texts: made-up insults with changing endings among made-up words."""

import random

from pyspark.sql import functions as F

from vectorframe.llm import toxicity

SCHEMA = "doc_id long, text string, score string"


def corpus(n, seed=5):
    rng = random.Random(seed)
    syllables = ["ba", "do", "ki", "lu", "mer", "ti", "son", "ra", "vel", "ano"]
    insults, endings = ["zorg", "plimpf", "quaxo"], ["", "s", "ish", "ling", "en", "ard"]
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.choice([3, 20, 400]))]
        toxic = i % 5 == 0
        for _ in range((1 + len(words) // 50) * toxic):
            words[rng.randrange(len(words))] = (rng.choice(insults) + rng.choice(endings)).capitalize() + rng.choice(["", "!", ","])
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    return docs, labels


def test_held_out_texts_are_told_apart_whatever_their_length(spark):
    docs, labels = corpus(1500)
    odd = [(None, "zorg", "x"), (9000, None, "x"), (9001, "", "x"), (9002, "?! 12", "x"), (3, docs[3][1], "x"), (9003, "ba do " * 30_000 + "zorgish quaxo plimpfen", "x")]
    docs = spark.createDataFrame(docs + odd, SCHEMA)
    labels = spark.createDataFrame([*labels, (9000, 0), (None, 1), (9001, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scored = toxicity.score(docs, model).join(labels, "doc_id", "left").filter(toxicity.held_out("doc_id")).filter("doc_id < 1500").collect()
    caught = [r.score >= 0.5 for r in scored if r.toxic]
    wrong = [r.score >= 0.5 for r in scored if not r.toxic]
    assert len(caught) > 40 and sum(caught) >= 0.9 * len(caught) and sum(wrong) <= 0.01 * len(wrong)
    others = {r.doc_id: r.score for r in toxicity.score(docs, model).filter("doc_id >= 9000 OR doc_id IS NULL").collect()}
    assert others[9000] == others[9001] == others[9002] < 0.1 and others[None] > 0.5 and others[9003] > 0.5
    assert toxicity.score(docs, model).filter("doc_id = 3").select("score").distinct().count() == 1


def test_fewer_beginnings_than_asked_for_are_whole_paths(spark):
    docs, labels = corpus(200)
    model = toxicity.fit(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"), max_prefixes=50)
    assert 0 < len(model.keys) <= 50


def test_labels_of_one_kind_or_none_give_low_scores(spark):
    docs = spark.createDataFrame(corpus(50)[0], SCHEMA)
    for kept in ("toxic = 0", "false"):
        labels = spark.createDataFrame(corpus(50)[1], "doc_id long, toxic int").filter(kept)
        assert toxicity.score(docs, toxicity.fit(docs, labels)).filter(F.col("score") < 0.5).count() == 50
    assert toxicity.score(docs.filter("false"), toxicity.fit(docs.filter("false"), labels)).count() == 0
