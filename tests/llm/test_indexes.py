"""Digest index and token totals that are used again later."""

from vectorframe.llm import token_rollup
from vectorframe.llm.digest_index import DigestIndex
from vectorframe.llm.token_rollup import TokenRollup


def test_index_opened_with_other_settings_keeps_no_known_text(spark, tmp_path):
    texts = [(i, f"text {i % 150}") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert DigestIndex(spark, "digests_before", f"{tmp_path}/index", buckets=4).add(docs).filter("kept").count() == 150
    spark.sql("DROP TABLE digests_before")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        later = spark.createDataFrame([(1000 + i, t) for i, t in texts] + [(5000, "new"), (4999, "new")], docs.schema)
        judged = DigestIndex(spark, "digests_after", f"{tmp_path}/index").add(later)
        assert [(r.doc_id, r.keep_id, r.group_size) for r in judged.filter("kept").collect()] == [(4999, 4999, 2)]
        assert judged.filter("keep_id < 150").count() == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_small_groups_are_judged_like_large_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("vectorframe.llm.digest_index.LARGE_GROUPS", 10)
    docs = spark.createDataFrame([(i, "hot" if i % 3 else f"own {i // 6}") for i in range(300)], "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in DigestIndex(spark, "digests_groups", f"{tmp_path}/index").add(docs).collect()}
    groups = {}
    for i in range(300):
        groups.setdefault("hot" if i % 3 else i // 6, []).append(i)
    assert found == {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}


def test_batch_committed_while_folding_counts_once(spark, tmp_path, monkeypatch):
    rollup = TokenRollup(spark, f"{tmp_path}/totals")
    schema = "source string, lang string, tokenizer string, tokens long"
    rollup.apply("one", spark.createDataFrame([("a", "en", "t", 5), ("a", "en", "t", 7)], schema))
    commit = token_rollup.commit

    def meanwhile(df, path, **kwargs):
        if "/snapshots/" in path:
            monkeypatch.setattr(token_rollup, "commit", commit)
            rollup.apply("two", spark.createDataFrame([("a", "en", "t", 1)], schema))
        return commit(df, path, **kwargs)

    monkeypatch.setattr(token_rollup, "commit", meanwhile)
    rollup.fold()
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "t", 3, 13)]
