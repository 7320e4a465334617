"""From raw documents to token ids: drop poor texts, exact copies and near copies,
mix the sources to their weights, and encode what is left.

Each stage works on everything its predecessor kept.  ``run`` writes every stage's
result to the shared folder and reads it back, so a stopped or failed stage never
repeats the ones before it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.llm import bpe, jaccard, mixing, quality
from vectorframe.llm.digest_index import DigestIndex
from vectorframe.session import sized, table, work_dir

# Documents whose probability of good quality is lower are dropped.
LEAST_SCORE = 0.3


def _without(docs: DataFrame, judged: DataFrame, gone: str) -> DataFrame:
    """``docs`` without the ids of which every row is ``gone``; rows without an id stay,
    and so do different texts under one id as long as one of them stays."""
    dropped = judged.groupBy("doc_id").agg(F.every(F.expr(gone)).alias("_gone")).filter("_gone")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules learned from ``labels`` do not reject."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"))
    # Other columns travel in one, so that their names can't clash with those of the scoring.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    kept = quality.score(docs.select("text", others), model).filter(F.col("score") >= LEAST_SCORE)
    return kept.select(*[c if c == "text" else f"others.{c}" for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text.  Rows that repeat an id and its text become one."""
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex[:12]}", work_dir(spark, "digest_index"))
    judged = sized(index.add(docs))
    again = judged.filter("kept").groupBy("doc_id").count().filter("count > 1")
    once = docs.join(again, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return _without(once, judged, "NOT kept").unionByName(_without(repeated, judged, "NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar five-word shingles."""
    groups = jaccard.jaccard_components(docs)
    return _without(docs, groups, "doc_id <> component_id")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them, in its order.  Rows
    without an id take part; null and empty texts hold no words and come along once if
    their place lies before the end of the mix."""
    return mixing.in_order(docs, sized(mixing.mix(docs)))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = docs.select("doc_id", "lang", "source", F.sha2(F.coalesce("text", F.lit("")), 256).alias("_digest"), "text")
    decoded = bpe.decode(bpe.encode(texts, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
        (F.sha2("decoded", 256) == F.col("_digest")).alias("decodes_to_text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
