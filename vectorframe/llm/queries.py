"""The corpus jobs over a folder of tables, each (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table, work_dir
from . import alignment, bpe, jaccard, merkle, mixing, quality, secrets, sharding, substrings, toxicity, vector_search
from .digest_index import DigestIndex
from .token_rollup import TokenRollup, count_tokens

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _ranks(spark: SparkSession, name: str = "byte_bpe_multi_50k") -> dict[bytes, int]:
    return bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = _ranks(spark)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, ranks).select("doc_id", "ids")
    decoded = bpe.decode(encoded, ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.id_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after all
    documents were added to a new rollup as one batch."""
    names = ["byte_bpe_50k", "byte_bpe_multi_50k"]
    rollup = TokenRollup(spark, work_dir(spark, "token_rollup"))
    rollup.apply("documents", count_tokens(table(spark, tables_dir, "documents"), {n: _ranks(spark, n) for n in names}))
    return rollup.totals()


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 vectors with the largest inner products for every hundredth vector."""
    return vector_search.top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all documents into a new digest index and say which of them stay."""
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex[:12]}", work_dir(spark, "digest_index"))
    return index.add(table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn and half as large
    again as the corpus, takes from each document."""
    mix = mixing.mix(table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known patterns, and all
    spans as kind:start:end."""
    spans = F.col("spans")
    kind = F.array(*[F.lit(k) for k in secrets.KINDS])

    def count(order: int) -> F.Column:
        return F.size(F.filter(spans, lambda s: s["order"] == order)).cast("long")

    def text(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kind, s["order"] + 1), s["start"], s["end"])), ",")

    return secrets.scan(table(spark, tables_dir, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(text(F.filter(spans, lambda s: s["order"] < 3)), 256).alias("base_sha256"), text(spans).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents hold."""
    return substrings.repeated_passages(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles."""
    return jaccard.jaccard_components(table(spark, tables_dir, "documents"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, table(spark, tables_dir, "labels"))
    return quality.score(docs, model).select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def place_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to 64 shards and return where each one lies."""
    docs, folder = table(spark, tables_dir, "documents"), work_dir(spark, "shards")
    sharding.write_shards(docs, SHARDS, folder)
    # With the schema given, a table without rows can be read back too.
    return spark.read.schema(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shard string").parquet(folder)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def verify_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash all documents into one root, then check every document against it as if it
    came from elsewhere, where a fifth of the texts lost their capital letters."""
    docs = table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    columns = ["doc_id", "source", "lang", "n_chars"]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "source", merkle.leaf_digest(*columns, "text").alias("leaf"), F.when(changed, merkle.leaf_digest(*columns, small)).alias("received"))
    found = F.coalesce("row.received", "row.leaf")
    return merkle.prove_rows(leaves).select(
        "row.doc_id", "row.leaf", "subroot", "root", merkle.siblings_digest("proof").alias("proof_sha256"),
        merkle.folded(found, "proof").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer match in every document."""
    files = [alignment.read_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], f)) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align(table(spark, tables_dir, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    folder = work_dir(spark, "aligned")
    aligned.withColumn("groups_sha256", digest).drop("text", "groups").write.option("compression", "zstd").parquet(folder)
    return alignment.rate_links(spark.read.parquet(folder)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
