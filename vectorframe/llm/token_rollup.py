"""Token totals by source, language and tokenizer version, kept up to date by changes.

A batch of changes is reduced to signed sums per group and committed as one small
table named after the batch.  Totals are the sum of all committed batches, so they
never depend on the order of batches, and a batch that is delivered again changes
nothing.  From time to time ``fold`` adds the batches so far into one snapshot, and
later totals read only that and newer batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import commit, list_dirs
from .bpe import SPLIT_PATTERN
from .kernels import slices, text_bytes

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, vocabularies: dict[str, dict[bytes, int]]) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) for every document and tokenizer
    version; null and empty texts have 0 tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = {
            name: tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
            for name, ranks in shared.value.items()
        }
        for batch in batches:
            for i, j in slices(text_bytes(batch.column(3))[1]):
                texts = [t or "" for t in batch.column(3).slice(i, j - i).to_pylist()]
                for name, encoder in encoders.items():
                    counts = pa.array([len(encoder.encode_ordinary(t)) for t in texts], pa.int64())
                    named = pa.array([name] * len(texts), pa.string())
                    group = [batch.column(k).slice(i, j - i) for k in range(3)]
                    yield pa.RecordBatch.from_arrays([*group, named, counts], ["doc_id", *GROUP, "tokens"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    return columns.mapInArrow(run, "doc_id long, source string, lang string, tokenizer string, tokens long")


class TokenRollup:
    """Totals kept in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Commit a batch of changes once; False if it was committed before.

        ``changes`` has the group columns, ``tokens`` (the count from now on, null for a
        deleted document) and, if documents are deleted or counted anew, ``old_tokens``
        (the count until now, null for a new document).  Rows with neither count change
        nothing.  Null sources and languages are groups of their own.  A document that
        moves to another group is deleted from one and added to the other."""
        old = F.col("old_tokens") if "old_tokens" in changes.columns else F.lit(None)
        sums = changes.groupBy(*GROUP).agg(
            F.sum(F.col("tokens").isNotNull().cast("long") - old.isNotNull().cast("long")).alias("documents"),
            F.sum(F.coalesce("tokens", F.lit(0)) - F.coalesce(old, F.lit(0)).cast("long")).alias("tokens"),
        )
        return commit(sums.coalesce(1), f"{self.path}/batches/{batch}")

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) over all committed batches."""
        return self._sum(self._parts()[0])

    def _sum(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
        sums = self.spark.read.parquet(*parts).groupBy(*GROUP)
        return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))

    def fold(self) -> None:
        """Add all batches so far into a new snapshot; the batches stay as they are.  A
        batch that is committed meanwhile is not in it, and is added by later totals."""
        parts, batches = self._parts()
        if not batches:
            return
        target = f"{self.path}/snapshots/{len(list_dirs(self.spark, f'{self.path}/snapshots')):08d}"
        held = F.array(*[F.lit(b) for b in batches])
        commit(self._sum(parts).coalesce(1).withColumn("held", held), target, if_exists="fail")

    def _parts(self) -> tuple[list[str], list[str]]:
        """Tables that together hold every batch once, and the names of all batches."""
        batches = list_dirs(self.spark, f"{self.path}/batches")
        snapshots = list_dirs(self.spark, f"{self.path}/snapshots")
        if not snapshots:
            return [f"{self.path}/batches/{b}" for b in batches], batches
        last = f"{self.path}/snapshots/{snapshots[-1]}"
        row = self.spark.read.parquet(last).select("held").first()
        held = set(row.held) if row else set()
        return [last, *[f"{self.path}/batches/{b}" for b in batches if b not in held]], batches
