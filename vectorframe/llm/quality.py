"""Text quality by a sparse ensemble of rules.

Small trees are grown over statistics of labelled texts.  Every path in a tree is a
rule, a conjunction of comparisons.  A logistic model with an L1 penalty keeps the
few rules that matter, and these become one Spark column expression that scores any
table with the same statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from .kernels import slices, text_bytes, word_hashes, word_spans

# Statistics of a text; shares are of its bytes, words or lines.
STATISTICS = [
    "log_words", "word_length", "upper_share", "digit_share", "mark_share", "bracket_share",
    "stop_share", "line_length", "distinct_words", "distinct_lines", "distinct_pairs", "capital_words",
    "lone_marks",
]
# Labelled rows used to fit, chosen by a hash of their id.
SAMPLE_ROWS = 20_000


def statistics_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """STATISTICS of each text, one row per text; zeros for a text without words."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)

    def count(chars: str | range) -> np.ndarray:
        table = np.zeros(256, np.int64)
        table[[ord(c) if isinstance(c, str) else c for c in chars]] = 1
        return np.diff(np.concatenate(([0], np.cumsum(table[data])))[offsets])

    def distinct(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(n, dtype=np.uint64), counts)
        keys = np.sort(owner << np.uint64(40) | hashes >> np.uint64(24))
        fresh = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
        return np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=n) / np.maximum(counts, 1)

    starts, lengths, words = word_spans(data, offsets)
    hashes = word_hashes(data, starts, lengths)
    follows = np.roll(hashes, -1) * np.uint64(3) + hashes
    last = np.cumsum(words)[words > 0] - 1
    inner = np.ones(len(hashes), bool)
    inner[last] = False
    # Lines are told apart by the sum of their words' hashes.
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    owner = np.repeat(np.arange(n), words)
    line = breaks[starts] + owner
    first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1]))) if len(line) else np.zeros(0, np.int64)
    lines = np.bincount(owner[first], minlength=n)
    line_hashes = np.add.reduceat(hashes, first) if len(first) else hashes
    capital = np.concatenate(([0], np.cumsum((data[starts] >= 65) & (data[starts] <= 90))))
    # Signs that stand alone, as between the entries of a menu.
    alone = data[starts]
    letter = ((alone | 32) >= 97) & ((alone | 32) <= 122) | (alone >= 48) & (alone <= 57)
    lone = np.concatenate(([0], np.cumsum((lengths == 1) & ~letter)))
    ends = np.concatenate(([0], np.cumsum(words)))
    out = np.column_stack([
        np.log1p(words), size / np.maximum(words, 1), count(range(65, 91)) / size, count(range(48, 58)) / size,
        count("!#$%&*+=@^~|\\_") / size, count("<>{}[]()/;") / size, count(".,") / np.maximum(words, 1),
        words / np.maximum(lines, 1), distinct(hashes, words), distinct(line_hashes, lines),
        distinct(follows[inner], np.maximum(words - 1, 0)), np.diff(capital[ends]) / np.maximum(words, 1),
        np.diff(lone[ends]) / np.maximum(words, 1),
    ])
    out[words == 0] = 0
    return out


def with_statistics(df: DataFrame, text: str = "text", out: str = "text_statistics") -> DataFrame:
    """``df`` with STATISTICS of the whole text as the double array ``out``; a column
    already named so is replaced."""
    df = df.drop(out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
            parts = [statistics_of(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in slices(offsets)]
            values = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))
            ends = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, out])

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(out, T.ArrayType(T.DoubleType(), False))]))


@dataclass(frozen=True)
class Rule:
    """All of ``tests`` (statistic, bound, whether above it) hold."""

    tests: tuple[tuple[int, float, bool], ...]

    def column(self, statistics: str = "text_statistics") -> Column:
        out = F.lit(True)
        for at, bound, above in self.tests:
            value = F.col(statistics)[at]
            out = out & (value > bound if above else value <= bound)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{STATISTICS[at]} {'>' if above else '<='} {bound:.4g}" for at, bound, above in self.tests)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` is the probability of good quality."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: str = "text_statistics") -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(node, tests: tuple = ()) -> list[Rule]:
    """One rule for every node below the root of a fitted tree.  A statistic tested
    twice in one direction keeps the tighter bound."""
    found = []
    if tests:
        tight: dict[tuple[int, bool], float] = {}
        for at, bound, above in tests:
            old = tight.get((at, above), bound)
            tight[at, above] = max(old, bound) if above else min(old, bound)
        found.append(Rule(tuple(sorted((at, bound, above) for (at, above), bound in tight.items()))))
    if node.subtreeDepth() > 0:
        at, bound = node.split().featureIndex(), node.split().threshold()
        found += tree_rules(node.leftChild(), (*tests, (at, bound, False)))
        found += tree_rules(node.rightChild(), (*tests, (at, bound, True)))
    return found


def held_out(id_col: str | Column) -> Column:
    """A fifth of all ids, never used to fit."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text: str = "text",
        rows: int = SAMPLE_ROWS, trees: int = 12, depth: int = 3, penalty: float = 0.0005) -> RuleModel:
    """Fit the rules on at most ``rows`` labelled documents outside the held-out
    fifth, those whose ids hash lowest; rows with a null id or label are left out.
    With one class only, the score is constant."""
    spark = docs.sparkSession
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
        .select(F.col(id_col).alias("_id"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(rows)
    )
    folder = work_dir(spark, "quality")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")
    with_statistics(texts).select("label", "text_statistics").write.parquet(folder)
    data = spark.read.parquet(folder).coalesce(4)
    seen = {r.label: r.n for r in data.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(seen) < 2:
        share = 1 / (1 + np.exp(-4)) if 1.0 in seen or not seen else 1 - 1 / (1 + np.exp(-4))
        return RuleModel(float(np.log(share / (1 - share))), ())

    def vectors(columns: list[Column]) -> DataFrame:
        names = [f"c{i}" for i in range(len(columns))]
        return VectorAssembler(inputCols=names, outputCol="features").transform(
            data.select("label", *[c.cast("double").alias(n) for c, n in zip(columns, names)])).select("label", "features").cache()

    plain = vectors([F.col("text_statistics")[i] for i in range(len(STATISTICS))])
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=5, featureSubsetStrategy="0.5", seed=11).fit(plain)
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree._java_obj.rootNode())}, key=str)
    plain.unpersist()
    if not rules:
        return RuleModel(float(np.log(seen[1.0] / seen[0.0])), ())
    marked = vectors([r.column() for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(marked)
    marked.unpersist()
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def score(df: DataFrame, model: RuleModel, text: str = "text", out: str = "score") -> DataFrame:
    """``df`` with the probability that each text is of good quality, empty and null
    texts too.  A column already named ``out`` is replaced."""
    return with_statistics(df.drop(out), text).withColumn(out, model.score()).drop("text_statistics")
