"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary texts.

Words are spelled letter by letter, so that an inflected form of an insult is known by
its stem.  The context of a letter is the word up to it.  Each class counts the letters
that follow a context in its own labelled texts, takes a discount off every count, and
gives what is left over to backoff counts that both classes share: how many different
words, text by text, go on so in the whole corpus.

A text is judged by the log-likelihoods of its words under both models: by their
difference per word over the whole text, and over the few words that tell most, since a
long text may hold few insults.  What both models take from the shared counts alone is
equal and cancels out, so a model only holds the beginnings of words that labelled texts
contain, ``max_prefixes`` at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from .kernels import FACTOR, GOLDEN, mix, slices, text_bytes, word_hashes, word_spans
from .quality import held_out

# Labelled rows of each class used to fit, chosen by a hash of their id.
SAMPLE_ROWS = 10_000
MAX_PREFIXES = 1_000_000
DEPTH = 16  # bytes of a word that are looked at
DISCOUNT = 2.0  # taken off every count of a class
TELLING = 3  # words that are looked at once more
# Weights of MEASURES before any text is seen; few labels move them little.
START = np.array([-5.0, 5.0, 2.5, -0.5])


def _apart() -> np.ndarray:
    """True for ASCII bytes other than letters."""
    table = np.ones(256, bool)
    table[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
    return table


@dataclass
class Words:
    """The different words of a slice of texts, and where they occur."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray  # of each occurrence
    word: np.ndarray  # of each occurrence
    totals: np.ndarray  # occurrences in each text

    def texts_with(self, of: np.ndarray | None = None) -> np.ndarray:
        """In how many of the texts (those where ``of`` is true) each word occurs."""
        n = len(self.totals)
        pairs = np.unique(self.word * n + self.text)
        chosen = pairs if of is None else pairs[of[pairs % n]]
        return np.bincount(chosen // n, minlength=len(self.starts))


def words_of(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """The words of a text column, slice by slice; capital letters count as small ones."""
    data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    for i, j in slices(offsets):
        part = data[offsets[i] : offsets[j]]
        starts, lengths, counts = word_spans(part, offsets[i : j + 1] - offsets[i], _apart())
        _, first, word = np.unique(word_hashes(part, starts, lengths), return_index=True, return_inverse=True)
        yield i, j, Words(part, starts[first], lengths[first], np.repeat(np.arange(j - i), counts), word, counts)


def beginnings(words: Words, known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each depth, which words reach it and the keys of their beginnings without and
    with the byte there.  A word ends with a byte of its own.  With ``known`` (sorted
    keys) the last item is their place there, and words are followed while it has them."""
    live = np.arange(len(words.starts))
    key = np.zeros(len(live), np.uint64)
    for depth in range(DEPTH):
        inside = words.lengths[live] > depth
        byte = np.zeros(len(live), np.uint64)
        byte[inside] = words.data[words.starts[live[inside]] + depth]
        longer = mix(key * np.uint64(FACTOR) + (byte + np.uint64(1)) * GOLDEN)
        if known is None:
            yield live, key, longer
        else:
            at = np.minimum(np.searchsorted(known, longer), len(known) - 1)
            has = known[at] == longer if len(known) else np.zeros(len(at), bool)
            live, longer, inside = live[has], longer[has], inside[has]
            yield live, longer, at[has]
        live, key = live[inside], longer[inside]


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted keys of word beginnings, the log-likelihoods that both classes give to them
    less that of the shared counts, and the weights that make a probability of MEASURES."""

    keys: np.ndarray
    toxic: np.ndarray
    ordinary: np.ndarray
    weights: np.ndarray

    def measures(self, column: pa.Array) -> np.ndarray:
        """MEASURES of every text: 1, the difference of the log-likelihoods per word, the
        same over the TELLING words where it is largest, and the logarithm of the length."""
        out = np.zeros((len(column), len(START)))
        out[:, 0] = 1
        apart = self.toxic - self.ordinary
        for i, j, words in words_of(column):
            value = np.zeros(len(words.starts))
            for live, _, at in beginnings(words, self.keys):
                value[live] = apart[at]
            value = value[words.word]
            out[i:j, 1] = np.bincount(words.text, value, minlength=j - i) / np.maximum(words.totals, 1)
            more = np.flatnonzero(value > 0)
            more = more[np.lexsort((-value[more], words.text[more]))]
            text = words.text[more]
            first = np.searchsorted(text, text)
            top = np.arange(len(text)) - first < TELLING
            out[i:j, 2] = np.bincount(text[top], value[more][top], minlength=j - i) / TELLING
            out[i:j, 3] = np.log1p(words.totals)
        return out

    def probability(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ self.weights, -30, 30)))


def class_likelihood(parent: np.ndarray, depth: np.ndarray, counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Log-likelihood of every word beginning in a class, less that of the shared counts.
    ``parent`` is the beginning one byte shorter, or the number of rows for the first
    byte.  A beginning also bears what its unknown continuations get."""
    n = len(parent)
    totals = np.append(counts, counts[depth == 0].sum())
    common = np.append(shared, shared[depth == 0].sum())
    backoff = shared / np.maximum(common[parent], 1)
    own = np.maximum(counts - DISCOUNT, 0)
    left = 1 - np.bincount(parent, own, minlength=n + 1) / np.maximum(totals, 1)
    gain = np.log((own / np.maximum(totals[parent], 1) + left[parent] * backoff) / backoff)
    for d in range(1, DEPTH):
        here = np.flatnonzero(depth == d)
        gain[here] += gain[parent[here]]
    return gain + np.log(left[:n])


def calibrated(measures: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic weights of the measures, held near START by a penalty."""
    weights = START.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(measures @ weights, -30, 30)))
        slope = measures.T @ (weight * (p - label)) + (weights - START)
        curve = (measures * (weight * p * (1 - p))[:, None]).T @ measures + np.eye(len(START))
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1.0, np.abs(step).max())
    return weights


def _count_labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(0).to_numpy() == 1
        for i, j, words in words_of(batch.column(1)):
            counts = np.column_stack([words.texts_with(toxic[i:j]), words.texts_with(~toxic[i:j])])
            for depth, (live, key, longer) in enumerate(beginnings(words)):
                keys, first, place = np.unique(longer, return_index=True, return_inverse=True)
                sums = [np.bincount(place, c[live], minlength=len(keys)).astype(np.int64) for c in counts.T]
                columns = [keys.view(np.int64), key[first].view(np.int64), np.full(len(keys), depth, np.int32), *sums]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "parent", "depth", "toxic", "ordinary"])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text: str = "text",
        rows: int = SAMPLE_ROWS, max_prefixes: int = MAX_PREFIXES) -> ToxicityModel:
    """Fit both models on at most ``rows`` labelled documents of each class outside the
    held-out fifth, those whose ids hash lowest, and the shared counts on all of ``docs``.

    Beginnings found in one labelled text only, or less often than ``max_prefixes``
    allows, are left to the shared counts.  A fifth of the ids sets how likelihoods become
    probabilities, and takes no part in the counts.  Rows with a null id or label are left
    out, null and empty texts have no words, and repeated rows count each."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "toxicity")
    usable = labels.filter(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
    usable = usable.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = [usable.filter(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(rows) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), "_id")
    texts.select(F.col("_label").alias("label"), (F.crc32(F.col("_id").cast("string")) % 5 == 1).alias("tries"), "text").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    counted = texts.filter("NOT tries").select("label", "text").mapInArrow(_count_labelled, "key long, parent long, depth int, toxic long, ordinary long")
    sums = counted.groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    sums.withColumn("n", F.col("toxic") + F.col("ordinary")).filter("n > 1").write.parquet(f"{folder}/counts")
    sums = spark.read.parquet(f"{folder}/counts")
    # A beginning is at least as frequent as what it begins, so a least count keeps whole paths.
    least, held = 2, 0
    for r in sums.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += r["count"]
        if held > max_prefixes:
            least = r["n"] + 1
            break
    table = sums.filter(F.col("n") >= least).drop("n").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    parent, depth, toxic, ordinary = (table[c].to_numpy()[order] for c in ("parent", "depth", "toxic", "ordinary"))
    parent = np.where(depth == 0, len(keys), np.searchsorted(keys, parent.view(np.uint64)))

    known = spark.sparkContext.broadcast(keys)

    def count_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value), np.int64)
        for batch in batches:
            for _, _, words in words_of(batch.column(0)):
                texts = words.texts_with()
                for live, _, at in beginnings(words, known.value):
                    np.add.at(total, at, texts[live])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    shared = np.ones(len(keys))
    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count_shared, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    shared[found["at"].to_numpy()] = found["n"].to_numpy()
    model = ToxicityModel(keys, class_likelihood(parent, depth, toxic, shared), class_likelihood(parent, depth, ordinary, shared), START)

    tried = measured(texts.filter("tries").select("label", "text"), model, "text", "measures").select("label", "measures").collect()
    if not tried:
        return model
    sampled = {r.label: r.n for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    existing = {r["_label"]: r["count"] for r in usable.groupBy("_label").count().collect()}
    truth = np.array([r.label for r in tried], float)
    weight = np.array([existing[r.label] / sampled[r.label] for r in tried])
    return ToxicityModel(model.keys, model.toxic, model.ordinary, calibrated(np.array([r.measures for r in tried]), truth, weight / weight.mean()))


def measured(df: DataFrame, model: ToxicityModel, text: str, out: str) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = shared.value.measures(batch.column(batch.schema.get_field_index(text)))
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, out])

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(out, T.ArrayType(T.DoubleType(), False))]))


def score(df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """``df`` with the probability that each whole text is toxic, empty and null texts
    too.  A column already named ``out`` is replaced."""
    total = sum(F.col("_measures")[k] * float(w) for k, w in enumerate(model.weights))
    return measured(df.drop(out, "_measures"), model, text, "_measures").withColumn(out, 1 / (1 + F.exp(-total))).drop("_measures")
