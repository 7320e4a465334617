"""Alignment of two tokenizers over the same texts.

Both token sequences spell the same bytes, so their tokens meet at byte offsets.  For a
slice of texts, an as-of merge by document gives every token the token of the other side
that covers its first byte.  Merged in both directions, this finds every pair of tokens
that overlap, since one of the two always begins inside the other.  Where tokens of both
sides end at the same byte, a group of matching tokens ends.

How often a pair of ids is linked in the whole corpus is counted by Spark.  The
``MAX_PAIRS`` most frequent pairs are broadcast to rate each document's links; rarer ones
are looked up by a shuffled join.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import sized, work_dir
from .bpe import SPLIT_PATTERN
from .kernels import slices, text_bytes

MAX_PAIRS = 4_000_000  # 48 MB


def read_file(spark: SparkSession, path: str) -> bytes:
    """A tokenizer's file, whose size doesn't depend on the corpus."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as f:
        return f.read()


class ByteTokenizer:
    """A byte-level BPE tokenizer of a JSON file.  Special tokens in texts are plain text."""

    def __init__(self, file: bytes):
        parts = json.loads(file)
        ids = parts["model"]["vocab"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in parts["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids don't follow the order of its merges")
        # Printable Latin-1 characters stand for their own byte, and those from U+0100 on
        # for the other bytes in order.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = bytes(letters[c] for c in token)
        special = {t["id"] for t in parts["added_tokens"]}
        ranks = {token: i for i, token in enumerate(self.tokens) if i not in special}
        self.model = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """A sentencepiece model, which puts a blank before each text itself."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.tokens = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            self.tokens.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _vocabulary(tokens: list[bytes]) -> pa.Array:
    return pa.array(tokens, pa.large_binary())


def _spelled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large binary column end to end, and the offsets of its items."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[: len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[: offsets[-1]], offsets


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end, and how many each text has."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum())), counts


class Aligner:
    """Aligns slices of texts."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.a_bytes, self.b_bytes = _vocabulary(a.tokens), _vocabulary(b.tokens)
        # Ids as text with what may follow: in a group, and at its end.
        marks = [(a.tokens, ","), (a.tokens, "|"), (b.tokens, ","), (b.tokens, ";")]
        self.names = _vocabulary([f"{i}{mark}".encode() for tokens, mark in marks for i in range(len(tokens))])

    def _sides(self, texts: list[str]) -> list[pd.DataFrame]:
        """The tokens of both sides with their places; none for texts that either side
        doesn't spell as they are."""
        usable = np.array([bool(t) for t in texts], bool)
        found = []
        for tokenizer, vocabulary in ((self.a, self.a_bytes), (self.b, self.b_bytes)):
            ids, counts = _flat(tokenizer.encode(texts))
            data, offsets = _spelled(vocabulary.take(pa.array(ids)))
            cuts = offsets[np.concatenate(([0], np.cumsum(counts)))].tolist()
            for k, text in enumerate(texts):
                usable[k] &= data[cuts[k] : cuts[k + 1]].tobytes() == b" " + text.encode()
            found.append((ids, np.repeat(np.arange(len(texts)), counts), np.diff(offsets)))
        sides = []
        for ids, doc, lengths in found:
            kept = usable[doc]
            ends = np.cumsum(lengths[kept])
            sides.append(pd.DataFrame({"start": ends - lengths[kept], "end": ends, "doc": doc[kept], "id": ids[kept]}))
        return sides

    def align(self, texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
        """For each text: tokens of both sides, groups (their number and as text) and
        links; and for all of them the linked tokens and the text they are in."""
        a, b = self._sides(texts)
        a["a"], b["b"] = a.index, b.index
        # Tokens of b that cover the first byte of one of a, and the other way round.
        # Pairs that begin together turn up both times and are taken once.
        one = pd.merge_asof(a[["start", "doc", "a"]], b[["start", "doc", "b"]], on="start", by="doc")
        starts = b.assign(begin=b["start"])[["start", "begin", "doc", "b"]]
        two = pd.merge_asof(starts, a.assign(own=a["start"])[["start", "own", "doc", "a"]], on="start", by="doc")
        two = two[two["own"] != two["begin"]]
        left = np.concatenate((one["a"].to_numpy(np.int64), two["a"].to_numpy(np.int64)))
        right = np.concatenate((one["b"].to_numpy(np.int64), two["b"].to_numpy(np.int64)))

        n = len(texts)
        ends = np.intersect1d(a["end"], b["end"], assume_unique=True)
        groups = np.bincount(a["doc"].to_numpy()[np.searchsorted(a["end"], ends)], minlength=n)
        # In the text of the groups, a token of a stands behind the tokens of b in earlier
        # groups, and one of b behind all those of a up to the end of its own.
        b_upto = np.concatenate(([0], np.searchsorted(b["end"], ends) + 1))
        a_upto = np.concatenate(([0], np.searchsorted(a["end"], ends) + 1))
        group_a, group_b = np.searchsorted(ends, a["end"]), np.searchsorted(ends, b["end"])
        codes = np.zeros(len(a) + len(b), np.int64)
        size_a, size_b = len(self.a.tokens), len(self.b.tokens)
        codes[np.arange(len(a)) + b_upto[group_a]] = a["id"] + size_a * np.isin(a["end"], ends)
        codes[np.arange(len(b)) + a_upto[group_b + 1]] = b["id"] + 2 * size_a + size_b * np.isin(b["end"], ends)
        data, offsets = _spelled(self.names.take(pa.array(codes)))
        n_a, n_b = np.bincount(a["doc"], minlength=n), np.bincount(b["doc"], minlength=n)
        cuts = offsets[np.concatenate(([0], np.cumsum(n_a + n_b)))]
        # Without the semicolon at the very end.
        text = [data[i : max(i, j - 1)].tobytes().decode("ascii") for i, j in zip(cuts[:-1], cuts[1:])]
        doc = a["doc"].to_numpy()[left]
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": groups, "n_links": np.bincount(doc, minlength=n), "groups": pa.array(text, pa.string()),
            "doc": doc, "a": a["id"].to_numpy()[left], "b": b["id"].to_numpy()[right],
        }


PAIRS = T.ArrayType(T.LongType(), False)
COUNTS = T.ArrayType(T.IntegerType(), False)


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """Values as one list per owner, which ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def align(df: DataFrame, byte_file: bytes, piece_file: bytes, text: str = "text") -> DataFrame:
    """``df`` with the alignment of two tokenizers over each whole text: ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``groups`` (``a1,a2|b1;a3|b2,b3`` with the ids of both sides
    in order), and ``pairs`` and ``times``: which ids are linked (a * 2**32 + b) and how often.

    Null and empty texts, and those that a side doesn't spell byte for byte, have no
    tokens.  Columns of ``df`` with these names are replaced."""
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    df = df.drop(*counts, "groups", "pairs", "times")
    files = df.sparkSession.sparkContext.broadcast((byte_file, piece_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokenizer(files.value[0]), PieceTokenizer(files.value[1]))
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for i, j in slices(text_bytes(column)[1]):
                found = aligner.align([t or "" for t in column.slice(i, j - i).to_pylist()])
                order = np.lexsort((found["b"], found["a"], found["doc"]))
                doc, a, b = (found[k][order] for k in ("doc", "a", "b"))
                first = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(a, prepend=-1) != 0) | (np.diff(b, prepend=-1) != 0))
                times = np.diff(first, append=len(doc)).astype(np.int32)
                columns = [
                    *[pa.array(found[c].astype(np.int64)) for c in counts], found["groups"],
                    _lists(doc[first], a[first] << 32 | b[first], j - i), _lists(doc[first], times, j - i)]
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *counts, "groups", "pairs", "times"])

    fields = [*[T.StructField(c, T.LongType()) for c in counts], T.StructField("groups", T.StringType()), T.StructField("pairs", PAIRS), T.StructField("times", COUNTS)]
    return df.mapInArrow(run, T.StructType([*df.schema, *fields]))


def rate_links(aligned: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """``aligned`` (rows with ``pairs`` and ``times``, read from a table) with ``n_best``,
    the links whose pair is the most frequent one of its b id in the whole table, ties
    included, and ``count_sum``, the frequencies of all links added up."""
    spark, folder = aligned.sparkSession, work_dir(aligned.sparkSession, "alignment")
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # As large as the vocabulary of b.
    best = counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("n")).toArrow()
    most = np.zeros(max(best["b"].to_pylist(), default=0) + 1, np.int64)
    most[best["b"].to_numpy()] = best["n"].to_numpy()
    # Pairs seen more than ``rare`` times are few enough to broadcast.
    rare, held = 1, 0
    for r in counts.filter("n > 1").groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += r["count"]
        if held > max_pairs:
            rare = r["n"]
            break
    known = counts.filter(F.col("n") > rare).toArrow()
    order = np.argsort(known["pair"].to_numpy())
    shared = spark.sparkContext.broadcast((known["pair"].to_numpy()[order], known["n"].to_numpy()[order], most))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers, most = shared.value
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy().astype(np.int64)
            ends = np.concatenate(([0], np.cumsum(pairs.value_lengths().to_numpy())))
            flat = pairs.flatten().to_numpy()
            at = np.minimum(np.searchsorted(keys, flat), max(len(keys) - 1, 0))
            has = keys[at] == flat if len(keys) else np.zeros(len(flat), bool)
            n = np.ones(len(flat), np.int64)
            n[has] = numbers[at[has]]
            if rare > 1:  # these are added below
                n[~has] = 0
            sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[ends]) for x in (times * (n == most[flat & 0xFFFFFFFF]), times * n)]
            left = np.flatnonzero(~has) if rare > 1 else np.zeros(0, np.int64)
            owner = np.searchsorted(ends, left, "right") - 1
            columns = [_lists(owner, x[left], len(batch)) for x in (flat, times)]
            kept = [k for k, c in enumerate(batch.schema.names) if c not in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in kept], *map(pa.array, sums), *columns], [*[batch.schema.names[k] for k in kept], "n_best", "count_sum", "pairs", "times"])

    rest = [f for f in aligned.schema if f.name not in ("pairs", "times")]
    added = [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()), T.StructField("pairs", PAIRS), T.StructField("times", PAIRS)]
    rated = aligned.mapInArrow(run, T.StructType([*rest, *added]))
    if rare == 1:
        return rated.drop("pairs", "times")
    rated.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rated")
    rated = spark.read.parquet(f"{folder}/rated")
    peaks = sized(spark.createDataFrame(list(enumerate(most.tolist())), "b long, most long"))
    low = counts.filter(F.col("n") <= rare).join(peaks, F.col("pair").bitwiseAND(0xFFFFFFFF) == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    more = (
        rated.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .join(low, F.col("link.pairs") == F.col("pair")).groupBy("_row")
        .agg(F.sum(F.col("link.times") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("link.times") * F.col("n")).alias("_sum"))
    )
    whole = rated.drop("pairs", "times").join(more, "_row", "left")
    plus = {c: F.col(c) + F.coalesce(extra, F.lit(0)) for c, extra in (("n_best", "_best"), ("count_sum", "_sum"))}
    return whole.withColumns(plus).drop("_row", "_best", "_sum")
