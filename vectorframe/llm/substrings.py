"""Passages that occur in several documents, found by content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends wherever the hash is
the lowest of its surroundings.  Whether it is depends on the nearby bytes only, so the
same passage is cut in the same places wherever it stands, and text inserted before it
moves no boundary.  A stretch that repeats itself is cut once in every period.

From each boundary on, as many chunks as reach ``WINDOW_BYTES`` make a window.  Windows
with equal digests in different documents are copies.  Neighbouring windows overlap, so
copies that follow one another join into passages that were copied in one piece.

Digests are counted first.  Only windows whose digest occurs in several documents are
then sent on with their places.  Tasks select them with a filter that grows with the
number of such digests.  Where these are too many for it, a join selects the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .kernels import FACTOR, GOLDEN, mix, powers, slices, text_bytes, word_hashes
from .marks import MOST_BITS, marked, marks

CHUNK_BYTES = 24  # mean length of a chunk
WINDOW_BYTES = 64  # least length of a window
GEAR_BYTES = 16  # bytes that the rolling hash covers
LEAST_CHARS = 100  # shortest passage that counts


def cuts(data: np.ndarray, offsets: np.ndarray, chunk_bytes: int) -> np.ndarray:
    """Where chunks begin: at every text, and after each byte whose gear hash, hash =
    2 * hash + gear[byte] in 16 bits, is the lowest within half a chunk on both sides.
    Bytes so near to an end of their text that its neighbour would count are left out."""
    gear = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * GOLDEN).astype(np.uint16)
    rolled = gear[data]
    step = 1
    while step < GEAR_BYTES:  # doubles the number of bytes that the hash covers
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint16(step))
        step *= 2
    half = chunk_bytes // 2
    around, width = rolled, 1
    while width < 2 * half + 1:  # the lowest hash of ever longer runs
        more = min(width, 2 * half + 1 - width)
        around = np.minimum(around[:-more], around[more:])
        width += more
    at = np.flatnonzero(rolled[half : half + len(around)] == around) + half
    text = np.searchsorted(offsets, at, "right") - 1
    own = (at - offsets[text] >= GEAR_BYTES - 1 + half) & (offsets[text + 1] - at > half)
    starts = np.unique(np.concatenate((offsets[:-1], at[own] + 1)))
    return starts[starts < len(data)]


def windows(column: pa.Array, chunk_bytes: int, window_bytes: int = WINDOW_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """For a slice of texts at a time: row, digest, start, end and start of the next
    window, in characters, of every window.  Equal windows that follow one another in
    a text are one, from the start of the first to the end of the last."""
    data, offsets = text_bytes(column)
    for i, j in slices(offsets):
        part, own = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        if not len(part):
            continue
        starts = cuts(part, own, chunk_bytes)
        ends = np.append(starts[1:], len(part))
        row = np.searchsorted(own, starts, "right") - 1
        # The last chunk of each window: where it is long enough, or where the text ends.
        final = np.searchsorted(starts, own[row + 1]) - 1
        last = np.minimum(np.searchsorted(ends, starts + window_bytes), final)
        # Of the windows that end with the text, the first covers the others.
        whole = np.concatenate(([True], (last[1:] != final[1:]) | (last[:-1] != final[:-1]) | (row[1:] != row[:-1])))
        # A window's digest is a polynomial of its chunks' digests, from running sums.
        chunks = word_hashes(part, starts, ends - starts, fold=False) * powers(FACTOR, len(starts))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chunks, dtype=np.uint64)))
        digests = mix((sums[last + 1] - sums[:-1]) * powers(pow(FACTOR, -1, 1 << 64), len(starts))).view(np.int64)
        row, digests, starts, following, ends = row[whole], digests[whole], starts[whole], ends[whole], ends[last[whole]]
        fresh = np.concatenate(([True], (digests[1:] != digests[:-1]) | (row[1:] != row[:-1])))
        first = np.flatnonzero(fresh)
        final = np.append(first[1:], len(row)) - 1
        row, base = row[first], own[row[first]]
        chars = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))
        yield row + i, digests[first], *(chars[x] - chars[base] for x in (starts[first], ends[final], following[final]))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES,
                      least_chars: int = LEAST_CHARS, most_bits: int = MOST_BITS) -> DataFrame:
    """Every stretch of at least ``least_chars`` characters that other documents hold too.

    Returns (id, start, end, first_id, is_first): the passage is text[start:end] in
    characters, ``first_id`` is the smallest id that holds it, and ``is_first`` marks
    the occurrence that stays when copies are removed.  A stretch copied from several
    documents has a row for each, and these may overlap.  Texts without such a passage,
    null and empty ones among them, have no row.  Passages repeated only within one
    document don't count.  Rows with a null id take no part."""
    spark = docs.sparkSession
    folder = work_dir(spark, "passages")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, digests, *_ in windows(batch.column(1), chunk_bytes):
                order = np.lexsort((row, digests))
                row, digests = row[order], digests[order]
                once = np.concatenate(([True], (row[1:] != row[:-1]) | (digests[1:] != digests[:-1])))
                found, n = np.unique(digests[once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int32))], ["digest", "n"])

    counted = docs.mapInArrow(count, "digest long, n int").groupBy("digest").agg(F.sum("n").alias("n"))
    counted.filter("n > 1").select("digest").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    n_repeated = repeated.count()
    several = spark.sparkContext.broadcast(marks(repeated, "digest", n_repeated, most_bits))

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, digests, *places in windows(batch.column(1), chunk_bytes):
                keep = marked(several.value, digests)
                columns = [digests[keep], ids[row[keep]], *(p[keep].astype(np.int32) for p in places)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["digest", "id", "start", "end", "next"])

    located = docs.mapInArrow(locate, "digest long, id long, start int, end int, next int")
    if 8 * n_repeated > most_bits:  # more than about one in eight other windows would pass
        located = located.join(repeated, "digest", "left_semi")
    located.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    shared = places.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).filter("first_id < last_id")
    copies = places.join(shared.drop("last_id"), "digest").withColumn("is_first", F.col("id") == F.col("first_id"))
    # Copied windows that follow one another are one stretch, in parts by the first document that has them.
    along = Window.partitionBy("id").orderBy("start")
    follows = F.coalesce(F.lag("next").over(along) == F.col("start"), F.lit(False))
    turns = ~follows | (F.lag("first_id").over(along) != F.col("first_id"))
    parts = copies.select(
        "*", F.sum((~follows).cast("int")).over(along).alias("stretch"), F.sum(turns.cast("int")).over(along).alias("part"))
    parts = parts.groupBy("id", "stretch", "part", "first_id", "is_first").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    whole = Window.partitionBy("id", "stretch")
    length = F.max("end").over(whole) - F.min("start").over(whole)
    return parts.withColumn("length", length).filter(F.col("length") >= least_chars).select(
        F.col("id").alias(id_col), "start", "end", "first_id", "is_first")


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the later occurrences of repeated passages."""
    gone = passages.filter("NOT is_first").groupBy(F.col(id_col).alias("_id")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_gone"))
    joined = docs.join(gone, docs[id_col] == gone["_id"], "left")
    kept = F.expr(
        f"concat_ws('', transform(sequence(0, size(_gone)), i -> substring(`{text}`, "
        "if(i = 0, 0, _gone[greatest(i - 1, 0)].end) + 1, "
        "if(i = size(_gone), 2147483647, _gone[least(i, size(_gone) - 1)].start) - if(i = 0, 0, _gone[greatest(i - 1, 0)].end))))")
    return joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept)).select(docs.columns)
