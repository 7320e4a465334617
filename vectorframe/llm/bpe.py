"""Byte-level BPE encoding and decoding.

A text is cut into pieces by the tokenizer's split pattern, and each piece is
merged on its own: the adjacent pair with the lowest rank is joined first, the
leftmost one among equals, until no adjacent pair has a rank.

``merge_pieces`` keeps a segment tree over the byte positions of a piece.  A leaf
holds the rank of the pair that begins there, together with its position, so the
root is the leftmost pair of the lowest rank.  A merge changes three leaves (the
pair itself, the token that vanishes and the live neighbour before it), and each
change climbs the tree in a logarithmic number of steps.  The trees of many pieces
are kept side by side in one array and advance together; a long piece has one of its own.

Each task remembers the pieces it has merged, up to ``MEMORY_PIECES``, since most
words of a corpus come again.  What is forgotten is merged anew.
"""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .kernels import ragged, slices, text_bytes

# How texts are cut before merging: contractions, then letters, digits or other
# signs with at most one blank before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMORY_PIECES = 250_000
LONG = 4096  # bytes from which a piece is merged on its own
NONE = np.iinfo(np.int64).max


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with one "base64-token rank" per line.  The
    vocabulary is as large as the tokenizer, whatever the corpus."""
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as f:
            lines = f.read().splitlines()
    return {base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())}


def pair_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that join to a token: sorted keys and the joined ids."""
    keys, joined = [], []
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                keys.append(left << 32 | right)
                joined.append(rank)
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    return np.array(keys, np.int64)[order], np.array(joined, np.int64)[order]


class PieceMerger:
    """Merges pieces of bytes into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.keys, self.joined = pair_table(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.ranks_of_pairs: dict[int, int] | None = None  # made for the first long piece

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; NONE for pairs that don't join or lack a side (-1)."""
        if not len(self.keys):
            return np.full(left.shape, NONE)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.joined[at], NONE)

    def merge_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece.  Pieces of like length share one array."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        groups: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = np.array([whole], np.int32)
            elif piece:
                groups.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for width, members in groups.items():
            if width > LONG:
                for i in members:
                    out[i] = self._merge_long(pieces[i], width)
                continue
            step = max(1, (1 << 20) // width)
            for k in range(0, len(members), step):
                part = members[k : k + step]
                for i, ids in zip(part, self._merge([pieces[i] for i in part], width)):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        # One column more than positions stands for "after the end".
        token = np.full((n, width + 1), -1, np.int64)
        token[np.repeat(np.arange(n), lengths), ragged(np.zeros(n, np.int64), lengths)] = self.bytes[flat]
        follows = np.tile(np.arange(1, width + 2), (n, 1))
        precedes = np.tile(np.arange(-1, width), (n, 1))
        places = np.arange(width)
        rank = self.pair_rank(token[:, :-1], token[:, 1:])
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = np.where(rank < NONE, rank * width + places, NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def put(row: np.ndarray, leaf: np.ndarray, value: np.ndarray | int) -> None:
            node = leaf + width
            tree[row, node] = value
            while width > 1 and node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            joined, at = np.divmod(tree[row, 1], width)
            gone = follows[row, at]
            after = follows[row, gone]
            token[row, at], token[row, gone] = joined, -1
            follows[row, at] = after
            precedes[row, np.minimum(after, width)] = at
            put(row, gone, NONE)
            rank = self.pair_rank(joined, token[row, np.minimum(after, width)])
            put(row, at, np.where(rank < NONE, rank * width + at, NONE))
            before = precedes[row, at]
            some = before >= 0
            if some.any():
                r, b = row[some], before[some]
                rank = self.pair_rank(token[r, b], joined[some])
                put(r, b, np.where(rank < NONE, rank * width + b, NONE))
            row = row[tree[row, 1] < NONE]
        live = token >= 0
        return np.split(token[live].astype(np.int32), np.cumsum(live.sum(axis=1))[:-1])


    def _merge_long(self, piece: bytes, width: int) -> np.ndarray:
        """Token ids of one long piece, merge by merge.  Plain numbers are faster here than
        arrays of one row, and a climb ends where a node stays as it is."""
        if self.ranks_of_pairs is None:
            self.ranks_of_pairs = dict(zip(self.keys.tolist(), self.joined.tolist()))
        get, none = self.ranks_of_pairs.get, int(NONE)
        start = np.full(width + 1, -1, np.int64)
        start[: len(piece)] = self.bytes[np.frombuffer(piece, np.uint8)]
        rank = self.pair_rank(start[:-1], start[1:])
        levels = [np.where(rank < NONE, rank * width + np.arange(width), NONE)]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = array("q", np.concatenate([[none], *levels[::-1]]).astype(np.int64).tobytes())
        token = array("q", start.tobytes())
        follows, precedes = array("q", range(1, width + 2)), array("q", range(-1, width))

        def put(leaf: int, left: int, right: int) -> None:
            rank = get(left << 32 | right) if right >= 0 else None
            value = none if rank is None else rank * width + leaf
            node = leaf + width
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1]) if node > 1 else value
                node >>= 1

        while tree[1] < none:
            joined, at = divmod(tree[1], width)
            gone = follows[at]
            after = follows[gone]
            token[at], token[gone] = joined, -1
            follows[at], precedes[after] = after, at
            put(gone, -1, -1)
            put(at, joined, token[after])
            if precedes[at] >= 0:
                put(precedes[at], token[precedes[at]], joined)
        found = np.frombuffer(token, np.int64)
        return found[found >= 0].astype(np.int32)


@functools.cache
def newer_characters() -> dict[str, str]:
    """Letters and digits that the splitting library knows and the tokenizer's own engine,
    which follows an older Unicode version, does not."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    found = {}
    for kind in (r"\p{L}", r"\p{N}"):
        # Text that the pattern doesn't match is left out, and the rest comes back as bytes.
        engine = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks=single, special_tokens={})
        old = set(bytes(engine.encode_ordinary(every)).decode())
        found[kind] = "".join(sorted(set(regex.findall(kind, every)) - old))
    return found


def _ranges(characters: str) -> str:
    codes = np.array([ord(c) for c in characters])
    first = np.flatnonzero(np.diff(codes, prepend=-2) != 1)
    return "".join(f"\\U{a:08X}-\\U{b:08X}" for a, b in zip(codes[first], codes[[*(first[1:] - 1), -1]]))


@functools.cache
def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Cuts a text into pieces.  Texts with newer characters go by a pattern that takes
    these for signs, as the tokenizer does."""
    newer = {kind: _ranges(found) for kind, found in newer_characters().items() if found}
    plain = regex.compile(pattern).findall
    if not newer:
        return plain
    older = pattern
    for kind, found in newer.items():
        older = older.replace(kind, f"[{kind}--[{found}]]")
    older, holds = regex.compile(older, regex.V1).findall, re.compile(f"[{''.join(newer.values())}]").search
    return lambda text: plain(text) if text.isascii() or not holds(text) else older(text)


class TextEncoder:
    """Encodes texts and remembers the ids of pieces between them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.merger = PieceMerger(ranks)
        self.split = splitter(pattern)
        self.forget()

    def forget(self) -> None:
        self.slot: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.ends = np.zeros(1, np.int64)

    def learn(self, pieces: list[str]) -> None:
        found = self.merger.merge_pieces([p.encode() for p in pieces])
        self.slot.update(zip(pieces, range(len(self.slot), len(self.slot) + len(pieces))))
        ends = self.used + np.cumsum([len(x) for x in found])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(max(len(self.ids), int(ends[-1])), np.int32)))
        self.ids[self.used : ends[-1]] = np.concatenate(found)
        self.used = int(ends[-1])
        self.ends = np.concatenate((self.ends, ends))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        if len(self.slot) > MEMORY_PIECES:
            self.forget()
        pieces = [self.split(t) for t in texts]
        fresh = set().union(*pieces).difference(self.slot)
        if fresh:
            self.learn(sorted(fresh))
        get = self.slot.__getitem__
        slots = np.fromiter((get(p) for text in pieces for p in text), np.int64)
        starts = self.ends[slots]
        lengths = self.ends[slots + 1] - starts
        ids = self.ids[ragged(starts, lengths)]
        totals = np.concatenate(([0], np.cumsum(lengths)))
        return ids, np.diff(totals[np.concatenate(([0], np.cumsum([len(p) for p in pieces])))])


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "ids") -> DataFrame:
    """``df`` with the token ids of ``text`` as the int array ``out``.

    Null and empty texts have no ids.  No special tokens are added or recognised.
    A column already named ``out`` is replaced."""
    df = df.drop(out) if out != text else df
    table = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(table.value)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for i, j in slices(text_bytes(column)[1]):
                ids, counts = encoder.encode([t or "" for t in column.slice(i, j - i).to_pylist()])
                offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*part.columns, tokens], [*part.schema.names, out])

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(out, T.ArrayType(T.IntegerType(), False))]))


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the token ids in ``ids`` stand for as the binary
    column ``out``; null ids give no bytes, an id outside the vocabulary fails.
    A column already named ``out`` is replaced."""
    df = df.drop(out) if out != ids else df
    table = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens: list[bytes | None] = [None] * (max(table.value.values()) + 1)
        for token, rank in table.value.items():
            tokens[rank] = token
        vocabulary = pa.array(tokens, pa.large_binary())
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            found = vocabulary.take(column.flatten())
            if found.null_count:
                raise ValueError("a token id is not in the vocabulary")
            ends = np.frombuffer(found.buffers()[1], np.int64)[found.offset :] if len(found) else np.zeros(1, np.int64)
            cuts = ends[np.concatenate(([0], np.cumsum(counts))).astype(np.int64)]
            texts = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(cuts.tobytes()), found.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], [*batch.schema.names, out])

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(out, T.BinaryType())]))


def id_digest(ids: str) -> F.Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)
