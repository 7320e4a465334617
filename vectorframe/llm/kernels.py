"""NumPy kernels over the UTF-8 bytes of Arrow text columns.

All of them work on whole texts.  Arrays that need several numbers per byte are
made for one slice of documents at a time (about ``SLICE_BYTES`` of text, or one
document if it is longer), so a task's memory does not follow its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
FACTOR = 0xD6E8FEB86659FD93  # odd, so it has an inverse


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(factor: int, n: int) -> np.ndarray:
    """The first n powers of a number, in 64 bits."""
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that part them.  Null
    texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents with at most ``limit`` bytes, or of one longer document."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = j


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every run, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def space_table() -> np.ndarray:
    """True for the ASCII white space that parts words: blank and 0x09 to 0x0D."""
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def word_spans(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every word in ``data`` and the number of words of
    each document; ``offsets`` part the documents and begin at 0.  ``apart`` says of
    each byte value whether it parts words, white space alone unless given."""
    inside = ~(space_table() if apart is None else apart)[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~first[:-1]
    after = np.concatenate((inside[1:], [False])) & ~first[1:]
    starts = np.flatnonzero(inside & ~before)
    lengths = np.flatnonzero(inside & ~after) + 1 - starts
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, lengths, counts


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of every word or other span, with A-Z taken as a-z if ``fold``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32 * fold)
    codes = mix((codes + np.uint64(1)) * GOLDEN)
    place = ragged(np.zeros(len(starts), np.int64), lengths)
    values = codes[data[ragged(starts, lengths)]] * powers(FACTOR, int(lengths.max()))[place]
    sums = np.add.reduceat(values, np.cumsum(lengths) - lengths)
    return mix(sums + lengths.astype(np.uint64) * GOLDEN)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, document after document, and how
    many each document has.  A document with fewer words has one run, of all
    its words; one without words has none."""
    ends = np.cumsum(counts)
    begins = ends - counts
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = ragged(begins, runs)
    width = np.repeat(np.minimum(counts, size), runs)
    out = width.astype(np.uint64) * GOLDEN
    for j in range(size):
        has = width > j
        out[has] += words[at[has] + j] * factors[j]
    return mix(out), runs
