"""A filter for 64-bit hashes: tasks leave out rows whose hash was never marked.
Unmarked rows that pass by chance only add volume; what uses the rows joins them with
the exact hashes afterwards."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS = 1 << 24
MOST_BITS = 1 << 28  # 32 MB, which every task holds
BITS_PER_HASH = 32  # at least, up to MOST_BITS


def marks(hashes: DataFrame, column: str, count: int, most_bits: int = MOST_BITS) -> np.ndarray:
    """A bit for each hash that occurs, in a filter sized for ``count`` hashes.  The
    driver gets most_bits / 64 numbers at most, whatever the table holds; ``most_bits``
    is a power of two from 64 on."""
    size = min(max(LEAST_BITS, 1 << (BITS_PER_HASH * count - 1).bit_length()), most_bits)
    place = F.pmod(F.col(column), F.lit(size))
    bit = F.expr(f"shiftleft(1L, cast(pmod(`{column}`, 64) as int))")
    words = hashes.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(size // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes (int64) have their bit set."""
    place = hashes & (64 * len(bits) - 1)
    return (bits[place >> 6] >> (place & 63) & 1).astype(bool)
