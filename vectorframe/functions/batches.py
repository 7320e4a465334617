"""Arrow batches of wide vectors in small pieces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

# Numbers in one column of vectors of a piece: 4 MB as doubles.
BLOCK_CELLS = 1 << 19


def in_blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """``batches`` with vectors of ``width`` numbers, cut into pieces.  Spark counts rows,
    not bytes, so a batch of images is 70 times one of readings; the arrays that NumPy
    makes of a piece take the same few MB for both."""
    rows = max(1, BLOCK_CELLS // width)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
