"""Texts of Arrow batches as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORK_BYTES = 2_000_000


def octets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column one after another, and where each text starts.

    The starts have one more entry, the end of the last text.  Nulls are empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or ends[-1] == ends[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def in_pieces(batches: Iterator[pa.RecordBatch], column: str,
              most: int = WORK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each with about ``most`` bytes of text or a single row.

    Keeps the working memory of array code independent of Spark's batch size.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)
