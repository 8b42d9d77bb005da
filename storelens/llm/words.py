"""Vectorised word splitting and hashing over Arrow text buffers.

A word is a run of bytes other than the six ASCII white-space characters
(`[^\\x20\\x09-\\x0D]+`). Words are identified by a 64-bit polynomial hash with a
random value per byte, so a whole batch of texts is hashed without a Python
object per word. Letters A-Z can be folded to a-z in the same step.

Temporary arrays are bounded by `CHUNK` bytes of text, however long a text is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK = 1 << 15
BATCH_BYTES = 4 << 20
BATCH_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = np.cumprod(np.full(CHUNK, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(CHUNK, _INVERSE, np.uint64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_EXACT = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """Some texts as one byte buffer: `data`, and text i at `data[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word in the buffer, and the first word of each text (one more entry than texts)."""
        space = _SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate([[True], space[:-1]]) if len(space) else space
        after = np.concatenate([space[1:], [True]]) if len(space) else space
        starts = np.flatnonzero(~space & (before | edge[:-1]))
        ends = np.flatnonzero(~space & (after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
        """64-bit hash of each span `data[start:end]`; spans are in order and do not overlap."""
        values = _FOLDED if fold_case else _EXACT
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            base = starts[at]
            to = max(at + 1, int(np.searchsorted(ends, base + CHUNK - 1, "right")))
            if ends[at] - base >= CHUNK:
                out[at] = self._long_hash(values, int(base), int(ends[at]))
            else:
                sums = np.zeros(ends[to - 1] - base + 1, np.uint64)
                np.cumsum(values[self.data[base:ends[to - 1]]] * _POWERS[:len(sums) - 1], out=sums[1:])
                s, e = starts[at:to] - base, ends[at:to] - base
                out[at:to] = (sums[e] - sums[s]) * _INVERSES[s]
            at = to
        return mix(out)

    def _long_hash(self, values: np.ndarray, start: int, end: int) -> np.uint64:
        """The same hash of one span longer than a chunk, piece by piece."""
        total, scale = 0, 1
        for lo in range(start, end, CHUNK):
            piece = values[self.data[lo:min(end, lo + CHUNK)]]
            total += scale * int(np.sum(piece * _POWERS[:len(piece)], dtype=np.uint64))
            scale = scale * int(_POWERS[len(piece) - 1]) % (1 << 64)
        return np.uint64(total * _INVERSE % (1 << 64))


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: object) -> DataFrame:
    """`rows.mapInArrow` for rows that may be long: the session's Arrow batches are kept to `BATCH_ROWS` rows."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return rows.mapInArrow(function, schema)


def text_groups(column: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut an Arrow binary column into groups of rows of about `max_bytes` (at least one row); null is empty.

    Yields (first row, end row, texts).
    """
    column = column.fill_null(b"") if column.null_count else column
    wide = pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, to, Texts(data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row])
        row = to
