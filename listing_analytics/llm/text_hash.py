"""Word splitting and hashing of whole Arrow text columns with numpy.

Texts are handled as one run of UTF-8 bytes with row offsets, so the cost per
byte is a few array passes instead of Python objects per word. Work goes in
slices of a few megabytes, which bounds memory whatever the batch size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Words of so many bytes and more are hashed one by one.
LONG_WORD = 64
MULTIPLIER = 0x9E3779B97F4A7C15
_TABLES = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the multiplier and of its inverse, modulo 2**64."""
    if len(_TABLES[0]) <= n:
        for k, base in enumerate((MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))):
            steps = np.full(n + n // 4 + 1, base, np.uint64)
            steps[0] = 1
            _TABLES[k] = np.cumprod(steps, dtype=np.uint64)
    return _TABLES[0], _TABLES[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of arbitrary spans of one sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.up, self.down = _powers(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.up[: len(values)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def each(self, width: int) -> np.ndarray:
        """Hashes of the spans of this width at every start; none if the sequence is shorter."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width : width + n] - self.sums[:n]) * self.down[:n])


class Texts:
    """The texts of some rows: ``data`` holds their bytes, row i at ``offsets[i]:offsets[i+1]``."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def lower_ascii(self) -> Texts:
        upper = (self.data >= 65) & (self.data <= 90)
        self.data = self.data + upper.astype(np.uint8) * np.uint8(32)
        return self

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of the words, and the first word of each row (one more at the end).

        A word is a longest run of bytes other than space, tab, line feed,
        vertical tab, form feed and carriage return.
        """
        solid = np.zeros(len(self.data) + 2, bool)
        solid[1:-1] = ~((self.data == 32) | ((self.data >= 9) & (self.data <= 13)))
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
        ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of each word, and the first word of each row.

        Sums of powers modulo 2**64 are equal for some long words with a regular
        pattern, so long words take a digest instead.
        """
        starts, ends, first = self.words()
        hashes = Spans(self.data).hash(starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG_WORD):
            digest = hashlib.blake2b(self.data[starts[i] : ends[i]], digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        return hashes, first


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about SLICE_BYTES of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def long_array(values: np.ndarray) -> pa.Array:
    """64-bit hashes as a column of signed longs."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Rows of lists, row i holding ``values[offsets[i]:offsets[i+1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)
