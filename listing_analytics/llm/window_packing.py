"""Packs tokenised documents into windows of 2048 tokens by best-fit decreasing.

Documents longer than a window are first cut into full windows; the rest of
each, and every shorter document, goes whole into the open window that it
fills most. A segment tree over the room that open windows have left finds it.

Only the counts of pieces by length reach the driver, at most 2048 numbers.
Windows filled alike are planned as one group. Each length splits at most two
groups, so the plan's size has a bound whatever the corpus. A piece finds its
place in the plan from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm.numbering import numbered
from listing_analytics.llm.text_hash import slices
from listing_analytics.llm.word_encoder import WordEncoder
from listing_analytics.session import checkpoint_dir

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1


@lru_cache(1)
def _encoder(name: str) -> WordEncoder:
    """The encoder of a file sent to this executor, one for each worker process."""
    return WordEncoder(SparkFiles.get(name))


def cut_into_windows(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's tokens and end mark as full windows and, last, what is left.

    ``tokenizer`` is the path of a ``tokenizers`` file, which the driver sends
    to all executors. Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers) and ``doc_tokens``.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]
    end_mark = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in slices(batches):
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                ids = encoder.encode(text or b"") + end_mark
                n = len(ids) // 4
                out += [(doc_id, start, min(WINDOW_TOKENS, n - start), zlib.crc32(ids[4 * start : 4 * (start + WINDOW_TOKENS)]), n)
                        for start in range(0, n, WINDOW_TOKENS)]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*out)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


class RoomTree:
    """A segment tree over the room left in open windows, from 0 to ``most``."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.windows = [0] * (2 * self.leaves)

    def add(self, room: int, windows: int) -> None:
        """Opens so many windows with this room, or closes them if negative."""
        node = self.leaves + room
        while node:
            self.windows[node] += windows
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of an open window that holds ``length``."""
        node = self.leaves + length
        while not self.windows[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.windows[2 * node] else 2 * node + 1
        return node - self.leaves


class Group(NamedTuple):
    """Windows filled alike: in each, ``runs`` of (length, pieces), the longest first."""

    runs: tuple[tuple[int, int], ...]
    windows: int


def plan_windows(counts: np.ndarray) -> list[Group]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length; windows hold ``len(counts) - 1`` tokens.

    Gives the same windows as placing one piece after another, but places all
    pieces of one length in all windows of one group at once.
    """
    full = len(counts) - 1
    tree, groups = RoomTree(full), defaultdict(list)

    def put(room: int, group: Group) -> None:
        if group.windows:
            groups[room].append(group)
            tree.add(room, group.windows)

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = tree.tightest(length)
            if room is None:
                room, group = full, Group((), -(-left // (full // length)))
            else:
                group = groups[room].pop()
                tree.add(room, -group.windows)
            each = min(left, room // length)
            filled = min(group.windows, left // each)
            put(room - each * length, Group((*group.runs, (length, each)), filled))
            left -= filled * each
            if group.runs or not filled:
                put(room, Group(group.runs, group.windows - filled))
    return [group for alike in groups.values() for group in alike]


def pack(pieces: DataFrame, full: int = WINDOW_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each goes to and its ``offset`` there, gapless from 0.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``full``) and is read
    several times, so it should be stored. Rows equal in all three may take each other's places.
    """
    counts = np.zeros(full + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    rows, taken, sequence = [], np.zeros_like(counts), 0
    for runs, windows in plan_windows(counts):
        offset = 0
        for length, each in runs:
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += windows * each
            offset += each * length
        sequence += windows
    lengths, first, each, sequences, offsets = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    key = (lengths << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.searchsorted(key, (length << 48) + number, "right") - 1
        window, nth = np.divmod(number - first[at], each[at])
        return pd.DataFrame({"sequence_id": sequences[at] + window, "offset": offsets[at] + nth * length})

    placed = numbered(pieces, ["doc_id", "start"], ["length"], "_number").withColumn("_place", place("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_into_windows(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Places all of ``docs`` (``doc_id``, ``text``) in windows of WINDOW_TOKENS with little room left.

    A document is its tokens and an end mark, so null and empty texts take one
    token. Other columns are ignored; repeated rows are packed as often as
    they occur. Returns one row for each piece, see ``cut_into_windows`` and ``pack``.
    """
    checkpoint_dir(docs.sparkSession)
    return pack(cut_into_windows(docs, tokenizer).checkpoint())
