"""Exact search for windows of text that occur more than once in a corpus.

A window is a fixed number of consecutive units (words or bytes) of one
document. There is one at nearly every unit, so they are not shuffled one by
one. Each window takes the smallest of the names that a caller gives to the
places inside it; equal windows take equal names. Neighbouring windows with
the same name form a block, of a dozen words or some ninety bytes, and only
blocks are shuffled:

1. A block whose name occurs nowhere else holds no repeated window.
2. Where a whole block occurs again, all its windows repeat.
3. Where only the name is shared, one copy of each such block is opened and
   its windows are compared one by one.

So copies in any number cost one row a block, and a passage that all documents
share is compared once. A document is told by its id and a checksum of its
text, so rows that share an id aren't mixed up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.llm.text_hash import Spans, Texts, lists, long_array, mix, slices
from listing_analytics.session import checkpoint_dir

LAST_ID = 2**63 - 1
#: Gives, for the texts of some rows: the first unit of each row, a name for each place, and a hash of the window at each start.
Namer = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]


def keyed(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the columns that tell a document: its id (null: after all others) and a checksum.

    The columns named in ``carry`` go along in one column ``carried``.
    """
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.hash("text").alias("crc"), "doc_id", "text", *[F.struct(*carry).alias("carried")] * bool(carry))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _windows(texts: Texts, namer: Namer, width: int, inner: tuple[int, int]):
    """Starts of the windows, their names and hashes, the places' names and the first unit of each row."""
    first, names, hashes = namer(texts)
    open_ = np.zeros(len(names) + 1, np.int32)
    long_enough = np.diff(first) >= width
    np.add.at(open_, first[:-1][long_enough], 1)
    np.add.at(open_, first[1:][long_enough] - width + 1, -1)
    starts = np.flatnonzero(np.cumsum(open_)[:-1])
    least = sliding_min(names, inner[1] - inner[0])[starts + inner[0]] if len(starts) else names[:0]
    return starts, least, hashes[starts], names, first


def _find_blocks(namer: Namer, width: int, inner: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            starts, least, hashes, names, first = _windows(Texts(batch.column("text")), namer, width, inner)
            if not len(starts):
                continue
            new = np.r_[True, (least[1:] != least[:-1]) | (np.diff(starts) > 1)]
            at = np.flatnonzero(new)
            last = np.r_[at[1:], len(starts)] - 1
            # A block that goes on behind a place with its least name holds that name twice, so perhaps a window twice.
            leaves = (names[starts + inner[0]] == least) & ~np.r_[new[1:], True]
            twice = np.add.reduceat(leaves.astype(np.int32), at) > 0
            row = np.searchsorted(first, starts[at], "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(row)), batch.column("crc").take(pa.array(row)),
                pa.array((starts[at] - first[row]).astype(np.int32)), pa.array((starts[last] - first[row]).astype(np.int32)),
                long_array(least[at]), long_array(Spans(hashes).hash(at, last + 1)), pa.array(twice),
            ], ["id", "crc", "start", "stop", "name", "content", "twice"])
    return run


def _open_blocks(namer: Namer, width: int, inner: tuple[int, int], as_bytes: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            starts, least, hashes, _, first = _windows(texts, namer, width, inner)
            blocks = batch.column("blocks")
            row = np.repeat(np.arange(batch.num_rows), blocks.value_lengths().to_numpy(zero_copy_only=False))
            fields = blocks.flatten()
            begin = np.searchsorted(starts, fields.field("start").to_numpy() + first[row])
            size = fields.field("stop").to_numpy() - fields.field("start").to_numpy() + 1
            if as_bytes:
                data = texts.data.tobytes()
                windows = pa.array([data[a : a + n + width - 1] for a, n in zip(starts[begin].tolist(), size.tolist())], pa.binary())
            else:
                ends = np.cumsum(size)
                windows = lists(long_array(hashes[np.repeat(begin - ends + size, size) + np.arange(size.sum())]), np.r_[0, ends])
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(row)), batch.column("crc").take(pa.array(row)), fields.field("start"),
                long_array(least[begin]), fields.field("known"), windows,
            ], ["id", "crc", "start", "name", "known", "windows"])
    return run


def repeated_windows(docs: DataFrame, namer: Namer, width: int, inner: tuple[int, int], earlier_only: bool,
                     as_bytes: bool = False) -> DataFrame:
    """Starts of the windows that repeat, by document: a ``range`` from ``start`` to ``stop``, both included, or a ``single`` one.

    ``docs`` comes from ``keyed``. ``inner`` bounds, from the window's start,
    the places whose names depend on nothing outside the window. With
    ``earlier_only`` a window repeats if it also starts in a document with a
    smaller id; otherwise if it also starts anywhere else. ``as_bytes`` says that
    units are bytes: blocks then travel as text, which is shorter than a hash for each window.
    """
    checkpoint_dir(docs.sparkSession)
    blocks = docs.select("id", "crc", "text").mapInArrow(
        _find_blocks(namer, width, inner), "id long, crc int, start int, stop int, name long, content long, twice boolean")
    here, named, same = F.struct("id", "crc", "start"), Window.partitionBy("name"), Window.partitionBy("name", "content")
    counted = (blocks.withColumn("n_named", F.count("*").over(named))
               .filter((F.col("n_named") > 1) | (F.lit(not earlier_only) & F.col("twice")))
               .withColumns({"n_same": F.count("*").over(same), "lead": F.min(here).over(same)}))
    partly = F.col("n_named") > F.col("n_same")
    if earlier_only:
        known, opened = F.col("lead.id") < F.col("id"), partly & (F.col("lead.id") == F.col("id"))
    else:
        known, opened = F.col("n_same") > 1, (partly | F.col("twice")) & (F.col("lead") == here)
    found = (counted.select("id", "crc", "start", "stop", known.alias("known"), opened.alias("opened"))
             .filter("known or opened").checkpoint())

    to_open = (found.filter("opened").groupBy("id", "crc")
               .agg(F.collect_set(F.struct("start", "stop", "known")).alias("blocks")))
    copies = docs.select("id", "crc", "text").join(to_open, ["id", "crc"])
    # Blocks travel whole; their windows are told apart where all blocks of one name have met.
    opened_blocks = copies.mapInArrow(
        _open_blocks(namer, width, inner, as_bytes),
        f"id long, crc int, start int, name long, known boolean, windows {'binary' if as_bytes else 'array<long>'}").repartition("name")
    contents = F.transform(F.sequence(F.lit(1), F.octet_length("windows") - width + 1),
                           lambda at: F.xxhash64(F.substring("windows", at, F.lit(width)))) if as_bytes else F.col("windows")
    windows = (opened_blocks.select("id", "crc", "start", "name", "known", F.posexplode(contents).alias("place", "content"))
               .withColumn("single", F.col("start") + F.col("place")))
    again: Column = (F.min("id").over(same) < F.col("id") if earlier_only
                     else (F.count("*").over(same) > 1) | F.max("known").over(same))
    singles = windows.withColumn("again", again).filter("again and not known").select("id", "crc", "single")
    return (found.filter("known").select("id", "crc", F.struct("start", "stop").alias("range"))
            .unionByName(singles, allowMissingColumns=True))


def with_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Every document with the lists ``ranges`` and ``singles`` of its repeated window starts, or nulls."""
    listed = repeats.groupBy("id", "crc").agg(F.collect_list("range").alias("ranges"), F.collect_list("single").alias("singles"))
    return docs.join(listed, ["id", "crc"], "left").drop("id", "crc")


def covered(batch: pa.RecordBatch, first: np.ndarray, width: int) -> np.ndarray:
    """Marks each unit that a repeated window covers."""
    depth = np.zeros(first[-1] + 1, np.int64)
    for name in ("ranges", "singles"):
        column = batch.column(name)
        row = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        values = column.flatten()
        start, stop = (values.field("start"), values.field("stop")) if name == "ranges" else (values, values)
        np.add.at(depth, start.to_numpy() + first[row], 1)
        np.add.at(depth, stop.to_numpy() + first[row] + width, -1)
    return np.cumsum(depth)[:-1] > 0


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One name for two names in this order."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)
