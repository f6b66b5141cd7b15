"""Finds benchmark questions in documents, also where their numbers or names were changed.

Texts become templates: a number, a unit behind a number and a name each turn
into a placeholder. Windows of a document's template are looked up among those
of the benchmark. What stood at the placeholders must then fit: each value of
the question must have been replaced by the same value wherever it occurs.

Word for word, a long run of an item is enough, and an item too short or too
full of placeholders for such windows is looked up as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm.text_hash import Spans, Texts, lists, long_array, slices
from listing_analytics.session import checkpoint_dir

WINDOW_WORDS = 8
#: Words of a window that aren't placeholders, at least.
PLAIN_WORDS = 5
#: Part of a question's windows that a document must hold.
LEAST_SHARE = 0.5
#: So many words in a row, taken over unchanged, are a leak however long the question is.
RUN_WORDS = 20
#: Up to so many benchmark windows (8 bytes each), tasks get them all and drop other windows at once.
SENT_WINDOWS = 4_000_000
UNITS = ("mm", "cm", "m", "km", "g", "mg", "kg", "t", "ml", "l", "s", "ms", "min", "h", "hours", "minutes", "seconds",
         "days", "weeks", "months", "years", "percent", "dollars", "euros", "pounds", "cents", "miles", "feet", "inches",
         "meters", "metres", "kilometers", "kilometres", "liters", "litres", "grams", "kilograms", "degrees", "volts", "watts")
NUMBER, UNIT, NAME = (np.uint64(i) for i in (1, 2, 3))


def templates(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words in lower case, the same with placeholders, and the first word of each row.

    Words are runs of letters and digits, with points and commas between
    digits. A name is a word with a capital A to Z that doesn't begin a sentence.
    """
    data = texts.data
    pad = np.r_[np.uint8(32), data, np.uint8(32)]
    digit = (pad >= 48) & (pad <= 57)
    capital = (pad >= 65) & (pad <= 90)
    solid = digit | capital | ((pad >= 97) & (pad <= 122)) | (pad >= 128)
    solid[1:-1] |= ((data == 44) | (data == 46)) & digit[:-2] & digit[2:]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    first = np.searchsorted(starts, texts.offsets)
    stops = np.cumsum(np.r_[False, np.isin(data, np.frombuffer(b".?!:\n", np.uint8)) & ~solid[1:-1]])
    words = Spans(texts.lower_ascii().data).hash(starts, ends)
    number = digit[1:][starts]
    inside = np.r_[False, stops[starts[1:]] == stops[ends[:-1]]][: len(starts)]
    inside[first[:-1][first[:-1] < len(starts)]] = False
    unit = np.r_[False, number[:-1]][: len(starts)] & inside & np.isin(words, _UNIT_HASHES)
    name = capital[1:][starts] & inside & ~unit
    return words, np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, words))), first


def _hash_words(words: tuple[str, ...]) -> np.ndarray:
    return Texts(pa.array(words)).word_hashes()[0]


_UNIT_HASHES = _hash_words(UNITS)


def _usable(template: np.ndarray, first: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether the window at each word lies in the ``row`` and has enough words that aren't placeholders."""
    before = np.r_[0, np.cumsum(template <= NAME)]
    inside = np.arange(len(row)) + WINDOW_WORDS <= first[1:][row]
    return inside & (before[WINDOW_WORDS:][: len(row)] - before[: len(row)] <= WINDOW_WORDS - PLAIN_WORDS)


def _among(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which hashes ``wanted``, sorted, holds."""
    if not len(wanted):
        return np.zeros(len(hashes), bool)
    return wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes


def _runs(wanted: dict[int, np.ndarray | None] | None):
    """Rows with the hash ``run`` of so many ``words`` in a row: those ``wanted`` for each number of words (None: all).

    Without ``wanted``, the rows are benchmark items and give what to look for:
    runs of RUN_WORDS, or the whole item if it is no longer than that and has no usable window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, template, first = templates(Texts(batch.column("text")))
            size, spans = np.diff(first), Spans(words)
            row = np.repeat(np.arange(batch.num_rows), size)
            if wanted is None:
                at = row[: len(spans.each(WINDOW_WORDS))]
                usable = np.bincount(at[_usable(template, first, at)], minlength=len(size)) > 0
                asked = np.where(size > RUN_WORDS, RUN_WORDS, np.where(usable, 0, size))
            for width in np.unique(asked[asked > 0]).tolist() if wanted is None else wanted:
                hashes = spans.each(width)
                at = row[: len(hashes)]
                good = np.arange(len(hashes)) + width <= first[1:][at]
                if wanted is None:
                    good &= asked[at] == width
                elif wanted[width] is not None:
                    good &= _among(hashes, wanted[width])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at[good])), pa.array(np.full(good.sum(), width)), long_array(hashes[good])],
                    ["id", "words", "run"])
    return run


def _shared_runs(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The part ``held`` of each item's runs that a document has word for word, for pairs that share any."""
    columns = "id long, words long, run long"
    asked = benchmark.mapInArrow(_runs(None), columns).withColumnRenamed("id", "item_id").distinct().checkpoint()
    different = asked.select("words", "run").distinct()
    sizes = {row["words"]: row["count"] for row in different.groupBy("words").count().collect()}
    wanted: dict[int, np.ndarray | None] = dict.fromkeys(sizes)
    if sum(sizes.values()) <= SENT_WINDOWS:
        runs = different.toPandas()
        wanted = {n: np.sort(runs["run"][runs["words"] == n].to_numpy(np.int64).view(np.uint64)) for n in sizes}
    met = docs.mapInArrow(_runs(wanted), columns).withColumnRenamed("id", "doc_id").distinct().join(asked, ["words", "run"])
    of = asked.groupBy(F.col("item_id").alias("_i")).agg(F.count("*").alias("of"))
    return (met.groupBy("doc_id", "item_id").agg(F.count("*").alias("n")).join(of, F.col("item_id").eqNullSafe(F.col("_i")))
            .select("doc_id", "item_id", (F.col("n") / F.col("of")).alias("held")))


def _windows(wanted: np.ndarray | None):
    """Rows with the hash ``template`` of each window and the ``slots``, hashes of what its placeholders stand for.

    With ``wanted``, sorted, only windows whose hashes it holds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, template, first = templates(Texts(batch.column("text")))
            hashes = Spans(template).each(WINDOW_WORDS)
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))[: len(hashes)]
            slot = template <= NAME
            good = _usable(template, first, row)
            if wanted is not None:
                good &= _among(hashes, wanted)
            at = np.flatnonzero(good)
            each = at[:, None] + np.arange(WINDOW_WORDS)
            filled = slot[each] if len(at) else np.zeros((0, WINDOW_WORDS), bool)
            slots = words[each[filled]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row[at])), long_array(hashes[at]),
                 lists(long_array(slots), np.r_[0, np.cumsum(filled.sum(axis=1))])], ["id", "template", "slots"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items: ``doc_id``, ``item_id``, ``share`` and ``verbatim``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. ``share`` is the part of the item's
    different windows that the document holds: LEAST_SHARE or more, or any if
    the two have RUN_WORDS words in a row in common. ``verbatim`` is false where
    values were replaced. Items with fewer than WINDOW_WORDS words, or with
    placeholders nearly throughout, are found word for word only, even those of
    a single word; null texts have no words. Repeated rows count once.
    """
    checkpoint_dir(docs.sparkSession)
    columns = "id long, template long, slots array<long>"
    docs, benchmark = docs.select(F.col("doc_id").cast("long").alias("id"), "text"), benchmark.select(F.col("item_id").cast("long").alias("id"), "text")
    items = (benchmark.mapInArrow(_windows(None), columns)
             .select(F.col("id").alias("item_id"), "template", F.col("slots").alias("asked")).distinct().checkpoint())
    different = items.select("template").distinct()
    few = different.count() <= SENT_WINDOWS
    wanted = np.sort(different.toPandas()["template"].to_numpy(np.int64).view(np.uint64)) if few else None
    held = docs.mapInArrow(_windows(wanted), columns)
    met = held.withColumnRenamed("id", "doc_id").distinct().join(items, "template")
    pair = ["doc_id", "item_id"]
    # Windows in which every value is replaced as in most of the pair's windows.
    replaced = met.select(*pair, "template", F.explode_outer(F.arrays_zip("asked", "slots")).alias("slot"))
    changes = (replaced.groupBy(*pair, "slot.asked", "slot.slots").agg(F.count_distinct("template").alias("n"))
               .groupBy(*pair, "asked").agg(F.max_by("slots", F.struct("n", "slots")).alias("usual")))
    judged = (replaced.join(changes.withColumnsRenamed({"doc_id": "_d", "item_id": "_i"}),
                            F.col("doc_id").eqNullSafe(F.col("_d")) & F.col("item_id").eqNullSafe(F.col("_i"))
                            & F.col("slot.asked").eqNullSafe(F.col("asked")))
              .groupBy(*pair, "template").agg(F.bool_and(F.col("slot.slots").eqNullSafe(F.col("usual"))).alias("fits"),
                                              F.bool_and(F.col("slot.slots").eqNullSafe(F.col("slot.asked"))).alias("same")))
    sizes = items.groupBy("item_id").agg(F.count_distinct("template").alias("of"))
    found = judged.filter("fits").groupBy(*pair).agg(F.count("*").alias("n"), F.bool_and("same").alias("verbatim"))
    shares = (found.join(sizes.withColumnRenamed("item_id", "_i"), F.col("item_id").eqNullSafe(F.col("_i")))
              .select(*pair, (F.col("n") / F.col("of")).alias("share"), "verbatim"))
    return (shares.unionByName(_shared_runs(docs, benchmark), allowMissingColumns=True)
            .groupBy(*pair).agg(F.max("share").alias("share"), F.max("verbatim").alias("verbatim"), F.max("held").alias("held"))
            .filter((F.col("share") >= LEAST_SHARE) | F.col("held").isNotNull())
            .select(*pair, F.coalesce("share", "held").alias("share"), F.coalesce("verbatim", F.lit(True)).alias("verbatim")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
