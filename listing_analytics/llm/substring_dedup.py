"""Removes passages that an earlier document already holds, found by recompression.

Recompression shortens a text in passes. Each pass replaces short runs of one
symbol, then pairs whose left symbol is of one class and right symbol of the
other, by a new symbol. A new symbol's name is a hash of what it replaces, so
equal passages get equal symbols in all documents without any exchange, but
for a few words at their ends. A passage of 50 words holds several such inner
symbols; those that documents share lead to the repeats, which are then
verified (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from listing_analytics.llm.repeats import combine, covered, keyed, repeated_windows, with_repeats
from listing_analytics.llm.text_hash import Spans, Texts, mix, slices

WINDOW_WORDS = 50
#: The most words that a symbol may stand for after each pass.
PASS_LIMITS = (2, 4)
#: Words at either end of a window whose symbols may depend on words outside: each pass can spoil a run and a pair.
MARGIN = 2 * sum(PASS_LIMITS)
#: A symbol is named with so many words from its begin on, as short ones meet by chance. All lie inside the window.
NAMED_WORDS = MARGIN + max(PASS_LIMITS)
NO_SYMBOL = np.uint64(2**64 - 1)


def recompress(symbols: np.ndarray, row: np.ndarray, limits: tuple[int, ...] = PASS_LIMITS) -> tuple[np.ndarray, np.ndarray]:
    """The symbols left after all passes, and the word at which each begins.

    ``row`` tells the documents' words apart; no symbol spans two documents.
    Runs too long for one symbol stay as they are, so each word of them is a symbol.
    """
    at = np.arange(len(symbols))
    size = np.ones(len(symbols), np.int64)
    for limit in limits:
        if len(symbols) < 2:
            break
        same = (symbols[1:] == symbols[:-1]) & (row[at[1:]] == row[at[:-1]])
        run = np.flatnonzero(np.r_[True, ~same])
        count = np.diff(np.r_[run, len(symbols)])
        short = (count > 1) & (count * size[run] <= limit)
        keep = np.repeat(~short, count)
        keep[run] = True
        symbols, size = symbols.copy(), size.copy()
        symbols[run[short]] = combine(symbols[run[short]], count[short].astype(np.uint64))
        size[run[short]] *= count[short]
        symbols, at, size = symbols[keep], at[keep], size[keep]

        left = (mix(symbols) & np.uint64(1)).astype(bool)
        joined = np.flatnonzero(left[:-1] & ~left[1:] & (size[:-1] + size[1:] <= limit) & (row[at[1:]] == row[at[:-1]]))
        symbols[joined] = combine(symbols[joined], symbols[joined + 1])
        size[joined] += size[joined + 1]
        keep = np.ones(len(symbols), bool)
        keep[joined + 1] = False
        symbols, at, size = symbols[keep], at[keep], size[keep]
    return symbols, at


def _symbol_names(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, first = texts.word_hashes()
    names = np.full(len(words), NO_SYMBOL)
    if len(words):
        symbols, at = recompress(words, np.repeat(np.arange(len(first) - 1), np.diff(first)))
        around = Spans(words).each(NAMED_WORDS)
        symbols, at = symbols[at < len(around)], at[at < len(around)]
        names[at] = combine(symbols, around[at])
    return first, names, Spans(words).each(WINDOW_WORDS)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = Texts(batch.column("text"))
        starts, ends, first = texts.words()
        gone = covered(batch, first, WINDOW_WORDS)
        data, kept = texts.data.tobytes(), []
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            whole = data[texts.offsets[i] : texts.offsets[i + 1]]
            left = np.flatnonzero(~gone[a:b]) + a
            kept.append(b" ".join(whole.split() if len(left) == b - a else [data[s:e] for s, e in zip(starts[left], ends[left])]))
        removed = np.diff(np.r_[0, np.cumsum(gone)][first])
        carried = ["carried"] if "carried" in batch.schema.names else []
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text"), pa.array(kept, pa.binary()).cast(pa.string()),
            pa.array(np.diff(first)), pa.array(removed), *map(batch.column, carried),
        ], ["doc_id", "text", "kept_text", "n_words", "n_removed", *carried])


def remove_repeated_passages(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each document without the words of passages that a document with a smaller id holds.

    ``docs`` has ``doc_id`` and ``text``; of the other columns those named in
    ``carry`` are returned too, which saves a join with the documents. A word
    goes if a window of 50 consecutive words covers it whose words also stand,
    in this order, in a document with a smaller id. Windows are judged on the
    input, not on what is left. Words are runs without ASCII white space.

    Returns ``doc_id``, ``text``, ``kept_text`` (words joined by one space), ``n_words``
    and ``n_removed``, one row for each input row. Null and empty texts have no
    words. Rows that share an id aren't earlier than one another. A null id
    comes after all others.
    """
    docs = keyed(docs, carry)
    ranges = repeated_windows(docs, _symbol_names, WINDOW_WORDS,
                              (MARGIN, WINDOW_WORDS - MARGIN - max(PASS_LIMITS) + 1), earlier_only=True)
    rows = with_repeats(docs, ranges)
    schema = StructType().add("doc_id", "long").add("text", "string").add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    if not carry:
        return rows.mapInArrow(_without_repeats, schema)
    return rows.mapInArrow(_without_repeats, schema.add(rows.schema["carried"])).select(*schema.names[:5], "carried.*")
