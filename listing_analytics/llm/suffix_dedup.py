"""Removes every byte string of 200 bytes or more that stands anywhere twice.

The suffixes of all texts are grouped as a suffix array would sort them, by
bucket-pointer refinement: a suffix first gets the bucket of its first 25
bytes; each pass then refines the buckets by the bucket found at the place
where the known bytes end, and so doubles the depth, to 200 bytes after three
passes. Bucket identifiers are hashes of their bytes, which makes them the
same in all tasks. Only suffixes whose buckets are shared are compared across
documents (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from listing_analytics.llm.repeats import combine, covered, keyed, repeated_windows, with_repeats
from listing_analytics.llm.text_hash import Spans, Texts, slices

MATCH_BYTES = 200
FIRST_DEPTH = 25


def refine(buckets: np.ndarray, depth: int) -> np.ndarray:
    """Buckets by the first ``2 * depth`` bytes, from buckets by the first ``depth``."""
    return combine(buckets[:-depth], buckets[depth:])


def _bucket_names(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    names = np.full(len(texts.data), 2**64 - 1, np.uint64)
    buckets, depth = Spans(texts.data).each(FIRST_DEPTH), FIRST_DEPTH
    names[: len(buckets)] = buckets
    while depth < MATCH_BYTES:
        buckets, depth = refine(buckets, depth), 2 * depth
    return texts.offsets, names, buckets


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = Texts(batch.column("text"))
        gone, at = covered(batch, texts.offsets, MATCH_BYTES), texts.offsets
        kept = texts.data[~gone].tobytes()
        left = np.r_[0, np.cumsum(~gone)][at]
        before = np.r_[False, gone[:-1]] if len(gone) else gone
        before[at[:-1][at[:-1] < len(gone)]] = False
        begins = np.flatnonzero(gone & ~before)
        after = np.r_[gone[1:], False] if len(gone) else gone
        after[at[1:][at[1:] > 0] - 1] = False
        ends = np.flatnonzero(gone & ~after) + 1
        spans = np.searchsorted(begins, at)
        row = np.repeat(np.arange(batch.num_rows), np.diff(spans))
        cut = pa.StructArray.from_arrays([pa.array(begins - at[row]), pa.array(ends - at[row])], ["start", "stop"])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([kept[a:b] for a, b in zip(left[:-1], left[1:])], pa.binary()),
            pa.array(np.diff(at)), pa.array(np.diff(at) - np.diff(left)),
            pa.ListArray.from_arrays(pa.array(spans.astype(np.int32)), cut),
        ], ["doc_id", "kept_bytes", "n_bytes", "n_removed", "removed"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of strings of 200 bytes that occur more than once.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are
    taken as UTF-8 bytes. A byte goes if a string of 200 bytes covers it that
    also starts anywhere else, in the same document too; so no copy stays.
    Strings don't cross documents and are judged on the input.

    Returns ``doc_id``, ``kept_bytes``, ``n_bytes``, ``n_removed`` and
    ``removed`` (a list of ``start`` and ``stop`` of the longest removed runs),
    one row for each input row. Null and empty texts have no bytes. Repeated
    rows are copies of one another like any other documents.
    """
    docs = keyed(docs)
    ranges = repeated_windows(docs, _bucket_names, MATCH_BYTES, (0, MATCH_BYTES - FIRST_DEPTH + 1),
                              earlier_only=False, as_bytes=True)
    return with_repeats(docs, ranges).mapInArrow(
        _without_repeats, "doc_id long, kept_bytes binary, n_bytes long, n_removed long, removed array<struct<start: long, stop: long>>")
