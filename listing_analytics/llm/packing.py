"""Packs tokenised documents into training sequences of a fixed length.

The documents' lengths are counted first. Patterns, each of up to three
lengths that fill a sequence exactly, are then fitted to the counts by
non-negative least squares, rounded to whole repeats, and the few documents
left over are placed by best fit. This plan has at most some hundred thousand
rows, whatever the corpus. Each document finds its place in it from its length
and its number among the documents of that length.
"""

from __future__ import annotations

import array
import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listing_analytics.llm.numbering import numbered
from listing_analytics.llm.text_hash import slices
from listing_analytics.session import checkpoint_dir

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
FIT_STEPS = 200
#: How byte-level BPE vocabularies of this kind split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a ``tokenizers`` JSON file, run by a faster engine with the same ids."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    # The file writes each byte as a printable character: itself if it is one, else the next from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


stored_tokenizer = lru_cache(2)(Tokenizer.from_file)


def token_ids(text: str, path: str) -> list[int]:
    """The ids that the tokenizer file at ``path`` gives to a text."""
    try:
        return load_tokenizer(path).encode(text, allowed_special="all")
    except ValueError:
        # The faster engine's pattern can't take some hundred thousand white-space characters in a row.
        return stored_tokenizer(path).encode(text, add_special_tokens=False).ids


def cut_into_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's tokens in pieces of at most SEQUENCE_TOKENS, the first one taking the odd rest.

    ``tokenizer`` is the JSON file's path, which the driver sends to all
    executors. Returns ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit numbers.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        for batch in slices(batches):
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = token_ids(text or "", path)
                ids.append(END_OF_DOCUMENT)
                data = array.array("I", ids).tobytes()
                start, end, piece = 0, len(ids) % SEQUENCE_TOKENS or SEQUENCE_TOKENS, 0
                while start < len(ids):
                    out.append((doc_id, piece, start, end - start, zlib.crc32(data[4 * start : 4 * end])))
                    start, end, piece = end, end + SEQUENCE_TOKENS, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def exact_patterns(lengths: np.ndarray, full: int) -> np.ndarray:
    """All sets of two or three of these lengths that add up to ``full``; 0 stands for no third."""
    known = np.zeros(full + 1, bool)
    known[lengths] = True
    first, second = np.meshgrid(lengths, lengths, indexing="ij")
    first, second = first[first >= second], second[first >= second]
    third = full - first - second
    fits = (third >= 0) & (third <= second)
    first, second, third = first[fits], second[fits], third[fits]
    fits = known[third] | (third == 0)
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against ``counts`` (by length; entry 0 is unused).

    Each step spreads the error of every length over its patterns, keeps the repeats at 0 or more
    and carries on some of the last change, which makes it converge sooner.
    """
    repeats = ahead = np.zeros(len(patterns))
    used = (patterns > 0).sum(axis=1)
    shared = np.maximum(np.bincount(patterns.ravel(), minlength=len(counts)), 1).astype(float)
    for step in range(FIT_STEPS):
        filled = sum(np.bincount(part, ahead, len(counts)) for part in patterns.T)
        error = (counts - filled) / shared
        error[0] = 0
        before, repeats = repeats, np.maximum(0, ahead + error[patterns].sum(axis=1) / used)
        ahead = repeats + (repeats - before) * step / (step + 3)
    return repeats


def plan_sequences(counts: np.ndarray, full: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths to put together, and how many such sequences, so that all ``counts`` are used up."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[full]:
        plan.append(((full,), int(left[full])))
        left[full] = 0
    patterns = exact_patterns(np.flatnonzero(left), full)
    if len(patterns):
        repeats = fit_repeats(patterns, left)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 1:
                break
            lengths = tuple(int(x) for x in patterns[i] if x)
            n = min(int(repeats[i]), *(int(left[x]) // lengths.count(x) for x in lengths))
            if n:
                plan.append((lengths, n))
                for x in lengths:
                    left[x] -= n
    # Best fit for the rest: the longest first, each into the fullest sequence that still has room.
    open_: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[length])
        while todo:
            room = min((r for r in open_ if r >= length), default=0)
            if not room:
                per = full // length
                sizes = {per: todo // per, todo % per: 1} if todo % per else {per: todo // per}
                for k, n in sizes.items():
                    if n:
                        open_[full - k * length][(length,) * k] += n
                break
            lengths, n = open_[room].popitem()
            used = min(n, todo)
            if n > used:
                open_[room][lengths] = n - used
            if not open_[room]:
                del open_[room]
            open_[room - length][(*lengths, length)] += used
            todo -= used
    return plan + [(lengths, n) for groups in open_.values() for lengths, n in groups.items()]


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the sequence that each goes to and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to SEQUENCE_TOKENS)
    and is read several times, so it should be stored. Places in a sequence are
    gapless from 0. Rows equal in all three may take each other's places.
    """
    counts = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    rows, taken, sequence = [], np.zeros_like(counts), 0
    for lengths, n in plan_sequences(counts):
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    # By length, then by the first number that a row of the plan holds for.
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    key = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, (length.to_numpy() << 48) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + number.to_numpy() - table[at, 1], "offset": table[at, 3]})

    placed = numbered(pieces, ["doc_id", "piece"], ["length"], "_number").withColumn("_place", place("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Places all of ``docs`` (``doc_id``, ``text``) in as few sequences of SEQUENCE_TOKENS as the plan finds.

    A document is its tokens and an end mark, so null and empty texts take one
    token. Only documents longer than a sequence are cut. Other columns are
    ignored; repeated rows are packed as often as they occur.
    """
    checkpoint_dir(docs.sparkSession)
    return pack(cut_into_pieces(docs, tokenizer).checkpoint())
