"""Exact similarity join of short texts, such as tips, under the Jaccard distance of their word shingles.

Short texts made of common phrases are nearly all connected through shared
shingles, so they fall into no separate regions. They are dealt out by single
shingles instead: with its shingles ordered from rare to frequent, a text
shares one of its first ones with every text linked to it. Where the shingle
is frequent, a linked text also shares one of the next, and both together
decide. A whole set goes along each time, which is cheap only for small sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm.jaccard_join import _looked_up, _ranges
from listing_analytics.llm.text_hash import lists, long_array, mix

#: Shingles are counted in so many classes by their hash. Any order of shingles finds all links; a good one is fast.
COUNTERS = 1 << 21
#: A shingle counted more often than this is looked up together with a second one.
FREQUENT = 2_000
#: Rows that a task takes up before it compares them, and pairs that it compares at a time.
ROWS, PAIRS = 200_000, 1_000_000


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many sets hold a shingle of each class."""
    classes = sets.select(F.explode("shingles").alias("shingle")).groupBy(F.col("shingle").bitwiseAND(COUNTERS - 1).alias("class"))
    found = classes.agg(F.count("*").alias("sets")).toArrow()
    counts = np.zeros(COUNTERS, np.int32)
    counts[found["class"].to_numpy()] = np.minimum(found["sets"].to_numpy(), np.iinfo(np.int32).max)
    return counts


def _dealt_out(counts, share: int):
    """Each set once for every key under which a linked one may lie.

    ``smaller`` marks the keys that count if the other set is at least as large.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("shingles")
            size = column.value_lengths().to_numpy().astype(np.int64)
            shingles = column.flatten().to_numpy()
            owner, first = np.repeat(np.arange(len(size)), size), np.r_[0, np.cumsum(size)]
            often = counts.value[shingles & (COUNTERS - 1)]
            order = np.lexsort((shingles, often, owner))
            shingles, often = shingles[order], often[order]
            shared = often > 1
            n_shared = np.bincount(owner[shared], minlength=len(size))
            as_larger, as_smaller = (n.astype(np.int64) for n in _looked_up(size, share, np.floor))
            place = np.arange(len(shingles)) - first[owner]
            at = np.flatnonzero(shared & (place < as_larger[owner]) & (100 * n_shared >= share * size)[owner])
            # Different sets with more than half of their union in common share two shingles at least.
            paired = (often[at] > FREQUENT) & (share > 50)
            one, two = at[~paired], at[paired]
            following = np.minimum(as_larger, size - 1)[owner[two]] - place[two]
            second = _ranges(two + 1, following)
            two = np.repeat(two, following)
            key = np.r_[shingles[one], mix(shingles[two].view(np.uint64) + mix(shingles[second].view(np.uint64))).view(np.int64)]
            at = np.r_[one, two]
            row = pa.array(owner[at])
            kept = lists(pa.array(shingles[shared]), np.r_[0, np.cumsum(n_shared)])
            yield pa.RecordBatch.from_arrays(
                [long_array(key), batch.column("node").take(row), pa.array(size[owner[at]]),
                 pa.array(place[at] < as_smaller[owner[at]]), kept.take(row)],
                ["key", "node", "n_shingles", "smaller", "shingles"])
    return run


def _join(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the sets that these links connect one leader, the least."""
    while len(a):
        x, y = leader[a], leader[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(leader, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(further := leader[leader], leader):
            leader[:] = further


def _pairs(begin: np.ndarray, size: np.ndarray, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with one key, in parts: first those with the first row of a key, then the others.

    ``asking`` is the number of rows, the first of each key, that are compared with all after them.
    """
    met = asking > 0
    first, after = begin[met], size[met] - 1
    yield np.repeat(first, after), _ranges(first + 1, after)
    one = _ranges(begin + 1, np.maximum(asking - 1, 0))
    after = np.repeat(begin + size, np.maximum(asking - 1, 0)) - one - 1
    part = np.cumsum(after) // PAIRS
    for rows in np.split(np.arange(len(one)), np.flatnonzero(np.diff(part)) + 1):
        yield np.repeat(one[rows], after[rows]), _ranges(one[rows] + 1, after[rows])


def join_keys(key: np.ndarray, node: np.ndarray, n: np.ndarray, smaller: np.ndarray, shingles: pa.ListArray, share: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and for each one that stands for all linked to it, among sets that have a key in common."""
    order = np.lexsort((~smaller, key))
    key, smaller, row = key[order], smaller[order], order
    begin = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = np.diff(np.r_[begin, len(key)])
    asking = np.add.reduceat(smaller, begin, dtype=np.int64)
    nodes, index, of = np.unique(node, return_index=True, return_inverse=True)
    of, n = of[row], n[index]
    sets = shingles.take(pa.array(index))
    held = sets.value_lengths().to_numpy().astype(np.int64)
    flat, owner = sets.flatten().to_numpy(), np.repeat(np.arange(len(nodes)), held)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(held) - held, held)
    table = np.zeros((len(nodes), held.max()), np.int64)
    table[owner, place] = flat
    # One bit for each shingle: sets differ by at least as many shingles as bits.
    bits = np.zeros(len(nodes), np.uint64)
    np.bitwise_or.at(bits, owner, np.uint64(1) << (flat.view(np.uint64) >> np.uint64(58)))
    unshared = n - held
    leader = np.arange(len(nodes))
    for a, b in _pairs(begin, size, asking):
        flag, a, b = smaller[b], of[a], of[b]
        apart = leader[a] != leader[b]
        a, b, flag = a[apart], b[apart], flag[apart]
        total = n[a] + n[b]
        differ = np.bitwise_count(bits[a] ^ bits[b]) + unshared[a] + unshared[b]
        near = ((100 + share) * differ <= (100 - share) * total) & ((n[a] <= n[b]) | flag)
        a, b, total = a[near], b[near], total[near]
        for at in range(0, len(a), PAIRS // 10):
            x, y, both = a[at : at + PAIRS // 10], b[at : at + PAIRS // 10], total[at : at + PAIRS // 10]
            apart = leader[x] != leader[y]
            x, y, both = x[apart], y[apart], both[apart]
            if len(x):
                rows, common = table[x], np.zeros(len(x), np.int64)
                for i in range(held[y].max()):
                    common += (rows == table[y, i][:, None]).any(axis=1) & (i < held[y])
                linked = 100 * common >= share * (both - common)
                _join(leader, x[linked], y[linked])
    return nodes, nodes[leader]


def _compared(share: int):
    """Links among rows that come sorted by key, as many whole keys at a time as fit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            key, node, n, smaller = (rows[c].to_numpy() for c in ("key", "node", "n_shingles", "smaller"))
            nodes, leaders = join_keys(key, node, n, smaller, rows["shingles"].combine_chunks(), share)
            linked = nodes != leaders
            return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(leaders[linked])], ["src", "dst"])

        waiting, rows, wanted = [], 0, ROWS
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= wanted:
                table = pa.Table.from_batches(waiting)
                key = table["key"].to_numpy()
                end = int(np.searchsorted(key, key[-1]))
                if end:
                    yield links(table.slice(0, end))
                waiting, rows = table.slice(end).to_batches(), len(table) - end
                wanted = max(ROWS, 2 * rows)
        if rows:
            yield links(pa.Table.from_batches(waiting))
    return run


def link_short_texts(sets: DataFrame, share: int) -> DataFrame:
    """Links that connect all sets with at least ``share`` percent of their union in common.

    ``sets`` is a stored table with one row for each different set: ``node``,
    an id, and ``shingles``, the hashes in it. Returns links as ``src`` and
    ``dst``: not each similar pair, but enough to lead from one to the other.
    """
    counts = sets.sparkSession.sparkContext.broadcast(_shingle_counts(sets))
    dealt = sets.select("node", "shingles").mapInArrow(
        _dealt_out(counts, share), "key long, node long, n_shingles long, smaller boolean, shingles array<long>")
    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(_compared(share), "src long, dst long")
