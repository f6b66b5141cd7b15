"""Reproducible shuffle of a corpus into shards by a Feistel permutation.

A Feistel network is a keyed one-to-one map of the numbers below a power of
four. Numbers that fall outside the table are mapped again until they fall
inside (cycle walking), which leaves a permutation of the row numbers. A row's
shard and slot follow from its number by arithmetic alone, and the row at any
shard and slot is found by running the network backwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.llm.numbering import numbered
from listing_analytics.llm.text_hash import mix

PASSES = 6


def permute(numbers: np.ndarray, n: int, seed: int, backwards: bool = False) -> np.ndarray:
    """Where each of the numbers 0 to n-1 goes, or with ``backwards`` what went there."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(PASSES, dtype=np.uint64) + np.uint64(seed) * np.uint64(PASSES))

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys[::-1] if backwards else keys:
            if backwards:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        return (left << half) | right

    out = network(numbers.astype(np.uint64))
    while (outside := np.flatnonzero(out >= n)).size:
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard).

    Shards hold equally many rows, or one more. ``keys`` fix a row's number;
    rows equal in them may change places. Nulls are keys like any other value,
    and an empty table stays empty.
    """
    counted = numbered(rows, keys, name="_number")
    n = rows.count()

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return (counted.withColumn("_position", position("_number"))
            .withColumn("shard", (F.col("_position") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_position") / shards).cast("long")).drop("_number", "_position"))


def number_at(shard: np.ndarray, slot: np.ndarray, n: int, shards: int, seed: int = 0) -> np.ndarray:
    """The row numbers that stand at these shards and slots of a table of n rows."""
    return permute(slot.astype(np.int64) * shards + shard, n, seed, backwards=True)
