"""Keyed selection operators built on aggregation.

They use ``groupBy`` with ``max_by``/``min_by`` rather than a window, so Spark
aggregates partially on the map side before the shuffle: a key holding a large
share of the rows costs one partial row per input partition, not one sorted
partition in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group with more rows than this is too large to be gathered in one task.
LARGE_GROUP = 100_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Rows tied on every ``order_by`` column must be copies of each other
    (for example, one landed line read twice); any of them is returned.
    """
    return _pick_per_key(df, keys, order_by, F.max_by)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the least ``order_by`` tuple."""
    return _pick_per_key(df, keys, order_by, F.min_by)


def _pick_per_key(df, keys, order_by, pick) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    chosen = df.groupBy(*keys).agg(pick(F.struct(*rest), order).alias("_row"))
    return chosen.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def distinct_lines(df: DataFrame) -> DataFrame:
    """Drop repeated copies of a landed line: one row per (src_file, src_line).

    Rows equal in (src_file, src_line) are copies of one line, equal in every
    column, so a plain ``distinct`` keeps exactly one row per line. It plans
    as a hash aggregate on the row (with a map-side pass), where keeping the
    first row per line key would need a sort-based aggregate.
    """
    return df.distinct()


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, large: int = LARGE_GROUP) -> DataFrame:
    """``rows`` joined with the row of ``groups`` for their ``key``, without gathering a large group in one task.

    ``size`` is the column of ``groups`` with the number of rows that a group
    has. Groups of more than ``large`` rows are few, so they go to every task
    and their rows stay where they are; the others are shuffled.
    """
    hot = F.broadcast(groups.filter(F.col(size) > large))
    rest = rows.join(F.broadcast(groups.filter(F.col(size) > large).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(groups.filter(F.col(size) <= large), key))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order_cols`` order.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a hot group sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most ``k`` rows per partition, so no full sort is shuffled.
    """
    limited = df.orderBy(*order_cols).limit(k)
    w = Window.orderBy(*order_cols)
    return limited.withColumn(rank_col, F.row_number().over(w))
