"""Gapless row numbers on any number of machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 50_000


def numbered(rows: DataFrame, keys: list[str], within: list[str] = [], name: str = "number") -> DataFrame:
    """``rows`` with a number from 0 without gaps, counted anew for each value of ``within``.

    Rows go to buckets of about BUCKET_ROWS by a hash of ``keys``, are numbered
    inside their bucket and moved up by the size of the buckets before it. The
    number depends on the rows alone, not on how they are partitioned. Rows
    equal in ``keys`` may take each other's numbers. ``rows`` is read three times,
    so it should be a stored table or cheap to compute.
    """
    buckets = rows.count() // BUCKET_ROWS + 1
    group = [*within, "_bucket"]
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(*group).agg(F.count("*").alias("_size"))
               .withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*keys))
    return (dealt.withColumn("_place", place).join(offsets, group)
            .withColumn(name, F.col("_before") + F.col("_place") - 1).drop("_bucket", "_place", "_before"))
