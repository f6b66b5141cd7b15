"""Batch analytics over the landed tip message table: producer retries,
per-partition monitoring, late tips and daily trending businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.functions.dates import utc_day, valid_date
from listing_analytics.operators.keyed import top_k_per_group
from listing_analytics.sources import feeds
from listing_analytics.streaming.tip_stream import accepted_messages, distinct_messages, rejected_messages

# Offsets per block when ordering messages within a stream partition.
OFFSET_BLOCK = 65_536


def _messages(spark, source_dir) -> DataFrame:
    return distinct_messages(feeds.tip_messages(spark, source_dir))


def stream_producer_retries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values sent more than once: the first copy (least ts, partition, offset) and the copy count."""
    m = _messages(spark, source_dir).filter(F.col("value").isNotNull())
    first = F.min_by(F.struct("topic_partition", "msg_offset"), F.struct("ts", "topic_partition", "msg_offset"))
    agg = m.groupBy("value").agg(F.count("*").alias("copies"), first.alias("first")).filter(F.col("copies") >= 2)
    return agg.select(F.col("first.topic_partition").alias("topic_partition"),
                      F.col("first.msg_offset").alias("msg_offset"), "value", "copies")


def out_of_order_flags(messages: DataFrame) -> DataFrame:
    """Flag messages whose ts is below the ts of some lower offset in their partition.

    Offsets are cut into blocks: the greatest ts of all earlier blocks comes
    from a small per-block table, and only one block is ordered per task, so
    a stream partition of any size is spread over many tasks.
    """
    m = messages.withColumn("block", F.floor(F.col("msg_offset") / OFFSET_BLOCK))
    blocks = m.groupBy("topic_partition", "block").agg(F.max("ts").alias("block_max"))
    earlier = Window.partitionBy("topic_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before_block", F.max("block_max").over(earlier)).drop("block_max")
    inside = Window.partitionBy("topic_partition", "block").orderBy("msg_offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    flagged = m.join(blocks, ["topic_partition", "block"]) \
        .withColumn("before", F.greatest(F.max("ts").over(inside), F.col("before_block")))
    return flagged.withColumn("out_of_order", F.coalesce(F.col("ts") < F.col("before"), F.lit(False))) \
        .drop("block", "before_block", "before")


def stream_partition_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stream partition: volume, offset and time ranges, disorder, tombstones and rejects."""
    m = _messages(spark, source_dir)
    flagged = out_of_order_flags(m.select("topic_partition", "msg_offset", "ts", "value"))
    stats = flagged.groupBy("topic_partition").agg(
        F.count("*").alias("messages"), F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.count_if("out_of_order").alias("out_of_order"),
        F.count_if(F.col("value").isNull()).alias("tombstones"))
    rejects = rejected_messages(m).groupBy("topic_partition").agg(F.count("*").alias("rejects"))
    return stats.join(rejects, "topic_partition", "left").select(
        "topic_partition", "messages", "min_offset", "max_offset", "min_ts", "max_ts", "out_of_order",
        "tombstones", F.coalesce("rejects", F.lit(0).cast("bigint")).alias("rejects"))


def stream_late_tips(spark: SparkSession, source_dir: str, min_days: int = 1) -> DataFrame:
    """Accepted messages that arrived more than ``min_days`` after their tip date."""
    a = accepted_messages(_messages(spark, source_dir)).withColumn("day", valid_date(F.col("date")))
    late = a.withColumn("days_late", F.datediff(utc_day(F.col("ts")), F.col("day")).cast("int"))
    return late.filter(F.col("day").isNotNull() & (F.col("days_late") > min_days)).select(
        "topic_partition", "msg_offset", "business_id", "date", "ts", "days_late")


def daily_trending_businesses(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Per UTC day of arrival, the ``k`` businesses with the most accepted messages."""
    a = accepted_messages(_messages(spark, source_dir)).filter(F.col("business_id").isNotNull())
    counts = a.groupBy(utc_day(F.col("ts")).alias("day"), "business_id").agg(F.count("*").alias("tips"))
    ranked = top_k_per_group(counts, ["day"], [F.col("tips").desc(), F.col("business_id").asc()], k)
    return ranked.select("day", F.col("rank").cast("int"), "business_id", "tips")
