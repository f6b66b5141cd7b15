"""Streaming load of tip messages and the streaming reports built on it.

A message is one ``(topic_partition, msg_offset)`` and counts once, however
often it is read and however late it arrives: each batch notes the messages it
took in, and later batches leave those out. Tombstones (null
value) are skipped. A message is accepted when its value is one strict JSON
object with a non-empty string ``user_id`` and correctly typed fields;
others go to a dead-letter table with the first failing reason. A producer
retry has a new offset and is a message of its own.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.dates import utc_day
from listing_analytics.operators.keyed import latest_per_key
from listing_analytics.plans import loads
from listing_analytics.schemas import TIP_MESSAGES
from listing_analytics.session import new_run_dir
from listing_analytics.sources.feeds import feed_path
from listing_analytics.sources.json_records import parse_records

# The tip fields a message is read for, with their JSON kinds.
MESSAGE_FIELDS = {
    "user_id": "string", "business_id": "string", "text": "string",
    "likes": "integer", "date": "string", "type": "string",
}
MESSAGE_KEY = ["topic_partition", "msg_offset"]
ACCEPTED_COLUMNS = ["topic_partition", "msg_offset", "ts", "user_id", "business_id", "text",
                    "likes", "date", "type_1"]
ALERT_COLUMNS = ["topic_partition", "msg_offset", "ts", "business_id", "name", "stars", "text"]


# ------------------------------------------------------------- transforms

def checked_messages(messages: DataFrame) -> DataFrame:
    """Non-tombstone messages with their typed fields and reject reason in ``record``; checked ones stay as they are."""
    if "record" in messages.columns:
        return messages
    return parse_records(messages.filter(F.col("value").isNotNull()), "value", MESSAGE_FIELDS, "user_id", "missing_user_id")


def accepted_messages(messages: DataFrame) -> DataFrame:
    ok = checked_messages(messages).filter(F.col("record.reason").isNull())
    return ok.select("topic_partition", "msg_offset", "ts", "record.*").select(
        "topic_partition", "msg_offset", "ts", "user_id", "business_id", "text",
        F.coalesce("likes", F.lit(0).cast("bigint")).alias("likes"), "date",
        F.col("type").alias("type_1"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    bad = checked_messages(messages).filter(F.col("record.reason").isNotNull())
    return bad.select("topic_partition", "msg_offset", "ts", "value", "record.reason")


def distinct_messages(messages: DataFrame, horizon: str | None = "1 day") -> DataFrame:
    """One row per message. On a stream, state is kept for ``horizon`` of ``ts``."""
    if messages.isStreaming:
        return messages.withWatermark("ts", horizon).dropDuplicatesWithinWatermark(MESSAGE_KEY)
    return messages.dropDuplicates(MESSAGE_KEY)


# -------------------------------------------------------------- plumbing

def message_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed message table read as a file stream with its fixed schema."""
    reader = spark.readStream.schema(TIP_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_path(source_dir, "tip_messages") + "*")


def _batch_path(table: str, batch_id: int) -> str:
    return posixpath.join(table, f"batch={batch_id}")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


def latest_batch_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge-on-read: each key's row from the greatest batch that wrote it."""
    return latest_per_key(df, keys, ["batch"]).drop("batch")


def stream_new_messages(spark: SparkSession, source_dir: str, out_dir: str, job: str,
                        handle: Callable[[DataFrame, int], None]) -> None:
    """Give ``handle`` the messages of each batch that no earlier batch of the job had.

    A batch that is run again after a failure leaves its own notes out, so it
    sees the same messages and replaces what it wrote.
    """
    noted = posixpath.join(out_dir, "_seen", job)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(MESSAGE_KEY)
        low, high = batch.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        if batch_id > 0 and low is not None:
            earlier = spark.read.parquet(noted).filter((F.col("batch") < batch_id) & F.col("msg_offset").between(low, high))
            fresh = fresh.join(earlier.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti").select(batch.columns)
        fresh.persist()
        fresh.select(*MESSAGE_KEY).write.mode("overwrite").parquet(_batch_path(noted, batch_id))
        handle(fresh, batch_id)
        fresh.unpersist()

    run_to_end(message_stream(spark, source_dir).writeStream.foreachBatch(write_batch)
               .option("checkpointLocation", posixpath.join(out_dir, "_checkpoints", job))
               .trigger(availableNow=True).start())


# ------------------------------------------------------------------- jobs

def ingest_tips(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Stream messages into the tip table and the dead-letter table; return their paths."""
    out_dir = out_dir or new_run_dir(spark, "tip_stream")
    tip_table = posixpath.join(out_dir, "tip_stream")
    dead_letter = posixpath.join(out_dir, "tip_dead_letter")

    def write_batch(fresh: DataFrame, batch_id: int) -> None:
        accepted_messages(fresh).write.mode("overwrite").parquet(_batch_path(tip_table, batch_id))
        rejected_messages(fresh).write.mode("overwrite").parquet(_batch_path(dead_letter, batch_id))

    stream_new_messages(spark, source_dir, out_dir, "ingest", write_batch)
    return {"tip_stream": tip_table, "tip_dead_letter": dead_letter}


def ingest_tip_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tip table after streaming every message once."""
    paths = ingest_tips(spark, source_dir, out_dir)
    return read_batches(spark, paths["tip_stream"]).select(*ACCEPTED_COLUMNS)


def tip_stream_rejects(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dead-letter table after streaming every message once."""
    paths = ingest_tips(spark, source_dir, out_dir)
    return read_batches(spark, paths["tip_dead_letter"]).select(
        "topic_partition", "msg_offset", "ts", "value", "reason")


def tip_stream_latest_per_user(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyed upsert on user_id: each user's accepted message with the greatest (ts, partition, offset).

    A streaming aggregation keeps the current winner per user in state; each
    batch writes the users it changed, and readers take each user's row from
    the latest batch, so the table does not depend on batch boundaries.
    """
    out_dir = out_dir or new_run_dir(spark, "tip_stream_latest")
    table = posixpath.join(out_dir, "tip_by_user")
    accepted = accepted_messages(message_stream(spark, source_dir))
    rest = [c for c in ACCEPTED_COLUMNS if c != "user_id"]
    latest = accepted.groupBy("user_id").agg(
        F.max_by(F.struct(*rest), F.struct("ts", "topic_partition", "msg_offset")).alias("row"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("user_id", "row.*").write.mode("overwrite").parquet(_batch_path(table, batch_id))

    query = (latest.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", posixpath.join(out_dir, "_checkpoints", "latest"))
             .trigger(availableNow=True).start())
    run_to_end(query)
    rows = latest_batch_rows(read_batches(spark, table), ["user_id"])
    return rows.select("user_id", "topic_partition", "msg_offset", "ts", "business_id", "text", "likes",
                       "date", "type_1")


def stream_daily_tips_per_business(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running tips and likes per business and UTC day of arrival; late messages still count."""
    out_dir = out_dir or new_run_dir(spark, "tip_stream_daily")
    table = posixpath.join(out_dir, "daily_tips")

    def write_batch(fresh: DataFrame, batch_id: int) -> None:
        counts = accepted_messages(fresh).groupBy("business_id", utc_day(F.col("ts")).alias("day")).agg(
            F.count("*").alias("tips"), F.sum("likes").alias("likes"))
        counts.write.mode("overwrite").parquet(_batch_path(table, batch_id))

    stream_new_messages(spark, source_dir, out_dir, "daily", write_batch)
    return read_batches(spark, table).groupBy("business_id", "day").agg(F.sum("tips").alias("tips"), F.sum("likes").alias("likes"))


def stream_hourly_counts_with_watermark(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                        lateness: str = "2 hours") -> DataFrame:
    """Hourly tips per business, each hour closed once the watermark passes it.

    Messages later than ``lateness`` behind the newest ``ts`` are dropped.
    Append mode emits an hour only after it closes, so the file sink writes
    every hour exactly once; hours still open at the end stay in state.
    """
    out_dir = out_dir or new_run_dir(spark, "tip_stream_hourly")
    table = posixpath.join(out_dir, "hourly_tips")
    accepted = accepted_messages(distinct_messages(message_stream(spark, source_dir), lateness))
    hourly = (accepted
              .groupBy(F.window("ts", "1 hour"), "business_id").agg(F.count("*").alias("tips"))
              .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"),
                      "business_id", "tips"))
    query = (hourly.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", posixpath.join(out_dir, "_checkpoints", "hourly"))
             .trigger(availableNow=True).start(table))
    run_to_end(query)
    return spark.read.parquet(table)


def stream_keyword_alerts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          keyword: str = "bad", threshold: float = 4.0) -> DataFrame:
    """Alerts for streamed tips containing ``keyword`` about businesses above ``threshold`` stars.

    Each batch joins its new messages with the business table, so a message alerts once.
    """
    out_dir = out_dir or new_run_dir(spark, "tip_stream_alerts")
    table = posixpath.join(out_dir, "keyword_alerts")
    rated = (loads.business_table(spark, source_dir, ["name", "stars"]).filter(F.col("stars") > threshold)
             .select("business_id", "name", "stars"))

    def write_batch(fresh: DataFrame, batch_id: int) -> None:
        alerts = accepted_messages(fresh).filter(F.col("text").contains(keyword)).join(rated, "business_id")
        alerts.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(_batch_path(table, batch_id))

    stream_new_messages(spark, source_dir, out_dir, "alerts", write_batch)
    return read_batches(spark, table).select(*ALERT_COLUMNS)
