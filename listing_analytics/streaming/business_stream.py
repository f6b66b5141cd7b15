"""Streaming upsert of landed business JSON lines into the business table.

Landed line files are read as a file stream. Each micro-batch writes only the
rows that it brings, the latest accepted line of each of its businesses, and
quarantines its rejected lines. Readers take each business's row from all
batches and the first load: any line wins over a feed row, and the later
``(src_file, src_line)`` over other lines. So no batch reads or rewrites the
table, a batch that runs again after a stop replaces what it wrote, and the
table does not depend on batch boundaries.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics import tables
from listing_analytics.operators.keyed import latest_per_key
from listing_analytics.plans import lines, loads
from listing_analytics.schemas import BUSINESS_COLUMNS, BUSINESS_LINES
from listing_analytics.session import new_run_dir
from listing_analytics.sources import feeds
from listing_analytics.sources.feeds import feed_path

RECORD_COLUMNS = lines.LINE_COLUMNS

#: A batch takes up to so many files, so that they are read by many tasks and its fixed costs are shared.
FILES_PER_BATCH = 200


def business_lines_stream_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The business table after streaming every landed line file into it."""
    out_dir = out_dir or new_run_dir(spark, "business_stream")
    records = posixpath.join(out_dir, "business_records")
    quarantine = posixpath.join(out_dir, "business_lines_quarantine")
    seed = posixpath.join(records, "seed")
    if not tables.table_exists(spark, seed):
        first = loads.latest_business_records(feeds.business_feed(spark, source_dir)).select(*RECORD_COLUMNS)
        tables.write_table(first, seed)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = lines.checked_lines(batch).persist()
        bad = checked.filter("record.reason is not null").select("src_file", "src_line", "line", "record.reason")
        bad.write.mode("overwrite").parquet(posixpath.join(quarantine, f"batch={batch_id}"))
        good = checked.filter("record.reason is null").select("record.*", "src_file", "src_line").select(*RECORD_COLUMNS)
        latest_per_key(good, ["business_id"], loads.LINE).write.mode("overwrite").parquet(posixpath.join(records, "rows", f"batch={batch_id}"))
        checked.unpersist()

    stream = spark.readStream.schema(BUSINESS_LINES).option("maxFilesPerTrigger", FILES_PER_BATCH) \
        .parquet(feed_path(source_dir, "business_lines") + "*")
    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", posixpath.join(out_dir, "_checkpoints", "upsert"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    landed = spark.read.parquet(posixpath.join(records, "rows")).select(*RECORD_COLUMNS)
    current = lines.merged_records(spark.read.parquet(seed).withColumn("from_line", F.lit(False)), landed)
    return loads.business_rows(current).select(*BUSINESS_COLUMNS)
