"""The named business and tip tables: first load, later drops, and reports that read them by name.

``business`` and ``business_categories`` have one row per business, ``tip`` has every tip
and ``tip_by_user`` each user's latest one. Drops are folders of JSON Lines
files; a file is taken in once, which ``loaded_files`` notes. Lines and messages
that can't be loaded go to ``business_rejects`` and ``tip_rejects`` with the reason.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.named_tables import NamedTables, read_by_name
from listing_analytics.operators.keyed import latest_per_key
from listing_analytics.plans import lines, loads, reports
from listing_analytics.schemas import TIP_COLUMNS
from listing_analytics.session import checkpoint_dir
from listing_analytics.sources import feeds
from listing_analytics.sources.json_files import numbered_lines, relative_name
from listing_analytics.sources.json_records import parse_records
from listing_analytics.streaming.tip_stream import MESSAGE_FIELDS, accepted_messages, checked_messages, distinct_messages, rejected_messages

DATABASE = "listing"
KEYS = {"business": "business_id", "business_categories": "business_id", "tip_by_user": "user_id"}

#: What each report reads, and how it is made from that.
REPORTS: dict[str, tuple[tuple[str, ...], Callable[..., DataFrame]]] = {
    "tips_with_keyword": (("tip",), reports.keyword_report),
    "liked_tips": (("tip",), reports.liked_report),
    "high_rated_businesses": (("business",), reports.rated_report),
    "high_rated_business_categories": (("business", "business_categories"), reports.category_report),
}


def open_tables(spark: SparkSession, root: str, database: str = DATABASE, buckets: int = 32) -> NamedTables:
    """The named tables stored under ``root``; none are there before the first load."""
    checkpoint_dir(spark)
    return NamedTables(spark, root, database, KEYS, buckets)


# -------------------------------------------------------------------- loading

def load_feeds(named: NamedTables, source_dir: str) -> None:
    """Loads businesses, their categories and tips from a landing folder, replacing what an earlier load left."""
    spark = named.spark
    feed = feeds.business_feed(spark, source_dir)
    records = loads.latest_business_records(feed).checkpoint()
    named.replace(business=loads.business_rows(records), business_categories=loads.category_rows(records))
    tips = feeds.tip_feed(spark, source_dir)
    named.put("feed", tip=loads.tips(tips), tip_rejects=_rejects(loads.tip_rejects(tips), F.col("text")))


def load_latest_tips(named: NamedTables, source_dir: str) -> None:
    """Loads each user's latest tip from a landing folder, replacing what an earlier load left."""
    named.replace(tip_by_user=loads.tips_latest_per_user(feeds.tip_feed(named.spark, source_dir)))


def _rejects(rows: DataFrame, content) -> DataFrame:
    return rows.select("src_file", F.col("src_line").cast("long"), content.alias("content"), "reason")


# ---------------------------------------------------------------------- drops

def _new_lines(named: NamedTables, folder: str) -> tuple[str, DataFrame, DataFrame] | None:
    """A name for this drop, its files that were not loaded before, and their lines; nothing if all were."""
    spark = named.spark
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", relative_name(spark, folder, F.col("path")).alias("src_file"), "length", "modificationTime"))
    if "loaded_files" in named.names():
        files = files.join(named.read("loaded_files"), ["src_file", "length", "modificationTime"], "left_anti")
    # One entry for each file, which Spark's driver lists anyhow.
    found = files.orderBy("src_file").collect()
    if not found:
        return None
    drop = f"files-{zlib.crc32(repr([tuple(row) for row in found]).encode()):08x}"
    noted = spark.createDataFrame([row[1:] for row in found], files.drop("path").schema)
    return drop, noted, numbered_lines(spark, [row.path for row in found], below=folder)


def upsert_business_files(named: NamedTables, folder: str) -> None:
    """Takes in the business files of ``folder``: each business in them gets a new row and category list.

    Of several lines about a business the one with the greatest (file, line) wins.
    """
    new = _new_lines(named, folder)
    if new is None:
        return
    drop, files, text = new
    checked = lines.checked_lines(text).checkpoint()
    good = checked.filter("record.reason is null").select("record.*", "src_file", "src_line").drop("reason")
    bad = checked.filter("record.reason is not null").select("src_file", "src_line", "line", "record.reason")
    records = latest_per_key(good, ["business_id"], loads.LINE).checkpoint()
    named.upsert(business=loads.business_rows(records), business_categories=loads.category_rows(records))
    named.put(drop, loaded_files=files, business_rejects=_rejects(bad, F.col("line")))


def upsert_tip_files(named: NamedTables, folder: str) -> None:
    """Takes in the tip files of ``folder``: each user in them gets a new row in ``tip_by_user``.

    Of several lines by a user the one with the greatest (file, line) wins, whatever row the user had.
    """
    new = _new_lines(named, folder)
    if new is None:
        return
    drop, files, text = new
    checked = parse_records(text.filter("line != ''"), "line", MESSAGE_FIELDS, "user_id", "missing_user_id").checkpoint()
    good = checked.filter("record.reason is null").select("record.*", "src_file", "src_line")
    bad = checked.filter("record.reason is not null").select("src_file", "src_line", "line", "record.reason")
    named.upsert(tip_by_user=loads.tips_latest_per_user(good).checkpoint())
    named.put(drop, loaded_files=files, tip_rejects=_rejects(bad, F.col("line")))


def add_messages(named: NamedTables, messages: DataFrame, load: str) -> None:
    """Adds a tip for each accepted message, as the load named ``load``; the same load again replaces it."""
    once = checked_messages(distinct_messages(messages)).checkpoint()
    place = [F.concat(F.lit("messages/"), F.col("topic_partition")).alias("src_file"), F.col("msg_offset").alias("src_line")]
    named.put(load, tip=accepted_messages(once).select("*", *place).select(*TIP_COLUMNS),
              tip_rejects=_rejects(rejected_messages(once).select("*", *place), F.col("value")))


# -------------------------------------------------------------------- reports

def stored_report(spark: SparkSession, report: str, database: str = DATABASE) -> DataFrame:
    """One of REPORTS over the stored tables, which are found by name; an error says which one is missing."""
    names, make = REPORTS[report]
    return make(*[read_by_name(spark, database, name) for name in names])


def stored_reports(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """All reports over the stored tables, tagged by report and ranked."""
    return reports.report_batch(*[read_by_name(spark, database, name) for name in ("tip", "business", "business_categories")])
