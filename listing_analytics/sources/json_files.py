"""Bring JSON Lines files of businesses or tips into a landing folder.

Each line of the files is one JSON object. Lines that can't be read go to a
table of their own with the reason; the others become the typed feed that all
jobs read.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics import tables
from listing_analytics.schemas import FEEDS
from listing_analytics.sources.feeds import feed_path
from listing_analytics.sources.json_records import KINDS, parse_records

KEYS = {"business_feed": "business_id", "tip_feed": "user_id"}


def relative_name(spark: SparkSession, folder: str, path: Column) -> Column:
    """A file's name below ``folder``, from the encoded path that Spark gives for it."""
    whole = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(whole, len(tables.qualified(spark, folder)) + 2, 2**31 - 1)


def numbered_lines(spark: SparkSession, path: str | list[str], below: str | None = None) -> DataFrame:
    """Every line of the text files at ``path``, with its file and its 1-based number there.

    Files are named by their whole paths, or by those below the folder ``below``.

    Spark reads a large file in blocks. The lines of each block are counted
    first, so numbers are exact without reading a file in one task.
    """
    file = F.col("_metadata.file_path")
    lines = spark.read.text(path).select(
        (relative_name(spark, below, file) if below else file).alias("src_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    blocks = lines.groupBy("src_file", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("src_file").orderBy("block")) - F.col("n")
    shifts = blocks.select("src_file", "block", (before - F.col("first") + 1).alias("shift"))
    return lines.join(shifts, ["src_file", "block"]).select("src_file", (F.col("row") + F.col("shift")).alias("src_line"), "line")


def land_json_files(spark: SparkSession, path: str, landing_dir: str, feed: str, mode: str = "errorifexists") -> DataFrame:
    """Write the JSON Lines files at ``path`` as ``feed`` (``business_feed`` or ``tip_feed``) of a landing folder.

    Blank lines are skipped. Lines that aren't one strict JSON object, have a
    field of the wrong type or lack their key go to ``<feed>_rejects``.
    Returns the landed feed.
    """
    kinds = {column_type: kind for kind, (_, column_type) in KINDS.items()}
    fields = {f.name: kinds[f.dataType.simpleString()] for f in FEEDS[feed] if f.name not in ("src_file", "src_line")}
    target, rejects = feed_path(landing_dir, feed), posixpath.join(landing_dir, f"{feed}_rejects")
    tables.check_writable(spark, [target], mode)
    lines = numbered_lines(spark, path).filter(F.trim("line") != "")
    checked = parse_records(lines, "line", fields, KEYS[feed], "missing_key")
    bad = checked.filter("record.reason IS NOT NULL").select("src_file", "src_line", "line", "record.reason")
    good = checked.filter("record.reason IS NULL").select("record.*", "src_file", "src_line").select(*FEEDS[feed].names)
    tables.write_table(bad, rejects, "overwrite")
    tables.write_table(good, target, mode)
    return spark.read.schema(FEEDS[feed]).parquet(target)
