"""Read the landed feeds with explicit schemas.

A landing folder holds one Parquet dataset per feed, named ``<feed>.parquet``.
Reading with a fixed schema skips inference and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.schemas import FEEDS


def feed_path(source_dir: str, feed: str) -> str:
    """Location of one feed inside a landing folder."""
    return posixpath.join(source_dir.rstrip("/"), f"{feed}.parquet")


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Read one landed feed with its declared schema."""
    return spark.read.schema(FEEDS[feed]).parquet(feed_path(source_dir, feed))


def business_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "business_feed")


def tip_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "tip_feed")


def tip_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "tip_messages")


def business_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "business_lines")


def guide_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "guide_tips")
