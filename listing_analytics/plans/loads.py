"""Loading landed business and tip records into typed tables.

Business load: records with a null or empty ``business_id`` are quarantined;
of the rest, the latest record per ``business_id`` wins, where later means a
greater ``(src_file, src_line)``. Ids are compared exactly as stored. Null
numbers load as zero, and a null category list loads as an empty list. The
business and categories tables are cut from the same chosen records.

Tip load: rows with a null or empty ``user_id`` are quarantined; a line that
landed twice loads once, while the same tip on another line loads again.
The keyed variant keeps only each user's tip from their latest line, as a
store keyed on ``user_id`` would.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics import tables
from listing_analytics.operators.keyed import distinct_lines, latest_per_key
from listing_analytics.schemas import BUSINESS_COLUMNS, TIP_COLUMNS
from listing_analytics.session import new_run_dir
from listing_analytics.sources import feeds

LINE = ["src_file", "src_line"]
BUSINESS_TABLES = ("business", "business_categories")


def has_key(c) -> F.Column:
    return c.isNotNull() & (c != "")


# ---------------------------------------------------------------- businesses

def latest_business_records(feed: DataFrame, columns=None) -> DataFrame:
    """Valid business records, one per ``business_id``: the latest landed line.

    ``columns`` limits the carried feed columns, so the Parquet scan reads
    only what a job uses (the chosen record depends only on the key and line).
    """
    valid = feed.filter(has_key(F.col("business_id")))
    if columns is not None:
        keep = ["business_id", *LINE, *[c for c in columns if c not in ("business_id", *LINE)]]
        valid = valid.select(*keep)
    return latest_per_key(valid, ["business_id"], LINE)


def _business_column(name: str):
    zero_long, zero = F.lit(0).cast("bigint"), F.lit(0.0)
    return {
        "review_count": F.coalesce("review_count", zero_long).alias("review_count"),
        "longitude": F.coalesce("longitude", zero).alias("longitude"),
        "stars": F.coalesce("stars", zero).alias("stars"),
        "latitude": F.coalesce("latitude", zero).alias("latitude"),
        "businesstype": F.col("type").alias("businesstype"),
    }.get(name, F.col(name))


def business_rows(records: DataFrame, columns=None) -> DataFrame:
    """Business table columns from chosen records; null numbers read as zero."""
    wanted = BUSINESS_COLUMNS if columns is None else [c for c in BUSINESS_COLUMNS if c in columns]
    return records.select(*[_business_column(c) for c in wanted])


def _feed_columns(table_columns) -> list[str]:
    return ["type" if c == "businesstype" else c for c in table_columns]


def category_rows(records: DataFrame) -> DataFrame:
    """Categories table columns: the chosen record's list, null as empty."""
    return records.select(
        "business_id",
        F.coalesce("categories", F.array().cast("array<string>")).alias("cat"),
    )


def businesses(feed: DataFrame) -> DataFrame:
    """The business table computed from a business feed."""
    return business_rows(latest_business_records(feed))


def categories(feed: DataFrame) -> DataFrame:
    """The categories table computed from a business feed."""
    return category_rows(latest_business_records(feed))


def business_quarantine(feed: DataFrame) -> DataFrame:
    """Distinct landed business lines refused for a null or empty id."""
    bad = distinct_lines(feed).filter(~has_key(F.col("business_id")))
    reason = F.when(F.col("business_id").isNull(), "null_business_id").otherwise("empty_business_id")
    return bad.withColumn("reason", reason)


# ---------------------------------------------------------------------- tips

def _tip_columns(df: DataFrame, columns=TIP_COLUMNS) -> DataFrame:
    changed = {"likes": F.coalesce("likes", F.lit(0).cast("bigint")).alias("likes"), "type_1": F.col("type").alias("type_1")}
    return df.select(*[changed.get(c, F.col(c)) for c in columns])


def tips(feed: DataFrame, where=None, columns=None, by: str | None = None) -> DataFrame:
    """The tip table: every valid tip, a line landed twice counted once.

    ``where`` is an optional row predicate on feed columns, ``columns`` the
    table columns to return besides the line's. Copies of a line are equal in
    every column, so filtering and selecting before de-duplication gives the
    same rows, and both reach the Parquet scan. Tips with the same value of
    the column ``by`` come in one partition, so grouping by it shuffles nothing more.
    """
    valid = feed.filter(has_key(F.col("user_id")))
    if where is not None:
        valid = valid.filter(where)
    wanted = TIP_COLUMNS if columns is None else [*columns, *LINE]
    table = _tip_columns(valid, wanted)
    return distinct_lines(table if by is None else table.repartition(by))


def tips_latest_per_user(feed: DataFrame) -> DataFrame:
    """Tip table keyed on ``user_id``: each user's tip from their latest line."""
    valid = feed.filter(has_key(F.col("user_id")))
    return _tip_columns(latest_per_key(valid, ["user_id"], LINE)).select(*TIP_COLUMNS)


def tip_rejects(feed: DataFrame) -> DataFrame:
    """Distinct landed tip lines refused for a null or empty ``user_id``."""
    bad = distinct_lines(feed).filter(~has_key(F.col("user_id")))
    return bad.select(
        "src_file", "src_line", "business_id", "text",
        F.when(F.col("user_id").isNull(), "null_user_id").otherwise("empty_user_id").alias("reason"),
    )


# ------------------------------------------------------------- loaded tables

def load_businesses_job(
    spark: SparkSession, source_dir: str, tables_dir: str | None = None, mode: str = "errorifexists"
) -> dict[str, str]:
    """Write the business, categories and quarantine tables; return their paths.

    Both targets are checked before either is written, so a refused load
    writes nothing. The winners are deterministic, so both tables agree. Over
    tables that were merged into, the load makes a new version.
    """
    tables_dir = tables_dir or new_run_dir(spark, "business_load")
    current = tables.current_dir(spark, tables_dir)
    tables.check_writable(spark, [posixpath.join(current, name) for name in BUSINESS_TABLES], mode)
    target = tables_dir if current == tables_dir else tables.next_version(spark, tables_dir)
    paths = {name: posixpath.join(target, name) for name in BUSINESS_TABLES}
    paths["business_quarantine"] = posixpath.join(tables_dir, "business_quarantine")
    feed = feeds.business_feed(spark, source_dir)
    tables.write_table(business_quarantine(feed), paths["business_quarantine"], "overwrite")
    tables.write_table(businesses(feed), paths["business"], mode)
    tables.write_table(categories(feed), paths["business_categories"], mode)
    if target != tables_dir:
        tables.commit_version(spark, target)
    return paths


def businesses_loaded(spark: SparkSession, tables_dir: str) -> bool:
    """True when the business and categories tables are both there."""
    current = tables.current_dir(spark, tables_dir)
    return all(tables.table_exists(spark, posixpath.join(current, name)) for name in BUSINESS_TABLES)


def loaded_businesses(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current business and categories tables, both of one version."""
    current = tables.current_dir(spark, tables_dir)
    business, categories = (tables.read_table(spark, posixpath.join(current, name)) for name in BUSINESS_TABLES)
    return business, categories


def load_tips_job(
    spark: SparkSession, source_dir: str, tables_dir: str | None = None,
    mode: str = "errorifexists",
) -> dict[str, str]:
    """Write the tip table and its quarantine."""
    tables_dir = tables_dir or new_run_dir(spark, "tip_load")
    paths = {name: posixpath.join(tables_dir, name) for name in ("tip", "tip_quarantine")}
    tables.check_writable(spark, [paths["tip"]], mode)
    feed = feeds.tip_feed(spark, source_dir)
    tables.write_table(tip_rejects(feed), paths["tip_quarantine"], "overwrite")
    tables.write_table(tips(feed), paths["tip"], mode)
    return paths


def load_businesses(spark: SparkSession, source_dir: str, tables_dir: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Load the business feed and return the written business table."""
    paths = load_businesses_job(spark, source_dir, tables_dir, mode)
    return spark.read.parquet(paths["business"]).select(*BUSINESS_COLUMNS)


def load_business_categories(spark: SparkSession, source_dir: str, tables_dir: str | None = None,
                             mode: str = "errorifexists") -> DataFrame:
    """Load the business feed and return the written categories table."""
    paths = load_businesses_job(spark, source_dir, tables_dir, mode)
    return spark.read.parquet(paths["business_categories"])


def load_tips(spark: SparkSession, source_dir: str, tables_dir: str | None = None,
              mode: str = "errorifexists") -> DataFrame:
    """Load the tip feed and return the written tip table."""
    paths = load_tips_job(spark, source_dir, tables_dir, mode)
    return spark.read.parquet(paths["tip"]).select(*TIP_COLUMNS)


def load_tips_latest_per_user(spark: SparkSession, source_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Upsert the tip feed into the table keyed on user_id, and return the table.

    Users of the feed get their tip from its latest line; other users of an
    existing table keep theirs. Loading the same feed again changes nothing.
    """
    tables_dir = tables_dir or new_run_dir(spark, "tip_load")
    feed = feeds.tip_feed(spark, source_dir)
    tables.write_table(tip_rejects(feed), posixpath.join(tables_dir, "tip_quarantine"), "overwrite")
    keyed = posixpath.join(tables_dir, "tip_by_user")
    rows = tips_latest_per_user(feed)
    current = posixpath.join(tables.current_dir(spark, keyed), "rows")
    if tables.table_exists(spark, current):
        both = (spark.read.parquet(current).withColumn("loaded_now", F.lit(False))
                .unionByName(rows.withColumn("loaded_now", F.lit(True))))
        rows = latest_per_key(both, ["user_id"], ["loaded_now"]).select(*TIP_COLUMNS)
    version = tables.next_version(spark, keyed)
    rows.write.mode("overwrite").parquet(posixpath.join(version, "rows"))
    tables.commit_version(spark, version)
    return spark.read.parquet(posixpath.join(version, "rows")).select(*TIP_COLUMNS)


def tip_feed_rejects(spark: SparkSession, source_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Write the tip quarantine table and return it."""
    path = posixpath.join(tables_dir or new_run_dir(spark, "tip_quarantine"), "tip_quarantine")
    tables.write_table(tip_rejects(feeds.tip_feed(spark, source_dir)), path, "overwrite")
    return spark.read.parquet(path)


# ------------------------------------------------- lazy views over the feeds

def business_table(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    """The business table as a lazy plan over the feed (no write).

    ``columns`` picks table columns (``business_id`` is always kept) so the
    scan reads only those.
    """
    feed = feeds.business_feed(spark, source_dir)
    if columns is None:
        return businesses(feed)
    wanted = ["business_id", *[c for c in columns if c != "business_id"]]
    return business_rows(latest_business_records(feed, _feed_columns(wanted)), wanted)


def categories_table(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = feeds.business_feed(spark, source_dir)
    return category_rows(latest_business_records(feed, ["categories"]))


def tip_table(spark: SparkSession, source_dir: str, where=None, columns=None) -> DataFrame:
    return tips(feeds.tip_feed(spark, source_dir), where, columns)
