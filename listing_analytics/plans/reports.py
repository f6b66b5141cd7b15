"""The four fixed listing reports and their unlimited forms.

* tips whose text contains a keyword (case-sensitive substring, so 'badge'
  matches 'bad' and 'Bad' does not);
* tips with more likes than a threshold, one row per tip, nothing summed;
* businesses rated strictly above a star threshold;
* those businesses with their whole category list, from the business and
  categories tables joined.

The ten-row reports use a fixed order so a rerun returns the same rows.
``orderBy().limit()`` is planned as a per-partition top-k, not a full sort.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics import tables
from listing_analytics.operators.keyed import top_k
from listing_analytics.plans import loads
from listing_analytics.session import new_run_dir
from listing_analytics.sources import feeds

KEYWORD = "bad"
LIKES_ABOVE = 2
STARS_ABOVE = 4.0
REPORT_ROWS = 10


# ------------------------------------------------------------- transforms

def keyword_tips(tips: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    return tips.filter(F.col("text").contains(keyword))


def liked(tips: DataFrame, threshold: int = LIKES_ABOVE) -> DataFrame:
    return tips.filter(F.col("likes") > threshold)


def high_rated(businesses: DataFrame, threshold: float = STARS_ABOVE) -> DataFrame:
    return businesses.filter(F.col("stars") > F.lit(float(threshold)))


def with_categories(businesses: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner join of businesses to their category lists on business_id."""
    return businesses.join(categories, "business_id", "inner")


def keyword_order():
    return [F.col("business_id").asc_nulls_first(), F.col("text").asc_nulls_first()]


def liked_order():
    return [F.col("likes").desc(), F.col("business_id").asc_nulls_first()]


def rated_order():
    return [F.col("stars").desc(), F.col("review_count").desc(), F.col("business_id").asc()]


def category_order():
    return [F.col("business_id").asc()]


def keyword_report(tips: DataFrame, keyword: str = KEYWORD, rows: int = REPORT_ROWS) -> DataFrame:
    return top_k(keyword_tips(tips, keyword).select("business_id", "text"), keyword_order(), rows)


def liked_report(tips: DataFrame, threshold: int = LIKES_ABOVE, rows: int = REPORT_ROWS) -> DataFrame:
    return top_k(liked(tips, threshold).select("business_id", "likes"), liked_order(), rows)


def rated_report(businesses: DataFrame, threshold: float = STARS_ABOVE, rows: int = REPORT_ROWS) -> DataFrame:
    cols = ["business_id", "name", "review_count", "stars"]
    return top_k(high_rated(businesses, threshold).select(*cols), rated_order(), rows)


def category_report(businesses: DataFrame, categories: DataFrame,
                    threshold: float = STARS_ABOVE, rows: int = REPORT_ROWS) -> DataFrame:
    joined = with_categories(high_rated(businesses, threshold), categories)
    return top_k(joined.select("business_id", "name", "cat"), category_order(), rows)


def report_batch(tips: DataFrame, businesses: DataFrame, categories: DataFrame) -> DataFrame:
    """The four reports in one table, tagged by report and ranked within it."""
    parts = [
        ("tips_with_keyword", keyword_report(tips)),
        ("liked_tips", liked_report(tips)),
        ("high_rated_businesses", rated_report(businesses)),
        ("high_rated_business_categories", category_report(businesses, categories)),
    ]
    tagged = [df.withColumn("report", F.lit(name)) for name, df in parts]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(
        "report", F.col("rank").cast("int").alias("rank"), "business_id", "text",
        F.col("likes").cast("bigint").alias("likes"), "name",
        F.col("review_count").cast("bigint").alias("review_count"),
        F.col("stars").cast("double").alias("stars"), "cat",
    )


# ------------------------------------------------------------------- jobs

def tips_with_keyword(spark: SparkSession, source_dir: str, keyword: str = KEYWORD) -> DataFrame:
    """Every tip whose text contains ``keyword``, with its line and business."""
    tips = loads.tip_table(spark, source_dir, F.col("text").contains(keyword))
    return tips.select("src_file", "src_line", "business_id", "text")


def tips_with_keyword_top10(spark: SparkSession, source_dir: str, keyword: str = KEYWORD) -> DataFrame:
    tips = loads.tip_table(spark, source_dir, F.col("text").contains(keyword))
    return keyword_report(tips, keyword).drop("rank")


def liked_tips(spark: SparkSession, source_dir: str, threshold: int = LIKES_ABOVE) -> DataFrame:
    """Every tip with more than ``threshold`` likes."""
    tips = loads.tip_table(spark, source_dir, F.coalesce("likes", F.lit(0)) > threshold)
    return tips.select("src_file", "src_line", "business_id", "likes")


def liked_tips_top10(spark: SparkSession, source_dir: str, threshold: int = LIKES_ABOVE) -> DataFrame:
    tips = loads.tip_table(spark, source_dir, F.coalesce("likes", F.lit(0)) > threshold)
    return liked_report(tips, threshold).drop("rank")


def high_rated_businesses(spark: SparkSession, source_dir: str, threshold: float = STARS_ABOVE) -> DataFrame:
    """Every business rated strictly above ``threshold`` stars."""
    cols = ["business_id", "name", "review_count", "stars"]
    return high_rated(loads.business_table(spark, source_dir, cols), threshold).select(*cols)


def high_rated_businesses_top10(spark: SparkSession, source_dir: str,
                                threshold: float = STARS_ABOVE) -> DataFrame:
    cols = ["business_id", "name", "review_count", "stars"]
    return rated_report(loads.business_table(spark, source_dir, cols), threshold).drop("rank")


def high_rated_business_categories_top10(spark: SparkSession, source_dir: str,
                                         threshold: float = STARS_ABOVE) -> DataFrame:
    records = loads.latest_business_records(feeds.business_feed(spark, source_dir), ["name", "stars", "categories"])
    feed_businesses = loads.business_rows(records, ["business_id", "name", "stars"])
    return category_report(feed_businesses, loads.category_rows(records), threshold).drop("rank")


def business_categories_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every business with its category list: the business and categories tables joined."""
    records = loads.latest_business_records(feeds.business_feed(spark, source_dir), ["name", "stars", "categories"])
    joined = with_categories(loads.business_rows(records, ["business_id", "name", "stars"]), loads.category_rows(records))
    return joined.select("business_id", "name", "stars", "cat")


def tip_report_batch(spark: SparkSession, source_dir: str, tables_dir: str | None = None,
                     load_missing: bool = True) -> DataFrame:
    """Run the four reports over the loaded tables and write one tagged result table.

    The tip and business tables are read from ``tables_dir``. Missing tables
    are loaded from the feeds when ``load_missing`` is set; otherwise a clear
    error names the missing table. The result replaces any earlier run's.
    """
    tables_dir = tables_dir or new_run_dir(spark, "tip_reports")
    tip_path = posixpath.join(tables_dir, "tip")
    missing_business = not loads.businesses_loaded(spark, tables_dir)
    missing_tip = not tables.table_exists(spark, tip_path)
    if (missing_business or missing_tip) and not load_missing:
        raise tables.TableMissingError(f"load the tables first: tip, business and business_categories in {tables_dir}")
    if missing_business:
        loads.load_businesses_job(spark, source_dir, tables_dir, mode="overwrite")
    if missing_tip:
        loads.load_tips_job(spark, source_dir, tables_dir, mode="overwrite")
    result = report_batch(tables.read_table(spark, tip_path), *loads.loaded_businesses(spark, tables_dir))
    out = posixpath.join(tables_dir, "tip_report")
    tables.write_table(result.coalesce(1), out, mode="overwrite")
    return spark.read.parquet(out)
