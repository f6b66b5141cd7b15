"""Business analytics over the business table: categories, cities, states,
rankings, addresses, a location grid, name search and data quality.

Category queries read the chosen records directly (stars and categories sit
on the same record), so they need no join between the business and
categories tables and no extra shuffle.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics import tables
from listing_analytics.functions.dates import valid_date
from listing_analytics.functions.text import folded_words, words
from listing_analytics.operators.keyed import distinct_lines, top_k, top_k_per_group
from listing_analytics.plans import loads
from listing_analytics.session import new_run_dir
from listing_analytics.sources import feeds


def tidy(c: Column) -> Column:
    """Strip surrounding white space (any Unicode space, not only ' ')."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def city_key(c: Column | None = None) -> Column:
    return F.lower(tidy(F.col("city") if c is None else c))


def state_key(c: Column | None = None) -> Column:
    return F.upper(tidy(F.col("state") if c is None else c))


def distinct_categories(c: Column) -> Column:
    """Distinct non-null entries of a category list, in first-seen order."""
    return F.array_distinct(F.filter(F.coalesce(c, F.array().cast("array<string>")), lambda x: x.isNotNull()))


def business_categories_long(spark: SparkSession, source_dir: str, *extra: str) -> DataFrame:
    """One row per business and distinct category, with chosen business columns."""
    feed = feeds.business_feed(spark, source_dir)
    records = loads.latest_business_records(feed, ["stars", "review_count", "city", "categories"])
    rows = records.select(
        "business_id",
        F.coalesce("stars", F.lit(0.0)).alias("stars"),
        F.coalesce("review_count", F.lit(0).cast("bigint")).alias("review_count"),
        "city",
        F.explode(distinct_categories(F.col("categories"))).alias("category"),
    )
    return rows.select("business_id", "category", *extra)


# ----------------------------------------------------------------- categories

def top_categories_high_rated(spark: SparkSession, source_dir: str, threshold: float = 3.0,
                              k: int = 10) -> DataFrame:
    """The categories listed by the most businesses rated above ``threshold``."""
    rows = business_categories_long(spark, source_dir, "stars").filter(F.col("stars") > threshold)
    counted = rows.groupBy("category").agg(F.count("*").alias("businesses"))
    ranked = top_k(counted, [F.col("businesses").desc(), F.col("category").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "category", "businesses")


def category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: businesses, mean stars and total reviews."""
    rows = business_categories_long(spark, source_dir, "stars", "review_count")
    return rows.groupBy("category").agg(
        F.count("*").alias("businesses"),
        F.avg("stars").alias("avg_stars"),
        F.sum("review_count").alias("reviews"),
    )


def business_category_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category list opened into rows, with each entry's first position."""
    cats = loads.categories_table(spark, source_dir)
    opened = cats.select("business_id", F.posexplode("cat").alias("pos", "category"))
    return (opened.filter(F.col("category").isNotNull())
            .groupBy("business_id", "category")
            .agg((F.min("pos") + 1).cast("int").alias("position")))


def category_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many businesses list each unordered pair of categories together."""
    records = loads.latest_business_records(feeds.business_feed(spark, source_dir), ["categories"])
    lists = records.select(F.array_sort(distinct_categories(F.col("categories"))).alias("c"))
    a = lists.select("c", F.posexplode("c").alias("i", "category_a"))
    pairs = a.select("category_a", F.explode(F.slice("c", F.col("i") + 2, F.size("c"))).alias("category_b"))
    return pairs.groupBy("category_a", "category_b").agg(F.count("*").alias("businesses"))


def city_category_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses per tidied city and category."""
    rows = business_categories_long(spark, source_dir, "city").filter(F.col("city").isNotNull())
    return rows.groupBy(city_key().alias("city_key"), "category").agg(F.count("*").alias("businesses"))


# ------------------------------------------------------------ cities, states

def city_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tidied city and state: businesses, mean stars and total reviews."""
    b = loads.business_table(spark, source_dir, ["city", "state", "stars", "review_count"])
    return b.groupBy(city_key().alias("city_key"), state_key().alias("state_key")).agg(
        F.count("*").alias("businesses"), F.avg("stars").alias("avg_stars"),
        F.sum("review_count").alias("reviews"))


def state_star_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses per tidied state and star rating."""
    b = loads.business_table(spark, source_dir, ["state", "stars"])
    return b.groupBy(state_key().alias("state_key"), "stars").agg(F.count("*").alias("businesses"))


def business_rank_in_city(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best-rated businesses of each tidied city."""
    b = loads.business_table(spark, source_dir, ["city", "name", "stars", "review_count"]).filter(F.col("city").isNotNull()) \
        .withColumn("city_key", city_key())
    order = [F.col("stars").desc(), F.col("review_count").desc(), F.col("business_id").asc()]
    ranked = top_k_per_group(b, ["city_key"], order, k)
    return ranked.select("city_key", F.col("rank").cast("int"), "business_id", "name", "stars", "review_count")


def approx_star_percentiles_by_city(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 90th star percentiles per tidied city.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    partial summaries, so its memory does not grow with the city's size; the
    rank error is at most ``1 / accuracy`` of the city's businesses.
    """
    b = loads.business_table(spark, source_dir, ["city", "stars"]).filter(F.col("city").isNotNull())
    q = F.percentile_approx("stars", [0.25, 0.5, 0.9], accuracy)
    agg = b.groupBy(city_key().alias("city_key")).agg(F.count("*").alias("businesses"), q.alias("q"))
    return agg.select("city_key", "businesses", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


# ------------------------------------------------------------ address, grid

def postal_code_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five-digit postal code ending the last line of each address."""
    b = loads.business_table(spark, source_dir, ["full_address"])
    last = F.regexp_replace(F.substring_index("full_address", "\n", -1), r"(?U)\s+$", "")
    code = F.regexp_extract(last, r" ([0-9]{5})$", 1)
    return b.select("business_id", F.when(code != "", code).alias("postal_code"))


def geo_grid_density(spark: SparkSession, source_dir: str, cells_per_degree: int = 10) -> DataFrame:
    """Businesses and mean stars per grid cell of 1/``cells_per_degree`` degree."""
    b = loads.business_table(spark, source_dir, ["latitude", "longitude", "stars"]).filter((F.col("latitude") != 0) | (F.col("longitude") != 0))
    lat = F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("lat_cell")
    lon = F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("lon_cell")
    return b.groupBy(lat, lon).agg(F.count("*").alias("businesses"), F.avg("stars").alias("avg_stars"))


def business_name_search(spark: SparkSession, source_dir: str, query: str = "golden kettle") -> DataFrame:
    """Businesses whose name holds every word of ``query``, ignoring case and punctuation."""
    wanted = sorted(set(folded_words(query)))
    b = loads.business_table(spark, source_dir, ["name"]).filter(F.col("name").isNotNull())
    wanted_col = F.array(*[F.lit(w) for w in wanted]) if wanted else F.array().cast("array<string>")
    hit = F.size(F.array_except(wanted_col, words(F.col("name")))) == 0
    return b.filter(hit).select("business_id", "name")


# ------------------------------------------------------------- joined views

def _tip_activity(tips: DataFrame) -> DataFrame:
    return tips.filter(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count("*").alias("tips"),
        F.sum("likes").alias("likes"),
        F.countDistinct("user_id").alias("tippers"),
        F.max(valid_date(F.col("date"))).alias("last_tip_date"),
    )


def business_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per business: details, category count and tip activity."""
    feed = feeds.business_feed(spark, source_dir)
    records = loads.latest_business_records(feed, ["name", "city", "stars", "categories"])
    base = records.select(
        "business_id", "name", "city", F.coalesce("stars", F.lit(0.0)).alias("stars"),
        F.size(distinct_categories(F.col("categories"))).cast("bigint").alias("categories"))
    activity = _tip_activity(loads.tip_table(spark, source_dir, columns=["user_id", "business_id", "likes", "date"]))
    joined = base.join(activity, "business_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "business_id", "name", "city", "stars", "categories",
        F.coalesce("tips", zero).alias("tips"), F.coalesce("likes", zero).alias("likes"),
        F.coalesce("tippers", zero).alias("tippers"), "last_tip_date")


def businesses_without_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded businesses no tip refers to."""
    tipped = loads.tip_table(spark, source_dir, columns=["business_id"]).select("business_id").filter(
        F.col("business_id").isNotNull()).distinct()
    b = loads.business_table(spark, source_dir, ["name", "review_count"])
    return b.join(tipped, "business_id", "left_anti").select("business_id", "name", "review_count")


def tips_for_unknown_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips whose business id is null or names no loaded business."""
    tips = loads.tip_table(spark, source_dir, columns=["user_id", "business_id"])
    known = loads.business_table(spark, source_dir, ["business_id"]).select("business_id")
    orphans = tips.join(known, "business_id", "left_anti")
    return orphans.select("src_file", "src_line", "user_id", "business_id")


def tips_with_business_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every tip with its business's name, city and stars when the business is known."""
    tips = loads.tip_table(spark, source_dir, columns=["user_id", "business_id", "likes", "date"])
    b = loads.business_table(spark, source_dir, ["name", "city", "stars"]).select("business_id", "name", "city", "stars")
    return tips.join(b, "business_id", "left").select(
        "src_file", "src_line", "user_id", "business_id", "likes", "date", "name", "city", "stars")


# ------------------------------------------------------------------ quality

def business_feed_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of landed business records: keys, repeats and edits."""
    feed = feeds.business_feed(spark, source_dir)
    totals = feed.agg(F.count("*").alias("records"))
    lines = distinct_lines(feed)
    bid = F.col("business_id")
    usable = bid.isNotNull() & (bid != "")
    per_line = lines.agg(
        F.count("*").alias("lines"),
        F.count_if(bid.isNull()).alias("null_ids"),
        F.count_if(bid == "").alias("empty_ids"),
        F.count_if((bid != "") & (bid != tidy(bid))).alias("padded_ids"),
        F.count_distinct(F.when(usable, bid)).alias("businesses"),
        F.count_if(F.col("stars").isNull()).alias("null_stars"),
        F.count_if(F.col("categories").isNull()).alias("null_categories"),
        F.count_if(F.size("categories") == 0).alias("empty_categories"),
    )
    edited = (lines.filter(usable).groupBy("business_id").count().filter(F.col("count") >= 2)
              .agg(F.count("*").alias("edited_businesses")))
    out = totals.crossJoin(per_line).crossJoin(edited)
    return out.select(
        "records", "lines", (F.col("records") - F.col("lines")).alias("relanded_rows"),
        "null_ids", "empty_ids", "padded_ids", "businesses", "edited_businesses",
        "null_stars", "null_categories", "empty_categories")


def version_history(feed: DataFrame) -> DataFrame:
    """Every landed version of each business, numbered in load order."""
    valid = distinct_lines(feed.filter(loads.has_key(F.col("business_id"))))
    w = Window.partitionBy("business_id").orderBy("src_file", "src_line")
    return valid.select(
        "business_id",
        F.row_number().over(w).cast("int").alias("version"),
        "name", "stars", "review_count", "src_file", "src_line",
        F.lead("src_file").over(w).alias("next_src_file"),
        F.lead("src_line").over(w).alias("next_src_line"),
    ).withColumn("is_current", F.col("next_src_line").isNull())


def business_version_history(spark: SparkSession, source_dir: str, tables_dir: str | None = None,
                             mode: str = "overwrite") -> DataFrame:
    """Write the business history table and return it."""
    path = posixpath.join(tables_dir or new_run_dir(spark, "business_history"), "business_history")
    tables.write_table(version_history(feeds.business_feed(spark, source_dir)), path, mode)
    return spark.read.parquet(path)
