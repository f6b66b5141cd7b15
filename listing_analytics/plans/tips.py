"""Tip analytics: activity per business and per user, dates, repeats,
keywords and words.

Counts per business use ``groupBy`` so Spark combines on the map side; a
business holding a large share of all tips then costs one partial row per
input partition. Joins to the business table happen after tips are reduced
to one row per business.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics import tables
from listing_analytics.functions.dates import date_form, valid_date
from listing_analytics.functions.text import folded_words, text_key, words
from listing_analytics.operators.keyed import top_k, top_k_per_group
from listing_analytics.plans import loads
from listing_analytics.plans.business import distinct_categories
from listing_analytics.session import new_run_dir
from listing_analytics.sources import feeds


#: Businesses with more tips than this are few; their tips are not gathered in one partition.
MOST_TIPS = 20_000


def _tips(spark, source_dir, *columns: str) -> DataFrame:
    """The tip table, reduced to ``columns`` and the line's if any are named."""
    return loads.tip_table(spark, source_dir, columns=columns or None)


def _with_business(df: DataFrame) -> DataFrame:
    return df.filter(F.col("business_id").isNotNull())


# ------------------------------------------------------- per business / user

def business_tip_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business id in tips: tips, likes, distinct authors, first and last valid date."""
    day = valid_date(F.col("date"))
    return _with_business(_tips(spark, source_dir, "business_id", "likes", "user_id", "date")).groupBy("business_id").agg(
        F.count("*").alias("tips"), F.sum("likes").alias("likes"),
        F.countDistinct("user_id").alias("tippers"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"))


def approx_distinct_tippers(spark: SparkSession, source_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct authors per business from a mergeable HLL sketch.

    The sketch has a fixed size of about ``2**lg_config_k`` bytes per group
    whatever the group's size, and partial sketches merge on the map side.
    Small groups stay in the sketch's list mode and come out exact; large
    groups have a relative standard error near ``1.04 / sqrt(2**lg_config_k)``.
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    agg = _with_business(_tips(spark, source_dir, "business_id", "user_id")).groupBy("business_id").agg(
        sketch.alias("sketch"), F.count("*").alias("tips"))
    return agg.select("business_id", F.hll_sketch_estimate("sketch").cast("double").alias("tippers_estimate"),
                      "tips")


def top_tipped_businesses(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the most tips, with their names when known."""
    counts = _with_business(_tips(spark, source_dir, "business_id")).groupBy("business_id").agg(F.count("*").alias("tips"))
    ranked = top_k(counts, [F.col("tips").desc(), F.col("business_id").asc()], k)
    names = loads.business_table(spark, source_dir, ["name"]).select("business_id", "name")
    return ranked.join(names, "business_id", "left").select(
        F.col("rank").cast("int"), "business_id", "tips", "name")


def user_tip_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: tips, distinct businesses, likes, first and last valid date."""
    day = valid_date(F.col("date"))
    return _tips(spark, source_dir, "user_id", "business_id", "likes", "date").groupBy("user_id").agg(
        F.count("*").alias("tips"), F.countDistinct("business_id").alias("businesses"),
        F.sum("likes").alias("likes"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))


def top_tippers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users who wrote the most tips."""
    counts = _tips(spark, source_dir, "user_id", "business_id").groupBy("user_id").agg(
        F.count("*").alias("tips"), F.countDistinct("business_id").alias("businesses"))
    ranked = top_k(counts, [F.col("tips").desc(), F.col("user_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "user_id", "tips", "businesses")


def repeat_tippers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who tipped the same business more than once."""
    return (_with_business(_tips(spark, source_dir, "user_id", "business_id", "date")).groupBy("user_id", "business_id")
            .agg(F.count("*").alias("tips"), F.countDistinct("date").alias("distinct_dates"))
            .filter(F.col("tips") >= 2))


def top_liked_tips_per_business(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most-liked tips of each business."""
    order = [F.col("likes").desc(), F.col("src_file").asc(), F.col("src_line").asc()]
    ranked = top_k_per_group(_with_business(_tips(spark, source_dir, "business_id", "user_id", "likes", "text")), ["business_id"], order, k)
    return ranked.select("business_id", F.col("rank").cast("int"), "src_file", "src_line",
                         "user_id", "likes", "text")


def sample_tips_per_business(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 17) -> DataFrame:
    """A uniform sample of ``min(k, n)`` tips per business.

    Each tip draws a random key; the ``k`` smallest keys of a business are a
    uniform sample without replacement. The row-number limit is applied per
    partition before the shuffle, so a hot business sends only ``k`` rows per
    partition.
    """
    keyed = _with_business(_tips(spark, source_dir, "business_id", "user_id", "text")).withColumn("_draw", F.rand(seed))
    picked = top_k_per_group(keyed, ["business_id"], [F.col("_draw")], k)
    return picked.select("src_file", "src_line", "business_id", "user_id", "text")


# ------------------------------------------------------------------- dates

def tips_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips and likes per month of a valid date; other dates form one null group."""
    month = F.trunc(valid_date(F.col("date")), "month").alias("month")
    return _tips(spark, source_dir, "date", "likes").groupBy(month).agg(F.count("*").alias("tips"), F.sum("likes").alias("likes"))


def tip_date_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips per date form, to track unparseable dates."""
    return _tips(spark, source_dir, "date").groupBy(date_form(F.col("date")).alias("form")).agg(F.count("*").alias("tips"))


def cumulative_monthly_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business and month: tips that month and the running total."""
    t = _with_business(_tips(spark, source_dir, "business_id", "date")).withColumn("day", valid_date(F.col("date")))
    monthly = (t.filter(F.col("day").isNotNull())
               .groupBy("business_id", F.trunc("day", "month").alias("month"))
               .agg(F.count("*").alias("tips")))
    w = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_tips", F.sum("tips").over(w))


def tips_by_year_folders(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tip table under one folder per tip year and count rows per folder.

    The write replaces the whole folder set, so a rerun never duplicates rows;
    tips without a valid date go to the folder of the null year. Rows are not
    shuffled by year, so a year holding most tips is still written by many
    tasks in parallel.
    """
    path = posixpath.join(out_dir or new_run_dir(spark, "tips_by_year"), "tip_by_year")
    t = _tips(spark, source_dir).withColumn("year", F.year(valid_date(F.col("date"))).cast("int"))
    tables.write_table(t, path, mode="overwrite", partition_by=["year"])
    written = spark.read.parquet(path)
    return written.groupBy(F.col("year").cast("int").alias("year")).agg(F.count("*").alias("tips"))


# ---------------------------------------------------------------- keywords

def keyword_mentions_per_business(spark: SparkSession, source_dir: str, word: str = "bad") -> DataFrame:
    """Per business: tips, tips mentioning ``word`` as a whole word (any case), and their share."""
    target = folded_words(word)
    hit = F.coalesce(F.array_contains(words(F.col("text")), target[0] if target else ""), F.lit(False))
    agg = _with_business(_tips(spark, source_dir, "business_id", "text")).groupBy("business_id").agg(
        F.count("*").alias("tips"), F.count_if(hit).alias("mentions"))
    return agg.withColumn("share", F.col("mentions") / F.col("tips"))


def high_rated_with_bad_tips(spark: SparkSession, source_dir: str, threshold: float = 4.0,
                             keyword: str = "bad", minimum: int = 3) -> DataFrame:
    """High-rated businesses with at least ``minimum`` tips containing ``keyword``."""
    counts = _with_business(_tips(spark, source_dir, "business_id", "text")).groupBy("business_id").agg(
        F.count_if(F.coalesce(F.col("text").contains(keyword), F.lit(False))).alias("bad_tips"),
        F.count("*").alias("tips"))
    b = loads.business_table(spark, source_dir, ["name", "stars"]).filter(F.col("stars") > threshold)
    return (b.join(counts.filter(F.col("bad_tips") >= minimum), "business_id")
            .select("business_id", "name", "stars", "bad_tips", "tips"))


def multi_keyword_tip_search(spark: SparkSession, source_dir: str,
                             words_list: tuple[str, ...] = ("bad", "rude", "dirty", "slow")) -> DataFrame:
    """Tips mentioning any listed word, with the sorted distinct words matched."""
    wanted = sorted({w for item in words_list for w in folded_words(item)})
    matched = F.array_sort(F.array_intersect(words(F.col("text")), F.array(*[F.lit(w) for w in wanted])))
    t = _tips(spark, source_dir, "business_id", "text").select("src_file", "src_line", "business_id", matched.alias("matched"))
    return t.filter(F.size("matched") > 0)


# ------------------------------------------------------------------- texts

def resubmitted_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips equal in author, business, text and date on several landed lines."""
    keys = ["user_id", "business_id", "text", "date"]
    first = F.min(F.struct("src_file", "src_line"))
    agg = (_tips(spark, source_dir, "user_id", "business_id", "text", "date").groupBy(*keys)
           .agg(F.count("*").alias("copies"), first.alias("first"))
           .filter(F.col("copies") >= 2))
    return agg.select(*keys, "copies", F.col("first.src_file").alias("first_src_file"),
                      F.col("first.src_line").alias("first_src_line"))


def duplicate_tip_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip texts shared by two or more tips once case and white space are ignored."""
    t = _tips(spark, source_dir, "text", "business_id", "user_id").withColumn("text_key", text_key(F.col("text")))
    agg = (t.filter(F.col("text_key").isNotNull() & (F.col("text_key") != ""))
           .groupBy("text_key")
           .agg(F.count("*").alias("tips"), F.countDistinct("business_id").alias("businesses"),
                F.countDistinct("user_id").alias("users")))
    return agg.filter(F.col("tips") >= 2)


def tip_words(tips: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence of each tip, repeats kept."""
    return tips.select("src_file", "src_line", *keep, F.explode(words(F.col("text"))).alias("word"))


def tip_word_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of each word over all tips, and the tips containing it."""
    found = _tips(spark, source_dir, "text").select(words(F.col("text")).alias("w"))
    # Each tip's words, then its distinct words, so that one grouping counts both.
    marked = F.concat(F.transform("w", lambda w: F.struct(w.alias("word"), F.lit(1).alias("n"), F.lit(0).alias("tip"))),
                      F.transform(F.array_distinct("w"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("n"), F.lit(1).alias("tip"))))
    return found.select(F.inline(marked)).groupBy("word").agg(F.sum("n").alias("occurrences"), F.sum("tip").alias("tips"))


def approx_top_words(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with their counts in one aggregation pass.

    Word counts are combined on the map side before the shuffle, so each
    partition ships one partial count per distinct word; the counts are exact,
    which is within any stated error.
    """
    counts = tip_words(_tips(spark, source_dir, "text")).groupBy("word").agg(F.count("*").alias("occurrences"))
    ranked = top_k(counts, [F.col("occurrences").desc(), F.col("word").asc()], k)
    return ranked.select("word", F.col("rank").cast("int"),
                         F.col("occurrences").cast("double").alias("occurrences_estimate"))


def tips_by_business(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """Tips with a text and a business, in two parts without a business in common.

    The first has each business's tips in one partition. The second has the
    businesses with more than ``MOST_TIPS`` landed tips, which stay spread.
    """
    feed = feeds.tip_feed(spark, source_dir)
    said = F.col("business_id").isNotNull() & F.col("text").isNotNull()
    many = F.broadcast(feed.filter(said).groupBy("business_id").agg(F.count("*").alias("n")).filter(F.col("n") > MOST_TIPS).select("business_id"))
    return [loads.tips(feed.join(many, "business_id", "left_anti"), said, ["business_id", "text"], by="business_id"),
            loads.tips(feed.join(many, "business_id", "left_semi"), said, ["business_id", "text"])]


def business_words(tips: DataFrame, min_length: int = 1) -> DataFrame:
    """How many of each business's tips have each word."""
    said = tips.select("business_id", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    return said.filter(F.length("word") >= min_length).groupBy("business_id", "word").agg(F.count("*").alias("tips"))


def top_words_by_category(spark: SparkSession, source_dir: str, k: int = 10, min_length: int = 3) -> DataFrame:
    """Per category, the ``k`` words found in the most of its tips.

    Tips are first reduced to (business, word, tips) so a hot business is one
    row per word before joining to its categories.
    """
    records = loads.latest_business_records(feeds.business_feed(spark, source_dir), ["categories"])
    cats = records.select("business_id", F.explode(distinct_categories(F.col("categories"))).alias("category"))
    few, many = (business_words(part, min_length).join(cats, "business_id").groupBy("category", "word").agg(F.sum("tips").alias("tips"))
                 for part in tips_by_business(spark, source_dir))
    per_category = few.unionByName(many).groupBy("category", "word").agg(F.sum("tips").alias("tips"))
    ranked = top_k_per_group(per_category, ["category"], [F.col("tips").desc(), F.col("word").asc()], k)
    return ranked.select("category", F.col("rank").cast("int"), "word", "tips")


def tip_length_by_stars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip length in code points per business star rating, known businesses only."""
    t = _tips(spark, source_dir, "business_id", "text").filter(F.col("text").isNotNull()).select(
        "business_id", F.char_length("text").alias("length"))
    per_business = t.groupBy("business_id").agg(
        F.count("*").alias("n"), F.sum("length").alias("total"), F.max("length").alias("longest"))
    b = loads.business_table(spark, source_dir, ["stars"]).select("business_id", "stars")
    return (per_business.join(b, "business_id").groupBy("stars")
            .agg(F.sum("n").alias("tips"), (F.sum("total") / F.sum("n")).alias("avg_length"),
                 F.max("longest").cast("int").alias("max_length")))
