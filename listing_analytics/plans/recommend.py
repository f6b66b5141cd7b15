"""Businesses to recommend to local guides, learned from what each of them tips about."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_analytics.operators.keyed import top_k, top_k_per_group
from listing_analytics.plans import loads
from listing_analytics.plans.business import distinct_categories
from listing_analytics.session import checkpoint_dir, new_run_dir
from listing_analytics.sources import feeds

#: Users who need more businesses of a category than this are few; their lists are shuffled, those of all others go to every task.
SHORT_LIST = 127
#: So many copies of each long list, so that users of a popular category are spread over tasks.
SALTS = 16


def tipped_businesses(tips: DataFrame) -> DataFrame:
    """Each user's businesses, without repeats; the last one that a user of three or more came to is ``held_out``."""
    first = tips.groupBy("user_id", "business_id").agg(F.min(F.struct("src_file", "src_line")).alias("first"))
    users = first.groupBy("user_id").agg(F.max(F.struct("first", "business_id")).alias("last"), F.count("*").alias("n"))
    held_out = (F.col("n") >= 3) & (F.col("last.business_id") == F.col("business_id"))
    return first.join(users, "user_id").select("user_id", "business_id", held_out.alias("held_out"))


def _best_of_lists(users: DataFrame, lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best businesses for each user, out of the lists of the user's categories.

    ``users`` has ``user_id``, ``known``, ``taste`` (a map from categories to lifts), ``need`` (the last rank to look at) and ``keys``;
    ``lists`` has ``keys`` and ``listed``, popular businesses with their ranks. Only the best ``k`` of each list are ever rows.
    """
    lift = lambda categories, taste: F.aggregate(categories, F.lit(0.0), lambda total, c: total + F.coalesce(taste[c], F.lit(0.0)))
    new = F.filter("listed", lambda b: (b["rank"] <= F.col("need")) & ~F.array_contains("known", b.business_id))
    scored = F.transform(new, lambda b: F.struct((-lift(b.categories, F.col("taste")) * b.users).alias("score"), (-b.users).alias("users"), b.business_id.alias("business_id")))
    found = (users.join(lists, keys).select("user_id", F.inline(F.slice(F.array_sort(scored), 1, k)))
             .groupBy("user_id", "business_id").agg(F.min("score").alias("score"), F.min("users").alias("users")))
    return top_k_per_group(found, ["user_id"], ["score", "users", "business_id"], k).select("user_id", F.col("rank").cast("int"), "business_id")


def recommend_businesses(spark: SparkSession, source_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """``k`` further businesses for each guide: popular ones of the kinds that the guide prefers.

    A category counts for a user as often as the user's businesses have it,
    against how often all users' have it. A business scores the sum over its
    categories, times the number of users who tipped it. Candidates are the most
    popular businesses of each of the user's categories, and of all, so many
    that ``k`` are left without those that the user knows.

    The last business of each user with three or more is held out of all this.
    The shares and popularities learned, and how many held-out businesses were
    hit, next to those that plain popularity would hit, are written under ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "recommendations")
    checkpoint_dir(spark)
    tips = loads.tips(feeds.guide_tips(spark, source_dir), columns=["user_id", "business_id"]).filter("business_id is not null")
    pairs = tipped_businesses(tips).checkpoint()
    known = pairs.filter("not held_out").select("user_id", "business_id")
    users = pairs.groupBy("user_id").agg(F.count_if(~F.col("held_out")).alias("n_known"))
    most_known = users.agg(F.max("n_known")).first()[0] or 0
    popular = pairs.groupBy("business_id").agg(F.count_if(~F.col("held_out")).alias("users"))

    records = loads.latest_business_records(feeds.business_feed(spark, source_dir), ["categories"])
    kinds = (popular.join(records.select("business_id", distinct_categories(F.col("categories")).alias("categories")), "business_id", "left")
             .select("business_id", "users", F.coalesce("categories", F.array().cast("array<string>")).alias("categories")).checkpoint())
    by_category = kinds.select("*", F.explode("categories").alias("category"))
    overall = by_category.groupBy("category").agg(F.sum("users").alias("n")).filter("n > 0").checkpoint()
    total = overall.agg(F.sum("n")).first()[0] or 1
    own = (known.join(kinds.select("business_id", "categories"), "business_id").select("user_id", F.explode("categories").alias("category"))
           .groupBy("user_id", "category").agg(F.count("*").alias("own")))
    lifts = (own.withColumn("all_own", F.sum("own").over(Window.partitionBy("user_id"))).join(F.broadcast(overall), "category")
             .select("user_id", "category", (F.col("own") / F.col("all_own") / (F.col("n") / total)).alias("lift")))
    taste = lifts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("category", "lift"))).alias("taste"))

    # The list "" holds the businesses popular with all. A user looks at the first 1, 3, 7 and so on of a list, as many as needed.
    best_first = [F.desc("users"), F.asc("business_id")]
    everywhere = top_k(popular, best_first, most_known + k).checkpoint()
    ranks = (top_k_per_group(by_category, ["category"], best_first, most_known + k)
             .unionByName(everywhere.join(kinds.select("business_id", "categories"), "business_id").withColumn("category", F.lit("")))).checkpoint()
    lists = lambda rows: rows.groupBy("category").agg(F.collect_list(F.struct("rank", "business_id", "users", "categories")).alias("listed"))
    need = F.pow(2, F.floor(F.log2(F.size("known") + F.lit(k))) + 1).cast("int") - 1
    users = (pairs.groupBy("user_id").agg(F.collect_list(F.when(~F.col("held_out"), F.col("business_id"))).alias("known")).join(taste, "user_id", "left")
             .withColumns({"need": need, "taste": F.coalesce("taste", F.create_map().cast("map<string,double>"))}).checkpoint())
    asking = users.withColumn("category", F.explode(F.concat(F.map_keys("taste"), F.array(F.lit("")))))
    few = _best_of_lists(asking.filter(F.col("need") <= SHORT_LIST), F.broadcast(lists(ranks.filter(F.col("rank") <= SHORT_LIST))), ["category"], k)
    salted = lists(ranks).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("user_id"), F.lit(SALTS)).cast("int")
    many = _best_of_lists(asking.filter(F.col("need") > SHORT_LIST).withColumn("salt", salt), salted, ["category", "salt"], k)
    ranked = few.unionByName(many).checkpoint()

    overall.write.mode("overwrite").parquet(posixpath.join(out_dir, "category_shares"))
    popular.write.mode("overwrite").parquet(posixpath.join(out_dir, "popularity"))
    _hits(pairs, ranked, everywhere, k).write.mode("overwrite").parquet(posixpath.join(out_dir, "metrics"))
    return ranked


def _hits(pairs: DataFrame, ranked: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """How many held-out businesses are among the ranked ones, and among the ``k`` most popular that a user doesn't know."""
    held_out = pairs.filter("held_out").select("user_id", "business_id")
    places = pairs.join(popular.select("business_id", "rank"), "business_id")
    # A held-out business moves up by the known ones that are more popular.
    own = places.groupBy("user_id").agg(F.max(F.when(F.col("held_out"), F.col("rank"))).alias("at"), F.collect_list(F.when(~F.col("held_out"), F.col("rank"))).alias("known"))
    plain = own.filter(F.col("at") - F.size(F.filter("known", lambda rank: rank < F.col("at"))) <= k)
    count = lambda rows, name: rows.agg(F.count("*").alias(name))
    return (count(held_out, "held_out").crossJoin(count(held_out.join(ranked, ["user_id", "business_id"]), "hits"))
            .crossJoin(count(plain, "popularity_hits")))
