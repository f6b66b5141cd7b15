"""How many tips each city's businesses will receive in the coming months."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.dates import valid_date
from listing_analytics.plans import loads
from listing_analytics.session import checkpoint_dir, new_run_dir

MONTHS = 6


def forecast_city_tips(spark: SparkSession, source_dir: str, start: str = "2016-07-01", out_dir: str | None = None) -> DataFrame:
    """The expected tips of each city in each of the six months from ``start`` on, learned from earlier tips.

    A city's level is its monthly mean over the last year, which is steadier
    than any single month. It is multiplied by the season, the share that all
    cities' tips of that calendar month have in a year, and by growth, the last
    year's tips against those of the year before. Cities are named in lower
    case. The levels and seasons, and the absolute error next to that of
    repeating the same month of the year before, are written under ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "city_forecast")
    checkpoint_dir(spark)
    city = loads.business_table(spark, source_dir, ["city"]).filter("city is not null").select("business_id", F.lower(F.trim("city")).alias("city_key"))
    tips = loads.tip_table(spark, source_dir, columns=["business_id", "date"]).select("business_id", valid_date(F.col("date")).alias("day")).filter("day is not null")
    # Tips meet their business once they are counted, so a business with very many is one row a month.
    by_business = tips.groupBy("business_id", F.trunc("day", "month").alias("month")).agg(F.count("*").alias("tips"))
    monthly = (by_business.join(city, "business_id").groupBy("city_key", "month").agg(F.sum("tips").alias("tips"))).checkpoint()

    begin = F.lit(start).cast("date")
    past = monthly.filter(F.col("month") < begin)
    ago = F.floor(F.months_between(begin, F.col("month")) - 1) / 12
    last, before = (F.coalesce(F.sum(F.when(F.floor(ago) == year, F.col("tips"))), F.lit(0)) for year in (0, 1))
    levels = past.groupBy("city_key").agg((last / 12).alias("level"))
    last_year, year_before = past.agg(last, before).first()
    growth = last_year / year_before if year_before else 1.0
    seasons = (past.groupBy(F.month("month").alias("calendar_month")).agg(F.sum("tips").alias("tips"), F.countDistinct("month").alias("years"))
               .select("calendar_month", (F.col("tips") / F.col("years")).alias("mean")))
    mean = seasons.agg(F.avg("mean")).first()[0] or 1.0
    seasons = seasons.select("calendar_month", (F.col("mean") / mean).alias("season"))

    coming = levels.withColumn("month", F.explode(F.transform(F.sequence(F.lit(0), F.lit(MONTHS - 1)), lambda i: F.add_months(begin, i))))
    out = (coming.join(seasons, F.month("month") == F.col("calendar_month"), "left")
           .select("city_key", "month", (F.col("level") * growth * F.coalesce("season", F.lit(1.0))).alias("forecast"))).checkpoint()
    levels.write.mode("overwrite").parquet(posixpath.join(out_dir, "levels"))
    seasons.withColumn("growth", F.lit(float(growth))).write.mode("overwrite").parquet(posixpath.join(out_dir, "seasons"))
    real = monthly.select("city_key", "month", F.col("tips").alias("real"))
    year_ago = monthly.select("city_key", F.add_months("month", 12).alias("month"), F.col("tips").alias("repeated"))
    judged = out.join(real, ["city_key", "month"], "left").join(year_ago, ["city_key", "month"], "left").fillna(0, ["real", "repeated"])
    (judged.agg(F.sum("real").alias("tips"), F.sum(F.abs(F.col("forecast") - F.col("real"))).alias("error"),
                F.sum(F.abs(F.col("repeated") - F.col("real"))).alias("error_of_repeating")).write.mode("overwrite").parquet(posixpath.join(out_dir, "metrics")))
    return out
