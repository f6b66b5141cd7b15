"""Geographic jobs: nearby business pairs, nearest neighbours and location clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.operators.spatial import nearest_neighbours, pairs_within
from listing_analytics.plans import loads


def located_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses with a known position (latitude and longitude not both 0)."""
    b = loads.business_table(spark, source_dir, ["latitude", "longitude"])
    b = b.filter((F.col("latitude") != 0) | (F.col("longitude") != 0))
    return b.select(F.col("business_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def businesses_within_distance(spark: SparkSession, source_dir: str, radius_m: float = 50.0) -> DataFrame:
    """Every unordered pair of businesses within ``radius_m`` metres (haversine)."""
    pairs = pairs_within(located_businesses(spark, source_dir), radius_m)
    return pairs.select(F.col("a").alias("business_id_a"), F.col("b").alias("business_id_b"), "distance_m")


def nearest_businesses(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """For every business, its ``k`` nearest other businesses."""
    nn = nearest_neighbours(located_businesses(spark, source_dir), k)
    return nn.select(F.col("a").alias("business_id"), F.col("rank").cast("int"),
                     F.col("b").alias("neighbor_id"), "distance_m")


def business_location_clusters(spark: SparkSession, source_dir: str, k: int = 12, seed: int = 7) -> DataFrame:
    """Group located businesses into ``k`` regional clusters with k-means.

    Points are clustered as unit vectors, so distance is a chord on the
    sphere and the date line or poles do not split a region. Each row gives
    the business, its cluster, and the cluster's size and centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from listing_analytics.functions.geo import unit_vector

    pts = located_businesses(spark, source_dir)
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(
        pts.withColumn("x", x).withColumn("y", y).withColumn("z", z))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    tagged = model.transform(vec).select("id", "lat", "lon", F.col("cluster").cast("int"))
    centres = tagged.groupBy("cluster").agg(
        F.count("*").alias("cluster_size"), F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"))
    return tagged.join(centres, "cluster").select(
        F.col("id").alias("business_id"), "cluster", "cluster_size", "center_lat", "center_lon")
