"""Learned models over tips: a tip-text classifier for highly rated
businesses and a star-rating predictor for businesses.

Both use Spark ML pipelines on per-tip features, so training and scoring
are distributed and no business's tips are gathered into one row. Held-out
businesses never feed training. Each job
saves its fitted model and a one-row metrics table under its output folder.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.text import WORD_PATTERN
from listing_analytics.plans import loads
from listing_analytics.plans.business import distinct_categories
from listing_analytics.plans.tips import business_words, tips_by_business
from listing_analytics.session import checkpoint_dir, new_run_dir
from listing_analytics.sources import feeds


FOLDS = 5
#: So many effects are sent to every task; more are shuffled, with all words of all businesses.
FEW_EFFECTS = 500_000


def held_out(c="business_id"):
    """Whether a business is kept out of training: its id has a letter a to m in the 15th place."""
    return F.coalesce(F.substring(c, 15, 1).rlike("[a-m]"), F.lit(False))


def out_of_fold_effects(rows: DataFrame, mean_label: float, prior: float = 5.0) -> DataFrame:
    """How far above the mean businesses with each ``key`` are rated, learned without the ``fold`` that it is for.

    ``rows`` has ``key``, ``share`` (how strongly the business has it), ``fold`` and ``stars``.
    Held-out businesses are in fold -1, which is never learned from. ``prior`` is the weight of the mean.
    """
    by_fold = rows.groupBy("key", "fold").agg(F.sum("share").alias("n"), F.sum(F.col("share") * (F.col("stars") - mean_label)).alias("above"))
    folds = F.transform(F.sequence(F.lit(-1), F.lit(FOLDS - 1)), lambda fold: fold.cast("int"))
    learned = by_fold.filter("fold >= 0").select("key", F.col("fold").alias("of"), "n", "above").withColumn("fold", F.explode(folds))
    return (learned.filter("of != fold").groupBy("key", "fold")
            .agg((F.sum("above") / (F.sum("n") + prior)).alias("effect")))


def _text_features(num_features: int = 1 << 18) -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD_PATTERN, gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ]


def high_rated_tip_classifier(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              threshold: float = 4.0) -> DataFrame:
    """Score each labelled tip with the probability that its business is rated above ``threshold``.

    Logistic regression on TF-IDF of the tip text alone. The fitted pipeline
    and the held-out area under the ROC curve are written under ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "tip_classifier")
    b = loads.business_table(spark, source_dir, ["stars"]).select("business_id", "stars")
    tips = loads.tip_table(spark, source_dir, columns=["business_id", "text"]).filter(F.col("text").isNotNull()).join(b, "business_id")
    # Fitting, judging and scoring read the tips again and again, so they are de-duplicated and joined once.
    checkpoint_dir(spark)
    data = tips.select("src_file", "src_line", "text",
                       (F.col("stars") > threshold).cast("double").alias("label"),
                       held_out().alias("held_out")).checkpoint()
    lr = LogisticRegression(maxIter=60, regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=_text_features() + [lr]).fit(data.filter(~F.col("held_out")))
    model.write().overwrite().save(posixpath.join(out_dir, "model"))
    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.filter(F.col("held_out")))
    spark.createDataFrame([(float(auc),)], "held_out_auc double").write.mode("overwrite").parquet(
        posixpath.join(out_dir, "metrics"))
    return scored.select("src_file", "src_line", "score", "held_out")


def predict_business_stars(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict each rated business's stars from its tips, categories and city.

    Every word, category and city has an effect: how far above the mean the
    training businesses with it are rated. A business's effects are learned
    without its own fold, so the linear model that combines their sums sees
    them as it will for new businesses. Each business weighs the same in a
    word's effect, however many tips it has. Stars and review counts of the
    business itself are never features. The effects, the linear model and the
    held-out error are written under ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "star_model")
    checkpoint_dir(spark)
    records = loads.latest_business_records(feeds.business_feed(spark, source_dir), ["stars", "city", "categories"])
    fold = F.when(F.col("held_out"), -1).otherwise(F.pmod(F.xxhash64("business_id", F.lit("fold")), F.lit(FOLDS))).cast("int")
    labelled = (records.select("business_id", F.coalesce("stars", F.lit(0.0)).alias("stars"), F.lower(F.trim("city")).alias("city"),
                               distinct_categories(F.col("categories")).alias("cats"), held_out().alias("held_out"))
                .filter("stars != 0").withColumn("fold", fold).checkpoint())
    mean_label = labelled.filter("not held_out").agg(F.avg("stars")).first()[0] or 0.0

    lines = loads.tip_table(spark, source_dir, F.expr("text is not null and business_id is not null"), ["business_id"])
    n_tips = lines.groupBy("business_id").agg(F.count("*").alias("n_tips")).checkpoint()
    own = labelled.select("business_id", "fold", "stars")
    place = lambda kind, name: F.concat(F.lit(f"{kind}:"), F.col(name)).alias("key")
    # Each part is joined by itself, as the tips of most businesses already lie together.
    few, many = (business_words(part).join(n_tips.join(own, "business_id"), "business_id")
                 .select("business_id", place("word", "word"), (F.col("tips") / F.col("n_tips")).alias("share"), "fold", "stars")
                 for part in tips_by_business(spark, source_dir))
    keys = (few.unionByName(many)
            .unionByName(labelled.select("business_id", F.explode("cats").alias("cat"), "fold", "stars").select("business_id", place("category", "cat"), F.lit(1.0).alias("share"), "fold", "stars"))
            .unionByName(labelled.filter("city is not null").select("business_id", place("city", "city"), F.lit(1.0).alias("share"), "fold", "stars")).checkpoint())
    effects = out_of_fold_effects(keys, mean_label).checkpoint()
    learned = F.broadcast(effects) if effects.count() <= FEW_EFFECTS else effects
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("key").startswith(f"{kind}:"), F.col("share") * F.col("effect"))), F.lit(0.0))
    sums = (keys.join(learned, ["key", "fold"]).groupBy("business_id")
            .agg(total("word").alias("words"), total("category").alias("categories"), total("city").alias("city_effect")))

    n = F.coalesce("n_tips", F.lit(0))
    feats = (labelled.join(sums, "business_id", "left").join(n_tips, "business_id", "left").fillna(0.0, ["words", "categories", "city_effect"])
             # What few tips say is less sure, so it is also given drawn towards the mean.
             .select("business_id", "stars", "held_out", "words", (F.col("words") * n / (n + 1)).alias("words_1"),
                     (F.col("words") * n / (n + 5)).alias("words_5"), "categories", "city_effect"))
    assembler = VectorAssembler(inputCols=["words", "words_1", "words_5", "categories", "city_effect"], outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(labelCol="stars", regParam=0.001)]).fit(feats.filter("not held_out"))
    effects.filter("fold = -1").drop("fold").write.mode("overwrite").parquet(posixpath.join(out_dir, "effects"))
    model.write().overwrite().save(posixpath.join(out_dir, "model"))
    predicted = model.transform(feats).withColumn(
        "predicted_stars", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction"))))
    metrics = predicted.filter(F.col("held_out")).agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_stars") - F.col("stars"), 2))).alias("held_out_rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean_label) - F.col("stars"), 2))).alias("baseline_rmse"))
    metrics.write.mode("overwrite").parquet(posixpath.join(out_dir, "metrics"))
    return predicted.select("business_id", "predicted_stars", "held_out")
