"""Learned models reach their held-out quality bars."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from listing_analytics.plans import geo, loads, models


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


def test_tip_classifier_scores_and_metrics(spark, source, tmp_path):
    scored = models.high_rated_tip_classifier(spark, source, str(tmp_path))
    tips = loads.tip_table(spark, source).select("src_file", "src_line", "business_id")
    b = loads.business_table(spark, source).select("business_id", (F.col("stars") > 4.0).cast("double").alias("label"))
    joined = scored.join(tips, ["src_file", "src_line"]).join(b, "business_id")
    labelled = loads.tip_table(spark, source).filter("text IS NOT NULL").join(b, "business_id").count()
    assert scored.count() == labelled
    assert joined.filter(F.col("held_out") != F.substring("business_id", 15, 1).rlike("[a-m]")).count() == 0
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined.filter("held_out"))
    assert spark.read.parquet(str(tmp_path / "metrics")).first()[0] == pytest.approx(auc, abs=1e-9)
    assert auc >= 0.65
    assert (tmp_path / "model").exists()


def test_star_predictor_outputs_and_metrics(spark, source, tmp_path):
    pred = models.predict_business_stars(spark, source, str(tmp_path))
    b = loads.business_table(spark, source).select("business_id", "stars").filter("stars != 0")
    rows = pred.join(b, "business_id").collect()
    train = [r.stars for r in rows if not r.held_out]
    mean = sum(train) / len(train)
    held = [r for r in rows if r.held_out]
    rmse = math.sqrt(sum((r.predicted_stars - r.stars) ** 2 for r in held) / len(held))
    base = math.sqrt(sum((mean - r.stars) ** 2 for r in held) / len(held))
    metrics = spark.read.parquet(str(tmp_path / "metrics")).first()
    assert metrics.held_out_rmse == pytest.approx(rmse, rel=1e-9)
    assert metrics.baseline_rmse == pytest.approx(base, rel=1e-9)
    assert len(rows) == b.count()
    assert all(r.held_out == ("a" <= r.business_id[14:15] <= "m") for r in rows)
    assert rmse <= 0.9 * base
    assert all(1.0 <= r.predicted_stars <= 5.0 for r in rows)


def test_location_clusters_cover_located(spark, source):
    clusters = geo.business_location_clusters(spark, source, k=6)
    located = geo.located_businesses(spark, source).count()
    assert clusters.count() == located
    assert clusters.select("cluster").distinct().count() <= 6


def test_star_predictor_is_the_same_with_many_effects(spark, small_dir, tmp_path, monkeypatch):
    few = {r.business_id: r.predicted_stars for r in models.predict_business_stars(spark, small_dir, str(tmp_path / "few")).collect()}
    monkeypatch.setattr(models, "FEW_EFFECTS", 0)
    many = {r.business_id: r.predicted_stars for r in models.predict_business_stars(spark, small_dir, str(tmp_path / "many")).collect()}
    assert many == pytest.approx(few, rel=1e-9)
