"""Models beat their baselines, predictions line up with the split, ranks follow risks."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from aidlake.ml import models
from aidlake.plans import model_jobs


def test_classifier_beats_majority_and_predicts_test_rows(spark, sf_mid):
    report = model_jobs.train_repair_classifier(spark, sf_mid).first()
    assert report.n_test == -(-(report.n_train + report.n_test) // 5)
    assert report.accuracy > report.majority_share
    preds = model_jobs.predict_repair_need(spark, sf_mid)
    assert preds.count() == report.n_test
    assert preds.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert preds.where((F.col("prediction") == 1) != (F.col("probability") > 0.5)).count() == 0


def test_importances_and_ranking(spark, sf_mid):
    top = model_jobs.feature_importance(spark, sf_mid).toPandas()
    assert list(top["rank"]) == list(range(1, 16))
    assert top.importance.is_monotonic_decreasing and top.importance.min() >= 0
    ranked = model_jobs.rank_registrations_by_risk(spark, sf_mid).orderBy("risk_rank").toPandas()
    assert list(ranked.risk_rank) == list(range(1, len(ranked) + 1))
    assert ranked.risk.is_monotonic_decreasing


def test_regressor_explains_log_loss(spark, sf_mid):
    report = model_jobs.train_loss_regressor(spark, sf_mid).first()
    assert report.r2_log > 0
    preds = model_jobs.predict_property_loss(spark, sf_mid)
    assert preds.count() == report.n_test


def test_training_rows_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    sizes = [len(part) for part in models.spread(spark.range(0, 2000, 1, 1)).rdd.glom().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 150
    assert models.spread(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == 1


def test_unseen_disasters_after_an_observed_write(spark, sf_small):
    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == 5
    found = model_jobs.evaluate_unseen_disasters(spark, sf_small, min_rows=120).collect()
    assert found and len({r.n_train + r.n_test for r in found}) == 1
    assert all(0 <= r.accuracy <= 1 and 0 <= r.f1 <= 1 for r in found)
