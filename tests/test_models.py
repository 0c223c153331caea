"""Learned models: held-out quality and whole-input accounting."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadlake.plans import models


def test_classifier_reaches_held_out_accuracy(spark, tables_dir):
    preds = models.weather_condition_classifier(spark, tables_dir)
    n, accuracy = preds.agg(F.count(F.lit(1)), F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()
    assert n > 50
    assert accuracy >= 0.70
    assert {r.predicted for r in preds.select("predicted").distinct().collect()} <= {"sunny", "cloudy", "rain"}
    assert preds.filter(~F.substring("id", -1, 1).isin("e", "f")).count() == 0


def test_clusters_cover_every_valid_position(spark, tables_dir):
    clusters = models.position_clusters(spark, tables_dir, k=6)
    obs = spark.read.parquet(f"{tables_dir}/observations.parquet")
    valid = obs.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).count()
    assert clusters.count() == 6
    assert clusters.agg(F.sum("members")).first()[0] == valid


def test_eta_model_beats_a_constant_guess(spark):
    import os

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    preds = models.arrival_eta_model(spark, sf)
    mae, mean_left = preds.agg(F.avg("abs_error_s"), F.avg("seconds_left")).first()
    spread = preds.agg(F.avg(F.abs(F.col("seconds_left") - F.lit(mean_left)))).first()[0]
    assert mae < spread
