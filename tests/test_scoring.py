"""Saved class and spend models on held-out trips, and the drift monitor that reads their predictions."""

import pytest
from pyspark.sql import functions as F
from tillroll.plans import training


def test_class_and_spend_beat_plain_guesses(spark, sf001, tmp_path):
    scores = training.score_class_and_spend(spark, sf001, str(tmp_path / "scores"))
    trips = training.split_features(spark, sf001).select("receipt_id", "side", "trips_lt_5", F.col("total_price").cast("double").alias("spend"))
    held = trips.join(scores, "receipt_id").filter("side = 'test'")
    r = held.agg(F.avg((F.col("classifier") == F.col("trips_lt_5")).cast("double")).alias("right"), F.avg("trips_lt_5").alias("ones"),
                 F.sqrt(F.avg(F.pow(F.col("regressor_transform") - F.col("spend"), 2))).alias("rmse"), F.stddev_pop("spend").alias("sd")).first()
    assert scores.count() == trips.count() == scores.select("receipt_id").distinct().count()
    assert r["right"] > max(r["ones"], 1 - r["ones"])
    assert r["rmse"] < r["sd"]
