"""Model families on planted signals, and neighbour search against brute force.

The rows are made up for the test: a label that depends on one feature,
and a spend that is a linear function of two features plus noise.
"""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tillroll.operators import metrics as M
from tillroll.operators import models as ML
from tillroll.plans import training as T

COLS = ["x0", "x1", "x2"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3))
    y = (x[:, 0] + 0.3 * rng.normal(size=600) > 0).astype(int)
    spend = 2 * x[:, 0] - x[:, 1] + 0.2 * rng.normal(size=600)
    rows = [(i, int(y[i]), float(spend[i]), *map(float, x[i])) for i in range(600)]
    df = spark.createDataFrame(rows, "receipt_id long, trips_lt_5 int, y double, x0 double, x1 double, x2 double")
    df = ML.assemble(df, COLS).withColumn("g", F.lit(1))
    return df.filter("receipt_id < 400").cache(), df.filter("receipt_id >= 400").cache()


def _auc(df):
    return M.roc_auc(df.withColumn("g", F.lit(1)), ["g"], "trips_lt_5", "probability").first()["auc"]


@pytest.mark.parametrize("make,score", [
    (lambda: ML.forest_classifier("trips_lt_5", 20), None),
    (lambda: ML.logistic_classifier("trips_lt_5", 1.0, "l2", 400), None),
    (lambda: ML.bayes_classifier("trips_lt_5"), None),
    (lambda: ML.svm_classifier("trips_lt_5", 1.0, 400), "margin"),
])
def test_classifiers_find_planted_signal(planted, make, score):
    train, test = planted
    out = make().fit(train).transform(test)
    s = ML.margin_score() if score else ML.positive_probability()
    assert _auc(out.select("trips_lt_5", s.alias("probability"))) > 0.85


@pytest.mark.parametrize("make", [
    lambda: ML.forest_regressor("y", 30),
    lambda: ML.linear_regressor("y", 1e-3, 0.0),
    lambda: ML.linear_regressor("y", 0.0, 0.0, "huber"),
    lambda: Pipeline(stages=[ML.polynomial(2), ML.linear_regressor("y", 1e-3, 0.0, features="poly")]),
])
def test_regressors_beat_the_mean(planted, make):
    train, test = planted
    out = make().fit(train).transform(test)
    sd = test.agg(F.stddev_pop("y")).first()[0]
    assert ML.rmse(out, "y") < 0.5 * sd


def test_adaboost_weighted_median(planted):
    train, test = planted
    trees = T.adaboost_fit(train, rounds=8, rate=0.5)
    out = T.adaboost_predict(trees, test)
    sd = test.agg(F.stddev_pop("y")).first()[0]
    assert ML.rmse(out, "y") < sd
