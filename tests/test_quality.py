"""Score-quality and drift operators: check SQL and hand-computed cases."""

import math

import pytest
from pyspark.sql import functions as F
from tillroll.operators import metrics as M
from tillroll.plans import quality as q

from .oracle import assert_matches

CASES = [
    (q.apply_threshold, "apply_threshold", ["score_id"]),
    (q.confusion_matrix, "confusion_matrix", ["cohort"]),
    (q.roc_curve, "roc_curve", ["cohort", "threshold"]),
    (q.roc_auc, "roc_auc", ["cohort"]),
    (q.regression_metrics, "regression_metrics", ["cohort"]),
    (q.threshold_sweep, "threshold_sweep", ["cohort", "threshold"]),
    (q.probability_report, "probability_report", ["cohort"]),
    (q.precision_recall_table, "precision_recall_table", ["cohort", "top_pct"]),
    (q.score_distribution, "score_distribution", ["cohort", "label", "bin"]),
    (q.backfill_score_outcomes, "backfill_score_outcomes", ["score_id"]),
]


def test_auc_with_ties(spark):
    df = spark.createDataFrame([("a", 0, 0.1), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 1, 0.9)],
                               "g string, y int, s double")
    assert M.roc_auc(df, ["g"], "y", "s").first()["auc"] == pytest.approx(0.875)


def test_precision_and_recall_with_ties(spark):
    df = spark.createDataFrame([("a", 1, 0.9), ("a", 1, 0.5), ("a", 0, 0.5), ("a", 0, 0.1)], "g string, y int, s double")
    half, everything = M.precision_recall_table(df, ["g"], "y", "s", [50, 100]).orderBy("top_pct").collect()
    assert (half["threshold"], half["selected"], half["precision"], half["recall"]) == (0.5, 3, pytest.approx(2 / 3), 1.0)
    assert (everything["selected"], everything["precision"]) == (4, 0.5)


def test_confusion_per_value_range(spark):
    rows = [("a", int(v > 3), int(v > 4), v, "x") for v in range(1, 7)] + [("b", 0, 1, None, None)]
    df = spark.createDataFrame(rows, "g string, y int, p int, v int, name string")
    got = {(r["g"], r["feature"], r["bin"]): tuple(r)[3:] for r in
           M.confusion_by_value_range(df, "g", "y", "p", ["v"], ["name"], ranges=3).collect()}
    assert got == {("a", "v", "0"): (1.0, 2.0, 2, 0, 0, 0), ("a", "v", "1"): (3.0, 4.0, 1, 0, 1, 0),
                   ("a", "v", "2"): (5.0, 6.0, 0, 0, 0, 2), ("b", "v", None): (None, None, 0, 1, 0, 0),
                   ("a", "name", "x"): (None, None, 3, 0, 1, 2), ("b", "name", None): (None, None, 0, 1, 0, 0)}


def test_feature_ranges_add_up_to_the_confusion_matrix(spark, sf0001):
    whole = {r["cohort"]: tuple(r)[1:] for r in q.confusion_matrix(spark, sf0001).collect()}
    sums = q.confusion_by_feature_bin(spark, sf0001).groupBy("cohort", "feature").agg(
        *[F.sum(c) for c in ("tn", "fp", "fn", "tp")]).collect()
    assert len(sums) == 28 * len(whole)
    assert all(tuple(r)[2:] == whole[r["cohort"]] for r in sums)


def test_rates_from_counts(spark):
    c = spark.createDataFrame([("x", 196, 3, 9, 59)], "g string, tn long, fp long, fn long, tp long")
    r = M.rates(c, ["g"]).first()
    assert r["sensitivity"] == pytest.approx(0.867647, abs=1e-6)
    assert r["precision"] == pytest.approx(0.951613, abs=1e-6)


def test_regression_example(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0), ("x", 2.0, 3.0), ("x", 3.0, 4.0)], "g string, y double, p double")
    r = M.regression_errors(df, ["g"], "y", "p").first()
    assert (r["mse"], r["r2"], r["explained_variance"]) == pytest.approx((1.0, -0.5, 1.0))


def test_chi2_critical_close_to_table():
    # Wilson-Hilferty is a little low at one degree of freedom (table value 3.841).
    assert M.chi2_critical(1) == pytest.approx(3.7468, abs=1e-4)
    assert M.chi2_critical(10) == pytest.approx(18.307, rel=0.01)
    assert math.isnan(M.chi2_critical(0))
