"""Quality of the deployed models, from the scores they logged.

Scores are de-duplicated by ``score_id`` and grouped by ``cohort``
(baseline / current model).  Every job returns a small per-cohort table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import calendar as cal
from ..operators import drift as D
from ..operators import metrics as M
from ..operators import stats
from ..operators.ordered import exact_quantiles
from ..sources import clean
from ..sources import sinks
from ..sources.tables import Tables
from .baskets import BASKET_FEATURE_COLUMNS, basket_features_frame

PRODUCTION_THRESHOLD = 0.14
# Thresholds for choosing an operating point: 0.05 to 0.95 in steps of 0.05,
# plus the production value and the earlier 0.33.
SWEEP_THRESHOLDS = sorted({round(0.05 * i, 2) for i in range(1, 20)} | {0.14, 0.33})


def _scores(spark, data_dir) -> DataFrame:
    return clean.distinct_scores(Tables(spark, data_dir).model_scores)


def _labelled(spark, data_dir) -> DataFrame:
    s = _scores(spark, data_dir)
    return s.filter(F.col("trips_lt_5").isNotNull() & F.col("probability").isNotNull())


def apply_threshold(spark: SparkSession, data_dir: str, t: float = PRODUCTION_THRESHOLD) -> DataFrame:
    """Logged probabilities turned into 0/1 answers at the production threshold."""
    s = _scores(spark, data_dir)
    return s.select("score_id", "cohort", "probability",
                    M.apply_threshold(F.col("probability"), t).alias("prediction"))


def _confusion(spark, data_dir, t=PRODUCTION_THRESHOLD) -> DataFrame:
    s = _labelled(spark, data_dir).withColumn("_p", M.apply_threshold(F.col("probability"), t))
    return M.confusion_counts(s, ["cohort"], "trips_lt_5", "_p")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN and TP of the logged trip classifier per cohort at 0.14."""
    return _confusion(spark, data_dir)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, sensitivity, specificity and precision per cohort."""
    return M.rates(_confusion(spark, data_dir), ["cohort"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates at every distinct logged probability, per cohort."""
    return M.roc_curve(_labelled(spark, data_dir), ["cohort"], "trips_lt_5", "probability")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per cohort."""
    return M.roc_auc(_labelled(spark, data_dir), ["cohort"], "trips_lt_5", "probability")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitivity and specificity at a list of thresholds, per cohort."""
    return M.threshold_sweep(_labelled(spark, data_dir), ["cohort"], "trips_lt_5", "probability",
                             SWEEP_THRESHOLDS)


def precision_recall_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per cohort when only the most confident 5, 10, ..., 100 % of scores are taken."""
    return M.precision_recall_table(_labelled(spark, data_dir), ["cohort"], "trips_lt_5", "probability",
                                    list(range(5, 101, 5)))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged probabilities in ten bins per cohort and observed outcome: how well the two are told apart."""
    return M.score_distribution(_labelled(spark, data_dir), ["cohort"], "trips_lt_5", "probability")


def confusion_by_feature_bin(spark: SparkSession, data_dir: str, t: float = PRODUCTION_THRESHOLD) -> DataFrame:
    """Where the logged classifier errs: confusion counts per cohort for each range of each basket feature."""
    s = _labelled(spark, data_dir).select("basket_id", "cohort", "trips_lt_5",
                                          M.apply_threshold(F.col("probability"), t).alias("prediction"))
    x = s.join(basket_features_frame(Tables(spark, data_dir)), "basket_id", "left")
    return M.confusion_by_value_range(x, "cohort", "trips_lt_5", "prediction",
                                      [c for c in BASKET_FEATURE_COLUMNS if c != "venue"], ["venue"])


def backfill_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores with their pending outcomes filled in where the basket's ISO week is over.

    The outcome is whether the household made fewer than 5 trips that week; a logged one is never changed.
    """
    t = Tables(spark, data_dir)
    trips = clean.trips(t.receipts, ("household_id", "total_price", "receipt_date"))
    weeks = trips.groupBy("household_id", cal.iso_week_start(F.col("receipt_date")).alias("monday")) \
                 .agg(F.count(F.lit(1)).alias("trips"), F.max("receipt_date").alias("last_day"))
    weeks = sinks.write_table(weeks, os.path.join(session.new_work_dir(spark, "trip-weeks"), "weeks"))
    known_until = weeks.agg(F.max("last_day")).first()[0]
    planned = clean.latest_baskets(t.baskets, ["household_id", "receipt_date"]).select(
        "basket_id", "household_id", cal.iso_week_start(F.col("receipt_date")).alias("monday"), F.lit(True).alias("found"))
    x = clean.distinct_scores(t.model_scores).join(planned, "basket_id", "left") \
             .join(weeks.drop("last_day"), ["household_id", "monday"], "left")
    n = F.when(F.col("found"), F.coalesce("trips", F.lit(0)))
    over = F.date_add("monday", 6) <= F.lit(known_until).cast("date")
    logged = F.col("trips_lt_5")
    filled = F.when(over, (n < 5).cast("int"))
    status = F.when(logged.isNotNull(), "logged").when(filled.isNotNull(), "filled").otherwise("pending")
    return x.select("score_id", "basket_id", "cohort", "probability", n.alias("trips_in_wk"), logged.alias("logged"),
                    F.coalesce(logged, filled).alias("trips_lt_5"), status.alias("status"))


def _spend_rows(spark, data_dir) -> DataFrame:
    s = _scores(spark, data_dir)
    return s.filter(F.col("spend_actual").isNotNull() & F.col("spend_predicted").isNotNull())


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, R-squared and explained variance of logged spend predictions."""
    return M.regression_errors(_spend_rows(spark, data_dir), ["cohort"], "spend_actual", "spend_predicted")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of each quality metric from the baseline cohort to the current one."""
    cls = classification_metrics(spark, data_dir)
    auc = roc_auc(spark, data_dir)
    reg = regression_metrics(spark, data_dir).select("cohort", "rmse", "mae", "r2")
    wide = cls.join(auc, "cohort", "full").join(reg, "cohort", "full")
    names = ["accuracy", "sensitivity", "specificity", "precision", "auc", "rmse", "mae", "r2"]
    long = wide.select("cohort", F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])))
    g = long.groupBy("metric").agg(
        F.max(F.when(F.col("cohort") == "baseline", F.col("value"))).alias("baseline"),
        F.max(F.when(F.col("cohort") == "current", F.col("value"))).alias("current"))
    change = F.when(F.col("baseline") != 0, (F.col("current") - F.col("baseline")) / F.col("baseline"))
    return g.select("metric", "baseline", "current", change.alias("change"))


def class_drift(spark: SparkSession, data_dir: str, t: float = PRODUCTION_THRESHOLD) -> DataFrame:
    """Shares of predicted classes per cohort and whether they drifted."""
    s = _scores(spark, data_dir).filter(F.col("probability").isNotNull())
    s = s.withColumn("class", M.apply_threshold(F.col("probability"), t))
    g = s.groupBy().agg(*[F.count_if((F.col("cohort") == side) & (F.col("class") == k)).alias(f"{side}_{k}")
                          for side in ("baseline", "current") for k in (0, 1)])
    n = F.col("baseline_0") + F.col("baseline_1")
    m = F.col("current_0") + F.col("current_1")
    nd, md = n.cast("double"), m.cast("double")
    b0, c0 = F.try_divide(F.col("baseline_0").cast("double"), nd), F.try_divide(F.col("current_0").cast("double"), md)
    pooled = F.try_divide((F.col("baseline_0") + F.col("current_0")).cast("double"), nd + md)
    inverse = F.try_divide(F.lit(1.0), nd) + F.try_divide(F.lit(1.0), md)
    z = F.try_divide(b0 - c0, F.sqrt(pooled * (1 - pooled) * inverse))
    js = M.js_distance_expr([b0, 1 - b0], [c0, 1 - c0])
    small = n <= D.SMALL_BASELINE
    g = g.select("*", F.when(small, "z").otherwise("js").alias("test"),
                 F.when(small, z).otherwise(js).alias("statistic"))
    drifted = F.coalesce(F.when(F.col("test") == "z", F.abs(F.col("statistic")) > D.Z_CRITICAL)
                          .otherwise(F.col("statistic") >= D.DISTANCE_THRESHOLD), F.lit(False))
    rows = F.array(*[F.struct(F.lit(k).alias("class"), F.col(f"baseline_{k}").alias("baseline_count"),
                              F.col(f"current_{k}").alias("current_count"),
                              F.try_divide(F.col(f"baseline_{k}").cast("double"), nd).alias("baseline_share"),
                              F.try_divide(F.col(f"current_{k}").cast("double"), md).alias("current_share"))
                     for k in (0, 1)])
    return g.select(F.inline(rows), "test", "statistic", drifted.alias("drifted"))


def probability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss, AUC, mean probability and positive rate of the logged probabilities."""
    s = _labelled(spark, data_dir)
    y, q = F.col("trips_lt_5").cast("double"), F.col("probability")
    agg = s.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("trips_lt_5") == 1).alias("positives"),
                                  F.avg(M.log_loss(y, q)).alias("log_loss"), F.avg(q).alias("mean_probability"))
    auc = M.roc_auc(s, ["cohort"], "trips_lt_5", "probability")
    return agg.join(auc, "cohort", "left").select(
        "cohort", "n", "positives", "log_loss", "auc", "mean_probability",
        (F.col("positives") / F.col("n")).alias("positive_rate"))


def classifier_quality_report(spark: SparkSession, data_dir: str, t: float = PRODUCTION_THRESHOLD) -> DataFrame:
    """Per cohort and class: support, precision, recall, F1 and the cohort's accuracy."""
    s = _labelled(spark, data_dir).withColumn("_p", M.apply_threshold(F.col("probability"), t))
    c = M.confusion_counts(s, ["cohort"], "trips_lt_5", "_p")
    rows = []
    for k in (0, 1):
        tp, fp, fn = ("tp", "fp", "fn") if k == 1 else ("tn", "fn", "fp")
        rows.append(F.struct(F.lit(k).alias("class"),
                             (F.col(tp) + F.col(fn)).alias("support"),
                             F.col(tp).alias("tp"), F.col(fp).alias("fp"), F.col(fn).alias("fn")))
    x = c.select("cohort", ((F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")))
                 .alias("accuracy"), F.inline(F.array(*rows)))
    tp, fp, fn = (F.col(k).cast("double") for k in ("tp", "fp", "fn"))
    prec, rec = F.try_divide(tp, tp + fp), F.try_divide(tp, tp + fn)
    x = x.select("*", prec.alias("precision"), rec.alias("recall"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    report = x.select("cohort", "class", "support", "tp", "fp", "fn", "precision", "recall",
                      f1.alias("f1"), "accuracy")
    return sinks.write_table(report, os.path.join(session.new_work_dir(spark, "classifier-quality"), "report"))


def _scores_and_baskets(spark, data_dir) -> DataFrame:
    t = Tables(spark, data_dir)
    s = clean.distinct_scores(t.model_scores)
    b = clean.latest_baskets(t.baskets, ["total_price", "total_nbr_of_items"])
    return s.join(b, "basket_id", "left")


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the logged spend prediction between cohorts, and its correlation
    with basket total and item count in each cohort."""
    x = _scores_and_baskets(spark, data_dir).filter(F.col("spend_predicted").isNotNull())
    nd = D.numeric_drift(x, "cohort", ["spend_predicted"]).select("ks", "wasserstein_norm")
    feats = ["total_price", "total_nbr_of_items"]
    r = x.groupBy("cohort").agg(*[stats.pair_r(F.col("spend_predicted"), F.col(f)).alias(f) for f in feats])
    r = r.select("cohort", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("r")) for f in feats])))
    first = nd.first()
    return r.select("cohort", "feature", "r", F.lit(first["ks"]).cast("double").alias("ks"),
                    F.lit(first["wasserstein_norm"]).cast("double").alias("wasserstein_norm"))


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend prediction errors per cohort overall, in the 5% most under- and
    over-predicted baskets, and in the rest, with basket feature means."""
    x = _scores_and_baskets(spark, data_dir).filter(
        F.col("spend_actual").isNotNull() & F.col("spend_predicted").isNotNull())
    x = x.withColumn("error", F.col("spend_predicted") - F.col("spend_actual").cast("double"))
    q = exact_quantiles(x, ["cohort"], "error", [0.05, 0.95])
    q = q.groupBy("cohort").agg(F.max(F.when(F.col("q") == 0.05, F.col("quantile"))).alias("q05"),
                                F.max(F.when(F.col("q") == 0.95, F.col("quantile"))).alias("q95"))
    x = x.join(q, "cohort", "left")
    e = F.col("error")
    under, over = e <= F.col("q05"), e >= F.col("q95")
    groups = F.array_compact(F.array(F.lit("all"), F.when(under, "under"), F.when(over, "over"),
                                     F.when(~under & ~over, "majority")))
    y = F.col("spend_actual").cast("double")
    g = x.select("*", F.explode(groups).alias("grp")).groupBy("cohort", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("mean_error"), F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(y != 0, F.abs(e) / F.abs(y))).alias("mape"),
        F.avg(F.col("total_price").cast("double")).alias("mean_total_price"),
        F.avg(F.col("total_nbr_of_items").cast("double")).alias("mean_items"))
    return g
