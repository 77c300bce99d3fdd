"""Quality of scored rows: thresholds, confusion counts, ROC, AUC, errors.

These take a scored table (label, score or prediction, group columns), not a
model, so they serve logged production scores and held-out test scores alike.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from ..sources import sinks
from .ordered import prefix_scan


def apply_threshold(prob, t: float):
    """1 when the probability is strictly above ``t``, else 0; null stays null."""
    return F.when(prob.isNotNull(), (prob > F.lit(t)).cast("int"))


def confusion_counts(df: DataFrame, group: list[str], label: str, pred: str) -> DataFrame:
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*group).agg(F.count_if((y == 0) & (p == 0)).alias("tn"),
                                  F.count_if((y == 0) & (p == 1)).alias("fp"),
                                  F.count_if((y == 1) & (p == 0)).alias("fn"),
                                  F.count_if((y == 1) & (p == 1)).alias("tp"))


def rates(counts: DataFrame, group: list[str], keep_counts: bool = False) -> DataFrame:
    """Accuracy, sensitivity, specificity and precision; null on zero division."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    kept = ["tn", "fp", "fn", "tp"] if keep_counts else []
    return counts.select(*group, *kept,
                         F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
                         F.try_divide(tp, tp + fn).alias("sensitivity"),
                         F.try_divide(tn, tn + fp).alias("specificity"),
                         F.try_divide(tp, tp + fp).alias("precision"))


def score_counts(df: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    """Label-1 and label-0 counts per group and distinct score."""
    y = F.col(label)
    return df.groupBy(*group, F.col(score).cast("double").alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))


def _descending_scan(df: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    counts = score_counts(df, group, label, score).withColumn("neg_score", -F.col("score"))
    return prefix_scan(counts, group, "neg_score", ["pos", "neg"])


def roc_curve(df: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    """False and true positive rates at every distinct score (score >= s), plus +inf."""
    scan = _descending_scan(df, group, label, score)
    pts = scan.select(*group, F.col("score").alias("threshold"),
                      F.try_divide(F.col("cum_neg").cast("double"), F.col("tot_neg").cast("double")).alias("fpr"),
                      F.try_divide(F.col("cum_pos").cast("double"), F.col("tot_pos").cast("double")).alias("tpr"))
    top = scan.select(*group, "tot_pos", "tot_neg").distinct().select(
        *group, F.lit(float("inf")).alias("threshold"),
        F.when(F.col("tot_neg") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("tot_pos") > 0, F.lit(0.0)).alias("tpr"))
    return pts.unionByName(top)


def roc_auc(df: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    """Area under the ROC curve: P(score of a label-1 row > a label-0 row), ties half."""
    scan = _descending_scan(df, group, label, score)
    above = F.col("cum_pos") - F.col("pos")
    part = F.col("neg").cast("double") * (above.cast("double") + F.col("pos").cast("double") / 2)
    agg = scan.groupBy(*group).agg(F.sum(part).alias("_u"), F.first("tot_pos").alias("_p"),
                                   F.first("tot_neg").alias("_n"))
    return agg.select(*group, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                     F.col("_u") / (F.col("_p").cast("double") * F.col("_n").cast("double"))).alias("auc"))


def precision_recall_table(df: DataFrame, group: list[str], label: str, score: str, percents: list[int]) -> DataFrame:
    """Precision and recall when the top ``percents`` of each group's rows by score are
    selected.  The threshold is the score of the last of them; all rows with that score count."""
    scan = _descending_scan(df, group, label, score)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    upto, n = tp + fp, F.col("tot_pos") + F.col("tot_neg")
    # A score answers those percentages whose last row (n * pct / 100, rounded up) has it.
    last = lambda pct: F.floor((n * pct + 99) / 100)
    pcts = F.filter(F.array(*[F.lit(p) for p in percents]),
                    lambda p: (last(p) > upto - F.col("pos") - F.col("neg")) & (last(p) <= upto))
    return scan.select(*group, F.explode(pcts).alias("top_pct"), F.col("score").alias("threshold"), upto.alias("selected"),
                       tp.alias("tp"), fp.alias("fp"), (tp / upto).alias("precision"),
                       F.try_divide(tp.cast("double"), F.col("tot_pos").cast("double")).alias("recall"))


def score_distribution(df: DataFrame, group: list[str], label: str, score: str, bins: int = 10) -> DataFrame:
    """Rows per group, label (0 and 1) and equal bin of scores in 0..1, empty bins
    included, and their share of the label's rows.  An edge belongs to the upper bin."""
    b = F.lit(1) + sum(((F.col(score) >= F.lit(i / bins)).cast("int") for i in range(1, bins)), F.lit(0))
    x = df.select(*group, F.col(label).alias("_y"), b.alias("_b"))
    counts = x.groupBy(*group).agg(*[F.count_if((F.col("_y") == y) & (F.col("_b") == i)).alias(f"_{y}_{i}")
                                     for y in (0, 1) for i in range(1, bins + 1)])
    total = {y: sum((F.col(f"_{y}_{i}") for i in range(1, bins + 1)), F.lit(0)).cast("double") for y in (0, 1)}
    return counts.select(*group, F.inline(F.array(*[
        F.struct(F.lit(y).alias("label"), F.lit(i).alias("bin"), F.col(f"_{y}_{i}").alias("count"),
                 F.try_divide(F.col(f"_{y}_{i}").cast("double"), total[y]).alias("share"))
        for y in (0, 1) for i in range(1, bins + 1)])))


def confusion_by_value_range(df: DataFrame, group: str, label: str, pred: str, numeric: list[str], text: list[str],
                             ranges: int = 6) -> DataFrame:
    """Confusion counts per group for each range of every numeric column and each value of every text column.

    A column is cut at the values of rank m * i / ``ranges`` (rounded up) of its m non-null values in
    all groups, so ranges hold about as many rows each; equal values stay together.  Null is a range of its own.
    """
    none = lambda kind: F.lit(None).cast(kind)
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), none("string").alias("name"))
             for c in numeric]
    cells += [F.struct(F.lit(c).alias("feature"), none("double").alias("value"), F.col(c).alias("name")) for c in text]
    long = df.select(group, label, pred, F.inline(F.array(*cells)))
    counts = confusion_counts(long, [group, "feature", "value", "name"], label, pred)
    counts = sinks.write_table(counts, sinks.join_path(session.new_work_dir(df.sparkSession, "value-counts"), "counts"))
    found = ["tn", "fp", "fn", "tp"]
    per_value = counts.filter("value is not null").groupBy("feature", "value").agg(
        F.sum(sum((F.col(c) for c in found), F.lit(0))).alias("n"))
    scan = prefix_scan(per_value, ["feature"], "value", ["n"])
    rank = lambda i: F.floor((F.col("tot_n") * i + ranges - 1) / ranges)
    hits = F.filter(F.array(*[F.lit(i) for i in range(1, ranges)]),
                    lambda i: (rank(i) > F.col("cum_n") - F.col("n")) & (rank(i) <= F.col("cum_n")))
    cuts = scan.select("feature", "value", F.explode(hits)).groupBy("feature").agg(F.collect_list("value").alias("cuts"))
    below = F.size(F.filter("cuts", lambda c: c < F.col("value"))).cast("string")
    placed = counts.join(cuts, "feature", "left").withColumn(
        "bin", F.coalesce("name", F.when(F.col("value").isNotNull(), below)))
    return placed.groupBy(group, "feature", "bin").agg(F.min("value").alias("lower"), F.max("value").alias("upper"),
                                                       *[F.sum(c).alias(c) for c in found])


def threshold_sweep(df: DataFrame, group: list[str], label: str, score: str, thresholds) -> DataFrame:
    """Sensitivity and specificity at each threshold (prediction = score > t)."""
    ts = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    x = df.select(*group, F.col(label).alias("_y"), F.col(score).alias("_s"), ts)
    pred = (F.col("_s") > F.col("threshold")).cast("int")
    c = confusion_counts(x.withColumn("_p", pred), [*group, "threshold"], "_y", "_p")
    tn, fp, fn, tp = (F.col(k).cast("double") for k in ("tn", "fp", "fn", "tp"))
    return c.select(*group, "threshold", F.try_divide(tp, tp + fn).alias("sensitivity"),
                    F.try_divide(tn, tn + fp).alias("specificity"))


def regression_errors(df: DataFrame, group: list[str], y: str, p: str) -> DataFrame:
    """n, MSE, RMSE, MAE, R-squared and explained variance (population variances)."""
    yy, pp = F.col(y).cast("double"), F.col(p).cast("double")
    e = yy - pp
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"),
                                 F.avg(F.abs(e)).alias("mae"), F.var_pop(yy).alias("_vy"),
                                 F.var_pop(e).alias("_ve"))
    return agg.select(*group, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("_vy") > 0, 1 - F.col("mse") / F.col("_vy")).alias("r2"),
                      F.when(F.col("_vy") > 0, 1 - F.col("_ve") / F.col("_vy")).alias("explained_variance"))


def log_loss(y, q, eps: float = 1e-15):
    qc = F.least(F.greatest(q, F.lit(eps)), F.lit(1 - eps))
    return -(y * F.log(qc) + (1 - y) * F.log(1 - qc))


def js_distance_expr(shares_a: list, shares_b: list):
    """Jensen-Shannon distance (natural log) of two share columns lists."""
    terms = []
    for a, b in zip(shares_a, shares_b):
        m = (a + b) / 2
        terms.append(F.when(a > 0, a * F.log(a / m)).otherwise(F.lit(0.0)) / 2
                     + F.when(b > 0, b * F.log(b / m)).otherwise(F.lit(0.0)) / 2)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.sqrt(F.greatest(total, F.lit(0.0)))


CHI2_Z95 = 1.6448536269514722  # standard normal 95% point, for Wilson-Hilferty


def chi2_critical(dof: int | float) -> float:
    """Wilson-Hilferty approximation of the 95% chi-square critical value."""
    k = float(dof)
    if k <= 0:
        return float("nan")
    return k * (1 - 2 / (9 * k) + CHI2_Z95 * math.sqrt(2 / (9 * k))) ** 3
