"""Model training, evaluation and scoring jobs.

Classifier rows are the wide trip features split by household-week groups;
the encoder chain, class balancing and every model are fitted on the
training side only.  Trained models are saved under the session's work
folder, keyed by the input data, so scoring jobs load them instead of
refitting.
"""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from . import store
from ..operators import boosting as B
from ..operators import encoders as E
from ..operators import metrics as M
from ..operators import models as ML
from ..operators import neighbours as N
from ..operators import sampling as S
from ..operators import searches as X
from ..sources.tables import Tables
from .encoding import CLASSIFIER_FEATURES, LABEL, encoder_chain
from .features import saved_features
from .sampling import SPLIT_KEYS, SPLIT_SEED, TEST_SHARE
from .selection import select_percentile

PRODUCTION_THRESHOLD = 0.14
# Folds are fitted from this many driver threads at once; each fit is a
# series of distributed jobs, so they interleave on the cluster.
FOLD_PARALLELISM = 4
SPEND_TARGET = "total_price"


# --- shared data -----------------------------------------------------------------------

def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide trip features with a repeatable household-week train/test side."""
    feats = saved_features(spark, data_dir)
    return S.split_sides(feats, SPLIT_KEYS, TEST_SHARE, SPLIT_SEED)


def encoded_sides(spark: SparkSession, data_dir: str):
    """(chain, encoded training rows, encoded test rows); the chain sees training rows only."""
    side = lambda rows, name: rows.filter(F.col("side") == name)
    chain = store.stage(spark, data_dir, "trip-encoders", lambda: encoder_chain().fit(side(split_features(spark, data_dir), "train")), PipelineModel.load)
    cols = ["receipt_id", "household_id", "week", LABEL, *CLASSIFIER_FEATURES]
    rows = store.table(spark, data_dir, "encoded-trips", lambda: chain.transform(split_features(spark, data_dir)).select("side", *cols))
    return chain, side(rows, "train").select(*cols), side(rows, "test").select(*cols)


def balanced_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded training trips plus synthetic minority rows that balance the labels."""
    def build() -> DataFrame:
        _, train, _ = encoded_sides(spark, data_dir)
        return N.smote(train, "receipt_id", CLASSIFIER_FEATURES, LABEL, k=5, seed=SPLIT_SEED)

    return store.table(spark, data_dir, "balanced-trips", build)


def _scored(df: DataFrame, model: B.BoostedTrees, threshold: float) -> DataFrame:
    out = model.predict(df.withColumn(LABEL, F.col(LABEL).cast("int")), ["receipt_id", LABEL], "probability")
    return out.withColumn("prediction", M.apply_threshold(F.col("probability"), threshold))


# --- the production trip classifier -------------------------------------------------------

#: The settings of the deployed trip classifier.
TRIP_TREES = B.Settings(trees=500, rate=0.05, depth=8)
#: The settings of the deployed spend regressor.
SPEND_TREES = B.Settings(trees=500, rate=0.1, depth=4)
GRADIENT_TREES = B.Settings(trees=600, rate=0.1, depth=3)


def fitted_trip_classifier(spark: SparkSession, data_dir: str, settings: B.Settings = TRIP_TREES):
    """(encoder chain, boosted classifier, test rows) — loaded if already trained on this data."""
    def build(folder: str) -> None:
        chain, _, _ = encoded_sides(spark, data_dir)
        chain.write().save(os.path.join(folder, "encoders"))
        B.fit(balanced_trips(spark, data_dir), CLASSIFIER_FEATURES, LABEL, settings, binary=True).save(spark, os.path.join(folder, "classifier"))

    folder = store.parts(spark, data_dir, "trip-classifier", build, astuple(settings))
    _, _, test = encoded_sides(spark, data_dir)
    return PipelineModel.load(os.path.join(folder, "encoders")), B.BoostedTrees.load(spark, os.path.join(folder, "classifier")), test


def train_trip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, encode, balance and fit boosted trees; score the held-out trips at 0.14."""
    chain, gbt, test = fitted_trip_classifier(spark, data_dir)
    scored = _scored(test, gbt, PRODUCTION_THRESHOLD)
    report = M.rates(M.confusion_counts(scored, [], LABEL, "prediction"), [], keep_counts=True)
    report.write.parquet(session.new_work_dir(spark, "trip-classifier-test-metrics"))
    return scored


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production boosted classifier (500 trees, rate 0.05, depth 8, SMOTE-balanced), threshold 0.5."""
    _, gbt, test = fitted_trip_classifier(spark, data_dir)
    return _scored(test, gbt, 0.5)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training trips, encoded, plus synthetic minority rows that balance the labels."""
    return balanced_trips(spark, data_dir)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized impurity importances of the 28 encoded inputs, ranked."""
    _, gbt, _ = fitted_trip_classifier(spark, data_dir)
    imp = gbt.importances.tolist()
    rows = sorted(zip(CLASSIFIER_FEATURES, imp), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(c, float(v), i + 1) for i, (c, v) in enumerate(rows)],
                                 "column string, importance double, rank int")


def fitted_selected_classifier(spark: SparkSession, data_dir: str) -> B.BoostedTrees:
    """The trip classifier refitted on the inputs whose importance is at least the mean."""
    def build(folder: str) -> None:
        _, whole, _ = fitted_trip_classifier(spark, data_dir)
        keep = [c for c, v in zip(CLASSIFIER_FEATURES, whole.importances) if v >= whole.importances.mean()]
        B.fit(balanced_trips(spark, data_dir), keep, LABEL, TRIP_TREES, binary=True).save(spark, os.path.join(folder, "classifier"))

    return B.BoostedTrees.load(spark, os.path.join(store.parts(spark, data_dir, "selected-classifier", build), "classifier"))


def select_from_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on features with importance at least the mean; score held-out trips at 0.14."""
    model = fitted_selected_classifier(spark, data_dir)
    _, _, test = encoded_sides(spark, data_dir)
    return _scored(test, model, PRODUCTION_THRESHOLD)


STAGES = [(1, "unbalanced", 0.5), (2, "balanced", 0.5), (3, "selected", 0.5), (4, "tuned", PRODUCTION_THRESHOLD)]


def classifier_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the trip classifier improves, stage by stage, on the same held-out trips: fitted on
    the training trips as they are, on balanced ones, on selected inputs, and with the
    production threshold."""
    _, train, test = encoded_sides(spark, data_dir)
    plain = B.fit(train, CLASSIFIER_FEATURES, LABEL, B.Settings(trees=100, rate=0.1, depth=4), binary=True)
    _, balanced, _ = fitted_trip_classifier(spark, data_dir)
    selected = fitted_selected_classifier(spark, data_dir)
    scored = [_scored(test, model, threshold).select(F.lit(stage).alias("stage"), F.lit(name).alias("name"), F.lit(len(model.columns)).alias("n_features"), LABEL, "prediction")
              for (stage, name, threshold), model in zip(STAGES, (plain, balanced, selected, selected))]
    keys = ["stage", "name", "n_features"]
    table = M.rates(M.confusion_counts(reduce(DataFrame.unionByName, scored), keys, LABEL, "prediction"), keys, keep_counts=True)
    before = F.lag("sensitivity").over(Window.orderBy("stage"))  # four rows
    return table.select(*keys, *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")], "accuracy", "sensitivity", "specificity", "precision",
                        F.when(before != 0, (F.col("sensitivity") - before) / before).alias("sensitivity_change"))


# --- other classifier families ----------------------------------------------------------------

def _cv_fit(estimator_grid, train: DataFrame, folds: int = 5, metric=None):
    """Chooses a setting by k-fold cross-validation on household-week folds.

    ``estimator_grid`` is a list of (params, estimator); ``metric`` scores a
    prediction frame (higher is better).  Returns (best params, mean score, model refitted on all rows).
    """
    train = train.withColumn("_fold", S.fold_of(SPLIT_KEYS, folds)).persist()
    best = None
    for params, est in estimator_grid:
        def one(f, est=est):
            fit_rows = train.filter(F.col("_fold") != f)
            hold = train.filter(F.col("_fold") == f)
            return metric(est.fit(fit_rows).transform(hold))
        with ThreadPoolExecutor(FOLD_PARALLELISM) as pool:
            scores = list(pool.map(one, range(folds)))
        mean = sum(scores) / len(scores)
        if best is None or mean > best[1]:
            best = (params, mean, est)
    model = best[2].fit(train)
    train.unpersist()
    return best[0], best[1], model


def _accuracy(df: DataFrame) -> float:
    return df.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).first()[0]


FOLDS = 5
LOGISTIC_GRID = [(p, 10.0 ** e) for p in ("l1", "l2", "elasticnet") for e in range(-4, 5)]
FOREST_GRID = list(range(100, 1300, 100))
SMOOTHINGS = [10.0 ** (-9 * i / 99) for i in range(100)]
SVM_GRID = [(d, c) for d in (1, 2, 3) for c in (0.1, 1.0, 10.0, 100.0, 1000.0)]
LASSO_SHARE = {"l2": 0.0, "l1": 1.0, "elasticnet": 0.5}


@dataclass(frozen=True)
class Found:
    """The setting that a search chose, its mean score over the folds, and its model of all rows."""
    params: tuple
    score: float
    model: object


def _best(settings: list, scores: list[float], models: list) -> Found:
    i = max(range(len(scores)), key=scores.__getitem__)
    return Found(settings[i], scores[i], models[i])


def search_logistic(train: DataFrame, grid=LOGISTIC_GRID) -> Found:
    """The most accurate penalty and inverse strength C, over household-week folds."""
    n = train.count()
    penalties = [X.Penalty(p, 1 / (c * n), LASSO_SHARE[p]) for p, c in grid]
    return _best(grid, *X.search_margins(train, CLASSIFIER_FEATURES, LABEL, S.fold_of(SPLIT_KEYS, FOLDS), FOLDS, penalties))


def search_svm(train: DataFrame, grid=SVM_GRID) -> Found:
    """The most accurate degree and inverse strength C of a support vector classifier."""
    n, found = train.count(), []
    for degree in sorted({d for d, _ in grid}):
        own = [(d, c) for d, c in grid if d == degree]
        found.append(_best(own, *X.search_margins(train, CLASSIFIER_FEATURES, LABEL, S.fold_of(SPLIT_KEYS, FOLDS), FOLDS, [X.Penalty("l2", 1 / (c * n)) for _, c in own],
                                                  "hinge", degree, passes=300 if degree == 1 else 40)))
    return max(found, key=lambda f: f.score)


def search_bayes(train: DataFrame, smoothings=SMOOTHINGS) -> Found:
    """The most accurate variance smoothing of Gaussian naive Bayes."""
    return _best([(s,) for s in smoothings], *X.search_bayes(train, CLASSIFIER_FEATURES, LABEL, S.fold_of(SPLIT_KEYS, FOLDS), FOLDS, smoothings))


def search_forest(train: DataFrame, columns: list[str], label: str, sizes: list[int], binary: bool) -> Found:
    """The best number of trees.  One forest a fold answers for all sizes, as a smaller one is its beginning."""
    settings = B.Settings(trees=max(sizes), depth=8, columns=max(1, round(len(columns) ** 0.5 if binary else len(columns) / 3)), forest=True)
    rows = train.withColumn("_fold", S.fold_of(SPLIT_KEYS, FOLDS)).persist()

    def one(fold: int) -> list[float]:
        model = B.fit(rows.filter(F.col("_fold") != fold), columns, label, settings, binary)
        return [hits if binary else -error for hits, error in model.scores_after(rows.filter(F.col("_fold") == fold), label, sizes)]

    with ThreadPoolExecutor(FOLD_PARALLELISM) as pool:
        whole = pool.submit(B.fit, rows, columns, label, settings, binary)
        scores = [sum(s) / FOLDS for s in zip(*pool.map(one, range(FOLDS)))]
        whole = whole.result()
    rows.unpersist()
    return _best([(s,) for s in sizes], scores, [whole.first(s) for s in sizes])


def _searched_classifier(spark: SparkSession, data_dir: str, search) -> DataFrame:
    _, train, test = encoded_sides(spark, data_dir)
    return _answers(search(train).model, test)


def _answers(model, test: DataFrame) -> DataFrame:
    rows = test.withColumn(LABEL, F.col(LABEL).cast("int"))
    scored = model.predict(rows, ["receipt_id", LABEL], "probability", *([] if isinstance(model, B.BoostedTrees) else [True]))
    return scored.withColumn("prediction", M.apply_threshold(F.col("probability"), 0.5))


def logistic_classifier(spark: SparkSession, data_dir: str, grid=LOGISTIC_GRID) -> DataFrame:
    """Logistic regression with L1, L2 or elastic-net penalty, C chosen by 5-fold CV."""
    return _searched_classifier(spark, data_dir, lambda train: search_logistic(train, grid))


def forest_classifier(spark: SparkSession, data_dir: str, grid=FOREST_GRID) -> DataFrame:
    """Random forest, number of trees chosen by 5-fold CV."""
    return _searched_classifier(spark, data_dir, lambda train: search_forest(train, CLASSIFIER_FEATURES, LABEL, grid, binary=True))


def bayes_classifier(spark: SparkSession, data_dir: str, smoothings=SMOOTHINGS) -> DataFrame:
    """Gaussian naive Bayes, variance smoothing chosen by 5-fold CV."""
    return _searched_classifier(spark, data_dir, lambda train: search_bayes(train, smoothings))


def svm_classifier(spark: SparkSession, data_dir: str, grid=SVM_GRID) -> DataFrame:
    """Support vector classifier on the inputs or their products up to degree three, chosen by 5-fold CV."""
    return _searched_classifier(spark, data_dir, lambda train: search_svm(train, grid))


def knn_predict(spark: SparkSession, data_dir: str, k: int = 5, p: int = 2) -> DataFrame:
    """Each test trip takes the share of label 1 among its k nearest training trips."""
    _, train, test = encoded_sides(spark, data_dir)
    nb = N.nearest(test, train, "receipt_id", CLASSIFIER_FEATURES, k=k, p=p, exclude_self=False)
    labels = train.select(F.col("receipt_id").alias("neighbour_id"), F.col(LABEL).alias("_y"))
    votes = nb.join(labels, "neighbour_id").groupBy("query_id").agg(F.avg("_y").alias("probability"))
    out = test.select("receipt_id", F.col(LABEL).cast("int").alias(LABEL)).join(
        votes.withColumnRenamed("query_id", "receipt_id"), "receipt_id", "left")
    return out.withColumn("prediction", M.apply_threshold(F.col("probability"), 0.5))


# --- spend regressors ----------------------------------------------------------------------------

def spend_inputs(spark: SparkSession, data_dir: str, pct: int = 30) -> list[str]:
    """The best ``pct``% of candidate inputs by binned mutual information with spend."""
    from .selection import mutual_information_table
    scores = mutual_information_table(spark, data_dir)
    sel = select_percentile(scores, scores.count(), (pct,))
    return [r["column"] for r in sel.orderBy("rank").collect()]


def scaled_spend_sides(spark: SparkSession, data_dir: str, inputs=None):
    """(scaler, inputs, scaled training rows, scaled test rows) with a 'features' vector and 'y'."""
    inputs = inputs or spend_inputs(spark, data_dir)
    rows = split_features(spark, data_dir)
    train = rows.filter(F.col("side") == "train")
    test = rows.filter(F.col("side") == "test")
    scaler = E.StandardScaler(inputCols=[*inputs, SPEND_TARGET],
                              outputCols=[*[f"z_{c}" for c in inputs], "y"]).fit(train)
    zcols = [f"z_{c}" for c in inputs]
    def prep(df):
        return ML.assemble(scaler.transform(df), zcols).select(
            "receipt_id", "household_id", "week", F.col(SPEND_TARGET).cast("double").alias("target"), "y", ML.FEATURES, *zcols)
    return scaler, inputs, prep(train).persist(), prep(test)


def _neg_mse(df: DataFrame) -> float:
    return -df.agg(F.avg((F.col("y") - F.col("prediction")) ** 2)).first()[0]


def _money(scaler, df: DataFrame, pred: str = "prediction") -> DataFrame:
    mean, sd = scaler.stats(SPEND_TARGET)
    return df.select("receipt_id", "target", (F.col(pred) * F.lit(sd) + F.lit(mean)).alias("prediction"))


def _regressor_job(spark, data_dir, grid):
    """``grid`` maps the number of training rows to the settings to search."""
    scaler, _, train, test = scaled_spend_sides(spark, data_dir)
    _, _, model = _cv_fit(grid(train.count()), train, metric=_neg_mse)
    return _money(scaler, model.transform(test))


LINEAR_GRID = ([("none", 0.0, 0.0)] + [("ridge", 10.0 ** e, 0.0) for e in range(-5, 3)]
               + [("lasso", a, 1.0) for a in (0.02, 0.024, 0.025, 0.03)]
               + [("elasticnet", 10.0 ** e, r) for e in range(-5, 3) for r in (0.05, 0.1, 0.15, 0.25, 0.5, 0.6)])


def search_linear(train: DataFrame, inputs: list[str], grid=LINEAR_GRID) -> Found:
    """The penalty with the least squared error over household-week folds; the score is its negative."""
    n = train.count()
    penalties = [X.Penalty(name, a / n if name == "ridge" else a, share) for name, a, share in grid]
    errors, models = X.search_squares(train, [f"z_{c}" for c in inputs], "y", S.fold_of(SPLIT_KEYS, FOLDS), FOLDS, penalties)
    return _best(grid, [-e for e in errors], models)


def linear_regressor(spark: SparkSession, data_dir: str, grid=LINEAR_GRID, huber: bool = True) -> DataFrame:
    """Least squares, ridge, lasso, elastic net or Huber loss, chosen by 5-fold CV."""
    scaler, inputs, train, test = scaled_spend_sides(spark, data_dir)
    found = search_linear(train, inputs, grid)
    if huber:
        _, score, model = _cv_fit([(("huber",), ML.linear_regressor("y", 0.0, 0.0, "huber"))], train, metric=_neg_mse)
        if score > found.score:
            return _money(scaler, model.transform(test))
    return _money(scaler, found.model.predict(test, ["receipt_id", "target"], "prediction", False))


def forest_regressor(spark: SparkSession, data_dir: str, grid=(100, 300, 600)) -> DataFrame:
    """Random forest regression (variance splits), trees chosen by 5-fold CV."""
    scaler, inputs, train, test = scaled_spend_sides(spark, data_dir)
    found = search_forest(train, [f"z_{c}" for c in inputs], "y", list(grid), binary=False)
    return _money(scaler, found.model.predict(test, ["receipt_id", "target"]))


def _boosted(inputs: list[str], settings: B.Settings) -> B.Booster:
    return B.Booster([f"z_{c}" for c in inputs], "y", settings)


def saved_spend_regressor(spark: SparkSession, data_dir: str):
    """(scaler, inputs, model) of the production boosted spend regressor, fitted if there is none."""
    def build(folder: str) -> None:
        scaler, inputs, train, _ = scaled_spend_sides(spark, data_dir)
        scaler.write().save(os.path.join(folder, "scaler"))
        spark.createDataFrame([(inputs,)], "columns array<string>").write.parquet(os.path.join(folder, "inputs"))
        _boosted(inputs, SPEND_TREES).fit(train).model.save(spark, os.path.join(folder, "model"))

    folder = store.parts(spark, data_dir, "spend-regressor", build)
    return (E.ScaleModel.load(os.path.join(folder, "scaler")), spark.read.parquet(os.path.join(folder, "inputs")).first()["columns"],
            B.BoostedTrees.load(spark, os.path.join(folder, "model")))


def fitted_spend_regressor(spark: SparkSession, data_dir: str):
    """(scaler, inputs, model, training rows, test rows) of the production spend regressor."""
    scaler, inputs, model = saved_spend_regressor(spark, data_dir)
    _, _, train, test = scaled_spend_sides(spark, data_dir, inputs)
    return scaler, inputs, model, train, test


def boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (500, rate 0.1, depth 4, squared loss) on standardized spend."""
    scaler, _, model, _, test = fitted_spend_regressor(spark, data_dir)
    return _money(scaler, model.predict(test, ["receipt_id", "target"]))


def train_spend_regressor(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Select inputs, split, standardize, fit boosted trees; predict held-out spend and
    record a 10-fold cross-validated RMSE of the training rows."""
    scaler, inputs, model, train, test = fitted_spend_regressor(spark, data_dir)
    out = _money(scaler, model.predict(test, ["receipt_id", "target"]))
    cv = cross_validated_rmse(train, {"boosted_regressor": lambda: _boosted(inputs, SPEND_TREES)}, folds)
    run_dir = session.new_work_dir(spark, "spend-regressor-metrics")
    cv.write.parquet(os.path.join(run_dir, "cross_validation"))
    M.regression_errors(out.withColumn("_all", F.lit(1)), ["_all"], "target", "prediction").drop("_all") \
        .write.parquet(os.path.join(run_dir, "test"))
    return out


def knn_regressor(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Held-out spend as the mean of the k nearest training trips' spend, nearer trips weighing more."""
    _, inputs, train, test = scaled_spend_sides(spark, data_dir)
    near = N.nearest(test, train, "receipt_id", [f"z_{c}" for c in inputs], k=k, exclude_self=False)
    found = N.weighted_mean(near, train.filter("target is not null"), "receipt_id", "target", "prediction").withColumnRenamed("query_id", "receipt_id")
    return test.select("receipt_id", "target").join(found, "receipt_id", "left")


def polynomial_regressor(spark: SparkSession, data_dir: str, grid=((1, 1e-5), (1, 1.0), (2, 1e-5), (2, 1.0),
                                                                      (3, 1.0))) -> DataFrame:
    """Ridge on polynomial products of the inputs up to degree three, chosen by 5-fold CV."""
    from pyspark.ml import Pipeline
    return _regressor_job(spark, data_dir, lambda n: [
        ((d, a), Pipeline(stages=[ML.polynomial(d), ML.ridge_regressor("y", a, n, features="poly")])) for d, a in grid])


def adaboost_fit(train: DataFrame, rounds: int = 100, rate: float = 0.5, loss: str = "linear", depth: int = 3,
                 seed: int = 44):
    """Drucker's AdaBoost.R2: reweight rows by their loss each round.

    Returns a list of (tree, weight).  Row weights live in the DataFrame;
    lineage is cut every 10 rounds with a checkpoint.
    """
    df = train.withColumn("_w", F.lit(1.0))
    trees = []
    for i in range(rounds):
        tree = ML.tree_regressor("y", depth, "_w", seed + i).fit(df)
        pred = tree.transform(df).withColumn("_e", F.abs(F.col("y") - F.col("prediction")))
        top = pred.agg(F.max("_e").alias("m"), F.sum("_w").alias("w")).first()
        if not top["m"]:
            trees.append((tree, 1.0))
            break
        lo = F.col("_e") / F.lit(top["m"])
        lo = lo * lo if loss == "square" else lo
        avg_loss = pred.agg(F.sum(F.col("_w") * lo) / F.lit(top["w"])).first()[0]
        if avg_loss >= 0.5:
            if not trees:
                trees.append((tree, 1.0))
            break
        beta = avg_loss / (1 - avg_loss)
        trees.append((tree, rate * float(-__import__("math").log(max(beta, 1e-300)))))
        df = pred.select(*train.columns, (F.col("_w") * F.pow(F.lit(beta), (1 - lo) * rate)).alias("_w"))
        if (i + 1) % 10 == 0:
            df = df.checkpoint(eager=True)
    return trees


def adaboost_predict(trees, df: DataFrame) -> DataFrame:
    """Weighted median of the rounds' predictions."""
    out = df
    for i, (tree, _) in enumerate(trees):
        out = tree.setPredictionCol(f"_p{i}").transform(out)
    pairs = F.array_sort(F.array(*[F.struct(F.col(f"_p{i}").alias("p"), F.lit(w).alias("w"))
                                   for i, (_, w) in enumerate(trees)]))
    half = sum(w for _, w in trees) / 2
    cum = F.aggregate(pairs, F.struct(F.lit(0.0).alias("acc"), F.lit(None).cast("double").alias("med")),
                      lambda s, x: F.struct((s["acc"] + x["w"]).alias("acc"),
                                            F.when(s["med"].isNull() & (s["acc"] + x["w"] >= F.lit(half)), x["p"])
                                             .otherwise(s["med"]).alias("med")))
    return out.withColumn("prediction", cum["med"]).drop(*[f"_p{i}" for i in range(len(trees))])


def adaboost_regressor(spark: SparkSession, data_dir: str, rounds: int = 100, rate: float = 0.5,
                       loss: str = "linear") -> DataFrame:
    """Boosted regression trees that reweight rows by error; weighted-median prediction."""
    session.work_root(spark)
    scaler, _, train, test = scaled_spend_sides(spark, data_dir)
    trees = adaboost_fit(train, rounds, rate, loss)
    return _money(scaler, adaboost_predict(trees, test))


def voting_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of a random forest, gradient boosting, cubic ridge and boosted trees."""
    from pyspark.ml import Pipeline
    scaler, inputs, train, test = scaled_spend_sides(spark, data_dir)
    root = int(len(inputs) ** 0.5)
    members = {
        "forest": ML.forest_regressor("y", 100),
        "cubic_ridge": Pipeline(stages=[ML.polynomial(3), ML.ridge_regressor("y", 1.0, train.count(), features="poly")]),
        # Last, as these drop the vectors that the others read.
        "gradient": _boosted(inputs, replace(GRADIENT_TREES, columns=root)),
        "boosted": _boosted(inputs, SPEND_TREES),
    }
    out = test
    for name, est in members.items():
        out = est.fit(train).transform(out).withColumnRenamed("prediction", f"p_{name}")
        out = out.drop("poly")
    mean = sum(F.col(f"p_{n}") for n in members) / len(members)
    return _money(scaler, out.withColumn("prediction", mean))


def cross_validated_rmse(train: DataFrame, makers: dict, folds: int = 10) -> DataFrame:
    """Per model: fold count, mean and population deviation of per-fold RMSE (standardized target)."""
    rows = train.withColumn("_fold", S.fold_of(["receipt_id"], folds, seed=5)).persist()
    out = []
    for name, make in makers.items():
        def one(f, make=make):
            m = make().fit(rows.filter(F.col("_fold") != f))
            return ML.rmse(m.transform(rows.filter(F.col("_fold") == f)), "y")
        with ThreadPoolExecutor(FOLD_PARALLELISM) as pool:
            scores = list(pool.map(one, range(folds)))
        mean = sum(scores) / folds
        sd = (sum((s - mean) ** 2 for s in scores) / folds) ** 0.5
        out.append((name, folds, mean, sd))
    rows.unpersist()
    return train.sparkSession.createDataFrame(out, "model string, folds int, mean_rmse double, std_rmse double")


def cross_validate_rmse(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Ten-fold cross-validated RMSE of the boosted, forest and gradient-boosting spend models."""
    _, inputs, train, _ = scaled_spend_sides(spark, data_dir)
    makers = {"boosted_regressor": lambda: _boosted(inputs, SPEND_TREES),
              "forest_regressor": lambda: ML.forest_regressor("y", 100),
              "gradient_boosting": lambda: _boosted(inputs, GRADIENT_TREES)}
    return cross_validated_rmse(train, makers, folds)


# --- scoring -----------------------------------------------------------------------------------

def score_baskets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Planned baskets scored by the saved encoder chain and trip classifier (written as a table)."""
    from ..sources import sinks
    from .baskets import basket_features_frame
    chain, gbt, _ = fitted_trip_classifier(spark, data_dir)
    feats = basket_features_frame(Tables(spark, data_dir))
    out = gbt.predict(chain.transform(feats), ["basket_id", "household_id"], "probability")
    out = out.withColumn("prediction", M.apply_threshold(F.col("probability"), PRODUCTION_THRESHOLD))
    path = os.path.join(out_dir or session.new_work_dir(spark, "basket-scores"), "scores")
    return sinks.write_table(out, path, resume=False)


def explain_basket_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the 28 features adds to a planned basket's log-odds of a week with fewer than
    5 trips, against the most common encoded values of the training trips; nothing is fitted."""
    from ..operators import explain
    from .baskets import basket_features_frame
    chain, gbt, _ = fitted_trip_classifier(spark, data_dir)
    _, train, _ = encoded_sides(spark, data_dir)
    baskets = chain.transform(basket_features_frame(Tables(spark, data_dir)))
    return explain.explained(gbt, baskets, "basket_id", explain.typical_values(train, CLASSIFIER_FEATURES))


def scoring_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every past trip scored as a planned basket on its day by the saved classifier, with the
    28 features as they were known then; quality per side of the split is written beside it."""
    from ..sources import sinks
    from .baskets import replayed_trips
    chain, gbt, _ = fitted_trip_classifier(spark, data_dir)
    rows = S.split_sides(replayed_trips(Tables(spark, data_dir)), SPLIT_KEYS, TEST_SHARE, SPLIT_SEED)
    # The chain encodes the features in place; these copies stay as they are.
    rows = rows.withColumns({f"_own_{c}": F.col(c) for c in CLASSIFIER_FEATURES})
    scored = gbt.predict(chain.transform(rows), ["receipt_id", "household_id", "side", *[f"_own_{c}" for c in CLASSIFIER_FEATURES], LABEL], "probability")
    scored = scored.select("receipt_id", "household_id", "side", *[F.col(f"_own_{c}").alias(c) for c in CLASSIFIER_FEATURES], LABEL, "probability",
                           M.apply_threshold(F.col("probability"), PRODUCTION_THRESHOLD).alias("prediction"))
    folder = out_dir or session.new_work_dir(spark, "scoring-backtest")
    table = sinks.write_table(scored, os.path.join(folder, "scores"), resume=False)
    quality = M.rates(M.confusion_counts(table, ["side"], LABEL, "prediction"), ["side"]).join(M.roc_auc(table, ["side"], LABEL, "probability"), "side")
    sinks.write_table(quality, os.path.join(folder, "quality"), resume=False)
    return table


def estimate_basket_spend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each planned shopping list will cost, in money, by the saved spend regressor and its scaler."""
    from ..sources import sinks
    from .baskets import wide_baskets
    scaler, _, model = saved_spend_regressor(spark, data_dir)
    rows = wide_baskets(Tables(spark, data_dir)).withColumn("_own_price", F.col("total_price"))
    mean, sd = scaler.stats(SPEND_TARGET)
    found = model.predict(scaler.transform(rows), ["basket_id", "household_id", "_own_price"], "_z")
    out = found.select("basket_id", "household_id", F.col("_own_price").alias("total_price"), (F.col("_z") * sd + mean).alias("spend_estimate"))
    return sinks.write_table(out, os.path.join(out_dir or session.new_work_dir(spark, "basket-spend"), "estimates"), resume=False)


CLASS_LEAKS = ("nbr_trips_per_wk", LABEL)
SPEND_LEAKS = (SPEND_TARGET, "total_exp_wk_perc")


def fitted_class_and_spend(spark: SparkSession, data_dir: str, trees: int = 100):
    """(scaler, class inputs, spend inputs, forest classifier, forest regressor), saved and reused."""
    from pyspark.ml.classification import RandomForestClassificationModel
    from pyspark.ml.regression import RandomForestRegressionModel
    from .reports import numeric_feature_columns
    rows = split_features(spark, data_dir)
    numeric = numeric_feature_columns(rows)
    class_in = [c for c in numeric if c not in CLASS_LEAKS]
    spend_in = [c for c in numeric if c not in SPEND_LEAKS and c != LABEL]
    scaled = sorted(set(class_in) | set(spend_in) | {SPEND_TARGET})

    def build(folder: str) -> None:
        train = rows.filter(F.col("side") == "train")
        scaler = E.StandardScaler(inputCols=scaled, outputCols=[f"z_{c}" for c in scaled]).fit(train)
        z = scaler.transform(train).persist()
        fitted = {"scaler": scaler, "classifier": ML.forest_classifier(LABEL, trees).fit(ML.assemble(z, [f"z_{c}" for c in class_in])),
                  "regressor": ML.forest_regressor(f"z_{SPEND_TARGET}", trees).fit(ML.assemble(z, [f"z_{c}" for c in spend_in]))}
        z.unpersist()
        for name, model in fitted.items():
            model.write().save(os.path.join(folder, name))

    folder = store.parts(spark, data_dir, "class-and-spend", build, [trees])
    kinds = {"scaler": E.ScaleModel, "classifier": RandomForestClassificationModel, "regressor": RandomForestRegressionModel}
    scaler, clf, reg = (kind.load(os.path.join(folder, name)) for name, kind in kinds.items())
    return scaler, class_in, spend_in, clf, reg


def with_class_and_spend(models: tuple, rows: DataFrame) -> DataFrame:
    """``rows`` with their predicted trip class, scaled spend and spend in money.

    ``models`` are those of ``fitted_class_and_spend``; ``rows`` have the columns of the wide trip table.
    """
    scaler, class_in, spend_in, clf, reg = models
    c = clf.transform(ML.assemble(scaler.transform(rows), [f"z_{x}" for x in class_in])).select(
        *rows.columns, F.col("prediction").cast("int").alias("classifier"), *[f"z_{x}" for x in spend_in])
    r = reg.transform(ML.assemble(c, [f"z_{x}" for x in spend_in]))
    mean, sd = scaler.stats(SPEND_TARGET)
    return r.select(*rows.columns, "classifier", F.col("prediction").alias("regressor"),
                    (F.col("prediction") * F.lit(sd) + F.lit(mean)).alias("regressor_transform"))


def score_class_and_spend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every trip scored by the saved forest classifier and spend regressor, with spend in money."""
    from ..sources import sinks
    scored = with_class_and_spend(fitted_class_and_spend(spark, data_dir), saved_features(spark, data_dir))
    out = scored.select("receipt_id", "classifier", "regressor", "regressor_transform")
    path = os.path.join(out_dir or session.new_work_dir(spark, "class-and-spend"), "scores")
    return sinks.write_table(out, path, resume=False)


# --- grid search leaderboard ---------------------------------------------------------------------

class _NeighbourVote:
    """k-nearest-neighbour vote (classification) or mean (regression) as a fit/transform pair."""

    def __init__(self, label: str, cols_vector: str = ML.FEATURES, k: int = 5, p: int = 2):
        self.label, self.k, self.p = label, k, p

    def fit(self, train: DataFrame):
        model = _NeighbourVote(self.label, k=self.k, p=self.p)
        model.train = train
        return model

    def transform(self, test: DataFrame) -> DataFrame:
        from pyspark.ml.functions import vector_to_array
        arr = lambda df, idc: df.select(F.col(idc).alias("receipt_id"), vector_to_array(ML.FEATURES).alias("_x"))
        tr_ = arr(self.train, "receipt_id")
        te = arr(test, "receipt_id")
        width = len(self.train.select(ML.FEATURES).first()[0])
        cols = [f"_x{i}" for i in range(width)]
        widen = lambda df: df.select("receipt_id", *[F.col("_x")[i].alias(c) for i, c in enumerate(cols)])
        nb = N.nearest(widen(te), widen(tr_), "receipt_id", cols, k=self.k, p=self.p, exclude_self=False)
        ys = self.train.select(F.col("receipt_id").alias("neighbour_id"), F.col(self.label).alias("_y"))
        vote = nb.join(ys, "neighbour_id").groupBy("query_id").agg(F.avg("_y").alias("_m"))
        out = test.join(vote.withColumnRenamed("query_id", "receipt_id"), "receipt_id", "left")
        pred = (F.col("_m") > 0.5).cast("double") if self.label == LABEL else F.col("_m")
        return out.withColumn("prediction", pred)


class _AdaBoost:
    def __init__(self, rounds=30, rate=0.5, loss="linear"):
        self.rounds, self.rate, self.loss = rounds, rate, loss

    def fit(self, train: DataFrame):
        m = _AdaBoost(self.rounds, self.rate, self.loss)
        m.trees = adaboost_fit(train, self.rounds, self.rate, self.loss)
        return m

    def transform(self, df: DataFrame) -> DataFrame:
        return adaboost_predict(self.trees, df)


def classifier_searches() -> dict:
    """Per family, a search over the encoded training trips, of its whole grid or of the settings
    named here, so that a scheduled run stays short."""
    return {
        "logistic": search_logistic,
        "forest": lambda train: search_forest(train, CLASSIFIER_FEATURES, LABEL, [100, 200, 300], binary=True),
        "naive_bayes": search_bayes,
        "support_vector": lambda train: search_svm(train, [g for g in SVM_GRID if g[0] < 3]),
        "nearest_neighbours": lambda train: _cv_found([((5,), _NeighbourVote(LABEL, k=5))], ML.assemble(train, CLASSIFIER_FEATURES), _accuracy),
        "boosted_trees": lambda train: _cv_found([((100, 0.1, d), B.Booster(CLASSIFIER_FEATURES, LABEL, B.Settings(trees=100, rate=0.1, depth=d), binary=True)) for d in (4, 6)], train, _accuracy),
    }


def regressor_searches(inputs: list[str]) -> dict:
    """Per family, a search over the scaled training trips."""
    from pyspark.ml import Pipeline
    columns = [f"z_{c}" for c in inputs]
    linear = lambda kind: lambda train: search_linear(train, inputs, [g for g in LINEAR_GRID if g[0] == kind])
    return {
        "linear": linear("none"), "ridge": linear("ridge"), "lasso": linear("lasso"), "elastic_net": linear("elasticnet"),
        "forest": lambda train: search_forest(train, columns, "y", [100, 200, 300], binary=False),
        "gradient_boosting": lambda train: _cv_found([((100, r, 3), _boosted(inputs, B.Settings(trees=100, rate=r, depth=3))) for r in (0.1, 0.25)], train, _neg_mse),
        "adaptive_boosting": lambda train: _cv_found([((10, 0.5, "linear"), _AdaBoost(10, 0.5, "linear"))], train, _neg_mse),
        "nearest_neighbours": lambda train: _cv_found([((5,), _NeighbourVote("y", k=5))], train, _neg_mse),
        "polynomial_ridge": lambda train: _cv_found([((2, 1.0), Pipeline(stages=[ML.polynomial(2), ML.ridge_regressor("y", 1.0, train.count(), features="poly")]))], train, _neg_mse),
        "boosted_trees": lambda train: _cv_found([((100, 0.1, d), _boosted(inputs, B.Settings(trees=100, depth=d))) for d in (4, 6)], train, _neg_mse),
    }


def _cv_found(grid: list, train: DataFrame, metric) -> Found:
    return Found(*_cv_fit(grid, train, FOLDS, metric))


def _test_accuracy(model, test: DataFrame) -> float:
    return _accuracy(_answers(model, test) if hasattr(model, "predict") and hasattr(model, "margins") else model.transform(ML.assemble(test, CLASSIFIER_FEATURES)))


def _test_error(model, test: DataFrame) -> float:
    if isinstance(model, X.LinearModel):
        return -_neg_mse(model.predict(test, ["y"], "prediction", False))
    return -_neg_mse(model.predict(test, ["y"]) if isinstance(model, B.BoostedTrees) else model.transform(test))


def grid_search_leaderboard(spark: SparkSession, data_dir: str, class_searches=None, spend_searches=None) -> DataFrame:
    """Per task and model family: best setting by 5-fold CV, its CV and test scores, and seconds.

    The searches map a family to a function of the training trips that returns what it found.
    """
    rows = []
    _, train, test = encoded_sides(spark, data_dir)
    for family, search in (class_searches or classifier_searches()).items():
        began = time.time()
        found = search(train)
        rows.append(("classification", family, json.dumps(found.params), found.score, _test_accuracy(found.model, test), time.time() - began))
    _, inputs, train, test = scaled_spend_sides(spark, data_dir)
    for family, search in (spend_searches or regressor_searches(inputs)).items():
        began = time.time()
        found = search(train)
        rows.append(("regression", family, json.dumps(found.params), -found.score, _test_error(found.model, test), time.time() - began))
    return spark.createDataFrame(rows, "task string, family string, best_params string, cv_score double, "
                                       "test_score double, seconds double")
