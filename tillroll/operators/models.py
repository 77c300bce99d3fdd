"""Model helpers: feature vectors, probability columns, fold columns and
estimator factories for each model family, all on ``pyspark.ml``."""

from __future__ import annotations

import math

from pyspark.ml.classification import (LinearSVC, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = "features"


def assemble(df: DataFrame, cols: list[str], out: str = FEATURES) -> DataFrame:
    """Numeric columns into one vector column; nulls become 0 (the mean after scaling)."""
    filled = df.withColumns({f"__{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})
    v = VectorAssembler(inputCols=[f"__{c}" for c in cols], outputCol=out).transform(filled)
    return v.drop(*[f"__{c}" for c in cols])


def positive_probability(col: str = "probability"):
    """Probability of label 1 from a probability vector."""
    return vector_to_array(F.col(col))[1]


def margin_score(col: str = "rawPrediction"):
    """A monotone [0, 1] score of an SVM margin (logistic of the margin)."""
    return 1 / (1 + F.exp(-vector_to_array(F.col(col))[1]))


def forest_classifier(label: str, trees: int = 100, seed: int = 44):
    return RandomForestClassifier(labelCol=label, featuresCol=FEATURES, numTrees=trees, seed=seed)


def logistic_classifier(label: str, c: float = 1.0, penalty: str = "l2", n_rows: int = 1):
    """C is scikit-style inverse strength: regParam = 1 / (C * n)."""
    mix = {"l2": 0.0, "l1": 1.0, "elasticnet": 0.5}[penalty]
    return LogisticRegression(labelCol=label, featuresCol=FEATURES, regParam=1.0 / (c * max(n_rows, 1)),
                              elasticNetParam=mix, maxIter=100)


def bayes_classifier(label: str):
    return NaiveBayes(labelCol=label, featuresCol=FEATURES, modelType="gaussian")


def svm_classifier(label: str, c: float = 1.0, n_rows: int = 1):
    return LinearSVC(labelCol=label, featuresCol=FEATURES, regParam=1.0 / (c * max(n_rows, 1)), maxIter=100)


def polynomial(degree: int, inp: str = FEATURES, out: str = "poly") -> PolynomialExpansion:
    return PolynomialExpansion(degree=degree, inputCol=inp, outputCol=out)


def forest_regressor(label: str, trees: int = 100, seed: int = 44, features: str = FEATURES):
    return RandomForestRegressor(labelCol=label, featuresCol=features, numTrees=trees, seed=seed)


def ridge_regressor(label: str, alpha: float, n_rows: int, features: str = FEATURES):
    """Ridge with ``alpha`` against the summed squared error of ``n_rows`` rows; Spark
    averages that error, so its penalty is alpha / n_rows."""
    return linear_regressor(label, alpha / max(n_rows, 1), 0.0, features=features)


def linear_regressor(label: str, alpha: float = 0.0, l1_ratio: float = 0.0, loss: str = "squaredError",
                     features: str = FEATURES):
    """alpha is the penalty strength against the mean squared error, l1_ratio the lasso share."""
    return LinearRegression(labelCol=label, featuresCol=features, regParam=alpha, elasticNetParam=l1_ratio,
                            loss=loss, maxIter=100, solver="l-bfgs" if loss == "squaredError" else "auto")


def tree_regressor(label: str, depth: int = 3, weight: str | None = None, seed: int = 44,
                   features: str = FEATURES):
    t = DecisionTreeRegressor(labelCol=label, featuresCol=features, maxDepth=depth, seed=seed)
    return t.setWeightCol(weight) if weight else t


def rmse(df: DataFrame, label: str, pred: str = "prediction") -> float:
    r = df.agg(F.avg((F.col(label) - F.col(pred)) ** 2).alias("m")).first()["m"]
    return math.sqrt(r) if r is not None else float("nan")
