"""Feature selection over the wide trip feature table.

Each job returns a table of columns with a score or a flag that a projection
can apply; the column statistics are single aggregations over all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..operators import encoders as E
from ..operators import stats
from ..sources.tables import Tables
from .features import receipt_features_frame, saved_features
from .reports import numeric_feature_columns

IDS = ("household_id", "receipt_id")
QUASI_CONSTANT_TOL = 0.998
LOW_VARIANCE = 0.01
CORRELATION_LIMIT = 0.7
MI_TARGET = "total_price"
MI_EXCLUDE = ("total_price", "total_exp_wk_perc")
PERCENTILES = (40, 30, 10)


def _features(spark, data_dir) -> DataFrame:
    return saved_features(spark, data_dir)


def quasi_constant(df: DataFrame, cols: list[str], tol: float = QUASI_CONSTANT_TOL) -> DataFrame:
    """Share of the commonest value per column (null counted as a value)."""
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]
    long = df.select(F.inline(F.array(*entries)))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("column").agg(F.max("n").alias("_top"), F.sum("n").alias("_rows"),
                                       F.max(F.col("value").isNull()).alias("has_nulls"))
    share = F.col("_top") / F.col("_rows")
    return per.select("column", share.alias("top_share"), "has_nulls", (share >= tol).alias("flagged"))


def quasi_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns where one value covers at least 99.8% of trips."""
    feats = _features(spark, data_dir)
    return quasi_constant(feats, [c for c in feats.columns if c not in IDS])


def low_variance_features(spark: SparkSession, data_dir: str, threshold: float = LOW_VARIANCE) -> DataFrame:
    """Numeric columns whose population variance is at most 0.01."""
    feats = _features(spark, data_dir)
    cols = numeric_feature_columns(feats)
    row = feats.agg(*[F.var_pop(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)])
    long = row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"v{i}").alias("variance"))
                                         for i, c in enumerate(cols)])))
    return long.select("column", "variance", (F.col("variance") <= threshold).alias("flagged"))


def correlated(df: DataFrame, cols: list[str], limit: float = CORRELATION_LIMIT) -> DataFrame:
    """Flags a column when |r| > limit with any earlier column; partner is the earliest."""
    pairs = [(i, j) for j in range(len(cols)) for i in range(j)]
    corr = stats.pair_correlations(df, cols, pairs)
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "col string, pos int")
    hits = (corr.filter(F.abs(F.col("r")) > limit)
                .join(order.withColumnRenamed("col", "col_a").withColumnRenamed("pos", "pos_a"), "col_a")
                .groupBy("col_b").agg(F.min(F.struct("pos_a", "col_a", "r")).alias("_h")))
    out = order.join(hits.withColumnRenamed("col_b", "col"), "col", "left")
    return out.orderBy("pos").select(F.col("col").alias("column"), F.col("_h").isNotNull().alias("flagged"),
                                     F.col("_h.col_a").alias("partner"), F.col("_h.r").alias("r"))


def correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns strongly correlated (|r| > 0.7) with an earlier column."""
    feats = _features(spark, data_dir)
    return correlated(feats, numeric_feature_columns(feats))


def mutual_information(df: DataFrame, cols: list[str], target: str, bins: int = 6) -> DataFrame:
    """Binned mutual information of each column with the target (natural log)."""
    coded = E.EqualWidthBinner(inputCols=[*cols, target], outputCols=[*[f"_c{i}" for i in range(len(cols))], "_t"],
                               bins=bins).fit(df).transform(df)
    long = coded.select(F.col("_t").alias("t"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_c{i}").alias("x")) for i, c in enumerate(cols)])))
    long = long.filter(F.col("x").isNotNull() & F.col("t").isNotNull())
    joint = long.groupBy("column", "x", "t").agg(F.count(F.lit(1)).alias("n"))
    per_col = Window.partitionBy("column")
    n_all = F.sum("n").over(per_col)
    px = F.sum("n").over(Window.partitionBy("column", "x")) / n_all
    py = F.sum("n").over(Window.partitionBy("column", "t")) / n_all
    p = F.col("n") / n_all
    cells = joint.select("column", p.alias("p"), px.alias("px"), py.alias("py"))
    mi = cells.groupBy("column").agg(F.sum(F.col("p") * F.log(F.col("p") / (F.col("px") * F.col("py")))).alias("score"))
    allc = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    mi = allc.join(mi, "column", "left").select("column", F.greatest(F.coalesce("score", F.lit(0.0)), F.lit(0.0)).alias("score"))
    # One row per feature column: a small table ranked in one window.  Scores
    # are compared at 12 decimals so that equal scores summed in a different
    # order still tie and fall back to the column name.
    rank = F.row_number().over(Window.orderBy(F.round("score", 12).desc(), F.col("column")))
    return mi.select("column", "score", rank.cast("int").alias("rank"))


def mi_candidates(feats: DataFrame) -> list[str]:
    return [c for c in numeric_feature_columns(feats) if c not in MI_EXCLUDE]


def mutual_information_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information scores, computed once per input data and reused."""
    from . import store

    def build():
        feats = _features(spark, data_dir)
        return mutual_information(feats, mi_candidates(feats), MI_TARGET)
    return store.table(spark, data_dir, "mutual-information", build)


def mutual_information_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned mutual information of each numeric feature with receipt spend."""
    return mutual_information_table(spark, data_dir)


def select_percentile(scores: DataFrame, n: int, pcts=PERCENTILES) -> DataFrame:
    """Features with rank <= floor(n * pct / 100) for each pct."""
    parts = None
    for pct in pcts:
        keep = (n * pct) // 100
        part = scores.filter(F.col("rank") <= keep).select(F.lit(pct).alias("pct"), "column", "rank")
        parts = part if parts is None else parts.unionByName(part)
    return parts


def select_percentile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 40%, 30% and 10% of features by mutual information."""
    scores = mutual_information_table(spark, data_dir)
    return select_percentile(scores, scores.count())


def selection_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features in the 40% but not the 30% selection, and in the 30% but not the 10%."""
    sel = select_percentile_features(spark, data_dir)
    out = None
    for big, small in ((40, 30), (30, 10)):
        a = sel.filter(F.col("pct") == big).select("column")
        b = sel.filter(F.col("pct") == small).select("column")
        part = a.subtract(b).select(F.lit(f"{big}-{small}").alias("diff"), "column")
        out = part if out is None else out.unionByName(part)
    return out
