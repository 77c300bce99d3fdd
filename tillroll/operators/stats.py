"""Column statistics: value counts, cross tables, profiles, correlations, histograms.

All are single aggregations with map-side partial aggregation.  Only fitted
statistics (a handful of numbers per column) ever reach the driver.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count and share of each non-null value, per column (values as text)."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in cols])))
    counts = (stacked.filter(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))
    per_col = Window.partitionBy("column")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(per_col))


def crosstab(df: DataFrame, row: str, col: str, values: list) -> DataFrame:
    """Two-way counts of ``row`` by the given ``col`` values; empty cells are 0."""
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(f"{col}_{v}") for v in values]
    return df.groupBy(row).agg(*aggs)


def profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: rows, non-null count, mean, sample deviation, min and max."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"),
                 F.stddev_samp(x).alias(f"_s{i}"), F.min(x).alias(f"_lo{i}"),
                 F.max(x).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                        F.col(f"_n{i}").alias("non_null"), F.col(f"_m{i}").alias("mean"),
                        F.when(F.col(f"_n{i}") >= 2, F.col(f"_s{i}")).alias("std"),
                        F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
               for i, c in enumerate(cols)]
    return one.select(F.inline(F.array(*entries)))


# --- correlations -----------------------------------------------------------

_MOMENTS = T.StructType([
    T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
    T.StructField("n", T.DoubleType()), T.StructField("ma", T.DoubleType()),
    T.StructField("mb", T.DoubleType()), T.StructField("caa", T.DoubleType()),
    T.StructField("cbb", T.DoubleType()), T.StructField("cab", T.DoubleType()),
])


def _batch_moments(x: np.ndarray, ia: np.ndarray, ib: np.ndarray):
    """Pairwise-complete count, means and centred co-moments of one batch."""
    m = ~np.isnan(x)
    ref = np.where(m.any(axis=0), np.nanmean(np.where(m, x, np.nan), axis=0), 0.0)
    xs = np.where(m, x - ref, 0.0)
    mf = m.astype("float64")
    n = (mf.T @ mf)[ia, ib]
    sa = (xs.T @ mf)[ia, ib]
    sb = (mf.T @ xs)[ia, ib]
    saa = ((xs * xs).T @ mf)[ia, ib]
    sbb = (mf.T @ (xs * xs))[ia, ib]
    sab = (xs.T @ xs)[ia, ib]
    with np.errstate(invalid="ignore", divide="ignore"):
        da = np.where(n > 0, sa / n, 0.0)
        db = np.where(n > 0, sb / n, 0.0)
    caa = saa - n * da * da
    cbb = sbb - n * db * db
    cab = sab - n * da * db
    return n, ref[ia] + da, ref[ib] + db, caa, cbb, cab


def _merge(acc, new):
    """Chan et al. parallel merge of two sets of co-moments."""
    n1, a1, b1, caa1, cbb1, cab1 = acc
    n2, a2, b2, caa2, cbb2, cab2 = new
    n = n1 + n2
    with np.errstate(invalid="ignore", divide="ignore"):
        w = np.where(n > 0, n1 * n2 / n, 0.0)
        da, db = a2 - a1, b2 - b1
        ma = np.where(n > 0, a1 + da * np.where(n > 0, n2 / n, 0.0), 0.0)
        mb = np.where(n > 0, b1 + db * np.where(n > 0, n2 / n, 0.0), 0.0)
    return (n, ma, mb, caa1 + caa2 + w * da * da, cbb1 + cbb2 + w * db * db,
            cab1 + cab2 + w * da * db)


def _partition_moments(k: int, pairs: np.ndarray):
    """Per task, co-moments of every requested column pair over rows where both
    are non-null, folded batch by batch so memory stays one batch deep."""
    ia, ib = pairs[:, 0], pairs[:, 1]

    def run(batches):
        acc = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            cur = _batch_moments(pdf.to_numpy(dtype="float64", na_value=np.nan), ia, ib)
            acc = cur if acc is None else _merge(acc, cur)
        if acc is None:
            return
        n, ma, mb, caa, cbb, cab = acc
        yield pd.DataFrame({"a": ia.astype("int32"), "b": ib.astype("int32"), "n": n,
                            "ma": ma, "mb": mb, "caa": caa, "cbb": cbb, "cab": cab})
    return run


def pair_correlations(df: DataFrame, cols: list[str], pairs=None) -> DataFrame:
    """Pearson r for column pairs over rows where both are non-null.

    Returns ``col_a, col_b, n, r``; r is null when n < 2 or either column is
    constant on those rows.  Each task reduces its rows to per-pair co-moments
    with NumPy; Spark merges them exactly (parallel co-moment formula), so the
    shuffle carries pairs x partitions rows, never data rows.
    """
    k = len(cols)
    if pairs is None:
        pairs = [(i, j) for i, j in product(range(k), range(k))]
    arr = np.array(pairs, dtype="int64").reshape(-1, 2)
    x = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = x.mapInPandas(_partition_moments(k, arr), _MOMENTS).filter(F.col("n") > 0)
    w = Window.partitionBy("a", "b")
    N = F.sum("n").over(w)
    merged = (parts.withColumn("N", N)
              .withColumn("MA", F.sum(F.col("n") * F.col("ma")).over(w) / F.col("N"))
              .withColumn("MB", F.sum(F.col("n") * F.col("mb")).over(w) / F.col("N"))
              .groupBy("a", "b")
              .agg(F.first("N").alias("n"),
                   F.sum(F.col("caa") + F.col("n") * (F.col("ma") - F.col("MA")) ** 2).alias("caa"),
                   F.sum(F.col("cbb") + F.col("n") * (F.col("mb") - F.col("MB")) ** 2).alias("cbb"),
                   F.sum(F.col("cab") + F.col("n") * (F.col("ma") - F.col("MA")) * (F.col("mb") - F.col("MB"))).alias("cab")))
    names = F.array(*[F.lit(c) for c in cols])
    r = F.when((F.col("n") >= 2) & (F.col("caa") > 0) & (F.col("cbb") > 0),
               F.col("cab") / F.sqrt(F.col("caa") * F.col("cbb")))
    r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
    out = merged.select(F.element_at(names, F.col("a") + 1).alias("col_a"),
                        F.element_at(names, F.col("b") + 1).alias("col_b"),
                        F.col("n").cast("bigint").alias("n"), r.alias("r"))
    # Pairs that never co-occur still get a row with n = 0.
    all_pairs = df.sparkSession.createDataFrame(
        [(cols[i], cols[j]) for i, j in arr.tolist()], "col_a string, col_b string")
    return (all_pairs.join(out, ["col_a", "col_b"], "left")
            .select("col_a", "col_b", F.coalesce("n", F.lit(0)).alias("n"), "r"))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 4) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; last bin closed."""
    stats = df.agg(F.min(F.col(col).cast("double")).alias("lo"),
                   F.max(F.col(col).cast("double")).alias("hi")).first()
    spark = df.sparkSession
    if stats["lo"] is None:
        lo, hi = 0.0, 1.0
    else:
        lo, hi = float(stats["lo"]), float(stats["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col(col).cast("double")
    # A value's bin follows from the edges as they are listed, so one on an edge is in the bin that begins there.
    b = F.lit(1) + sum(((x >= F.lit(lo + i * width)).cast("int") for i in range(1, bins)), F.lit(0))
    counts = df.filter(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.createDataFrame(
        [(i, lo + (i - 1) * width, hi if i == bins else lo + i * width) for i in range(1, bins + 1)],
        "bin int, lower double, upper double")
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def top_k_per_group(df: DataFrame, by: list[str], order: list, k: int,
                    rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    Two stages so that a very large group is never ranked in one task: rows are
    first cut to their top k within (group, hash bucket), then the few
    survivors of each group are ranked together.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    first = (df.withColumn("_salt", salt)
               .withColumn("_r", F.row_number().over(Window.partitionBy(*by, "_salt").orderBy(*order)))
               .filter(F.col("_r") <= k).drop("_salt", "_r"))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
                 .filter(F.col(rank_col) <= k))


def pair_r(a, b):
    """Pearson r of two columns over rows where both are non-null (aggregate);
    null when either is constant there."""
    both = a.isNotNull() & b.isNotNull()
    xa, xb = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    sa, sb = F.stddev_pop(xa), F.stddev_pop(xb)
    return F.when((sa > 0) & (sb > 0), F.covar_pop(xa, xb) / (sa * sb))


def fill_from_group(df: DataFrame, key: str, cols: list[str], how: str = "max") -> DataFrame:
    """Fills nulls in ``cols`` with the group's max (or sum) over rows sharing ``key``.

    Groups are small (e.g. the lines of one receipt), so a window per key is used.
    """
    w = Window.partitionBy(key)
    agg = {"max": F.max, "sum": F.sum}[how]
    return df.withColumns({c: F.coalesce(F.col(c), agg(c).over(w)) for c in cols})
