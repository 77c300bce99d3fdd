"""Splits, samples and perturbed copies of the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sampling as S
from ..operators import trips as tr
from ..sources.tables import Tables
from .features import receipt_features_frame, trip_rows

TEST_SHARE = 0.29
SPLIT_SEED = 44
SPLIT_KEYS = ["household_id", "week"]
REPLICATE_SEED = 11
PERTURB_SEED = 23
AMOUNT_NOISE = (10.0, 6.0)
SHARE_NOISE = (0.0, 0.1)


def train_test_split(spark: SparkSession, data_dir: str, test: float = TEST_SHARE,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Each trip's side; all trips of a household-week share one side (~29% test)."""
    t = trip_rows(Tables(spark, data_dir))
    return S.split_sides(t, SPLIT_KEYS, test, seed).select("receipt_id", "household_id", "week", "side")


def replicate_samples(spark: SparkSession, data_dir: str, copies: int = 20, fraction: float = 1 / 3,
                      seed: int = REPLICATE_SEED) -> DataFrame:
    """20 independent one-third samples of the trips stacked into one table."""
    t = trip_rows(Tables(spark, data_dir))
    return S.replicate(t, "receipt_id", copies, fraction, seed).select("copy", *tr.TRIP_FEATURE_COLUMNS)


def perturbed_columns(cols: list[str]) -> list[tuple[str, tuple[float, float]]]:
    """Weekly amount columns get N(10, 6) noise, share columns N(0, 0.1)."""
    out = []
    for c in cols:
        if c.endswith("_perc"):
            out.append((c, SHARE_NOISE))
        elif c.endswith("_wk") or c in ("nbr_items_per_wk", "expenditure_per_wk"):
            out.append((c, AMOUNT_NOISE))
    return out


def perturb_columns(spark: SparkSession, data_dir: str, seed: int = PERTURB_SEED) -> DataFrame:
    """Weekly columns inflated by absolute normal noise: a drifted copy for testing monitors."""
    feats = receipt_features_frame(Tables(spark, data_dir))
    plan = perturbed_columns(feats.columns)
    # Unpivot first so the noise is one small expression per (trip, column) row.
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"),
                        F.lit(mu).alias("mu"), F.lit(sigma).alias("sigma")) for c, (mu, sigma) in plan]
    long = feats.select("receipt_id", F.inline(F.array(*entries)))
    noisy = S.perturb_expr(F.col("value"), seed, F.col("mu"), F.col("sigma"), F.col("receipt_id"), F.col("column"))
    return long.select("receipt_id", "column", "value", noisy.alias("perturbed"))
