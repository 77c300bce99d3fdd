"""Repeatable splits, samples and perturbations from hashed draws."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import random as rnd


def split_sides(df: DataFrame, keys: list[str], test: float = 0.29, seed: int = 44,
                side_col: str = "side") -> DataFrame:
    """Adds 'train' / 'test' by a draw on the group key, so a group never straddles sides."""
    u = rnd.uniform(seed, *[F.col(k) for k in keys])
    return df.withColumn(side_col, F.when(u < F.lit(test), "test").otherwise("train"))


def fold_of(keys: list[str], folds: int, seed: int = 7):
    """Fold number 0..folds-1 from a draw on the key (near-equal fold sizes)."""
    return F.floor(rnd.uniform(seed, *[F.col(k) for k in keys]) * folds).cast("int")


def replicate(df: DataFrame, key: str, copies: int = 20, fraction: float = 1 / 3, seed: int = 11) -> DataFrame:
    """Stacks ``copies`` independent Bernoulli(``fraction``) samples, each from the whole table."""
    c = F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy")
    x = df.select(c, *df.columns)
    return x.filter(rnd.uniform(seed, F.col("copy"), F.col(key)) < F.lit(fraction))


def perturb(value, seed: int, mu: float, sigma: float, *keys):
    """value + |N(mu, sigma)| from a hashed normal draw; null stays null."""
    return value + F.abs(F.lit(mu) + F.lit(sigma) * rnd.normal(seed, *keys))


def perturb_expr(value, seed: int, mu, sigma, *keys):
    """value + |N(mu, sigma)| with mu and sigma given as columns."""
    return value + F.abs(mu + sigma * rnd.normal(seed, *keys))
