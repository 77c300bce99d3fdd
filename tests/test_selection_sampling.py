"""Selection and sampling jobs: laws, tolerances and brute-force comparisons."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.plans import sampling as sp
from tillroll.plans import selection as sel
from tillroll.plans.features import receipt_features_frame
from tillroll.plans.reports import numeric_feature_columns
from tillroll.sources.tables import Tables


def test_correlated_matches_numpy(spark, sf0001):
    feats = receipt_features_frame(Tables(spark, sf0001))
    cols = numeric_feature_columns(feats)[:25]
    got = {r["column"]: r for r in sel.correlated(feats, cols).collect()}
    pdf = feats.select(*[F.col(c).cast("double") for c in cols]).toPandas()
    for j, c in enumerate(cols):
        partner = None
        for i in range(j):
            a, b = pdf[cols[i]], pdf[c]
            m = a.notna() & b.notna()
            if m.sum() < 2 or a[m].std() == 0 or b[m].std() == 0:
                continue
            r = np.corrcoef(a[m], b[m])[0, 1]
            if abs(r) > 0.7:
                partner = (cols[i], r)
                break
        assert got[c]["flagged"] == (partner is not None), c
        if partner:
            assert got[c]["partner"] == partner[0]
            assert got[c]["r"] == pytest.approx(partner[1], abs=1e-9)


def test_mutual_information_laws(spark, sf0001):
    mi = sel.mutual_information_scores(spark, sf0001).collect()
    assert all(r["score"] >= 0 for r in mi)
    assert sorted(r["rank"] for r in mi) == list(range(1, len(mi) + 1))
    picks = sel.select_percentile_features(spark, sf0001).collect()
    by = {p: {r["column"] for r in picks if r["pct"] == p} for p in (10, 30, 40)}
    assert by[10] <= by[30] <= by[40]


def test_split_keeps_groups_and_share(spark, sf001):
    s = sp.train_test_split(spark, sf001)
    per = s.groupBy("household_id", "week").agg(F.countDistinct("side").alias("k"),
                                                F.max(F.col("side") == "test").alias("t"))
    assert per.filter(F.col("k") > 1).count() == 0
    groups = per.count()
    share = per.filter("t").count() / groups
    assert abs(share - 0.29) <= 3 * math.sqrt(0.29 * 0.71 / groups)
    again = sp.train_test_split(spark, sf001).repartition(3)
    assert s.join(again, ["receipt_id", "side"]).count() == s.count()


def test_replicate_copy_sizes(spark, sf0001):
    rep = sp.replicate_samples(spark, sf0001)
    n = receipt_features_frame(Tables(spark, sf0001)).count()
    sd = math.sqrt(n / 3 * 2 / 3)
    sizes = {r["copy"]: r["count"] for r in rep.groupBy("copy").count().collect()}
    assert set(sizes) == set(range(1, 21))
    assert all(abs(v - n / 3) <= 3 * sd for v in sizes.values())
    assert rep.groupBy("copy", "receipt_id").count().filter("count > 1").count() == 0


def test_perturbation_means(spark, sf0001):
    p = sp.perturb_columns(spark, sf0001).filter(F.col("value").isNotNull())
    stats = p.groupBy("column").agg(F.avg(F.col("perturbed") - F.col("value")).alias("m"),
                                    F.stddev(F.col("perturbed") - F.col("value")).alias("s"),
                                    F.count(F.lit(1)).alias("n"),
                                    F.min(F.col("perturbed") - F.col("value")).alias("lo")).collect()
    for r in stats:
        want = 0.0798 if r["column"].endswith("_perc") else 10.238
        assert r["lo"] >= 0
        assert abs(r["m"] - want) <= 3 * r["s"] / math.sqrt(r["n"]) + 1e-3, r["column"]
