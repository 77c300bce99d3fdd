"""Encoder stages on small hand-built inputs, plus save/load round trips."""

import math
import os
import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tillroll.operators import encoders as E
from tillroll.plans import encoding as enc


def _col(df, name):
    return [r[0] for r in df.select(name).collect()]


def test_quantile_cap_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "x double")
    m = E.QuantileCapper(inputCols=["x"], quantiles=[0.95]).fit(df)
    assert m.get_state()["x"] == pytest.approx(80.8)


def test_equal_width_bins_right_closed(spark):
    fit = spark.createDataFrame([(float(v),) for v in range(7)], "x double")
    m = E.EqualWidthBinner(inputCols=["x"], bins=6).fit(fit)
    probe = spark.createDataFrame([(-1.0,), (1.0,), (1.5,), (6.0,), (9.0,), (None,)], "x double")
    assert _col(m.transform(probe), "x") == [0, 0, 1, 5, 5, None]


def test_constant_column_codes_zero(spark):
    fit = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    m = E.EqualWidthBinner(inputCols=["x"], bins=6).fit(fit)
    assert _col(m.transform(fit), "x") == [0, 0]


def test_day_gap_bins(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 4, 5, 30, -2)], "d int")
    assert _col(E.fixed_bins(["d"], enc.DAY_GAP_EDGES).transform(df), "d") == [0, 1, 4, 5, 5, 0]


def test_rare_labels(spark):
    rows = [("a",)] * 60 + [("b",)] * 31 + [("c",)] * 5 + [("d",)] * 4 + [(None,)]
    df = spark.createDataFrame(rows, "v string")
    m = E.RareLabelGrouper(inputCols=["v"], tol=0.05).fit(df)
    probe = spark.createDataFrame([("a",), ("c",), ("d",), ("zz",), (None,)], "v string")
    assert _col(m.transform(probe), "v") == ["a", "c", "Rare", "Rare", None]


def test_few_values_never_rare(spark):
    df = spark.createDataFrame([("a",)] * 99 + [("b",)], "v string")
    m = E.RareLabelGrouper(inputCols=["v"], tol=0.05).fit(df)
    assert _col(m.transform(df), "v").count("b") == 1


def test_weight_of_evidence(spark):
    rows = [("a", 1)] * 3 + [("a", 0)] + [("b", 1)] + [("b", 0)] * 3 + [("c", 1)]
    df = spark.createDataFrame(rows, "v string, y int")
    m = E.WoeEncoder(inputCols=["v"], labelCol="y").fit(df)
    probe = spark.createDataFrame([("a",), ("b",), ("c",), ("new",)], "v string")
    got = _col(m.transform(probe), "v")
    # P = 5, Q = 4: a = ln((4/7)/(2/6)), b = ln((2/7)/(4/6)); c occurs once and unseen values give 0.
    assert got[0] == pytest.approx(math.log((4 / 7) / (2 / 6)))
    assert got[1] == pytest.approx(math.log((2 / 7) / (4 / 6)))
    assert got[2:] == [0.0, 0.0]


def test_woe_symmetric_example():
    assert E.woe_value(3, 1, 4, 4) == pytest.approx(math.log((4 / 6) / (2 / 6)))
    assert E.woe_value(3, 1, 4, 4) == pytest.approx(-E.woe_value(1, 3, 4, 4))
    assert E.woe_value(1, 0, 4, 4) == 0.0


def test_standard_scale_and_inverse(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "x double")
    m = E.StandardScaler(inputCols=["x"], outputCols=["z"]).fit(df)
    z = m.transform(df)
    assert _col(z, "z")[:3] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert _col(z, "z")[3] is None
    back = m.inverse(z, ["x"], output_cols=["x_back"])
    assert _col(back, "x_back")[:3] == pytest.approx([0.0, 1.0, 2.0])


def test_ordinal_codes_exact_spelling(spark):
    df = spark.createDataFrame([("Card",), ("card",), ("CARD ",), (None,), ("Plan",)], "payment_type string")
    c = enc.ordinal_coder()
    sub = E.OrdinalCoder(inputCols=["payment_type"], outputCols=["code"],
                         state=c.getOrDefault(c.state))
    assert _col(sub.transform(df), "code") == [0, None, None, None, 2]


def test_pipeline_round_trip(spark):
    rows = [(float(i % 7), "v%d" % (i % 5), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "x double, v string, y int")
    pipe = Pipeline(stages=[E.EqualWidthBinner(inputCols=["x"], bins=6),
                            E.RareLabelGrouper(inputCols=["x", "v"], tol=0.1),
                            E.WoeEncoder(inputCols=["x", "v"], labelCol="y")])
    model = pipe.fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="tillroll-test-"), "chain")
    model.write().save(path)
    again = PipelineModel.load(path)
    a = model.transform(df).orderBy("x", "v", "y").collect()
    b = again.transform(df).orderBy("x", "v", "y").collect()
    assert a == b


def test_encoder_save_reload_job(spark, sf0001):
    out = enc.encoder_save_reload(spark, sf0001)
    bad = out.filter(~F.col("value_before").eqNullSafe(F.col("value_after"))).count()
    assert bad == 0 and out.count() > 0


def test_approx_caps_within_rank_error(spark, sf001):
    from tillroll.plans.features import receipt_features_frame
    from tillroll.sources.tables import Tables
    feats = receipt_features_frame(Tables(spark, sf001))
    for r in enc.approx_quantile_caps(spark, sf001).collect():
        x = feats.select(F.col(r["column"]).cast("double").alias("x")).filter("x is not null")
        below = x.filter(F.col("x") < r["cap"]).count()
        at_or_below = x.filter(F.col("x") <= r["cap"]).count()
        target, tol = r["q"] * r["n"], 0.001 * r["n"]
        assert below - tol <= target <= at_or_below + tol, r["column"]
