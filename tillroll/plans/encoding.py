"""Encoder jobs: caps, bins, rare labels, weight of evidence, codes, scaling,
and the full classifier encoder chain.

Fitted stages are saved under the session's work folder so scoring jobs can
load them; every job returns the encoded rows (or fitted table) as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import encoders as E
from ..operators import trips as tr
from ..sources.tables import Tables
from .features import receipt_features_frame, trip_rows, saved_features

SPEND_CAP = 200
QUANTILE_CAPS = {
    "total_price": 0.95, "nbr_trips_per_wk": 0.95, "nbr_items_per_wk": 0.95, "expenditure_per_wk": 0.95,
    "electronics_exp_receipt": 0.99, "electronics_exp_wk": 0.99, "education_exp_receipt": 0.99,
    "education_exp_wk": 0.99, "diy_exp_receipt": 0.99, "diy_exp_wk": 0.99,
    "cosmetics_and_selfcare_exp_receipt": 0.99, "cosmetics_and_selfcare_exp_wk": 0.99,
}
# The 24 classifier inputs coded into six equal-width bins (weekly spend capped first).
BINNED = [
    "expenditure_per_wk", "total_nbr_of_items", "nbr_items_per_wk", "total_exp_wk_perc", "drinks",
    "vegetables", "cosmetics_and_selfcare", "bread_wk", "cooked_meats_wk", "raw_meats_wk", "snacks_wk",
    "snacks_exp_receipt", "snacks_exp_wk", "drinks_wk", "drinks_exp_wk", "vegetables_exp_wk", "fruit_wk",
    "cooking_base_wk", "dairy_produce_wk", "breakfast_wk", "education_wk", "cosmetics_and_selfcare_wk",
    "cosmetics_and_selfcare_wk_exp_perc", "house_and_kitchen_wk",
]
DAY_GAP_EDGES = [0, 1, 2, 3, 4]
RARE_TOL = 0.047
VENUE_RARE_TOL = 0.05
RARE_ONLY = ["house_and_kitchen", "seasoning_wk"]
CLASSIFIER_FEATURES = BINNED + ["date_diff"] + RARE_ONLY + ["venue"]
LABEL = "trips_lt_5"
# Fixed codes used by the older scoring path, in code order from 0.
ORDINAL_CODES = {
    "part_of_day": ["Early", "Morning", "Afternoon", "Evening", "Late_night"],
    "payment_type": ["Card", "Cash", "Plan"],
    "card_source": ["Contactless", "Pin", "0", "DD", "DB", "Plan", "Transfer"],
}


def long_form(df: DataFrame, key: list[str], pairs: list[tuple[str, dict]]) -> DataFrame:
    """Unpivot: one row per key and named column, with the given value fields."""
    entries = [F.struct(F.lit(name).alias("column"), *[v.alias(k) for k, v in fields.items()])
               for name, fields in pairs]
    return df.select(*key, F.inline(F.array(*entries)))


def save_stage(spark: SparkSession, stage, name: str) -> str:
    path = os.path.join(session.new_work_dir(spark, name))
    stage.write().save(path)
    return path


def fixed_spend_cap(spark: SparkSession, data_dir: str, cap: float = SPEND_CAP) -> DataFrame:
    """Weekly spend capped at 200."""
    t = trip_rows(Tables(spark, data_dir))
    m = E.fixed_cap(["expenditure_per_wk"], [cap], ["capped"])
    return m.transform(t).select("receipt_id", "expenditure_per_wk", "capped")


def _quantile_capper(relative_error: float = 0.0) -> E.QuantileCapper:
    cols = list(QUANTILE_CAPS)
    return E.QuantileCapper(inputCols=cols, outputCols=[f"{c}__capped" for c in cols],
                            quantiles=[QUANTILE_CAPS[c] for c in cols], relativeError=relative_error)


def fitted_quantile_caps(spark: SparkSession, data_dir: str, feats: DataFrame | None = None) -> E.CapModel:
    """Quantile caps fitted on all trips, saved and reused for scoring."""
    from . import store
    fit = lambda: _quantile_capper().fit(
        feats if feats is not None else saved_features(spark, data_dir))
    return store.stage(spark, data_dir, "quantile-caps", fit, E.CapModel.load)


def quantile_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caps at interpolated quantiles (0.95 / 0.99) fitted on the trips, applied to each trip."""
    feats = saved_features(spark, data_dir)
    model = fitted_quantile_caps(spark, data_dir, feats)
    caps = model.get_state()
    out = model.transform(feats)
    return long_form(out, ["receipt_id"], [
        (c, {"value": F.col(c).cast("double"), "cap": F.lit(caps[c]).cast("double"),
             "capped": F.col(f"{c}__capped").cast("double")}) for c in QUANTILE_CAPS])


def approx_quantile_caps(spark: SparkSession, data_dir: str, relative_error: float = 0.0001) -> DataFrame:
    """The same caps from the approximate quantile (rank error well inside 0.001 n)."""
    feats = receipt_features_frame(Tables(spark, data_dir))
    cols = list(QUANTILE_CAPS)
    caps = E.fit_quantiles(feats, cols, [QUANTILE_CAPS[c] for c in cols], relative_error)
    counts = feats.agg(*[F.count(c).alias(c) for c in cols]).first()
    rows = [(c, float(QUANTILE_CAPS[c]), int(counts[c]), caps[c]) for c in cols]
    return spark.createDataFrame(rows, "column string, q double, n bigint, cap double")


def _capped_features(t: Tables) -> DataFrame:
    feats = session.materialize(receipt_features_frame(t))
    return E.fixed_cap(["expenditure_per_wk"], [SPEND_CAP]).transform(feats)


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six equal-width, right-closed bins per classifier input, codes 0 to 5."""
    feats = _capped_features(Tables(spark, data_dir))
    model = E.EqualWidthBinner(inputCols=BINNED, outputCols=[f"{c}__code" for c in BINNED], bins=6).fit(feats)
    save_stage(spark, model, "equal-width-bins")
    out = model.transform(feats)
    return long_form(out, ["receipt_id"], [
        (c, {"value": F.col(c).cast("double"), "code": F.col(f"{c}__code")}) for c in BINNED])


def day_gap_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the previous trip coded 0 (<= 0), 1, 2, 3, 4, 5 (> 4)."""
    t = trip_rows(Tables(spark, data_dir))
    return E.fixed_bins(["date_diff"], DAY_GAP_EDGES, ["code"]).transform(t).select(
        "receipt_id", "date_diff", "code")


def rare_label_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infrequent venues (< 5%) and category counts (< 4.7%) replaced by 'Rare'."""
    feats = saved_features(spark, data_dir)
    stages = [E.RareLabelGrouper(inputCols=["venue"], outputCols=["venue__g"], tol=VENUE_RARE_TOL),
              E.RareLabelGrouper(inputCols=RARE_ONLY, outputCols=[f"{c}__g" for c in RARE_ONLY], tol=RARE_TOL)]
    model = Pipeline(stages=stages).fit(feats)
    save_stage(spark, model, "rare-labels")
    out = model.transform(feats)
    return long_form(out, ["receipt_id"], [
        (c, {"value": F.col(c).cast("string"), "grouped": F.col(f"{c}__g")}) for c in ["venue", *RARE_ONLY]])


def woe_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence of each value of the trip's text features against the label."""
    t = trip_rows(Tables(spark, data_dir))
    enc = E.WoeEncoder(inputCols=tr.TRIP_TEXT_COLUMNS, labelCol=LABEL)
    tot = t.agg(F.count_if(F.col(LABEL) == 1).alias("P"), F.count_if(F.col(LABEL) == 0).alias("Q")).first()
    rows = [(r["column"], None if r["value"] == E.NULL_KEY else r["value"], int(r["pos"]), int(r["neg"]),
             E.woe_value(r["pos"], r["neg"], tot["P"], tot["Q"])) for r in enc.fit_counts(t)]
    model = enc.fit(t)
    save_stage(spark, model, "woe")
    return spark.createDataFrame(rows, "column string, value string, positives bigint, negatives bigint, woe double")


def ordinal_coder() -> E.OrdinalCoder:
    import json
    cols = list(ORDINAL_CODES)
    return E.OrdinalCoder(inputCols=cols, outputCols=[f"{c}_code" for c in cols],
                          state=json.dumps({c: {v: i for i, v in enumerate(vs)} for c, vs in ORDINAL_CODES.items()}))


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed codes for part of day, payment type and card source (exact spelling)."""
    t = trip_rows(Tables(spark, data_dir))
    return ordinal_coder().transform(t).select("receipt_id", "part_of_day_code", "payment_type_code",
                                               "card_source_code")


def one_hot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 flag per trip and observed value of venue, payment type and card source."""
    t = trip_rows(Tables(spark, data_dir))
    cols = ["venue", "payment_type", "card_source"]
    model = E.OneHotCoder(inputCols=cols).fit(t)
    values = model.get_state()
    out = model.transform(t)
    entries = [F.struct(F.lit(c).alias("column"), F.lit(v).alias("value"), F.col(f"{c}__{i}").alias("flag"))
               for c in cols for i, v in enumerate(values[c])]
    return out.select("receipt_id", F.inline(F.array(*entries)))


def _scaled(spark, data_dir):
    t = trip_rows(Tables(spark, data_dir))
    cols = tr.TRIP_NUMERIC_COLUMNS
    model = E.StandardScaler(inputCols=cols, outputCols=[f"{c}__z" for c in cols]).fit(t)
    return t, cols, model


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric trip features standardized with fitted mean and population deviation."""
    t, cols, model = _scaled(spark, data_dir)
    save_stage(spark, model, "standard-scaler")
    out = model.transform(t)
    return long_form(out, ["receipt_id"], [
        (c, {"value": F.col(c).cast("double"), "scaled": F.col(f"{c}__z")}) for c in cols])


def inverse_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized values turned back into original units."""
    t, cols, model = _scaled(spark, data_dir)
    out = model.inverse(model.transform(t), cols, output_cols=[f"{c}__back" for c in cols])
    return long_form(out, ["receipt_id"], [
        (c, {"value": F.col(c).cast("double"), "restored": F.col(f"{c}__back")}) for c in cols])


# --- the classifier encoder chain ------------------------------------------------------

def encoder_chain(label: str = LABEL) -> Pipeline:
    """Cap -> equal-width bins -> rare labels -> day-gap bins -> rare labels -> WoE,
    over the 28 classifier inputs; each column is replaced by its WoE."""
    return Pipeline(stages=[
        E.fixed_cap(["expenditure_per_wk"], [SPEND_CAP]),
        E.EqualWidthBinner(inputCols=BINNED, bins=6),
        E.RareLabelGrouper(inputCols=BINNED, tol=RARE_TOL),
        E.fixed_bins(["date_diff"], DAY_GAP_EDGES),
        E.RareLabelGrouper(inputCols=RARE_ONLY, tol=RARE_TOL),
        E.RareLabelGrouper(inputCols=["venue"], tol=VENUE_RARE_TOL),
        E.WoeEncoder(inputCols=CLASSIFIER_FEATURES, labelCol=label),
    ])


def fitted_chain_all_rows(spark: SparkSession, data_dir: str, feats: DataFrame) -> PipelineModel:
    """The encoder chain fitted on all trips, saved and reused."""
    from . import store
    return store.stage(spark, data_dir, "encoder-chain-all-rows", lambda: encoder_chain().fit(feats),
                       PipelineModel.load)


def fit_encoder_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the encoder chain on all trips and returns each trip's 28 WoE features and label."""
    feats = saved_features(spark, data_dir)
    model = fitted_chain_all_rows(spark, data_dir, feats)
    return model.transform(feats).select("receipt_id", LABEL, *CLASSIFIER_FEATURES)


def encoder_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every trip with a fitted chain and with the same chain saved and
    loaded back; both values side by side."""
    feats = saved_features(spark, data_dir)
    model = encoder_chain().fit(feats)
    path = save_stage(spark, model, "encoder-chain")
    reloaded = PipelineModel.load(path)
    before = model.transform(feats).select("receipt_id", *[F.col(c).alias(f"{c}__b") for c in CLASSIFIER_FEATURES])
    after = reloaded.transform(feats).select("receipt_id", *[F.col(c).alias(f"{c}__a") for c in CLASSIFIER_FEATURES])
    both = before.join(after, "receipt_id")
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__b").alias("value_before"),
                        F.col(f"{c}__a").alias("value_after")) for c in CLASSIFIER_FEATURES]
    return both.select("receipt_id", F.inline(F.array(*entries)))
