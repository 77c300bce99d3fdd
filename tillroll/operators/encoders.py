"""Fitted feature encoders as ``pyspark.ml`` stages.

``fit`` runs one aggregation over all of a stage's columns and keeps only
the fitted statistics (caps, bin edges, frequent values, WoE tables, means)
as a JSON parameter; ``transform`` is a pure projection, so a fitted chain
scores any number of rows without a shuffle.  Because state lives in Params,
stages and whole pipelines save and load with the standard ML writers.
"""

from __future__ import annotations

import json
import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ordered import exact_quantiles

RARE = "Rare"
# Stand-in key for a null value in fitted tables (map keys cannot be null).
NULL_KEY = "\u0000null"
MAX_FITTED_ENTRIES = 100_000


class _Cols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to encode", TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "output columns (default: in place)",
                       TypeConverters.toListString)

    def _io(self):
        ins = self.getOrDefault(self.inputCols)
        outs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else ins
        return list(zip(ins, outs))


class _State(Params):
    state = Param(Params._dummy(), "state", "fitted statistics as JSON", TypeConverters.toString)

    def get_state(self):
        return json.loads(self.getOrDefault(self.state))


def _apply(df: DataFrame, exprs: dict) -> DataFrame:
    return df.withColumns(exprs)


# --- caps ---------------------------------------------------------------------

class CapModel(Model, _Cols, _State, DefaultParamsReadable, DefaultParamsWritable):
    """Caps each column at its fitted (or given) upper value; null stays null."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df):
        caps = self.get_state()
        out = {}
        for c, o in self._io():
            dtype = df.schema[c].dataType
            value, cap = F.col(c), caps[c]
            if cap is None:
                out[o] = value
                continue
            scale = dtype.scale if isinstance(dtype, T.DecimalType) else 0 if isinstance(dtype, T.IntegralType) else None
            if scale is not None and round(cap, scale) != cap:
                # A fitted cap finer than the column's scale is applied without rounding.
                value, limit = value.cast("double"), F.lit(float(cap))
            else:
                limit = F.lit(cap).cast(dtype)
            out[o] = F.when(value > limit, limit).otherwise(value)
        return _apply(df, out)


def fixed_cap(cols: list[str], caps: list[float], output_cols=None) -> CapModel:
    """A cap with given values (no fitting), e.g. weekly spend at 200."""
    return CapModel(inputCols=cols, outputCols=output_cols or cols,
                    state=json.dumps(dict(zip(cols, [float(c) for c in caps]))))


class QuantileCapper(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits upper caps at quantile ``q`` of each column's non-null values.

    Exact (linear interpolation) by default; ``relativeError`` > 0 uses the
    streaming approximate quantile, whose rank error is that fraction of n.
    """
    quantiles = Param(Params._dummy(), "quantiles", "quantile per column", TypeConverters.toListFloat)
    relativeError = Param(Params._dummy(), "relativeError", "0 for exact", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, quantiles=None, relativeError=0.0):
        super().__init__()
        self._setDefault(relativeError=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, df):
        cols = self.getOrDefault(self.inputCols)
        qs = self.getOrDefault(self.quantiles)
        caps = fit_quantiles(df, cols, qs, self.getOrDefault(self.relativeError))
        outs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else cols
        return CapModel(inputCols=cols, outputCols=outs, state=json.dumps(caps))


def fit_quantiles(df: DataFrame, cols: list[str], qs: list[float], relative_error: float = 0.0) -> dict:
    """Quantile of each column's non-null values: {column: value}."""
    if relative_error and relative_error > 0:
        acc = max(1, int(math.ceil(1.0 / relative_error)))
        row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), F.lit(q), F.lit(acc)).alias(f"_{i}")
                       for i, (c, q) in enumerate(zip(cols, qs))]).first()
        return {c: (None if row[f"_{i}"] is None else float(row[f"_{i}"])) for i, c in enumerate(cols)}
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.lit(float(q)).alias("tq"),
                                                 F.col(c).cast("double").alias("v"))
                                        for c, q in zip(cols, qs)])))
    res = exact_quantiles(long, ["column", "tq"], "v", sorted(set(float(q) for q in qs)))
    res = res.filter(F.col("q") == F.col("tq"))
    got = {(r["column"], r["q"]): r["quantile"] for r in
           res.collect()}
    return {c: got.get((c, float(q))) for c, q in zip(cols, qs)}


# --- bins ---------------------------------------------------------------------

def _code(col, edges):
    """Number of inner edges strictly below the value (right-closed bins)."""
    x = F.col(col).cast("double")
    total = F.lit(0)
    for e in edges:
        total = total + F.when(x > F.lit(float(e)), 1).otherwise(0)
    return F.when(x.isNotNull(), total.cast("int"))


class BinModel(Model, _Cols, _State, DefaultParamsReadable, DefaultParamsWritable):
    """Codes values by the number of inner bin edges below them; null stays null."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df):
        edges = self.get_state()
        return _apply(df, {o: _code(c, edges[c]) for c, o in self._io()})


def fixed_bins(cols: list[str], edges: list[float], output_cols=None) -> BinModel:
    """Bins with given inner edges, e.g. day gaps at 0, 1, 2, 3, 4."""
    return BinModel(inputCols=cols, outputCols=output_cols or cols,
                    state=json.dumps({c: [float(e) for e in edges] for c in cols}))


class EqualWidthBinner(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits ``bins`` equal-width bins between each column's min and max, with
    right-closed bins and open outer ends."""
    bins = Param(Params._dummy(), "bins", "number of bins", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, bins=6):
        super().__init__()
        self._setDefault(bins=6)
        self._set(**self._input_kwargs)

    def _fit(self, df):
        cols = self.getOrDefault(self.inputCols)
        k = self.getOrDefault(self.bins)
        row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                     *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
        edges = {}
        for i, c in enumerate(cols):
            lo, hi = row[f"lo{i}"], row[f"hi{i}"]
            if lo is None:
                edges[c] = []
            else:
                edges[c] = [lo + j * (hi - lo) / k for j in range(1, k)]
        outs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else cols
        return BinModel(inputCols=cols, outputCols=outs, state=json.dumps(edges))


# --- rare labels ------------------------------------------------------------------

def _text(col):
    return F.col(col).cast("string")


class RareLabelModel(Model, _Cols, _State, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps fitted frequent values; any other non-null value becomes 'Rare'."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df):
        keep = self.get_state()
        out = {}
        for c, o in self._io():
            v = _text(c)
            if keep[c] is None:
                out[o] = v
            else:
                out[o] = F.when(v.isNull(), F.lit(None).cast("string")) \
                          .when(v.isin(keep[c]), v).otherwise(F.lit(RARE))
        return _apply(df, out)


def _value_counts(df: DataFrame, cols: list[str], label: str | None = None) -> list:
    entries = [F.struct(F.lit(c).alias("column"), F.coalesce(_text(c), F.lit(NULL_KEY)).alias("value"))
               for c in cols]
    sel = [F.inline(F.array(*entries))]
    if label:
        sel.append(F.col(label).alias("_y"))
    long = df.select(*sel)
    aggs = [F.count(F.lit(1)).alias("n")]
    if label:
        aggs += [F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg")]
    counts = long.groupBy("column", "value").agg(*aggs)
    size = counts.count()
    if size > MAX_FITTED_ENTRIES:
        raise ValueError(f"{size} distinct values are too many to fit a lookup table")
    return counts.collect()


class RareLabelGrouper(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Values whose share of non-null rows is below ``tol`` become 'Rare',
    provided the column has more than ``nCategories`` distinct values."""
    tol = Param(Params._dummy(), "tol", "share below which a value is rare", TypeConverters.toFloat)
    nCategories = Param(Params._dummy(), "nCategories", "values needed before grouping", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, tol=0.05, nCategories=3):
        super().__init__()
        self._setDefault(tol=0.05, nCategories=3)
        self._set(**self._input_kwargs)

    def _fit(self, df):
        cols = self.getOrDefault(self.inputCols)
        tol, ncat = self.getOrDefault(self.tol), self.getOrDefault(self.nCategories)
        per = {c: {} for c in cols}
        for r in _value_counts(df, cols):
            if r["value"] != NULL_KEY:
                per[r["column"]][r["value"]] = r["n"]
        keep = {}
        for c in cols:
            total = sum(per[c].values())
            if len(per[c]) > ncat:
                keep[c] = sorted(v for v, n in per[c].items() if n / total >= tol)
            else:
                keep[c] = sorted(per[c])
        outs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else cols
        return RareLabelModel(inputCols=cols, outputCols=outs, state=json.dumps(keep))


# --- weight of evidence -----------------------------------------------------------

class WoeModel(Model, _Cols, _State, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each value by its fitted weight of evidence; unseen values give 0."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df):
        tables = self.get_state()
        out = {}
        for c, o in self._io():
            table = tables[c]
            if not table:
                out[o] = F.lit(0.0)
                continue
            m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(float(v)))])
            key = F.coalesce(_text(c), F.lit(NULL_KEY))
            out[o] = F.coalesce(F.try_element_at(m, key), F.lit(0.0))
        return _apply(df, out)

    def table(self, spark) -> DataFrame:
        """The fitted values and their WoE as rows (column, value, woe)."""
        rows = [(c, None if k == NULL_KEY else k, float(v))
                for c, t in self.get_state().items() for k, v in t.items()]
        return spark.createDataFrame(rows, "column string, value string, woe double")


def woe_value(p: int, q: int, P: int, Q: int) -> float:
    """Smoothed weight of evidence of a value with p positives and q negatives."""
    if p + q <= 1:
        return 0.0
    return math.log(((p + 1) / (P + 2)) / ((q + 1) / (Q + 2)))


class WoeEncoder(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits smoothed weight of evidence of each value (null included) against a 0/1 label."""
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, labelCol="label"):
        super().__init__()
        self._setDefault(labelCol="label")
        self._set(**self._input_kwargs)

    def fit_counts(self, df):
        cols = self.getOrDefault(self.inputCols)
        return _value_counts(df, cols, self.getOrDefault(self.labelCol))

    def _fit(self, df):
        cols = self.getOrDefault(self.inputCols)
        label = self.getOrDefault(self.labelCol)
        tot = df.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) == 0).alias("Q")).first()
        P, Q = tot["P"], tot["Q"]
        tables = {c: {} for c in cols}
        for r in self.fit_counts(df):
            tables[r["column"]][r["value"]] = woe_value(r["pos"], r["neg"], P, Q)
        outs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else cols
        return WoeModel(inputCols=cols, outputCols=outs, state=json.dumps(tables))


# --- codes --------------------------------------------------------------------------

class OrdinalCoder(Transformer, _Cols, _State, DefaultParamsReadable, DefaultParamsWritable):
    """Fixed integer codes per column; unknown spellings and nulls give null."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df):
        maps = self.get_state()
        out = {}
        for c, o in self._io():
            m = F.create_map(*[x for k, v in maps[c].items() for x in (F.lit(k), F.lit(int(v)))])
            out[o] = F.when(F.col(c).isNotNull(), F.try_element_at(m, F.col(c))).cast("int")
        return _apply(df, out)


class OneHotModel(Model, _Cols, _State, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column per fitted value, named ``<column>__<i>`` for the i-th
    fitted value (names stay distinct even where values differ only by case)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df):
        values = self.get_state()
        out = {}
        for c, _ in self._io():
            for i, v in enumerate(values[c]):
                out[f"{c}__{i}"] = F.coalesce((_text(c) == F.lit(v)).cast("int"), F.lit(0))
        return _apply(df, out)


class OneHotCoder(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits each column's distinct non-null values."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df):
        cols = self.getOrDefault(self.inputCols)
        vals = {c: [] for c in cols}
        for r in _value_counts(df, cols):
            if r["value"] != NULL_KEY:
                vals[r["column"]].append(r["value"])
        return OneHotModel(inputCols=cols, state=json.dumps({c: sorted(v) for c, v in vals.items()}))


# --- scaling ------------------------------------------------------------------------

class ScaleModel(Model, _Cols, _State, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / s with fitted mean and population deviation (s = 0 becomes 1)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df):
        st = self.get_state()
        return _apply(df, {o: (F.col(c).cast("double") - F.lit(st[c][0])) / F.lit(st[c][1])
                           for c, o in self._io()})

    def inverse(self, df: DataFrame, cols=None, source_cols=None, output_cols=None) -> DataFrame:
        """z * s + mean, back to original units: reads ``source_cols`` (default
        the fitted output columns) and writes ``output_cols``."""
        st = self.get_state()
        cols = cols or [c for c, _ in self._io()]
        src = source_cols or [dict(self._io())[c] for c in cols]
        outs = output_cols or cols
        return _apply(df, {o: F.col(sc).cast("double") * F.lit(st[c][1]) + F.lit(st[c][0])
                           for c, sc, o in zip(cols, src, outs)})

    def stats(self, col: str):
        return tuple(self.get_state()[col])


class StandardScaler(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits mean and population standard deviation of each column."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df):
        cols = self.getOrDefault(self.inputCols)
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        st = {}
        for i, c in enumerate(cols):
            m, s = row[f"m{i}"], row[f"s{i}"]
            st[c] = [0.0 if m is None else float(m), 1.0 if (s is None or s == 0) else float(s)]
        outs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else cols
        return ScaleModel(inputCols=cols, outputCols=outs, state=json.dumps(st))
