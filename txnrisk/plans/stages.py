"""Fitted preparation stages as MLlib estimators and models.

Each estimator fits with one aggregation that returns a single small row
(one value per column) and each model is a single projection, so a fitted
``PipelineModel`` applies unchanged to batch tables and streaming frames.
State lives in Params, which MLlib's default writer saves as JSON with the
pipeline; nothing else has to be stored beside it.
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
from pyspark.sql.types import DoubleType, FloatType, StringType

from txnrisk.operators.quantiles import exact_quantiles


def _num(v) -> float:
    return float("nan") if v is None else float(v)


def _lit_or_null(v: float):
    return F.lit(None).cast("double") if math.isnan(v) else F.lit(v)


class _HasInputCols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to work on", TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


def _present(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), F.col(c))
    if isinstance(dtype, StringType):
        return F.when(F.trim(F.col(c)) != "", F.col(c))
    return F.col(c)


class ColumnStandardScaler(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / sample std in place; 0 when the std is 0; null stays null."""

    withMean = Param(Params._dummy(), "withMean", "subtract the mean", TypeConverters.toBoolean)
    withStd = Param(Params._dummy(), "withStd", "divide by the std", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols=None, withMean=True, withStd=True):
        super().__init__()
        self._setDefault(withMean=True, withStd=True)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ColumnStandardScalerModel":
        cols = self.getInputCols()
        row = df.agg(
            *[x for i, c in enumerate(cols)
              for x in (F.avg(_present(df, c)).alias(f"m{i}"), F.stddev_samp(_present(df, c)).alias(f"s{i}"))]
        ).first()
        return ColumnStandardScalerModel(
            inputCols=cols,
            means=[_num(row[f"m{i}"]) for i in range(len(cols))],
            stds=[_num(row[f"s{i}"]) for i in range(len(cols))],
            withMean=self.getOrDefault(self.withMean),
            withStd=self.getOrDefault(self.withStd),
        )


class ColumnStandardScalerModel(Model, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted sample standard deviations", TypeConverters.toListFloat)
    withMean = Param(Params._dummy(), "withMean", "subtract the mean", TypeConverters.toBoolean)
    withStd = Param(Params._dummy(), "withStd", "divide by the std", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols=None, means=None, stds=None, withMean=True, withStd=True):
        super().__init__()
        self._setDefault(withMean=True, withStd=True)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, m, s in zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.stds)):
            x = _present(df, c).cast("double")
            if self.getOrDefault(self.withMean):
                x = x - _lit_or_null(m)
            if self.getOrDefault(self.withStd):
                x = F.when(F.lit(s) == 0, F.when(x.isNotNull(), F.lit(0.0))).otherwise(x / _lit_or_null(s))
            out[c] = x
        return df.withColumns(out)


class ColumnMinMaxScaler(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """(x - min) / (max - min) in place as double; 0.5 for a constant column."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ColumnMinMaxScalerModel":
        cols = self.getInputCols()
        row = df.agg(
            *[x for i, c in enumerate(cols)
              for x in (F.min(_present(df, c)).alias(f"lo{i}"), F.max(_present(df, c)).alias(f"hi{i}"))]
        ).first()
        return ColumnMinMaxScalerModel(
            inputCols=cols,
            mins=[_num(row[f"lo{i}"]) for i in range(len(cols))],
            maxs=[_num(row[f"hi{i}"]) for i in range(len(cols))],
        )


class ColumnMinMaxScalerModel(Model, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    mins = Param(Params._dummy(), "mins", "fitted minimums", TypeConverters.toListFloat)
    maxs = Param(Params._dummy(), "maxs", "fitted maximums", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, mins=None, maxs=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, lo, hi in zip(self.getInputCols(), self.getOrDefault(self.mins), self.getOrDefault(self.maxs)):
            x = _present(df, c).cast("double")
            if hi == lo:
                out[c] = F.when(x.isNotNull(), F.lit(0.5))
            else:
                out[c] = (x - _lit_or_null(lo)) / F.lit(hi - lo)
        return df.withColumns(out)


class FillImputer(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill missing values with the mean, the exact or approximate median, or the mode.

    Missing is null, NaN in float columns, and blank text. The mode is the most
    frequent present value, the smallest on ties. Integer columns keep their
    type (a mean is truncated). A column without any present value stays as it
    is, or takes ``emptyFill`` when that is set.
    """

    emptyFill = Param(Params._dummy(), "emptyFill", "value for a column without present values", TypeConverters.toFloat)

    strategy = Param(Params._dummy(), "strategy", "mean, median, median_approx or mode",
                     TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, strategy="median", emptyFill=None):
        super().__init__()
        self._setDefault(strategy="median")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "FillImputerModel":
        cols, strategy = self.getInputCols(), self.getOrDefault(self.strategy)
        if strategy == "mode":
            fills = []
            for c in cols:
                top = (df.where(_present(df, c).isNotNull()).groupBy(c).count()
                       .orderBy(F.desc("count"), F.asc(c)).limit(1).collect())
                fills.append(top[0][c] if top else None)
        else:
            present = df.select(*[_present(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
            if strategy == "mean":
                aggs = [F.avg(f"v{i}") for i in range(len(cols))]
            elif strategy == "median":
                aggs = None
            elif strategy == "median_approx":
                aggs = [F.percentile_approx(f"v{i}", 0.5, 10000) for i in range(len(cols))]
            else:
                raise ValueError(f"unknown strategy {strategy!r}")
            if aggs is None:
                row = exact_quantiles(present, [f"v{i}" for i in range(len(cols))], [0.5]).first()
            else:
                row = present.agg(*aggs).first()
            fills = list(row)
        if self.isSet(self.emptyFill):
            fills = [self.getOrDefault(self.emptyFill) if v is None else v for v in fills]
        return FillImputerModel(inputCols=cols, fills=[json.dumps(v) for v in fills])


class FillImputerModel(Model, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    fills = Param(Params._dummy(), "fills", "fill value per column as JSON", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, fills=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fill_values(self) -> dict[str, object]:
        return {c: json.loads(v) for c, v in zip(self.getInputCols(), self.getOrDefault(self.fills))}

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, v in self.fill_values().items():
            if v is None:
                continue
            dtype = df.schema[c].dataType
            out[c] = F.coalesce(_present(df, c), F.lit(v).cast(dtype))
        return df.withColumns(out)


class SigmaCapper(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Clamp columns to mean -/+ n sample standard deviations, as double; null stays null."""

    nSigma = Param(Params._dummy(), "nSigma", "fence width in standard deviations", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, nSigma=3.0):
        super().__init__()
        self._setDefault(nSigma=3.0)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "FenceCapperModel":
        cols, n = self.getInputCols(), self.getOrDefault(self.nSigma)
        row = df.agg(
            *[x for i, c in enumerate(cols)
              for x in (F.avg(_present(df, c)).alias(f"m{i}"), F.stddev_samp(_present(df, c)).alias(f"s{i}"))]
        ).first()
        lows, highs = [], []
        for i in range(len(cols)):
            m, s = _num(row[f"m{i}"]), _num(row[f"s{i}"])
            lows.append(m - n * s)
            highs.append(m + n * s)
        return FenceCapperModel(inputCols=cols, lows=lows, highs=highs)


class FenceCapperModel(Model, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    lows = Param(Params._dummy(), "lows", "lower fences", TypeConverters.toListFloat)
    highs = Param(Params._dummy(), "highs", "upper fences", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, lows=None, highs=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, lo, hi in zip(self.getInputCols(), self.getOrDefault(self.lows), self.getOrDefault(self.highs)):
            x = _present(df, c).cast("double")
            if math.isnan(lo) or math.isnan(hi):
                out[c] = x
            else:
                out[c] = F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
        return df.withColumns(out)


class FixedOneHot(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column ``<prefix>_<label>`` per label, none dropped; the input is removed.

    The label list is fixed, so the output columns and their order never
    depend on which values occur; unknown or missing values give all zeros.
    """

    inputCol = Param(Params._dummy(), "inputCol", "column to encode", TypeConverters.toString)
    labels = Param(Params._dummy(), "labels", "labels in output order", TypeConverters.toListString)
    prefix = Param(Params._dummy(), "prefix", "output column prefix", TypeConverters.toString)
    dropInput = Param(Params._dummy(), "dropInput", "remove the input column", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol=None, labels=None, prefix=None, dropInput=True):
        super().__init__()
        self._setDefault(dropInput=True)
        self._set(**self._input_kwargs)

    def output_columns(self) -> list[str]:
        p = self.getOrDefault(self.prefix)
        return [f"{p}_{label}" for label in self.getOrDefault(self.labels)]

    def _transform(self, df: DataFrame) -> DataFrame:
        c = self.getOrDefault(self.inputCol)
        out = df.withColumns(
            {
                name: F.coalesce((F.col(c) == F.lit(label)).cast("int"), F.lit(0))
                for name, label in zip(self.output_columns(), self.getOrDefault(self.labels))
            }
        )
        return out.drop(c) if self.getOrDefault(self.dropInput) else out
