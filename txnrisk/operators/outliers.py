"""Outlier fences, flags, capping and removal.

Fences are a one-row DataFrame (``<c>_lo``, ``<c>_hi`` per column) computed by
one aggregation and broadcast onto the rows, so no statistic is collected to
the driver and the row side is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.quantiles import exact_quantiles


def iqr_fences(df: DataFrame, cols: Iterable[str], k: float = 1.5, exact: bool = True,
               accuracy: int = 10000) -> DataFrame:
    """``p25 - k*IQR`` and ``p75 + k*IQR`` per column over present values.

    Exact quartiles are discrete (an observed value, never interpolated);
    ``exact=False`` uses ``percentile_approx`` for very large tables.
    """
    cols = list(cols)
    if exact:
        q = exact_quantiles(df, cols, [0.25, 0.75]).select(
            *[x for c in cols for x in (F.col(f"{c}__q0").alias(f"{c}_q1"), F.col(f"{c}__q1").alias(f"{c}_q3"))]
        )
    else:
        q = df.agg(*[x for c in cols for x in (
            F.percentile_approx(c, 0.25, accuracy).alias(f"{c}_q1"),
            F.percentile_approx(c, 0.75, accuracy).alias(f"{c}_q3"),
        )])
    out = []
    for c in cols:
        q1, q3 = F.col(f"{c}_q1").cast("double"), F.col(f"{c}_q3").cast("double")
        out += [(q1 - F.lit(k) * (q3 - q1)).alias(f"{c}_lo"), (q3 + F.lit(k) * (q3 - q1)).alias(f"{c}_hi")]
    return q.select(*out)


def sigma_fences(df: DataFrame, cols: Iterable[str], n_sigma: float = 3.0) -> DataFrame:
    """``mean -/+ n * sample std`` per column over present values."""
    cols = list(cols)
    stats = df.agg(
        *[x for c in cols for x in (F.avg(c).alias(f"{c}_m"), F.stddev_samp(c).alias(f"{c}_s"))]
    )
    out = []
    for c in cols:
        m, s = F.col(f"{c}_m"), F.col(f"{c}_s")
        out += [(m - F.lit(n_sigma) * s).alias(f"{c}_lo"), (m + F.lit(n_sigma) * s).alias(f"{c}_hi")]
    return stats.select(*out)


def _outside(c: str) -> Column:
    v = F.col(c)
    return F.coalesce((v < F.col(f"{c}_lo")) | (v > F.col(f"{c}_hi")), F.lit(False))


def with_fences(df: DataFrame, fences: DataFrame) -> DataFrame:
    return df.crossJoin(F.broadcast(fences))


def _drop_fences(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.drop(*[f"{c}_{s}" for c in cols for s in ("lo", "hi")])


def flag_outliers(df: DataFrame, fences: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Boolean ``<c>_outlier``: strictly outside the fences; null values are not outliers."""
    cols = list(cols)
    out = with_fences(df, fences).withColumns({f"{c}_outlier": _outside(c) for c in cols})
    return _drop_fences(out, cols)


def cap_outliers(df: DataFrame, fences: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Clamp values to the fences as double; null stays null."""
    cols = list(cols)
    capped = {}
    for c in cols:
        v, lo, hi = F.col(c).cast("double"), F.col(f"{c}_lo"), F.col(f"{c}_hi")
        capped[c] = F.when(v < lo, lo).when(v > hi, hi).otherwise(v)
    return _drop_fences(with_fences(df, fences).withColumns(capped), cols)


def remove_outliers(df: DataFrame, fences: DataFrame, cols: Iterable[str], min_outliers: int = 2) -> DataFrame:
    """Drop rows that are outliers in at least ``min_outliers`` columns; adds ``outlier_count``."""
    cols = list(cols)
    count = sum((_outside(c).cast("int") for c in cols), F.lit(0))
    out = with_fences(df, fences).withColumn("outlier_count", count).where(F.col("outlier_count") < min_outliers)
    return _drop_fences(out, cols)


def outlier_report(df: DataFrame, fences: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Per column: fences, present values, counts and shares below and above."""
    cols = list(cols)
    joined = with_fences(df, fences)
    aggs = []
    for c in cols:
        v = F.col(c)
        aggs += [
            F.first(f"{c}_lo").alias(f"{c}__lo"),
            F.first(f"{c}_hi").alias(f"{c}__hi"),
            F.count(v).alias(f"{c}__n"),
            F.count_if(v < F.col(f"{c}_lo")).alias(f"{c}__below"),
            F.count_if(v > F.col(f"{c}_hi")).alias(f"{c}__above"),
        ]
    one = joined.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"{c}__lo").alias("lower"),
                    F.col(f"{c}__hi").alias("upper"),
                    F.col(f"{c}__n").alias("present"),
                    F.col(f"{c}__below").alias("below"),
                    F.col(f"{c}__above").alias("above"),
                )
                for c in cols
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.*").withColumns(
        {
            "below_pct": F.try_divide(F.lit(100.0) * F.col("below"), F.col("present")),
            "above_pct": F.try_divide(F.lit(100.0) * F.col("above"), F.col("present")),
        }
    )
