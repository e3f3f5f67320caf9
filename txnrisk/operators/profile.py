"""Table profiles computed with one aggregation per table, never one job per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from txnrisk.operators.quantiles import exact_quantiles


def _value(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v) if isinstance(dtype, (DoubleType, FloatType)) else v


def _rows_of(one: DataFrame, structs: list[Column]) -> DataFrame:
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: type, rows, columns, count, mean, sample std, min, max (as numbers)."""
    vals = df.select(*[_value(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i in range(len(cols)):
        v = F.col(f"v{i}")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    one = vals.agg(*aggs)
    ncols = len(df.columns)
    return _rows_of(one, [
        F.struct(
            F.lit(c).alias("column"), F.lit(df.schema[c].dataType.simpleString()).alias("type"),
            F.col("_rows").alias("rows"), F.lit(ncols).alias("columns"), F.col(f"n{i}").alias("count"),
            F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ])


def numeric_profile(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Nulls, mean, sample std, min, quartiles and max per column (NaN counts as null)."""
    vals = df.select(*[_value(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i in range(len(cols)):
        v = F.col(f"v{i}")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        if not exact:
            aggs += [F.percentile_approx(v, q, accuracy).alias(f"q{k + 1}{i}") for k, q in enumerate((0.25, 0.5, 0.75))]
    one = vals.agg(*aggs)
    if exact:
        q = exact_quantiles(vals, [f"v{i}" for i in range(len(cols))], [0.25, 0.5, 0.75])
        one = one.crossJoin(q.select(*[
            F.col(f"v{i}__q{k}").alias(f"q{k + 1}{i}") for i in range(len(cols)) for k in range(3)
        ]))
    return _rows_of(one, [
        F.struct(
            F.lit(c).alias("column"), (F.col("_rows") - F.col(f"n{i}")).alias("nulls"),
            F.try_divide(F.lit(100.0) * (F.col("_rows") - F.col(f"n{i}")), F.col("_rows")).alias("null_pct"),
            F.col(f"n{i}").alias("present"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"), F.col(f"q1{i}").cast("double").alias("q25"),
            F.col(f"q2{i}").cast("double").alias("median"), F.col(f"q3{i}").cast("double").alias("q75"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ])


def top_values(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """Per text column: the k most frequent values (null is a value) and the distinct count.

    Each column is a distributed count per value; the top-k is a bounded
    per-partition selection, and the distinct count is an aggregate of the
    same counts, so no column's values meet in one task.
    """
    out = None
    for c in cols:
        counts = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("count"))
        distinct = counts.agg(F.count(F.lit(1)).alias("distinct"))
        top = counts.orderBy(F.desc("count"), F.asc_nulls_last("value")).limit(k)
        ranked = top.select(
            F.lit(c).alias("column"),
            # A window over the k selected rows only.
            F.row_number().over(Window.orderBy(F.desc("count"), F.asc_nulls_last("value")))
            .cast("int").alias("rank"),
            F.col("value").cast("string").alias("value"), "count",
        ).crossJoin(F.broadcast(distinct))
        out = ranked if out is None else out.unionByName(ranked)
    return out
