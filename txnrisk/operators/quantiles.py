"""Exact discrete quantiles without a single-task merge.

The q-quantile of a column is the smallest present value v with at least a
share q of the present values <= v (an observed value, never interpolated).
Spark's ``percentile_disc`` gets it right but merges one count per distinct
value in the final task of a global aggregate. Here every column becomes
(column, value, count) rows by a distributed count. Spark sorts these into ranges,
and running sums of the counts tell where each quantile falls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ordering import with_sums_below


def exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """One row with ``<col>__q<j>`` = the qs[j]-quantile of each column (null when nothing is present).

    Columns are read as double; null and NaN are not present values.
    """
    cols, qs = list(cols), list(qs)
    spark = df.sparkSession
    pairs = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("_c"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(cols)
        ])).alias("_p")
    ).select("_p._c", "_p._v").where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = pairs.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"))
    cum = with_sums_below(counts, ["_c"], "_v", ["_n"])

    # One target rank per quantile: a bounded broadcast side of len(qs) rows.
    targets = spark.createDataFrame([(j, float(q)) for j, q in enumerate(qs)], "_j int, _q double")
    hits = cum.crossJoin(F.broadcast(targets)).withColumn(
        "_target", F.greatest(F.ceil(F.col("_q") * F.col("_n_all")), F.lit(1))
    ).where((F.col("_n_below") + F.col("_n") >= F.col("_target")) & (F.col("_n_below") < F.col("_target")))
    keyed = hits.select(F.concat_ws("_", F.col("_c").cast("string"), F.col("_j").cast("string")).alias("_key"), "_v")
    names = {f"{i}_{j}": f"{c}__q{j}" for i, c in enumerate(cols) for j in range(len(qs))}
    out = keyed.groupBy().pivot("_key", list(names)).agg(F.first("_v"))
    return out.select(*[F.col(f"`{k}`").alias(v) for k, v in names.items()])
