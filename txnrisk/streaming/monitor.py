"""Statistics of live predictions in consecutive groups, carried across micro-batches.

Predictions of a topic partition are numbered in the order of their offsets. Every
micro-batch writes the groups that it changed, and each partition's last group even if
unchanged. The next micro-batch goes on from there: the last group tells the next number,
and an unfinished group is added to. So a micro-batch reads a row per partition of earlier
results, and one that is repeated after a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the parts of a group are put together, per column.
_MERGED = {"size": F.sum, "first_offset": F.min, "last_offset": F.max, "probabilities": F.sum, "squares": F.sum, "flagged": F.sum,
           "high": F.sum, "medium": F.sum, "min_inference_ms": F.min, "inference_ms": F.sum, "max_inference_ms": F.max}


def changed_groups(scored: DataFrame, last: DataFrame | None, review: float, size: int = 100) -> DataFrame:
    """The groups after one more micro-batch, with running sums in place of means.

    ``scored`` has ``partition``, ``offset``, ``probability`` and ``inference_ms``, one row per
    prediction; ``last`` has each partition's last group so far. ``is_last`` marks
    the last groups of the result.
    """
    row = F.row_number().over(Window.partitionBy("partition").orderBy("offset")) - 1
    if last is not None:
        # A row per topic partition.
        start = last.select("partition", (F.col("batch_no") * size + F.col("size")).alias("_start"))
        scored = scored.join(F.broadcast(start), "partition", "left")
    else:
        scored = scored.withColumn("_start", F.lit(0))
    number = F.coalesce("_start", F.lit(0)) + row
    p, ms = F.col("probability"), F.col("inference_ms")
    groups = scored.withColumn("batch_no", F.floor(number / size).cast("long")).groupBy("partition", "batch_no").agg(
        F.count(F.lit(1)).alias("size"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum(p).alias("probabilities"), F.sum(p * p).alias("squares"), F.count_if(p >= review).alias("flagged"),
        F.count_if(p > 0.7).alias("high"), F.count_if((p > 0.5) & (p <= 0.7)).alias("medium"),
        F.min(ms).alias("min_inference_ms"), F.sum(ms).alias("inference_ms"), F.max(ms).alias("max_inference_ms"))
    if last is not None:
        groups = groups.unionByName(last.select(groups.columns)).groupBy("partition", "batch_no").agg(
            *[merge(c).alias(c) for c, merge in _MERGED.items()])
    newest = F.max("batch_no").over(Window.partitionBy("partition"))
    return groups.withColumn("is_last", F.col("batch_no") == newest)


def group_statistics(groups: DataFrame) -> DataFrame:
    """One row per partition and group from what all micro-batches wrote; the fullest version counts."""
    state = F.struct("size", *[c for c in _MERGED if c != "size"])
    g = groups.groupBy("partition", "batch_no").agg(F.max(state).alias("g")).select("partition", "batch_no", "g.*")
    mean = F.col("probabilities") / F.col("size")
    return g.select(
        "partition", "batch_no", "size", "first_offset", "last_offset", mean.alias("mean_probability"),
        F.sqrt(F.greatest(F.col("squares") / F.col("size") - mean * mean, F.lit(0.0))).alias("std_probability"),
        "flagged", (F.col("size") - F.col("flagged")).alias("cleared"), "high", "medium",
        (F.col("size") - F.col("high") - F.col("medium")).alias("low"),
        "min_inference_ms", (F.col("inference_ms") / F.col("size")).alias("mean_inference_ms"), "max_inference_ms")
