"""Exact evaluation of binary scores: confusion counts, curves, areas, thresholds.

All functions take a frame with grouping columns (model, split, fold ...), a
score in [0, 1] and a 0/1 label; a row is predicted positive when
``score >= threshold``.

Curves need, for every distinct score, the labels scored below it. Rows are first
counted per distinct score; Spark sorts these into ranges, and running sums inside the
ranges and over the ranges' totals finish the job. No task holds a whole model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import safe_ratio
from txnrisk.operators.ordering import with_sums_below


def _g(group: Sequence[str]) -> list[str]:
    return list(group)


def confusion(df: DataFrame, group: Sequence[str], threshold: float | Column = 0.5,
              score: str = "score", label: str = "label") -> DataFrame:
    """tn, fp, fn, tp per group."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    pred = F.col(score) >= t
    y = F.col(label) == 1
    return df.groupBy(*_g(group)).agg(
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(pred & y).alias("tp"),
    )


def rates(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Accuracy and positive-class precision, recall, F1; 0 on a zero denominator."""
    return {
        "accuracy": safe_ratio(tp + tn, tp + tn + fp + fn),
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
    }


def binary_metrics(df: DataFrame, group: Sequence[str], threshold: float = 0.5,
                   score: str = "score", label: str = "label") -> DataFrame:
    cm = confusion(df, group, threshold, score, label)
    r = rates(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return cm.select(*_g(group), "tn", "fp", "fn", "tp", *[v.alias(k) for k, v in r.items()])


def score_table(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """One row per group and distinct score.

    Columns: group, ``score``, ``pos``/``neg`` (rows at this score),
    ``pos_below``/``neg_below`` (rows scored lower), ``P``/``N`` (group totals).
    """
    g = _g(group)
    y = F.col(label) == 1
    counts = df.groupBy(*g, F.col(score).alias("score")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg")
    )
    sums = with_sums_below(counts, g, "score", ["pos", "neg"])
    return sums.select(*g, "score", "pos", "neg", "pos_below", "neg_below", F.col("pos_all").alias("P"), F.col("neg_all").alias("N"))


def roc_auc(table: DataFrame, group: Sequence[str]) -> DataFrame:
    """Exact ROC AUC with ties counting one half; null when a class is absent."""
    g = _g(group)
    # In doubles: the product of two counts can exceed a long.
    pairs = F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / F.lit(2.0)))
    return table.groupBy(*g).agg(
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        (pairs / (F.first("P").cast("double") * F.first("N"))).alias("roc_auc"),
    ).withColumn(
        "roc_auc", F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("roc_auc"))
    )


def table_metrics(table: DataFrame, group: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Confusion counts and rates per group at one threshold, from a score table."""
    above = F.col("score") >= threshold
    cells = {"tn": (~above, "neg"), "fp": (above, "neg"), "fn": (~above, "pos"), "tp": (above, "pos")}
    cm = table.groupBy(*_g(group)).agg(*[F.sum(F.when(side, F.col(c)).otherwise(0)).alias(k) for k, (side, c) in cells.items()])
    r = rates(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return cm.select(*_g(group), *cells, *[v.alias(k) for k, v in r.items()])


def largest_gap(table: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group the largest distance between the distributions of positive and negative rows.

    That is the two-sample Kolmogorov-Smirnov statistic, null when a side has no rows.
    """
    shares = [F.try_divide((F.col(f"{c}_below") + F.col(c)).cast("double"), F.col(t)) for c, t in (("pos", "P"), ("neg", "N"))]
    return table.groupBy(*_g(group)).agg(F.max(F.abs(shares[0] - shares[1])).alias("gap"))


def pr_curve(table: DataFrame, group: Sequence[str]) -> DataFrame:
    """Precision and recall at every distinct score as threshold."""
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    return table.select(
        *_g(group),
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.when(F.col("P") > 0, tp / F.col("P")).alias("recall"),
        "pos",
        "P",
    )


def average_precision(curve: DataFrame, group: Sequence[str]) -> DataFrame:
    """Step-sum average precision: sum of recall gains times precision."""
    return curve.groupBy(*_g(group)).agg(
        F.when(F.first("P") > 0, F.sum(F.col("pos") * F.col("precision")) / F.first("P")).alias(
            "average_precision"
        )
    )


def threshold_for_precision(curve: DataFrame, group: Sequence[str], target: float = 0.70,
                            review_ratio: float = 0.4) -> DataFrame:
    """Highest-recall cut-off reaching the target precision, else the highest-F1 one.

    Ties go to the lowest threshold in both rules.
    """
    g = _g(group)
    f1 = safe_ratio(F.lit(2) * F.col("tp"), F.col("tp") + F.col("fp") + F.col("P"))
    c = curve.withColumn("f1", f1).withColumn("recall0", F.coalesce(F.col("recall"), F.lit(0.0)))
    cand = F.struct("threshold", "precision", "recall", "f1")
    ok = F.col("precision") >= target
    best_ok = F.max_by(F.when(ok, cand), F.when(ok, F.struct(F.col("recall0"), -F.col("threshold"))))
    best_f1 = F.max_by(cand, F.struct(F.col("f1"), -F.col("threshold")))
    chosen = c.groupBy(*g).agg(best_ok.alias("_ok"), best_f1.alias("_f1"))
    pick = F.coalesce(F.col("_ok"), F.col("_f1"))
    return chosen.select(
        *g,
        pick["threshold"].alias("decision_threshold"),
        (pick["threshold"] * F.lit(review_ratio)).alias("review_threshold"),
        pick["precision"].alias("precision"),
        pick["recall"].alias("recall"),
        pick["f1"].alias("f1"),
        F.col("_ok").isNull().alias("fallback"),
    )


def grid_index(score: Column, steps: int = 100) -> Column:
    """Largest i with i / steps <= score (exact for the double values i / steps)."""
    j = F.floor(score * steps).cast("int")
    up = F.when((j + 1) / F.lit(float(steps)) <= score, j + 1).otherwise(j)
    return F.when(up / F.lit(float(steps)) > score, up - 1).otherwise(up)


def f1_sweep(df: DataFrame, group: Sequence[str], steps: int = 100, score: str = "score",
             label: str = "label", default: float = 0.5) -> DataFrame:
    """Precision, recall and F1 at thresholds i / steps, i = 1 .. steps - 1, with the best one.

    Rows are first counted per grid cell (at most steps + 1 per group); the
    per-threshold sums come from joining that small table with the grid.
    """
    g = _g(group)
    spark = df.sparkSession
    y = F.col(label) == 1
    cells = df.groupBy(*g, grid_index(F.col(score), steps).alias("_j")).agg(
        F.count_if(y).alias("_p"), F.count_if(~y).alias("_n")
    )
    grid = spark.range(1, steps).select(F.col("id").cast("int").alias("_i"))
    per = cells.crossJoin(F.broadcast(grid)).groupBy(*g, "_i").agg(
        F.sum(F.when(F.col("_j") >= F.col("_i"), F.col("_p")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("_j") >= F.col("_i"), F.col("_n")).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("_j") < F.col("_i"), F.col("_p")).otherwise(0)).alias("fn"),
    )
    r = rates(F.lit(0), F.col("fp"), F.col("fn"), F.col("tp"))
    per = per.select(
        *g, (F.col("_i") / F.lit(float(steps))).alias("threshold"), "tp", "fp", "fn",
        r["precision"].alias("precision"), r["recall"].alias("recall"), r["f1"].alias("f1"),
    )
    w = Window.partitionBy(*g)
    best = F.max_by(F.col("threshold"), F.struct(F.col("f1"), -F.col("threshold"))).over(w)
    top = F.max("f1").over(w)
    chosen = F.when(top > 0, best).otherwise(F.lit(default))
    return per.withColumn("_best", chosen).withColumn(
        "is_best", F.abs(F.col("threshold") - F.col("_best")) < 1e-12
    ).withColumnRenamed("_best", "best_threshold")
