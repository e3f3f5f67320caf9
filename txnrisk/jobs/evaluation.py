"""Evaluation jobs over stored model scores: metrics, curves, thresholds, summaries.

Scores are ``txn_scores`` rows with a non-null score; the label is
``is_fraud`` and a row is predicted positive when ``score >= threshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import safe_ratio
from txnrisk.operators import decisions as D
from txnrisk.operators import metrics as M
from txnrisk.session import configure
from txnrisk.sources.tables import txn_scores

MODEL_SPLIT = ["model_name", "split"]


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return (
        txn_scores(spark, data_dir)
        .where(F.col("score").isNotNull())
        .withColumn("label", F.col("is_fraud"))
    )


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp per model and split."""
    return M.confusion(scored_rows(spark, data_dir), MODEL_SPLIT, threshold)


_S = "s AS (SELECT *, is_fraud AS label FROM txn_scores WHERE score IS NOT NULL)"
_CM = """count(*) FILTER (WHERE score < {t} AND label = 0) AS tn, count(*) FILTER (WHERE score >= {t} AND label = 0) AS fp,
  count(*) FILTER (WHERE score < {t} AND label = 1) AS fn, count(*) FILTER (WHERE score >= {t} AND label = 1) AS tp"""

CONFUSION_MATRIX_SQL = f"""
WITH {_S} SELECT model_name, split, {_CM.format(t=0.5)} FROM s GROUP BY 1, 2
"""


_RATES = """CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1"""


def binary_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall and F1 of the fraud class per model and split."""
    m = M.binary_metrics(scored_rows(spark, data_dir), MODEL_SPLIT, threshold)
    return m.select(*MODEL_SPLIT, "accuracy", "precision", "recall", "f1")


BINARY_METRICS_SQL = f"""
WITH {_S}, c AS (SELECT model_name, split, {_CM.format(t=0.5)} FROM s GROUP BY 1, 2)
SELECT model_name, split, {_RATES} FROM c
"""


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages (test rows)."""
    rows = scored_rows(spark, data_dir).where(F.col("split") == "test")
    cm = M.confusion(rows, ["model_name"], threshold)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    one = M.rates(tn, fp, fn, tp)
    zero = M.rates(tp, fn, fp, tn)
    per = cm.select(
        "model_name",
        F.explode(
            F.array(
                F.struct(F.lit("0").alias("class"), zero["precision"].alias("precision"),
                         zero["recall"].alias("recall"), zero["f1"].alias("f1"), (tn + fp).alias("support")),
                F.struct(F.lit("1").alias("class"), one["precision"].alias("precision"),
                         one["recall"].alias("recall"), one["f1"].alias("f1"), (tp + fn).alias("support")),
            )
        ).alias("r"),
    ).select("model_name", "r.*")
    total = F.sum("support")
    avgs = per.groupBy("model_name").agg(
        F.explode(
            F.array(
                F.struct(F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
                         F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support")),
                F.struct(F.lit("weighted avg").alias("class"),
                         safe_ratio(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
                         safe_ratio(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
                         safe_ratio(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
                         total.alias("support")),
            )
        ).alias("r")
    ).select("model_name", "r.*")
    return per.unionByName(avgs)


CLASSIFICATION_REPORT_SQL = f"""
WITH {_S}, c AS (SELECT model_name, {_CM.format(t=0.5)} FROM s WHERE split = 'test' GROUP BY 1),
per AS (
  SELECT model_name, '0' AS class, CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS recall,
    CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f1, tn + fp AS support FROM c
  UNION ALL
  SELECT model_name, '1', CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END, tp + fn FROM c)
SELECT * FROM per
UNION ALL SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM per GROUP BY 1
UNION ALL SELECT model_name, 'weighted avg',
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END, sum(support) FROM per GROUP BY 1
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model and split, ties counting one half."""
    table = M.score_table(scored_rows(spark, data_dir), MODEL_SPLIT)
    return M.roc_auc(table, MODEL_SPLIT)


_AUC = """d AS (SELECT {g}, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM s {where} GROUP BY ALL),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {g} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
        coalesce(sum(pos) OVER (PARTITION BY {g} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
        sum(pos) OVER (PARTITION BY {g}) AS P, sum(neg) OVER (PARTITION BY {g}) AS N FROM d)"""

ROC_AUC_SQL = f"""
WITH {_S}, {_AUC.format(g='model_name, split', where='')}
SELECT model_name, split, CAST(max(P) AS BIGINT) AS positives, CAST(max(N) AS BIGINT) AS negatives,
  CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (max(P) * max(N)) END AS roc_auc
FROM c GROUP BY 1, 2
"""


def _test_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scored_rows(spark, data_dir).where(F.col("split") == "test")
    return M.pr_curve(M.score_table(rows, ["model_name"]), ["model_name"])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct test score per model."""
    return _test_curve(spark, data_dir).select("model_name", "threshold", "tp", "fp", "precision", "recall")


_CURVE = """cv AS (SELECT model_name, score AS threshold, CAST(P - pos_below AS BIGINT) AS tp, CAST(N - neg_below AS BIGINT) AS fp,
  (P - pos_below) / (P - pos_below + N - neg_below) AS precision,
  CASE WHEN P > 0 THEN (P - pos_below) / P END AS recall, pos, P FROM c)"""

PR_CURVE_SQL = f"""
WITH {_S}, {_AUC.format(g='model_name', where="WHERE split = 'test'")}, {_CURVE}
SELECT model_name, threshold, tp, fp, precision, recall FROM cv
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-sum average precision per model on test rows."""
    return M.average_precision(_test_curve(spark, data_dir), ["model_name"])


AVERAGE_PRECISION_SQL = f"""
WITH {_S}, {_AUC.format(g='model_name', where="WHERE split = 'test'")}, {_CURVE}
SELECT model_name, CASE WHEN max(P) > 0 THEN sum(pos * precision) / max(P) END AS average_precision
FROM cv GROUP BY 1
"""


def threshold_for_precision(spark: SparkSession, data_dir: str, target: float = 0.70) -> DataFrame:
    """Decision threshold per model on validation rows; review threshold = 0.4 x decision."""
    rows = scored_rows(spark, data_dir).where(F.col("split") == "validation")
    curve = M.pr_curve(M.score_table(rows, ["model_name"]), ["model_name"])
    return M.threshold_for_precision(curve, ["model_name"], target)


THRESHOLD_FOR_PRECISION_SQL = f"""
WITH {_S}, {_AUC.format(g='model_name', where="WHERE split = 'validation'")}, {_CURVE},
f AS (SELECT *, coalesce(recall, 0.0) AS r0,
        CASE WHEN tp + fp + P = 0 THEN 0.0 ELSE 2 * tp / (tp + fp + P) END AS f1 FROM cv),
ok AS (SELECT model_name, threshold, precision, recall, f1 FROM f WHERE precision >= 0.7
       QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY r0 DESC, threshold) = 1),
fb AS (SELECT model_name, threshold, precision, recall, f1 FROM f
       QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1)
SELECT fb.model_name, coalesce(ok.threshold, fb.threshold) AS decision_threshold,
  0.4 * coalesce(ok.threshold, fb.threshold) AS review_threshold,
  coalesce(ok.precision, fb.precision) AS precision, coalesce(ok.recall, fb.recall) AS recall,
  coalesce(ok.f1, fb.f1) AS f1, ok.threshold IS NULL AS fallback
FROM fb LEFT JOIN ok USING (model_name)
"""


def threshold_f1_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 at 0.01 .. 0.99 per model on validation rows, marking the best threshold."""
    rows = scored_rows(spark, data_dir).where(F.col("split") == "validation")
    return M.f1_sweep(rows, ["model_name"]).select(
        "model_name", "threshold", "precision", "recall", "f1", "is_best"
    )


_SWEEP = """g AS (SELECT range AS i, range / 100.0 AS threshold FROM range(1, 100)),
sw AS (SELECT s.model_name, g.threshold, count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 0) AS fp,
         count(*) FILTER (WHERE s.score < g.threshold AND s.label = 1) AS fn
       FROM s CROSS JOIN g WHERE s.split = 'validation' GROUP BY 1, 2),
m AS (SELECT model_name, threshold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
        CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM sw),
b AS (SELECT model_name, CASE WHEN max(f1) > 0 THEN arg_min(threshold, (-f1, threshold)) ELSE 0.5 END AS best FROM m GROUP BY 1)"""

THRESHOLD_F1_SWEEP_SQL = f"""
WITH {_S}, {_SWEEP}
SELECT m.model_name, m.threshold, precision, recall, f1, abs(m.threshold - b.best) < 1e-12 AS is_best
FROM m JOIN b USING (model_name)
"""


def threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics and confusion counts at 0.5 and at the threshold tuned on validation."""
    rows = scored_rows(spark, data_dir)
    sweep = M.f1_sweep(rows.where(F.col("split") == "validation"), ["model_name"])
    tuned = sweep.where("is_best").select("model_name", F.col("threshold").alias("t"))
    default = tuned.select("model_name", F.lit(0.5).alias("t"))
    settings = default.withColumn("setting", F.lit("default")).unionByName(
        tuned.withColumn("setting", F.lit("tuned"))
    )
    # At most two settings per model: a bounded, broadcast side.
    test = rows.where(F.col("split") == "test").join(F.broadcast(settings), "model_name")
    cm = M.confusion(test, ["model_name", "setting", "t"], F.col("t"))
    r = M.rates(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return cm.select(
        "model_name", "setting", F.col("t").alias("threshold"), "tn", "fp", "fn", "tp",
        r["precision"].alias("precision"), r["recall"].alias("recall"), r["f1"].alias("f1"),
    )


THRESHOLD_COMPARISON_SQL = f"""
WITH {_S}, {_SWEEP},
st AS (SELECT model_name, 'default' AS setting, 0.5 AS t FROM b UNION ALL SELECT model_name, 'tuned', best FROM b),
c AS (SELECT st.model_name, st.setting, st.t,
        count(*) FILTER (WHERE s.score < st.t AND s.label = 0) AS tn, count(*) FILTER (WHERE s.score >= st.t AND s.label = 0) AS fp,
        count(*) FILTER (WHERE s.score < st.t AND s.label = 1) AS fn, count(*) FILTER (WHERE s.score >= st.t AND s.label = 1) AS tp
      FROM st JOIN s ON s.model_name = st.model_name AND s.split = 'test' GROUP BY 1, 2, 3)
SELECT model_name, setting, t AS threshold, tn, fp, fn, tp,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""


def _fold_metrics(rows: DataFrame) -> DataFrame:
    """precision, recall, f1 at 0.5 and roc_auc per model and fold of train rows."""
    train = rows.where((F.col("split") == "train") & F.col("fold").isNotNull())
    g = ["model_name", "fold"]
    table = M.score_table(train, g)
    m = M.table_metrics(table, g).select(*g, "precision", "recall", "f1")
    return m.join(M.roc_auc(table, g).select(*g, "roc_auc"), g)


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each out-of-fold metric over the folds, with the best fold."""
    per = _fold_metrics(scored_rows(spark, data_dir))
    long = per.select(
        "model_name", "fold",
        F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value"))
                            for k in ("precision", "recall", "f1", "roc_auc")])).alias("r"),
    ).select("model_name", "fold", "r.*")
    return long.groupBy("model_name", "metric").agg(
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std_pop"),
        F.stddev_samp("value").alias("std_sample"),
        F.max_by("fold", F.when(F.col("value").isNotNull(), F.struct("value", -F.col("fold")))).alias("best_fold"),
        F.max("value").alias("best_value"),
    )


_FOLDS = f"""{_AUC.format(g='model_name, fold', where="WHERE split = 'train' AND fold IS NOT NULL")},
auc AS (SELECT model_name, fold, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (max(P) * max(N)) END AS roc_auc
        FROM c GROUP BY 1, 2),
cm AS (SELECT model_name, fold, {_CM.format(t=0.5)} FROM s WHERE split = 'train' AND fold IS NOT NULL GROUP BY 1, 2),
pf AS (SELECT cm.model_name, cm.fold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1, auc.roc_auc
       FROM cm JOIN auc USING (model_name, fold))"""

FOLD_SUMMARY_SQL = f"""
WITH {_S}, {_FOLDS},
lg AS (SELECT model_name, fold, 'precision' AS metric, precision AS value FROM pf
  UNION ALL SELECT model_name, fold, 'recall', recall FROM pf
  UNION ALL SELECT model_name, fold, 'f1', f1 FROM pf
  UNION ALL SELECT model_name, fold, 'roc_auc', roc_auc FROM pf)
SELECT model_name, metric, avg(value) AS mean, stddev_pop(value) AS std_pop, stddev_samp(value) AS std_sample,
  CAST(arg_min(fold, (-value, fold)) FILTER (WHERE value IS NOT NULL) AS INTEGER) AS best_fold, max(value) AS best_value
FROM lg GROUP BY 1, 2
"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard: CV F1, validation F1, test metrics; best model chosen on validation."""
    rows = scored_rows(spark, data_dir)
    # One pass counts the outcomes of every split and fold; only the areas need the test scores again.
    rows = rows.withColumn("fold", F.when(F.col("split") == "train", F.col("fold")))
    per = M.binary_metrics(rows, ["model_name", "split", "fold"])

    def of(split: str, metric: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(metric)))

    in_fold = (F.col("split") == "train") & F.col("fold").isNotNull()
    board = per.groupBy("model_name").agg(
        F.avg(F.when(in_fold, F.col("f1"))).alias("cv_f1"), of("validation", "f1").alias("validation_f1"),
        *[of("test", m).alias(f"test_{m}") for m in ("precision", "recall", "f1")])
    auc = M.roc_auc(M.score_table(rows.where(F.col("split") == "test"), ["model_name"]), ["model_name"]).select(
        "model_name", F.col("roc_auc").alias("test_roc_auc"))
    board = board.join(auc, "model_name", "left")
    # One row per model: a global window over the leaderboard is a handful of rows.
    best = F.first("model_name").over(
        Window.orderBy(F.desc_nulls_last("validation_f1"), "model_name").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return board.withColumn("is_best", F.col("model_name") == best).select(
        "model_name", "cv_f1", "validation_f1", "test_precision", "test_recall", "test_f1", "test_roc_auc", "is_best"
    )


COMPARE_MODELS_SQL = f"""
WITH {_S}, {_FOLDS},
cv AS (SELECT model_name, avg(f1) AS cv_f1 FROM pf GROUP BY 1),
vc AS (SELECT model_name, {_CM.format(t=0.5)} FROM s WHERE split = 'validation' GROUP BY 1),
v AS (SELECT model_name, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS validation_f1 FROM vc),
tc AS (SELECT model_name, {_CM.format(t=0.5)} FROM s WHERE split = 'test' GROUP BY 1),
t AS (SELECT model_name, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS test_precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS test_recall,
        CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS test_f1 FROM tc),
td AS (SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
       FROM s WHERE split = 'test' GROUP BY ALL),
tcum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb,
           sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N FROM td),
ta AS (SELECT model_name, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (nb + neg / 2.0)) / (max(P) * max(N)) END AS test_roc_auc
       FROM tcum GROUP BY 1),
bd AS (SELECT * FROM cv FULL JOIN v USING (model_name) FULL JOIN t USING (model_name) FULL JOIN ta USING (model_name))
SELECT model_name, cv_f1, validation_f1, test_precision, test_recall, test_f1, test_roc_auc,
  model_name = first(model_name) OVER (ORDER BY validation_f1 DESC NULLS LAST, model_name
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS is_best
FROM bd
"""


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Counts of test scores in equal-width bins from min to max, per model and label."""
    rows = scored_rows(spark, data_dir).where(F.col("split") == "test")
    rng = rows.groupBy("model_name").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("score") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    )
    # One range row per model: a bounded broadcast side.
    j = rows.join(F.broadcast(rng), "model_name").withColumn("bin", b).withColumn("_w", width)
    return j.groupBy("model_name", "bin", "is_fraud").agg(
        (F.first("lo") + (F.col("bin") - 1) * F.first("_w")).alias("left_edge"),
        F.count(F.lit(1)).alias("count"),
    )


SCORE_HISTOGRAM_SQL = f"""
WITH {_S}, t AS (SELECT * FROM s WHERE split = 'test'),
r AS (SELECT model_name, min(score) lo, max(score) hi, (max(score) - min(score)) / 100 AS w FROM t GROUP BY 1),
b AS (SELECT t.model_name, t.is_fraud, r.lo, r.w,
        CAST(CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((t.score - r.lo) / r.w) AS INTEGER) + 1, 100) END AS INTEGER) AS bin
      FROM t JOIN r USING (model_name))
SELECT model_name, bin, is_fraud, min(lo) + (bin - 1) * min(w) AS left_edge, count(*) AS count FROM b GROUP BY 1, 2, 3
"""


def tiered_decision(spark: SparkSession, data_dir: str, decision: float = 0.5, review: float = 0.2) -> DataFrame:
    """Approve / review / block decisions with confidence for test scores."""
    rows = scored_rows(spark, data_dir).where(F.col("split") == "test")
    cols = D.decision_columns(F.col("score"), decision, review)
    return rows.select("txn_id", "model_name", *[v.alias(k) for k, v in cols.items()])


TIERED_DECISION_SQL = f"""
WITH {_S}
SELECT txn_id, model_name, CASE WHEN score >= 0.2 THEN 1 ELSE 0 END AS prediction,
  CASE WHEN score >= 0.2 THEN 'Fraud' ELSE 'Legitimate' END AS status,
  CASE WHEN score >= 0.5 THEN 'Auto-Block' WHEN score >= 0.2 THEN 'Manual Review' ELSE 'Auto-Approve' END AS action,
  round(CASE WHEN score >= 0.2 THEN score * 100 ELSE (1 - score) * 100 END, 2) AS confidence
FROM s WHERE split = 'test'
"""


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged and cleared counts, means and risk bands per model on test scores."""
    rows = scored_rows(spark, data_dir).where(F.col("split") == "test")
    return D.risk_bands(rows, ["model_name"], p="score")


RISK_BAND_SUMMARY_SQL = f"""
WITH {_S}
SELECT model_name, count(*) AS count, count(*) FILTER (WHERE score >= 0.5) AS flagged,
  count(*) FILTER (WHERE score < 0.5) AS cleared, avg(CASE WHEN score >= 0.5 THEN 1 ELSE 0 END) AS mean_prediction,
  avg(score) AS mean_probability, count(*) FILTER (WHERE score > 0.7) AS high,
  count(*) FILTER (WHERE score > 0.5 AND score <= 0.7) AS medium, count(*) FILTER (WHERE score <= 0.5) AS low
FROM s WHERE split = 'test' GROUP BY 1
"""
