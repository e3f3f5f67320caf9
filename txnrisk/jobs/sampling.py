"""Sampling, splitting and rebalancing jobs.

Which rows a seeded draw picks is a design choice; the laws (exact counts,
disjoint splits, independence from partitioning) are tested separately.
Jobs whose result is fully determined have reference SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import sampling as R
from txnrisk.session import configure
from txnrisk.sources.tables import base_txns, card_txns, split_labels, txn_scores

SEED = 42


def _base(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    configure(spark)
    return base_txns(spark, data_dir, *columns)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _base(spark, data_dir, "is_fraud").where(F.col("is_fraud").isNotNull())


def _train_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return split_labels(txn_scores(spark, data_dir)).where(F.col("split") == "train").select("txn_id", "is_fraud")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) base transactions, seeded and partition-independent."""
    return R.sample_n(_base(spark, data_dir, "cc_num"), n, "txn_id", seed).select("txn_id", "cc_num")


def split_random(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Independent 80/20 train/test assignment of every base transaction."""
    return R.split_random(_base(spark, data_dir, "txn_id"), 0.2, "txn_id", seed).select("txn_id", "split")


def split_stratified(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """80/20 split with exactly round(0.2 k) test rows per label value."""
    return R.split_stratified(_labelled(spark, data_dir), "is_fraud", 0.2, "txn_id", seed).select(
        "txn_id", "is_fraud", "split"
    )


def split_validation(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Stratified 20 % test, then 15 % of the rest as validation."""
    return R.split_three_way(_labelled(spark, data_dir), "is_fraud", 0.2, 0.15, "txn_id", seed, seed + 1).select(
        "txn_id", "is_fraud", "split"
    )


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 6, seed: int = SEED) -> DataFrame:
    """Six class-balanced folds over the training transactions."""
    return R.stratified_folds(_train_ids(spark, data_dir), k, "is_fraud", "txn_id", seed).select(
        "txn_id", "is_fraud", "fold"
    )


def undersample_majority(spark: SparkSession, data_dir: str, ratio: int = 20, seed: int = SEED) -> DataFrame:
    """All fraud training rows and at most 20 legitimate rows per fraud row."""
    return R.undersample(_train_ids(spark, data_dir), "is_fraud", ratio, "txn_id", seed).select("txn_id", "is_fraud")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight negatives / positives on each training row."""
    return R.with_class_weight(_train_ids(spark, data_dir)).select("txn_id", "is_fraud", "weight")


CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT DISTINCT txn_id, is_fraud FROM txn_scores WHERE split = 'train'),
w AS (SELECT CASE WHEN count(*) FILTER (WHERE is_fraud = 1) = 0 THEN NULL
             ELSE count(*) FILTER (WHERE is_fraud = 0) / count(*) FILTER (WHERE is_fraud = 1) END AS w FROM t)
SELECT txn_id, is_fraud, CASE WHEN is_fraud = 1 THEN w ELSE 1.0 END AS weight FROM t, w
"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic scores paired with their labels by transaction key."""
    configure(spark)
    labels = card_txns(spark, data_dir).where(F.col("is_fraud").isNotNull()).select("txn_id", "is_fraud").distinct()
    scores = txn_scores(spark, data_dir).where(F.col("model_name") == "logistic").select(
        "txn_id", "split", "score", F.col("is_fraud").alias("_scored_label")
    )
    return scores.join(labels, "txn_id").select(
        "txn_id", "split", "score", F.col("is_fraud").alias("label"),
        (F.col("is_fraud") == F.col("_scored_label")).alias("agrees"),
    )


ATTACH_LABELS_SQL = """
WITH l AS (SELECT DISTINCT txn_id, is_fraud FROM card_txns WHERE is_fraud IS NOT NULL)
SELECT s.txn_id, s.split, s.score, l.is_fraud AS label, l.is_fraud = s.is_fraud AS agrees
FROM txn_scores s JOIN l USING (txn_id) WHERE s.model_name = 'logistic'
"""


def class_distribution(spark: SparkSession, data_dir: str, ratio: int = 20, seed: int = SEED) -> DataFrame:
    """Label counts and shares per split, before and after undersampling the training rows."""
    configure(spark)
    rows = txn_scores(spark, data_dir).where(F.col("model_name") == "logistic").select("txn_id", "split", "is_fraud")
    after = R.undersample(rows.where(F.col("split") == "train"), "is_fraud", ratio, "txn_id", seed).unionByName(
        rows.where(F.col("split") != "train")
    )
    staged = rows.withColumn("stage", F.lit("before")).unionByName(after.withColumn("stage", F.lit("after")))
    per = staged.groupBy("stage", "split", "is_fraud").agg(F.count(F.lit(1)).alias("count"))
    overall = per.groupBy("stage", "is_fraud").agg(F.sum("count").alias("count")).withColumn("split", F.lit("all"))
    both = per.unionByName(overall)
    totals = both.groupBy("stage", "split").agg(F.sum("count").alias("_t"))
    return both.join(totals, ["stage", "split"]).select(
        "stage", "split", "is_fraud", "count", (F.lit(100.0) * F.col("count") / F.col("_t")).alias("pct")
    )


CLASS_DISTRIBUTION_SQL = """
WITH r AS (SELECT txn_id, split, is_fraud FROM txn_scores WHERE model_name = 'logistic'),
b AS (SELECT split, is_fraud, count(*) AS c FROM r GROUP BY 1, 2),
p AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS P, count(*) FILTER (WHERE is_fraud <> 1) AS N FROM r WHERE split = 'train'),
a AS (SELECT split, is_fraud, CASE WHEN split = 'train' AND is_fraud <> 1 THEN least(c, (SELECT 20 * P FROM p)) ELSE c END AS c FROM b),
st AS (SELECT 'before' AS stage, split, is_fraud, c FROM b UNION ALL SELECT 'after', split, is_fraud, c FROM a),
al AS (SELECT stage, split, is_fraud, c FROM st UNION ALL SELECT stage, 'all', is_fraud, sum(c) FROM st GROUP BY 1, 3)
SELECT stage, split, is_fraud, CAST(c AS BIGINT) AS count, 100.0 * c / sum(c) OVER (PARTITION BY stage, split) AS pct FROM al
"""
