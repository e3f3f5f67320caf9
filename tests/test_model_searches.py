"""Cross-validation and parameter searches."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnrisk.jobs import models as MO
from txnrisk.plans.stages import FillImputer


def _fold_counts(spark, sf_dir):
    """Labelled training rows and frauds per fold, straight from the tables."""
    txns = spark.read.parquet(f"{sf_dir}/card_txns.parquet").where("is_fraud IS NOT NULL").select("txn_id", "is_fraud").distinct()
    folds = spark.read.parquet(f"{sf_dir}/txn_scores.parquet").where("split = 'train'").select("txn_id", "fold").distinct()
    rows = txns.join(folds, "txn_id").groupBy("fold").agg(F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").alias("frauds"))
    return {r.fold: (r.rows, r.frauds) for r in rows.collect()}


def test_f1_counts_the_fraud_class_only(spark):
    rows = [(1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0)]
    df = spark.createDataFrame(rows, "prediction double, label double")
    assert MO.PositiveF1().evaluate(df) == 0.5
    assert MO.PositiveF1().evaluate(df.where("prediction = 0 AND label = 0")) == 0.0


def test_cross_validation_scores_each_fold_once(spark, sf_dir):
    out = sorted(MO.cross_validate(spark, sf_dir, "decision_tree").collect(), key=lambda r: r.fold)
    assert {r.fold: (r.rows, r.positives) for r in out} == _fold_counts(spark, sf_dir)
    assert all(0 <= value <= 1 for r in out for value in (r.precision, r.recall, r.f1, r.roc_auc))
    assert [r.fold for r in out if r.is_best] == [max(out, key=lambda r: (r.f1, -r.fold)).fold]


def _assert_ranked(rows, settings):
    assert len({r.params for r in rows}) == len(rows) == settings
    ranked = sorted(rows, key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, settings + 1))
    assert [r.mean_f1 for r in ranked] == sorted((r.mean_f1 for r in rows), reverse=True)
    assert [r.rank for r in rows if r.is_best] == [1]
    assert ranked[0].mean_f1 > 0


def test_grid_search_ranks_every_combination(spark, sf_dir):
    _assert_ranked(MO.grid_search(spark, sf_dir).collect(), 8)


def test_random_search_ranks_the_drawn_settings(spark, sf_dir):
    _assert_ranked(MO.random_search(spark, sf_dir, n_iter=2).collect(), 2)


def test_a_search_prepares_each_fold_once_for_all_settings(spark, sf_dir, monkeypatch):
    fitted, fit = [], FillImputer._fit
    monkeypatch.setattr(FillImputer, "_fit", lambda self, rows: fitted.append(1) or fit(self, rows))
    MO.random_search(spark, sf_dir, n_iter=2)
    assert len(fitted) == 3 + 1  # three folds, and all rows for the best setting
