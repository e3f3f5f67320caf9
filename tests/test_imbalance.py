"""Oversampling stays inside the training folds."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnrisk.jobs import models as MO


def test_no_synthetic_row_is_scored_and_none_stems_from_a_scored_fold(spark, sf_dir, tmp_path, monkeypatch):
    train = MO._coded_rows(spark, sf_dir)["train"].withColumn("fold", F.pmod("fold", F.lit(2)))
    fitted = []
    monkeypatch.setattr(MO, "smote_nc", lambda rows, *a, smote=MO.smote_nc, **k: fitted.append(
        (rows, smote(rows, *a, **k))) or fitted[-1][1])
    scored = MO.fold_scores(train, MO.fit_oversampled, str(tmp_path), folds=2, parallelism=1)

    def ids(df):
        return sorted(r[0] for r in df.select("txn_id").collect())

    assert ids(scored) == ids(train)
    assert len(fitted) == 2
    for given, more in fitted:
        assert given.select("fold").distinct().count() == 1
        assert not more.where("synthetic").isEmpty()


def test_each_approach_has_test_and_fold_figures(spark, sf_dir):
    out = {r.approach: r for r in MO.compare_imbalance(spark, sf_dir).collect()}
    assert set(out) == {"class_weight", "smote_nc", "smote_nc_tuned"}
    assert len({r.tp + r.fp + r.fn + r.tn for r in out.values()}) == 1
    # This table has too few frauds (45 in training) to tell how good the models are.
    assert all(0 <= r.cv_f1 <= 1 and 0 <= r.cv_roc_auc <= 1 for r in out.values())
    assert out["smote_nc"].roc_auc == out["smote_nc_tuned"].roc_auc
