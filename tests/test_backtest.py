"""Each month of the backtest is judged by a model of the earlier months only."""

from __future__ import annotations

from txnrisk.jobs import pipelines as PL


def test_months_add_up(spark, sf_dir):
    months = sorted(PL.rolling_backtest(spark, sf_dir).collect())
    assert len(months) >= 5
    for a, b in zip(months, months[1:]):
        assert b.train_rows == a.train_rows + a.test_rows
        assert b.train_frauds == a.train_frauds + a.test_frauds
    for m in months:
        assert 0 <= m.precision <= 1 and 0 <= m.recall <= 1 and 0 < m.decision_threshold <= 1
        assert m.roc_auc is None or 0 <= m.roc_auc <= 1
