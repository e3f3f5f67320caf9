"""Every learner ranks frauds well where the test split holds enough of them to tell."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnrisk.jobs import models as MO
from txnrisk.operators import metrics as M
from txnrisk.plans import models as MD
from txnrisk.sources.tables import split_labels, txn_scores


@pytest.mark.parametrize("job", [MO.train_logistic, MO.train_decision_tree, MO.train_random_forest, MO.train_boosted_trees])
def test_learner_scores_every_test_row_and_ranks_frauds_high(spark, large_dir, job):
    test = split_labels(txn_scores(spark, large_dir)).where(F.col("split") == "test")
    scored = job(spark, large_dir).join(test, "txn_id", "full").cache()
    assert scored.where("probability IS NULL OR split IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()
    assert M.roc_auc(M.score_table(scored, [], "probability", "is_fraud"), []).first().roc_auc >= 0.70


def test_fitted_models_report_their_training_rows(spark, sf_dir):
    train = split_labels(txn_scores(spark, sf_dir)).where(F.col("split") == "train").count()
    out = MO.fit_model(spark, sf_dir).collect()
    assert [r.model_type for r in out] == list(MD.MODEL_TYPES)
    assert all(r.rows_used == train and r.fit_seconds > 0 for r in out)
    assert all(0 <= r.train_accuracy <= 1 and r.train_auc > 0.7 for r in out)
