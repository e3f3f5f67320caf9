"""Laws of the composed jobs: oversampling, preparation, training and batch scoring."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from txnrisk.jobs import models as MO
from txnrisk.jobs import pipelines as PL
from txnrisk.plans import models as MD


def _labelled_count(data_dir: str) -> int:
    return duckdb.connect().execute(
        f"SELECT count(DISTINCT txn_id) FROM '{data_dir}/card_txns.parquet' WHERE is_fraud IS NOT NULL"
    ).fetchall()[0][0]


def test_smote_reaches_the_ratio_and_stays_inside_the_positives(spark, sf_dir):
    out = MO.oversample_smotenc(spark, sf_dir)
    counts = {(r.synthetic, r.label): r["count"] for r in out.groupBy("synthetic", "label").count().collect()}
    negatives, positives = counts[(False, 0.0)], counts[(False, 1.0)]
    assert positives + counts.get((True, 1.0), 0) == int(0.1 * negatives)
    real = out.where("NOT synthetic AND label = 1")
    fake = out.where("synthetic")
    for c in MO.LOGS:
        lo, hi = real.agg(F.min(c), F.max(c)).first()
        flo, fhi = fake.agg(F.min(c), F.max(c)).first()
        assert lo - 1e-9 <= flo and fhi <= hi + 1e-9
    # Codes are taken over as they are, never interpolated.
    for c in [*MO.CODED, *MO.TEXT_CODES]:
        assert fake.select(c).distinct().exceptAll(real.select(c).distinct()).isEmpty()


def test_recurring_scoring_adds_each_transaction_once(spark, small_dir):
    out = PL.score_new_transactions(spark, small_dir)
    assert out.count() == out.select("txn_id").distinct().count()
    assert out.where("probability <> full_probability OR probability IS NULL").isEmpty()


def test_batch_scores_follow_the_policy(spark, small_dir):
    out = PL.score_table_batch(spark, small_dir)
    n_base = duckdb.connect().execute(
        f"SELECT count(DISTINCT txn_id) FROM '{small_dir}/card_txns.parquet'").fetchall()[0][0]
    assert out.count() == n_base == out.select("txn_id").distinct().count()
    bad = out.where(
        (F.col("probability") < 0) | (F.col("probability") > 1)
        | ((F.col("probability") >= 0.5) & (F.col("action") != "Auto-Block"))
        | ((F.col("probability") < 0.5) & (F.col("probability") >= 0.2) & (F.col("action") != "Manual Review"))
        | ((F.col("probability") < 0.2) & (F.col("action") != "Auto-Approve"))
    )
    assert bad.count() == 0


def test_training_job_laws(spark, small_dir):
    m = {r.metric: r.value for r in PL.train_and_evaluate(spark, small_dir).collect()}
    for k in ("precision", "recall", "f1", "accuracy", "roc_auc", "average_precision"):
        assert m[k] is None or 0.0 <= m[k] <= 1.0
    assert m["review_threshold"] == pytest.approx(0.4 * m["decision_threshold"])
    assert abs(m["test_rows"] - 0.2 * _labelled_count(small_dir)) <= 2


def test_preparation_writes_the_model_matrix(spark, small_dir):
    out = PL.prepare_training_data(spark, small_dir).collect()
    assert {r.split for r in out} == {"train", "test"}
    assert all(r.features == 29 for r in out)
    assert sum(r.rows for r in out) == _labelled_count(small_dir)
    assert len(MD.FEATURES) == 28


def test_a_recipe_names_unknown_stages_and_columns(spark):
    from txnrisk.plans.recipe import prepare

    df = spark.createDataFrame([(1, 2.0)], "txn_id long, amount double")
    for recipe in ([("melt", ["amount"])], [("log", ["price"])]):
        with pytest.raises(ValueError):
            prepare(df, recipe)
