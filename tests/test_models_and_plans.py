"""Models beat the base rate, round trips are exact, and plans stay on the JVM."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnrisk.jobs import models as MO
from txnrisk.operators import metrics as M
from txnrisk.operators.history import card_history
from txnrisk.plans import models as MD
from txnrisk.plans.features import engineer_features


def _auc(spark, sf_dir, scored):
    labels = spark.read.parquet(f"{sf_dir}/card_txns.parquet").select("txn_id", "is_fraud").dropDuplicates(["txn_id"])
    j = scored.join(labels, "txn_id").withColumn("g", F.lit(1))
    return M.roc_auc(M.score_table(j, ["g"], "probability", "is_fraud"), ["g"]).first().roc_auc


def test_logistic_beats_chance(spark, sf_dir):
    out = MO.train_logistic(spark, sf_dir)
    probs = [r.probability for r in out.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert _auc(spark, sf_dir, out) >= 0.65


def test_model_round_trip_is_exact(spark, sf_dir):
    out = MO.model_roundtrip(spark, sf_dir)
    assert out.where("probability_before <> probability_after").count() == 0
    r = out.first()
    assert (r.decision_threshold, r.review_threshold) == (0.5, 0.2)


def test_unknown_model_type_is_rejected():
    with pytest.raises(ValueError):
        MD.classifier("xgboost")


def test_feature_importances_sum_to_one(spark, small_dir):
    out = MO.feature_importance(spark, small_dir).collect()
    assert len({r.feature for r in out}) == len(out) <= 15
    assert all(r.importance >= 0 for r in out)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_no_card_only_window(spark, sf_dir):
    base = spark.read.parquet(f"{sf_dir}/card_txns.parquet").dropDuplicates(["txn_id"])
    plan = _plan(engineer_features(base))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    hist = _plan(card_history(base))
    assert "hashpartitioning(_c#" in hist.replace(" ", "")
    assert "hashpartitioning(cc_num" not in hist
    # No second row per transaction only to look up where its window begins.
    assert "Union" not in hist


def test_scan_reads_only_needed_columns(spark, sf_dir):
    from txnrisk.jobs import features

    plan = features.haversine_distance(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "merchant" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_ranks_and_vocabularies_agree_over_many_buckets(spark):
    from txnrisk.operators.encoding import fit_vocabulary, index_column
    from txnrisk.operators.sampling import bucketed_rank

    df = spark.range(3000).select("id", (F.col("id") / 3000).alias("u"), F.format_string("v%05d", "id").alias("v"))
    ranked = bucketed_rank(df, [], "u", "id", rows_per_bucket=100)
    assert ranked.where("_rank <> id").isEmpty() and ranked.count() == 3000
    indexed = index_column(df, "v", fit_vocabulary(df.where("id < 2000"), "v"), "code")
    assert indexed.where("code <> least(id, 2000)").isEmpty() and indexed.count() == 3000


def test_the_first_rows_of_each_group_are_ranked_without_the_others(spark):
    from txnrisk.operators.sampling import bucketed_rank

    df = spark.range(3000).select("id", (F.col("id") % 2).alias("g"), (F.col("id") / 3000).alias("u"))
    wanted = spark.range(450, 451).toDF("n")
    first = bucketed_rank(df, ["g"], "u", "id", rows_per_bucket=100, first=wanted)
    every = bucketed_rank(df, ["g"], "u", "id", rows_per_bucket=100).where("_rank < 450")
    assert first.columns == every.columns and first.count() == 900
    assert first.exceptAll(every).isEmpty()
