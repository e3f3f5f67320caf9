"""Jobs compute each score, and choose each training row, once."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnrisk.jobs import models as MO
from txnrisk.jobs import pipelines as PL
from txnrisk.plans import models as MD


def test_each_row_is_scored_once_by_each_model(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(txn_id):
        scored.add(1)
        return txn_id % 7 / 7

    def fraud_probability(model, rows):
        return rows.withColumn("probability", score("txn_id")).withColumn("prediction", F.lit(0.0))

    rows = spark.range(60).select(F.col("id").alias("txn_id"), (F.col("id") % 6).cast("int").alias("fold"),
                                  (F.col("id") % 5 == 0).cast("double").alias("label"))
    monkeypatch.setattr(MO, "_train_test", lambda *_: (rows, rows))
    monkeypatch.setattr(MD, "fraud_probability", fraud_probability)
    monkeypatch.setattr(MD, "fit", lambda *_: None)
    monkeypatch.setattr(MD, "save", lambda *_, **__: None)
    monkeypatch.setattr(MD, "load", lambda *_: (None, {}))
    folds = MO.cross_validate(spark, "").collect()
    assert (len(folds), sum(r["rows"] for r in folds), scored.value) == (6, 60, 60)
    fitted = MO.fit_model(spark, "", ("lr", "gbt")).collect()
    assert ([r["rows_used"] for r in fitted], scored.value) == ([60, 60], 180)


def test_training_rows_are_chosen_once_however_often_fitting_reads_them(spark, monkeypatch):
    chosen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def choose(txn_id):
        chosen.add(1)
        return txn_id

    def fit(rows, *_):
        assert [rows.agg(F.sum("txn_id")).first()[0] for _ in range(3)] == [780] * 3

    monkeypatch.setattr(PL, "undersample", lambda rows, *_: rows.withColumn("txn_id", choose("txn_id")))
    monkeypatch.setattr(MD, "fit", fit)
    monkeypatch.setattr(MD, "fraud_probability", lambda _, rows: rows.withColumn("probability", F.lit(0.5)))
    rows = spark.range(60).select(F.col("id").alias("txn_id"), (F.col("id") % 5 == 0).cast("double").alias("label"),
                                  F.when(F.col("id") < 40, "train").otherwise("validation").alias("split"))
    PL.fit_with_policy(rows, 0.7, 42)
    assert chosen.value == 40
