"""Hand-written boundary rows for thresholds, windows, fills and metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.operators import clean as CL
from txnrisk.operators import metrics as M
from txnrisk.operators.history import card_history, velocity_by_window
from txnrisk.plans.stages import ColumnMinMaxScaler, ColumnStandardScaler


def test_history_counts_on_one_card(spark):
    rows = [(i + 1, 7, t) for i, t in enumerate([0, 0, 1, 86400, 86401])]
    df = spark.createDataFrame(rows, "txn_id long, cc_num long, unix_time long")
    for bucket in (3600, 7, 1):
        got = {r.txn_id: r for r in card_history(df, bucket_seconds=bucket).collect()}
        assert [got[i].velocity for i in range(1, 6)] == [0, 0, 2, 3, 2]
        assert [got[i].prior_frequency for i in range(1, 6)] == [0, 1, 2, 3, 4]
        assert [got[i].velocity + got[i].same_second_before for i in range(1, 6)] == [0, 1, 2, 3, 2]


def test_history_skips_null_times_and_other_cards(spark):
    rows = [(1, 7, 100), (2, 7, None), (3, 8, 50), (4, 7, 200)]
    df = spark.createDataFrame(rows, "txn_id long, cc_num long, unix_time long")
    got = {r.txn_id: r.velocity for r in card_history(df).collect()}
    assert got == {1: 0, 3: 0, 4: 1}


def test_history_matches_a_plain_window_on_real_rows(spark, sf_dir):
    base = spark.read.parquet(f"{sf_dir}/card_txns.parquet").dropDuplicates(["txn_id"])
    fast = card_history(base, bucket_seconds=600).select("txn_id", F.col("velocity").alias("a"))
    slow = velocity_by_window(base).select("txn_id", F.col("velocity").alias("b")).where("b IS NOT NULL")
    bad = fast.join(slow, "txn_id", "full").where(~F.col("a").eqNullSafe(F.col("b")))
    assert bad.count() == 0


def test_age_counts_365_day_years(spark):
    df = spark.createDataFrame([("2000-01-01", "2019-12-27 10:00:00")], "dob string, t string")
    age = df.select(C.age_in_years(C.parse_date("dob"), C.parse_timestamp("t")).alias("a")).first().a
    assert age == 20


# Deliberately malformed timestamps, made up for the test.
@pytest.mark.parametrize("text", ["2024-02-30 10:00:00", "2024-1-5 10:00:00", " 2024-01-05 10:00:00", "", "N/A",
                                  "2024-01-05 25:00:00"])
def test_impossible_or_malformed_times_are_null(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(C.parse_timestamp("t").alias("x")).first().x is None


def test_haversine_laws(spark):
    df = spark.createDataFrame([(40.0, -74.0, 40.0, -74.0), (10.0, 20.0, -10.0, -160.0), (None, 1.0, 2.0, 3.0)],
                               "a double, b double, c double, d double")
    out = df.select(C.haversine("a", "b", "c", "d").alias("x"), C.haversine("c", "d", "a", "b").alias("y")).collect()
    assert out[0].x == 0.0
    assert out[1].x == pytest.approx(out[1].y) and out[1].x <= C.MAX_DISTANCE_KM + 1e-6
    assert out[2].x is None


def test_median_and_mode_fills(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, None), (4.0, None), (None, "")], "x double, s string")
    med = CL.impute_median(df, ["x"]).select("x").collect()
    assert sorted(r.x for r in med) == [1.0, 2.0, 2.0, 3.0, 4.0]
    mode = CL.impute_mode(df, ["s"]).select("s").collect()
    assert sorted(r.s for r in mode) == ["a", "a", "a", "a", "b"]


def test_constant_columns_scale_to_zero_and_half(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    std = ColumnStandardScaler(inputCols=["x"]).fit(df).transform(df).collect()
    mm = ColumnMinMaxScaler(inputCols=["x"]).fit(df).transform(df).collect()
    assert [r.x for r in std] == [0.0, 0.0, None]
    assert [r.x for r in mm] == [0.5, 0.5, None]


def test_curve_metrics_on_four_rows(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)],
                               "model string, label int, score double")
    table = M.score_table(df, ["model"])
    assert M.roc_auc(table, ["model"]).first().roc_auc == pytest.approx(0.75)
    curve = M.pr_curve(table, ["model"])
    assert M.average_precision(curve, ["model"]).first().average_precision == pytest.approx(5 / 6)
    t = M.threshold_for_precision(curve, ["model"]).first()
    assert (t.decision_threshold, t.review_threshold, t.fallback) == (0.8, pytest.approx(0.32), False)


def test_precision_target_out_of_reach_falls_back_to_f1(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)],
                               "model string, label int, score double")
    curve = M.pr_curve(M.score_table(df, ["model"]), ["model"])
    t = M.threshold_for_precision(curve, ["model"], target=1.01).first()
    assert t.fallback is True and t.decision_threshold == 0.35


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([("m", 1, 0.3), ("m", 1, 0.9)], "model string, label int, score double")
    assert M.roc_auc(M.score_table(df, ["model"]), ["model"]).first().roc_auc is None


def test_f1_sweep_defaults_to_half_when_nothing_is_found(spark):
    df = spark.createDataFrame([("m", 0, 0.3), ("m", 0, 0.9)], "model string, label int, score double")
    best = M.f1_sweep(df, ["model"]).where("is_best").collect()
    assert len(best) == 1 and best[0].threshold == 0.5


def test_lookup_fill_keeps_row_count(spark):
    # Names and genders made up for the test.
    rows = spark.createDataFrame([(1, "Ann", None), (2, "Ann", ""), (3, "Bo", "M"), (4, None, None)],
                                 "id int, first string, gender string")
    names = spark.createDataFrame([("Ann", "F")], "first_name string, gender string")
    out = CL.impute_by_lookup(rows, "first", "gender", CL.table_resolver(names, "first_name", "gender", "first"))
    got = {r.id: r.gender for r in out.collect()}
    assert got == {1: "F", 2: "F", 3: "M", 4: None}


def test_dates_from_epoch_seconds_are_utc(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,)], "u long")
    days = [r.d for r in df.select(F.date_from_unix_date(F.floor(F.col("u") / 86400).cast("int")).alias("d")).collect()]
    assert days == [dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2)]


def test_global_row_numbers_across_partitions_and_blocks(spark):
    from txnrisk.operators.ordering import global_row_number

    rows = [(p, o) for p in (2, 0, 1) for o in range(0, 5000, 7)]
    df = spark.createDataFrame(rows, "partition int, offset long").repartition(5)
    got = global_row_number(df, "partition", "offset", block=100).orderBy("partition", "offset").collect()
    assert [r.row_number for r in got] == list(range(len(rows)))
