"""The recurring training job keeps the better model, and finds it in storage."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnrisk.jobs import retraining as RT
from txnrisk.plans.service import in_service, put_in_service


def test_the_last_version_put_in_service_is_found(spark, tmp_path):
    root = str(tmp_path)
    assert in_service(spark, root) is None
    for version in ("2024-05-01", "2024-04-01"):
        put_in_service(spark, root, version)
        assert in_service(spark, root) == version


def test_runs_promote_only_better_models(spark, sf_dir):
    runs = sorted(RT.retrain_and_promote(spark, sf_dir).collect())
    assert [r.run_date for r in runs] == list(RT.RUN_DATES)
    service = None
    for r in runs:
        assert r.train_frauds < r.train_rows and r.holdout_frauds < r.holdout_rows
        assert (r.current_f1 is None) == (service is None)
        assert r.promoted == (service is None or r.candidate_f1 > r.current_f1)
        service = r.run_date if r.promoted else service
        assert r.in_service == service
    assert all(a.train_rows < b.train_rows for a, b in zip(runs, runs[1:]))


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_one_class_gives_no_candidate(spark, tmp_path, label):
    rows = spark.range(50).select(F.col("id").alias("txn_id"), F.lit(label).alias("label"), F.lit(1_700_000_000).alias("unix_time"))
    run = RT.retrain(spark, rows, dt.date(2024, 4, 1), str(tmp_path))
    assert run[1:] == (50, 50 * int(label), 0, 0, None, None, None, False, None)
