"""Recurring scoring, live monitoring and name resolution over several runs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from txnrisk.jobs import pipelines
from txnrisk.operators.clean import function_resolver, impute_by_lookup, resolver_calls
from txnrisk.plans.features import RAW_INPUTS, engineer_features, new_row_features
from txnrisk.sources.tables import base_txns
from txnrisk.streaming.monitor import changed_groups, group_statistics


def test_scores_of_new_rows_equal_a_full_run(spark, sf_dir):
    out = pipelines.score_new_transactions(spark, sf_dir)
    base = base_txns(spark, sf_dir, "unix_time")
    assert out.count() == base.count() == out.select("txn_id").distinct().count()
    assert out.where("abs(probability - full_probability) > 1e-9 or probability is null").isEmpty()
    assert {r.run for r in out.select("run").distinct().collect()} == {1, 2}


def test_features_of_new_rows_include_late_ones(spark, sf_dir):
    base = base_txns(spark, sf_dir, *RAW_INPUTS)
    new = base.where("txn_id % 50 = 0").select("txn_id", "cc_num", "unix_time")
    found = new_row_features(base, new).drop("prior_frequency")
    full = engineer_features(base).where("txn_id % 50 = 0").select(found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, full.collect()))


def _plain_groups(predictions: list[tuple], review: float) -> dict:
    """Made-up predictions numbered per partition and summed up in groups of 100."""
    groups = {}
    for partition in {p[0] for p in predictions}:
        rows = sorted(p for p in predictions if p[0] == partition)
        for start in range(0, len(rows), 100):
            part = rows[start : start + 100]
            chances = [r[2] for r in part]
            groups[partition, start // 100] = (len(part), part[0][1], part[-1][1], pytest.approx(sum(chances) / len(part)),
                                               sum(c >= review for c in chances), sum(c > 0.7 for c in chances))
    return groups


@pytest.mark.parametrize("step", [7, 130, 1000])
def test_groups_do_not_depend_on_the_micro_batches(spark, tmp_path, step):
    rows = [(i % 3, i * 2, (i * 37 % 101) / 101, 1.0) for i in range(420) if i % 3 < 2 or i < 60]
    schema = "partition int, offset long, probability double, inference_ms double"
    last, steps = None, range(0, len(rows), step) if step > 7 else [0, 7, 14]
    for i, start in enumerate(steps):
        end = start + step if start != list(steps)[-1] else len(rows)
        groups = changed_groups(spark.createDataFrame(rows[start:end], schema), last, 0.4)
        groups.write.parquet(f"{tmp_path}/batch_id={i}")
        last = spark.read.parquet(f"{tmp_path}/batch_id={i}").where("is_last")
    found = {(r.partition, r.batch_no): (r.size, r.first_offset, r.last_offset, r.mean_probability, r.flagged, r.high)
             for r in group_statistics(spark.read.parquet(str(tmp_path))).collect()}
    assert found == _plain_groups(rows, 0.4)


def test_a_failing_resolver_stops_nothing(spark, tmp_path):
    # Made-up people; the resolver fails for one name and has no use for another.
    people = [(1, "Ann", None), (2, "Bo", ""), (3, "Ann", "M"), (4, "Cy", None), (5, None, None), (6, "Ann", " ")]
    rows = spark.createDataFrame(people, "id int, first string, gender string")

    def resolve(name: str) -> str | None:
        return {"Ann": "F", "Cy": "?"}[name]

    for _ in range(2):
        resolver = function_resolver(resolve, ("F", "M"), f"{tmp_path}/calls", "first")
        filled = {r.id: r.gender for r in impute_by_lookup(rows, "first", "gender", resolver).collect()}
        assert len(filled) == 6 and (filled[1], filled[2], filled[3], filled[4], filled[5], filled[6]) == ("F", None, "M", None, None, "F")
    calls = {(r.key, r.status): (r.n, r.error) for r in resolver_calls(spark, f"{tmp_path}/calls").groupBy("key", "status").agg(
        F.count("*").alias("n"), F.max("error").alias("error")).collect()}
    assert calls == {("Ann", "answered"): (1, None), ("Bo", "failed"): (2, "KeyError: 'Bo'"), ("Cy", "invalid"): (2, None)}
