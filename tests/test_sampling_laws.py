"""Laws of the seeded samplers and splits: exact counts, disjointness, layout independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnrisk.jobs import sampling as J
from txnrisk.operators import sampling as R


def _labelled(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/card_txns.parquet").dropDuplicates(["txn_id"]).where("is_fraud IS NOT NULL")


def test_stratified_split_counts_are_exact(spark, sf_dir):
    out = J.split_stratified(spark, sf_dir)
    per = {(r.is_fraud, r.split): r["count"] for r in out.groupBy("is_fraud", "split").count().collect()}
    sizes = {r.is_fraud: r["count"] for r in _labelled(spark, sf_dir).groupBy("is_fraud").count().collect()}
    for label, k in sizes.items():
        assert per.get((label, "test"), 0) == int(0.2 * k + 0.5)
        assert per.get((label, "test"), 0) + per.get((label, "train"), 0) == k
    assert out.select("txn_id").distinct().count() == out.count()


def test_three_way_split_counts(spark, sf_dir):
    out = J.split_validation(spark, sf_dir)
    per = {(r.is_fraud, r.split): r["count"] for r in out.groupBy("is_fraud", "split").count().collect()}
    sizes = {r.is_fraud: r["count"] for r in _labelled(spark, sf_dir).groupBy("is_fraud").count().collect()}
    for label, k in sizes.items():
        t = int(0.2 * k + 0.5)
        v = int(0.15 * (k - t) + 0.5)
        assert per.get((label, "test"), 0) == t
        assert per.get((label, "validation"), 0) == v
        assert per.get((label, "train"), 0) == k - t - v


def test_splits_do_not_depend_on_partitioning(spark, sf_dir):
    base = _labelled(spark, sf_dir)
    a = R.split_stratified(base.repartition(3), "is_fraud", 0.2).select("txn_id", F.col("split").alias("a"))
    b = R.split_stratified(base.repartition(11, "cc_num"), "is_fraud", 0.2).select("txn_id", F.col("split").alias("b"))
    assert a.join(b, "txn_id").where("a <> b").count() == 0


def test_random_split_share(spark, sf_dir):
    out = J.split_random(spark, sf_dir)
    n = out.count()
    test = out.where("split = 'test'").count()
    assert abs(test - 0.2 * n) <= 3 * (n * 0.2 * 0.8) ** 0.5


def test_folds_are_balanced(spark, sf_dir):
    out = J.stratified_folds(spark, sf_dir)
    for row in out.groupBy("is_fraud").agg(F.collect_list("fold").alias("f")).collect():
        sizes = [row.f.count(k) for k in range(6)]
        assert max(sizes) - min(sizes) <= 1


def test_undersampling_keeps_all_positives(spark, sf_dir):
    out = J.undersample_majority(spark, sf_dir)
    p = out.where("is_fraud = 1").count()
    n = out.where("is_fraud = 0").count()
    train = spark.read.parquet(f"{sf_dir}/txn_scores.parquet").where("split = 'train'").select("txn_id", "is_fraud").distinct()
    assert p == train.where("is_fraud = 1").count()
    assert n == min(20 * p, train.where("is_fraud = 0").count())


def test_sample_is_exact_and_reproducible(spark, sf_dir):
    a = J.sample_rows(spark, sf_dir)
    b = J.sample_rows(spark, sf_dir)
    assert a.count() == 1000 and a.select("txn_id").distinct().count() == 1000
    assert a.join(b, "txn_id").count() == 1000
