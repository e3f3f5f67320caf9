"""Seeded sampling, splits, folds and class rebalancing.

Every draw is ``uniform(seed, key)``, so results do not depend on
partitioning or row order. Exact per-class counts need a rank inside each
class; a class such as "legitimate" holds nearly every row, so the rank is
never one window over the class. ``bucketed_rank`` splits the [0, 1) draw
into buckets, takes prefix sums of the small per-bucket counts and ranks
only inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.hashing import uniform

#: Rows that share a bucket of draws on average; the number of buckets follows the table.
ROWS_PER_BUCKET = 100_000


def bucketed_rank(df: DataFrame, group: Sequence[str], u: str, key: str,
                  rows_per_bucket: int = ROWS_PER_BUCKET, first: DataFrame | None = None) -> DataFrame:
    """Adds ``_rank`` (0-based position by ``(u, key)`` inside the group) and ``_size``.

    With ``first``, a table of one number, only that many first rows of each group are kept,
    and buckets that hold none of them are left out before rows are moved and sorted.
    """
    g = list(group)
    buckets = df.agg((F.floor(F.count(F.lit(1)) / rows_per_bucket) + 1).alias("_buckets"))
    rows = df.crossJoin(F.broadcast(buckets)).withColumn("_rb", F.floor(F.col(u) * F.col("_buckets"))).drop("_buckets")
    totals = rows.groupBy(*g, "_rb").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*g).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g, "_rb",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(*g)).alias("_size"),
    )
    if first is not None:
        # A row per group and bucket.
        offsets = F.broadcast(offsets.crossJoin(F.broadcast(first.toDF("_first"))).where("_off < _first"))
    inside = Window.partitionBy(*g, "_rb").orderBy(u, key)
    ranked = rows.join(offsets, [*g, "_rb"]).withColumn("_rank", F.col("_off") + F.row_number().over(inside) - 1)
    if first is not None:
        ranked = ranked.where("_rank < _first").drop("_first")
    return ranked.drop("_rb", "_off")


def round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("long")


def sample_n(df: DataFrame, n: int, key: str = "txn_id", seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement: the n smallest draws.

    Planned as a distributed top-k (each partition keeps n rows at most).
    """
    return df.withColumn("_u", uniform(seed, key)).orderBy("_u", key).limit(n).drop("_u")


def sample_fraction(df: DataFrame, fraction: float, key: str = "txn_id", seed: int = 42) -> DataFrame:
    """Each row independently with probability ``fraction``."""
    return df.where(uniform(seed, key) < fraction)


def split_random(df: DataFrame, test_fraction: float = 0.2, key: str = "txn_id", seed: int = 42) -> DataFrame:
    """Adds ``split``: test with probability ``test_fraction``, else train."""
    return df.withColumn("split", F.when(uniform(seed, key) < test_fraction, "test").otherwise("train"))


def split_stratified(df: DataFrame, label: str = "is_fraud", test_fraction: float = 0.2,
                     key: str = "txn_id", seed: int = 42) -> DataFrame:
    """Adds ``split``: exactly round(f x k) test rows per label value with k rows."""
    r = bucketed_rank(df.withColumn("_u", uniform(seed, key)), [label], "_u", key)
    n_test = round_half_up(F.col("_size") * F.lit(test_fraction))
    return r.withColumn("split", F.when(F.col("_rank") < n_test, "test").otherwise("train")).drop(
        "_u", "_rank", "_size"
    )


def split_three_way(df: DataFrame, label: str = "is_fraud", test_fraction: float = 0.2,
                    validation_fraction: float = 0.15, key: str = "txn_id", seed: int = 42,
                    validation_seed: int = 4242) -> DataFrame:
    """Stratified test split, then a stratified validation share of the rest."""
    first = split_stratified(df, label, test_fraction, key, seed)
    rest = first.where(F.col("split") == "train")
    r = bucketed_rank(rest.withColumn("_u", uniform(validation_seed, key)), [label], "_u", key)
    n_val = round_half_up(F.col("_size") * F.lit(validation_fraction))
    rest = r.withColumn("split", F.when(F.col("_rank") < n_val, "validation").otherwise("train")).drop(
        "_u", "_rank", "_size"
    )
    return first.where(F.col("split") == "test").unionByName(rest)


def stratified_folds(df: DataFrame, k: int = 6, label: str = "is_fraud", key: str = "txn_id",
                     seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1: shuffled rank modulo k inside each label value."""
    r = bucketed_rank(df.withColumn("_u", uniform(seed, key)), [label], "_u", key)
    return r.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_u", "_rank", "_size")


def undersample(df: DataFrame, label: str = "is_fraud", ratio: int = 20, key: str = "txn_id",
                seed: int = 42) -> DataFrame:
    """Keep every positive and at most ``ratio`` negatives per positive (seeded choice)."""
    wanted = df.where(F.col(label) == 1).agg(F.count(F.lit(1)) * ratio)
    neg = df.where(F.col(label) != 1).withColumn("_u", uniform(seed, key))
    keep_neg = bucketed_rank(neg, [], "_u", key, first=wanted).drop("_u", "_rank", "_size")
    return df.where(F.col(label) == 1).unionByName(keep_neg)


def positive_weight(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """One row: ``w`` = negatives / positives (null without positives)."""
    return df.agg(
        F.try_divide(F.count_if(F.col(label) == 0).cast("double"), F.count_if(F.col(label) == 1).cast("double"))
        .alias("w")
    )


def with_class_weight(df: DataFrame, label: str = "is_fraud", out: str = "weight") -> DataFrame:
    """Adds ``weight``: negatives / positives on positive rows, 1.0 otherwise."""
    w = positive_weight(df, label)
    return df.crossJoin(F.broadcast(w)).withColumn(
        out, F.when(F.col(label) == 1, F.col("w")).otherwise(F.lit(1.0))
    ).drop("w")
