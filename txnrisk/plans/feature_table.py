"""The engineered feature table kept current delivery by delivery.

A delivery writes only the rows that it brings or whose velocity it may change: those of the same card on
the same day or the day after. A row's latest version counts. The table holds all engineered features but
``prior_frequency``, which one late row would change in all of its card's later rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.history import DAY_SECONDS
from txnrisk.plans.features import ENGINEERED_COLUMNS, new_row_features
from txnrisk.session import materialize
from txnrisk.sources import files as IO

FEATURES = [c for c in ENGINEERED_COLUMNS if c not in ("txn_id", "prior_frequency")]


def add_delivery(delivered: DataFrame, fresh: DataFrame, root: str, number: int) -> bool:
    """Bring the table under ``root`` up to date with delivery ``number``; returns whether it wrote.

    ``delivered`` holds all base rows so far, those of this delivery, ``fresh``, included. A finished
    delivery is not written again; one that broke off is never read and can be repeated.
    """
    run = f"delivery-{number:09d}"
    if run in IO.list_runs(fresh.sparkSession, root):
        return False
    day = F.floor(F.col("unix_time") / DAY_SECONDS)
    days = fresh.select("cc_num", F.explode(F.array(day, day + 1)).alias("_day")).distinct()
    columns = ["txn_id", "cc_num", "unix_time"]
    touched = delivered.select(*columns, day.alias("_day")).join(days, ["cc_num", "_day"], "left_semi").select(*columns)
    # Rows without a card or time match no day, and change no other row.
    alone = fresh.where("cc_num IS NULL OR unix_time IS NULL").select(*columns)
    touched = materialize(touched.unionByName(alone), "touched-rows")
    return IO.write_run(new_row_features(delivered, touched).drop("prior_frequency"), root, run)


def read_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction: its features now, the ``delivery`` that brought it, and ``first_velocity``, as known then."""
    rows = spark.read.parquet(root).where(F.col("run_id").isin(IO.list_runs(spark, root)))
    return rows.groupBy("txn_id").agg(
        F.max_by(F.struct(*FEATURES), "run_id").alias("_now"),
        F.substring_index(F.min("run_id"), "-", -1).cast("int").alias("delivery"),
        F.min_by("velocity_last_24h", "run_id").alias("first_velocity"),
    ).select("txn_id", "_now.*", "delivery", "first_velocity")
