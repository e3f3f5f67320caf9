"""The engineered feature table, one definition for training and scoring.

``engineer_features`` turns raw export rows into the 17-column table the
models train on: distance, age, calendar, risk flags, 24-hour velocity, prior
count and log amount, plus the copied category, gender, population and
label. Row-local columns are one projection; the two history columns come
from the skew-safe ``card_history`` operator and are joined back on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.operators.history import DAY_SECONDS, card_history

#: Columns of the raw export that the row-local features read, and those of the whole table.
ROW_INPUTS = ["trans_date_trans_time", "dob", "amt", "lat", "long", "merch_lat", "merch_long"]
RAW_INPUTS = [*ROW_INPUTS, "cc_num", "unix_time", "category", "gender", "city_pop", "is_fraud"]

ENGINEERED_COLUMNS = [
    "txn_id",
    "cc_num",
    "distance_to_merchant",
    "customer_age",
    "transaction_hour",
    "day_of_week",
    "is_weekend",
    "location_mismatch",
    "foreign_transaction",
    "velocity_last_24h",
    "prior_frequency",
    "amount",
    "amount_log",
    "merchant_category",
    "gender",
    "city_population",
    "is_fraud",
]


def row_features(df: DataFrame) -> DataFrame:
    """Row-local features of raw rows: every column of ``df`` plus the derived ones."""
    ts = C.parse_timestamp("trans_date_trans_time")
    dob = C.parse_date("dob")
    distance = C.haversine("lat", "long", "merch_lat", "merch_long")
    out = df.withColumns({"_ts": ts, "_dob": dob})
    ts_c, dob_c = F.col("_ts"), F.col("_dob")
    amount = C.nan_to_null("amt")
    out = out.withColumns(
        {
            "distance_to_merchant": distance,
            "customer_age": C.age_in_years(dob_c, ts_c),
            "transaction_hour": C.hour_of(ts_c),
            "day_of_week": C.day_of_week(ts_c),
            "is_weekend": C.is_weekend(ts_c),
            "month": F.month(ts_c),
            "amount": amount,
        }
    )
    dist = F.col("distance_to_merchant")
    return out.withColumns(
        {
            "location_mismatch": C.location_mismatch(dist),
            "foreign_transaction": C.foreign_transaction(dist),
            "night_transaction": C.night_transaction(F.col("transaction_hour")),
            "amount_log": C.log1p_guarded(F.col("amount")),
        }
    ).drop("_ts", "_dob")


def new_row_features(base: DataFrame, new: DataFrame) -> DataFrame:
    """Engineered rows of ``new`` (``txn_id``, ``cc_num``, ``unix_time`` of some base rows), late ones included.

    A row's velocity depends on the card's rows of its own day and the day before. Only
    these are read, by a range of time that the scan can skip files with. Equals
    :func:`engineer_features` but for ``prior_frequency``, which needs all history and is null.
    """
    day = F.floor(F.col("unix_time") / DAY_SECONDS)
    first, last = new.agg(F.min("unix_time"), F.max("unix_time")).first()
    history = base.select("txn_id", "cc_num", "unix_time").where(
        F.col("unix_time").between((first or 0) - DAY_SECONDS, last or 0))
    days = new.select("cc_num", day.alias("_day")).union(new.select("cc_num", (day - 1).alias("_day"))).distinct()
    history = card_history(history.withColumn("_day", day).join(days, ["cc_num", "_day"], "left_semi"))
    feats = row_features(base.join(new.select("txn_id"), "txn_id", "left_semi")).withColumnsRenamed(
        {"category": "merchant_category", "city_pop": "city_population"})
    feats = feats.join(history.select("txn_id", F.col("velocity").alias("velocity_last_24h")), "txn_id", "left")
    return feats.withColumn("prior_frequency", F.lit(None).cast("long")).select(*ENGINEERED_COLUMNS)


def engineer_features(base: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Engineered table from base rows (one row per ``txn_id``)."""
    feats = row_features(base).withColumnsRenamed(
        {"category": "merchant_category", "city_pop": "city_population"}
    )
    hist = card_history(base, bucket_seconds=bucket_seconds).select(
        "txn_id", F.col("velocity").alias("velocity_last_24h"), "prior_frequency"
    )
    return feats.join(hist, "txn_id", "left").select(*ENGINEERED_COLUMNS)
