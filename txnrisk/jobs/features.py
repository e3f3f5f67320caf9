"""Feature jobs over the raw transaction export.

Each job reads ``card_txns`` from ``data_dir``, keeps identical rows once and
derives one family of features. The ``*_SQL`` constants state the same
results for DuckDB and are what the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.jobs import sql as S
from txnrisk.operators.history import card_history
from txnrisk.plans.features import RAW_INPUTS
from txnrisk.plans.features import engineer_features as _engineer
from txnrisk.session import configure
from txnrisk.sources.tables import base_txns


def _base(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    configure(spark)
    return base_txns(spark, data_dir, *columns)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-column engineered feature table, one row per base ``txn_id``."""
    return _engineer(_base(spark, data_dir, *RAW_INPUTS))


ENGINEER_FEATURES_SQL = f"""
WITH {S.BASE}, {S.FEATS}, {S.HISTORY}
SELECT f.txn_id, f.cc_num, f.distance AS distance_to_merchant, f.age AS customer_age,
  f.hr AS transaction_hour, CAST(isodow(f.ts) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN f.ts IS NULL THEN NULL WHEN isodow(f.ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CASE WHEN f.distance > 80 THEN 1 ELSE 0 END AS location_mismatch,
  CASE WHEN f.distance > 150 THEN 1 ELSE 0 END AS foreign_transaction,
  h.velocity AS velocity_last_24h, h.prior_frequency,
  f.amount, CASE WHEN f.amount > -1 THEN ln(1 + f.amount) END AS amount_log,
  f.category AS merchant_category, f.gender, f.city_pop AS city_population, f.is_fraud
FROM feats2 f LEFT JOIN hist h USING (txn_id)
"""


def category_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate, spend, distance and 24-hour velocity per normalised merchant category."""
    base = _base(spark, data_dir, "cc_num", "unix_time", "is_fraud", "category", "amt", "lat", "long", "merch_lat", "merch_long")
    hist = card_history(base).select("txn_id", "velocity")
    rows = base.select(
        "txn_id",
        "is_fraud",
        F.when(C.normalize_category("category") != "", C.normalize_category("category")).alias(
            "merchant_category"
        ),
        C.nan_to_null("amt").alias("amount"),
        C.haversine("lat", "long", "merch_lat", "merch_long").alias("distance"),
    ).join(hist, "txn_id", "left")
    return rows.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("is_fraud").alias("labelled"),
        F.avg("is_fraud").alias("fraud_rate"),
        F.avg("amount").alias("mean_amount"),
        F.avg("distance").alias("mean_distance_km"),
        F.avg("velocity").alias("mean_velocity"),
    )


CATEGORY_RISK_SUMMARY_SQL = f"""
WITH {S.BASE}, {S.FEATS}, {S.HISTORY}
SELECT CASE WHEN {S.norm_category('f.category')} = '' THEN NULL
            ELSE {S.norm_category('f.category')} END AS merchant_category,
  count(*) AS transactions, count(f.is_fraud) AS labelled, avg(f.is_fraud) AS fraud_rate,
  avg(f.amount) AS mean_amount, avg(f.distance) AS mean_distance_km, avg(h.velocity) AS mean_velocity
FROM feats f LEFT JOIN hist h USING (txn_id)
GROUP BY 1
"""


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-to-merchant great-circle distance in kilometres and miles."""
    return _base(spark, data_dir, "lat", "long", "merch_lat", "merch_long").select(
        "txn_id",
        C.haversine("lat", "long", "merch_lat", "merch_long", C.EARTH_RADIUS_KM).alias("distance_km"),
        C.haversine("lat", "long", "merch_lat", "merch_long", C.EARTH_RADIUS_MILES).alias(
            "distance_miles"
        ),
    )


HAVERSINE_DISTANCE_SQL = f"""
WITH {S.BASE}
SELECT txn_id, {S.haversine('lat', 'long', 'merch_lat', 'merch_long')} AS distance_km,
  {S.haversine('lat', 'long', 'merch_lat', 'merch_long', '3958.8')} AS distance_miles
FROM base
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, Monday-based weekday, weekend flag and month of each transaction."""
    ts = C.parse_timestamp("trans_date_trans_time")
    return (
        _base(spark, data_dir, "trans_date_trans_time")
        .select("txn_id", ts.alias("t"))
        .select(
            "txn_id",
            F.hour("t").alias("transaction_hour"),
            C.day_of_week(F.col("t")).alias("day_of_week"),
            C.is_weekend(F.col("t")).alias("is_weekend"),
            F.month("t").alias("month"),
        )
    )


CALENDAR_FEATURES_SQL = f"""
WITH {S.BASE}, t AS (SELECT txn_id, {S.parse_ts('trans_date_trans_time')} AS ts FROM base)
SELECT txn_id, CAST(hour(ts) AS INTEGER) AS transaction_hour,
  CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN ts IS NULL THEN NULL WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(month(ts) AS INTEGER) AS month
FROM t
"""


def customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at transaction time in whole 365-day years."""
    return _base(spark, data_dir, "dob", "trans_date_trans_time").select(
        "txn_id",
        C.age_in_years(C.parse_date("dob"), C.parse_timestamp("trans_date_trans_time")).alias(
            "customer_age"
        ),
    )


CUSTOMER_AGE_SQL = f"""
WITH {S.BASE}, {S.FEATS}, {S.HISTORY}
SELECT txn_id, age AS customer_age FROM feats2
"""


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Far-from-home, foreign and night-time flags as 0/1."""
    dist = C.haversine("lat", "long", "merch_lat", "merch_long")
    hour = F.hour(C.parse_timestamp("trans_date_trans_time"))
    return _base(spark, data_dir, "trans_date_trans_time", "lat", "long", "merch_lat", "merch_long").select(
        "txn_id",
        C.location_mismatch(dist).alias("location_mismatch"),
        C.foreign_transaction(dist).alias("foreign_transaction"),
        C.night_transaction(hour).alias("night_transaction"),
    )


RISK_FLAGS_SQL = f"""
WITH {S.BASE}, {S.FEATS}, {S.HISTORY}
SELECT txn_id, CASE WHEN distance > 80 THEN 1 ELSE 0 END AS location_mismatch,
  CASE WHEN distance > 150 THEN 1 ELSE 0 END AS foreign_transaction,
  CASE WHEN hr >= 22 OR hr <= 6 THEN 1 ELSE 0 END AS night_transaction
FROM feats2
"""


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of amount, population and 24-hour velocity beside the originals."""
    base = _base(spark, data_dir, "cc_num", "unix_time", "amt", "city_pop")
    hist = card_history(base).select("txn_id", F.col("velocity").alias("velocity_last_24h"))
    rows = base.select(
        "txn_id", C.nan_to_null("amt").alias("amount"), F.col("city_pop").alias("city_population")
    ).join(hist, "txn_id", "left")
    return rows.select(
        "txn_id",
        "amount",
        C.log1p_guarded(F.col("amount")).alias("amount_log"),
        "city_population",
        C.log1p_guarded(F.col("city_population")).alias("city_population_log"),
        "velocity_last_24h",
        C.log1p_guarded(F.col("velocity_last_24h")).alias("velocity_last_24h_log"),
    )


LOG_TRANSFORM_SQL = f"""
WITH {S.BASE}, {S.HISTORY}
SELECT b.txn_id, {S.nan_null('b.amt')} AS amount,
  CASE WHEN {S.nan_null('b.amt')} > -1 THEN ln(1 + b.amt) END AS amount_log,
  b.city_pop AS city_population,
  CASE WHEN b.city_pop > -1 THEN ln(1 + b.city_pop) END AS city_population_log,
  h.velocity AS velocity_last_24h,
  CASE WHEN h.velocity > -1 THEN ln(1 + h.velocity) END AS velocity_last_24h_log
FROM base b LEFT JOIN hist h USING (txn_id)
"""


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """(amount - mean) / sample std against the whole table."""
    rows = _base(spark, data_dir, "amt").select("txn_id", C.nan_to_null("amt").alias("amount"))
    stats = rows.agg(F.avg("amount").alias("m"), F.stddev_samp("amount").alias("s"))
    # One statistics row: broadcasting it keeps the big side in place.
    return rows.crossJoin(F.broadcast(stats)).select(
        "txn_id",
        F.when(F.col("s") != 0, (F.col("amount") - F.col("m")) / F.col("s")).alias("amount_zscore"),
    )


AMOUNT_ZSCORE_SQL = f"""
WITH {S.BASE}, r AS (SELECT txn_id, {S.nan_null('amt')} AS amount FROM base),
st AS (SELECT avg(amount) AS m, stddev_samp(amount) AS s FROM r)
SELECT txn_id, CASE WHEN s <> 0 THEN (amount - m) / s END AS amount_zscore FROM r, st
"""


def _history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, data_dir, "cc_num", "unix_time")
    return base.select("txn_id", "cc_num").join(card_history(base), "txn_id", "left")


def velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card transactions in the preceding 24 hours, same second excluded."""
    return _history_job(spark, data_dir).select(
        "txn_id", "cc_num", F.col("velocity").alias("velocity_last_24h")
    )


VELOCITY_24H_SQL = f"""
WITH {S.BASE}, {S.HISTORY}
SELECT b.txn_id, b.cc_num, h.velocity AS velocity_last_24h FROM base b LEFT JOIN hist h USING (txn_id)
"""


def prior_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier transactions of the card in (time, txn_id) order, from 0."""
    return _history_job(spark, data_dir).select("txn_id", "cc_num", "prior_frequency")


PRIOR_FREQUENCY_SQL = f"""
WITH {S.BASE}, {S.HISTORY}
SELECT b.txn_id, b.cc_num, h.prior_frequency FROM base b LEFT JOIN hist h USING (txn_id)
"""


def velocity_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour velocity where earlier same-second rows (smaller txn_id) also count."""
    return _history_job(spark, data_dir).select(
        "txn_id", "cc_num", (F.col("velocity") + F.col("same_second_before")).alias("velocity")
    )


VELOCITY_WITH_TIES_SQL = f"""
WITH {S.BASE}, {S.HISTORY}
SELECT b.txn_id, b.cc_num, h.velocity + h.same_second_before AS velocity
FROM base b LEFT JOIN hist h USING (txn_id)
"""


def hot_card_activity(spark: SparkSession, data_dir: str, top_cards: int = 10) -> DataFrame:
    """Per day activity of the busiest cards: rows, peak velocity, same-second bursts, spend."""
    base = _base(spark, data_dir, "cc_num", "unix_time", "amt").where(F.col("unix_time").isNotNull())
    # Top-k cards by row count: a partial count per card, then a per-partition
    # top-k merged on the driver side of the plan (TakeOrderedAndProject), so at
    # most top_cards rows per partition ever move. The broadcast side is that k.
    top = base.groupBy("cc_num").count().orderBy(F.desc("count"), "cc_num").limit(top_cards)
    hot = base.join(F.broadcast(top.select("cc_num")), "cc_num")
    hist = card_history(hot)
    rows = hot.join(hist, "txn_id").select(
        "cc_num",
        F.date_from_unix_date(F.floor(F.col("unix_time") / 86400).cast("int")).alias("day"),
        "velocity",
        (F.col("same_second_rows") > 1).cast("long").alias("_burst"),
        C.nan_to_null("amt").alias("_amt"),
    )
    return rows.groupBy("cc_num", "day").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.max("velocity").alias("max_velocity"),
        F.sum("_burst").alias("burst_rows"),
        F.sum("_amt").alias("total_amount"),
    )


HOT_CARD_ACTIVITY_SQL = f"""
WITH {S.BASE}, {S.HISTORY},
top AS (SELECT cc_num FROM base WHERE unix_time IS NOT NULL GROUP BY cc_num
        ORDER BY count(*) DESC, cc_num LIMIT 10)
SELECT b.cc_num, DATE '1970-01-01' + CAST(floor(b.unix_time / 86400) AS INTEGER) AS day, count(*) AS transactions,
  max(h.velocity) AS max_velocity,
  CAST(sum(CASE WHEN h.same_second_rows > 1 THEN 1 ELSE 0 END) AS BIGINT) AS burst_rows,
  sum({S.nan_null('b.amt')}) AS total_amount
FROM base b JOIN top USING (cc_num) JOIN hist h USING (txn_id)
GROUP BY 1, 2
"""


# Velocity bands for sizing velocity rules: [lower, upper) rows in the past 24 hours.
VELOCITY_BANDS = [("0", 0, 1), ("1", 1, 2), ("2-3", 2, 4), ("4-7", 4, 8), ("8-15", 8, 16), ("16+", 16, None)]


def fraud_by_velocity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and spend per 24-hour velocity band, to size velocity rules.

    One row per band (null band: no transaction time): transactions, labelled,
    frauds, fraud_rate over labelled rows and mean_amount (NaN ignored).
    """
    from txnrisk.operators.binning import bin_expr

    base = _base(spark, data_dir, "cc_num", "unix_time", "is_fraud", "amt")
    hist = card_history(base).select("txn_id", "velocity")
    rows = base.select("txn_id", "is_fraud", C.nan_to_null("amt").alias("amount")).join(hist, "txn_id", "left")
    return rows.groupBy(bin_expr("velocity", VELOCITY_BANDS).alias("velocity_band")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("is_fraud").alias("labelled"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        F.avg("is_fraud").alias("fraud_rate"),
        F.avg("amount").alias("mean_amount"),
    )


FRAUD_BY_VELOCITY_BAND_SQL = f"""
WITH {S.BASE}, {S.HISTORY}
SELECT CASE WHEN h.velocity < 1 THEN '0' WHEN h.velocity < 2 THEN '1' WHEN h.velocity < 4 THEN '2-3'
            WHEN h.velocity < 8 THEN '4-7' WHEN h.velocity < 16 THEN '8-15' WHEN h.velocity IS NOT NULL THEN '16+' END
         AS velocity_band,
  count(*) AS transactions, count(b.is_fraud) AS labelled, count(*) FILTER (WHERE b.is_fraud = 1) AS frauds,
  avg(b.is_fraud) AS fraud_rate, avg({S.nan_null('b.amt')}) AS mean_amount
FROM base b LEFT JOIN hist h USING (txn_id)
GROUP BY 1
"""
