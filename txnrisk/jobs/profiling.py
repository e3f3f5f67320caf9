"""Profiling and data-quality jobs: table and column profiles, stage metrics, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType

from txnrisk.jobs import sql as S
from txnrisk.operators import profile as P
from txnrisk.plans.features import engineer_features
from txnrisk.session import configure, materialize, work_dir
from txnrisk.sources.tables import base_rows, card_txns, txn_scores

NUMERIC_COLUMNS = ["txn_id", "cc_num", "amt", "zip", "lat", "long", "city_pop", "unix_time", "merch_lat",
                   "merch_long", "is_fraud"]
PROFILE_COLUMNS = ["amt", "city_pop", "lat", "long", "merch_lat", "merch_long"]
TEXT_COLUMNS = ["category", "gender", "merchant", "state"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return card_txns(spark, data_dir)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and count, mean, std, min, max of every numeric column."""
    return P.describe_numeric(_raw(spark, data_dir), NUMERIC_COLUMNS)


def _profile_sql() -> str:
    types = {"txn_id": "bigint", "cc_num": "bigint", "amt": "double", "zip": "int", "lat": "double",
             "long": "double", "city_pop": "int", "unix_time": "bigint", "merch_lat": "double",
             "merch_long": "double", "is_fraud": "int"}
    parts = []
    for c in NUMERIC_COLUMNS:
        v = S.nan_null(f'"{c}"') if types[c] == "double" else f'CAST("{c}" AS DOUBLE)'
        parts.append(
            f"SELECT '{c}' AS \"column\", '{types[c]}' AS type, count(*) AS rows, 23 AS columns, count({v}) AS count, "
            f"avg({v}) AS mean, stddev_samp({v}) AS stddev, CAST(min({v}) AS DOUBLE) AS min, "
            f"CAST(max({v}) AS DOUBLE) AS max FROM card_txns"
        )
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, mean, std, min, exact quartiles and max of amount, population and coordinates."""
    return P.numeric_profile(_raw(spark, data_dir), PROFILE_COLUMNS, exact=True).select(
        "column", "nulls", "null_pct", "mean", "stddev", "min", "q25", "median", "q75", "max"
    )


def _numeric_sql() -> str:
    parts = []
    for c in PROFILE_COLUMNS:
        v = S.nan_null(f'"{c}"') if c != "city_pop" else 'CAST(city_pop AS DOUBLE)'
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) - count({v}) AS nulls, 100.0 * (count(*) - count({v})) / count(*) AS null_pct, "
            f"avg({v}) AS mean, stddev_samp({v}) AS stddev, min({v}) AS min, quantile_disc({v}, 0.25) AS q25, "
            f"quantile_disc({v}, 0.5) AS median, quantile_disc({v}, 0.75) AS q75, max({v}) AS max FROM card_txns"
        )
    return "\nUNION ALL\n".join(parts)


NUMERIC_PROFILE_SQL = _numeric_sql()


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles with rank error under 1 % of the present values, for very large tables."""
    return P.numeric_profile(_raw(spark, data_dir), PROFILE_COLUMNS, exact=False).select(
        "column", "present", "q25", "median", "q75"
    )


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and ten most frequent values of category, gender, merchant and state."""
    return P.top_values(_raw(spark, data_dir), TEXT_COLUMNS, 10).select(
        "column", "rank", "value", "count", "distinct"
    )


def _categorical_sql() -> str:
    parts = []
    for c in TEXT_COLUMNS:
        parts.append(
            f"""SELECT * FROM (SELECT '{c}' AS "column",
                CAST(row_number() OVER (ORDER BY count(*) DESC, "{c}" ASC NULLS LAST) AS INTEGER) AS rank,
                "{c}" AS value, count(*) AS count, count(*) OVER () AS distinct
              FROM card_txns GROUP BY "{c}") WHERE rank <= 10"""
        )
    return "\nUNION ALL\n".join(parts)


CATEGORICAL_PROFILE_SQL = _categorical_sql()

METRICS_SCHEMA = StructType([
    StructField("stage", StringType()),
    StructField("seq", IntegerType()),
    StructField("rows", LongType()),
    StructField("columns", IntegerType()),
    StructField("nulls", LongType()),
])


def stage_summary(df: DataFrame, stage: str, seq: int) -> DataFrame:
    """One metrics row: rows, columns and null-or-NaN cells (text: null only)."""
    cells = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = (c.isNull() | F.isnan(c)) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
        cells.append(F.count_if(miss))
    total = sum(cells[1:], cells[0]) if cells else F.lit(0)
    return df.agg(
        F.lit(stage).alias("stage"), F.lit(seq).alias("seq"), F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).alias("columns"), total.cast("long").alias("nulls"),
    )


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and missing cells after each preparation stage, appended to a metrics table."""
    raw = _raw(spark, data_dir)
    dedup = base_rows(raw)
    # Two stages read the engineered rows; write them once instead of recomputing the windows.
    engineered = materialize(engineer_features(dedup), "engineered")
    labelled = engineered.where(F.col("is_fraud").isNotNull())
    path = f"{work_dir(spark, 'run-metrics')}/stage_metrics"
    for seq, (name, df) in enumerate(
        [("raw", raw), ("dedup", dedup), ("engineered", engineered), ("labelled", labelled)], start=1
    ):
        stage_summary(df, name, seq).write.mode("append").parquet(path)
    return spark.read.schema(METRICS_SCHEMA).parquet(path)


def _stage_sql() -> str:
    raw_cols = ["txn_id", "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "first", "last",
                "gender", "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob",
                "trans_num", "unix_time", "merch_lat", "merch_long", "is_fraud"]
    dbl = {"amt", "lat", "long", "merch_lat", "merch_long", "distance_to_merchant", "amount", "amount_log"}
    eng_cols = ["txn_id", "cc_num", "distance_to_merchant", "customer_age", "transaction_hour", "day_of_week",
                "is_weekend", "location_mismatch", "foreign_transaction", "velocity_last_24h", "prior_frequency",
                "amount", "amount_log", "merchant_category", "gender", "city_population", "is_fraud"]

    def nulls(cols):
        return " + ".join(
            f'count(*) FILTER (WHERE "{c}" IS NULL' + (f' OR isnan("{c}")' if c in dbl else "") + ")" for c in cols
        )

    from txnrisk.jobs.features import ENGINEER_FEATURES_SQL
    return f"""
WITH {S.BASE}, eng AS ({ENGINEER_FEATURES_SQL})
SELECT 'raw' AS stage, 1 AS seq, count(*) AS rows, 23 AS columns, CAST({nulls(raw_cols)} AS BIGINT) AS nulls FROM card_txns
UNION ALL SELECT 'dedup', 2, count(*), 23, CAST({nulls(raw_cols)} AS BIGINT) FROM base
UNION ALL SELECT 'engineered', 3, count(*), 17, CAST({nulls(eng_cols)} AS BIGINT) FROM eng
UNION ALL SELECT 'labelled', 4, count(*), 17, CAST({nulls(eng_cols)} AS BIGINT) FROM eng WHERE is_fraud IS NOT NULL
"""


STAGE_METRICS_SQL = _stage_sql()


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass/fail checks before training; unmatched label rows are kept in a side table."""
    raw = _raw(spark, data_dir)
    scores = txn_scores(spark, data_dir)
    has_label = "is_fraud" in raw.columns
    ids = raw.select("txn_id").distinct()
    scored_ids = scores.select("txn_id").distinct()
    unmatched = scored_ids.join(ids, "txn_id", "left_anti")
    side = f"{work_dir(spark, 'validation')}/unmatched_labels"
    unmatched.write.mode("overwrite").parquet(side)
    unmatched_n = spark.read.parquet(side).agg(F.count(F.lit(1)).alias("n"))
    raw_stats = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("is_fraud").isNull()) if has_label else F.lit(0)).alias("unlabelled"),
    )
    multi_split = scores.groupBy("txn_id").agg(F.countDistinct("split").alias("k")).agg(
        F.count_if(F.col("k") > 1).alias("bad")
    )
    one = raw_stats.crossJoin(unmatched_n).crossJoin(multi_split)
    def check(name, passed, bad):
        return F.struct(F.lit(name).alias("check"), passed.alias("passed"), bad.cast("long").alias("bad_rows"))

    rows = F.explode(F.array(
        check("not_empty", F.col("rows") > 0, F.lit(0)),
        check("label_column", F.lit(has_label), F.lit(0)),
        check("labels_match", F.col("n") == 0, F.col("n")),
        check("labels_present", F.col("unlabelled") == 0, F.col("unlabelled")),
        check("split_disjoint", F.col("bad") == 0, F.col("bad")),
    ))
    return one.select(rows.alias("r")).select(
        F.col("r.check").alias("check"), F.col("r.passed").alias("passed"), F.col("r.bad_rows").alias("bad_rows")
    )


VALIDATE_DATASET_SQL = """
WITH u AS (SELECT count(*) AS n FROM (SELECT DISTINCT txn_id FROM txn_scores) s
           WHERE txn_id NOT IN (SELECT txn_id FROM card_txns)),
l AS (SELECT count(*) AS rows, count(*) FILTER (WHERE is_fraud IS NULL) AS unl FROM card_txns),
d AS (SELECT count(*) AS bad FROM (SELECT txn_id FROM txn_scores GROUP BY 1 HAVING count(DISTINCT split) > 1))
SELECT 'not_empty' AS "check", rows > 0 AS passed, CAST(0 AS BIGINT) AS bad_rows FROM l
UNION ALL SELECT 'label_column', true, 0 FROM l
UNION ALL SELECT 'labels_match', n = 0, n FROM u
UNION ALL SELECT 'labels_present', unl = 0, unl FROM l
UNION ALL SELECT 'split_disjoint', bad = 0, bad FROM d
"""
