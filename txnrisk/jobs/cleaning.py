"""Cleaning jobs over the raw transaction export: casts, duplicates, missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.jobs import sql as S
from txnrisk.operators import clean as O
from txnrisk.session import configure, work_dir
from txnrisk.sources.tables import base_txns, card_txns, read_table

# Fill values of the message scorer, reused as the constant fill.
DEFAULT_FILLS = {"amt": 0.0, "category": "misc_pos", "gender": "F"}
CRITICAL_COLUMNS = ["amt", "unix_time", "category", "merch_lat", "merch_long"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return card_txns(spark, data_dir)


def _base(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    configure(spark)
    return base_txns(spark, data_dir, *columns)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working types for the text and number columns; unreadable values become null."""
    return _raw(spark, data_dir).select(
        "txn_id",
        C.parse_timestamp("trans_date_trans_time").alias("trans_ts"),
        C.parse_date("dob").alias("dob_date"),
        C.nan_to_null("amt").alias("amount"),
        F.timestamp_seconds("unix_time").alias("event_ts"),
    )


CAST_COLUMNS_SQL = f"""
SELECT txn_id, {S.parse_ts('trans_date_trans_time')} AS trans_ts, {S.parse_date('dob')} AS dob_date,
  {S.nan_null('amt')} AS amount, make_timestamp(unix_time * 1000000) AS event_ts
FROM card_txns
"""

def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row duplicates removed; ``copies`` per kept row.

    The de-duplicated rows are written once under the work folder and a
    one-row report (rows kept, rows removed) is written beside them.
    """
    raw = _raw(spark, data_dir)
    root = work_dir(spark, "dedup")
    O.count_copies(raw).write.mode("overwrite").parquet(f"{root}/rows")
    kept = spark.read.parquet(f"{root}/rows")
    kept.agg(F.count(F.lit(1)).alias("kept"), F.sum(F.col("copies") - 1).alias("removed")).write.mode(
        "overwrite"
    ).parquet(f"{root}/report")
    return kept.select("txn_id", "trans_num", "copies")


DROP_DUPLICATES_SQL = """
SELECT txn_id, trans_num, count(*) AS copies FROM card_txns
GROUP BY txn_id, trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, street,
  city, state, zip, lat, long, city_pop, job, dob, trans_num, unix_time, merch_lat, merch_long, is_fraud
"""


def drop_resent_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of re-sent copies (equal but for ``txn_id``), keeping the smallest id."""
    groups = O.resent_groups(_raw(spark, data_dir), "txn_id")
    return groups.select("kept_txn_id", "trans_num", "rows", "distinct_ids")


DROP_RESENT_DUPLICATES_SQL = """
SELECT min(txn_id) AS kept_txn_id, trans_num, count(*) AS rows, count(DISTINCT txn_id) AS distinct_ids
FROM card_txns
GROUP BY trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, street, city,
  state, zip, lat, long, city_pop, job, dob, trans_num, unix_time, merch_lat, merch_long, is_fraud
"""

def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows with amount, time, category and merchant location all present."""
    return O.drop_missing(_base(spark, data_dir, "cc_num", *CRITICAL_COLUMNS), CRITICAL_COLUMNS).select("txn_id", "cc_num")


DROP_MISSING_SQL = f"""
WITH {S.BASE}
SELECT txn_id, cc_num FROM base
WHERE amt IS NOT NULL AND NOT isnan(amt) AND unix_time IS NOT NULL
  AND category IS NOT NULL AND trim(category, ' ') <> ''
  AND merch_lat IS NOT NULL AND NOT isnan(merch_lat) AND merch_long IS NOT NULL AND NOT isnan(merch_long)
"""


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, category and gender filled with the scorer's defaults where null."""
    return O.fill_constant(_base(spark, data_dir, *DEFAULT_FILLS), DEFAULT_FILLS).select(
        "txn_id", "amt", "category", "gender"
    )


FILL_CONSTANT_SQL = f"""
WITH {S.BASE}
SELECT txn_id, CASE WHEN amt IS NULL OR isnan(amt) THEN 0.0 ELSE amt END AS amt,
  coalesce(category, 'misc_pos') AS category, coalesce(gender, 'F') AS gender
FROM base
"""


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and population filled with the mean of present values."""
    return O.impute_mean(_base(spark, data_dir, "amt", "city_pop"), ["amt", "city_pop"]).select("txn_id", "amt", "city_pop")


IMPUTE_MEAN_SQL = f"""
WITH {S.BASE}, m AS (SELECT avg({S.nan_null('amt')}) AS ma, avg(city_pop) AS mp FROM base)
SELECT txn_id, coalesce({S.nan_null('amt')}, ma) AS amt, coalesce(city_pop, CAST(trunc(mp) AS INTEGER)) AS city_pop
FROM base, m
"""


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and population filled with the exact median, an observed value."""
    return O.impute_median(_base(spark, data_dir, "amt", "city_pop"), ["amt", "city_pop"], exact=True).select(
        "txn_id", "amt", "city_pop"
    )


IMPUTE_MEDIAN_SQL = f"""
WITH {S.BASE}, m AS (SELECT quantile_disc({S.nan_null('amt')}, 0.5) AS ma, quantile_disc(city_pop, 0.5) AS mp FROM base)
SELECT txn_id, coalesce({S.nan_null('amt')}, ma) AS amt, coalesce(city_pop, mp) AS city_pop FROM base, m
"""


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and population filled with an approximate median (rank error under 1 %)."""
    return O.impute_median(_base(spark, data_dir, "amt", "city_pop"), ["amt", "city_pop"], exact=False).select(
        "txn_id", "amt", "city_pop"
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and gender filled with their most frequent present value."""
    return O.impute_mode(_base(spark, data_dir, "category", "gender"), ["category", "gender"]).select(
        "txn_id", "category", "gender"
    )


IMPUTE_MODE_SQL = f"""
WITH {S.BASE},
mc AS (SELECT category AS v FROM base WHERE category IS NOT NULL AND trim(category, ' ') <> ''
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
mg AS (SELECT gender AS v FROM base WHERE gender IS NOT NULL AND trim(gender, ' ') <> ''
       GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT txn_id,
  CASE WHEN category IS NULL OR trim(category, ' ') = '' THEN coalesce((SELECT v FROM mc), category) ELSE category END AS category,
  CASE WHEN gender IS NULL OR trim(gender, ' ') = '' THEN coalesce((SELECT v FROM mg), gender) ELSE gender END AS gender
FROM base
"""


def impute_gender_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing gender resolved from the first name, once per distinct name."""
    base = _base(spark, data_dir, "first", "gender")
    names = read_table(spark, data_dir, "name_genders")
    resolver = O.table_resolver(names, "first_name", "gender", "first")
    return O.impute_by_lookup(base, "first", "gender", resolver).select("txn_id", "first", "gender")


IMPUTE_GENDER_LOOKUP_SQL = f"""
WITH {S.BASE}
SELECT b.txn_id, b.first,
  CASE WHEN b.gender IS NULL OR trim(b.gender, ' ') = '' THEN n.gender ELSE b.gender END AS gender
FROM base b LEFT JOIN name_genders n ON n.first_name = b.first
"""


def resolve_missing_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs that fill missing genders through a function which fails for unknown names.

    The function answers from the table of known names. Each run writes all
    transactions. Returned is what became of every name over both runs.
    """
    base = _base(spark, data_dir, "first", "gender")
    known = {r["first_name"]: r["gender"] for r in read_table(spark, data_dir, "name_genders").collect()}
    root = work_dir(spark, "resolved-genders")
    for run in (1, 2):
        resolver = O.function_resolver(known.__getitem__, ("F", "M"), f"{root}/calls", "first")
        O.impute_by_lookup(base, "first", "gender", resolver).write.parquet(f"{root}/transactions/run={run}")
    calls = O.resolver_calls(spark, f"{root}/calls").groupBy(F.col("key").alias("first")).agg(
        F.max_by("status", "called_at").alias("status"), F.max("answer").alias("gender"), F.count(F.lit(1)).cast("int").alias("calls"))
    rows = base.where(O.missing_text("gender") & F.col("first").isNotNull()).groupBy("first").agg(F.count(F.lit(1)).alias("transactions"))
    return calls.join(rows, "first").select("first", "status", "gender", "calls", "transactions")


RESOLVE_MISSING_GENDERS_SQL = f"""
WITH {S.BASE}, n AS (SELECT first_name, gender AS answer FROM name_genders)
SELECT b.first, CASE WHEN n.first_name IS NULL THEN 'failed' WHEN n.answer IN ('F', 'M') THEN 'answered' ELSE 'invalid' END AS status,
  CASE WHEN n.answer IN ('F', 'M') THEN n.answer END AS gender, CASE WHEN n.answer IN ('F', 'M') THEN 1 ELSE 2 END AS calls, count(*) AS transactions
FROM base b LEFT JOIN n ON n.first_name = b.first
WHERE (b.gender IS NULL OR trim(b.gender, ' ') = '') AND b.first IS NOT NULL GROUP BY ALL
"""


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical category (lower, underscores) and gender (upper, trimmed) text."""
    return _raw(spark, data_dir).select(
        "txn_id",
        C.normalize_category("category").alias("merchant_category"),
        C.normalize_gender("gender").alias("gender"),
    )


NORMALIZE_CATEGORIES_SQL = f"""
SELECT txn_id, {S.norm_category('category')} AS merchant_category, {S.norm_gender('gender')} AS gender
FROM card_txns
"""


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column and in total, null / NaN / '' by column type."""
    return O.missing_counts(_raw(spark, data_dir))


def _missing_sql() -> str:
    doubles = {"amt", "lat", "long", "merch_lat", "merch_long"}
    strings = {
        "trans_date_trans_time", "merchant", "category", "first", "last", "gender", "street",
        "city", "state", "job", "dob", "trans_num",
    }
    cols = [
        "txn_id", "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "first", "last",
        "gender", "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob",
        "trans_num", "unix_time", "merch_lat", "merch_long", "is_fraud",
    ]
    parts = []
    for c in cols:
        q = f'"{c}"'
        if c in doubles:
            cond = f"{q} IS NULL OR isnan({q})"
        elif c in strings:
            cond = f"{q} IS NULL OR {q} = ''"
        else:
            cond = f"{q} IS NULL"
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {cond}) AS missing, count(*) AS n FROM card_txns"
        )
    union = " UNION ALL ".join(parts)
    return f"""
WITH per AS ({union})
SELECT "column", missing, 100.0 * missing / n AS missing_pct FROM per
UNION ALL
SELECT '__total__', sum(missing), 100.0 * sum(missing) / (max(n) * 23) FROM per
"""


MISSING_REPORT_SQL = _missing_sql()
