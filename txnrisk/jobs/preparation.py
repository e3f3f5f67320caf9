"""Preparation jobs: outliers, bins, encodings and scaling over base transactions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.jobs import sql as S
from txnrisk.operators import binning as B
from txnrisk.operators import encoding as E
from txnrisk.operators import outliers as O
from txnrisk.plans.features import ROW_INPUTS, row_features
from txnrisk.plans.stages import ColumnMinMaxScaler, ColumnStandardScaler
from txnrisk.session import configure, work_dir
from txnrisk.sources.tables import base_txns, split_labels, txn_scores

OUTLIER_COLUMNS = ["amount", "distance", "age"]


def _base(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    configure(spark)
    return base_txns(spark, data_dir, *columns)


def _outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = row_features(_base(spark, data_dir, *ROW_INPUTS))
    return feats.select(
        "txn_id",
        "amount",
        F.col("distance_to_merchant").alias("distance"),
        F.col("customer_age").alias("age"),
    )


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile-fence flags (k = 1.5) for amount, distance and age."""
    rows = _outlier_rows(spark, data_dir)
    fences = O.iqr_fences(rows, OUTLIER_COLUMNS, k=1.5, exact=True)
    return O.flag_outliers(rows, fences, OUTLIER_COLUMNS).select(
        "txn_id", *[f"{c}_outlier" for c in OUTLIER_COLUMNS]
    )


_OUT_BASE = f"""{S.BASE}, {S.FEATS}, r AS (SELECT txn_id, amount, distance, age FROM feats2)"""

OUTLIERS_IQR_SQL = f"""
WITH {_OUT_BASE},
q AS (SELECT quantile_disc(amount, 0.25) a1, quantile_disc(amount, 0.75) a3,
             quantile_disc(distance, 0.25) d1, quantile_disc(distance, 0.75) d3,
             quantile_disc(age, 0.25) g1, quantile_disc(age, 0.75) g3 FROM r),
f AS (SELECT a1 - 1.5 * (a3 - a1) alo, a3 + 1.5 * (a3 - a1) ahi, d1 - 1.5 * (d3 - d1) dlo,
             d3 + 1.5 * (d3 - d1) dhi, g1 - 1.5 * (g3 - g1) glo, g3 + 1.5 * (g3 - g1) ghi FROM q)
SELECT txn_id, coalesce(amount < alo OR amount > ahi, false) AS amount_outlier,
  coalesce(distance < dlo OR distance > dhi, false) AS distance_outlier,
  coalesce(age < glo OR age > ghi, false) AS age_outlier
FROM r, f
"""


def outliers_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-sigma flags for amount, distance and age."""
    rows = _outlier_rows(spark, data_dir)
    fences = O.sigma_fences(rows, OUTLIER_COLUMNS, 3.0)
    return O.flag_outliers(rows, fences, OUTLIER_COLUMNS).select(
        "txn_id", *[f"{c}_outlier" for c in OUTLIER_COLUMNS]
    )


_SIGMA = """f AS (SELECT avg(amount) - 3 * stddev_samp(amount) alo, avg(amount) + 3 * stddev_samp(amount) ahi,
  avg(distance) - 3 * stddev_samp(distance) dlo, avg(distance) + 3 * stddev_samp(distance) dhi,
  avg(age) - 3 * stddev_samp(age) glo, avg(age) + 3 * stddev_samp(age) ghi FROM r)"""

OUTLIERS_SIGMA_SQL = f"""
WITH {_OUT_BASE}, {_SIGMA}
SELECT txn_id, coalesce(amount < alo OR amount > ahi, false) AS amount_outlier,
  coalesce(distance < dlo OR distance > dhi, false) AS distance_outlier,
  coalesce(age < glo OR age > ghi, false) AS age_outlier
FROM r, f
"""


def outliers_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and distance clamped to their three-sigma fences."""
    rows = _outlier_rows(spark, data_dir)
    cols = ["age", "distance"]
    fences = O.sigma_fences(rows, cols, 3.0)
    return O.cap_outliers(rows, fences, cols).select(
        "txn_id", F.col("age").alias("customer_age"), F.col("distance").alias("distance_to_merchant")
    )


OUTLIERS_CAP_SQL = f"""
WITH {_OUT_BASE}, {_SIGMA}
SELECT txn_id,
  CASE WHEN age < glo THEN glo WHEN age > ghi THEN ghi ELSE CAST(age AS DOUBLE) END AS customer_age,
  CASE WHEN distance < dlo THEN dlo WHEN distance > dhi THEN dhi ELSE distance END AS distance_to_merchant
FROM r, f
"""


def outliers_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that are IQR outliers in fewer than two of amount, distance and age."""
    rows = _outlier_rows(spark, data_dir)
    fences = O.iqr_fences(rows, OUTLIER_COLUMNS, k=1.5, exact=True)
    return O.remove_outliers(rows, fences, OUTLIER_COLUMNS, min_outliers=2).select("txn_id", "outlier_count")


OUTLIERS_REMOVE_SQL = f"""
WITH t AS ({OUTLIERS_IQR_SQL}),
c AS (SELECT txn_id, CAST(amount_outlier AS INTEGER) + CAST(distance_outlier AS INTEGER)
        + CAST(age_outlier AS INTEGER) AS outlier_count FROM t)
SELECT txn_id, outlier_count FROM c WHERE outlier_count < 2
"""


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences and counts below and above them per column."""
    rows = _outlier_rows(spark, data_dir)
    fences = O.iqr_fences(rows, OUTLIER_COLUMNS, k=1.5, exact=True)
    return O.outlier_report(rows, fences, OUTLIER_COLUMNS)


def _report_sql() -> str:
    parts = []
    for name, q in (("amount", "a"), ("distance", "d"), ("age", "g")):
        parts.append(
            f"SELECT '{name}' AS \"column\", {q}lo AS lower, {q}hi AS upper, count({name}) AS present, "
            f"count(*) FILTER (WHERE {name} < {q}lo) AS below, count(*) FILTER (WHERE {name} > {q}hi) AS above, "
            f"100.0 * count(*) FILTER (WHERE {name} < {q}lo) / count({name}) AS below_pct, "
            f"100.0 * count(*) FILTER (WHERE {name} > {q}hi) / count({name}) AS above_pct FROM r, f "
            f"GROUP BY {q}lo, {q}hi"
        )
    q = OUTLIERS_IQR_SQL.split("SELECT txn_id, coalesce")[0].strip()
    return f"{q}\n" + "\nUNION ALL\n".join(parts)


OUTLIER_REPORT_SQL = _report_sql()


def bin_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age groups Youth, Young-Adult, Middle-Aged, Senior."""
    f = row_features(_base(spark, data_dir, *ROW_INPUTS))
    return f.select("txn_id", B.bin_expr("customer_age", B.AGE_BINS).alias("customer_age_binned"))


BIN_AGE_SQL = f"""
WITH {S.BASE}, {S.FEATS}
SELECT txn_id, CASE WHEN age < 30 THEN 'Youth' WHEN age < 45 THEN 'Young-Adult'
  WHEN age < 65 THEN 'Middle-Aged' WHEN age IS NOT NULL THEN 'Senior' END AS customer_age_binned
FROM feats2
"""


def bin_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-day groups Night, Morning, Afternoon, Evening."""
    f = row_features(_base(spark, data_dir, *ROW_INPUTS))
    return f.select("txn_id", B.bin_expr("transaction_hour", B.HOUR_BINS).alias("transaction_hour_binned"))


BIN_HOUR_SQL = f"""
WITH {S.BASE}, {S.FEATS}
SELECT txn_id, CASE WHEN hr >= 22 OR hr < 6 THEN 'Night' WHEN hr < 12 THEN 'Morning'
  WHEN hr < 17 THEN 'Afternoon' WHEN hr IS NOT NULL THEN 'Evening' END AS transaction_hour_binned
FROM feats2
"""


def bin_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance groups Close, Moderate, Far."""
    f = row_features(_base(spark, data_dir, *ROW_INPUTS))
    return f.select(
        "txn_id", B.bin_expr("distance_to_merchant", B.DISTANCE_BINS).alias("distance_to_merchant_binned")
    )


BIN_DISTANCE_SQL = f"""
WITH {S.BASE}, {S.FEATS}
SELECT txn_id, CASE WHEN distance < 10 THEN 'Close' WHEN distance < 80 THEN 'Moderate'
  WHEN distance IS NOT NULL THEN 'Far' END AS distance_to_merchant_binned
FROM feats2
"""


def bin_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-defined bins on a numeric column; here amount bands."""
    base = _base(spark, data_dir, "amt")
    return base.select("txn_id", B.bin_expr(C.nan_to_null("amt"), B.AMOUNT_BANDS).alias("amt_binned"))


BIN_CUSTOM_SQL = f"""
WITH {S.BASE}, r AS (SELECT txn_id, {S.nan_null('amt')} AS a FROM base)
SELECT txn_id, CASE WHEN a >= 0 AND a < 50 THEN 'Small' WHEN a >= 50 AND a < 200 THEN 'Medium'
  WHEN a >= 200 AND a < 1000 THEN 'Large' WHEN a >= 1000 THEN 'Huge' END AS amt_binned
FROM r
"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered indexes of normalised category and gender; missing gets the size."""
    rows = _base(spark, data_dir, "category", "gender").select(
        "txn_id", E.normalized_category("category").alias("cat"), E.normalized_gender("gender").alias("gen")
    )
    cats, gens = E.fit_vocabulary(rows, "cat"), E.fit_vocabulary(rows, "gen")
    out = E.index_column(rows, "cat", cats, "category_index")
    out = E.index_column(out, "gen", gens, "gender_index")
    return out.select("txn_id", "category_index", "gender_index")


_NORM = f"""n AS (SELECT txn_id,
  CASE WHEN {S.norm_category('category')} = '' THEN NULL ELSE {S.norm_category('category')} END AS cat,
  CASE WHEN {S.norm_gender('gender')} = '' THEN NULL ELSE {S.norm_gender('gender')} END AS gen FROM base)"""

CATEGORY_INDEX_SQL = f"""
WITH {S.BASE}, {_NORM},
vc AS (SELECT cat, row_number() OVER (ORDER BY count(*) DESC, cat) - 1 AS i FROM n WHERE cat IS NOT NULL GROUP BY cat),
vg AS (SELECT gen, row_number() OVER (ORDER BY count(*) DESC, gen) - 1 AS i FROM n WHERE gen IS NOT NULL GROUP BY gen)
SELECT n.txn_id, CAST(coalesce(vc.i, (SELECT count(*) FROM vc)) AS INTEGER) AS category_index,
  CAST(coalesce(vg.i, (SELECT count(*) FROM vg)) AS INTEGER) AS gender_index
FROM n LEFT JOIN vc USING (cat) LEFT JOIN vg USING (gen)
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per category label and gender; unknown or missing is all zeros."""
    base = _base(spark, data_dir, "category", "gender")
    return base.select(
        "txn_id",
        *E.one_hot_columns(E.normalized_category("category"), C.CATEGORIES, "merchant_category"),
        *E.one_hot_columns(E.normalized_gender("gender"), C.GENDERS, "gender"),
    )


ONE_HOT_SQL = f"""
WITH {S.BASE}, {_NORM}
SELECT txn_id,
  {", ".join(f"CASE WHEN cat = '{c}' THEN 1 ELSE 0 END AS merchant_category_{c}" for c in C.CATEGORIES)},
  {", ".join(f"CASE WHEN gen = '{g}' THEN 1 ELSE 0 END AS gender_{g}" for g in C.GENDERS)}
FROM n
"""


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered integer codes of the age, hour and distance groups."""
    f = row_features(_base(spark, data_dir, *ROW_INPUTS))
    return f.select(
        "txn_id",
        B.ordinal_expr(B.bin_expr("customer_age", B.AGE_BINS), B.AGE_CODES).alias("customer_age_binned"),
        B.ordinal_expr(B.bin_expr("transaction_hour", B.HOUR_BINS), B.HOUR_CODES).alias(
            "transaction_hour_binned"
        ),
        B.ordinal_expr(B.bin_expr("distance_to_merchant", B.DISTANCE_BINS), B.DISTANCE_CODES).alias(
            "distance_to_merchant_binned"
        ),
    )


ORDINAL_ENCODE_SQL = f"""
WITH {S.BASE}, {S.FEATS}
SELECT txn_id,
  CAST(CASE WHEN age < 30 THEN 0 WHEN age < 45 THEN 1 WHEN age < 65 THEN 2 WHEN age IS NOT NULL THEN 3 END AS INTEGER) AS customer_age_binned,
  CAST(CASE WHEN hr >= 22 OR hr < 6 THEN 3 WHEN hr < 12 THEN 0 WHEN hr < 17 THEN 1 WHEN hr IS NOT NULL THEN 2 END AS INTEGER) AS transaction_hour_binned,
  CAST(CASE WHEN distance < 10 THEN 0 WHEN distance < 80 THEN 1 WHEN distance IS NOT NULL THEN 2 END AS INTEGER) AS distance_to_merchant_binned
FROM feats2
"""


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log amount and log population standardised by mean and sample std."""
    base = _base(spark, data_dir, "amt", "city_pop")
    rows = base.select(
        "txn_id",
        C.log1p_guarded(C.nan_to_null("amt")).alias("amount_log"),
        C.log1p_guarded(F.col("city_pop")).alias("city_population_log"),
    )
    model = ColumnStandardScaler(inputCols=["amount_log", "city_population_log"]).fit(rows)
    return model.transform(rows)


_STD = """CASE WHEN s{i} = 0 THEN CASE WHEN x{i} IS NOT NULL THEN 0.0 END ELSE (x{i} - m{i}) / s{i} END"""

SCALE_STANDARD_SQL = f"""
WITH {S.BASE}, r AS (SELECT txn_id, CASE WHEN {S.nan_null('amt')} > -1 THEN ln(1 + amt) END AS x1,
  CASE WHEN city_pop > -1 THEN ln(1 + city_pop) END AS x2 FROM base),
st AS (SELECT avg(x1) m1, stddev_samp(x1) s1, avg(x2) m2, stddev_samp(x2) s2 FROM r)
SELECT txn_id, {_STD.format(i=1)} AS amount_log, {_STD.format(i=2)} AS city_population_log FROM r, st
"""


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and population rescaled to [0, 1] by column minimum and maximum."""
    rows = _base(spark, data_dir, "amt", "city_pop").select("txn_id", C.nan_to_null("amt").alias("amt"), "city_pop")
    model = ColumnMinMaxScaler(inputCols=["amt", "city_pop"]).fit(rows)
    return model.transform(rows)


_MM = """CASE WHEN hi{i} = lo{i} THEN CASE WHEN x{i} IS NOT NULL THEN 0.5 END ELSE (x{i} - lo{i}) / (hi{i} - lo{i}) END"""

SCALE_MINMAX_SQL = f"""
WITH {S.BASE}, r AS (SELECT txn_id, {S.nan_null('amt')} AS x1, CAST(city_pop AS DOUBLE) AS x2 FROM base),
st AS (SELECT min(x1) lo1, max(x1) hi1, min(x2) lo2, max(x2) hi2 FROM r)
SELECT txn_id, {_MM.format(i=1)} AS amt, {_MM.format(i=2)} AS city_pop FROM r, st
"""


def apply_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaler and vocabulary on training rows, save, reload, apply to every row."""
    base = _base(spark, data_dir, "amt", "category")
    splits = split_labels(txn_scores(spark, data_dir)).select("txn_id", "split")
    rows = base.select(
        "txn_id",
        C.log1p_guarded(C.nan_to_null("amt")).alias("amount_log"),
        E.normalized_category("category").alias("cat"),
    ).join(splits, "txn_id", "left")
    train = rows.where(F.col("split") == "train")
    scaler = ColumnStandardScaler(inputCols=["amount_log"]).fit(train)
    root = work_dir(spark, "prep-state")
    PipelineModel(stages=[scaler]).write().overwrite().save(f"{root}/pipeline")
    E.fit_vocabulary(train, "cat").write.parquet(f"{root}/categories")
    scaled = PipelineModel.load(f"{root}/pipeline").transform(rows)
    return E.index_column(scaled, "cat", spark.read.parquet(f"{root}/categories"), "category_index").select(
        "txn_id", F.col("amount_log").alias("amount_log_scaled"), "category_index")


APPLY_SAVED_STATE_SQL = f"""
WITH {S.BASE},
sp AS (SELECT DISTINCT txn_id, split FROM txn_scores),
r AS (SELECT b.txn_id, CASE WHEN {S.nan_null('b.amt')} > -1 THEN ln(1 + b.amt) END AS x,
        CASE WHEN {S.norm_category('b.category')} = '' THEN NULL ELSE {S.norm_category('b.category')} END AS cat,
        sp.split
      FROM base b LEFT JOIN sp USING (txn_id)),
st AS (SELECT avg(x) m, stddev_samp(x) s FROM r WHERE split = 'train'),
v AS (SELECT cat, row_number() OVER (ORDER BY count(*) DESC, cat) - 1 AS i
      FROM r WHERE split = 'train' AND cat IS NOT NULL GROUP BY cat)
SELECT r.txn_id, CASE WHEN s = 0 THEN CASE WHEN x IS NOT NULL THEN 0.0 END ELSE (x - m) / s END AS amount_log_scaled,
  CAST(coalesce(v.i, (SELECT count(*) FROM v)) AS INTEGER) AS category_index
FROM r CROSS JOIN st LEFT JOIN v USING (cat)
"""


ASSEMBLED = ["amount", "city_pop", "lat", "long", "merch_lat", "merch_long", "unix_time"]


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven numeric features as one vector per labelled transaction; incomplete rows skipped."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = _base(spark, data_dir, "amt", "city_pop", "lat", "long", "merch_lat", "merch_long", "unix_time", "is_fraud").where(F.col("is_fraud").isNotNull()).select(
        "txn_id", *[F.col(c).cast("double").alias(c) for c in ASSEMBLED if c != "amount"],
        C.nan_to_null("amt").alias("amount"), F.col("is_fraud").alias("label"),
    )
    vec = VectorAssembler(inputCols=ASSEMBLED, outputCol="v", handleInvalid="skip").transform(rows)
    return vec.select("txn_id", vector_to_array("v").alias("features"), "label")


ASSEMBLE_FEATURES_SQL = f"""
WITH {S.BASE}
SELECT txn_id, [{S.nan_null('amt')}, CAST(city_pop AS DOUBLE), lat, long, merch_lat, merch_long,
  CAST(unix_time AS DOUBLE)] AS features, is_fraud AS label
FROM base
WHERE is_fraud IS NOT NULL AND amt IS NOT NULL AND NOT isnan(amt) AND city_pop IS NOT NULL
  AND lat IS NOT NULL AND NOT isnan(lat) AND long IS NOT NULL AND NOT isnan(long)
  AND merch_lat IS NOT NULL AND NOT isnan(merch_lat) AND merch_long IS NOT NULL AND NOT isnan(merch_long)
  AND unix_time IS NOT NULL
"""
