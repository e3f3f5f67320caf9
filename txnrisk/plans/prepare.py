"""The preparation job: raw export to the 29-feature model matrix per split.

Order: read, keep identical rows once, engineer (history features on the
full history), assign a stratified split, then fit every statistic on the
training rows only and apply the fitted ``PipelineModel`` to all rows:
median and mode fills, log columns, three-sigma capping of age and
distance, ordinal bins, one-hot encoding, standard scaling of the logs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import columns as C
from txnrisk.operators import binning as B
from txnrisk.operators.sampling import split_stratified
from txnrisk.plans.features import engineer_features
from txnrisk.plans.stages import ColumnStandardScaler, FillImputer, FixedOneHot, SigmaCapper

# The model matrix, in model order.
MODEL_COLUMNS = [
    "day_of_week",
    "is_weekend",
    "location_mismatch",
    "velocity_last_24h",
    "foreign_transaction",
    "amount",
    "city_population",
    "amount_log",
    "velocity_last_24h_log",
    "city_population_log",
    "customer_age_binned",
    "transaction_hour_binned",
    "distance_to_merchant_binned",
    *[f"merchant_category_{c}" for c in C.CATEGORIES],
    "gender_F",
    "gender_M",
]

MEDIAN_COLUMNS = ["amount", "customer_age", "distance_to_merchant", "city_population"]
MODE_COLUMNS = ["location_mismatch", "foreign_transaction", "is_weekend", "transaction_hour", "day_of_week",
                "velocity_last_24h", "merchant_category", "gender"]

_LOGS = """SELECT *,
  CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
  CASE WHEN velocity_last_24h > -1 THEN ln(1 + velocity_last_24h) END AS velocity_last_24h_log,
  CASE WHEN city_population > -1 THEN ln(1 + city_population) END AS city_population_log
FROM __THIS__"""


def _codes(source: str, bins: list[B.Bin], codes: dict[str, int]) -> str:
    """SQL text of the ordinal code of a bin, as a saved pipeline needs it."""
    cases = []
    for name, low, high in bins:
        limits = [f"{source} >= {low}"] if low != float("-inf") else []
        limits += [f"{source} < {high}"] if high is not None else []
        cases.append(f"WHEN {' AND '.join(limits)} THEN {codes[name]}")
    return f"CASE {' '.join(cases)} END AS {source}_binned"


_BINS = "SELECT *, " + ", ".join([
    _codes("customer_age", B.AGE_BINS, B.AGE_CODES),
    _codes("transaction_hour", B.HOUR_BINS, B.HOUR_CODES),
    _codes("distance_to_merchant", B.DISTANCE_BINS, B.DISTANCE_CODES),
]) + " FROM __THIS__"


def preparation_pipeline(stages: list | None = None) -> Pipeline:
    """The given stages in order, or those of the 29-feature matrix."""
    return Pipeline(stages=stages or [
        FillImputer(inputCols=MEDIAN_COLUMNS, strategy="median_approx"),
        FillImputer(inputCols=MODE_COLUMNS, strategy="mode"),
        SQLTransformer(statement=_LOGS),
        SigmaCapper(inputCols=["customer_age", "distance_to_merchant"], nSigma=3.0),
        SQLTransformer(statement=_BINS),
        FixedOneHot(inputCol="merchant_category", labels=C.CATEGORIES, prefix="merchant_category"),
        FixedOneHot(inputCol="gender", labels=C.GENDERS, prefix="gender"),
        ColumnStandardScaler(inputCols=["amount_log", "velocity_last_24h_log", "city_population_log"]),
    ])


def engineered_with_split(base: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled engineered rows with a stratified 80/20 ``split``; text normalised."""
    # The log of the amount is recomputed after the amount is filled.
    eng = engineer_features(base).where(F.col("is_fraud").isNotNull()).drop("amount_log")
    eng = eng.withColumns({
        "merchant_category": F.when(C.normalize_category("merchant_category") != "",
                                     C.normalize_category("merchant_category")),
        "gender": F.when(C.normalize_gender("gender") != "", C.normalize_gender("gender")),
    })
    return split_stratified(eng, "is_fraud", 0.2, "txn_id", seed)


def fit_preparation(rows: DataFrame, stages: list | None = None) -> PipelineModel:
    """Fit on the training rows only."""
    return preparation_pipeline(stages).fit(rows.where(F.col("split") == "train"))


def model_matrix(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.select("txn_id", "split", *[F.col(c).cast("double").alias(c) for c in MODEL_COLUMNS],
                      F.col("is_fraud").cast("int").alias("is_fraud"))
