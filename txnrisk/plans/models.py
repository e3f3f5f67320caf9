"""Model matrix, classifiers, scoring and saved models.

The model input is the engineered feature table. A preparation pipeline
fitted on training rows only (median fill of the numeric features, fixed
one-hot of category and gender, vector assembly) is stored with the
classifier in one ``PipelineModel``, so scoring a table or a stream applies
exactly the training definitions. A policy row (decision and review
thresholds, precision target) is saved beside it.
"""

from __future__ import annotations

import json
import time

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from txnrisk.functions import columns as C
from txnrisk.operators.encoding import normalized_category, normalized_gender
from txnrisk.plans.stages import FillImputer, FixedOneHot

NUMERIC_FEATURES = [
    "distance_to_merchant",
    "customer_age",
    "transaction_hour",
    "night_transaction",
    "day_of_week",
    "is_weekend",
    "location_mismatch",
    "foreign_transaction",
    "velocity_last_24h",
    "amount",
    "amount_log",
    "city_population",
]
CATEGORY_FEATURES = [f"merchant_category_{c}" for c in C.CATEGORIES]
GENDER_FEATURES = [f"gender_{g}" for g in C.GENDERS]
FEATURES = NUMERIC_FEATURES + CATEGORY_FEATURES + GENDER_FEATURES
LABEL = "is_fraud"
SEED = 42

MODEL_TYPES = ("lr", "decision_tree", "random_forest", "gbt")


def model_input(engineered: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Engineered rows with numeric features as double and normalised category and gender.

    The hour enters twice: as the clock hour and as the night flag (22:00 to
    06:59), since fraud risk is high on both sides of midnight, which a
    linear model cannot read from the hour alone.
    """
    hour = F.col("transaction_hour")
    engineered = engineered.withColumn(
        "night_transaction", F.when(hour.isNotNull(), C.night_transaction(hour))
    )
    return engineered.select(
        "txn_id",
        "cc_num",
        *keep,
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        normalized_category("merchant_category").alias("merchant_category"),
        normalized_gender("gender").alias("gender"),
        F.col(LABEL).cast("double").alias("label"),
    )


def preparation_stages(numeric: list[str] = NUMERIC_FEATURES) -> list:
    """Fill (fitted on the rows the pipeline is fitted on), one-hot, assemble.

    A feature that training rows never have is filled with 0, so a fitted pipeline
    scores every row.
    """
    return [
        FillImputer(inputCols=numeric, strategy="median_approx", emptyFill=0.0),
        FixedOneHot(inputCol="merchant_category", labels=C.CATEGORIES, prefix="merchant_category", dropInput=False),
        FixedOneHot(inputCol="gender", labels=C.GENDERS, prefix="gender", dropInput=False),
        VectorAssembler(inputCols=[*numeric, *CATEGORY_FEATURES, *GENDER_FEATURES], outputCol="features"),
    ]


def classifier(model_type: str, weight_col: str | None = None, **params):
    """A classifier by name with the project's defaults; an unknown name is an error.

    Fraud is rare, so the tree learners require a minimum number of rows per
    node (100 for forests and boosting, 20 for the single tree) and 2 % of the
    class-weighted mass per node; boosting also fits each round on half the
    rows and a square-root share of the features. All chosen on validation
    rows; deeper, purer leaves memorise the few positives.
    """
    if model_type == "lr":
        est = LogisticRegression(maxIter=1000)
    elif model_type == "decision_tree":
        est = DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=20, minWeightFractionPerNode=0.02,
                                     impurity="gini", seed=SEED)
    elif model_type == "random_forest":
        est = RandomForestClassifier(numTrees=100, maxDepth=10, minInstancesPerNode=100,
                                     minWeightFractionPerNode=0.02, seed=SEED)
    elif model_type == "gbt":
        est = GBTClassifier(maxIter=20, maxDepth=8, minInstancesPerNode=100, minWeightFractionPerNode=0.02,
                            subsamplingRate=0.5, featureSubsetStrategy="sqrt", lossType="logistic", seed=SEED)
    else:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {MODEL_TYPES}")
    est = est.setLabelCol("label").setFeaturesCol("features")
    if weight_col is not None:
        est = est.setWeightCol(weight_col)
    if params:
        est = est.setParams(**params)
    return est


def fit(train: DataFrame, model_type: str, weight_col: str | None = None, numeric: list[str] = NUMERIC_FEATURES,
        **params) -> PipelineModel:
    """Fit preparation and classifier on ``train`` (model input rows with a label)."""
    stages = preparation_stages(numeric) + [classifier(model_type, weight_col, **params)]
    return Pipeline(stages=stages).fit(train)


def timed_fit(train: DataFrame, model_type: str, weight_col: str | None = None, **params):
    t0 = time.perf_counter()
    model = fit(train, model_type, weight_col, **params)
    return model, time.perf_counter() - t0


def fraud_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` = P(fraud) as a double column."""
    scored = model.transform(rows)
    return scored.withColumn("probability", vector_to_array("probability")[1])


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    tree = model.stages[-1]
    return list(zip(FEATURES, [float(x) for x in tree.featureImportances.toArray()]))


POLICY_SCHEMA = StructType([
    StructField("decision_threshold", DoubleType()),
    StructField("review_threshold", DoubleType()),
    StructField("target_precision", DoubleType()),
    StructField("params", StringType()),
    StructField("saved_at", StringType()),
])


def save(spark: SparkSession, model: PipelineModel, path: str, decision: float = 0.5, review: float = 0.2,
         target_precision: float = 0.70, params: dict | None = None) -> None:
    """Write the pipeline and a one-row policy table under ``path``."""
    model.write().overwrite().save(f"{path}/model")
    policy = spark.createDataFrame(
        [(float(decision), float(review), float(target_precision), json.dumps(params or {}),
          time.strftime("%Y-%m-%dT%H:%M:%S", time.gmtime()))],
        POLICY_SCHEMA,
    )
    policy.coalesce(1).write.mode("overwrite").parquet(f"{path}/policy")


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a model was saved under ``path``; its policy is written last."""
    try:
        return not spark.read.schema(POLICY_SCHEMA).parquet(f"{path}/policy").isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def load(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """The saved pipeline and its policy as a dict (thresholds default to 0.5 and 0.2)."""
    model = PipelineModel.load(f"{path}/model")
    rows = spark.read.schema(POLICY_SCHEMA).parquet(f"{path}/policy").limit(1).collect()
    policy = rows[0].asDict() if rows else {}
    policy.setdefault("decision_threshold", 0.5)
    policy.setdefault("review_threshold", 0.2)
    return model, policy
