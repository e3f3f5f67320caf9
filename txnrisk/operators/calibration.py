"""Model scores turned into the fraud rates that were really observed.

Per model, the observed rate is a function that never falls as the score rises, fitted by
isotonic regression (least squares). Rows are first counted per distinct score. Between two
fitted scores the rate runs in a straight line; outside them it keeps the end value.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_INDEX = "model_name string, path string"


def fit_calibration(scores: DataFrame, root: str) -> None:
    """Fit ``score`` to ``is_fraud`` for each ``model_name`` and save the mappings under ``root``.

    Models are few and are fitted one after the other. The list of mappings is written last.
    """
    rates = scores.groupBy("model_name", "score").agg(
        F.avg(F.col("is_fraud").cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("rows"))
    rates = rates.cache()
    names = sorted(r[0] for r in rates.select("model_name").distinct().collect())
    index = [(name, f"{root}/mapping-{i}") for i, name in enumerate(names)]
    regression = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows")
    for name, path in index:
        regression.fit(rates.where(F.col("model_name") == name)).write().overwrite().save(path)
    rates.unpersist()
    scores.sparkSession.createDataFrame(index, _INDEX).coalesce(1).write.mode("overwrite").parquet(f"{root}/mappings")


def calibrate(spark: SparkSession, scores: DataFrame, root: str) -> DataFrame:
    """Add ``calibrated``, the saved mapping's rate at ``score``; null for models without a mapping."""
    index = spark.read.schema(_INDEX).parquet(f"{root}/mappings").collect()
    out = scores.where(~F.col("model_name").isin([r["model_name"] for r in index])).withColumn(
        "calibrated", F.lit(None).cast("double"))
    for name, path in index:
        mapping = IsotonicRegressionModel.load(path).setFeaturesCol("score").setPredictionCol("calibrated")
        out = out.unionByName(mapping.transform(scores.where(F.col("model_name") == name)))
    return out
